"""Edge cases of the feed parsing and the fraud rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kosha.functions.rules import fired
from kosha.operators import ingest, realtime
from kosha.operators.upsert import keyed_upsert
from kosha.sources.tables import RAW_COLUMNS


def now():
    return F.lit("2025-07-02 01:00:00").cast("timestamp")


def _lines(spark, rows):
    """Feed lines with the given overrides; every other raw column is NULL."""
    cols = ["source_file", "file_time", *RAW_COLUMNS]
    data = []
    for r in rows:
        base = {c: None for c in cols}
        base["file_time"] = dt.datetime(2025, 4, 3, 1, 0)
        base.update(r)
        data.append(tuple(base[c] for c in cols))
    schema = "source_file string, file_time timestamp, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(data, schema)


def test_channel_comes_from_the_path_in_marker_order(spark):
    df = _lines(spark, [
        {"source_file": "incoming/2025/04/03/ATM_txn_1.csv", "TransactionID": "a"},
        {"source_file": "incoming/2025/04/03/neft_treatment_1.csv", "TransactionID": "b"},
        {"source_file": "incoming/2025/04/03/UPI-Settlement_1.csv", "TxnID": "c"},
        {"source_file": "incoming/2025/04/03/imps_outward_1.csv", "TxnID": "d"},
        {"source_file": "incoming/2025/04/03/Neft_returns_1.csv", "TxnID": "e"},
        {"source_file": "incoming/2025/04/03/cards_settlement_1.csv", "TxnID": "f"},
    ])
    got = dict(ingest.resolve_lines(df, now()).select("id", "txn_type").collect())
    # "treatment" contains "atm", which is checked first.
    assert got == {"a": "ATM", "b": "ATM", "c": "UPI", "d": "IMPS", "e": "NEFT", "f": "UNKNOWN"}


def test_amount_resolution_skips_blank_and_zero_and_rejects_junk(spark):
    f = "incoming/2025/04/03/upi_switch_extract_1.csv"
    df = _lines(spark, [
        {"source_file": f, "TxnID": "1", "TransactionAmount": "0", "amount_text": " 50000.01 "},
        {"source_file": f, "TxnID": "2", "TransactionAmount": "  ", "amount_text": "0.00", "TxnAmount": "75"},
        {"source_file": f, "TxnID": "3", "amount_text": "1,25,000.00"},
        {"source_file": f, "TxnID": "4", "amount_text": "12O0.00"},
        {"source_file": f, "TxnID": "5"},
        {"source_file": f, "TxnID": "6", "amount_text": "50000"},
    ])
    rows = {r["id"]: r for r in ingest.resolve_lines(df, now()).collect()}
    assert rows["1"]["Amount"] == 50000.01 and rows["1"]["fraud_flags"] == [
        "High-value transaction", "Unusual UPI Transfer"]
    assert rows["2"]["Amount"] == 75.0
    assert rows["3"]["rejected"] and rows["3"]["raw_amount"] == "1,25,000.00"
    assert rows["4"]["rejected"]
    assert rows["5"]["Amount"] == 0.0 and rows["5"]["fraud_flags"] == []
    # Thresholds are strict: exactly 50000 fires nothing.
    assert rows["6"]["fraud_flags"] == []


def test_id_falls_through_blank_and_zero_and_hashes_idless_lines(spark):
    f = "incoming/2025/05/05/Neft_returns_1.csv"
    df = _lines(spark, [
        {"source_file": f, "TransactionID": "0", "TxnID": "", "EventID": "E1"},
        {"source_file": f, "Remarks": "same"},
        {"source_file": f, "Remarks": "same"},
        {"source_file": f, "Remarks": "other"},
    ])
    ids = [r["id"] for r in ingest.resolve_lines(df, now()).collect()]
    assert "E1" in ids
    hashed = [i for i in ids if i.startswith("ROW-")]
    assert len(hashed) == 3 and len(set(hashed)) == 2


def test_large_atm_rule_counts_deposits_too(spark):
    f = "incoming/2025/04/03/atm_withdrawals_1.csv"
    df = _lines(spark, [{"source_file": f, "TransactionID": "x", "TransactionAmount": "20000.01",
                         "TransactionType": "DEPOSIT"}])
    assert ingest.resolve_lines(df, now()).first()["fraud_flags"] == ["Large ATM withdrawal"]


def _events(spark, bodies):
    rows = [(f"ev-{i}", dt.datetime(2025, 1, 1, 0, 0, i), "transactions", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "event_id string, published_at timestamp, topic string, body string")


def test_realtime_rules_boundaries(spark):
    bodies = [
        '{"transaction_id": "a", "amount": 10, "location": "HYDERABAD", "txn_timestamp": "2025-01-01T22:59:59Z"}',
        '{"transaction_id": "b", "amount": 10, "location": "HYDERABAD", "txn_timestamp": "2025-01-01T23:00:00+05:30"}',
        '{"transaction_id": "c", "amount": "100000", "location": "VIJAYAWADA", "txn_timestamp": "2025-01-01T12:00"}',
        '{"transaction_id": "d", "amount": null, "txn_timestamp": "20250101T050000"}',
        '{"transaction_id": "e", "amount": 5, "location": "hyderabad", "txn_timestamp": "not-a-time"}',
        '{"transaction_id": "f", "amount": 5, "location": "HYDERABAD", "txn_timestamp": "2025-01-01T06:00:00"}',
        '{"transaction_id": "g", "amount": 5, "locat',
    ]
    decoded = realtime.decode_txn_events(_events(spark, bodies), now())
    assert decoded.count() == 6
    alerts = {r["id"]: r for r in realtime.score_events(decoded, now()).collect()}
    assert "ALERT_a" not in alerts and "ALERT_f" not in alerts
    assert alerts["ALERT_b"]["rules"] == ["Odd login/txn time"]
    assert alerts["ALERT_c"]["rules"] == ["Very high amount"] and alerts["ALERT_c"]["severity"] == "HIGH"
    assert alerts["ALERT_d"]["rules"] == ["Odd login/txn time", "Unusual location"]
    assert alerts["ALERT_d"]["amount"] == 0.0
    # An unusable time takes the run time (01:00), an odd hour; case matters for cities.
    assert alerts["ALERT_e"]["rules"] == ["Odd login/txn time", "Unusual location"]
    assert realtime.txn_event_rejects(_events(spark, bodies)).count() == 1


def test_notifications_keep_null_fields(spark):
    from kosha.sources.sinks import json_messages
    bodies = ['{"transaction_id": "n", "amount": 200000, "location": null, "txn_timestamp": "2025-01-01T10:00:00"}']
    scored = realtime.score_events(realtime.decode_txn_events(_events(spark, bodies), now()), now())
    msg = json_messages(realtime.alert_notifications(scored)).first()["value"]
    assert '"location":null' in msg and '"customer_id":null' in msg


def test_rules_are_not_interpreted_per_row(spark):
    rows = spark.createDataFrame([(3,), (1,), (None,)], "n int")
    flags = rows.select(fired([("a", F.col("n") > 0), ("b", F.col("n") > 2)]).alias("f"), fired([]).alias("none"))
    assert [tuple(r) for r in flags.collect()] == [(["a", "b"], []), (["a"], []), ([], [])]
    assert "lambda" not in flags._jdf.queryExecution().optimizedPlan().toString()


def test_listed_version_columns_travel_once(spark):
    rows = spark.createDataFrame([("k", 1, "b", 7), ("k", 2, "a", 8), ("k", 2, None, 9), (None, 1, "c", 1)], "id string, at int, file string, n int")
    newest = keyed_upsert(rows, ["id"], ["at", "file"], ["n", "id"])
    assert {tuple(r) for r in newest.collect()} == {(8, "k"), (1, None)}
    assert "max_by" not in newest._jdf.queryExecution().optimizedPlan().toString()
