"""What loads store, odd messages, groups of long chains and streams that start again. All rows are made up."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from kosha.functions.parsing import finite_number, json_object
from kosha.operators import graphs, ingest, notifications, quality, realtime, sketches
from kosha.plans import ingest_jobs, lake_jobs
from kosha.sources.sinks import publish_json_array
from kosha.sources.tables import conform_feed
from kosha.streaming import upsert_log
from kosha.streaming.upsert_log import BatchLog, UpsertLog

AT = dt.datetime(2025, 5, 1)


def test_chains_of_any_length_are_one_group(spark):
    for n in (80, 1000):
        order = [1, *range(n, 1, -1)]  # the smallest id stands at one end, so its label has the longest way
        rows = [(f"{c:05d}", f"k{i}") for i, pair in enumerate(zip(order, order[1:])) for c in pair]
        got = graphs.connected_groups(spark.createDataFrame(rows, "c string, k string"), "c", "k").collect()
        assert {tuple(r)[1:] for r in got} == {("00001", n, n - 1)} and len(got) == n


def test_loads_store_what_they_return(spark, sf001):
    loaded = lake_jobs.gold_fact_transactions_load(spark, sf001)
    folder = loaded.inputFiles()[0].rsplit("/", 1)[0]
    assert folder.endswith("gold/FactTransactions") and spark.read.parquet(folder).count() == loaded.count() > 0
    accounts = lake_jobs.gold_dim_account_load(spark, sf001)
    assert accounts.columns[:3] == ["account_number", "account_type", "is_active"] and accounts.filter("is_active is not null").isEmpty()
    tables = ingest_jobs.load_bronze(ingest_jobs.resolved_lines(spark, sf001), ingest_jobs.load_table)
    lines = tables["ingest_metrics"].agg(F.sum("records"), F.sum("rejected"), F.sum("stored")).first()
    assert tables["rejects"].count() == lines[1] and tables["unrouted"].count() == lines[0] - lines[1] - lines[2]


def test_feeds_are_scanned_once_per_job(spark, sf001):
    lake = lake_jobs.build_lake(spark, sf001)
    for df in (lake.fact, lake.transactions("customer_id"), lake.wh_dim_date):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert sum("Relation [source_file" in line for line in plan.split("\n")) == 3


def test_odd_messages(spark):
    bodies = ['{"url":5}', '{"url":"https://h/c/a"} x', '{"url":"","data":{"url":"https://h/c/b?u=https://z"}}', "[]", None, "{}"]
    events = spark.createDataFrame([(AT, b) for b in bodies], "received_at timestamp, body string")
    assert [r.blob_url for r in notifications.extract_blob_url(events).collect()] == ["https://h/c/b?u=https://z"]
    messages = [("1", AT, b'{"blob_url":"https://h/c/d/e?u=https://z"}'), ("2", AT, b'{"blob_url":{"a":1}}'), ("3", AT, b'{"blob_url":"x"}}')]
    df = spark.createDataFrame(messages, "message_id string, enqueued_at timestamp, body binary")
    assert [tuple(r)[2:] for r in notifications.decode_ingest_messages(df).collect()] == [
        ("https://h/c/d/e?u=https://z", "c", "d/e?u=https://z")]
    assert {r.message_id for r in notifications.ingest_message_rejects(df).collect()} == {"2", "3"}


def test_only_finite_numbers_count(spark):
    texts = ["12", " 1.5 ", "-2e3", "NaN", "Infinity", "12d", "1e999", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(finite_number(F.col("t"))).collect()]
    assert got == [12.0, 1.5, -2000.0, None, None, None, None, None, None]
    assert spark.range(1).select(json_object(F.lit('{"a":1},{"b":2}')).alias("o")).first().o is None


def test_high_value_envelope(spark):
    rows = [("t1", "c", "a", 100000.0, "UPI", AT, "SUCCESS", None, "X"), ("t2", "c", "a", None, "UPI", AT, "SUCCESS", None, "X")]
    fact = spark.createDataFrame(rows, "transaction_id string, customer_id string, account_number string, amount double, txn_type string,"
                                       " txn_timestamp timestamp, status string, atm_id string, location string")
    got = realtime.high_value_envelopes(fact, 100000.0).collect()
    assert [(r.id, r.subject, r.eventTime, r.data.amount) for r in got] == [("t1", "/transactions/t1", AT, 100000.0)]


def test_constraint_checks(spark):
    child = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), (None,)], "k string")
    assert [tuple(r) for r in quality.orphan_references(child, "k", parent, "k", "fk").collect()] == [("fk", "b", 2)]
    assert sorted(tuple(r) for r in quality.key_violations(child.union(parent), "T", "k").collect() if r.key_value) == [
        ("T", "a", "REPEATED", 2), ("T", "b", "REPEATED", 2)]
    names = [c for c, _ in quality.FACT_LENGTHS]
    schema = ", ".join(f"{c} string" for c in names) + ", DateKey int, _amount double"
    wide = spark.createDataFrame([(*["x"] * len(names), 20250101, 1.0), ("t" * 51, *["x"] * (len(names) - 1), None, 1e17)], schema)
    assert sorted((r.column_name, r.violation) for r in quality.column_violations(wide).collect()) == [
        ("Amount", "RANGE"), ("DateKey", "NOT_NULL"), ("TransactionID", "LENGTH")]


def test_empty_device_ids_are_counted(spark):
    rows = spark.createDataFrame([("c", ""), ("c", "d1"), ("e", None)], "c string, d string")
    assert {tuple(r) for r in sketches.distinct_estimate(rows, "c", "d").collect()} == {("c", 2), ("e", 0)}


def test_stream_tables_neither_lose_nor_repeat_rows(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="kosha-log-", dir="/tmp")
    log = UpsertLog(f"{root}/t", ["k"], F.col("v"))
    monkeypatch.setattr(upsert_log, "BATCHES_PER_STATE", 3)
    query = {"id": "first"}
    monkeypatch.setattr(upsert_log, "_query_id", lambda spark: query["id"])
    rows = lambda *r: spark.createDataFrame(r, "k string, v int")
    for batch in range(8):
        log.append(rows(("a", batch), (f"k{batch}", 0)), batch)
    log.append(rows(("a", 7), ("k7", 0)), 7)  # a retry
    query["id"] = "after a new checkpoint"
    log.append(rows(("z", 1)), 0)
    want = {("a", 7), ("z", 1), *((f"k{i}", 0) for i in range(8))}
    assert {tuple(r) for r in log.current(spark).collect()} == want and log.rows(spark).count() == 17
    assert len(log._parts(spark, log.folders(spark))) < 6
    folder = BatchLog(f"{root}/queue").folder(spark, 0)
    publish_json_array(rows(), folder)
    assert BatchLog(f"{root}/queue").rows(spark) is None
    for _ in range(2):
        publish_json_array(rows(("a", 1), ("b", 2)), folder)
    sent = [row for message in spark.read.text(folder).collect() for row in json.loads(message.value)]
    assert sorted(sent, key=str) == [{"k": "a", "v": 1}, {"k": "b", "v": 2}]


def test_bronze_load_stores_digests_as_bytes(spark, sf001):
    stored = {}

    def write(df, name):
        stored[name] = dict(df.dtypes)
        return df

    ingest_jobs.load_bronze(ingest_jobs.resolved_lines(spark, sf001), write)
    assert stored["staging/resolved_lines"]["line_digest"] == "binary"
    assert "line_digest" not in stored["bronze/ATMTransactions"]


def test_named_columns_are_upserted_once(spark):
    at = dt.datetime(2025, 5, 1)
    lines = [("upi/a.csv", at, "t1", "c1", "70000"), ("upi/b.csv", at + dt.timedelta(1), "t1", "c2", "10"),
             ("upi/b.csv", at, "t2", None, "5"), ("neft/c.csv", at, "t3", "c3", "60000")]
    feed = conform_feed(spark.createDataFrame(lines, "source_file string, file_time timestamp, TxnID string, CustomerID string, Amount string"))
    resolved = ingest.resolve_lines(feed, F.lit(at))
    lake = lake_jobs.Lake(resolved, columns=("transaction_id", "customer_id"))
    assert sorted(tuple(r) for r in lake.wh_fact.collect()) == [("t1", "c2"), ("t2", None)]
    assert lake.wh_fact.columns == ["TransactionID", "CustomerID"]
    for df in (lake.fact, lake.transactions("customer_id", channel="UPI")):
        assert "Aggregate" not in df._jdf.queryExecution().optimizedPlan().toString()
    assert lake.transactions("customer_id", channel="ATM").isEmpty()
    assert sorted(r.txn_id for r in lake.silver_alerts.collect()) == sorted(
        r.txn_id for r in lake_jobs.Lake(resolved).silver_alerts.collect())


def test_shared_lines_hold_only_the_named_columns(spark):
    lines = spark.createDataFrame([("upi_1.csv", AT, "t1", "c1", "90000"), ("upi_2.csv", AT + dt.timedelta(1), "t1", "c2", "5")],
                                  "source_file string, file_time timestamp, TxnID string, CustomerID string, Amount string")
    lake = lake_jobs.Lake(ingest.resolve_lines(conform_feed(lines), F.lit(AT)), shared=True, columns=("transaction_id", "customer_id"))
    assert lake.lines.schema["txn"].dataType.names == ["transaction_id", "customer_id", "channel"]
    assert [tuple(r) for r in lake.wh_fact.collect()] == [("t1", "c2")]
    assert {r.txn_id for r in lake.silver_alerts.collect()} == {"t1"}
