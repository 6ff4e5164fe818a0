"""Merge laws on small dimensions, and a file-ingest stream that restarts and
sees a re-delivered file, compared with the batch ingest of the same lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from kosha.operators import ingest
from kosha.sources.landing import csv_txn_scan
from kosha.sources import landing as landing_files
from kosha.streaming import file_ingest


def _now():
    return F.lit("2025-07-02 01:00:00").cast("timestamp")


def _customer_dim(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("C1", "Asha Rao", t, None, 1),
        ("C2", "Ravi K", t, None, 1),
        ("C2", "Ravi Kumar", t - dt.timedelta(days=300), t, 0),
        ("C3", None, t, None, 1),
        ("C4", "Old Name", t, None, 1),
    ]
    return spark.createDataFrame(rows, "CustomerID string, FullName string, StartDate timestamp, EndDate timestamp, "
                                       "IsActive int")


def _staged(spark):
    rows = [("C1", "Asha Rao"), ("C2", "RAVI K"), ("C3", None), ("C5", "New Person")]
    return spark.createDataFrame(rows, "CustomerID string, FullName string")


def _write_csv(path, header, rows, landed):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(r) + "\n")
    ts = landed.timestamp()
    os.utime(path, (ts, ts))


def test_file_stream_restart_and_redelivery_equal_batch(spark):
    work = tempfile.mkdtemp(prefix="kosha-stream-test-", dir="/tmp")
    landing = f"{work}/landing"
    atm_header = landing_files.FEED_LAYOUTS["atm"]
    for layout in landing_files.FEED_LAYOUTS:
        os.makedirs(f"{landing}/{layout}", exist_ok=True)
    day1, day3 = dt.datetime(2025, 4, 4, 5, 0), dt.datetime(2025, 4, 6, 5, 0)
    first = [["T1", "C1", "0001", "BR00001-A1", "25000", "WITHDRAWAL", "SUCCESS", "PUNE", "2025-04-03 10:00:00"],
             ["T2", "C2", "0002", "BR00001-A1", "N/A", "WITHDRAWAL", "SUCCESS", "PUNE", "2025-04-03 11:00:00"],
             ["T2", "C2", "0002", "BR00001-A1", "N/A", "WITHDRAWAL", "SUCCESS", "PUNE", "2025-04-03 11:00:00"]]
    resent = [["T1", "C1", "0001", "BR00001-A1", "15000", "WITHDRAWAL", "FAILED", "PUNE", "2025-04-03 10:00:00"]]
    _write_csv(f"{landing}/atm/incoming/2025/04/03/atm_withdrawals_1.csv", atm_header, first, day1)
    sinks_root, ckpt = f"{work}/tables", f"{work}/checkpoint"
    file_ingest.start_file_ingest(spark, landing, sinks_root, ckpt).awaitTermination()
    _write_csv(f"{landing}/atm/incoming/2025/04/03/atm_withdrawals_1_R1.csv", atm_header, resent, day3)
    time.sleep(1)
    file_ingest.start_file_ingest(spark, landing, sinks_root, ckpt).awaitTermination()
    state = file_ingest.FileIngestSinks(sinks_root).bronze_state(spark)

    # The batch path reads the same files without a stream.
    batch = ingest.bronze_transactions(ingest.resolve_lines(csv_txn_scan(spark, landing), _now()))
    got = sorted(map(tuple, state.collect()), key=repr)
    want = sorted(map(tuple, batch.collect()), key=repr)
    assert got == want
    t1 = state.filter("id = 'T1'").first()
    assert t1["Amount"] == 15000.0 and t1["fraud_flags"] == [] and t1["source_file"].endswith("_R1.csv")
    # The rejected line never reaches bronze, and the alert of the first version stays.
    assert state.filter("id = 'T2'").count() == 0
    alerts = file_ingest.FileIngestSinks(sinks_root).alert_state(spark)
    assert {r["id"] for r in alerts.collect()} == {"T1_Large ATM withdrawal"}


def test_blob_events_publish_messages_and_bad_messages_are_quarantined(spark, sf001):
    from kosha.plans import ingest_jobs
    work = tempfile.mkdtemp(prefix="kosha-queue-test-", dir="/tmp")
    routed = ingest_jobs.publish_blob_events(spark, sf001, f"{work}/queue")
    messages = spark.read.text(f"{work}/queue")
    assert messages.count() == routed.count()
    assert messages.filter(~F.col("value").startswith('{"blob_url":"')).count() == 0
    decoded = ingest_jobs.quarantine_ingest_messages(spark, sf001, f"{work}/rejects")
    rejects = spark.read.parquet(f"{work}/rejects")
    total = spark.read.parquet(f"{sf001}/ingest_messages.parquet").count()
    assert decoded.count() + rejects.count() == total
    assert set(r["reason"] for r in rejects.collect()) <= {"malformed_json", "missing_blob_url", "empty_blob_url"}


def test_landed_file_names_keep_spaces_and_plus_signs(spark):
    work = tempfile.mkdtemp(prefix="kosha-landing-test-", dir="/tmp")
    landing = f"{work}/landing"
    for layout in landing_files.FEED_LAYOUTS:
        os.makedirs(f"{landing}/{layout}", exist_ok=True)
    header = landing_files.FEED_LAYOUTS["upi"]
    row = ["9", "E9", "C1", "0001", "a@x", "b@y", "D1", "PUNE", "10", "UPI", "SUCCESS", "2025-04-03T10:00:00"]
    _write_csv(f"{landing}/upi/incoming/2025/04/03/UPI txn+extra_1.csv", header, [row], dt.datetime(2025, 4, 4, 5, 0))
    lines = csv_txn_scan(spark, landing).collect()
    assert [r["source_file"] for r in lines] == ["incoming/2025/04/03/UPI txn+extra_1.csv"]
    assert lines[0]["file_time"] == dt.datetime(2025, 4, 4, 5, 0)
    assert lines[0]["amount_text"] == "10"
