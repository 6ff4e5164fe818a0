"""Laws of the jobs that have no reference SQL, checked on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from kosha.plans import report_jobs
from kosha.sources.tables import read_table
from tests.conftest import normalized


def _rows(df):
    # Double sums depend on the order rows meet; compare at six decimals.
    return normalized([tuple(r) for r in df.collect()])


def test_sketch_jobs_meet_their_error_bounds(spark, sf001):
    upi = read_table(spark, sf001, "upi_rows")
    exact = dict(upi.filter(F.col("CustomerID").isNotNull()).groupBy("CustomerID")
                 .agg(F.count_distinct("DeviceID")).collect())
    est = dict(report_jobs.approx_distinct_devices_per_customer(spark, sf001).collect())
    assert set(est) == set(exact)
    for cid, n in exact.items():
        if n <= 10:
            assert est[cid] == n
        else:
            assert abs(est[cid] - n) <= round(0.05 * n)
    payees = upi.filter(F.col("PayeeUPI").isNotNull()).groupBy("PayeeUPI").count().collect()
    total = sum(r["count"] for r in payees)
    top = dict(report_jobs.approx_top_payees(spark, sf001).collect())
    true = {r["PayeeUPI"]: r["count"] for r in payees}
    assert {p for p, c in true.items() if c >= 0.01 * total} <= set(top)
    assert all(true[p] >= 0.005 * total and abs(top[p] - true[p]) <= 0.001 * total for p in top)


def test_segments_cover_every_feature_customer(spark, sf001):
    seg = report_jobs.customer_segment_clustering(spark, sf001)
    assert seg.filter(F.col("Segment").isNull()).count() == 0
    assert seg.select("CustomerID").distinct().count() == seg.count()
    assert 1 < seg.select("Segment").distinct().count() <= 4


def test_anomaly_scores_cover_every_transaction_with_a_customer_and_amount(spark, sf001):
    scores = report_jobs.transaction_anomaly_scores(spark, sf001)
    lake_rows = report_jobs.build_lake(spark, sf001)
    expected = lake_rows.silver_atm.filter("customer_id IS NOT NULL AND amount IS NOT NULL").count() + \
        lake_rows.silver_upi.filter("customer_id IS NOT NULL AND amount IS NOT NULL").count()
    assert scores.count() == expected
    assert scores.filter(F.isnan("z_score") | F.col("z_score").isNull()).count() == 0
