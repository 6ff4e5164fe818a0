"""Checks against brute force for the jobs whose result has no SQL statement:
connected customer groups, sketches, skew-safe numbering and sessions."""

from __future__ import annotations

import collections
import datetime as dt
import os
from kosha.operators import graphs, sketches
from kosha.plans import report_jobs
from kosha.sources.tables import read_table
from tests.conftest import data_root


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = collections.defaultdict(set)
    for n, k in edges:
        by_key[k].add(n)
        find(n)
    for nodes in by_key.values():
        nodes = sorted(nodes)
        for other in nodes[1:]:
            parent[find(other)] = find(nodes[0])
    groups = collections.defaultdict(set)
    for n in parent:
        groups[find(n)].add(n)
    out = {}
    for members in groups.values():
        if len(members) < 2:
            continue
        links = sum(1 for nodes in by_key.values() if len(nodes & members) >= 2)
        for m in members:
            out[m] = (min(members), len(members), links)
    return out


def test_connected_groups_small_chain(spark):
    # A chain c1-d1-c2-d2-c3 plus a separate pair and a lone customer.
    edges = [("c1", "d1"), ("c2", "d1"), ("c2", "d2"), ("c3", "d2"), ("c4", "d9"), ("c5", "d9"), ("c6", "d6"),
             ("c1", "d1")]
    df = spark.createDataFrame(edges, "CustomerID string, DeviceID string")
    got = {r[0]: tuple(r[1:]) for r in graphs.connected_groups(df, "CustomerID", "DeviceID").collect()}
    assert got == _brute_components(set(edges))


def test_shared_device_groups_match_brute_force(spark):
    folder = os.path.join(data_root(), "sf0.001")
    upi = read_table(spark, folder, "upi_rows").select("CustomerID", "DeviceID").dropna().collect()
    want = _brute_components({(r[0], r[1]) for r in upi})
    got = {r[0]: tuple(r[1:]) for r in report_jobs.shared_device_customer_groups(spark, folder).collect()}
    assert got == want


def test_distinct_estimate_is_exact_for_small_sets_and_close_for_large(spark):
    rows = [("small", f"d{i}") for i in range(7)] + [("big", f"x{i % 5000}") for i in range(20000)] + [("none", None)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = dict(sketches.distinct_estimate(df, "g", "v").collect())
    assert got["small"] == 7 and got["none"] == 0
    assert abs(got["big"] - 5000) <= 0.05 * 5000


def test_quantiles_are_input_values_within_rank_error(spark):
    values = [float((i * 7919) % 10007) for i in range(10007)]
    df = spark.createDataFrame([("c", v) for v in values], "g string, amount double")
    row = sketches.amount_quantiles(df, "g", "amount").first()
    ordered = sorted(values)
    n = len(ordered)
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")):
        v = row[name]
        assert v in set(values)
        ranks = [i for i, x in enumerate(ordered) if x == v]
        assert min(abs(r - q * n) for r in ranks) <= 0.001 * n + 1


def test_heavy_hitters_keep_frequent_values_only(spark):
    rows = [("hub",)] * 500 + [("mid",)] * 30 + [(f"p{i}",) for i in range(470)]
    df = spark.createDataFrame(rows, "PayeeUPI string")
    got = dict(sketches.heavy_hitters(df, "PayeeUPI").collect())
    assert got == {"hub": 500, "mid": 30}
