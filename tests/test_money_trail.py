"""Money trails against a plain search over small sets of payments. All payments are made up."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kosha.operators import money_trail as mt

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "payer_upi string, payee_upi string, txn_timestamp timestamp, big boolean"


def plain_search(rows, wait=dt.timedelta(hours=24)):
    hops = {i: 0 for i, r in enumerate(rows) if r[3] and None not in r[:3]}
    newly, level = list(hops), 0
    while newly:
        level += 1
        found = [j for j, r in enumerate(rows) if j not in hops and None not in r[:3]
                 and any(rows[i][1] == r[0] and dt.timedelta(0) < r[2] - rows[i][2] <= wait for i in newly)]
        hops |= {j: level for j in found}
        newly = found
    return Counter((*rows[i], h) for i, h in hops.items())


def found(spark, rows):
    out = mt.money_trail(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("big"))
    return Counter((r[0], r[1], r[2].replace(tzinfo=dt.timezone.utc), r[3], r[4]) for r in out.collect())


@pytest.mark.parametrize("rounds, piece", [(8, 1_000_000), (1, 1_000_000), (1, 20)])
def test_equals_plain_search(spark, monkeypatch, rounds, piece):
    monkeypatch.setattr(mt, "ROUNDS", rounds)
    monkeypatch.setattr(mt, "PIECE_ROWS", piece)
    rng = random.Random(8)
    people = [f"p{i}@x" for i in range(40)]
    # Times on whole hours make equal times and gaps of exactly a day common. "hub" takes part in many payments.
    rows = [(rng.choice([*people, "hub", "hub"]), rng.choice([*people, "hub", "hub"]), START + dt.timedelta(hours=rng.randrange(400)), rng.random() < 0.03)
            for _ in range(420)]
    rows += [(None, "p1@x", START, True), ("p1@x", None, START, True), ("p1@x", "p2@x", None, True), ("p3@x", "p3@x", START, None), rows[0], rows[0]]
    want = plain_search(rows)
    assert max(k[4] for k in want) >= 3
    assert found(spark, rows) == want


def test_follows_a_chain_of_a_thousand_payments(spark):
    rows = [(f"c{i}", f"c{i + 1}", START + dt.timedelta(hours=3 * i), i == 0) for i in range(1000)]
    assert found(spark, rows) == Counter((*r, i) for i, r in enumerate(rows))


def test_nothing_flagged(spark):
    assert not found(spark, [("a", "b", START, False), ("b", "c", START, None)])
