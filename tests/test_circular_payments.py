"""Payments that come back to their payer, against a plain search."""

import random

from kosha.operators.circular_payments import circular_payments

DAY = 86_400_000_000


def searched(moves, wait):
    """(hops, return time) of each move that starts a loop, from a walk over every path."""
    found = {}
    for home, first, begun in set(moves):
        paths, seen = [(first, begun, 1)], set()
        while paths:
            step = handle, arrived, hops = paths.pop()
            if step in seen:
                continue
            seen.add(step)
            for payer, payee, at in moves:
                if payer == handle and arrived < at <= begun + wait:
                    if payee == home:
                        old = found.get((home, first, begun), (hops + 1, at))
                        found[home, first, begun] = min(old[0], hops + 1), min(old[1], at)
                    else:
                        paths.append((payee, at, hops + 1))
    return found


def loops(spark, moves):
    df = spark.createDataFrame([(a, b, at) for a, b, at in moves], "payer_upi string, payee_upi string, at long").selectExpr(
        "*", "timestamp_micros(at) AS txn_timestamp")
    got = circular_payments(df)
    assert got.columns == [*df.columns, "hops", "returned_at"]
    return sorted((r.payer_upi, r.payee_upi, r.at, r.hops, r.back) for r in got.selectExpr("*", "unix_micros(returned_at) AS back").collect())


def test_random_payments_with_a_hub(spark):
    random.seed(11)
    people = [f"p{i}" for i in range(14)]
    moves = [(*random.sample(people, 2), random.randrange(120) * DAY) for _ in range(70)]
    moves += [("hub", random.choice(people), random.randrange(120) * DAY) for _ in range(25)] + [("p1", "hub", 3 * DAY), ("p2", "hub", 50 * DAY)]
    moves += moves[:5]
    want = searched(moves, 30 * DAY)
    assert len({hops for hops, _ in want.values()}) > 1
    odd = [(None, "p1", 0), ("p1", None, 0), ("p1", "p2", None), ("p3", "p3", 5 * DAY)]
    assert loops(spark, moves + odd) == sorted((*m, *want[m]) for m in moves if m in want)


def test_month_limit_order_and_empty_input(spark):
    loop = [("a", "b", 1 * DAY), ("b", "c", 3 * DAY), ("c", "a", 9 * DAY)]
    assert loops(spark, loop) == [("a", "b", DAY, 3, 9 * DAY)]
    assert len(loops(spark, [("a", "b", 0), ("b", "a", 30 * DAY)])) == 1
    assert loops(spark, [("a", "b", 0), ("b", "a", 30 * DAY + 1), ("x", "y", 5), ("y", "x", 5)]) == []
    assert loops(spark, []) == []
