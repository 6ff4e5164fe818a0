"""Trails of flagged money: which payments pass it on, and after how many hops.

Whether a payer passes on trail money depends only on when such money last reached them. Time is cut into slots as long as
the money may wait. For a payment in some slot it is then enough to know the first arrival in the same slot and the last one
in the slot before, however many arrivals there are. So each round of the search brings arrivals down to one row per handle
and slot, and a payment hub costs no more than its slots.

Trails spread wide but rarely long. What is still moving after ``ROUNDS`` rounds is split into connected pieces, and each
piece that fits a task is followed there to its end; only larger pieces take further rounds.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.operators.graphs import connected_components
from kosha.sources.sinks import materialize

ROUNDS = 8
#: Payments of a connected piece that one task follows.
PIECE_ROWS = 1_000_000

_NEVER, _ALWAYS = 2**62, -(2**62)


def _reached(after: str, until: str) -> Column:
    return (F.col("at") > F.col(after)) | (F.col("at") <= F.col(until))


def _reach(arrivals: DataFrame, wait: int) -> DataFrame:
    """When money that arrived can leave again: per handle and slot, after ``after`` or up to ``until``."""
    slots = arrivals.groupBy("handle", F.floor(F.col("at") / wait).alias("slot")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    times = F.array(F.struct("slot", F.col("first").alias("after"), F.lit(_ALWAYS).alias("until")),
                    F.struct((F.col("slot") + 1).alias("slot"), F.lit(_NEVER).alias("after"), (F.col("last") + wait).alias("until")))
    return slots.select("handle", F.explode(times).alias("t")).groupBy("handle", "t.slot").agg(
        F.min("t.after").alias("after"), F.max("t.until").alias("until"))


def _follow(wait: int) -> Callable[[pa.Table], pa.Table]:
    """Follow one piece to its end: rows with a ``level`` are arrivals of trail money, the others payments."""
    def run(rows: pa.Table) -> pa.Table:
        leaving: dict[str, list[tuple[int, str]]] = {}
        arrived: list[tuple[str, int]] = []
        level = None
        for payer, payee, at, known in zip(*[rows.column(c).to_pylist() for c in ("payer", "payee", "at", "level")], strict=True):
            if known is None:
                leaving.setdefault(payer, []).append((at, payee))
            else:
                arrived.append((payee, at))
                level = known
        # For each payment the next one of its payer that has not been reached, to pass over the others at once.
        following = {}
        for payer, payments in leaving.items():
            payments.sort()
            following[payer] = list(range(len(payments) + 1))
        found = []
        while arrived:
            level += 1
            newly = []
            for handle, at in arrived:
                payments, onward = leaving.get(handle, []), following.get(handle, [0])
                i = bisect_right(payments, at, key=lambda p: p[0])
                while True:
                    while onward[i] != i:
                        onward[i] = onward[onward[i]]
                        i = onward[i]
                    if i == len(payments) or payments[i][0] > at + wait:
                        break
                    found.append((handle, payments[i][0], level))
                    newly.append((payments[i][1], payments[i][0]))
                    onward[i] = i + 1
            arrived = newly
        payer, at, hops = zip(*found, strict=True) if found else ((), (), ())
        return pa.table([pa.array(payer, pa.string()), pa.array(at, pa.int64()), pa.array(hops, pa.int32())], names=["payer", "at", "hops"])
    return run


def _follow_pieces(moves: DataFrame, arrivals: DataFrame, level: int, wait: int) -> tuple[DataFrame, DataFrame]:
    """Hops of the payments in pieces that fit a task, and the arrivals in larger ones.

    Two places, that is a handle and slot each, are connected by a payment or by following each other.
    """
    place = lambda handle, slot: F.xxhash64(handle, slot)
    slot = F.floor(F.col("at") / wait)
    here = moves.select("*", place("payer", slot).alias("place"), place("payee", slot).alias("to"), place("payee", slot + 1).alias("next"))
    links = here.select("place", "to").union(here.select("to", "next"))
    pieces = materialize(connected_components(links, "place", "to"), "trail-pieces")
    entries = arrivals.select(F.lit(None).cast("string").alias("payer"), F.col("handle").alias("payee"), "at", F.lit(level).alias("level"),
                              F.explode(F.array(place("handle", slot), place("handle", slot + 1))).alias("node"))
    entries = entries.join(pieces, "node").drop("node").distinct()
    sizes = here.join(pieces, F.col("place") == F.col("node")).groupBy("component").agg(F.count(F.lit(1)).alias("rows"))
    live = materialize(entries.select("component").distinct().join(sizes, "component"), "live-pieces")
    small = live.filter(F.col("rows") <= PIECE_ROWS).select("component")
    rows = here.join(pieces, F.col("place") == F.col("node")).select("payer", "payee", "at", F.lit(None).cast("int").alias("level"), "component")
    found = rows.unionByName(entries).join(small, "component").groupBy("component").applyInArrow(
        _follow(wait), "payer string, at long, hops int")
    large = entries.join(live.filter(F.col("rows") > PIECE_ROWS), "component").select(F.col("payee").alias("handle"), "at").distinct()
    return materialize(found.groupBy("payer", "at").agg(F.min("hops").alias("hops")), "followed-trails"), materialize(large, "trail-arrivals")


def money_trail(payments: DataFrame, start: Column, payer: str = "payer_upi", payee: str = "payee_upi", time: str = "txn_timestamp",
                wait_hours: int = 24) -> DataFrame:
    """The rows of ``payments`` on a trail, with ``hops``: 0 where ``start`` holds, else one more than the payment before.

    A payment continues a trail if trail money reached its payer before it, at most ``wait_hours`` earlier; amounts do not
    matter. ``hops`` is the least possible. Trails may have any length. Rows without payer, payee or time are left out;
    repeated rows are kept.
    """
    wait = wait_hours * 3_600_000_000
    rows = payments.filter(F.col(payer).isNotNull() & F.col(payee).isNotNull() & F.col(time).isNotNull())
    at, begins = F.unix_micros(time), F.coalesce(start, F.lit(False))
    moves = materialize(rows.groupBy(F.col(payer).alias("payer"), F.col(payee).alias("payee"), at.alias("at")).agg(
        F.bool_or(begins).alias("begins")).withColumn("slot", F.floor(F.col("at") / wait)), "payment-moves")
    arrivals = materialize(moves.filter("begins").select(F.col("payee").alias("handle"), "at").distinct(), "trail-arrivals")
    levels, followed, hops = [], None, 0
    while not arrivals.isEmpty():
        hops += 1
        if hops == ROUNDS + 1:
            followed, arrivals = _follow_pieces(moves, arrivals, hops - 1, wait)
        known = reduce(DataFrame.union, levels).groupBy("handle", "slot").agg(
            F.min("after").alias("old_after"), F.max("until").alias("old_until")) if levels else None
        reach = _reach(arrivals, wait)
        reach = reach.join(known, ["handle", "slot"], "left") if known else reach.withColumns(
            {"old_after": F.lit(None).cast("long"), "old_until": F.lit(None).cast("long")})
        reach = materialize(reach.fillna({"old_after": _NEVER, "old_until": _ALWAYS}).filter("after < old_after or until > old_until").withColumn(
            "hops", F.lit(hops)), "trail-reach")
        levels.append(reach.select("handle", "slot", "hops", "after", "until"))
        newly = moves.join(reach.withColumnRenamed("handle", "payer"), ["payer", "slot"]).filter(
            _reached("after", "until") & ~_reached("old_after", "old_until"))
        arrivals = materialize(newly.select(F.col("payee").alias("handle"), "at").distinct(), "trail-arrivals")

    row = rows.select(F.struct(*rows.columns).alias("row"), F.col(payer).alias("payer"), at.alias("at"), begins.alias("begins"),
                      F.floor(at / wait).alias("slot"))
    if not levels:
        return row.filter("begins").select("row.*", F.lit(0).alias("hops"))
    steps = reduce(DataFrame.union, levels).groupBy(F.col("handle").alias("payer"), "slot").agg(
        F.collect_list(F.struct("hops", "after", "until")).alias("steps"))
    first = F.array_min(F.transform(F.filter("steps", lambda s: (F.col("at") > s["after"]) | (F.col("at") <= s["until"])), lambda s: s["hops"]))
    found = row.join(steps, ["payer", "slot"], "left").withColumn("hops", first)
    if followed is not None:
        found = found.join(followed.withColumnRenamed("hops", "later_hops"), ["payer", "at"], "left").withColumn("hops", F.least("hops", "later_hops"))
    return found.withColumn("hops", F.when(F.col("begins"), F.lit(0)).otherwise(F.col("hops"))).filter("hops is not null").select("row.*", "hops")
