"""Payments whose money comes back to the payer through other people's accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha.sources.sinks import materialize

_START = ["home", "first", "begun"]


def circular_payments(payments: DataFrame, payer: str = "payer_upi", payee: str = "payee_upi", time: str = "txn_timestamp",
                      days: int = 30) -> DataFrame:
    """The rows of ``payments`` that start a loop, with its fewest ``hops`` and the earliest time it ``returned_at``.

    In a loop each payment is made by the payee of the one before, at a later time, and the last one pays the first payer at most
    ``days`` after the first payment. Loops may have any length; amounts do not matter. Rows without payer, payee or time
    and payments to oneself are left out; repeated rows are kept.

    The search follows all payments at once, one hop per round. For each start and handle only the earliest arrival is kept,
    and only while it is earlier than with fewer hops: whatever a later one could reach, this one reaches too. Payments
    are met by payer and stretch of ``days``, so a payment hub's history is split and old payments are not read.
    """
    wait = days * 86_400_000_000
    rows = payments.filter((F.col(payer) != F.col(payee)) & F.col(time).isNotNull())
    at = F.unix_micros(time)
    moves = materialize(rows.select(F.col(payer).alias("payer"), F.col(payee).alias("payee"), at.alias("paid")).distinct().withColumn(
        "slot", F.floor(F.col("paid") / wait)), "payment-moves")
    # Money that reaches someone who never pays again goes no further, and nothing returns to someone never paid.
    onward = moves.join(moves.groupBy(F.col("payer").alias("payee")).agg(F.max("paid").alias("last_paid")), "payee").filter("last_paid > paid")
    onward = onward.join(moves.groupBy(F.col("payee").alias("payer")).agg(F.max("paid").alias("last_got")), "payer").filter("last_got > paid")
    reached = materialize(onward.select(F.col("payer").alias("home"), F.col("payee").alias("first"), F.col("paid").alias("begun"),
                                        F.col("payee").alias("handle"), F.col("paid").alias("at")), "loop-steps")
    levels, returns, hops = [], [], 1
    while not reached.isEmpty():
        hops += 1
        levels.append(reached)
        slot = F.floor(F.col("at") / wait)
        steps = reached.select("*", F.explode(F.array(slot, slot + 1)).alias("slot")).join(
            moves.withColumnRenamed("payer", "handle"), ["handle", "slot"]).filter((F.col("paid") > F.col("at")) & (F.col("paid") <= F.col("begun") + wait))
        arrived = materialize(steps.groupBy(*_START, F.col("payee").alias("handle")).agg(F.min("paid").alias("at")), "loop-arrivals")
        returns.append(arrived.filter("handle = home").select(*_START, F.lit(hops).alias("hops"), "at"))
        known = reduce(DataFrame.union, levels).groupBy(*_START, "handle").agg(F.min("at").alias("earlier"))
        reached = materialize(arrived.filter("handle <> home").join(known, [*_START, "handle"], "left").filter(
            "earlier is null or at < earlier").select(*_START, "handle", "at"), "loop-steps")
    if not returns:
        return rows.limit(0).select("*", F.lit(0).alias("hops"), F.col(time).alias("returned_at"))
    loops = reduce(DataFrame.union, returns).groupBy(*_START).agg(F.min("hops").alias("hops"), F.timestamp_micros(F.min("at")).alias("returned_at"))
    met = (F.col("home") == F.col(payer)) & (F.col("first") == F.col(payee)) & (F.col("begun") == at)
    return rows.join(loops, met).drop(*_START)
