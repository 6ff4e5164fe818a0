"""Fraud risk that spreads between customers who share devices or accounts.

A customer's score is half their own and half the weighted average of their devices and accounts; a device's or account's
is the weighted average of its customers. Written as s = b + M s with a non-negative M, the solution is the sum of b, M b,
M M b and so on. Each round of the search adds one term. Terms never grow, and once every customer's term is at most r
times the one before, with r below 1, all that is still to come is at most r / (1 - r) times the last term: so the search
ends exactly when the accuracy asked for is reached.

Most devices and accounts belong to one customer and only hand the score back. They are solved for beforehand, which leaves
the rounds with those that are really shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha.sources.sinks import materialize


def _shared_links(links: DataFrame) -> DataFrame:
    """``(customer, place, out, back)`` for shared places: M is made of both factors, one for each way."""
    totals = links.groupBy("place").agg(F.sum("weight").alias("place_weight"), F.count(F.lit(1)).alias("holders"))
    both = materialize(links.join(totals, "place"), "risk-links")
    own = both.groupBy("customer").agg(F.sum("weight").alias("all_weight"), F.sum(F.when(F.col("holders") == 1, F.col("weight")).otherwise(0)).alias("alone"))
    # A place of one customer has that customer's score, so it moves to the left of the equation.
    rest = 2 * F.col("all_weight") - F.col("alone")
    return materialize(both.filter("holders > 1").join(own, "customer").select(
        "customer", "place", (F.col("weight") / F.col("place_weight")).alias("out"), (F.col("weight") / rest).alias("back"),
        (F.col("all_weight") / rest).alias("start")), "shared-risk-links")


def network_scores(own: DataFrame, links: DataFrame, accuracy: float = 5e-5) -> DataFrame:
    """``(customer, own_score, network_score)`` for every customer of ``own`` or ``links``.

    ``own`` has distinct ``(customer, own_score)`` rows, null scores counting as 0; ``links`` has ``(customer, place, weight)``
    with one row for each pair, no nulls and weights above 0. Each network score is within ``accuracy`` of the solution, as a
    share of its value. Customers who share no place keep their own score.
    """
    customers = materialize(own.select("customer", "own_score").unionByName(links.select("customer", F.lit(None).cast("double").alias("own_score"))).groupBy(
        "customer").agg(F.coalesce(F.max("own_score"), F.lit(0.0)).alias("own_score")), "risk-customers")
    shared = _shared_links(links)
    start = shared.groupBy("customer").agg(F.first("start").alias("start")).join(customers, "customer")
    scores = materialize(start.select("customer", (F.col("start") * F.col("own_score")).alias("term")).withColumn("score", F.col("term")), "risk-scores")
    while True:
        places = shared.join(scores.filter("term > 0").select("customer", "term"), "customer").groupBy("place").agg(
            F.sum(F.col("out") * F.col("term")).alias("average"))
        terms = shared.join(places, "place").groupBy("customer").agg(F.sum(F.col("back") * F.col("average")).alias("next"))
        step = F.coalesce("next", F.lit(0.0))
        scores = materialize(scores.join(terms, "customer", "left").select(
            "customer", step.alias("term"), (F.col("score") + step).alias("score"),
            F.when(step > 0, F.when(F.col("term") > 0, step / F.col("term")).otherwise(F.lit(float("inf")))).alias("ratio")), "risk-scores")
        ratio, last = scores.agg(F.max("ratio"), F.max(F.when(F.col("term") > 0, F.col("term") / F.col("score")))).first()
        if last is None or (ratio < 1 and last * ratio / (1 - ratio) <= accuracy):
            break
    return customers.join(scores.select("customer", "score"), "customer", "left").select(
        "customer", "own_score", F.least(F.coalesce("score", "own_score"), F.lit(100.0)).alias("network_score"))
