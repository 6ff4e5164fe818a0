"""People who are customers under several ids, found by probabilistic record linkage.

Customers are compared if they share an account, device or payment handle. A similar name in one city is no reason to compare:
namesakes are common, and picking pairs by their names would make names look like proof. Which features agree is counted over all compared pairs, and expectation maximisation learns from these counts how often each feature agrees
for one person and for two. Pairs that are very likely one person are joined into groups.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kosha.functions.sequence import running_totals
from kosha.operators.graphs import connected_components
from kosha.sources.sinks import materialize

#: Each feature with its number of levels, the highest being full agreement.
LEVELS = {"name": 3, "account": 2, "device": 2, "handle": 2, "city": 2}
_KINDS = ("account", "device", "handle")
_STRETCH = 1000


def fit_weights(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that each pattern of agreement is one person's.

    ``patterns`` has one column per feature of ``LEVELS``. Features are taken as independent within pairs of one person and
    within pairs of two. The search starts from names that mostly agree for one person and rarely for two.
    """
    same = np.where(patterns[:, 0] == 2, 0.9, np.where(patterns[:, 0] == 1, 0.3, 0.01)) * np.where(patterns[:, 1:].sum(axis=1) > 1, 1.0, 0.3)
    for _ in range(rounds):
        odds = np.zeros(len(patterns))
        for weight, sign in ((counts * same, 1), (counts * (1 - same), -1)):
            odds += sign * np.log(weight.sum() + 1e-9)
            for feature, levels in enumerate(LEVELS.values()):
                seen = np.bincount(patterns[:, feature], weight, levels) + 0.01
                odds += sign * np.log(seen / seen.sum())[patterns[:, feature]]
        same = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return same


def candidate_pairs(people: DataFrame, belongings: DataFrame, near: int) -> DataFrame:
    """Pairs of customers worth comparing: those who stand next to each other, by name, among all who share something.

    A name's copies stand in a row, so they are linked through each other however many share one device. Positions
    come from range slices, and the order is read in stretches that overlap by ``near`` customers, so no group is sorted or
    compared as a whole and hardly a row is copied.
    """
    shared = belongings.join(people.select("CustomerID", "name"), "CustomerID")
    placed = running_totals(shared, ["kind", "value"], ["name", "CustomerID"], seq_name="place")
    stretch = F.floor(F.col("place") / _STRETCH)
    both = F.when(F.col("place") % _STRETCH < near, F.array(stretch - 1, stretch)).otherwise(F.array(stretch))
    by_place = Window.partitionBy("kind", "value", "stretch").orderBy("place")
    after = F.array(*[F.lead("CustomerID", i).over(by_place) for i in range(1, near + 1)])
    return placed.select("kind", "value", "place", "CustomerID", F.explode(both).alias("stretch")).select(
        F.col("CustomerID").alias("left"), after.alias("after")).select("left", F.explode("after").alias("right")).dropna().select(
        F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right")).distinct()


def things_of_fewer(pairs: DataFrame, things: DataFrame) -> DataFrame:
    """Each pair with the things of the one, ``few``, who uses fewer of them; ``many`` is the other.

    Whatever two customers share is among these. A payment hub uses very many things and is compared with very many customers.
    """
    sizes = things.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("n"))
    sized = pairs.join(sizes.toDF("left", "left_n"), "left").join(sizes.toDF("right", "right_n"), "right")
    fewer = F.col("left_n") <= F.col("right_n")
    sides = sized.select("left", "right", F.when(fewer, F.col("left")).otherwise(F.col("right")).alias("few"),
                         F.when(fewer, F.col("right")).otherwise(F.col("left")).alias("many"))
    return sides.join(things.withColumnRenamed("CustomerID", "few"), "few")


def duplicate_customers(people: DataFrame, belongings: DataFrame, sure: float = 0.95, near: int = 5) -> DataFrame:
    """Every customer with ``PersonID``, the smallest id of the same person, and ``match_probability``, null for those without another id.

    ``people`` has one row per ``CustomerID`` with ``name`` and ``city``, which may be null; ``belongings`` says which ``value``
    of a ``kind`` (account, device or handle) each customer uses. Sharing things without a similar name, as families
    and fraud rings do, is not enough to be one person.
    """
    people = materialize(people, "people")
    # Most things have one user and say nothing about others.
    used = materialize(belongings.dropna().join(people.select("CustomerID"), "CustomerID").select("CustomerID", "kind", "value").distinct(), "belongings")
    several = used.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("users")).filter("users > 1").select("kind", "value")
    things = materialize(used.join(several, ["kind", "value"], "left_semi").select("CustomerID", "kind", "value"), "shared-belongings")
    pairs = materialize(candidate_pairs(people, things, near), "customer-pairs")
    common = things_of_fewer(pairs, things).join(
        things.withColumnRenamed("CustomerID", "many"), ["many", "kind", "value"]).groupBy("left", "right").agg(
        *[F.max((F.col("kind") == k).cast("int")).alias(k) for k in _KINDS])
    side = lambda name: people.select(F.col("CustomerID").alias(name), F.struct("name", "city").alias(name + "_is"))
    edits = F.levenshtein("left_is.name", "right_is.name")
    names = F.when(edits == 0, 2).when(edits <= F.length("left_is.name") / 5, 1).otherwise(0)
    compared = materialize(pairs.join(side("left"), "left").join(side("right"), "right").join(common, ["left", "right"], "left").select(
        "left", "right", names.alias("name"), *[F.coalesce(k, F.lit(0)).alias(k) for k in _KINDS],
        F.coalesce((F.col("left_is.city") == F.col("right_is.city")).cast("int"), F.lit(0)).alias("city")), "compared-customers")
    # At most one row per pattern of agreement, 48 in all.
    seen = compared.groupBy(*LEVELS).count().collect()
    alone = people.select("CustomerID", F.col("CustomerID").alias("PersonID"), F.lit(None).cast("double").alias("match_probability"))
    if not seen:
        return alone
    same = fit_weights(np.array([r[:-1] for r in seen]), np.array([r[-1] for r in seen], dtype=float))
    weights = people.sparkSession.createDataFrame([(*r[:-1], float(p)) for r, p in zip(seen, same, strict=True) if p >= sure and r["name"] > 0],
                                                  ", ".join(f"{f} int" for f in LEVELS) + ", probability double")
    matches = materialize(compared.join(F.broadcast(weights), list(LEVELS)).select("left", "right", "probability"), "same-person")
    persons = connected_components(matches, "left", "right")
    best = matches.select(F.explode(F.array("left", "right")).alias("node"), "probability").groupBy("node").agg(F.max("probability").alias("probability"))
    return people.select("CustomerID").join(persons.join(best, "node"), F.col("CustomerID") == F.col("node"), "left").select(
        "CustomerID", F.coalesce("component", "CustomerID").alias("PersonID"), F.col("probability").alias("match_probability"))
