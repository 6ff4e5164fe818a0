"""Sequences of customer activity that often come before an event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha.functions.parsing import category
from kosha.functions.sequence import running_totals
from kosha.sources.sinks import materialize


def patterns_before(moments: DataFrame, activity: DataFrame, days: int = 7, earlier_days: int = 28, least: int = 5,
                    least_share: float = 0.01) -> DataFrame:
    """Patterns of activity types in the ``days`` before each customer's moment, and how many showed them ``earlier_days`` before.

    ``moments`` has one ``moment`` per ``CustomerID``. A pattern is shown if its types occur in order, gaps allowed; it is
    returned if at least ``least`` customers and ``least_share`` of them all show it. Patterns grow by one type per
    round. Only the earliest place where a pattern can end is kept per customer, as all longer ones can start from it.
    So rounds join and count plain rows, and neither a long history nor a long pattern has to fit a task.
    """
    moments = materialize(moments, "pattern-moments")
    needed = max(least, moments.count() * least_share)
    at, kind = F.col("ActivityAtUtc"), category(F.col("ActivityType"))
    since = lambda n: F.col("moment") - F.make_dt_interval(F.lit(n))
    period = F.when((at >= since(days)) & (at < F.col("moment")), "before").when(
        (at >= since(days + earlier_days)) & (at < since(earlier_days)), "ordinary")
    rows = activity.join(moments, "CustomerID").select("CustomerID", period.alias("period"), kind.alias("kind"), at.alias("at"), "ActivityKey").filter(
        "period is not null and kind <> ''")
    events = materialize(running_totals(rows, ["CustomerID", "period"], ["at", "ActivityKey", "kind"], seq_name="place").select(
        "CustomerID", "period", "kind", "place"), "pattern-events")
    ends = events.groupBy("CustomerID", "period", F.col("kind").alias("pattern")).agg(F.min("place").alias("end"))
    found = None
    while True:
        ends = materialize(ends, "pattern-ends")
        in_period = lambda p: F.count_if(F.col("period") == p)
        common = materialize(ends.groupBy("pattern").agg(in_period("before").alias("before_fraud"), in_period("ordinary").alias("ordinary_week")).filter(
            F.col("before_fraud") >= needed), "common-patterns")
        found = common if found is None else found.unionByName(common)
        if common.isEmpty():
            return found
        ends = ends.join(common.select("pattern"), "pattern").join(events, ["CustomerID", "period"]).filter("place > end").groupBy(
            "CustomerID", "period", F.concat_ws(" > ", "pattern", "kind").alias("pattern")).agg(F.min("place").alias("end"))
