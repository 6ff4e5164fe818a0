"""Approximate aggregates for screening at scale: mergeable sketches, built per
task and combined, so no group's raw values are ever gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def distinct_estimate(df: DataFrame, group: str, value: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct ``value`` per ``group`` with an HLL sketch.

    The sketch keeps exact coupons while a group's set is small, so counts of
    a few devices come out exact; with ``lg_config_k`` 14 larger counts have a
    relative standard error of about 0.8%. Groups with no value get 0. The
    sketch skips empty texts, so values are prefixed to count them too.
    """
    agg = df.groupBy(group).agg(F.hll_sketch_agg(F.concat(F.lit("="), value), lg_config_k).alias("_s"), F.count(value).alias("_n"))
    est = F.when(F.col("_n") == 0, F.lit(0)).otherwise(F.hll_sketch_estimate("_s"))
    return agg.select(group, est.cast("long").alias("estimate"))


def amount_quantiles(df: DataFrame, group: str, value: str, accuracy: int = 100000) -> DataFrame:
    """Approximate quantiles per group (Greenwald-Khanna summaries merged across tasks).

    Rank error is at most ``n / accuracy``; every returned value occurs in the input.
    """
    vals = df.filter(F.col(value).isNotNull())
    q = F.percentile_approx(value, list(QUANTILES), accuracy)
    agg = vals.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(group, "n", *[F.col("_q")[i].alias(name) for i, name in
                                    enumerate(("p50", "p90", "p99", "p999"))])


def heavy_hitters(df: DataFrame, value: str, support: float = 0.01, limit: int = 100) -> DataFrame:
    """Values occurring in at least ``support`` of the non-null rows, most frequent first.

    Counts are exact map-side combined aggregates (at most ``1 / support``
    values can qualify), and the report keeps the top ``limit``.
    """
    vals = df.filter(F.col(value).isNotNull())
    counts = vals.groupBy(value).agg(F.count(F.lit(1)).alias("count_estimate"))
    total = vals.count()
    return counts.filter(F.col("count_estimate") >= F.lit(support * total)).orderBy(
        F.desc("count_estimate"), F.asc(value)).limit(limit)
