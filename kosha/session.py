"""Session settings the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "kosha", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the zone pinned to UTC and adaptive execution on.

    On a cluster leave ``master`` and ``shuffle_partitions`` unset to keep the cluster's settings; AQE coalesces small
    partitions and splits skewed join partitions at run time.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
