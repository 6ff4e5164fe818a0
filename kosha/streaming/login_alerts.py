"""Alerts for logins from a device type or city that is new for the customer.

A login raises an alert if it is the customer's first with its device type (or
city) but not the first with any known one. So the stream only has to keep the
earliest login for each customer and value; late rows simply replace a later
first, and the order of arrival makes no difference to the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kosha import config
from kosha.functions.parsing import category, trim_spaces
from kosha.operators.upsert import keyed_upsert
from kosha.sources.tables import ensure_utc
from kosha.streaming.upsert_log import UpsertLog

COLUMNS = ("ActivityKey", "CustomerID", "ActivityAtUtc", "DeviceType", "LocationCity")
_KEYS = ["CustomerID", "kind", "value"]


def _earliest() -> Column:
    """Greatest for the earliest login, then for the lowest key."""
    return F.struct(-F.unix_micros("ActivityAtUtc"), -F.col("ActivityKey"))


def first_logins(activity: DataFrame) -> DataFrame:
    """The earliest login for each customer and known device type, and for each customer and known city."""
    logins = activity.filter(category(F.col("ActivityType")) == config.LOGIN_TYPE).select(*COLUMNS)
    seen = F.array(*[F.struct(F.lit(c).alias("kind"), F.upper(trim_spaces(F.col(c))).alias("value")) for c in COLUMNS[3:]])
    rows = logins.select("*", F.explode(seen).alias("s")).select(*COLUMNS, "s.kind", "s.value").filter("value <> ''")
    return keyed_upsert(rows, _KEYS, _earliest())


def new_place_alerts(firsts: DataFrame) -> DataFrame:
    """Alerts from the earliest logins per customer and value."""
    start = firsts.groupBy("CustomerID", "kind").agg(F.max_by("ActivityKey", _earliest()).alias("start"))
    new = firsts.alias("f").join(start.alias("s"), F.col("f.CustomerID").eqNullSafe(F.col("s.CustomerID"))
                                 & (F.col("f.kind") == F.col("s.kind"))).filter("ActivityKey <> start").select("f.*")
    return new.groupBy(*COLUMNS).agg(*[F.max(F.col("kind") == c).alias(name) for c, name in (
        ("DeviceType", "new_device"), ("LocationCity", "new_city"))])


class LoginSinks:
    """The table of earliest logins under ``root``."""

    def __init__(self, root: str):
        self.firsts = UpsertLog(f"{root.rstrip('/')}/first_logins", _KEYS, _earliest())

    def process(self, activity: DataFrame, batch_id: int) -> None:
        self.firsts.append(first_logins(activity), batch_id)

    def alerts(self, spark: SparkSession) -> DataFrame | None:
        state = self.firsts.current(spark)
        return None if state is None else new_place_alerts(state)


def start_login_alerts(activity: DataFrame, sinks_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follow a stream of customer activity."""
    ensure_utc(activity.sparkSession)
    writer = activity.writeStream.foreachBatch(LoginSinks(sinks_root).process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
