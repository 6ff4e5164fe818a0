"""Readers for the lakehouse's raw tables and for lake tables addressed by path."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw text columns a feed line may carry, in the order bronze publishes them.
# ``Amount`` is renamed ``amount_text`` on read: bronze overwrites ``Amount``
# with the resolved number, and Spark column names ignore case.
RAW_COLUMNS = (
    "TransactionID", "TxnID", "EventID", "CustomerID", "AccountNumber", "ATMID",
    "PayerUPI", "PayeeUPI", "DeviceID", "Location", "GeoLocation", "TransactionAmount",
    "amount_text", "TxnAmount", "TransactionType", "TxnType", "Status", "TransactionTime",
    "TxnTimestamp", "BeneficiaryAccount", "Remarks",
)

FEED_TABLES = ("atm_rows", "upi_rows", "other_rows")


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: every date in the lake is a UTC calendar date."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table of a lakehouse folder."""
    return spark.read.parquet(table_path(folder, name))


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the current contents of a lake table."""
    return spark.read.format(fmt).load(path)


def conform_feed(df: DataFrame) -> DataFrame:
    """Give one feed's lines the full raw layout: every raw column, NULL where absent."""
    if "Amount" in df.columns:
        df = df.withColumnRenamed("Amount", "amount_text")
    cols = [F.col("source_file"), F.col("file_time")] + [
        (F.col(c) if c in df.columns else F.lit(None)).cast("string").alias(c) for c in RAW_COLUMNS
    ]
    return df.select(*cols)


def feed_lines(spark: SparkSession, folder: str, tables: tuple[str, ...] = FEED_TABLES) -> DataFrame:
    """All landed feed lines of a folder in one raw layout.

    The table a line sits in says nothing about its channel: the channel comes
    from the file name, so the feeds are simply stacked.
    """
    parts = [conform_feed(read_table(spark, folder, t)) for t in tables]
    return reduce(lambda a, b: a.unionByName(b), parts)
