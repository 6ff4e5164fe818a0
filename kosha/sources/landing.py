"""Landed feed files: CSVs under ``<landing>/<layout>/<blob path>``, read by header name.

One read per header layout, every column as text: a single CSV read over
files with different column orders would silently put values in the wrong
columns, and ``enforceSchema`` off makes a header that does not match its
layout fail instead. A file's path below its layout folder is its
``source_file``; its modification time is its landing time ``file_time``.
The same reader serves batch jobs and streams.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kosha.sources.tables import conform_feed

# Header layouts of the landed feeds (column names as the CSV headers carry them).
FEED_LAYOUTS = {
    "atm": ("TransactionID", "CustomerID", "AccountNumber", "ATMID", "TransactionAmount", "TransactionType",
            "Status", "Location", "TransactionTime"),
    "upi": ("TxnID", "EventID", "CustomerID", "AccountNumber", "PayerUPI", "PayeeUPI", "DeviceID", "GeoLocation",
            "Amount", "TxnType", "Status", "TxnTimestamp"),
    "other": ("TransactionID", "TxnID", "EventID", "CustomerID", "AccountNumber", "BeneficiaryAccount",
              "TransactionAmount", "Amount", "TxnAmount", "TxnType", "Status", "TxnTimestamp", "Remarks"),
}


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString()).rstrip("/")


def _relative_path(file_path: Column, root_uri: str) -> Column:
    rel = F.substring(file_path, len(root_uri) + 2, 1 << 20)
    # Paths arrive percent-encoded; a literal '+' must survive the decoding.
    return F.url_decode(F.replace(rel, F.lit("+"), F.lit("%2B")))


def _read_layout(spark: SparkSession, root: str, cols: tuple[str, ...], stream: bool,
                 max_files_per_trigger: int) -> DataFrame:
    schema = StructType([StructField(c, StringType()) for c in cols])
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.schema(schema)
        .option("header", True).option("enforceSchema", False).option("escape", '"')
        .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    )
    if stream:
        # Files land late (re-sent or delayed feeds); never age them out.
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", "36500d")
    df = reader.csv(root)
    return conform_feed(df.withColumns({
        "source_file": _relative_path(F.col("_metadata.file_path"), _qualified(spark, root)),
        "file_time": F.col("_metadata.file_modification_time"),
    }))


def landed_lines(spark: SparkSession, landing: str, layouts: dict[str, tuple[str, ...]] = FEED_LAYOUTS,
                 stream: bool = True, max_files_per_trigger: int = 50) -> DataFrame:
    """Landed feed lines in the raw layout, as a stream or as a batch read.

    Every layout folder must exist (it may be empty).
    """
    parts = [_read_layout(spark, f"{landing.rstrip('/')}/{layout}", cols, stream, max_files_per_trigger)
             for layout, cols in layouts.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def csv_txn_scan(spark: SparkSession, landing: str, layouts: dict[str, tuple[str, ...]] = FEED_LAYOUTS) -> DataFrame:
    """Batch read of every landed feed file."""
    return landed_lines(spark, landing, layouts, stream=False)
