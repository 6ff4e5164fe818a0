"""Writers for lake tables, warehouse tables and message queues.

Plain Parquet has no transaction log and rejects ``MERGE INTO``, and overwriting
a path that the same plan reads destroys the data. Tables that change are
therefore kept as numbered versions, each a complete folder with a
``_SUCCESS`` marker; readers take the newest complete version. A retried
write of a version that already completed is skipped, which makes every
writer idempotent per version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kosha.sources.workspace import is_complete, list_subfolders, new_run_folder


def table_overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace a lake table in full."""
    w = df.write.format(fmt).mode("overwrite")
    if fmt == "parquet":
        w = w.option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def widen_schema(df: DataFrame, old_schema: StructType) -> DataFrame:
    """Rows of ``df`` with the old table's columns kept (NULL) and new ones appended."""
    spark = df.sparkSession
    empty = spark.createDataFrame([], old_schema)
    return empty.unionByName(df, allowMissingColumns=True)


def table_overwrite_merge_schema(df: DataFrame, path: str, old_schema: StructType, fmt: str = "parquet") -> None:
    """Replace the rows of a table and widen its schema, as a schema-merging overwrite does."""
    table_overwrite(widen_schema(df, old_schema), path, fmt)


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Drop, recreate and load a warehouse table over JDBC."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def warehouse_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole warehouse table over JDBC."""
    return spark.read.jdbc(url, table, properties=properties or {})


def json_messages(df: DataFrame) -> DataFrame:
    """One JSON text per row, keeping NULL fields rather than omitting them."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))


def publish_json_messages(df: DataFrame, path: str) -> None:
    """Append each row as one JSON message to a queue folder (one message per line)."""
    json_messages(df).write.mode("append").text(path)


def publish_json_array(df: DataFrame, path: str) -> None:
    """Publish the rows as one JSON array message, replacing what ``path`` held.

    A retried batch therefore publishes once. An empty frame publishes nothing. The array is made in one task, so
    the caller keeps batches to a size that subscribers take as one message.
    """
    if not df.isEmpty():
        rows = F.collect_list(F.struct(*[F.col(c) for c in df.columns]))
        df.agg(F.to_json(rows, {"ignoreNullFields": "false"}).alias("value")).write.mode("overwrite").text(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh folder of the shared checkpoint
    location and return a frame reading it back.

    Used where several branches of a plan read the same expensive result, and
    to cut lineage: columnar Parquet is far cheaper to write and scan than a
    serialised RDD checkpoint of wide rows.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def load_table(df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` of a new run and return its rows as stored.

    Every run loads into a folder of its own, so a load never reads what it replaces and a failed one leaves the
    tables of earlier runs as they were.
    """
    path = f"{new_run_folder(df.sparkSession, 'load')}/{name}"
    table_overwrite(df, path)
    return df.sparkSession.read.parquet(path)


# Versioned tables -----------------------------------------------------------------


def version_folder(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions of a versioned table, ascending."""
    out = []
    for name in list_subfolders(spark, root):
        if name.startswith("v=") and is_complete(spark, f"{root.rstrip('/')}/{name}"):
            out.append(int(name[2:]))
    return out


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    vs = [v for v in versions(spark, root) if before is None or v < before]
    return vs[-1] if vs else None


def read_latest(spark: SparkSession, root: str, schema: StructType | None = None, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a versioned table, or ``None`` when it has none."""
    v = latest_version(spark, root, before)
    if v is None:
        if schema is None:
            return None
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version_folder(root, v))


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write one version unless it is already complete; return its folder."""
    spark = df.sparkSession
    folder = version_folder(root, version)
    if not is_complete(spark, folder):
        df.write.mode("overwrite").parquet(folder)
    return folder
