"""Streaming ingest of landed feed files into bronze ATM, UPI and alert tables.

Files are read as they land, one CSV stream per header layout (a CSV read
over mixed layouts would silently misplace columns), every column as text.
A file's path below its layout folder is its ``source_file`` and its
modification time its landing time ``file_time``. Each micro-batch resolves its
lines once (persisted, since four sinks read them) and appends to merge-on-read
tables, so a restart or a re-delivered file converges to the batch result.
No watermark: late files are processed like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kosha import config
from kosha.operators import ingest
from kosha.operators.ingest import ALERT_COLUMNS, BRONZE_COLUMNS
from kosha.sources.landing import landed_lines
from kosha.sources.tables import ensure_utc
from kosha.streaming.upsert_log import BatchLog, UpsertLog


class FileIngestSinks:
    """Bronze tables written by the file-ingest stream under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.bronze = UpsertLog(f"{self.root}/bronze_transactions", ["txn_type", "id"], ingest.BRONZE_ORDER)
        self.alerts = UpsertLog(f"{self.root}/bronze_alerts", ["id"], F.struct("file_time", "sourceFile", "amount"))
        self.rejects = BatchLog(f"{self.root}/rejects")
        self.metrics = BatchLog(f"{self.root}/ingest_metrics")

    def process(self, lines: DataFrame, batch_id: int, now: Column) -> None:
        resolved = ingest.resolve_lines(lines, now).persist()
        try:
            self.bronze.append(ingest.bronze_transactions(resolved, keep_digest=True), batch_id)
            self.alerts.append(ingest.batch_alerts(resolved, keep_file_time=True), batch_id)
            self.rejects.append(ingest.reject_rows(resolved), batch_id)
            self.metrics.append(ingest.ingest_metrics(resolved), batch_id)
        finally:
            resolved.unpersist()

    def bronze_state(self, spark: SparkSession) -> DataFrame | None:
        state = self.bronze.current(spark)
        return None if state is None else state.select(*BRONZE_COLUMNS)

    def alert_state(self, spark: SparkSession) -> DataFrame | None:
        state = self.alerts.current(spark)
        return None if state is None else state.select(*ALERT_COLUMNS)


def start_line_ingest(lines: DataFrame, sinks_root: str, checkpoint: str, now: str = config.DEFAULT_RUN_TIME,
                      available_now: bool = True) -> StreamingQuery:
    """Ingest a stream of feed lines in the raw layout; with ``available_now`` it stops after the lines present."""
    ensure_utc(lines.sparkSession)
    sinks = FileIngestSinks(sinks_root)
    now_col = F.lit(now).cast("timestamp")
    writer = lines.writeStream.foreachBatch(lambda df, batch_id: sinks.process(df, batch_id, now_col)) \
        .option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_file_ingest(spark: SparkSession, landing: str, sinks_root: str, checkpoint: str,
                      now: str = config.DEFAULT_RUN_TIME, max_files_per_trigger: int = 50,
                      available_now: bool = True) -> StreamingQuery:
    """Ingest CSV files as they land under ``landing``."""
    ensure_utc(spark)
    return start_line_ingest(landed_lines(spark, landing, max_files_per_trigger=max_files_per_trigger), sinks_root, checkpoint,
                             now, available_now)
