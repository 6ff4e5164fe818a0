"""Tables maintained by streams: each micro-batch writes its rows as one folder.

A folder belongs to a query and a batch number. A retried batch replaces its own
folder, and a stream restarted with a new checkpoint, whose numbers begin again at
0, gets folders of its own, so neither loses or repeats rows.

Readers of a keyed table take the newest row per key (merge on read). Now and then
a batch also writes the table's state so far and, for each query, the last batch that
it covers; readers then start from there and never read more than that and the few
batches since.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from kosha.operators.upsert import keyed_upsert
from kosha.sources.workspace import is_complete, list_subfolders

BATCHES_PER_STATE = 20


def _query_id(spark: SparkSession) -> str:
    """The id of the streaming query whose batch is being processed; it lives as long as the checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


@dataclass
class BatchLog:
    """Rows appended by micro-batches under ``root``."""

    root: str

    def _queries(self, spark: SparkSession) -> list[str]:
        return [name for name in list_subfolders(spark, self.root) if name.startswith("query-")]

    def folder(self, spark: SparkSession, batch_id: int) -> str:
        """Where this query's batch is written. Queries are numbered in the order they first wrote."""
        known, own = self._queries(spark), _query_id(spark)
        name = next((q for q in known if q.endswith(own)), f"query-{len(known):06d}-{own}")
        return f"{self.root}/{name}/batch-{batch_id:012d}"

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.folder(df.sparkSession, batch_id))

    def folders(self, spark: SparkSession) -> list[str]:
        """Complete batches, oldest first."""
        found = [f"{self.root}/{q}/{b}" for q in self._queries(spark) for b in list_subfolders(spark, f"{self.root}/{q}")]
        return [f for f in found if "/batch-" in f and is_complete(spark, f)]

    def rows(self, spark: SparkSession) -> DataFrame | None:
        """Every row of every batch; None before the first."""
        folders = self.folders(spark)
        return spark.read.parquet(*folders) if folders else None

    def latest(self, spark: SparkSession) -> DataFrame | None:
        """The rows of the newest batch, for streams that write their complete result each time."""
        folders = self.folders(spark)
        return spark.read.parquet(folders[-1]) if folders else None


@dataclass
class UpsertLog(BatchLog):
    """A keyed table: the row with the greatest ``order`` counts for each key."""

    keys: Sequence[str]
    order: Column | str | Sequence[str]

    def _parts(self, spark: SparkSession, folders: Sequence[str]) -> list[str]:
        """The newest state and those of ``folders`` that it lacks."""
        states = [f"{self.root}/states/{s}" for s in list_subfolders(spark, f"{self.root}/states")]
        states = [s for s in states if is_complete(spark, f"{s}/covers")]
        if not states:
            return list(folders)
        # Queries may take turns, so what a state covers is told by query, not by the number of batches.
        covers = {r.query: r.batch for r in spark.read.parquet(f"{states[-1]}/covers").collect()}
        return [f"{states[-1]}/rows", *[f for f in folders if f.split("/")[-1] > covers.get(f.split("/")[-2], "")]]

    def append(self, df: DataFrame, batch_id: int) -> None:
        super().append(df, batch_id)
        spark = df.sparkSession
        folders = self.folders(spark)
        last = {f.split("/")[-2]: f for f in folders}
        # A query's last batch may still be retried, so a state covers only those before it.
        settled = [f for f in folders if f not in last.values()]
        state = f"{self.root}/states/after-{len(settled):012d}"
        if settled and len(settled) % BATCHES_PER_STATE == 0 and not is_complete(spark, f"{state}/covers"):
            rows = spark.read.parquet(*self._parts(spark, settled))
            keyed_upsert(rows, list(self.keys), self.order).write.mode("overwrite").parquet(f"{state}/rows")
            covers = {f.split("/")[-2]: f.split("/")[-1] for f in settled}
            spark.createDataFrame(list(covers.items()), "query string, batch string").coalesce(1).write.mode("overwrite").parquet(
                f"{state}/covers")

    def current(self, spark: SparkSession, but: int | None = None) -> DataFrame | None:
        """The table's state, without this query's batch ``but`` if given; None if there is no batch."""
        left_out = None if but is None else self.folder(spark, but)
        parts = [p for p in self._parts(spark, self.folders(spark)) if p != left_out]
        return keyed_upsert(spark.read.parquet(*parts), list(self.keys), self.order) if parts else None
