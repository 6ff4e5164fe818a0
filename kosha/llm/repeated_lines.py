"""Removal of lines that many documents repeat, found with an index that grows batch by batch.

The index holds a key for each line, with the number of documents that have it and the last of them, in sorted runs.
A new batch is anti-joined with each run, to leave out what the run has settled: lines that are known to be repeated and
whose last document the batch cannot change. The rest becomes a run of its own. When ``FAN_IN`` runs of one level have
gathered they are merged into one of the next level, so that a batch meets few runs however many came before it. Runs are
bucketed and sorted tables, which joins read in place.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.sources.sinks import materialize
from kosha.sources.workspace import is_complete, list_subfolders, new_run_folder

FAN_IN = 4
_WHITE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


@dataclass(frozen=True)
class Run:
    """The merged keys of batches ``first`` to ``last``."""

    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        return f"run-{self.first:06d}-{self.last:06d}-{self.buckets}"

    @property
    def width(self) -> int:
        return self.last - self.first + 1


class LineIndex:
    """Line keys of all batches added so far, under ``root`` in shared storage. A later session can go on with it.

    ``kind`` is the SQL type of document ids. An interrupted batch leaves nothing behind that counts; add it again.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str, least_docs: int = 3):
        self.spark, self.root, self.least_docs = spark, root.rstrip("/"), least_docs
        self._schema = f"line bigint, docs bigint, last {kind}"
        # As many as a shuffle has partitions, so that each task of an aggregate by line writes whole buckets.
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def runs(self) -> list[Run]:
        """Complete runs in order, without those that a merged one covers."""
        found = [Run(*map(int, name.split("-")[1:])) for name in list_subfolders(self.spark, self.root)
                 if name.startswith("run-") and is_complete(self.spark, f"{self.root}/{name}")]
        out: list[Run] = []
        for run in sorted(found, key=lambda r: (r.first, -r.last)):
            if not out or run.first > out[-1].last:
                out.append(run)
        return out

    def _table(self, run: Run) -> str:
        return "line_run_" + hashlib.md5(f"{self.root}/{run.name}".encode()).hexdigest()

    def read(self, run: Run) -> DataFrame:
        """``(line, docs, last)``, bucketed by line."""
        table = self._table(run)
        if not self.spark.catalog.tableExists(table):
            self.spark.sql(f"CREATE TABLE {table} ({self._schema}) USING parquet CLUSTERED BY (line) "
                           f"SORTED BY (line) INTO {run.buckets} BUCKETS LOCATION '{self.root}/{run.name}'")
        return self.spark.table(table)

    def _write(self, keys: DataFrame, first: int, last: int) -> None:
        run = Run(first, last, self.buckets)
        keys.write.mode("overwrite").format("parquet").bucketBy(run.buckets, "line").sortBy("line").option(
            "path", f"{self.root}/{run.name}").saveAsTable(self._table(run))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``(line, doc)`` rows. A document's lines must come in one batch; repeated rows count once."""
        runs = self.runs()
        keys = lines.select("line", "doc").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("last"))
        for run in runs:
            settled = self.read(run).filter(F.col("docs") >= self.least_docs).select(
                F.col("line").alias("old_line"), F.col("last").alias("old_last"))
            keys = keys.join(settled, (F.col("line") == F.col("old_line")) & (F.col("last") <= F.col("old_last")), "left_anti")
        number = runs[-1].last + 1 if runs else 0
        self._write(keys, number, number)
        runs = self.runs()
        while len(runs) >= FAN_IN and len({r.width for r in runs[-FAN_IN:]}) == 1:
            self._write(self._merged(runs[-FAN_IN:]), runs[-FAN_IN].first, runs[-1].last)
            runs = self.runs()

    def _merged(self, runs: list[Run]) -> DataFrame:
        # Read as plain files: a union of bucketed tables would not bring a line's rows into one partition.
        return self.spark.read.schema(self._schema).parquet(*[f"{self.root}/{r.name}" for r in runs]).groupBy("line").agg(
            F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def repeated(self) -> DataFrame:
        """``(line, last)`` of the lines in at least ``least_docs`` documents, with the greatest id among them."""
        return self._merged(self.runs()).filter(F.col("docs") >= self.least_docs).select("line", "last")


def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines of the given numbers."""
    def cut(text: str, numbers: np.ndarray) -> str:
        lines = np.array(text.split("\n"), dtype=object)
        return "\n".join(np.delete(lines, numbers))
    return pa.array([cut(t.as_py() or "", d.values.to_numpy()) if d.is_valid else t.as_py() or ""
                     for t, d in zip(texts, dropped, strict=True)], pa.string())


def drop_repeated_lines(docs: DataFrame, batch: Column, id_col: str = "doc_id", text_col: str = "text", least_docs: int = 3,
                        least_chars: int = 20, index_folder: str | None = None) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text``: the text without lines that other documents repeat.

    Lines end at line feeds and are compared without white space at both ends and with A-Z in lower case. A line of at
    least ``least_chars`` characters that ``least_docs`` documents hold stays only in the one with the greatest id, there
    each time it occurs. ``batch`` tells in which batch a document comes, lowest first; the result does not depend on it, but
    feeding greater ids first keeps the index small. A document's rows must share a batch. ``index_folder`` may hold the
    index of earlier documents, whose lines count as well.

    A null or empty text has one empty line. Rows with one id are one document; null ids are one more, below all others.
    Input columns named like an added one are replaced. Lines are known by 64-bit hashes.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("text_key"), batch.alias("batch"),
                         F.posexplode(F.split(lower_ascii(text), "\n", -1)).alias("at", "line"))
    trimmed = F.btrim("line", F.lit(_WHITE))
    folder = new_run_folder(spark, "document-lines")
    source.filter(F.length(trimmed) >= least_chars).withColumn("line", F.xxhash64(trimmed)).write.partitionBy("batch").parquet(folder)
    lines = spark.read.schema(f"doc {docs.schema[id_col].dataType.simpleString()}, text_key long, at int, line long, batch "
                              f"{docs.select(batch.alias('b')).schema['b'].dataType.simpleString()}").parquet(folder)

    index = LineIndex(spark, index_folder or new_run_folder(spark, "line-index"), docs.schema[id_col].dataType.simpleString(), least_docs)
    for row in lines.select("batch").distinct().orderBy("batch").collect():
        index.add(lines.filter(F.col("batch").eqNullSafe(row.batch)))
    if not index.runs():
        dropped = lines.select("doc", "text_key", F.array("at").alias("numbers"))
    else:
        dropped = lines.join(index.repeated(), "line").filter(~F.col("doc").eqNullSafe(F.col("last"))).groupBy(
            "doc", "text_key").agg(F.collect_set("at").alias("numbers"))
    dropped = materialize(dropped, "dropped-lines")

    cut = F.arrow_udf(_without_lines, "string")
    added = ("n_lines", "n_dropped", "kept_text")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]).alias("row"),
                       F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
    # Most documents lose some line, so what is dropped grows with the texts: sorted at any size, never sent whole to every task.
    return rows.join(dropped.hint("merge"), F.col("id").eqNullSafe(F.col("doc")) & (F.col("key") == F.col("text_key")), "left").select(
        "row.*", (F.regexp_count("text", F.lit("\n")) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("numbers"), F.lit(0)).cast("long").alias("n_dropped"), cut("text", "numbers").alias("kept_text"))
