"""Secret scanning over every version of every file, remembering what was scanned.

A text is known by its SHA-256 digest. A ledger in shared storage holds one row
per digest and rule version with the places found, also when there are none. A
scan reads only texts that the ledger lacks for some current rule, each once
however many paths hold it, and applies only the missing rules. Findings then
join back to all paths. One scan adds one complete folder to the ledger, so a
scan that dies leaves nothing half-recorded and is simply run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.llm.spans import pattern_spans
from kosha.sources.sinks import materialize
from kosha.sources.workspace import is_complete, list_subfolders

LEDGER = "blob string, rule string, version int, spans array<struct<start:int,stop:int>>"


@dataclass(frozen=True)
class Rule:
    """A secret's pattern. ``hint`` is a cheaper pattern that every match contains; ``keep`` judges a whole match.

    Raise ``version`` with any change, so that texts already scanned are scanned again by this rule.
    """

    name: str
    version: int
    pattern: str
    hint: str
    keep: Callable[[Column], Column] | None = None

    def spans(self, text: Column) -> Column:
        found = pattern_spans(text, self.pattern)
        if self.keep:
            found = F.filter(found, lambda s: self.keep(s["value"]))
        places = F.transform(found, lambda s: F.struct(s["start"], s["stop"]))
        return F.when(text.rlike(self.hint), places).otherwise(F.array().cast("array<struct<start:int,stop:int>>"))


_ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    Rule("assign", 1, _ASSIGN, r"(?i:passw(?:or)?d|secret|token|api_?key)",
         lambda value: F.length(F.regexp_extract(value, _ASSIGN, 2)) >= 12),
    Rule("access", 1, "AKIA[A-Z0-9]{14,}", "AKIA[A-Z0-9]{14}"),
    Rule("hex", 1, "[0-9a-f]{16,}", "[0-9a-f]{16}"),
    Rule("private_key", 1, "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", "PRIVATE KEY-----"),
)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """All completed scans of a ledger folder; an absent folder is an empty ledger."""
    scans = [f"{ledger}/{name}" for name in list_subfolders(spark, ledger) if is_complete(spark, f"{ledger}/{name}")]
    return spark.read.schema(LEDGER).parquet(*scans) if scans else spark.createDataFrame([], LEDGER)


def scan_history(versions: DataFrame, ledger: str, path_col: str = "path", text_col: str = "text",
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """``(path, spans)`` for each row of ``versions``, scanning only what ``ledger`` has not seen.

    ``versions`` has a row per path and historical version; other columns are ignored. ``spans`` is an array of
    (start, kind_no, stop, kind), ordered by start and then by the order of ``rules``; offsets are code points and
    ``stop`` is exclusive. A null text counts as empty. Null and repeated paths are kept, one result row each.
    """
    spark = versions.sparkSession
    texts = versions.select(F.col(path_col).alias("path"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .withColumn("blob", F.sha2("text", 256))
    paths = materialize(texts.select("path", "blob"), "blob-paths")
    current = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version")) for r in rules])
    seen = read_ledger(spark, ledger).groupBy("blob").agg(F.collect_set(F.struct("rule", "version")).alias("seen"))
    unseen = paths.groupBy("blob").agg(F.min("path").alias("path")).join(seen, "blob", "left").select(
        "blob", "path", F.transform(F.array_except(current, F.coalesce("seen", F.array().cast(
            "array<struct<rule:string,version:int>>"))), lambda r: r["rule"]).alias("missing")).filter("size(missing) > 0")

    one = texts.alias("t").join(unseen.alias("u"), F.col("t.path").eqNullSafe(F.col("u.path"))
                                & (F.col("t.blob") == F.col("u.blob"))).select("t.blob", "t.text", "u.missing")
    results = F.array(*[F.when(F.array_contains("missing", r.name), F.struct(
        F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"), r.spans(F.col("text")).alias("spans")))
        for r in rules])
    one.select("blob", F.explode(F.array_compact(results)).alias("r")).select("blob", "r.*") \
        .write.parquet(f"{ledger}/scan-{uuid.uuid4().hex}")

    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.name, i)])
    valid = F.array_contains(current, F.struct(F.col("rule"), F.col("version")))
    found = read_ledger(spark, ledger).filter(valid & (F.size("spans") > 0)).select(
        "blob", F.transform("spans", lambda s: F.struct(
            s["start"].alias("start"), order[F.col("rule")].alias("kind_no"), s["stop"].alias("stop"),
            F.col("rule").alias("kind"))).alias("spans"))
    # Written down, so that the join below can split a text that very many paths hold.
    by_blob = materialize(found.groupBy("blob").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans")), "blob-findings")
    none = F.array().cast("array<struct<start:int,kind_no:int,stop:int,kind:string>>")
    return paths.join(by_blob, "blob", "left").select(
        F.col("path").alias(path_col), F.coalesce("spans", none).alias("spans"))
