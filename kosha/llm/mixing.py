"""Mixing sources to target weights by cutting randomly ordered texts at exact word budgets.

Every document gets a random but repeatable key, the hash of its id. Within each
source the key's range is dealt into slices; sums of words per slice, added up
along the range, show in which slice the source's budget ends. Only the documents
of that slice are sorted and summed one by one to find the exact cut. Applying a
cut needs one small row per source, so texts are read in place and never
shuffled, and a source that holds most of the corpus is spread like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosha.sources.sinks import materialize

SLICE_BITS = 12
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size)`` rows.

    Sources ordered by name, null last, take ``weights`` in turn, repeating. They share ``share`` times the sum of all
    sizes by weight; none gets over ``most`` times its size, and what that leaves is shared again by weight.
    """
    everyone = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(everyone) - 1) % len(weights) + 1).cast("int"))
    w = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    # In order of limit by weight, sources reach their limits one after another. "level" is what one unit of weight gets
    # once all sources before this one are full.
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onwards)
    w = w.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("limit"))
    first_open = F.max(F.when(F.col("open"), F.col("level"))).over(whole)
    target = F.least("limit", F.coalesce(first_open * F.col("weight"), F.col("limit")))
    return w.select("source", "source_size", F.greatest(target, F.lit(0.0)).alias("target"))


def source_cuts(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source of ``(source, size, key)`` rows: whole epochs, and the key at which the last epoch is cut."""
    sliced = sized.withColumn("slice", F.shiftright("key", 64 - SLICE_BITS))
    slices = materialize(sliced.groupBy("source", "slice").agg(F.sum("size").alias("words")), "mix-slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    targets = materialize(targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "rest", (budget - F.col("epochs") * F.col("source_size")).cast("long")), "mix-targets")

    so_far = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = slices.withColumn("after", F.sum("words").over(so_far)).alias("s").join(
        targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))) \
        .filter("after > rest and after - words <= rest") \
        .select("s.source", "slice", (F.col("rest") - F.col("after") + F.col("words")).alias("room"))
    ends = materialize(ends, "mix-ends")
    by_key = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = sliced.alias("d").join(ends.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source"))
                                  & (F.col("d.slice") == F.col("e.slice"))).select("d.source", "key", "size", "room") \
        .groupBy("source", "key", "room").agg(F.sum("size").alias("words")) \
        .withColumn("after", F.sum("words").over(by_key)).filter("after > room and after - words <= room") \
        .select("source", "key", ((F.col("room") - F.col("after") + F.col("words")) / F.col("words")).alias("part"))
    return materialize(targets.alias("t").join(last.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
                       .select("t.source", "source_size", "target", "epochs", F.col("key").alias("cut_key"),
                               F.coalesce("part", F.lit(0.0)).alias("cut_part")), "mix-cuts")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``: the words the mix takes from each document.

    A source's ``taken`` words add up to its target, rounded down: all documents once per whole epoch, then documents in
    random order until the budget ends, within a document if need be. The order depends only on ids and ``seed``, so
    reruns agree. Rows that repeat an id share one key and are cut alike. Null sources form a source of their own;
    null and empty texts have size 0. Input columns named like an added one are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"), F.xxhash64(F.col(id_col), F.lit(seed)).alias("key"))
    cuts = source_cuts(materialize(rows.select("source", "size", "key"), "mix-sizes"), weights, share, most)
    last = F.when(F.col("cut_key").isNull() | (F.col("key") > F.col("cut_key")), F.lit(0)).when(
        F.col("key") < F.col("cut_key"), F.col("size")).otherwise(F.round(F.col("size") * F.col("cut_part"))).cast("long")
    return rows.alias("r").join(cuts.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source"))).select(
        "row.*", "size", "source_size", "target", (F.col("size") * F.col("epochs") + last).alias("taken"))
