"""Near-duplicate texts by Jaccard similarity of word shingles, joined on adaptive prefixes.

A text is the set of its five-word shingles. All sets are sorted by one common
order, rare shingles first. If two sets of sizes a and b are similar enough they
share at least t shingles, so they share at least k among their first a - t + k
and b - t + k. Each text chooses its own k: where its prefix holds frequent
shingles, which would bring many candidates, it takes a longer prefix and asks
for as many more shared shingles before a pair is compared in full.

How frequent a shingle is comes from a counting sketch over every shingle of
the corpus. It has a fixed size and only steers the order and the choice of k;
no result depends on its accuracy.

Large groups of near copies would make as many pairs as the square of their
size. Candidates are therefore compared in two passes: every text with the most
typical text that shares a prefix shingle, and then only those candidate pairs
whose texts the first pass has not already joined into one component. Before
texts are fetched, 1024 parity bits per set give a lower bound of how many
shingles two sets differ in, which rules out most pairs that are not similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosha.llm.shingles import shingle_set, word_hashes
from kosha.operators.graphs import connected_components
from kosha.sources.sinks import materialize

SKETCH_BITS = 18
_CHUNKS = 64
MOST_SHARED = 4
#: Characters of ids that are broadcast at most, about a million ids.
MOST_BROADCAST = 8_000_000


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _texts(column: pa.Array) -> Iterator[bytes | None]:
    """Texts as bytes, a few at a time, as a batch may hold very long ones."""
    for at in range(0, len(column), 128):
        yield from column.slice(at, 128).cast(pa.large_binary()).to_pylist()


def _describe(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each text with its set's size, digest and parity bits; then the task's part of the counting sketch."""
    names = ["id", "n", "set_key", "parity", "chunk", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, kind = np.zeros(1 << SKETCH_BITS, dtype=np.int64), None
        for batch in batches:
            kind = batch.column(0).type
            sizes, keys, parities = [], [], []
            for found in word_hashes(_texts(batch.column(1))):
                s = shingle_set(found, words)
                sizes.append(len(s))
                keys.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                odd = np.bincount((s >> np.uint64(54)).astype(np.int64), minlength=1024) & 1
                parities.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                np.add.at(counts, _bucket(s), 1)
            ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * 16)
            none = pa.nulls(len(sizes))
            yield pa.record_batch([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *parities]))),
                none.cast(pa.int32()), none.cast(pa.binary())], names=names)
        if kind is not None:
            parts = [p.tobytes() for p in np.split(np.minimum(counts, 2**31 - 1).astype("<i4"), _CHUNKS)]
            none = pa.nulls(_CHUNKS)
            yield pa.record_batch([
                none.cast(kind), none.cast(pa.int64()), none.cast(pa.binary()), none.cast(pa.list_(pa.int64())),
                pa.array(range(_CHUNKS), pa.int32()), pa.array(parts)], names=names)
    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            part = np.frombuffer(counts, dtype="<i4").astype("<i8")
            totals[chunk] = totals[chunk] + part if chunk in totals else part
    if totals:
        yield pa.record_batch([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()])],
                              names=["chunk", "counts"])


def shingle_levels(sketches: DataFrame) -> np.ndarray:
    """For each sketch bucket, by how many doublings its count stands out from the usual count; 0 for ordinary shingles.

    ``sketches`` has the tasks' parts as ``(chunk, counts)``. The sketch has 2**18 counters whatever the corpus, so two
    megabytes reach the Spark driver.
    """
    parts = sketches.repartition(_CHUNKS, "chunk").mapInArrow(_add_counts, "chunk int, counts binary").collect()
    counts = np.zeros((_CHUNKS, (1 << SKETCH_BITS) // _CHUNKS), dtype=np.int64)
    for row in parts:
        counts[row.chunk] = np.frombuffer(row.counts, dtype="<i8")
    usual = np.median(counts)
    return np.ceil(np.log2(np.maximum((counts.reshape(-1) - usual) / (4 * np.sqrt(usual) + 1), 1))).astype(np.uint8)


def _prefixes(levels: np.ndarray, words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text's id, set digest, its k, and its prefix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, shared, prefixes = [], [], []
            for found in word_hashes(_texts(batch.column(1))):
                s = shingle_set(found, words)
                n = len(s)
                level = levels[_bucket(s)]
                order = np.lexsort((s, level))
                first = n - -(-percent * n // 100) + 1
                # Frequent shingles in the plain prefix bring candidates: ask for one more shared shingle for each
                # doubling of their number.
                cost = float(np.exp2(level[order[:first]].astype(float)).sum() - first) if n else 0.0
                k = min(MOST_SHARED, 1 + int(np.log2(1 + cost / 8)), max(n, 1))
                keys.append(xxhash.xxh3_128_digest(s.tobytes()) if n else None)
                shared.append(k)
                prefixes.append(s[order[:first + k - 1]].view(np.int64) if n else np.zeros(0, np.int64))
            ends = np.cumsum([0] + [len(p) for p in prefixes]).astype(np.int32)
            yield pa.record_batch([
                batch.column(0), pa.array(keys, pa.binary()), pa.array(shared, pa.int32()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *prefixes]))),
            ], names=["id", "set_key", "k", "prefix"])
    return run


def _similar(words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs (a, b, text of a, text of b) whose shingle sets reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = word_hashes(_texts(batch.column(2)))
            right = word_hashes(_texts(batch.column(3)))
            keep = []
            for x, y in zip(left, right, strict=True):
                a, b = shingle_set(x, words), shingle_set(y, words)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


# A shingle's place in its text's order, the text's set size and its k travel as one number, which sorts by place.
def _tag(at: Column, n: Column, k: Column) -> Column:
    return F.shiftleft(at.cast("long"), 36).bitwiseOR(F.shiftleft(n, 4)).bitwiseOR(k.cast("long"))


def _place(tag: str) -> Column:
    return F.shiftright(tag, 36)


def _size(tag: str) -> Column:
    return F.shiftright(tag, 4).bitwiseAND(F.lit(2**32 - 1))


def _k(tag: str) -> Column:
    return F.col(tag).bitwiseAND(F.lit(15))


def _least_shared(n: Column, m: Column, percent: int) -> Column:
    return F.ceil(percent * (n + m) / (100 + percent))


def _may_be_similar(parity: str, other: str, n: Column, m: Column, percent: int) -> Column:
    """Whether the parity bits of two sets of sizes n and m differ in no more places than similar sets can."""
    differ = sum(F.bit_count(F.col(parity)[i].bitwiseXOR(F.col(other)[i])) for i in range(16))
    return differ <= n + m - 2 * _least_shared(n, m, percent)


def _in_pair_prefix(percent: int, x: str, y: str, k: Column) -> Column:
    """Whether a shared shingle lies in both prefixes of which this pair of sizes must share ``k`` shingles."""
    n, m = _size(x), _size(y)
    room = k - _least_shared(n, m, percent) - 1
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (_place(x) <= n + room) & (_place(y) <= m + room)


def _candidates(rows: DataFrame, a: str, b: str, tag_a: str, tag_b: str) -> DataFrame:
    """Pairs that share as many prefix shingles as the less demanding text of the pair asks for."""
    pair = rows.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), F.least(_k(tag_a), _k(tag_b)).alias("k"))
    return pair.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"), F.first("k").alias("k")).filter(
        "shared >= k").select("a", "b")


def similar_text_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            percent: int = 80, words: int = 5) -> DataFrame:
    """``(id, n_shingles, component_id)`` for each row of ``docs``.

    Two texts link when 100 * |intersection| >= ``percent`` * |union| of their shingle sets; ``component_id``
    is the smallest id reachable by links. A text of fewer than ``words`` words is one shingle; a null text
    or one without words has none and is its own component. A row with a null id comes back with a null
    component unless it has copies with an id. Ids should be unique: rows that repeat one with the same text are
    linked, but if their texts differ, links of only one of them are looked for.
    Columns other than the two named are ignored.
    """
    d = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = d.schema["id"].dataType.simpleString()
    described = materialize(d.mapInArrow(
        _describe(words), f"id {kind}, n long, set_key binary, parity array<long>, chunk int, counts binary"), "shingle-sets")
    levels = shingle_levels(described.filter("chunk is not null").select("chunk", "counts"))
    sets = described.filter("chunk is null")

    # Texts with equal sets are one class, known by its smallest id.
    classes = materialize(sets.filter("n > 0 and id is not null").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("parity").alias("parity")), "shingle-classes")
    prefixes = d.filter("id is not null").mapInArrow(
        _prefixes(levels, words, percent), f"id {kind}, set_key binary, k int, prefix array<long>").filter("size(prefix) > 0")
    one = prefixes.groupBy("set_key").agg(F.min("id").alias("id"), F.first("k").alias("k"), F.first("prefix").alias("prefix"))
    posts = one.join(classes.select("set_key", "n"), "set_key").select(
        "id", "n", "k", F.posexplode("prefix").alias("at", "shingle")).select(
        "shingle", "id", _tag(F.col("at"), F.col("n"), F.col("k")).alias("tag"))
    in_order = Window.partitionBy("shingle").orderBy("tag", "id")
    posts = materialize(posts.select(
        "shingle", "id", "tag", F.first("id").over(in_order).alias("typical"), F.first("tag").over(in_order).alias("typical_tag"),
        F.lead("id").over(in_order).alias("next")).filter("typical <> id or next is not null").drop("next"), "shared-shingles")

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        x, y = ([F.col("id").alias(i), F.col("n").alias(f"n_{i}"), F.col("parity").alias(f"parity_{i}")] for i in "ab")
        pairs = materialize(pairs.join(classes.select(*x), "a").join(classes.select(*y), "b").filter(
            _may_be_similar("parity_a", "parity_b", F.col("n_a"), F.col("n_b"), percent)).select("a", "b"), f"{name}-pairs")
        wanted = materialize(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), f"{name}-ids")
        # Up to this size the ids go to where the texts are; beyond it, texts and ids are shuffled together.
        size = wanted.agg(F.coalesce(F.sum(F.length(F.col("id").cast("string"))), F.lit(0))).first()[0]
        texts = materialize(d.join(F.broadcast(wanted) if size <= MOST_BROADCAST else wanted, "id").dropDuplicates(["id"]),
                            f"{name}-texts")
        left = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        both = left.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        return materialize(both.select("a", "b", "text_a", "text_b").mapInArrow(
            _similar(words, percent), f"a {kind}, b {kind}"), f"{name}-links")

    with_typical = posts.filter("typical <> id").filter(
        _in_pair_prefix(percent, "tag", "typical_tag", F.least(_k("tag"), _k("typical_tag"))))
    tried = materialize(_candidates(with_typical, "id", "typical", "tag", "typical_tag"), "typical-candidates")
    links = similar(tried, "typical")
    groups = connected_components(links, "a", "b")

    # Under each shingle, only texts outside its most common component meet all others.
    labelled = materialize(
        posts.select("shingle", "id", "tag").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("shingle", "id", "tag", F.coalesce("component", "id").alias("label")), "labelled-shingles")
    common = labelled.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("rows")).groupBy("shingle").agg(
        F.max_by("label", F.struct("rows", "label")).alias("common"), F.count(F.lit(1)).alias("labels"))
    # Here a pair is taken where it first shares a shingle. If the last few shingles that a text has in common with others
    # hold one that the other text has there too, the pair was met before, which spares most repetitions.
    in_text = Window.partitionBy("id", _size("tag")).orderBy("tag")
    last = [f"last_{i}" for i in (1, 2)]
    mixed = materialize(labelled.join(common.filter("labels > 1"), "shingle").drop("labels").withColumns(
        {name: F.lag("shingle", i).over(in_text) for i, name in enumerate(last, 1)}), "mixed-shingles")
    outside = mixed.filter("label <> common").drop("common").withColumnsRenamed(
        {c: f"other_{c}" for c in ("id", "tag", "label", *last)})
    met_before = reduce(or_, [F.coalesce(F.col(a) == F.col(f"other_{b}"), F.lit(False)) for a in last for b in last])
    met = outside.join(mixed, "shingle").filter(
        (F.col("label") != F.col("other_label")) & ((F.col("label") == F.col("common")) | (F.col("id") < F.col("other_id")))
        & ~met_before & _in_pair_prefix(percent, "tag", "other_tag", F.lit(1)))
    pairs = met.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
    more = similar(pairs.join(tried, ["a", "b"], "left_anti"), "remaining")
    found = connected_components(groups.toDF("a", "b").union(more), "a", "b") if more.take(1) else groups

    named = classes.select("set_key", F.col("id").alias("node")).join(found, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component"))
    return sets.select("id", "n", "set_key").join(named, "set_key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
