"""How much the sources of each language differ in vocabulary, and by which terms.

Terms that enough documents of a language hold are sorted and built into minimal transducers, which number them in order.
A second pass streams all texts through the transducers and counts terms as (source, number) pairs, so that words are never
shuffled. Counts then meet in blocks of neighbouring numbers, each of which compares all sources of a language at once.
All arithmetic is on whole numbers, so results do not depend on how the work was split.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kosha.llm.transducer import Transducer
from kosha.sources.sinks import materialize

#: About how many terms one transducer holds.
PART_TERMS = 1 << 18
#: Transducers of up to this size together are sent to the tasks in one pass over the texts; more take more passes.
PASS_BYTES = 1 << 26
#: Sources are compared in blocks of two to this power terms.
BLOCK_BITS = 13
CHUNK_BYTES = 1 << 20
HELD_COUNTS = 1 << 21
SCALE_STEPS = 3
_NUMBER_BITS = 40

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_TERM = re.compile(rb"[a-z\x80-\xff]+")


def _slices(text: str | None) -> Iterator[bytes]:
    """A text's bytes, cut between words into pieces near CHUNK_BYTES."""
    data, at = (text or "").encode(), 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        while end < len(data) and _LETTER[data[end]]:
            end += 1
        yield data[at:end]
        at = end


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many ``(lang, text)`` rows each term stands, in parts that add up."""
    counts: dict[str, Counter[bytes]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.binary()).cast(pa.string()),
                                   pa.array(found.values(), pa.int64())], names=["lang", "term", "docs"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            found: set[bytes] = set()
            for part in _slices(text.as_py()):
                found.update(_TERM.findall(part.lower()))
            counts.setdefault(lang, Counter()).update(found)
        if sum(map(len, counts.values())) > HELD_COUNTS:
            yield from counted()
            counts.clear()
    yield from counted()


def kept_terms(texts: DataFrame, least_docs: int) -> DataFrame:
    """``(lang, term, part)`` of terms in at least ``least_docs`` texts of a language; parts follow the terms' byte order."""
    terms = texts.select("lang", "text").mapInArrow(_count_texts, "lang string, term string, docs long")
    kept = materialize(terms.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs).select(
        "lang", "term"), "kept-terms")
    parts = -(-kept.count() // PART_TERMS) or 1
    return materialize(kept.repartitionByRange(parts, "lang", "term").withColumn("part", F.spark_partition_id()), "term-parts")


def _build(terms: pa.Table) -> pa.Table:
    ordered = terms.sort_by("term")
    made = Transducer.build(ordered.column("term").cast(pa.binary()).to_pylist())
    arrays = [made.keys, made.targets, made.skips, made.finals]
    return pa.table([terms.column("lang")[:1], terms.column("part")[:1], *[pa.array([a.tobytes()], pa.binary()) for a in arrays]],
                    names=["lang", "part", "keys", "targets", "skips", "finals"])


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of a few texts with where each begins and its row. A long text is cut between words."""
    held, rows, size = [], [], 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.frombuffer(b"\n".join(held), np.uint8), np.cumsum([0] + [len(t) + 1 for t in held[:-1]]), np.array(rows))

    for row in range(len(texts)):
        for part in _slices(texts[row].as_py()):
            held.append(part)
            rows.append(row)
            size += len(part)
            if size >= CHUNK_BYTES:
                yield joined()
                held, rows, size = [], [], 0
    if held:
        yield joined()


def _recount(vocabulary: list[tuple[str, int, Transducer]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the vocabulary's terms in ``(lang, source, text)`` rows, in few rows per source and term.

    A task adds up its counts and hands them on when there are ``HELD_COUNTS`` of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in vocabulary]

        def counted() -> Iterator[pa.RecordBatch]:
            sources = pa.array([source for _, source in groups], pa.string())
            for (lang, part, _), (pair, n) in zip(vocabulary, held, strict=True):
                yield pa.record_batch([pa.array([lang] * len(pair), pa.string()), sources.take(pa.array(pair >> _NUMBER_BITS)),
                                       pa.array(np.full(len(pair), part), pa.int32()), pa.array(pair & (1 << _NUMBER_BITS) - 1), pa.array(n)],
                                      names=["lang", "source", "part", "number", "n"])

        for batch in batches:
            names = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            group_of = np.array([groups.setdefault(name, len(groups)) for name in names], np.int64)
            langs = np.array([lang for lang, _ in groups], dtype=object)
            found: list[list[np.ndarray]] = [[] for _ in vocabulary]
            for raw, firsts, rows in _chunks(batch.column(2)):
                edge = np.zeros(len(raw) + 2, dtype=bool)
                edge[1:-1] = _LETTER[raw]
                cuts = np.flatnonzero(edge[1:] != edge[:-1])
                starts, ends, data = cuts[::2], cuts[1::2], _LOWER[raw]
                group = group_of[rows[np.searchsorted(firsts, starts, "right") - 1]]
                for i, (lang, _, terms) in enumerate(vocabulary):
                    if lang not in langs:
                        continue
                    own = (langs == lang)[group]
                    number = terms.numbers(data, starts[own], ends[own])
                    found[i].append((group[own] << _NUMBER_BITS | number)[number >= 0])
            for i, (pair, n) in enumerate(held):
                new = np.concatenate([np.zeros(0, np.int64), *found[i]])
                pair, place = np.unique(np.concatenate([pair, new]), return_inverse=True)
                held[i] = pair, np.bincount(place, np.concatenate([n, np.ones(len(new), np.int64)]), len(pair)).astype(np.int64)
            if sum(len(pair) for pair, _ in held) > HELD_COUNTS:
                yield from counted()
                groups.clear()
                held = [(pair[:0], n[:0]) for pair, n in held]
        yield from counted()
    return run


def term_counts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``(lang, source, part, number, n)``: how often each source has each kept term."""
    columns = "lang string, part int, keys binary, targets binary, skips binary, finals binary"
    built = materialize(terms.groupBy("lang", "part").applyInArrow(_build, columns), "transducers")
    size = sum((F.octet_length(c) for c in ("keys", "targets", "skips", "finals")), F.lit(0))
    passes: list[list[tuple[str, int]]] = [[]]
    room = PASS_BYTES
    for row in built.select("lang", "part", size.cast("long").alias("size")).orderBy("lang", "part").toLocalIterator():
        if passes[-1] and row.size > room:
            passes.append([])
            room = PASS_BYTES
        passes[-1].append((row.lang, row.part))
        room -= row.size
    counted = []
    for wanted in passes:
        langs, parts = {lang for lang, _ in wanted}, {part for _, part in wanted}
        rows = built.filter(F.col("lang").isin(langs) & F.col("part").isin(parts)).collect()
        vocabulary = [(r.lang, r.part, Transducer(*[np.frombuffer(b, np.int64) for b in (r["keys"], r.targets, r.skips)],
                                                  np.frombuffer(r.finals, bool))) for r in rows if (r.lang, r.part) in wanted]
        counted.append(texts.filter(F.col("lang").isin(langs)).select("lang", "source", "text").mapInArrow(
            _recount(vocabulary), "lang string, source string, part int, number long, n long"))
    return materialize(reduce(DataFrame.union, counted).groupBy("lang", "source", "part", "number").agg(F.sum("n").alias("n")), "term-counts")


def _share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * (count + 1) / total)``, three digits at a time, which stays exact for counts up to 10**15."""
    rest, out = count + 1, np.zeros_like(count)
    for _ in range(SCALE_STEPS):
        rest = rest * 1000
        out = out * 1000 + rest // total
        rest = rest % total
    return out + 1


def _compare(most_terms: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compare the sources of a language over one block of terms: sums for each pair, and each source's foremost terms."""
    def run(counts: pa.Table, groups: pa.Table) -> pa.Table:
        names = groups.column("source").to_pylist()
        place = {name: i for i, name in enumerate(names)}
        numbers, term = np.unique(counts.column("number").to_numpy(), return_inverse=True)
        table = np.zeros((len(names), len(numbers)), np.int64)
        table[[place[s] for s in counts.column("source").to_pylist()], term] = counts.column("n").to_numpy()
        vocabulary = groups.column("vocabulary")[0].as_py()
        share = _share(table, groups.column("total").to_numpy()[:, None] + vocabulary)
        usual = _share(table.sum(axis=0), groups.column("lang_total")[0].as_py() + vocabulary)
        rows = []
        for i, name in enumerate(names):
            sums = ((share[i] - share) ** 2 // share).sum(axis=1)
            rows += [(name, other, None, int(v)) for other, v in zip(names, sums, strict=True) if other != name]
            own = np.flatnonzero((table[i] > 0) & (share[i] > usual))
            value = (share[i, own] - usual[own]) ** 2 // usual[own]
            first = np.lexsort((own, -value))[:most_terms]
            rows += [(name, None, int(numbers[own[k]]), int(value[k])) for k in first]
        source, other, number, value = zip(*rows, strict=True) if rows else ((), (), (), ())
        n = len(source)
        return pa.table([pa.array([groups.column("lang")[0].as_py()] * n, pa.string()), pa.array(source, pa.string()), pa.array(other, pa.string()),
                         pa.array([groups.column("part")[0].as_py()] * n, pa.int32()), pa.array(number, pa.int64()), pa.array(value, pa.int64())],
                        names=["lang", "source", "other", "part", "number", "value"])
    return run


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of a language apart.

    Terms are runs of letters a-z, A-Z and all characters beyond ASCII, with A-Z in lower case. A language keeps the terms
    that ``least_docs`` of its rows hold. A term's share in a source or language is 1 + floor(10**9 (n + 1) / (N + V)),
    with n its count, N the count of all kept terms there and V their number. Two shares p and q differ by
    floor((p - q)**2 / q).

    ``part`` is ``pair`` for the difference to each other source of the language, summed over all its terms, and ``term``
    for the ``most_terms`` terms that a source has more of than the language as a whole. Ranks go by value, greatest first,
    then by item in byte order.

    Null texts, languages and sources count as empty ones. Every row is a document, repeated or not. A language without kept
    terms has pairs of value 0. Other columns are ignored.
    """
    text, lang, source = (F.coalesce(F.col(c), F.lit("")) for c in (text_col, lang_col, source_col))
    texts = docs.select(lang.alias("lang"), source.alias("source"), text.alias("text"))
    terms = kept_terms(texts, least_docs)
    counts = term_counts(texts, terms)

    groups = materialize(texts.select("lang", "source").distinct(), "source-groups")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = totals.groupBy("lang").agg(F.sum("total").alias("lang_total")).join(
        terms.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary")), "lang")
    sized = groups.join(totals, ["lang", "source"], "left").join(langs, "lang").select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total"), "lang_total", "vocabulary")
    blocked = counts.withColumn("block", F.shiftright("number", BLOCK_BITS))
    keys = ["lang", "part", "block"]
    members = sized.join(materialize(blocked.select(*keys).distinct(), "term-blocks"), "lang")
    found = materialize(blocked.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(
        _compare(most_terms), "lang string, source string, other string, part int, number long, value long"), "source-differences")

    sums = found.filter("other is not null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    pairs = groups.join(groups.withColumnRenamed("source", "other"), "lang").filter("source <> other").join(
        sums, ["lang", "source", "other"], "left").select("lang", "source", F.col("other").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
    of_source = Window.partitionBy("lang", "source")
    pairs = pairs.withColumn("rank", F.row_number().over(of_source.orderBy(F.desc("value"), "item")))
    by_number = Window.partitionBy("lang", "part").orderBy("term")
    numbered = terms.withColumn("number", F.row_number().over(by_number).cast("long") - 1)
    foremost = found.filter("other is null").withColumn("rank", F.row_number().over(
        of_source.orderBy(F.desc("value"), "part", "number"))).filter(F.col("rank") <= most_terms)
    foremost = foremost.join(numbered, ["lang", "part", "number"]).select("lang", "source", F.col("term").alias("item"), "value", "rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(foremost.withColumn("part", F.lit("term")).select(*columns))
