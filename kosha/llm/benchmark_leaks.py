"""Passages of benchmark items inside documents, found by shared character q-grams.

Every 100 characters of an item are a passage, wherever they start. A passage of m
characters that occurs with at most k edits shares at least m - q + 1 - k * q of its
q-grams with the place it occurs in, and their diagonals (place in the document less
place in the item) lie within k of each other. Shared q-grams are gathered in
overlapping bands of diagonals; only passages that reach the bound in a band are
aligned, within the band.

Texts are compared lower-cased, with runs of white space as one space. The
benchmark goes to every task in blocks of bounded size; a larger benchmark takes
more passes over the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE = 100
EDITS_PER_HUNDRED = 6
Q = 10
BLOCK_CHARS = 4_000_000
_TOGETHER = 1 << 19
_ALIGNED = 256


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    """A byte per character. Characters that share a byte only add shared q-grams, never hide one."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return ((points * np.uint32(2654435761)) >> np.uint32(24)).astype(np.uint8)


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash of each q-gram: of its first eight characters and its last eight."""
    if len(codes) < Q:
        return np.zeros(0, dtype=np.uint64)
    eights = np.ndarray(len(codes) - 7, dtype="<u8", buffer=codes.tobytes(), strides=(1,))
    mixed = eights[:1 - Q + 7] * np.uint64(0x9E3779B97F4A7C15) + eights[Q - 8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(29))


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def fewest_edits(passages: np.ndarray, regions: np.ndarray, most: int) -> int | None:
    """The fewest edits that turn a row of ``passages`` into some part of the same row of ``regions``; None if over ``most``."""
    row = np.zeros((len(regions), regions.shape[1] + 1), dtype=np.int16)
    steps = np.arange(row.shape[1], dtype=np.int16)
    for i in range(passages.shape[1]):
        new = np.empty_like(row)
        new[:, 0] = i + 1
        np.minimum(row[:, :-1] + (regions != passages[:, i:i + 1]), row[:, 1:] + 1, out=new[:, 1:])
        row = np.minimum.accumulate(new - steps, axis=1) + steps
        if row.min() > most:
            return None
    return int(row.min())


def edits_within(passage: str, region: str, most: int) -> int | None:
    """The fewest edits that turn ``passage`` into some part of ``region``; None if over ``most``."""
    if passage in region:
        return 0
    return fewest_edits(_points(passage)[None], _points(region)[None], most) if most else None


class Passages:
    """The items of a block of the benchmark, by their q-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        items = [(item, plain(text)) for item, text in items]
        known = [(item, text) for item, text in items if len(text) >= 2 * Q]
        owners: dict[str, list[int]] = {}
        for item, text in items:
            if 0 < len(text) < 2 * Q:
                owners.setdefault(text, []).append(item)
        self.short = ahocorasick.Automaton()
        for text, own in owners.items():
            self.short.add_word(text, (len(text), own))
        self.short.make_automaton()
        self.item, self.text = [i for i, _ in known], [t for _, t in known]
        grams = [_grams(_codes(t)) for t in self.text]
        keys = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else np.zeros(0, int)
        self.length = np.array([len(t) for t in self.text], dtype=np.int64)
        self.size = np.minimum(self.length, PASSAGE)
        self.edits = self.size * EDITS_PER_HUNDRED // 100
        self.least = self.size - Q + 1 - self.edits * Q
        self.likely = np.zeros(1 << 22, dtype=bool)
        self.likely[self.keys >> np.uint64(42)] = True

    def answers(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item, start, stop, 0) of each short item that stands in a text as whole words."""
        found = []
        for last, (size, items) in self.short.iter(text) if len(self.short) else ():
            start, stop = last + 1 - size, last + 1
            if not (start and text[start - 1].isalnum() and text[start].isalnum()) and not (
                    stop < len(text) and text[stop].isalnum() and text[last].isalnum()):
                found += [(item, start, stop, 0) for item in items]
        return found

    def leaks(self, text: str, offset: int, grams: np.ndarray, hits: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item, start, stop, edits) of each region of a text that holds passages, given where its q-grams may be shared."""
        low = np.searchsorted(self.keys, grams[hits], "left")
        n = np.searchsorted(self.keys, grams[hits], "right") - low
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        owner, at = self.owner[entry], self.at[entry]
        diagonal = np.repeat(hits - offset, n) - at
        _, place, count = np.unique(owner, return_inverse=True, return_counts=True)
        enough = count[place] >= self.least[owner]
        if not enough.any():
            return []
        owner, at, diagonal = owner[enough], at[enough], diagonal[enough]
        # Bands are two widths wide and start every width, so that one holds all diagonals of an occurrence.
        band = diagonal // (self.edits[owner] + 1)
        owner, band, at = np.tile(owner, 2), np.concatenate([band, band - 1]), np.tile(at, 2)
        order = np.lexsort((at, band, owner))
        owner, band, at = owner[order], band[order], at[order]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (np.diff(owner) != 0) | (np.diff(band) != 0) | (np.diff(at) != 0)
        owner, band, at = owner[new], band[new], at[new]

        # Passages that hold the least number of shared q-grams start between ``first`` and ``last``.
        here = np.arange(len(at))
        there = here + self.least[owner] - 1
        here, there = here[there < len(at)], there[there < len(at)]
        near = (owner[here] == owner[there]) & (band[here] == band[there]) & (at[there] - at[here] <= self.size[owner[here]] - Q)
        here, there = here[near], there[near]
        if not len(here):
            return []
        owner, band = owner[here], band[here]
        first = np.maximum(0, at[there] + Q - self.size[owner])
        last = np.minimum(at[here], self.length[owner] - self.size[owner])
        cut = np.flatnonzero((np.diff(owner) != 0) | (np.diff(band) != 0) | (first[1:] > last[:-1] + 1)) + 1
        found = []
        for i, j in zip([0, *cut.tolist()], [*cut.tolist(), len(here)], strict=True):
            number, width = int(owner[i]), int(self.edits[owner[i]]) + 1
            diagonal = int(band[i]) * width
            edits = self._edits(number, int(first[i]), int(last[j - 1]), text, diagonal)
            if edits is not None:
                found.append((self.item[number], max(0, int(at[here[i]]) + diagonal),
                              min(len(text), int(at[there[j - 1]]) + Q + diagonal + 2 * width), edits))
        return _joined(found)

    def _edits(self, number: int, first: int, last: int, text: str, diagonal: int) -> int | None:
        """The fewest edits of the passages that start from ``first`` to ``last``, aligned in the band from ``diagonal``."""
        item, size, most = self.text[number], int(self.size[number]), int(self.edits[number])
        before, after = diagonal - most, diagonal + 2 * (most + 1) + most
        region = text[max(0, first + before):max(0, last + size + after)]
        if any(item[s:s + size] in region for s in range(first, last + 1)):
            return 0
        best = None
        for start in range(first, last + 1 if most else first, _ALIGNED):
            stop = min(start + _ALIGNED, last + 1)
            begin, end = start + before, stop - 1 + size + after
            inside = _points(text[max(0, begin):max(0, end)])
            # Places outside the text hold what no text has.
            padded = np.full(end - begin, 0xFFFFFFFF, dtype=np.uint32)
            padded[max(0, -begin):max(0, -begin) + len(inside)] = inside
            edits = fewest_edits(np.lib.stride_tricks.sliding_window_view(_points(item[start:stop - 1 + size]), size),
                                 np.lib.stride_tricks.sliding_window_view(padded, size + after - before), most)
            if edits is not None and (best is None or edits < best):
                best = edits
        return best


def _joined(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Overlapping regions of an item as one, with the fewest edits of any."""
    out: list[tuple[int, int, int, int]] = []
    for item, start, stop, edits in sorted(found):
        if out and out[-1][0] == item and start < out[-1][2]:
            _, begin, end, fewest = out.pop()
            start, stop, edits = begin, max(end, stop), min(fewest, edits)
        out.append((item, start, stop, edits))
    return out


def _search(passages: Passages) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def texts(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[str]]]:
        rows, found, size = [], [], 0
        for row, text in enumerate(batch.column(1)):
            rows.append(row)
            found.append(plain(text.as_py()))
            size += len(found[-1])
            if size > _TOGETHER:
                yield rows, found
                rows, found, size = [], [], 0
        if rows:
            yield rows, found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = []
            for rows, found in texts(batch):
                leaks += [(row, *x) for row, text in zip(rows, found, strict=True) for x in passages.answers(text)]
                grams = _grams(_codes("".join(found)))
                hits = np.flatnonzero(passages.likely[grams >> np.uint64(42)])
                starts = np.cumsum([0, *map(len, found)])
                cuts = np.searchsorted(hits, starts)
                least = max(1, int(passages.least.min())) if len(passages.least) else len(grams) + 1
                for i in np.flatnonzero(np.diff(cuts) >= least).tolist():
                    own = hits[cuts[i]:cuts[i + 1]]
                    own = own[own + Q <= starts[i + 1]]
                    leaks += [(rows[i], *x) for x in passages.leaks(found[i], int(starts[i]), grams, own)]
            columns = list(zip(*leaks, strict=True)) or [[]] * 5
            yield pa.record_batch([batch.column(0).take(pa.array(columns[0], pa.int64())),
                                   *[pa.array(c, pa.int64()) for c in columns[1:]]],
                                  names=["doc", "item", "start", "stop", "edits"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, item_id, passages, edits, start, stop)`` for each document and benchmark item it holds a passage of.

    ``benchmark`` has ``item_id`` and ``text``. ``passages`` counts the separate regions that match, ``edits`` is the
    fewest edits of any passage, and ``start`` and ``stop`` bound the regions in the document's lower-cased, single-spaced
    text. An item of up to 100 characters must occur whole, a longer one by any 100 characters of it, with 6 edits in 100
    characters at most. So an exact quote of 94 characters is found wherever in the item it starts. An item under 20
    characters must occur word for word. Null and empty texts match nothing. Repeated items and documents are reported under
    their ids once; other columns are ignored.
    """
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", "text")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + chars // BLOCK_CHARS
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).filter("text is not null")
    kind = rows.schema["doc"].dataType.simpleString()

    def search(block: int) -> DataFrame:
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        return rows.mapInArrow(_search(Passages([(r.item_id, r.text) for r in part])),
                               f"doc {kind}, item long, start long, stop long, edits long")

    found = reduce(DataFrame.union, [search(b) for b in range(blocks)])
    return found.groupBy("doc", "item").agg(
        F.count(F.lit(1)).alias("passages"), F.min("edits").alias("edits"), F.min("start").alias("start"),
        F.max("stop").alias("stop")).withColumnsRenamed({"doc": id_col, "item": "item_id"})
