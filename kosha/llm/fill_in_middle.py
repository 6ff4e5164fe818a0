"""Fill-in-the-middle training texts, made by moving the bytes of many texts at once.

A text is cut after two whole lines into prefix, middle and suffix, which change places behind markers. Bytes inside
a piece all move by the same distance. So the distances are noted only where pieces start, as differences to the piece
before; their running sum gives every byte of a batch its new place, and one numpy assignment writes them all. The way
back finds the markers, derives the same distances and reads the bytes from where they went.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are handled in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 1 << 22
#: Places are computed for this many bytes at a time.
WINDOW_BYTES = 1 << 20

FORMS = ("plain", "psm", "spm")
RESULT = "struct<n_lines:long,form:string,prefix_chars:long,middle_chars:long,fim_text:string>"


@dataclass(frozen=True)
class Markers:
    """What stands before each piece. A marker is one pair of angle brackets, so it cannot arise where two pieces meet."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        if len(set(self.texts)) < 3 or not all(re.fullmatch("<[^<>]+>", m) for m in self.texts):
            raise ValueError("markers must differ and have the form <name>")

    @property
    def texts(self) -> tuple[str, str, str]:
        return self.prefix, self.middle, self.suffix

    @property
    def bytes(self) -> list[np.ndarray]:
        return [np.frombuffer(m.encode(), np.uint8) for m in self.texts]


def _groups(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of rows with their texts' bytes and offsets; a null text is empty."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + GROUP_BYTES, "right")) - 1)
        yield slice(at, end), data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def _places(starts: np.ndarray, targets: np.ndarray, length: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For each window of bytes the places they move to; pieces begin at ``starts``, ascending, and move to ``targets``."""
    moved = targets - starts
    steps = np.diff(moved, prepend=0)
    for low in range(0, length, WINDOW_BYTES):
        high = min(low + WINDOW_BYTES, length)
        first, last = np.searchsorted(starts, [low, high])
        distance = np.zeros(high - low, np.int64)
        np.add.at(distance, starts[first:last] - low, steps[first:last])
        distance[0] += moved[first - 1] if first else 0
        yield slice(low, high), np.cumsum(distance) + np.arange(low, high)


def _find(data: np.ndarray, marker: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``marker`` stands within a text, and the numbers of those texts."""
    at = np.flatnonzero(data[:max(0, len(data) - len(marker) + 1)] == marker[0])
    for i in range(1, len(marker)):
        at = at[data[at + i] == marker[i]]
    row = np.searchsorted(offsets, at, "right") - 1
    inside = at + len(marker) <= offsets[row + 1]
    return at[inside], row[inside]


def _line_cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of lines of each text and, for each row of ``draws``, the end of so many lines, modulo one more than there are."""
    starts, ends = offsets[:-1], offsets[1:]
    breaks = np.flatnonzero(data == 10) + 1
    first = np.searchsorted(breaks, starts, "right")
    whole = np.searchsorted(breaks, ends, "right") - first
    breaks = np.append(breaks, -1)
    lines = whole + (ends > np.where(whole > 0, breaks[first + whole - 1], starts))
    taken = np.sort(draws % (lines + 1), axis=0)
    inner = breaks[np.minimum(first + np.maximum(taken, 1) - 1, len(breaks) - 1)]
    return lines, np.where(taken == 0, starts, np.where(taken <= whole, inner, ends))


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _arrange(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, rate: int, spm_rate: int, markers: Markers) -> pa.Array:
    """Cut the texts of one group and put their pieces in training order."""
    lines, (a, b) = _line_cuts(data, offsets, draws[:2])
    starts, ends = offsets[:-1], offsets[1:]
    plain = (starts == ends) | (draws[2] % 100 >= rate)
    for marker in markers.bytes:
        plain[_find(data, marker, offsets)[1]] = True
    spm = ~plain & (draws[3] % 100 < spm_rate)

    wide = [np.where(plain, 0, len(m)) for m in markers.bytes]
    prefix, middle, suffix = a - starts, b - a, ends - b
    out_offsets = np.concatenate([[0], np.cumsum(ends - starts + sum(wide))])
    base = out_offsets[:-1]
    to_prefix = base + wide[0] + np.where(spm, wide[2] + suffix, 0)
    to_suffix = base + wide[2] + np.where(spm, 0, wide[0] + prefix)
    to_middle = out_offsets[1:] - middle
    to_middle, to_suffix = np.where(plain, base + prefix, to_middle), np.where(plain, base + prefix + middle, to_suffix)

    out = np.empty(out_offsets[-1], np.uint8)
    pieces = [np.stack(p, axis=1).ravel() for p in ((starts, a, b), (to_prefix, to_middle, to_suffix))]
    for window, places in _places(*pieces, len(data)):
        out[places] = data[window]
    for marker, to in zip(markers.bytes, (to_prefix, to_middle, to_suffix), strict=True):
        for i, byte in enumerate(marker):
            out[to[~plain] - len(marker) + i] = byte

    inner = np.flatnonzero((data & 0xC0) == 0x80)
    before = [at - np.searchsorted(inner, at) for at in (starts, a, b)]
    return pa.StructArray.from_arrays([
        pa.array(lines, pa.int64()), pa.array(np.array(FORMS)[np.where(plain, 0, np.where(spm, 2, 1))], pa.string()),
        pa.array(before[1] - before[0], pa.int64(), mask=plain), pa.array(before[2] - before[1], pa.int64(), mask=plain),
        _strings(out, out_offsets)], names=["n_lines", "form", "prefix_chars", "middle_chars", "fim_text"])


def _restore(data: np.ndarray, offsets: np.ndarray, forms: np.ndarray, markers: Markers) -> pa.Array:
    """The original texts of one group of arranged ones."""
    starts, ends = offsets[:-1], offsets[1:]
    moved = forms != "plain"
    found = []
    for marker in markers.bytes:
        at, row = _find(data, marker, offsets)
        at, row = at[moved[row]], row[moved[row]]
        if not np.array_equal(row, np.flatnonzero(moved)):
            raise ValueError("a text does not hold each marker once, as its form says")
        full = starts.copy()
        full[moved] = at + len(marker)
        found.append(full)
    wide = [len(m) for m in markers.bytes]
    from_prefix, from_middle, from_suffix = found
    spm = forms == "spm"
    prefix = np.where(moved, np.where(spm, from_middle - wide[1], from_suffix - wide[2]) - from_prefix, ends - starts)
    suffix = np.where(moved, np.where(spm, from_prefix - wide[0], from_middle - wide[1]) - from_suffix, 0)
    middle = np.where(moved, ends - from_middle, 0)
    back = np.concatenate([[0], np.cumsum(prefix + middle + suffix)])
    to = np.stack([back[:-1], back[:-1] + prefix, back[:-1] + prefix + middle], axis=1).ravel()
    out = np.empty(back[-1], np.uint8)
    for window, places in _places(to, np.stack(found, axis=1).ravel(), len(out)):
        out[window] = data[places]
    return _strings(out, back)


def _read_back(texts: pa.Array, forms: pa.Array, markers: Markers) -> pa.Array:
    names = np.array(forms.fill_null("plain").to_pylist(), dtype=object)
    return pa.concat_arrays([_restore(data, offsets, names[rows], markers) for rows, data, offsets in _groups(texts)])


def _with_digest(made: pa.StructArray, markers: Markers) -> pa.StructArray:
    """``made`` and the digest of each text that its training text and form give back."""
    back = _read_back(made.field("fim_text"), made.field("form"), markers).cast(pa.binary())
    digests = pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in back], pa.string())
    return pa.StructArray.from_arrays([*made.flatten(), digests], names=[*(f.name for f in made.type), "restored_sha256"])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: int = 100, spm_rate: int = 50,
                   seed: int = 7, markers: Markers = Markers(), read_back: bool = False) -> DataFrame:
    """``docs`` with ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars`` and the training text ``fim_text``.

    ``rate`` percent of the texts are rearranged, ``spm_rate`` percent of those with the suffix first (``spm``), the others
    with the prefix first (``psm``); the middle comes last. Cuts and form depend only on ``seed`` and the id, so reruns
    agree and rows with one id are cut by the same draws. Texts that are empty, null or hold a marker stay ``plain``, with
    null piece lengths. A null id draws like an empty one. Input columns named like an added one are replaced.

    ``read_back`` also restores every text from what was made of it and adds the digest, ``restored_sha256``. That happens
    while the training texts are at hand, so they need not be sent to Python again as :func:`restored_text` does.
    """
    @F.arrow_udf(RESULT[:-1] + ",restored_sha256:string>" if read_back else RESULT)
    def arranged(texts: pa.Array, h1: pa.Array, h2: pa.Array, h3: pa.Array, h4: pa.Array) -> pa.Array:
        draws = np.stack([h.to_numpy(zero_copy_only=False) for h in (h1, h2, h3, h4)])
        made = pa.concat_arrays([_arrange(data, offsets, draws[:, rows], rate, spm_rate, markers)
                                 for rows, data, offsets in _groups(texts)])
        return _with_digest(made, markers) if read_back else made

    added = ("n_lines", "form", "prefix_chars", "middle_chars", "fim_text", *["restored_sha256"] * read_back)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    return docs.select(F.struct(*kept).alias("row"), arranged(F.col(text_col), *draws).alias("made")).select("row.*", "made.*")


def restored_text(fim_text: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The exact text that :func:`fill_in_middle` was given; empty for null."""
    @F.arrow_udf("string")
    def restored(texts: pa.Array, forms: pa.Array) -> pa.Array:
        return _read_back(texts, forms, markers)

    return restored(fim_text, form)
