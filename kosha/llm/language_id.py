"""Language identification by unigram piece models summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability in a language is the sum over all ways to cut it into pieces,
found by a forward pass over its letters; a text's is the product over its words.
No single segmentation has to be chosen, so rare and mixed-up words still speak
for the languages whose pieces they are made of. The probabilities are fitted to
labelled texts by expectation maximisation, whose counting runs as Spark jobs.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha.sources.sinks import materialize

UNKNOWN = "und"
#: Runs of letters; longer ones are taken in parts of 24, which keeps their probabilities within a double's range.
WORD = re.compile(r"[^\W\d_]{1,24}")
START = "▁"
RARE = 1e-9
ROUNDS = 3
#: Rows to learn each language from, about; all of a language that has fewer.
SAMPLE_ROWS = 5000
_MEMO_STRINGS = 300_000
_TOGETHER = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """A vocabulary as sorted hashes; a piece's number is its place among them."""

    keys: np.ndarray
    longest: int
    likely: np.ndarray  # by a key's first 20 bits, whether any piece has them

    @staticmethod
    def of(pieces: Sequence[str]) -> Pieces:
        keys = []
        for piece in pieces:
            key = 0
            for letter in piece:
                key = (key * int(_STEP) + ord(letter)) % 2**64
            keys.append(key)
        known = np.unique(np.array(keys, dtype=np.uint64))
        likely = np.zeros(1 << 20, dtype=bool)
        likely[known >> np.uint64(44)] = True
        return Pieces(known, max(map(len, pieces)), likely)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece numbers; the number of pieces for what is none."""
        out = np.full(keys.shape, len(self.keys), dtype=np.int32)
        maybe = np.nonzero(self.likely[keys >> np.uint64(44)])
        at = np.searchsorted(self.keys, keys[maybe])
        out[maybe] = np.where(self.keys[np.minimum(at, len(self.keys) - 1)] == keys[maybe], at, len(self.keys))
        return out


def read_vocabulary(path: str | None = None) -> Pieces:
    """The lower-cased pieces of letters in a SentencePiece model file, by default the one in ``TOKENIZER_DIR``."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return Pieces.of([p.lower() for p in found if p == START or p.removeprefix(START).isalpha()])


@dataclass(frozen=True)
class PieceModel:
    """``chances`` has a row per piece, one of 0 for strings that are no piece and one for unknown letters; a column per language."""

    languages: tuple[str, ...]
    pieces: Pieces
    chances: np.ndarray


def _chances(counts: np.ndarray) -> np.ndarray:
    ends = np.repeat([[0.0], [RARE]], counts.shape[1], axis=1)
    return np.concatenate([counts / counts.sum(axis=0), ends])


class Segmentations:
    """All ways to cut some words into pieces, for many words at once."""

    def __init__(self, words: Sequence[str], pieces: Pieces):
        self.sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        width = int(self.sizes.max())
        codes = np.zeros((len(words), width), dtype=np.uint64)
        codes[:, 0] = ord(START)
        codes[:, 1:][np.arange(1, width) < self.sizes[:, None]] = np.frombuffer(
            "".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        self.width = width
        self.arcs = []  # by length less 1: for each start, by word, the piece's number
        keys = np.zeros_like(codes)
        for size in range(1, min(pieces.longest, width) + 1):
            keys = keys[:, :width - size + 1] * _STEP + codes[:, size - 1:]
            found = pieces.find(keys)
            if size == 1:
                found[found == len(pieces.keys)] += 1
            self.arcs.append(np.ascontiguousarray(found.T))

    def sums(self, chances: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
        """Forward pass: by position and word, the summed probability of all segmentations up to there."""
        out = np.zeros((self.width + 1, *shape))
        out[0] = 1
        for end in range(1, self.width + 1):
            for size in range(1, min(len(self.arcs), end) + 1):
                out[end] += out[end - size] * chances(self.arcs[size - 1][end - size])
        return out


def word_scores(words: Sequence[str], model: PieceModel) -> np.ndarray:
    """Log probability of each word in each language."""
    cuts = Segmentations(words, model.pieces)
    sums = cuts.sums(lambda p: model.chances[p], (len(words), len(model.languages)))
    return np.log(sums[cuts.sizes, np.arange(len(words))])


def _words(text: str | None) -> list[str]:
    words = WORD.findall(text.lower()) if text else []
    return [w for w in words if any(map(str.isalpha, w))]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[tuple[str, str]] = Counter()
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            known = lang.as_py()
            counts.update((known, w) for w in _words(text.as_py()))
        yield pa.record_batch([pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()),
                               pa.array(counts.values(), pa.int64())], names=["lang", "word", "n"])


def _expected_pieces(model: PieceModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each piece is expected in counted words, over all segmentations weighted by probability."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {lang: i for i, lang in enumerate(model.languages)}
        expected = np.zeros_like(model.chances)
        for batch in batches:
            for at in range(0, batch.num_rows, _TOGETHER):
                langs, words, counts = (c.to_pylist() for c in batch.slice(at, _TOGETHER).columns)
                lang = np.array([number[x] for x in langs])
                cuts = Segmentations(words, model.pieces)
                before = cuts.sums(lambda p, lang=lang: model.chances[p, lang], (len(words),))
                row = np.arange(len(words))
                after = np.zeros_like(before)
                after[cuts.sizes, row] = np.array(counts) / before[cuts.sizes, row]
                for start in range(cuts.width - 1, -1, -1):
                    for size in range(1, min(len(cuts.arcs), cuts.width - start) + 1):
                        piece = cuts.arcs[size - 1][start]
                        rest = model.chances[piece, lang] * after[start + size]
                        after[start] += rest
                        np.add.at(expected, (piece, lang), before[start] * rest)
        piece, lang = np.nonzero(expected[:-2])
        yield pa.record_batch([pa.array(lang, pa.int32()), pa.array(piece, pa.int32()), pa.array(expected[piece, lang])],
                              names=["lang", "piece", "n"])
    return run


def fit_piece_model(labelled: DataFrame, pieces: Pieces, sample_rows: int = SAMPLE_ROWS) -> PieceModel:
    """Fit piece probabilities to ``(id, lang, text)`` rows.

    The fit uses about ``sample_rows`` rows of each language, chosen by a hash of ``id``, and all rows of a language that has
    no more. What reaches the Spark driver is one number for each language and piece. Rows with a null language or text
    are ignored.
    """
    known = labelled.filter("lang is not null and text is not null")
    frequent = {r.lang: sample_rows / r.n for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).filter(
        F.col("n") > sample_rows).collect()}
    sample = known
    if frequent:
        shares = F.create_map(*[F.lit(x) for pair in frequent.items() for x in pair])
        sample = known.filter(F.pmod(F.xxhash64("id"), F.lit(10**12)) < F.coalesce(shares[F.col("lang")], F.lit(1.0)) * 10**12)
    words = materialize(sample.select("lang", "text").mapInArrow(_count_words, "lang string, word string, n long")
                        .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    languages = tuple(sorted(r.lang for r in words.select("lang").distinct().collect()))
    model = PieceModel(languages, pieces, _chances(np.ones((len(pieces.keys), len(languages)))))
    for _ in range(ROUNDS if languages else 0):
        counts = np.full((len(pieces.keys), len(languages)), 0.01)
        for r in words.mapInArrow(_expected_pieces(model), "lang int, piece int, n double").groupBy(
                "lang", "piece").agg(F.sum("n").alias("n")).collect():
            counts[r.piece, r.lang] += r.n
        model = PieceModel(languages, pieces, _chances(counts))
    return model


class _Memo:
    """Scores of the strings between white space met so far in a task, so that a repeated one is scored once.

    The last column counts a string's letters and word starts, the symbols that its pieces cover.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.rows: dict[str, int] = {}
        self.scores = np.empty((0, len(model.languages) + 1))

    def add(self, strings: set[str]) -> None:
        if len(self.rows) > _MEMO_STRINGS:
            self.__init__(self.model)
        new = list(strings.difference(self.rows))
        found = [_words(s) for s in new]
        owner = np.repeat(np.arange(len(new)), [len(f) for f in found])
        words = [w for f in found for w in f]
        scores = np.zeros((len(new), self.scores.shape[1]))
        by_size = np.argsort([len(w) for w in words])
        for at in range(0, len(words), _TOGETHER):
            some = by_size[at:at + _TOGETHER]
            np.add.at(scores[:, :-1], owner[some], word_scores([words[i] for i in some], self.model))
            np.add.at(scores[:, -1], owner[some], [len(words[i]) + 1 for i in some])
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
        self.scores = np.concatenate([self.scores, scores])

    def total(self, strings: list[str]) -> np.ndarray:
        return self.scores[np.fromiter(map(self.rows.__getitem__, strings), np.int64, len(strings))].sum(axis=0)


def _predict(model: PieceModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _Memo(model)
        for batch in (b.slice(i, 512) for b in batches for i in range(0, b.num_rows, 512)):
            texts = [(t.as_py() or "").lower().split() if model.languages else [] for t in batch.column(1)]
            memo.add(set().union(*texts))
            langs, scores, fits = [], [], []
            for strings in texts:
                *total, symbols = memo.total(strings)
                if symbols:
                    best = int(np.argmax(total))
                    langs.append(model.languages[best])
                    scores.append(float(1 / np.exp(np.array(total) - total[best]).sum()))
                    fits.append(float(total[best] / symbols))
                else:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    fits.append(None)
            yield pa.record_batch([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(fits, pa.float64())],
                                  names=["row", "lang_pred", "score", "fit"])
    return run


def predict_language(docs: DataFrame, model: PieceModel, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of each row with ``lang_pred``, ``score`` and ``fit``.

    ``score`` is the language's posterior probability among the known ones. ``fit`` is the text's log probability in it for
    each letter and word start, which tells whether it is that language at all; null for ``und``.
    Texts that are null or have no letter, and all texts if the model knows no language, get ``und`` and 0. Languages that
    tie go to the first by name. Only the text is looked at; columns outside ``keep`` are dropped.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(text_col).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_predict(model), f"row {kind}, lang_pred string, score double, fit double").select(
        "row.*", "lang_pred", "score", "fit")
