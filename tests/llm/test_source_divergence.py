"""Vocabulary differences of sources against a plain count, and the transducer against a sorted list. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kosha.llm import source_divergence as sd
from kosha.llm.transducer import Transducer


def plain_version(rows, least_docs=3, most=200):
    low = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    words = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low(text))) for lang, source, text in rows]
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, found in words:
        docs[lang].update(set(found))
        counts[lang, source].update(found)
    out = set()
    for lang in {k[0] for k in counts}:
        kept = sorted((t for t, n in docs[lang].items() if n >= least_docs), key=str.encode)
        sources = [s for g, s in counts if g == lang]
        def shares(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 10**9 * (counter[t] + 1) // (total + len(kept)) for t in kept}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        of = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((of[s][t] - of[o][t]) ** 2 // of[o][t] for t in kept), o) for o in sources if o != s]
            terms = [(-((of[s][t] - usual[t]) ** 2 // usual[t]), t) for t in kept if counts[lang, s][t] and of[s][t] > usual[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))[:most if part == "term" else None]
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return sorted(out)


def corpus():
    rng = random.Random(4)
    vocabulary = ["river", "rivers", "stone", "École", "ÉCOLE", "naïve", "名前", "名", "ab", "a", "🎈x", "Re-do", "it's", "x1y"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = []
    for i in range(300):
        source = rng.choice(["web", "web", "books", None, "été"])
        words = rng.choices(vocabulary, weights=[(j * 7 + len(source or "")) % 11 + 1 for j in range(len(vocabulary))], k=rng.randrange(30))
        rows.append((rng.choice(["en", "en", "fr", None]), source, rng.choice([" ", "\n", ", "]).join(words)))
    return rows + [("xx", "one", "rare words"), ("xx", "two", None), ("xx", "two", ""), ("en", "silent", "123"), rows[0], rows[0],
                   ("en", "web", "river " * 60_000), ("en", "web", "z" * 90_000), ("yy", "alone", "a b")]


@pytest.mark.parametrize("part_terms, pass_bytes, block_bits, chunk", [(1 << 18, 1 << 26, 13, 1 << 20), (9, 900, 2, 50)])
def test_matches_plain_version(spark, monkeypatch, part_terms, pass_bytes, block_bits, chunk):
    for name, value in (("PART_TERMS", part_terms), ("PASS_BYTES", pass_bytes), ("CHUNK_BYTES", chunk), ("BLOCK_BITS", block_bits), ("HELD_COUNTS", chunk * 2)):
        monkeypatch.setattr(sd, name, value)
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, part int, n int").repartition(5)
    assert sorted(map(tuple, sd.source_divergence(docs, most_terms=15).collect())) == plain_version(rows, most=15)


def test_no_rows(spark):
    assert sd.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_shares_are_exact_for_large_counts():
    counts = np.array([0, 1, 10**12, 7 * 10**14], np.int64)
    total = 10**15 - 7
    assert sd._share(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]


def test_transducer_numbers_terms_in_order():
    rng = random.Random(1)
    terms = sorted({"".join(rng.choice("abcé") for _ in range(rng.randrange(1, 7))).encode() for _ in range(700)})
    made = Transducer.build(terms)
    asked = terms + [b"", b"zz", b"abcabcabcabc", terms[5] + b"q"]
    data = np.frombuffer(b" ".join(asked), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in asked]) - 1
    want = {t: i for i, t in enumerate(terms)}
    assert made.numbers(data, ends - [len(t) for t in asked], ends).tolist() == [want.get(t, -1) for t in asked]
    # Terms share their endings: far fewer states than distinct beginnings.
    assert len(made.finals) < len({t[:i] for t in terms for i in range(len(t) + 1)}) / 2
    assert Transducer.build([]).numbers(data, ends - 1, ends).max() == -1
