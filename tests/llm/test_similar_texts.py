"""Near-duplicate components against an all-pairs comparison."""

import random
import re

from kosha.llm.shingles import SLICE_BYTES, shingle_hashes, word_hashes
from kosha.llm.similar_texts import similar_text_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = find(i), find(j)
                root[a] = root[b] = a if rows[a][0] < rows[b][0] else b
    return {rows[i][0]: (len(sets[i]), rows[find(i)][0]) for i in range(len(rows))}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = ["", None, "  \n\t", "one", "ONE", "one two three four five", "One two three four five", "é É", "É é", "a\x0bb\x0cc",
             "a b c"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([30, 90, 200]))
        texts += [" ".join(base), " ".join(base).upper()]
        texts += [edited(rng, base, c) for c in (1, 1, 2, 3, 4, 6, 9)]
        texts.append(" ".join(base) + " " + passage)
    base = rng.choices(vocabulary, k=150)
    texts += [edited(rng, base, rng.randrange(12)) for _ in range(80)]
    chain = rng.choices(vocabulary, k=100)
    for _ in range(20):
        chain = chain[4:] + rng.choices(vocabulary, k=4)
        texts.append(" ".join(chain))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, set_key string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_text_components(df).collect()}
    assert got == brute_force(rows)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert similar_text_components(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d e f"), (None, None), (3, "a b c d e f"), (3, "a b c d e f")]
    got = sorted((tuple(r) for r in similar_text_components(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == sorted([(None, 2, 3), (None, 0, None), (3, 2, 3), (3, 2, 3)], key=str)


def test_long_texts_hash_like_short_ones():
    rng = random.Random(1)
    words = [f"w{rng.randrange(10**5)}" for _ in range(SLICE_BYTES // 3)]
    long, = word_hashes([" ".join(words).encode()])
    short = [h[0] for h in word_hashes([w.encode() for w in words])]
    assert long.tolist() == [int(h) for h in short]
    assert len(shingle_hashes(long)) == len(words) - 4
