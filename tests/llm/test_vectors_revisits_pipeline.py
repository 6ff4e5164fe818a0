"""Embedding links against all pairs, revisits against a plain look-up, and the pipeline's promises on made-up rows."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from kosha.llm import similar_vectors
from kosha.llm.revisits import canonical_url, resolve_revisits
from kosha.llm.similar_vectors import similar_vector_components


def all_pairs(rows):
    units = {}
    for i, v in rows:
        v = np.array([np.nan if x is None else x for x in v or [0.0]], dtype=float)
        if np.isfinite(v).all() and v.any():
            units[i] = np.concatenate([v, np.zeros(8 - len(v))]) / np.linalg.norm(v)
    near = {i: [j for j in units if j != i and units[i] @ units[j] >= 0.9] for i in units}
    label = {i: i for i, _ in rows}
    for _ in rows:
        for i in near:
            label[i] = min([label[i], *(label[j] for j in near[i])])
    return {i: (len(near.get(i, [])), label[i], label[i] == i) for i, _ in rows}


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "MEMBERS", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = [c + rng.normal(size=8) * s for c in centres for s in (0.05, 0.2, 0.35) for _ in range(12)]
    vectors += list(rng.normal(size=(60, 8))) + [centres[0], centres[0], centres[0] * 1e-30]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, []), (902, [0.0] * 8), (903, [1.0, None]), (904, [float("nan")] * 8), (905, [float("inf"), 1.0]), (906, [2.0]), (907, [5.0])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, cell int").repartition(5)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vector_components(df).collect()}
    assert got == all_pairs(rows)


def test_vectors_are_stored_once_however_many_cells_they_meet(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "MEMBERS", 20)
    stored, write = {}, similar_vectors.materialize
    monkeypatch.setattr(similar_vectors, "materialize", lambda df, name: stored.setdefault(name, write(df, name)))
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(4).normal(size=(200, 8)))]
    similar_vector_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    total, largest = stored["vector-blocks"].selectExpr("sum(size(ids))", "max(size(ids))").first()
    assert total == 200 and largest <= 20


def test_rows_that_repeat_an_id_come_back_once_each(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, None), (4, None)]
    got = sorted(tuple(r) for r in similar_vector_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect())
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (4, 0, 4, True), (4, 0, 4, True)]


def test_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert similar_vector_components(spark.createDataFrame([], schema)).collect() == []
    assert [tuple(r) for r in similar_vector_components(spark.createDataFrame([(4, None)], schema)).collect()] == [(4, 0, 4, True)]


def test_canonical_urls(spark):
    cases = {"HTTP://www.Example.org": "example.org/", "https://u@example.org:443/a?b=2&a=1#x": "example.org/a?a=1&b=2",
             "http://example.org:8080/A": "example.org:8080/A", "urn:x#y": "urn:x", "": ""}
    rows = spark.createDataFrame([(k,) for k in cases], "url string").select("url", canonical_url(F.col("url")).alias("key"))
    assert {r.url: r.key for r in rows.collect()} == cases


RECORD = ("record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, digest string,"
          " body string, key string")


def test_revisits_take_the_latest_earlier_response(spark):
    rng = random.Random(8)
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    rows = []
    for i in range(400):
        url = "http://hot.example.org/" if rng.random() < 0.5 else f"https://www.example.org/{rng.randrange(20)}"
        full = rng.random() < 0.3
        rows.append((i, url, day(rng.randrange(60)), "response" if full else "revisit", 200 if full else 304, {}, None, f"body {i}" if full else None, "x"))
    want = {}
    for r in rows:
        if r[3] == "revisit":
            before = [(q[2], q[0]) for q in rows if q[3] == "response" and q[1] == r[1] and q[2] <= r[2]]
            want[r[0]] = max(before)[1] if before else None
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, RECORD).repartition(6)).collect()}
    assert {i: r.response_id for i, r in got.items()} == want
    assert all(r.body == (f"body {r.response_id}" if r.response_id is not None else None) for r in got.values())


def test_validators_and_headers(spark):
    at = dt.datetime(2025, 1, 1)
    later = at + dt.timedelta(days=1)
    old = {"etag": 'W/"1"', "content-length": "5", "date": "old", "server": "s"}
    rows = [
        (1, "http://a.example/", at, "response", 200, old, "d", "hello", None),
        (2, "https://www.a.example", later, "revisit", 304, {"etag": '"1"', "content-length": "0", "date": "new"}, None, None, None),
        (3, "http://a.example/", later, "revisit", 304, {"etag": '"2"'}, None, None, None),
        (4, "http://a.example/", later, "revisit", 304, None, "other", None, None),
        (5, "http://b.example/", later, "revisit", 304, None, None, None, None),
        (6, "http://b.example/", at, "response", 404, None, None, "gone", None),
        (7, None, later, "revisit", 304, None, None, None, None),
    ]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, RECORD)).collect()}
    assert {i: r.outcome for i, r in got.items()} == {2: "resolved", 3: "changed", 4: "changed", 5: "no response"}
    assert got[2].headers == {"etag": '"1"', "content-length": "5", "date": "new", "server": "s"} and got[2].body == "hello"
    assert got[3].headers is None and got[3].body is None
    assert resolve_revisits(spark.createDataFrame([], RECORD)).collect() == []


def test_copies_of_records_give_one_row_each(spark):
    at = dt.datetime(2025, 1, 1)
    response = (1, "http://a.example/", at, "response", 200, {"server": "s"}, "d", "hello", None)
    revisit = (2, "http://a.example/", at + dt.timedelta(days=1), "revisit", 304, None, "d", None, None)
    got = resolve_revisits(spark.createDataFrame([response, revisit, revisit, response], RECORD)).collect()
    assert [(r.record_id, r.response_id, r.body) for r in got] == [(2, 1, "hello")] * 2


def test_only_texts_in_known_languages_stay(spark):
    rng = random.Random(7)
    syllables = {"en": ["the", "and", "ing", "er", "ou", "sh"], "fr": ["le", "que", "ment", "eau", "é", "la"]}
    prose = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 4))) for _ in range(60))
    good = [(i, prose(lang), lang, "s", 0) for i in range(150) for lang in ("en", "fr")] + [(None, prose("en"), None, "s", 0)]
    letters = lambda: " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randrange(3, 9))) for _ in range(40))
    bad = [(None, letters(), None, "s", 0), (1, letters(), None, "s", 0), (900, "kjhg " * 30, None, "s", 0), (901, "Проверка незнакомого языка", None, "s", 0)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted(good, key=repr)
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == len(good + bad)


def test_plain_numbers_are_no_secrets_and_null_ids_are_judged_alone(spark):
    # The token is made up.
    texts = ["order number 1234567890123456 shipped", 'token = "0123456789abcdef0123"', "nothing here", None]
    docs = spark.createDataFrame([(None, t, "en", "s", 0) for t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.text for r in corpus_pipeline.without_secrets(spark, docs, "").collect()} == {texts[0], texts[2], None}


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices(["the", "and", "ing", "er", "ou", "sh"], k=rng.randrange(1, 4))) for _ in range(n))
    passage = prose(40)
    clean = [(i, prose(80), "en", f"s{i % 3}", 0) for i in range(40)]
    copy = clean[0][1]
    bad = [(100, copy, "en", "s0", 0), (101, copy + " end", None, "s1", 0), (102, f"{prose(30)} {passage} {prose(30)}", "en", "s0", 0),
           (103, f"{prose(50)} token = \"0123456789abcdef0123\"", "en", None, 0), (104, "12 34", "en", "s0", 0), (105, None, "en", "s0", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(clean + bad, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), schema)
    assert sorted(r.doc_id for r in docs.collect()) == list(range(40))
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert abs(sum(r.words for r in mixed) - 1.5 * 40 * 80) <= 3
    assert {r.epoch for r in mixed} == {1, 2}
