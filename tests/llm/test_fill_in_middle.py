"""Fill-in-the-middle texts against a plain version that cuts and joins strings. All texts are made up."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kosha.llm import fill_in_middle as fim


def plain_version(doc_id, text, rate=100, spm_rate=50, seed=7):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < spm_rate:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def texts():
    rng = random.Random(5)
    pieces = ["a", "é", "名", "🎈", "\n", "\n", "<", "P", ">", "<P", "S>", " ", "\r", "word "]
    made = ["".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(300)]
    return made + ["", None, "\n", "\n\n\n", "no break", "<P>", "x<M>\ny", "ends in <\nP>", "<S\n>", "é\n" * 70_000, "long " * 50_000, "", "a\n"]


@pytest.mark.parametrize("group, window", [(64, 7), (1 << 22, 1 << 20)])
@pytest.mark.parametrize("rate, spm_rate", [(100, 50), (60, 20)])
def test_matches_plain_version_and_restores(monkeypatch, group, window, rate, spm_rate):
    monkeypatch.setattr(fim, "GROUP_BYTES", group)
    monkeypatch.setattr(fim, "WINDOW_BYTES", window)
    rows = [t for t in texts() if group > 64 or len(t or "") < 1000]
    digests = [hashlib.sha256(f"7:{i}".encode()).hexdigest() for i in range(len(rows))]
    draws = np.array([[int(d[8 * k:8 * k + 8], 16) for d in digests] for k in range(4)])
    column = pa.array(["cut off", *rows], pa.string())[1:]
    made = pa.concat_arrays([fim._arrange(data, offsets, draws[:, part], rate, spm_rate, fim.Markers())
                             for part, data, offsets in fim._groups(column)])
    assert [tuple(r.values()) for r in made.to_pylist()] == [plain_version(i, t, rate, spm_rate) for i, t in enumerate(rows)]
    forms = np.array(made.field("form").to_pylist(), dtype=object)
    back = pa.concat_arrays([fim._restore(data, offsets, forms[part], fim.Markers())
                             for part, data, offsets in fim._groups(made.field("fim_text"))])
    assert back.to_pylist() == [t or "" for t in rows]


def test_rows_keep_their_columns(spark):
    rows = [(i, t, i % 3, "old") for i, t in enumerate(texts())] + [(None, "a\nb\nc", 1, "old"), (3, "a\nb\n", 1, "old"), (3, "a\nb\n", 1, "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, form string").repartition(3)
    out = fim.fill_in_middle(docs)
    assert out.columns == ["doc_id", "text", "label", "n_lines", "form", "prefix_chars", "middle_chars", "fim_text"]
    got = out.withColumn("back", fim.restored_text(F.col("fim_text"), F.col("form"))).collect()
    assert sorted(((r.doc_id, r.text, r.label) for r in got), key=repr) == sorted((r[:3] for r in rows), key=repr)
    for r in got:
        assert tuple(r[3:8]) == plain_version(r.doc_id, r.text) and r.back == (r.text or "")


def test_no_rows_and_bad_markers(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    with pytest.raises(ValueError):
        fim.Markers(prefix="P>")


def test_texts_are_read_back_where_they_are_made(spark):
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    out = fim.fill_in_middle(docs, rate=60, read_back=True)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    digest = {r.doc_id: r.restored_sha256 for r in out.collect()}
    assert digest == {i: hashlib.sha256((text or "").encode()).hexdigest() for i, text in enumerate(texts())}
