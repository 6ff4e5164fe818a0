"""Repeated lines against a plain version over all documents at once. All texts are made up."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from kosha.llm import repeated_lines
from kosha.llm.repeated_lines import LineIndex, drop_repeated_lines

WHITE = " \t\n\x0b\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def plain_version(rows, least_docs=3, least_chars=20):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least_chars:
                holders[key(line)].add((doc is not None, doc or 0))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < least_docs or max(holders[key(x)]) == (doc is not None, doc or 0)]
        out.append((doc, text, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def corpus():
    rng = random.Random(2)
    common = [f"Subscribe to the newsletter number {i}" for i in range(12)] + ["ÉCOUTEZ la radio tous les soirs", "exactly twenty chars", "only nineteen chars"]
    own = [f"A line that just one text has, {i}" for i in range(400)]
    def line():
        text = rng.choice(common) if rng.random() < 0.6 else rng.choice(own)
        return rng.choice(["", " ", "\t", " "]) + rng.choice([text, text.upper(), text]) + rng.choice(["", "\r", "  "])
    rows = [(i, "\n".join(line() for _ in range(rng.randrange(8)))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "\n\n"), (None, common[0] + "\n" + common[0]), (None, common[1]), (7, common[2]), rows[3], rows[3]]
    return rows + [(600 + i, "\n".join([common[i % 3]] * 3000)) for i in range(4)]


def test_matches_plain_version_however_batched(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_lines string").repartition(5)
    want = sorted(plain_version(rows), key=repr)
    for batch in (F.lit(0), F.coalesce(-F.floor(F.col("doc_id") / 12), F.lit(1)), F.coalesce(F.col("doc_id") % 6, F.lit(0)).cast("string")):
        out = drop_repeated_lines(docs, batch)
        assert out.columns == ["doc_id", "text", "n_lines", "n_dropped", "kept_text"]
        assert sorted((tuple(r) for r in out.collect()), key=repr) == want


def test_index_merges_runs_and_outlives_a_session(spark, tmp_path):
    root = str(tmp_path / "index")
    for doc in range(18):
        # Opened anew for each batch, as by a later run.
        LineIndex(spark, root, "bigint").add(spark.createDataFrame([(1, doc), (doc + 10, doc), (1, doc)], "line long, doc long"))
    index = LineIndex(spark, root, "bigint")
    assert [(r.first, r.last) for r in index.runs()] == [(0, 15), (16, 16), (17, 17)]
    assert [tuple(r) for r in index.repeated().collect()] == [(1, 17)]
    spark.sql(f"DROP TABLE {index._table(index.runs()[0])}")
    assert [tuple(r) for r in index.repeated().collect()] == [(1, 17)]


def test_settled_lines_are_not_added_again(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path / "index"), "bigint")
    index.add(spark.createDataFrame([(1, d) for d in (7, 8, 9)] + [(2, 9)], "line long, doc long"))
    index.add(spark.createDataFrame([(1, 3), (2, 3), (3, 3)], "line long, doc long"))
    assert sorted(r.line for r in index.read(index.runs()[1]).collect()) == [2, 3]


def test_dropped_lines_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, "A line that all texts have") for i in range(5)], "doc_id long, text string")
    plan = drop_repeated_lines(docs, F.lit(0))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(empty, F.lit(0)).collect() == []
    assert repeated_lines.FAN_IN > 1
