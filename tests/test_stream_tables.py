"""Tables and messages that streams write: no row is lost or repeated when checkpoints take turns or batches are retried."""

import json

import pytest

from kosha.sources.sinks import publish_json_array
from kosha.streaming import upsert_log
from kosha.streaming.upsert_log import UpsertLog


@pytest.fixture
def query_of(monkeypatch):
    """Lets a test say which streaming query writes the next batch."""
    current = {"id": "a"}
    monkeypatch.setattr(upsert_log, "_query_id", lambda spark: current["id"])
    monkeypatch.setattr(upsert_log, "BATCHES_PER_STATE", 3)
    return current


def test_alternating_checkpoints_keep_every_row(spark, tmp_path, query_of):
    log = UpsertLog(str(tmp_path / "table"), ["id"], "version")
    numbers = {"a": 0, "b": 0}
    for step in range(14):
        query = query_of["id"] = "aabbba"[step % 6]
        batch = spark.createDataFrame([(step, 1), (1000, step)], "id long, version long").coalesce(1)
        log.append(batch, numbers[query])
        if step % 4 == 0:
            log.append(batch, numbers[query])
        numbers[query] += 1
        got = {r.id: r.version for r in log.current(spark).collect()}
        assert got == {i: 1 for i in range(step + 1)} | {1000: step}
    assert len(upsert_log.list_subfolders(spark, f"{log.root}/states")) == 4
    # Either query's last batch can be left out, as a retry needs.
    for query, step in (("a", 13), ("b", 10)):
        query_of["id"] = query
        assert {r.id for r in log.current(spark, but=numbers[query] - 1).collect()} == {*range(14), 1000} - {step}


def test_a_large_batch_is_one_message(spark, tmp_path):
    path = str(tmp_path / "message")
    publish_json_array(spark.range(2500).selectExpr("id", "if(id = 7, null, 'x') as note").repartition(6), path)
    messages = [json.loads(r.value) for r in spark.read.text(path).collect()]
    assert len(messages) == 1 and sorted(m["id"] for m in messages[0]) == list(range(2500))
    assert {"id": 7, "note": None} in messages[0]
