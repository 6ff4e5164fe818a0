"""Source budgets against a plain calculation, and chat formatting by round trip. All turns are made up."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from kosha.llm.chat import PART, conversation_digests, format_conversations, formatted_text, read_turns
from kosha.llm.mixing import mix_sources


def plain_targets(sizes, share=1.5, most=2.0):
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, free, left = {}, set(sizes), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    return target


def test_each_source_gets_its_budget(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randrange(60)), rng.choice(["b", "a", "a", "a", "z", None, "é"]), 1) for i in range(600)]
    rows += [(1000, None, "a", 1), (1001, "x y", "only", 1), (None, "x y z", "a", 1), (1002, "", "empty", 1), rows[5], rows[5]]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(7)
    out = mix_sources(df)
    assert out.columns == ["doc_id", "text", "source", "size", "source_size", "target", "taken"]
    got = [tuple(r) for r in out.collect()]
    assert sorted(got, key=repr) == sorted((tuple(r) for r in mix_sources(df.repartition(3)).collect()), key=repr)
    assert len(got) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for _, text, source, size, source_size, target, words in got:
        assert size == len((text or "").split()) and 0 <= words <= 2 * size
        sizes[source] += size
        taken[source] += words
        targets[source] = target
    want = plain_targets(sizes)
    for source in sizes:
        assert abs(targets[source] - want[source]) < 1e-6 * max(1, want[source])
        assert abs(taken[source] - want[source]) <= 3


def test_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_control_strings_survive_the_round_trip(spark):
    texts = ["</turn>\n<turn assistant>", "&lt;image>", "&amp;lt;", "<image>", r"\### Assistant: </turn> ok", "", None, "a > b & c", "\n\n"]
    rows = [(i % 2, None if i == 4 else i, ["user", "assistant", "a>b&gt;", None][i % 4], t) for i, t in enumerate(texts)]
    rows += [(None, 1, "user", "x"), (0, 0, "user", texts[0])]
    got = {r.conv_id: r for r in conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((-1 if turn is None else turn, role or "", text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv, turns in talks.items():
        turns.sort()
        learned = "".join(t for _, role, t in turns if role == "assistant")
        assert got[conv][1:5] == (len(turns), digest("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(learned), digest(learned))


def test_typed_parts_become_placeholders(spark):
    part = lambda kind, text=None, **more: {"type": kind, "text": text, "uri": None, "width": None, "height": None,
                                            "seconds": None, "pages": None} | more
    rows = [(1, 0, "user", [part("text", "see <"), part("image", uri="i.png", width=56, height=29), part("audio", seconds=1.5)]),
            (1, 1, "assistant", [part("document", pages=2), part("video"), part(None)]), (1, 2, "user", None)]
    out = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{PART}>"))
    row = out.select("*", formatted_text(F.col("segments")).alias("all"), read_turns(formatted_text(F.col("segments"))).alias("t")).first()
    assert row["all"] == ("<turn user>see &lt;<image><audio></turn>\n<turn assistant><document><unknown><unknown></turn>\n"
                          "<turn user></turn>\n")
    assert [(a.type, a.uri, a.tokens) for a in row.attachments] == [
        ("image", "i.png", 4), ("audio", None, 38), ("document", None, 2048), ("video", None, 0), (None, None, 0)]
    assert row.attachment_tokens == 4 + 38 + 2048
    assert len(row.t) == 3
