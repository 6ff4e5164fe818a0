"""Language identification on held-out texts, leaks against an exact edit distance, licences against plain Dice."""

import itertools
import math
import random
import re

import pytest

from kosha.llm.benchmark_leaks import PASSAGE, edits_within, find_leaks, plain
from kosha.llm.language_id import UNKNOWN, fit_piece_model, predict_language, read_vocabulary, word_scores
from kosha.llm.licenses import TEMPLATES, Templates, find_licenses

SYLLABLES = {"en": "the and ing tion er of sh wh ou", "de": "der die sch ung ich ver ein und ge", "fr": "le eau ou que é ai tre è ent"}


def text_in(rng, lang, words):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [(i, lang, text_in(rng, lang, 60)) for i, lang in enumerate(["en", "de", "fr"] * 30)] + [(900, None, "x"), (901, "en", None)]
    return fit_piece_model(spark.createDataFrame(rows, "id long, lang string, text string"), read_vocabulary())


def test_held_out_texts_are_recognised(spark, model):
    rng = random.Random(7)
    want = {i: lang for i, lang in enumerate(["en", "de", "fr"] * 20)}
    rows = [(i, text_in(rng, lang, 8), "?") for i, lang in want.items()]
    rows += [(100, None, "?"), (101, "", "?"), (102, "12 !? ½", "?"), (103, "the " * 100_000, "?"), (104, "sch" * 50_000, "?")]
    found = {r.doc_id: r for r in predict_language(
        spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()}
    assert sum(found[i].lang_pred == lang for i, lang in want.items()) >= 58
    assert [(found[i].lang_pred, found[i].score) for i in (100, 101, 102)] == [(UNKNOWN, 0.0)] * 3
    assert (found[103].lang_pred, found[104].lang_pred) == ("en", "de")
    assert all(0 <= r.score <= 1 for r in found.values())


def test_word_probability_sums_all_segmentations(model):
    vocabulary = read_vocabulary()
    word = "▁thes"
    total = 0.0
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        parts = "".join(c + "|" * k for c, k in zip(word, [*cuts, 0], strict=True)).split("|")
        chance = 1.0
        for part in parts:
            key = 0
            for letter in part:
                key = (key * 0x9E3779B97F4A7C15 + ord(letter)) % 2**64
            at = [i for i, k in enumerate(vocabulary.keys.tolist()) if k == key]
            chance *= model.chances[at[0], 0] if at else 0.0
        total += chance
    score = word_scores(["thes"], model)[0, 0]
    assert abs(score - math.log(total)) < 1e-9


def test_a_rare_language_is_learned_from_all_its_texts(spark):
    rng = random.Random(5)
    rows = [(i, "en" if i % 700 else "de", text_in(rng, "en" if i % 700 else "de", 20)) for i in range(2000)]
    model = fit_piece_model(spark.createDataFrame(rows, "id long, lang string, text string"), read_vocabulary(), sample_rows=20)
    assert model.languages == ("de", "en")
    texts = [(i, text_in(rng, "de", 20)) for i in range(30)]
    found = predict_language(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()
    assert sum(r.lang_pred == "de" for r in found) >= 29


def test_a_model_of_nothing_knows_no_language(spark):
    model = fit_piece_model(spark.createDataFrame([], "id long, lang string, text string"), read_vocabulary())
    rows = predict_language(spark.createDataFrame([(1, "the")], "doc_id long, text string"), model).collect()
    assert [tuple(r) for r in rows] == [(1, UNKNOWN, 0.0, None)]


def edit(rng, text, n):
    letters = list(text)
    for _ in range(n):
        at = rng.randrange(len(letters))
        letters[at:at + rng.randrange(2)] = rng.choice(["", "q", "z"])
    return "".join(letters)


def test_leaks_with_few_edits_are_found(spark):
    rng = random.Random(4)
    items = [(i, text_in(rng, "en", n)) for i, n in enumerate([12, 20, 30, 45])] + [(8, "too short"), (9, None), (None, "x" * 50)]
    fill = lambda: text_in(rng, "fr", 40)
    docs, want = [], set()
    for i in range(4):
        for edits in (0, 1, 3):
            number = len(docs)
            docs.append((number, f"{fill()}  {edit(rng, items[i][1].upper(), edits)}\n{fill()}", 0))
            want.add((number, i))
    docs += [(50 + i, text_in(rng, "en", 200), 0) for i in range(10)] + [(90, None, 0), (91, "", 0), (92, items[1][1], 0), (92, items[1][1], 0)]
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string, item long"),
                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want | {(92, 1)} and len(got) == len(want) + 1
    text = plain(docs[0][1])
    first = next(r for r in got if r.doc_id == 0)
    assert plain(items[0][1])[:PASSAGE] in text[first.start:first.stop] and first.edits == 0


def test_quotes_are_found_wherever_they_start(spark):
    rng = random.Random(12)
    item = plain(text_in(rng, "en", 80))[:330]
    quotes = [item[at:at + size] for size in (94, 95, 110, 120) for at in range(0, len(item) - size, 7)]
    quotes += [edit(rng, item[at:at + 100], 3) for at in range(0, 230, 7)]
    docs = [(i, f"{text_in(rng, 'fr', 30)} {q} {text_in(rng, 'fr', 30)}") for i, q in enumerate(quotes)]
    docs += [(1000, item[:95]), (1001, item[40:100]), (1002, f"{item} {text_in(rng, 'fr', 90)} {item}")]
    got = {r.doc_id: r for r in find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                           spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert set(got) == {*range(len(quotes)), 1000, 1002}
    assert (got[1002].passages, got[1002].edits) == (2, 0)


def test_short_items_are_found_as_whole_words(spark):
    rng = random.Random(3)
    answers = ["in 1969", "Paris", "è vero", "42", "c++", "in", "", "Paris"]
    parts = ["in", "1969", "19690", "paris", "Paris,", "comparison", "è", "vero", "42", "(42)", "c++", "c+++x", "\n", "x42", "IN"]
    docs = [(i, " ".join(rng.choices(parts, k=rng.randrange(7)))) for i in range(200)] + [(500, None)]
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                     spark.createDataFrame(list(enumerate(answers)), "item_id long, text string")).collect()
    word = r"[^\W_]"
    whole = lambda t: (rf"(?<!{word})" if t[0].isalnum() else "") + re.escape(t) + (rf"(?!{word})" if t[-1].isalnum() else "")
    want = {(d, i) for d, text in docs for i, a in enumerate(answers) if a and re.search(whole(plain(a)), plain(text))}
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) > 100


def test_edits_within_a_region():
    assert edits_within("kitten", "a sitting cat", 3) == 2
    assert edits_within("kitten", "a sitting cat", 1) is None
    assert edits_within("abc", "xxabcxx", 0) == 0


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


def test_licenses_match_plain_dice(spark):
    rng = random.Random(9)
    mit, gpl = TEMPLATES["MIT"][2], TEMPLATES["GPL-3.0"][1]
    changed = " ".join(w for i, w in enumerate(mit.split()) if i % 25)
    docs = [(1, f"{text_in(rng, 'en', 50)}\nReleased under the MIT License.", "a"), (2, f"# {changed}\n\n{gpl}", "a"), (3, None, "a"),
            (4, "", "a"), (5, text_in(rng, "en", 3000), "a"), (6, "the mit license of the apache", "a"), (7, "LICENSED under CC-BY 4.0", "a")]
    got = find_licenses(spark.createDataFrame(docs, "doc_id long, text string, license string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(1, "MIT"), (2, "GPL-3.0"), (2, "MIT"), (7, "CC-BY-4.0")]
    for r in got:
        part = words(dict((d[0], d[1]) for d in docs)[r.doc_id])[r.start_word:r.stop_word]
        own = set(zip(part, part[1:]))
        best = max(2 * len(own & t) / (len(own) + len(t)) for text in TEMPLATES[r.license]
                   for t in [set(zip(words(text), words(text)[1:]))])
        assert abs(best - r.score) < 1e-9 and r.score >= 0.8


def test_a_license_has_to_be_close_enough():
    templates = Templates({"L": ("a b c d e f g h i j k",)}, 0.8)
    assert templates.matches("a b c d e f g h i j x")[0][1] > 0.9
    assert not templates.matches("a b c d x e f g y h i")


def test_each_license_text_is_told_from_its_neighbours():
    templates = Templates(TEMPLATES, 0.8)
    for name, texts in TEMPLATES.items():
        for text in texts:
            assert [m[:2] for m in templates.matches(f"first some words {text} and then others")] == [(name, 1.0)]
            parts = text.split()
            if len(parts) > 40:
                changed = " ".join(w for i, w in enumerate(parts) if i % 40 != 20)
                assert [m[0] for m in templates.matches(changed)] == [name]


def test_a_notice_elsewhere_leaves_a_text_to_its_own_license():
    text = TEMPLATES["BSD-3-Clause"][-1].replace("copyright holder", "Example Foundation")
    assert text.startswith("Redistribution and use in source and binary forms")
    found = Templates(TEMPLATES, 0.8).matches(f"Released under the BSD 3-Clause License. See below for what that means. {text}")
    assert [m[0] for m in found] == ["BSD-3-Clause"]
