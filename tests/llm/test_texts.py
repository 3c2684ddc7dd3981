"""Personal data, toxicity and quality of single texts. All names, numbers and insults are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dugout.llm import personal_data, quality_classifier, quality_rules, toxicity
from dugout.llm.training import SparseRows, is_held_out

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@settings(max_examples=500, deadline=None)
@given(st.text("ab.@_-1 é", max_size=200))
def test_addresses_are_the_leftmost_matches_of_their_pattern(text):
    found = [(s.start, s.end) for s in personal_data.find_spans(text) if s.kind == "email"]
    assert found == [m.span() for m in EMAIL.finditer(text)]


def test_checks_and_context_decide_spans(spark):
    text = "card 4111 1111 1111 1111 or 4111 1111 1111 1112, ip 10.0.0.255 not 10.0.0.256, +1 (555) 010-9999"
    kinds = [(s.kind, text[s.start : s.end]) for s in personal_data.find_spans(text)]
    assert kinds == [("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255"), ("phone", "+1 (555) 010-9999")]
    assert [s.kind for s in personal_data.find_spans("IBAN GB82 WEST 1234 5698 7654 32")] == ["iban"]
    first, second = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for after in (" BIC COBADEFF", " 2024", f" {second}"):
        spans = [s for s in personal_data.find_spans(f"IBAN {first}{after}") if s.kind == "iban"]
        assert [(s.start, s.end) for s in spans] == [(5, 32), (33, 60)][: 1 + (second in after)]
    assert not personal_data.find_spans("IBAN GB83 WEST 1234 5698 7654 32")
    assert [s.kind for s in personal_data.find_spans("call (0123) 456 789")] == ["local_phone"]
    assert not personal_data.find_spans("part (0123) 456 789")
    df = spark.createDataFrame([(1, None, 5), (2, "", 6), (2, text, 7)], "doc_id long, text string, kind int")
    assert [len(r.personal_data) for r in personal_data.with_personal_data(df).collect()] == [0, 0, 3]


def test_disguised_words_are_restored():
    plain = "the idiot said a stupid thing and the clown was a loser in the trash " * 50
    counts = toxicity.count_signs([plain]).reshape(28, 28, 28) + 0.1
    restorer = toxicity.Restorer(np.log(counts / counts.sum(axis=2, keepdims=True)))
    for written, meant in {"1d10t": "idiot", "i d i o t": "idiot", "s.t.u.p.i.d": "stupid", "$tup1d": "stupid",
                           "looooser": "loser", "cl*wn": "clown", "Trash!!": "trash", "thing": "thing",
                           "id-iot": "idiot", "stu.pid": "stupid", "i  d  i o  t": "idiot", "i-d.i o_t": "idiot",
                           "id iot": "idiot", "(i d i o t)": "idiot", "'i d iot'": "idiot"}.items():
        assert meant in restorer.words(f"said {written} and"), written


def test_long_and_joined_words_are_restored():
    plain = "the idiot said a stupid thing and the clown was a loser in the trash " * 50
    counts = toxicity.count_signs([plain]).reshape(28, 28, 28) + 0.1
    restorer = toxicity.Restorer(np.log(counts / counts.sum(axis=2, keepdims=True)))
    assert "idiot" in restorer.words("i" * 30 + "dio" + "t" * 30)
    assert {"idiot", "stupid", "clown"} <= restorer.words("theidiotsaidastupidthingandtheclownwasaloser")


def test_telling_words_are_found_across_and_inside_words():
    plain = "the idiot said a stupid thing and the clown was a loser in the trash " * 50
    counts = toxicity.count_signs([plain]).reshape(28, 28, 28) + 0.1
    restorer = toxicity.Restorer(np.log(counts / counts.sum(axis=2, keepdims=True)), ["idiot", "stupid"])
    for written, meant in {"stup id": "stupid", "idio t": "idiot", "stupi d": "stupid", "theidiotsaid": "idiot", "$tu\np1d": "stupid"}.items():
        assert meant in restorer.words(f"said {written} and"), written
    assert {"idiot", "stupid"} <= restorer.words("theidiotsaidastupidthing")
    assert not {"idiot", "stupid"} & restorer.words("said the clown and the trash")


def test_decoding_finds_the_likeliest_of_all_originals():
    plain = "the idiot said a stupid thing and the clown was a loser in the trash " * 50
    counts = toxicity.count_signs([plain]).reshape(28, 28, 28) + 0.1
    restorer = toxicity.Restorer(np.log(counts / counts.sum(axis=2, keepdims=True)))
    for written in ("1d10t", "c1 0wn", "l0s-3r", "aaat", "tr*sh"):
        options = [restorer._options(m[0]) for m in toxicity.WRITTEN.finditer(written)]
        options = [o + [(x + " ", n, cost + toxicity.SPLIT_COST) for x, n, cost in o if x.strip()] for o in options]
        best = max(
            (sum(c for _, _, c in chosen) + likelihood(restorer, "".join(x for x, _, _ in chosen) + " "), "".join(x for x, _, _ in chosen).strip())
            for chosen in itertools.product(*options)
        )
        assert restorer.decode(written) == best[1]


def likelihood(restorer, text):
    state = total = 0
    for letter in text:
        number = restorer.numbers.get(letter, toxicity.OTHER if letter.isalpha() else toxicity.GAP)
        total, state = total + restorer.model[state][number], state % toxicity.SIGNS * toxicity.SIGNS + number
    return total


def test_a_small_group_leans_on_all_texts(spark):
    draw = random.Random(9)
    rows = [(n, " ".join("".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(draw.randrange(80, 300))), "large") for n in range(200)]
    rows += [(300, rows[0][1], "small"), (301, " ".join(f"{k}#$%&" for k in range(100)), "small")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'en' as lang")
    found = {r.doc_id: r.kept for r in quality_rules.judge(df).where("doc_id >= 300").collect()}
    assert found == {300: True, 301: False}


def test_toxicity_is_learned_outside_the_held_out_fold(spark):
    draw, words = random.Random(2), ["the", "and", "garden", "river", "stone", "cloud", "paper", "green"]
    rows = []
    for n in range(400):
        text = draw.choices(words, k=40) + (["grumblor", "fizzbad"] if n % 4 == 0 else [])
        rows.append((n, " ".join(draw.sample(text, len(text))), int(n % 4 == 0)))
    df = spark.createDataFrame(rows + [(900, None, None), (901, "", 1)], "doc_id long, text string, toxic int")
    scored = toxicity.with_toxicity(df, toxicity.fit(df, df.select("doc_id", "toxic"))).withColumn("held", is_held_out("doc_id"))
    for row in scored.where("doc_id < 400").collect():
        assert (row.toxicity >= 0.5) == bool(row.toxic)
    assert all(0 <= r.toxicity < 0.5 for r in scored.where("doc_id >= 900").collect())
    empty = df.limit(0)
    assert toxicity.with_toxicity(empty, toxicity.fit(empty, empty)).count() == 0


def test_ordinal_model_recovers_the_order_of_four_grades():
    draw = np.random.default_rng(1)
    place = draw.normal(0, 3, 2000)
    grades = np.digitize(place + draw.logistic(0, 0.3, 2000), [-2, 0, 2])
    share = 1 / (1 + np.exp(-place))
    rows = SparseRows([np.array([5, 9])] * 2000, [np.array([s, 1 - s]) for s in share])
    model = quality_classifier.fit_ordinal(rows, grades, np.ones(2000), 4, steps=400)
    assert (np.diff(model.thresholds) > 0).all()
    expected = model.tails(rows.dot(model.weights)).sum(axis=1)
    assert np.abs(expected - grades).mean() < 0.35 and np.corrcoef(expected, place)[0, 1] > 0.9


def test_quality_ratings_separate_held_out_texts(spark):
    draw = random.Random(4)
    rows = [(n, " ".join(draw.choice(["river", "stone", "cloud"]) + "#$"[: n % 3] for _ in range(30)), 2 - n % 3) for n in range(300)]
    df = spark.createDataFrame([*rows, (800, None, None), (801, " ", None)], "doc_id long, text string, grade int")
    rated = quality_classifier.with_quality(df, quality_classifier.fit(df, df, df["grade"], levels=3))
    held = rated.where(is_held_out("doc_id") & df["grade"].isNotNull()).collect()
    assert len(held) > 30 and all(round(r.rating.expected_grade) == r.grade for r in held)
    assert rated.where("rating.expected_grade is null").count() == 0


def test_text_statistics_match_brute_force(spark):
    draw = random.Random(6)
    texts = [None, "", " \n\t", "a", "x | y\nx | y\n\nx | y", "ä b # $", "one two three four five six seven eight " * 3]
    texts += [" ".join(draw.choices("ab", k=draw.randrange(60))) + "\n" * draw.randrange(3) + "a b" for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' as lang", "null as source", "1 as part", "2 as x0")
    for row in quality_rules.judge(df).collect():
        text = texts[row.doc_id] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            covered |= set(range(i, i + 8)) if often[window] > 1 else set()
        symbols = sum(text.count(s) for s in "#*$%&|<>")
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_outliers_of_a_source_are_rejected(spark):
    draw = random.Random(7)
    rows = [(n, " ".join("".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(draw.randrange(80, 300)))) for n in range(200)]
    rows += [(n, " ".join(f"{n}{k}#$%&" for k in range(100))) for n in range(900, 930)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' as lang", "'s' as source")
    kept = {r.doc_id for r in quality_rules.judge(df).where("kept").collect()}
    assert len([k for k in kept if k < 900]) >= 197 and not [k for k in kept if k >= 900]
    assert quality_rules.judge(df.limit(0)).count() == 0


def test_copies_of_one_junk_text_are_rejected_at_a_third_of_a_source(spark):
    draw = random.Random(8)
    rows = [(n, " ".join("".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(draw.randrange(80, 300)))) for n in range(200)]
    rows += [(n, " ".join(f"{k}#$%&" for k in range(100))) for n in range(900, 1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' as lang", "'s' as source")
    kept = {r.doc_id for r in quality_rules.judge(df).where("kept").collect()}
    assert len([k for k in kept if k < 900]) >= 197 and not [k for k in kept if k >= 900]
