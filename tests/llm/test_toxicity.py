"""Held-out accuracy of the toxicity scores; all texts and insults are made up."""

import random
from collections import Counter

import numpy as np
import pytest

from marquee.llm.toxicity import SUBSEQUENCES, _kernel_rows, _sentences, fit_toxicity, toxicity_scores

INSULTS = ["blorgface", "snagglewit", "krumpet-head", "fizzlebrain"]


def made_up(seed, n):
    rng = random.Random(seed)
    syllables = ["ta", "re", "mi", "on", "le", "qu", "ast", "en", "or", "é"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(5, 200))]
        toxic = int(rng.random() < 0.2)
        for _ in range(toxic * rng.randint(1, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i + seed * 100_000, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.createDataFrame(made_up(1, 1200), "doc_id long, text string, toxic int")
    return fit_toxicity(rows.drop("toxic"), rows.drop("text"))


def scores(spark, model, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    return {r.doc_id: r.score for r in toxicity_scores(docs, model).collect()}


def test_held_out_texts(spark, model):
    rows = made_up(2, 800)
    got = scores(spark, model, rows)
    assert sum((got[i] >= 0.7) != toxic for i, _, toxic in rows) <= 8


def test_inserted_and_changed_characters(spark, model):
    clean = "tare mion le quast en or "
    disguised = ["blor.gf-ace", "BLORGFACES", "blorgxface", "snaggle_wit", "snagglewits!", "b l o r g f a c e", "snaggle wit"]
    got = scores(spark, model, [(i, clean + word, 0) for i, word in enumerate(disguised)] + [(99, clean + "orenmi", 0)])
    assert min(got[i] for i in range(len(disguised))) > got[99]


def test_odd_texts_and_untrained_model(spark, model):
    got = scores(spark, model, [(1, None, 0), (2, "", 0), (3, "12 !? \n", 0), (4, "x", 0), (5, "fine", 0), (5, "fine", 0)])
    assert all(0 <= s < 0.5 for s in got.values()) and len(got) == 5
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    untrained = fit_toxicity(docs, labels)
    assert toxicity_scores(docs, untrained).first().score == 0.5
    assert toxicity_scores(docs.limit(0), model).count() == 0


def test_subsequences_equal_a_plain_count():
    texts = ["so bad", "a  b c, d-ef", "x", "", "é!", ""]
    read = ["so bad", "abc def", "x", "", "é", ""]
    text, place, weight = _kernel_rows(texts)
    for i, plain in enumerate(read):
        # one zero before a text, and two after it
        symbols = [0, *plain.replace(" ", "\0").encode(), 0, 0] if plain else []
        expected = Counter()
        for steps, value in SUBSEQUENCES:
            for at in range(len(symbols) - steps[-1]):
                used = [symbols[at], *(symbols[at + step] for step in steps)]
                if used[1] and used[2]:
                    expected[value] += 1
        assert Counter(weight[text == i].tolist()) == expected
    same = [sorted(_kernel_rows([t])[1].tolist()) for t in ("abc def", "a b c def")]
    assert same[0] == same[1]


def test_sentences_are_cut_at_stops_lines_and_length():
    texts = ["One two. Three\nfour! ", "", "v1.2 is out", " ".join(["word"] * 40)]
    raw = [t.encode() for t in texts]
    symbols, starts, ends, firsts = _sentences(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    found = [symbols[a:b].tobytes().replace(b"\0", b" ").decode() for a, b in zip(starts, ends)]
    assert found == ["one two", "three", "four", "v is out"] + [" ".join(["word"] * n) for n in (16, 16, 8)]
    assert np.diff(firsts).tolist() == [3, 0, 1, 3]


def test_neighbours_and_length_do_not_matter(spark, model):
    clean = "tare mion le quast en or. " * 60_000
    rows = [(1, "blorgface", 0), (2, clean, 0), (3, clean + "blorgface", 0), (4, "le", 0)]
    together = scores(spark, model, rows)
    assert together[3] > together[2]
    assert all(scores(spark, model, [row])[row[0]] == pytest.approx(together[row[0]]) for row in rows)
