"""Near-duplicate groups against a comparison of all pairs; all texts are made up."""

import random
import re

import numpy as np
import pytest

from marquee.llm.near_dedup import BANDS, ROWS, likely_overlap, near_duplicates, registers, shingle_sets


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def expected(texts, percent=85):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((group[i], group[j]))
                group = [x if g == y else g for g in group]
    return {i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))}


def made_up_texts(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([8, 60, 300]))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    return [*texts, texts[0].upper().replace("É", "é"), texts[0], "one two", "One  two ", "one", "", " \n", None]


@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_all_pairs(spark, seed):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == expected(texts)


def test_chain_whose_ends_are_far_apart(spark):
    """Each text links to the next only, so leaders alone would not join them all."""
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[i * 8:i * 8 + 200]) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0}


def test_repeated_ids_null_ids_and_clashing_columns(spark):
    long = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(7, long, 1), (7, long, 1), (7, "other words", 2), (None, long, 3), (None, "alone", 4)],
                                 "doc_id long, text string, node int")
    got = sorted(((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(7, 7, True)] * 3 + [(0, 7, False), (0, None, True)], key=str)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_likelihood_is_near_the_true_overlap():
    def sketch(numbers):
        text = " ".join(f"x{n}" for n in numbers).encode()
        keys, bounds = shingle_sets(np.frombuffer(text, np.uint8), np.array([0, len(text)]), 1)
        return registers(keys, bounds)[0]

    off = [likely_overlap(sketch(range(k, k + 1000)), sketch(range(k + 100, k + 1100)), 1000, 1000) - 900 / 1100
           for k in range(0, 40000, 1000)]
    assert abs(np.mean(off)) < 0.03 and max(map(abs, off)) < 0.25


def test_sets_that_share_four_fifths_meet_in_a_band():
    pairs = 30_000
    keys = np.random.default_rng(8).integers(0, 1 << 64, (pairs, 10), np.uint64)
    a, b = (registers(part.ravel(), np.arange(0, 9 * pairs + 1, 9)).reshape(pairs, BANDS, ROWS)
            for part in (keys[:, :9], keys[:, 1:]))
    assert (a == b).all(axis=2).any(axis=1).all()
