"""Repeated passages against a brute-force search; all texts are made up."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from marquee.llm.jobs import suffix_dedup_job
from marquee.llm.suffix_dedup import SuffixLevels, remove_repeats


def expected(texts, size):
    """Per text: (bytes, removed, spans, digest, text left), string by string."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + size] for r in raw for i in range(len(r) - size + 1))
    out = []
    for r in raw:
        gone = [False] * len(r)
        for i in range(len(r) - size + 1):
            if seen[r[i:i + size]] > 1:
                gone[i:i + size] = [True] * size
        kept = bytes(b for b, g in zip(r, gone) if not g)
        spans = sum(g and not p for g, p in zip(gone, [False, *gone]))
        out.append((len(r), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
    return out


def made_up_texts(seed, size):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(1, 30)))
    passages = ["".join(word() for _ in range(rng.randint(1, 8))) for _ in range(6)]
    texts = ["".join(rng.choice([word(), rng.choice(passages)]) for _ in range(rng.randint(0, 12))) for _ in range(60)]
    return [*texts, texts[0], texts[0], passages[0] + "x", None, "", "ab" * 3 * size, "a" * size, "z" * (size + 1)]


@pytest.mark.parametrize("size,cells_per_task", [(12, 20_000), (40, 20_000), (40, 1)])
def test_same_as_brute_force(spark, size, cells_per_task):
    texts = made_up_texts(size, size)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = remove_repeats(docs, min_bytes=size, cells_per_task=cells_per_task).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, r.text) for r in got} == dict(
        enumerate(expected(texts, size)))


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = "the quick brown fox jumps over the lazy dog"
    docs = spark.createDataFrame([(1, text, 5, "a"), (1, text, 5, "a"), (None, "short", 0, None)],
                                 "doc_id long, text string, n_bytes int, spans string")
    got = sorted((r.doc_id or 0, r.n_removed, r.text) for r in remove_repeats(docs, min_bytes=20).collect())
    assert got == [(0, 0, "short"), (1, len(text), ""), (1, len(text), "")]


def in_repeated_stretches(texts, words, size):
    """Per text, how many bytes stand in repeated strings of ``size`` bytes or repeated stretches of ``words`` words."""
    raw = [(t or "").encode() for t in texts]
    places = [[(i, i + size) for i in range(len(r) - size + 1)] for r in raw]
    for r, found in zip(raw, places):
        bounds = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", r)]
        found += [(a, b) for (a, _), (_, b) in zip(bounds, bounds[words - 1:])]
    seen = Counter(r[a:b] for r, found in zip(raw, places) for a, b in set(found))
    return [len({i for a, b in found if seen[r[a:b]] > 1 for i in range(a, b)}) for r, found in zip(raw, places)]


@pytest.mark.parametrize("words,size", [(3, 40), (8, 60), (9, 45)])
def test_short_passages_are_counted_and_may_stay(spark, words, size):
    rng = random.Random(words)
    write = lambda count: " ".join(rng.choice(["a", "bé", "the", "fox", "jumps\n", "over"]) for _ in range(count))
    passages = [write(words + extra) for extra in (0, 0, 1, 2, 5, 30)]
    texts = ["  ".join(rng.choice([write(rng.randint(1, 9)), rng.choice(passages)]) for _ in range(rng.randint(0, 5)))
             for _ in range(50)] + [None, "", " ", passages[0], write(words - 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    long, both = expected(texts, size), in_repeated_stretches(texts, words, size)
    stay = {r.doc_id: r for r in remove_repeats(docs, min_bytes=size, min_words=words, keep_short=True).collect()}
    go = {r.doc_id: r for r in remove_repeats(docs, min_bytes=size, min_words=words).collect()}
    assert sum(both) > sum(x[1] for x in long)
    for i in range(len(texts)):
        assert (stay[i].n_bytes, stay[i].n_removed, stay[i].n_spans, stay[i].kept_sha256, stay[i].text) == long[i]
        assert stay[i].n_repeated == go[i].n_repeated == go[i].n_removed == both[i]


def test_documents_query_tells_passages_of_over_fifty_words(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(51))
    texts = [f"one {passage} two", f"{passage} three", " ".join(f"x{i}" for i in range(200)), None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_removed, r.n_repeated) for r in suffix_dedup_job(spark, str(tmp_path)).collect()}
    assert got == {0: (0, len(passage)), 1: (0, len(passage)), 2: (0, 0), 3: (0, 0)}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_levels_find_what_counting_finds():
    rng = np.random.default_rng(3)
    batches = [rng.integers(0, 4000, n).astype(np.uint64) for n in (5, 900, 1, 0, 300, 300, 2000, 7)]
    levels = SuffixLevels()
    for batch in batches:
        levels.add(batch)
    keys = np.concatenate(batches)
    counts = Counter(keys.tolist())
    assert levels.repeated().tolist() == [counts[k] > 1 for k in keys.tolist()]
