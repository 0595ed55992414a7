"""Mixing shares on made-up sources."""

import re

import pytest

from marquee.llm.source_mix import mixed_documents, mixture


def targets(sizes):
    """Water filling, written out."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, free, out = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 2 * sizes[s]}
        if not full:
            return out | {s: weight[s] * level for s in free}
        out |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2.0 * sizes[s] for s in full)
        free -= full
    return out


def test_targets_and_taken_words(spark):
    rows = [(i, " x\n" * (i % 37), ("big", "big", "big", "b", "é", None, "tiny" if i < 50 else "big")[i % 7]) for i in range(7000)]
    docs = spark.createDataFrame([*rows, (7000, None, "void"), (7001, "a b\tc", "b")], "doc_id long, text string, source string")
    got = mixture(docs).collect()
    assert len(got) == 7002
    text = {r.doc_id: (r.text, r.source) for r in docs.collect()}
    sizes, taken = {}, {}
    for r in got:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text[r.doc_id][0] or "")) and 0 <= r.taken <= 2 * r["size"]
        sizes[text[r.doc_id][1]] = sizes.get(text[r.doc_id][1], 0) + r["size"]
        taken[text[r.doc_id][1]] = taken.get(text[r.doc_id][1], 0) + r.taken
    want = targets(sizes)
    for r in got:
        source = text[r.doc_id][1]
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        assert abs(taken[source] - want[source]) <= 37
    assert sorted(map(tuple, mixture(docs).collect())) == sorted(map(tuple, got))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.times for r in got)


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string, source string, cut int"
    assert mixture(spark.createDataFrame([], schema)).count() == 0
    got = mixture(spark.createDataFrame([(1, "a b", "s", 0)] * 4 + [(None, "a", "s", 0)], schema)).collect()
    assert len(got) == 5 and len({r.times for r in got if r.doc_id == 1}) == 1


def test_sources_too_many_to_send_are_mixed_alike(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "word " * (i % 50), f"s{i % 3 * (i % 7)}") for i in range(600)], "doc_id long, text string, source string")
    sent = sorted(map(tuple, mixture(docs).collect()))
    monkeypatch.setattr("marquee.llm.source_mix.MOST_SENT", 1)
    assert sorted(map(tuple, mixture(docs).collect())) == sent
