"""The whole pipeline on a small made-up corpus."""

import random

import pytest

import corpus_pipeline


def test_each_stage_does_its_part(spark, scratch):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice(["ta", "re", "mi", "on", "le", "qu"]) for _ in range(rng.randint(1, 4))) for _ in range(n))
    rows = [(i, prose(rng.randint(40, 120)), "en", f"src{i % 3}") for i in range(400)]
    for i in range(0, 120, 2):  # insults made up for the test
        rows[i] = (i, rows[i][1] + " snagglewit " + prose(5) + " blorgface", "en", "src0")
    passage, copied = prose(60), prose(90)
    rows += [(1000, prose(50) + " " + passage, "en", "src1"), (1001, passage + " " + prose(50), "en", "src2"),
             (1002, copied, "en", "src1"), (1003, copied + " end", "en", "src1"), (1003, copied + " end", "en", "src1"), (1004, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], schema)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120 and i % 2 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(
        f"{scratch}/labels.parquet")

    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        after[name] = docs.collect()
        docs = spark.createDataFrame(after[name], schema)
    ids = {name: [r.doc_id for r in found] for name, found in after.items()}
    assert not {i for i in ids["toxicity"] if i < 120 and i % 2 == 0} and len(ids["toxicity"]) >= len(rows) - 60 - 7
    assert sorted(set(ids["toxicity"]) - {1003}) == sorted(ids["near duplicates"])
    text = {r.doc_id: r.text for r in after["repeated passages"]}
    assert passage[10:-10] not in text[1000] + text[1001] and text[1002] == copied and text[1004] == ""
    assert all(r.n_chars == len(r.text) for r in after["repeated passages"])

    packed = corpus_pipeline.run(spark, scratch)
    assert sum(r.n_words for r in packed.collect()) == sum(len(r.text.split()) for r in after["source mix"])


def test_near_copies_that_share_four_fifths_are_one_group(spark, scratch):
    words = [f"w{i}" for i in range(100)]
    changed = [f"other{i}" if i in (30, 60) else w for i, w in enumerate(words)]  # 86 of 106 runs of five words are shared
    distant = [f"other{i}" if i in (20, 40, 60) else w for i, w in enumerate(words)]  # 81 of 111
    texts = [words, changed, [f"x{w}" for w in words], [f"x{w}" for w in distant]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_passage_of_over_fifty_short_words_is_cut(spark, scratch):
    rng = random.Random(4)
    words = lambda n: " ".join(rng.choice("aeiou") + rng.choice("nstr") * rng.randint(0, 2) for _ in range(n))
    passage, shorter = words(51), words(50)
    assert len(passage) < 200
    texts = [f"one {passage} two", f"three\n{passage}\nfour", f"five {shorter} six", f"seven {shorter} eight", words(51), "", None]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, scratch).collect()}
    assert left == dict(enumerate(["one  two", "three\n\nfour", *texts[2:6], ""]))


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables_and_more_columns(spark, scratch, name, stage):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([], schema + ", size int, spans string, place long")
    left = stage(spark, docs, scratch)
    assert left.count() == 0 and (name == "packing" or left.columns == docs.columns)
