"""Balanced shards against prefix sums over a sorted list; all texts are made up."""

import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from marquee.llm.shards import balanced_shards, shard_plan, text_size, write_shards

SCHEMA = "doc_id long, text string"


def expected(docs, shards):
    """{(id, size): shard} for documents without ties, by one running sum."""
    sizes = [(i, len((t or "").encode()) + 1) for i, t in sorted(docs)]
    total, before, out = sum(s for _, s in sizes), 0, {}
    for i, size in sizes:
        out[i, size] = min((2 * before + size) * shards // (2 * total), shards - 1)
        before += size
    return out


def test_same_as_one_running_sum(spark):
    rng = random.Random(5)
    docs = [(i * 3, "é" * rng.choice([0, 1, 5, 40, 300])) for i in range(500)] + [(1, None), (4, "x" * 9000)]
    rng.shuffle(docs)
    got = shard_plan(spark.createDataFrame(docs, SCHEMA).repartition(5), 7).collect()
    assert {(r.doc_id, r["size"]): r.shard for r in got} == expected(docs, 7)
    texts = dict(docs)
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in got)
    assert {(r.law, r.grown_shard) for r in got} == {("bytes", None)}
    slots = defaultdict(list)
    for r in sorted(got, key=lambda r: r.doc_id):
        slots[r.shard].append(r.slot)
    assert all(s == list(range(len(s))) for s in slots.values())


def test_one_id_on_most_rows_is_spread(spark):
    docs = spark.range(4000).select(F.lit(7).cast("long").alias("doc_id"), F.lit("same").alias("text"))
    sizes = [r["sum(size)"] for r in shard_plan(docs, 16).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 5


def test_null_ids_clashing_columns_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a", 9, "p", 1), (2, None, 9, "q", 2), (2, None, 9, "q", 2)],
                                 "doc_id long, text string, shard int, part string, place int")
    got = balanced_shards(rows, text_size(), ["doc_id"], 2)
    assert got.columns == ["doc_id", "text", "part", "place", "size", "shard", "slot"]
    assert sorted((r.doc_id or 0, r.part, r["size"], r.shard, r.slot) for r in got.collect()) == [
        (0, "p", 2, 0, 0), (2, "q", 1, 1, 0), (2, "q", 1, 1, 1)]
    assert shard_plan(spark.createDataFrame([], SCHEMA)).count() == 0
    nothing = balanced_shards(rows, F.lit(None).cast("long"), ["doc_id"], 3).collect()
    assert [r.slot for r in sorted(nothing, key=lambda r: r.slot)] == [0, 1, 2]


def test_written_shards_hold_the_documents(spark, scratch):
    docs = spark.createDataFrame([(i, "word " * (i % 9)) for i in range(100)], SCHEMA)
    back = write_shards(docs, f"{scratch}/shards", 4)
    assert sorted((r.doc_id, r.text) for r in back.collect()) == sorted((r.doc_id, r.text) for r in docs.collect())
    assert [r.shard for r in back.select("shard").distinct().orderBy("shard").collect()] == [0, 1, 2, 3]
