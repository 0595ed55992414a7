"""Groups of near-duplicate texts, found with SetSketch registers and confirmed on full sets.

A text is its set of distinct runs of ``shingle_words`` words. Its sketch holds, per register,
the least exponentially distributed hash of the set on an exponential scale, truncated to
16 bits. Registers agree with about the probability that two sets share an element, so
texts whose registers agree over a whole band are candidates. For a candidate pair the
register comparisons give a joint likelihood of the overlap; pairs that could reach the
threshold are compared on their whole sets.

Texts with equal sets are one node from the start. In a band's bucket, everyone is compared
with the most central member instead of with everyone, which joins nearly all that belong
together. The links that are left are found by an exact rule: two sets that overlap enough share one of
their rarest shingles. So a bucket of thousands of near copies costs a few comparisons each, and
no link that could join two groups is left untried.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.staging import staged
from marquee.llm.textbytes import LOWER, SPACE, RollingHash, scramble, slices, word_bounds
from marquee.operators.components import linked_components

#: Of pairs that share 80 per cent, all but about 4 in 10 million agree in a whole band.
BANDS, ROWS = 28, 4
SCALE_BASE, SCALE_RATE, SCALE_TOP = 1.001, 20.0, (1 << 16) - 1
#: Register agreement scatters by about 0.05 around the true overlap; five times that is let through.
SLACK = 0.25

_MULTIPLIERS = scramble(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = scramble(np.arange(1001, 1101, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, bounds): the distinct shingles of row i are ``keys[bounds[i]:bounds[i + 1]]``, ascending.

    A row with fewer words than a shingle has its whole sequence as its only one.
    """
    data = LOWER[data]
    starts, ends, firsts = word_bounds(~SPACE[data], offsets)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    words = RollingHash(data).of(starts, ends)
    counts = np.diff(firsts)
    full = np.maximum(counts - shingle_words + 1, np.minimum(counts, 1))
    bounds = np.r_[0, np.cumsum(full)]
    at = np.arange(bounds[-1]) + np.repeat(firsts[:-1] - bounds[:-1], full)
    last = np.repeat(firsts[1:], full)
    keys = np.zeros(len(at), np.uint64)
    for place in range(shingle_words):
        there = at + place < last
        keys += np.where(there, words[np.minimum(at + place, len(words) - 1)] * _PLACES[place], np.uint64(0))
    keys = scramble(keys)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        keys[a:b].sort()
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    new[bounds[:-1][full > 0]] = True
    return keys[new], np.r_[0, np.cumsum(new)][bounds]


def registers(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of register values per non-empty set."""
    firsts = bounds[:-1][np.diff(bounds) > 0]
    least = np.stack([np.minimum.reduceat(keys * m, firsts) for m in _MULTIPLIERS], axis=1)
    waits = -np.log1p(-(least.astype(np.float64) + 1) / 2.0 ** 64.001) / SCALE_RATE
    return np.clip(np.floor(1 - np.log(waits) / np.log(SCALE_BASE)), 0, SCALE_TOP).astype(np.uint16)


def likely_overlap(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> float:
    """The Jaccard similarity under which the register comparisons are most likely."""
    above, below = int((a > b).sum()), int((a < b).sum())
    share_a, share_b = size_a / (size_a + size_b), size_b / (size_a + size_b)
    overlap = np.linspace(0, min(size_a, size_b) / max(size_a, size_b), 101)
    odds = lambda x: -np.log1p(-np.clip(x, 0, 1) * (SCALE_BASE - 1) / SCALE_BASE) / np.log(SCALE_BASE)
    up, down = odds(share_a - share_b * overlap), odds(share_b - share_a * overlap)
    floor = 1e-12
    score = (above * np.log(np.maximum(up, floor)) + below * np.log(np.maximum(down, floor))
             + (len(a) - above - below) * np.log(np.maximum(1 - up - down, floor)))
    return float(overlap[np.argmax(score)])


def _sketches(shingle_words: int):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            keys, bounds = shingle_sets(data, offsets, shingle_words)
            sizes = np.diff(bounds)
            some = sizes > 0
            node = np.zeros(len(rows), np.int64)
            bands = [None] * len(rows)
            if some.any():
                total = np.add.reduceat(scramble(keys + np.uint64(1)), bounds[:-1][some])
                node[some] = scramble(total + sizes[some].astype(np.uint64)).view(np.int64)
                values = registers(keys, bounds).astype(np.uint64).reshape(-1, BANDS, ROWS)
                mixed = (values * _PLACES[:ROWS]).sum(axis=2, dtype=np.uint64) + _PLACES[10:10 + BANDS]
                for row, buckets in zip(np.flatnonzero(some).tolist(), scramble(mixed).view(np.int64)):
                    bands[row] = buckets
            yield pa.record_batch({"id": rows.column("id"), "doc_key": rows.column("doc_key"), "n_shingles": sizes,
                                   "node": pa.array(node, mask=~some), "buckets": pa.array(bands, pa.list_(pa.int64()))})

    return read


def _full_sets(shingle_words: int):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            keys, bounds = shingle_sets(data, offsets, shingle_words)
            yield pa.record_batch({
                "node": rows.column("node"), "central": rows.column("central"),
                "sketch": pa.array([v.tobytes() for v in registers(keys, bounds)], pa.binary()),
                "shingles": pa.ListArray.from_arrays(bounds.astype(np.int32), keys.view(np.int64))})

    return read


def _confirmed(percent: int):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for sketch, other_sketch, shingles, other_shingles in zip(*(batch.column(c) for c in (
                    "sketch", "other_sketch", "shingles", "other_shingles"))):
                a, b = (np.asarray(x.values).view(np.uint64) for x in (shingles, other_shingles))
                linked = 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
                if linked:
                    x, y = (np.frombuffer(s.as_buffer(), np.uint16) for s in (sketch, other_sketch))
                    linked = likely_overlap(x, y, len(a), len(b)) >= percent / 100 - SLACK
                if linked:
                    at = np.minimum(np.searchsorted(a, b), len(a) - 1)
                    shared = int((a[at] == b).sum())
                    linked = 100 * shared >= percent * (len(a) + len(b) - shared)
                found.append(linked)
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("other")], ["node", "other"]).filter(
                pa.array(found, pa.bool_()))

    return read


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85,
                    shingle_words: int = 5) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when the shared part of their shingle sets is at least ``percent``
    per cent of the union. ``component_id`` is the least id reachable over links, and ``kept``
    marks the row that bears it. Words are separated by ASCII white space, and A-Z are
    lower-cased. A text without words links with nothing. A row without an id takes
    part, but never lends its id to a group; alone, it is kept.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("doc_key", F.xxhash64("id", "text"))
    kind = docs.schema[id_col].dataType.simpleString()
    sketches = staged(texts.mapInArrow(
        _sketches(shingle_words), f"id {kind}, doc_key long, n_shingles long, node long, buckets array<long>"), "sketches")

    nodes = sketches.where("node is not null").groupBy("node").agg(
        F.min("doc_key").alias("doc_key"), F.first("buckets").alias("buckets"))
    members = nodes.select("node", "doc_key", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("others")).where("others > 1")
    members = staged(members.join(shared, "bucket"), "sketch-buckets")
    wanted = members.groupBy("node", "doc_key").agg(F.sum("others").alias("central"))
    sets = staged(texts.join(wanted, "doc_key").dropDuplicates(["doc_key"]).mapInArrow(
        _full_sets(shingle_words), "node long, central long, sketch binary, shingles array<long>"), "shingle-sets")

    leaders = members.join(sets.select("node", "central"), "node").groupBy("bucket").agg(
        F.max(F.struct("central", "node"))["node"].alias("other"))
    links = _confirmed_links(members.join(leaders, "bucket").select("node", "other"), sets, percent)
    groups = linked_components(links, "node", "other")
    links = links.unionByName(_confirmed_links(_rare_pairs(sets, groups, percent), sets, percent))
    groups = linked_components(links, "node", "other")
    placed = sketches.drop("buckets", "doc_key").join(groups, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    heads = placed.where("component is not null").groupBy("component").agg(F.min("id").alias("head"))
    result = placed.join(heads, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("head", "id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.col("component_id").isNull()))


def _confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (node, other) of ``pairs`` whose sets overlap enough."""
    pairs = pairs.where("node <> other").select(
        F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")).distinct()
    sets = sets.select("node", "sketch", "shingles")
    others = sets.toDF("other", "other_sketch", "other_shingles")
    return staged(pairs.join(sets, "node").join(others, "other").mapInArrow(
        _confirmed(percent), "node long, other long"), "confirmed-links")


def _rare_pairs(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """(node, other): all pairs of different groups that can still overlap enough.

    With the shingles of every set in one order, rarest first, sets that overlap enough share one among the
    first few. What follows their first common one bounds the overlap.
    """
    placed = sets.join(groups, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.size("shingles").alias("size"), "shingles")
    each = placed.select("node", "component", "size", F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"), F.min("component").alias("least"),
                                         F.max("component").alias("most")).where("sets > 1")
    own = Window.partitionBy("node")
    # shingles that no other set has come first; they are counted, not listed
    ranked = each.join(common, "shingle").withColumn(
        "at", F.col("size") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("sets", "shingle")) - 1)
    first = staged(ranked.where((F.col("at") <= F.col("size") * (100 - percent) / 100) & F.expr("least <> most"))
                   .select("shingle", "node", "component", "size", (F.col("size") - F.col("at")).alias("ahead")), "rare-shingles")
    others = first.toDF("shingle", "other", "other_component", "other_size", "other_ahead")
    enough = (100 + percent) * F.least("ahead", "other_ahead") >= percent * (F.col("size") + F.col("other_size"))
    return first.join(others, "shingle").where(F.expr("node < other and component <> other_component") & enough).select(
        "node", "other")
