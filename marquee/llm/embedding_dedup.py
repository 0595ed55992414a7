"""Groups of near-equal embeddings, by an epsilon grid order join.

Vectors are sorted by the grid cells they occupy along the leading principal dimensions; a cell is as wide as
two linked vectors can lie apart. The sorted sequence is cut into blocks. Blocks whose bounding boxes lie farther
apart than that are never paired. A pair of blocks is joined recursively: intervals of the sequence are halved,
distant halves are skipped, and what is left is compared by matrix products in double precision.
A few consecutive blocks at a time are held by every task while the later blocks stream past them, so vectors are
never shuffled in pairs: in an evenly spread set nearly all pairs of blocks are near, and only the time grows with them.
Equal vectors are one row with a count, so a vector that is repeated a million times is compared once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.staging import staged
from marquee.llm.vectors import matrix, unit, usable_vectors
from marquee.operators.components import linked_components
from marquee.operators.relational import number_rows
from marquee.session import run_folder

BLOCK, LEAF, DIMENSIONS = 2048, 256, 4
#: So many consecutive blocks (32 MB at most) are broadcast at once.
HELD = 16
#: A block of long vectors has fewer of them, so that it takes 2 MB at most.
BLOCK_NUMBERS = 1 << 18


def principal_axes(vectors: DataFrame, length: int, count: int) -> np.ndarray:
    """The ``count`` directions along which all the unit vectors spread most, as columns."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1))
        for batch in batches:
            rows = np.c_[unit(matrix(batch.column("vector"), length)), np.ones(len(batch))]
            total += rows.T @ rows
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1) ** 2)
        for batch in batches:
            for part in batch.column("total"):
                total += np.frombuffer(part.as_buffer())
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    # one matrix per task, added up in two steps; the driver gets a single one
    sums = vectors.select("vector").mapInArrow(products, "total binary")
    for tasks in (16, 1):
        sums = sums.repartition(tasks).mapInArrow(added, "total binary")
    total = np.frombuffer(sums.first().total).reshape(length + 1, length + 1)
    mean = total[-1, :-1] / max(total[-1, -1], 1)
    spread = total[:-1, :-1] / max(total[-1, -1], 1) - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1][:, :count]


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Least distance between the bounding boxes of two sets of points."""
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return float(np.sqrt((gap ** 2).sum()))


def join_intervals(a: np.ndarray, b: np.ndarray, axes: np.ndarray, reach: float) -> Iterator[tuple[slice, slice]]:
    """Pairs of short intervals of ``a`` and ``b`` that together hold all points within ``reach``.

    When ``a`` is ``b``, each pair of intervals comes once.
    """
    places = a @ axes, b @ axes
    waiting = [(slice(0, len(a)), slice(0, len(b)))]
    while waiting:
        left, right = waiting.pop()
        if _apart(places[0][left], places[1][right]) > reach:
            continue
        sizes = left.stop - left.start, right.stop - right.start
        if max(sizes) <= LEAF:
            yield left, right
            continue
        halves = [[s] if size <= LEAF else [slice(s.start, s.start + size // 2), slice(s.start + size // 2, s.stop)]
                  for s, size in zip((left, right), sizes)]
        waiting += [(x, y) for x in halves[0] for y in halves[1] if a is not b or x.start <= y.start]


def _local_groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A group number per row and column of a link matrix; rows and columns without links keep their own."""
    rows, columns = np.arange(linked.shape[0]), np.arange(linked.shape[1]) + linked.shape[0]
    while True:
        new_columns = np.minimum(columns, np.where(linked, rows[:, None], linked.size + sum(linked.shape)).min(axis=0))
        new_rows = np.minimum(rows, np.where(linked, new_columns[None, :], linked.size + sum(linked.shape)).min(axis=1))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _links(axes: np.ndarray, length: int, similarity: float, reach: float):
    """Rows (node, links, root): links found for a node, and another node of its group."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                # the numbers are read where they lie in the batch
                held = lambda column, kind: np.frombuffer(batch.column(column)[i].as_buffer(), kind)
                a, b = (held(c, np.float64).reshape(-1, length) for c in ("vectors", "other_vectors"))
                nodes, copies = ([held(p + c, np.int64) for p in ("", "other_")] for c in ("nodes", "copies"))
                same = batch.column("block")[i] == batch.column("other_block")[i]
                for left, right in join_intervals(a, a if same else b, axes, reach):
                    linked = a[left] @ b[right].T >= similarity
                    twice = same and left == right
                    if twice:
                        np.fill_diagonal(linked, False)
                    if not linked.any():
                        continue
                    groups = _local_groups(linked)
                    ids = np.r_[nodes[0][left], nodes[1][right]]
                    counts = np.r_[linked @ copies[1][right], copies[0][left] @ linked * (not twice)]
                    some = np.r_[linked.any(axis=1), linked.any(axis=0)]
                    yield pa.record_batch({"node": ids[some], "links": counts[some], "root": ids[np.concatenate(groups)][some]})

    return read


def near_equal_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       similarity: float = 0.95) -> DataFrame:
    """One row per row of ``rows``: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with a cosine of at least ``similarity`` are linked. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the least id reachable over links, and ``kept`` marks the row that bears it. Vectors
    without a direction (see `usable_vectors`) link with nothing. Repeated rows link with each other.
    """
    vectors, length = usable_vectors(rows, id_col, vector_col)
    nodes = staged(vectors.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("head"),
                                               F.first("vector").alias("vector")), "distinct-vectors")
    axes = principal_axes(nodes, length, min(DIMENSIONS, length))
    # the distance of unit vectors with that cosine, and a little for rounding
    reach = float(np.sqrt(2 - 2 * similarity)) + 1e-9

    def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = np.floor(unit(matrix(batch.column("vector"), length)) @ axes / reach).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.FixedSizeListArray.from_arrays(cell.ravel(), cell.shape[1]).cast(pa.list_(pa.int32()))],
                ["node", "copies", "vector", "cell"])

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = nodes.select("node", "copies", "vector").mapInArrow(cells, f"node long, copies long, vector {kind}, cell array<int>")
    ordered = number_rows(placed, [F.col("cell"), F.col("node")], "place", start=0)

    def packed(block: pa.Table) -> pa.Table:
        block = block.sort_by("place").combine_chunks()
        points = unit(matrix(block["vector"].combine_chunks(), length))
        places = points @ axes
        return pa.table({"block": block["block"][:1], "low": [places.min(axis=0)], "high": [places.max(axis=0)],
                         "nodes": [np.asarray(block["node"]).tobytes()], "copies": [np.asarray(block["copies"]).tobytes()],
                         "vectors": [points.tobytes()]})

    size = min(BLOCK, max(1, BLOCK_NUMBERS // length))
    blocks = staged(ordered.withColumn("block", F.floor(F.col("place") / size)).select("block", "place", "node", "copies", "vector")
                    .groupBy("block").applyInArrow(packed, "block long, low array<double>, high array<double>, nodes binary, "
                                                           "copies binary, vectors binary")
                    .withColumn("held", F.floor(F.col("block") / HELD)), "vector-blocks", "held")
    found = _all_links(blocks, _links(axes, length, similarity, reach), reach)

    groups = linked_components(found, "node", "root")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = (nodes.select("node", "copies", "head").join(counts, "node", "left").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    heads = placed.groupBy("component").agg(F.min("head").alias("least"))
    placed = placed.join(heads, "component").select("node", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    everyone = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).select("id", F.xxhash64("vector").alias("node"))
    result = everyone.join(placed, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("least", "id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.col("component_id").isNull()))


def _all_links(blocks: DataFrame, links: Callable, reach: float) -> DataFrame:
    """What ``links`` finds in all pairs of blocks whose boxes come within ``reach``, each pair once.

    One run of ``HELD`` blocks after another is broadcast and joined with the near blocks from there on, which are read
    where they were written.
    """
    spark, schema = blocks.sparkSession, "node long, links long, root long"
    edge = lambda side, pick: F.array(*[pick(F.get(side, F.lit(i))) for i in range(DIMENSIONS)])
    # one row per run of blocks: its number and its box
    runs = blocks.groupBy("held").agg(edge("low", F.min).alias("low"), edge("high", F.max).alias("high")).orderBy("held").collect()
    lows, highs = (np.array([r[side] for r in runs], np.float64).reshape(len(runs), DIMENSIONS) for side in ("low", "high"))
    gaps = F.zip_with(F.zip_with("low", "other_high", lambda a, b: a - b), F.zip_with("other_low", "high", lambda a, b: a - b),
                      lambda a, b: F.greatest(a, b, F.lit(0.0)))
    distance = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    folder = run_folder(spark, "vector-links")
    spark.createDataFrame([], schema).write.parquet(folder)
    for i, run in enumerate(runs):
        apart = np.nan_to_num(np.maximum(0, np.maximum(lows[i:] - highs[i], lows[i] - highs[i:])))
        near = [r.held for r, gap in zip(runs[i:], (apart ** 2).sum(axis=1)) if gap <= reach * reach]
        held = blocks.where(F.col("held") == run.held).drop("held")
        held = held.toDF(*[f"other_{c}" for c in held.columns])
        (blocks.where(F.col("held").isin(near)).join(F.broadcast(held), (F.col("block") >= F.col("other_block")) & (distance <= reach * reach))
         .select("block", "nodes", "copies", "vectors", "other_block", "other_nodes", "other_copies", "other_vectors")
         .mapInArrow(links, schema).write.mode("append").parquet(folder))
    return spark.read.schema(schema).parquet(folder)
