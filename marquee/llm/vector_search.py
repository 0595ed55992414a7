"""Nearest neighbours of many query vectors, by cross-polytope hashing.

A table turns all vectors by random sign flips and fast Hadamard transforms, and files each one under the signed
axis that it comes nearest to. Queries look into the buckets of several axes in each of several tables. Whatever lies there
is compared exactly. A query that finds fewer neighbours than asked for is compared with every vector.

Equal vectors are filed once, with their least ids. Crowded buckets are cut into parts that fit a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.staging import staged
from marquee.llm.vectors import matrix, unit, usable_vectors

TABLES, PROBES = 12, 12
PART = 4096


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Each row times the Hadamard matrix, in n log n steps; the row length must be a power of two."""
    step = 1
    while step < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows.shape)
        step *= 2
    return rows


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each vector after the table's rotation, nearest first."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, width)):
        turned = hadamard(turned * signs) / np.sqrt(width)
    both = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :count]


def _filed(length: int, tables: int, probes: int):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = unit(matrix(batch.column("vector"), length)) if len(batch) else np.empty((0, length))
            axes = np.concatenate([nearest_axes(vectors, table, probes) + (table << 32) for table in range(tables)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(list(axes.astype(np.int64)), pa.list_(pa.int64()))], ["node", "buckets"])

    return read


def _best(length: int, count: int):
    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        schema = pa.schema([("query", pa.int64()), ("node", pa.int64()), ("score", pa.float64())])
        if not len(queries) or not len(candidates):
            return schema.empty_table()
        candidates = candidates.sort_by("head")
        a, b = (matrix(column.combine_chunks(), length) for column in (queries["query_vector"], candidates["vector"]))
        nodes = np.asarray(candidates["node"])
        out = []
        for at in range(0, len(a), 256):
            score = unit(a[at:at + 256]) @ unit(b).T
            top = np.argsort(-score, axis=1, kind="stable")[:, :count]
            out.append((np.repeat(np.asarray(queries["query_node"])[at:at + 256], top.shape[1]), nodes[top].ravel(),
                        np.take_along_axis(score, top, axis=1).ravel()))
        return pa.table([np.concatenate(column) for column in zip(*out)], schema=schema)

    return compare


def _compared(queries: DataFrame, candidates: DataFrame, length: int, count: int) -> DataFrame:
    """(query, node, score): the best candidates of each query in each bucket; both sides hold (bucket, node, head, vector)."""
    parts = lambda rows, name: rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PART).alias(name))
    grid = staged(parts(queries, "query_parts").join(parts(candidates, "parts"), "bucket"), "bucket-parts")
    own = lambda parts: F.pmod(F.xxhash64("node", "bucket"), F.col(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    columns = ["bucket", "query_part", "part", "node", "head", "vector"]
    asked = queries.join(grid, "bucket").withColumn("query_part", own("query_parts")).withColumn("part", every("parts"))
    there = candidates.join(grid, "bucket").withColumn("part", own("parts")).withColumn("query_part", every("query_parts"))
    keys = ["bucket", "query_part", "part"]
    asked = asked.select(*(F.col(c).alias(f"query_{c}") for c in columns))
    return (asked.groupBy(*(f"query_{k}" for k in keys)).cogroup(there.select(columns).groupBy(*keys))
            .applyInArrow(_best(length, count), "query long, node long, score double"))


def nearest_neighbours(rows: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 5,
                       tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """``count`` rows per row where ``is_query`` holds: query_id, rank (from 1), the neighbour's id and the cosine as ``score``.

    All rows but the query's own are candidates; nearest come first, ties go to the smaller id. Vectors without a
    direction (see `usable_vectors`) take no part. With fewer candidates than ``count``, all are returned. A query id
    that stands in several rows is searched once for each distinct vector, and its other rows are no neighbours.
    """
    vectors, length = usable_vectors(rows, id_col, vector_col)
    vectors = vectors.where("id is not null")
    least = Window.partitionBy("node").orderBy("id")
    kept = vectors.select("node", "id").distinct().withColumn("at", F.row_number().over(least)).where(F.col("at") <= count + 1)
    ids = kept.groupBy("node").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    nodes = staged(vectors.groupBy("node").agg(F.min("id").alias("head"), F.first("vector").alias("vector")), "distinct-vectors")
    asking = staged(vectors.join(rows.where(is_query).select(F.col(id_col).alias("id")).distinct(), "id", "left_semi")
                    .select(F.col("id").alias("query_id"), F.col("node").alias("query")).distinct(), "search-queries")
    queries = nodes.join(asking.select(F.col("query").alias("node")).distinct(), "node", "left_semi")

    def filed(side: DataFrame, probes: int) -> DataFrame:
        buckets = side.select("node", "vector").mapInArrow(_filed(length, tables, probes), "node long, buckets array<long>")
        return buckets.select("node", F.explode("buckets").alias("bucket")).join(side, "node")

    # one more than asked for, as a query finds itself
    found = staged(_compared(filed(queries, min(probes, 2 * length)), filed(nodes, 1), length, count + 1).distinct(), "neighbours")
    short = queries.join(found.groupBy(F.col("query").alias("node")).count().where(F.col("count") > count), "node", "left_anti")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(nodes.count() // PART)))
    rest = _compared(short.withColumn("bucket", everywhere),
                     nodes.withColumn("bucket", F.pmod(F.xxhash64("node"), F.lit(nodes.count() // PART + 1))), length, count + 1)

    # one product may round differently from table to table
    scored = found.unionByName(rest).groupBy("query", "node").agg(F.max("score").alias("score")).join(ids, "node")
    near = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
    best = scored.withColumn("at", F.row_number().over(near)).where(F.col("at") <= count + 1)
    each = asking.join(best, "query").select("query_id", "query", "score", F.explode("ids").alias("id")).where("id <> query_id")
    rank = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    return (each.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
