"""Connected components: groups of rows that are linked directly or through others.

Links are rewired towards the smallest node in sight, in alternating large-star and
small-star steps, until every node hangs directly on the smallest node of its component.
The number of steps grows with the logarithm of the longest chain. Each step is an aggregation
(combined map-side, so that a node with a third of the links costs no more than any other)
and a join back, and writes its links to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import run_folder


def linked_components(links: DataFrame, from_col: str, to_col: str) -> DataFrame:
    """(<from_col>, component): the smallest node reachable, for every node with a link to another."""
    spark = links.sparkSession
    edges = links.select(F.greatest(from_col, to_col).alias("node"), F.least(from_col, to_col).alias("root"))
    edges = edges.where("node <> root")
    state = None
    while True:
        both = edges.union(edges.select("root", "node"))
        nearest = both.groupBy("node").agg(F.min("root").alias("nearest"))
        nearest = nearest.select("node", F.least("node", "nearest").alias("nearest"))
        # large star: each larger neighbour of a node moves to the node's smallest neighbour
        large = (both.where("root > node").join(nearest, "node")
                 .select(F.col("root").alias("node"), F.col("nearest").alias("root")).distinct())
        # small star: a node and its smaller neighbours move to the smallest of them
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .union(least).where("node <> root").distinct())
        folder = run_folder(spark, "components")
        small.write.parquet(folder)
        edges = spark.read.schema(small.schema).parquet(folder)
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("node").alias(from_col), F.col("root").alias("component")).union(
                edges.select("root", "root").distinct())


def connected_components(links: DataFrame, id_col: str, key_col: str, nodes: DataFrame) -> DataFrame:
    """(id, group_id, group_size): ``group_id`` is the smallest id in the component.

    Records are linked when they share a key value (an e-mail, a name pair). ``links`` holds
    (id, key) pairs, where NULL keys link nothing; ``nodes`` holds every id, so records
    without links form groups of one. A key ties its records to the smallest of them, so a
    key held by many records adds one link for each, not one for each pair.
    """
    keyed = links.select(id_col, key_col).where(F.col(key_col).isNotNull())
    smallest = keyed.groupBy(key_col).agg(F.min(id_col).alias("other"))
    groups = linked_components(keyed.join(smallest, key_col), id_col, "other")
    labels = (nodes.select(id_col).distinct().join(groups, id_col, "left")
              .select(id_col, F.coalesce("component", id_col).alias("group_id")))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select(id_col, "group_id", F.col("group_size").cast("long"))
