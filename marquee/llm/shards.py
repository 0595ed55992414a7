"""Contiguous shards of nearly equal size.

Rows are put in order once. Each partition's total gives the offset of the next, so every row learns
where it lies in the whole table, and the table is cut at equal distances. No row is counted on the driver, and no
task holds more than its own range of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.staging import staged

#: Sums over a whole corpus, times the number of shards, can pass 64 bits.
_WIDE = "decimal(38,0)"


def text_size(text: str = "text") -> Column:
    """Bytes that a text takes in a shard: its UTF-8 bytes and one separator; a NULL text has only the separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def balanced_shards(rows: DataFrame, size: Column, order: Sequence[str], shards: int = 16) -> DataFrame:
    """``rows`` with ``size``, ``shard`` (from 0) and ``slot``, the place inside the shard (from 0 without gaps).

    Shards follow one another in ``order``, NULL first. A row belongs to the shard in which its middle lies, so
    a shard differs from an equal part of all sizes by at most its two outermost rows; one huge row may leave
    its neighbours empty. A NULL size counts as 0. Rows that are equal in ``order`` are ordered by their other columns'
    hash, and equal rows may change places. Columns of ``rows`` that are called like the new ones are replaced.
    """
    kept = [c for c in rows.columns if c.lower() not in ("size", "shard", "slot")]
    packed = rows.select(F.struct(*kept).alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                         F.struct(*order).alias("at"), F.xxhash64(*kept).alias("tie"),
                         F.monotonically_increasing_id().alias("copy"))
    keys = ["at", "tie", "copy"]
    # the two ids are taken after sorting, so within a partition they rise with the order
    placed = staged(packed.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "row", "size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "shard-order")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("part").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
               .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("size_before"),
                       F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before")))
    so_far = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.greatest(placed.select(F.sum("size")).scalar(), F.lit(1)).cast(_WIDE)
    # one row per partition, and below one row per shard
    summed = (placed.withColumns({"through": F.sum("size").over(so_far), "nth": F.count(F.lit(1)).over(so_far)})
              .join(F.broadcast(offsets), "part")
              .withColumn("middle", (F.col("size_before") + F.col("through")).cast(_WIDE) * 2 - F.col("size"))
              .withColumn("total", total)
              .select("row", "size", (F.col("rows_before") + F.col("nth") - 1).alias("nth"),
                      F.least(F.expr(f"middle * {shards} div (2 * total)"), F.lit(shards - 1)).cast("int").alias("shard")))
    firsts = summed.groupBy("shard").agg(F.min("nth").alias("first"))
    return (summed.join(F.broadcast(firsts), "shard")
            .select("row.*", "size", "shard", (F.col("nth") - F.col("first")).alias("slot")))


def write_shards(docs: DataFrame, folder: str, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` to the new folder ``folder``, one subfolder ``shard=<n>`` per shard, and read them back."""
    balanced_shards(docs, text_size(text_col), [id_col], shards).write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def shard_plan(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``size``, ``text_crc32``, ``law`` (always ``bytes``), ``shard``, ``slot`` and ``grown_shard``.

    The texts are read once and not moved. Sizes follow `text_size`; a NULL text has the checksum of an empty one.
    ``grown_shard`` is NULL: cuts at equal sizes all move when a shard is added.
    """
    sizes = staged(docs.select(F.col(id_col).alias("id"), text_size(text_col).alias("n_bytes"),
                               F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("text_crc32")), "shard-sizes")
    return balanced_shards(sizes, F.col("n_bytes"), ["id"], shards).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
