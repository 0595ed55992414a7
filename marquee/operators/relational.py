"""Relational building blocks: latest version per key, top-k with ties, shares, numbering,
validity intervals, as-of lookups, gaps and running balances.

Choices made for scale:

* "latest row per key" is a hash aggregate (``max_by`` over a struct), not a window, so a
  hot key is combined map-side before the shuffle instead of landing whole in one task;
* ranks use ``rank() <= k``, which Spark plans with a partial ``WindowGroupLimit`` before
  the shuffle, and totals for shares come from a separate aggregate joined back;
* consecutive numbering sorts once (range-partitioned), checkpoints, and adds per-partition
  offsets, instead of an unpartitioned window that runs in a single task;
* as-of lookups join on (key, time bucket) against validity intervals, so no fact row is
  paired with more than the few intervals overlapping its bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.expressions import col
from marquee.session import shared_folder


def _cols(cs: Sequence[str | Column] | str | Column) -> list[Column]:
    if isinstance(cs, (str, Column)):
        cs = [cs]
    return [col(c) for c in cs]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                   earliest: bool = False, ties_are_copies: bool = False) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order_by`` values.

    Rows that tie on every ordering column must be equal for the result to be
    deterministic; add a tie-break column to ``order_by`` otherwise. With
    ``ties_are_copies`` (such ties are whole-row copies) and one ordering column, each
    column is picked on its own, which Spark runs as a hash aggregate; otherwise the row
    is picked as one struct (a sort aggregate).
    """
    value_cols = [c for c in df.columns if c not in keys]
    pick_by = F.min_by if earliest else F.max_by
    if ties_are_copies and len(order_by) == 1 and isinstance(order_by[0], str):
        order = order_by[0]
        extreme = F.min if earliest else F.max
        picks = [(extreme(order) if c == order else pick_by(c, order)).alias(c) for c in value_cols]
        return df.groupBy(*keys).agg(*picks).select(*df.columns)
    row = F.struct(*[F.col(c) for c in value_cols])
    pick = pick_by(row, F.struct(*_cols(order_by)))
    return (df.groupBy(*keys).agg(pick.alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])
            .select(*df.columns))


def rank_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                k: int, name: str = "rank") -> DataFrame:
    """Keep rows whose rank (1 + number of larger rows in the partition) is at most ``k``."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= k)


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str = "row_num",
                start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order, without a one-task window.

    The rows are range-partitioned and sorted once, checkpointed so both passes see the
    same partitions, and each partition's local position is offset by the row counts of
    the partitions before it (a table with one row per partition).
    """
    shared_folder(df.sparkSession)
    ordered = (df.orderBy(*order_by)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint())
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    # one offset row per partition: the broadcast side is bounded by the partition count
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(start)).cast("long"))
            .drop("_pid", "_mid", "_first", "_offset"))


def number_within(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column],
                  name: str = "row_num") -> DataFrame:
    """Number rows 1, 2, ... within each group in ``order_by`` order (``row_number`` per
    group), without putting a large group into one task.

    Rows are range-partitioned and sorted on (group, order), so a large group spans
    several partitions; each row's number is its position inside its partition's run of
    the group plus the group's row count in earlier partitions (a small table of groups x
    partitions).
    """
    shared_folder(df.sparkSession)
    ordered = (df.orderBy(*[F.col(g) for g in group_by], *order_by)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint())
    runs = ordered.groupBy(*group_by, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # null-safe, so that the rows without a group are numbered too
    offsets = runs.select(*[F.col(g).alias(f"_g_{g}") for g in group_by], F.col("_pid").alias("_g__pid"), "_first",
                          F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    same = [ordered[g].eqNullSafe(offsets[f"_g_{g}"]) for g in [*group_by, "_pid"]]
    return (ordered.join(offsets, same).drop(*[f"_g_{g}" for g in [*group_by, "_pid"]])
            .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("long"))
            .drop("_pid", "_mid", "_first", "_offset"))


def validity_intervals(history: DataFrame, keys: Sequence[str], time_col: str, tie_col: str,
                       start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Turn a change history into half-open intervals [start, end) per key.

    Rows sharing a key and time keep only the greatest ``tie_col`` (a correction wins).
    The last interval of each key has a NULL end. Histories per key are short, so the
    window that finds the next change is small.
    """
    kept = latest_per_key(history, list(keys) + [time_col], [tie_col])
    w = Window.partitionBy(*keys).orderBy(time_col)
    return (kept.withColumn(start, F.col(time_col))
            .withColumn(end, F.lead(time_col).over(w)))


def as_of_lookup(facts: DataFrame, intervals: DataFrame, fact_keys: Sequence[str],
                 interval_keys: Sequence[str], fact_time: str, start: str = "valid_from",
                 end: str = "valid_to", bucket: str = "month", latest: Column | None = None) -> DataFrame:
    """Left-join each fact to the interval of its key that contains ``fact_time``.

    Intervals are exploded into the calendar buckets they overlap (an open interval up to
    the latest fact's bucket) and joined on (key, bucket); the exact bounds are then
    checked. A fact meets only the few intervals of its own bucket, never a key's whole
    history. Facts with no interval keep NULLs. ``latest`` (a time at or after every fact)
    may be given when it is cheaper to find than from ``facts`` itself.
    """
    if latest is None:
        latest = facts.select(F.max(fact_time)).scalar()
    iv = intervals.withColumn(
        "_bucket", F.explode(F.sequence(
            F.date_trunc(bucket, F.col(start)),
            F.date_trunc(bucket, F.coalesce(F.col(end), F.greatest(latest, F.col(start)))),
            F.expr(f"INTERVAL 1 {bucket.upper()}"))))
    renamed = iv.select(*[F.col(c).alias(f"_iv_{c}") for c in iv.columns])
    fb = facts.withColumn("_bucket", F.date_trunc(bucket, F.col(fact_time)))
    cond = [fb[fk] == renamed[f"_iv_{ik}"] for fk, ik in zip(fact_keys, interval_keys)]
    cond += [fb["_bucket"] == renamed["_iv__bucket"],
             fb[fact_time] >= renamed[f"_iv_{start}"],
             renamed[f"_iv_{end}"].isNull() | (fb[fact_time] < renamed[f"_iv_{end}"])]
    return fb.join(renamed, cond, "left").select(
        *[fb[c] for c in facts.columns],
        *[F.col(f"_iv_{c}").alias(c) for c in intervals.columns if c not in facts.columns])


def max_step(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Largest difference between consecutive distinct values per key (keys with one value drop)."""
    distinct = df.select(*keys, value).where(F.col(value).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(value)
    steps = distinct.withColumn("_step", F.lead(value).over(w) - F.col(value))
    return steps.groupBy(*keys).agg(F.max("_step").alias(name)).where(F.col(name).isNotNull())


def running_balance(moves: DataFrame, keys: Sequence[str], time_col: str, tie_col: str,
                    amount: str, name: str = "balance", bucket: str = "day") -> DataFrame:
    """Running sum of ``amount`` per key in (time, tie) order.

    Two levels keep a busy key from landing in one task: bucket totals are summed in order
    per key (one row per key and bucket), then each bucket adds its own rows' running sum.
    """
    b = moves.withColumn("_b", F.date_trunc(bucket, F.col(time_col)))
    per_bucket = b.groupBy(*keys, "_b").agg(F.sum(amount).alias("_bsum"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_before", F.coalesce(F.sum("_bsum").over(wb), F.lit(0))).drop("_bsum")
    wr = (Window.partitionBy(*keys, "_b").orderBy(time_col, tie_col)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (b.join(offsets, list(keys) + ["_b"])
            .withColumn(name, F.col("_before") + F.sum(amount).over(wr))
            .drop("_b", "_before"))


def empty_fallback(df: DataFrame, message_row: DataFrame) -> DataFrame:
    """``df`` itself, or ``message_row`` when ``df`` has no rows (decided inside the plan)."""
    rows = df.select(F.count(F.lit(1))).scalar()
    return df.unionByName(message_row.where(rows == 0))
