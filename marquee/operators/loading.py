"""Batch write operators: guarded inserts, key resolution, id assignment, defaults,
updates, deletes and purges.

Parquet tables take no UPDATE, DELETE or MERGE, so each operator returns DataFrames — the
new table state and the changed or rejected rows — and the caller writes them to a new
location. NULL follows SQL: a NULL key never conflicts, a NULL predicate deletes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.relational import number_rows


def insert_missing(target: DataFrame, batch: DataFrame, key: Column, key_name: str = "key") -> DataFrame:
    """Flag batch rows whose key is absent from the target (``INSERT ... WHERE NOT EXISTS``).

    Only the target is compared, so batch rows sharing a key all go in; a NULL key never
    matches. Returns the batch with ``key_name`` and ``inserted`` added.
    """
    taken = target.select(key.alias("_taken")).where(F.col("_taken").isNotNull()).distinct()
    keyed = batch.withColumn(key_name, key)
    return (keyed.join(taken, keyed[key_name] == taken["_taken"], "left")
            .withColumn("inserted", F.col("_taken").isNull())
            .drop("_taken"))


def insert_on_conflict_skip(target: DataFrame, batch: DataFrame, key: Column, order: Sequence[str],
                            key_name: str = "key") -> DataFrame:
    """Flag batch rows to insert under ``ON CONFLICT DO NOTHING``: not in the target and the
    first of its key in the batch (by ``order``); NULL keys always go in."""
    flagged = insert_missing(target, batch, key, key_name)
    firsts = (flagged.where(F.col(key_name).isNotNull())
              .groupBy(F.col(key_name).alias("_k")).agg(F.min(F.struct(*order)).alias("_first")))
    joined = flagged.join(firsts, flagged[key_name] == firsts["_k"], "left")
    is_first = F.struct(*[joined[c] for c in order]) == F.col("_first")
    return (joined.withColumn("inserted", F.col(key_name).isNull() | (F.col("inserted") & is_first))
            .drop("_k", "_first"))


def resolve_keys(batch: DataFrame, lookup: DataFrame, batch_key: Column, lookup_key: Column,
                 lookup_id: str, id_name: str) -> DataFrame:
    """Swap a natural key for the surrogate id.

    ``status`` is 'resolved' with the id when exactly one lookup row matches, 'ambiguous'
    with a NULL id when several do, and 'unknown' when none does or the key is NULL.
    """
    matches = (lookup.select(lookup_key.alias("_lk"), F.col(lookup_id).alias("_id"))
               .where(F.col("_lk").isNotNull())
               .groupBy("_lk").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_id")))
    keyed = batch.withColumn("_bk", batch_key)
    j = keyed.join(matches, keyed["_bk"] == matches["_lk"], "left")
    status = (F.when(F.col("_n").isNull(), "unknown").when(F.col("_n") == 1, "resolved").otherwise("ambiguous"))
    return (j.withColumn("status", status)
            .withColumn(id_name, F.when(F.col("_n") == 1, F.col("_id")))
            .drop("_bk", "_lk", "_n", "_id"))


def resolve_optional_key(batch: DataFrame, lookup: DataFrame, batch_key: Column, lookup_key: Column,
                         lookup_id: str, id_name: str) -> DataFrame:
    """Like ``resolve_keys`` for an optional reference: no key keeps the row with a NULL id;
    a key given but unknown or ambiguous drops the row. Rows without a key, often most of them, stay out of the join."""
    resolved = resolve_keys(batch.where(batch_key.isNotNull()), lookup, batch_key, lookup_key, lookup_id, id_name)
    without = batch.where(batch_key.isNull()).withColumn(id_name, F.lit(None).cast(lookup.schema[lookup_id].dataType))
    return resolved.where(F.col("status") == "resolved").drop("status").unionByName(without)


def number_new_ids(new_rows: DataFrame, order: Sequence[Column], id_name: str, base: Column | int | None) -> DataFrame:
    """Give new rows ids ``base+1, base+2, ...`` in ``order`` (``base`` NULL counts as 0)."""
    numbered = number_rows(new_rows, list(order), "_n")
    b = F.coalesce(base if isinstance(base, Column) else F.lit(base), F.lit(0)).cast("long")
    return numbered.withColumn(id_name, (b + F.col("_n")).cast("long")).drop("_n")


def apply_defaults(batch: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill columns the batch omits; a column present with NULL stays NULL."""
    missing = {c: v for c, v in defaults.items() if c not in batch.columns}
    return batch.withColumns(missing) if missing else batch


def update_where(target: DataFrame, predicate: Column, assignments: Mapping[str, Column],
                 stamp: tuple[str, Column] | None = None, changed: str = "changed") -> DataFrame:
    """Apply ``assignments`` where ``predicate`` is true, stamping the change column.

    Returns every row with a ``changed`` flag; NULL predicates change nothing.
    """
    hit = F.coalesce(predicate, F.lit(False))
    sets = dict(assignments)
    if stamp:
        sets[stamp[0]] = stamp[1]
    cols = [F.when(F.col("_hit"), sets[c]).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c)
            if c in sets else F.col(c) for c in target.columns]
    return target.withColumn("_hit", hit).select(*cols, F.col("_hit").alias(changed))


def delete_where(target: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """(kept, removed): rows where ``predicate`` is true are removed; false or NULL stay."""
    hit = F.coalesce(predicate, F.lit(False))
    return target.where(~hit), target.where(hit)


def purge_subject(tables: Mapping[str, DataFrame], key: str, value) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove one subject's rows from each table; return the kept tables and a preview.

    The preview has one row per table: ``table_name``, ``rows_removed``, ``rows_kept``,
    computed in one aggregate pass per table.
    """
    kept, previews = {}, []
    for name, df in tables.items():
        hit = F.coalesce(F.col(key) == F.lit(value), F.lit(False))
        kept[name] = df.where(~hit)
        previews.append(df.agg(F.count_if(hit).alias("rows_removed"), F.count_if(~hit).alias("rows_kept"))
                        .select(F.lit(name).alias("table_name"), "rows_removed", "rows_kept"))
    preview = previews[0]
    for p in previews[1:]:
        preview = preview.unionByName(p)
    return kept, preview
