"""Deletes and updates that write only the files they touch.

A first pass reads the columns of the condition and finds the files with a hit; statistics in the files let it skip most
of them when the condition's column is sorted or clustered. Only those files are read whole and written
anew. The result is the list of files that the table consists of afterwards, for
`marquee.sources.snapshots.publish`; the old files stay.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.snapshots import table_files


def _replaced(table: DataFrame, touched: DataFrame, change: Callable[[DataFrame], DataFrame], folder: str) -> list[str]:
    """The table's files after ``change`` to those that ``touched`` names in its only column."""
    # file names only, fewer than the driver lists to read the table
    hit, files = {row[0] for row in touched.distinct().collect()}, table_files(table)
    if not hit.issubset(files):
        raise RuntimeError("the table's files changed while it was read")
    kept = [f for f in files if f not in hit]
    if not hit:
        return kept
    read = table.sparkSession.read
    change(read.schema(table.schema).parquet(*sorted(hit))).write.mode("errorifexists").parquet(folder)
    return kept + table_files(read.parquet(folder))


def delete_from_files(table: DataFrame, predicate: Column, folder: str) -> list[str]:
    """Remove the rows where ``predicate`` is true (false and NULL stay); new files go to the new folder ``folder``."""
    touched = table.where(predicate).select("_metadata.file_path")
    return _replaced(table, touched, lambda rows: rows.where(~F.coalesce(predicate, F.lit(False))), folder)


def update_in_files(table: DataFrame, key: str, hits: DataFrame, assignments: Mapping[str, Column], folder: str) -> list[str]:
    """Assign new values in the rows whose ``key`` is in ``hits`` (a NULL key never is); new files go to ``folder``.

    Assignments may use the other columns of ``hits``, which has one row per key and shares no other name with the table."""
    keys = hits.withColumnRenamed(key, "_hit").dropDuplicates(["_hit"])
    touched = table.select("_metadata.file_path", key).join(keys, F.col(key) == F.col("_hit"), "left_semi").select("file_path")

    def change(rows: DataFrame) -> DataFrame:
        found = F.col("_hit").isNotNull()
        columns = [F.when(found, assignments[c]).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
                   if c in assignments else F.col(c) for c in table.columns]
        return rows.join(keys, F.col(key) == F.col("_hit"), "left").select(*columns)

    return _replaced(table, touched, change, folder)
