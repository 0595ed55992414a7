"""Table upkeep: stage a table in the catalog, compact its files, truncate it, and report
its footprint on disk.

Tables live in the session catalog. Compaction writes the live rows to a new location and
only then points the table at it (``ALTER TABLE ... SET LOCATION``), so readers never see
a half-written table; the previous files are left in place for the caller to retire.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.expressions import readable_size
from marquee.operators.quality import union_all


def ensure_database(spark: SparkSession, name: str, location: str, comment: str = "") -> None:
    """Create a catalog database at ``location`` unless it exists (re-runnable)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} COMMENT '{comment}' LOCATION '{location}'")


def stage_table(spark: SparkSession, df: DataFrame, qualified_name: str) -> DataFrame:
    """Store ``df`` as a managed catalog table (CREATE TABLE AS SELECT) and return it."""
    df.write.mode("overwrite").saveAsTable(qualified_name)
    return spark.table(qualified_name)


def compact_table(spark: SparkSession, qualified_name: str, new_location: str, files: int = 8) -> DataFrame:
    """Rewrite the table's rows into at most ``files`` files at ``new_location`` and switch
    the table to it after the write succeeds. Content and types are unchanged."""
    spark.table(qualified_name).repartition(files).write.mode("errorifexists").parquet(new_location)
    spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(qualified_name)
    return spark.table(qualified_name)


def truncate_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Empty a managed table; its schema stays."""
    spark.sql(f"TRUNCATE TABLE {qualified_name}")
    spark.catalog.refreshTable(qualified_name)
    return spark.table(qualified_name)


def file_footprint(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, rows, files, bytes, size) of a file-based DataFrame; files without rows count too."""
    paths = df.inputFiles()
    # only names and lengths are read, not what the files hold
    files = df.sparkSession.read.format("binaryFile").load(paths).select("length") if paths else df.sparkSession.range(0).select(
        F.col("id").alias("length"))
    sizes = files.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))
    rows = df.select(F.count(F.lit(1))).scalar()
    return sizes.select(F.lit(table_name).alias("table_name"), rows.cast("long").alias("rows"), "files", "bytes",
                        readable_size(F.col("bytes")).alias("size"))


def footprint(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([file_footprint(df, name) for name, df in tables.items()])


def store_in_buckets(df: DataFrame, qualified_name: str, key: str, buckets: int, location: str) -> DataFrame:
    """Store ``df`` as a catalog table at ``location``, dealt out and sorted by ``key``, and return it.

    Tables in equally many buckets of one key are joined, checked and grouped by it without a shuffle. A table that
    meets many small batches is worth it: each merge then moves the batch alone. Choose buckets of a few hundred megabytes."""
    (df.repartition(buckets, key).write.mode("overwrite").option("path", location)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(qualified_name))
    return df.sparkSession.table(qualified_name)
