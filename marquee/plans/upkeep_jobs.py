"""Upkeep jobs: create the declared tables of both domains, compact and truncate the
rentals table, and measure every table's footprint on disk."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.upkeep import compact_table, ensure_database, footprint, stage_table, truncate_table
from marquee.session import run_folder
from marquee.sources.tables import PROJECT_TABLES, Tables

# Spark's names for the column types of declarations; NUMERIC and VARCHAR carry their sizes
DECLARED_TYPES = {
    "BIGINT": "BIGINT",
    "BOOLEAN": "BOOLEAN",
    "DATE": "DATE",
    "INTEGER": "INT",
    "NUMERIC": "DECIMAL",
    "SMALLINT": "SMALLINT",
    "TEXT": "STRING",
    "TIMESTAMP": "TIMESTAMP_NTZ",
    "TIMESTAMPTZ": "TIMESTAMP",
    "VARCHAR": "VARCHAR",
}


def spark_type(declared: str | None) -> str | None:
    """The Spark type of a declared one such as ``NUMERIC(8,3)`` or ``TEXT[]``; None if there is none."""
    parts = re.fullmatch(r"\s*([A-Za-z]+)\s*(\([0-9, ]+\))?\s*(\[\])?\s*", declared or "")
    if not parts or parts[1].upper() not in DECLARED_TYPES:
        return None
    name = DECLARED_TYPES[parts[1].upper()] + (parts[2] or "")
    return f"ARRAY<{name}>" if parts[3] else name


def create_declared_tables(spark: SparkSession, declarations: DataFrame, location: str) -> DataFrame:
    """Create, if absent, the tables whose columns (entry_id, namespace, table_name, column_name, declared_type,
    description) declares, each in its namespace under ``location``.

    A column's last given type and description count, at the place of its first declaration. A table with a column of unknown type isn't
    created. Returns one row per declared column with its Spark type, comment and whether the table exists.
    Only the declarations, a few per table, are read by the session that creates the tables."""
    last = (declarations.groupBy("namespace", "table_name", F.lower(F.trim("column_name")).alias("column_name"))
            .agg(F.min("entry_id").alias("place"),
                 *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("entry_id"))).alias(c)
                   for c in ("declared_type", "description")])
            .orderBy("place").collect())
    tables: dict[tuple[str, str], list] = {}
    for r in last:
        tables.setdefault((r.namespace, r.table_name), []).append(r)
    rows = []
    for (namespace, table), columns in tables.items():
        types = [spark_type(c.declared_type) for c in columns]
        if all(types):
            ensure_database(spark, namespace, f"{location}/{namespace}.db")
            parts = [f"`{c.column_name}` {kind}" + (f" COMMENT {_quoted(c.description)}" if c.description else "")
                     for c, kind in zip(columns, types)]
            spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{table}` ({', '.join(parts)}) USING parquet")
        rows += [(namespace, table, c.column_name, kind, c.description, all(types)) for c, kind in zip(columns, types)]
    return spark.createDataFrame(rows, "namespace string, table_name string, column_name string, data_type string, "
                                       "comment string, created boolean")


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Create the tables that the statement log declares."""
    log = Tables(spark, root).ddl_log
    return create_declared_tables(spark, log.where(F.col("action") == "COLUMN"), run_folder(spark, "create_tables"))


def _staged_rentals(spark: SparkSession, root: str, job: str) -> tuple[str, str]:
    folder = run_folder(spark, job)
    db = f"upkeep_{folder.rsplit('-', 1)[-1]}"
    ensure_database(spark, db, f"{folder}/{db}.db", "tables staged for upkeep")
    stage_table(spark, Tables(spark, root).rentals, f"{db}.rentals")
    return folder, f"{db}.rentals"


def compact_table_job(spark: SparkSession, root: str, files: int = 8) -> DataFrame:
    """Stage the rentals table in the catalog, then compact it into at most ``files`` files."""
    folder, name = _staged_rentals(spark, root, "compact_table")
    return compact_table(spark, name, f"{folder}/rentals_compacted", files)


def truncate_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage the rentals table in the catalog, then empty it, keeping its schema."""
    _, name = _staged_rentals(spark, root, "truncate_table")
    return truncate_table(spark, name)


def table_footprint_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return footprint({name: t.get(name) for name in PROJECT_TABLES})


COMPACT_TABLE_SQL = "SELECT * FROM rentals"
TRUNCATE_TABLE_SQL = "SELECT * FROM rentals WHERE false"
