"""Tables that change together, or not at all.

A snapshot lists the files of each table. It is a small Parquet folder under ``<root>/snapshots``, and counts from the
moment Spark marks its write as finished, so a load that breaks off before leaves all tables as they were. Table
files are never changed or removed by this module: a reader that opened its tables before keeps reading the old ones,
and retiring old files is left to the owner of the folder. One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders that match ``pattern``, or that hold a match, in any file system Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [(f.getPath().getParent() if f.isFile() else f.getPath()).getName() for f in found]


def table_files(table: DataFrame) -> list[str]:
    """The files that a table read from storage consists of, named as in ``_metadata.file_path``."""
    return sorted(unquote(f).replace("file:///", "file:/", 1) for f in table.inputFiles())


def published_files(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The files of each table in the newest finished snapshot; empty where none was published."""
    finished = _names(spark, f"{root}/snapshots/*/_SUCCESS")
    if not finished:
        return {}
    tables: dict[str, list[str]] = {}
    # one row per file; whoever reads a table needs these names on the driver anyway
    for name, file in spark.read.parquet(f"{root}/snapshots/{max(finished)}").orderBy("table_name", "file").collect():
        tables.setdefault(name, []).append(file)
    return tables


def parts_of(table: DataFrame, name: str) -> dict[str, list[str]]:
    """The files of a table written with ``partitionBy`` one column, by ``<name>/<column>=<value>``, to publish parts apart."""
    parts: dict[str, list[str]] = {}
    for file in table_files(table):
        parts.setdefault(f"{name}/{file.split('/')[-2]}", []).append(file)
    return parts


def published_parts(spark: SparkSession, root: str, name: str) -> dict[str, list[str]]:
    """The files of each part of a table that is published in parts, by the part's value."""
    return {part.split("=", 1)[1]: files for part, files in published_files(spark, root).items() if part.startswith(f"{name}/")}


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published table as it is now, with the schema of its files."""
    return spark.read.parquet(*published_files(spark, root)[name])


def publish(spark: SparkSession, root: str, tables: Mapping[str, Sequence[str]]) -> None:
    """Make ``tables`` (the files of each changed table) current, all at once; the other tables stay as they are."""
    contents = published_files(spark, root) | dict(tables)
    number = max([int(n) for n in _names(spark, f"{root}/snapshots/*")], default=0) + 1
    rows = [(name, file) for name, files in contents.items() for file in files]
    (spark.createDataFrame(rows, "table_name string, file string").coalesce(1)
     .write.mode("errorifexists").parquet(f"{root}/snapshots/{number:08d}"))
