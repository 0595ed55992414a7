"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.session import run_folder


def staged(rows: DataFrame, name: str, *folders: str) -> DataFrame:
    """``rows`` written once as Parquet to the cluster's shared folder, and read from there.

    The written table cuts the lineage: a lost executor costs later steps a read, not a
    recomputation from the start. With columns in ``folders``, a filter on these reads only the files it needs.
    """
    folder = run_folder(rows.sparkSession, name)
    rows.write.partitionBy(*folders).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
