"""Exactly-once file sinks for ``foreachBatch``.

Each micro-batch writes into its own ``batch_id=<n>`` folder with overwrite, so a batch that
is replayed after a failure or restart replaces its own earlier output instead of adding to
it. Readers see the union of all batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows idempotently under ``path``."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``write_batch`` under ``path`` (empty, with ``schema``, if none)."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
