"""Live views of the rental-store feeds: open rentals per store and daily payment revenue
per staff member.

* Open rentals: a streaming aggregation keeps each rental's greatest-``last_update`` row
  (``max_by``) in the state store, so a late-arriving older version never replaces a newer
  one. In update mode each batch emits the changed rental states, which ``foreachBatch``
  appends to a change log; the reader view takes the latest state per rental and counts
  the open ones per store of the copy.
* Daily payments: repeats are dropped across batches by ``dropDuplicates`` on the
  payment id (the state store remembers every id seen, or only those within a given
  repeat window); each batch's per-staff, per-day partial totals are appended, and the
  reader view sums them.

Sinks overwrite per-batch folders, so replayed batches never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.relational import latest_per_key
from marquee.sources.tables import SCHEMAS
from marquee.streaming.sinks import read_batches, run_available, write_batch

RENTAL_STATE_SCHEMA = SCHEMAS["rentals"]
PAYMENT_PARTIAL_SCHEMA = T.StructType([
    T.StructField("staff_id", T.IntegerType()), T.StructField("day", T.DateType()),
    T.StructField("payments", T.LongType()), T.StructField("amount", T.DecimalType(18, 2)),
])


def _reader(spark: SparkSession, table: str, max_files_per_trigger: int | None):
    r = spark.readStream.schema(SCHEMAS[table])
    return r.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else r


def run_rental_state_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Fold the rentals feed now in ``landing`` into per-rental state and stop."""
    feed = _reader(spark, "rentals", max_files_per_trigger).parquet(landing)
    cols = [c for c in SCHEMAS["rentals"].names if c != "rental_id"]
    state = (feed.groupBy("rental_id")
             .agg(F.max_by(F.struct(*cols), F.col("last_update")).alias("s"))
             .select("rental_id", *[F.col(f"s.{c}").alias(c) for c in cols]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/rental_states", batch_id)

    run_available(state.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def open_rentals(spark: SparkSession, out: str, inventory: DataFrame) -> DataFrame:
    """Per store of the copy: open rentals (NULL return date) and the oldest of them."""
    states = latest_per_key(read_batches(spark, f"{out}/rental_states", RENTAL_STATE_SCHEMA),
                            ["rental_id"], ["last_update"])
    return (states.where(F.col("return_date").isNull())
            .join(inventory.select("inventory_id", "store_id"), "inventory_id")
            .groupBy("store_id").agg(F.count(F.lit(1)).alias("open_rentals"),
                                     F.min("rental_date").alias("oldest_open")))


def run_payment_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, repeat_window: str | None = None) -> None:
    """Append per-staff daily partial totals of the payments now in ``landing`` and stop.

    By default every payment id seen is remembered, which is exact whenever a repeat
    arrives. When repeats are known to arrive within ``repeat_window`` of the payment
    date (for example "30 days"), ids are forgotten after it and the state stays bounded.
    """
    feed = _reader(spark, "payments", max_files_per_trigger).parquet(landing)
    if repeat_window:
        # watermarks need a zoned timestamp; payment dates are read as UTC wall-clock times
        once = (feed.withColumn("_event", F.col("payment_date").cast("timestamp"))
                .withWatermark("_event", repeat_window).dropDuplicatesWithinWatermark(["payment_id"])
                .drop("_event"))
    else:
        once = feed.dropDuplicates(["payment_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        partial = (batch.groupBy("staff_id", F.to_date("payment_date").alias("day"))
                   .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("amount")))
        write_batch(partial, f"{out}/payment_partials", batch_id)

    run_available(once.writeStream.foreachBatch(sink), checkpoint)


def daily_payments(spark: SparkSession, out: str) -> DataFrame:
    """Per staff member and day: distinct payments and their amount so far."""
    parts = read_batches(spark, f"{out}/payment_partials", PAYMENT_PARTIAL_SCHEMA)
    return (parts.groupBy("staff_id", "day")
            .agg(F.sum("payments").cast("long").alias("payments"),
                 F.sum("amount").cast("decimal(18,2)").alias("amount")))
