"""Continuous fuel-sales load and hourly station totals.

The point-of-sale feed lands as Parquet files in arrival (``received_at``) order and is
read with a file stream; each micro-batch, in ``foreachBatch``:

1. keeps each sale's first arrival within the batch (``min_by`` on ``received_at``), and
   drops sales already seen in earlier batches. Seen sale ids are logged per batch with
   their received day; the lookup reads only ids in the batch's range and from the resend window
   (other files are skipped by their Parquet statistics). Both need ids alone, so only the rows of
   sales that come again in the batch are shuffled, unless there are very many of them;
2. applies the batch load's rules, canonical names and recomputed total (joins with the
   small station, staff and fuel-name tables);
3. appends valid sales, quarantined sales (with their rules) and the batch's per-station,
   per-hour partial totals, each into its own ``batch_id`` folder.

Hourly totals are the sum of those partial totals, so a sale arriving days late still
lands in its own hour, and nothing is dropped for lateness. A replayed batch overwrites
its own folders and ignores its own seen ids, so restarts neither lose nor double sales;
progress through the landing folder is kept in the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans.fuel_loads import _as_sale, annotate_sales, first_arrivals
from marquee.sources.tables import SCHEMAS
from marquee.streaming.sinks import read_batches, run_available, write_batch

SALE_SCHEMA = T.StructType([
    T.StructField("sale_id", T.LongType()), T.StructField("station_id", T.IntegerType()),
    T.StructField("fuel_type", T.StringType()), T.StructField("employee_id", T.IntegerType()),
    T.StructField("loyalty_card", T.StringType()), T.StructField("sale_timestamp", T.TimestampType()),
    T.StructField("quantity_l", T.DecimalType(8, 3)), T.StructField("price_per_litre", T.DecimalType(6, 3)),
    T.StructField("total_amount", T.DecimalType(10, 2)), T.StructField("payment_method", T.StringType()),
])
REJECT_SCHEMA = T.StructType(SCHEMAS["fuel_sales"].fields + [T.StructField("failed", T.ArrayType(T.StringType()))])
SEEN_SCHEMA = T.StructType([
    T.StructField("sale_id", T.LongType()), T.StructField("received_day", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])
HOURLY_SCHEMA = T.StructType([
    T.StructField("station_id", T.IntegerType()), T.StructField("hour", T.TimestampType()),
    T.StructField("sale_count", T.LongType()), T.StructField("litres", T.DecimalType(18, 3)),
    T.StructField("revenue", T.DecimalType(18, 2)),
])

SALES_PER_FILE = 250_000
#: Up to this many resent sales are looked up in every task; with more, the batch is shuffled.
BROADCAST_IDS = 2_000_000


def resent_ids(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """(sale_id, seen_before) of the batch's sales that were seen in earlier batches or come more than once in this one."""
    before = seen.join(batch.select("sale_id"), "sale_id", "left_semi").select("sale_id", F.lit(True).alias("seen_before"))
    again = (batch.where(F.col("sale_id").isNotNull()).groupBy("sale_id").count().where("count > 1")
             .select("sale_id", F.lit(False).alias("seen_before")))
    return before.unionByName(again).groupBy("sale_id").agg(F.max("seen_before").alias("seen_before"))


def split_arrivals(batch: DataFrame, resent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of sales that come once, rows of those that come more than once), both without sales seen in earlier batches."""
    marked = batch.join(resent, "sale_id", "left")
    once = marked.where(F.col("sale_id").isNotNull() & F.col("seen_before").isNull())
    several = marked.where(F.col("sale_id").isNull() | ~F.col("seen_before"))
    return once.select(*batch.columns), several.select(*batch.columns)


def hourly_partials(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("station_id", F.date_trunc("hour", "sale_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sale_count"),
                 F.sum("quantity_l").cast("decimal(18,3)").alias("litres"),
                 F.sum("total_amount").cast("decimal(18,2)").alias("revenue")))


def run_fuel_sales_stream(spark: SparkSession, landing: str, stations: DataFrame, staff: DataFrame,
                          fuel_prices: DataFrame, out: str, checkpoint: str,
                          resend_window_days: int | None = None, max_files_per_trigger: int | None = None) -> None:
    """Process every feed file now in ``landing`` and stop (rerun to continue).

    A sale that was seen before is dropped, however old it is. Where resends are known to arrive within
    ``resend_window_days``, naming them spares the look-up older ids.
    """
    reader = spark.readStream.schema(SCHEMAS["fuel_sales"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(landing)
    seen_path = f"{out}/seen"

    def sink(batch: DataFrame, batch_id: int) -> None:
        oldest, least, greatest, count = batch.select(
            F.min("received_at"), F.min("sale_id"), F.max("sale_id"), F.count(F.lit(1))).first()
        if oldest is None:
            return
        seen = read_batches(spark, seen_path, SEEN_SCHEMA).where((F.col("batch_id") < batch_id) & F.col("sale_id").between(least, greatest))
        if resend_window_days is not None:
            horizon = (oldest - dt.timedelta(days=resend_window_days)).date()
            seen = seen.where(F.col("received_day") >= F.lit(horizon))
        resent = resent_ids(batch, seen).persist()
        resent_count = resent.count()
        once, several = split_arrivals(batch, F.broadcast(resent) if resent_count <= BROADCAST_IDS else resent)
        # by size, since every batch's files are listed and opened again by all later ones
        new = once.coalesce(count // SALES_PER_FILE + 1).unionByName(
            first_arrivals(several).coalesce(resent_count // SALES_PER_FILE + 1))
        annotated = annotate_sales(new, stations, staff, fuel_prices).persist()
        valid = _as_sale(annotated.where(F.size("failed") == 0))
        write_batch(valid, f"{out}/sales", batch_id)
        write_batch(annotated.where(F.size("failed") > 0).select(*REJECT_SCHEMA.names), f"{out}/rejected", batch_id)
        write_batch(hourly_partials(valid), f"{out}/hourly_partials", batch_id)
        write_batch(annotated.select("sale_id", F.to_date("received_at").alias("received_day")), seen_path, batch_id)
        annotated.unpersist()
        resent.unpersist()

    run_available(feed.writeStream.foreachBatch(sink), checkpoint)


def streamed_sales(spark: SparkSession, out: str) -> DataFrame:
    """The sales table the stream has appended so far."""
    return read_batches(spark, f"{out}/sales", SALE_SCHEMA)


def streamed_rejects(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/rejected", REJECT_SCHEMA)


def hourly_totals(spark: SparkSession, out: str) -> DataFrame:
    """Per station and UTC hour: the totals so far (partial totals of all batches summed)."""
    parts = read_batches(spark, f"{out}/hourly_partials", HOURLY_SCHEMA)
    return (parts.groupBy("station_id", "hour")
            .agg(F.sum("sale_count").cast("long").alias("sale_count"),
                 F.sum("litres").cast("decimal(18,3)").alias("litres"),
                 F.sum("revenue").cast("decimal(18,2)").alias("revenue")))
