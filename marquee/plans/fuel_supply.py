"""Fuel supply: stocked-fuel checks, the deliveries load, first-in first-out margins and the
demand forecast that deliveries are ordered by.

Fuel and supplier names compare without outer spaces and case. Facts are added up per station and fuel,
or cut into short ranges, before they are joined, so the busiest station is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.expressions import failed_rules, normalised
from marquee.operators.loading import apply_defaults, number_new_ids
from marquee.operators.quality import union_all
from marquee.operators.relational import latest_per_key, running_balance
from marquee.session import run_folder
from marquee.sources.tables import Tables

# the country of suppliers whose feed names none
SUPPLIER_COUNTRY = "Georgia"


def stocked_fuels(tanks: DataFrame) -> DataFrame:
    """(station_id, fuel_type): the fuels each station has a tank for, by natural key."""
    return tanks.select("station_id", normalised("fuel_type").alias("fuel_type")).distinct()


# ---------------------------------------------------------------- check_stocked_fuels
def check_stocked_fuels(tanks: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Per source table: the station and fuel pairs without a tank, and how many rows hold each.

    Rows are counted per pair first, so only the short list of pairs meets the tanks."""
    pairs = union_all([
        df.groupBy("station_id", normalised("fuel_type").alias("fuel_type")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("source"), "station_id", "fuel_type", "rows")
        for name, df in sources.items()])
    return (pairs.join(stocked_fuels(tanks), ["station_id", "fuel_type"], "left_anti")
            .select("source", "station_id", "fuel_type", "rows"))


def check_stocked_fuels_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return check_stocked_fuels(t.tanks, {name: t.get(name) for name in ("fuel_prices", "fuel_sales", "deliveries")})


CHECK_STOCKED_FUELS_SQL = """
WITH rows_named AS (
  SELECT 'fuel_prices' AS source, station_id, lower(trim(fuel_type)) AS fuel_type FROM fuel_prices
  UNION ALL SELECT 'fuel_sales', station_id, lower(trim(fuel_type)) FROM fuel_sales
  UNION ALL SELECT 'deliveries', station_id, lower(trim(fuel_type)) FROM deliveries)
SELECT source, station_id, fuel_type, COUNT(*)::BIGINT AS rows FROM rows_named r
WHERE NOT EXISTS (SELECT 1 FROM tanks t WHERE t.station_id = r.station_id AND lower(trim(t.fuel_type)) = r.fuel_type)
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- deliveries_load
def checked_deliveries(deliveries: DataFrame, stations: DataFrame, tanks: DataFrame) -> DataFrame:
    """Every delivery with ``fuel_key``, ``supplier_key`` and ``failed``, the rules that it breaks."""
    known = stations.select(F.col("station_id").alias("_st")).distinct()
    stocked = stocked_fuels(tanks).select(F.col("station_id").alias("_ts"), F.col("fuel_type").alias("_tf"))
    keyed = (deliveries.withColumn("fuel_key", normalised("fuel_type"))
             .withColumn("supplier_key", normalised("supplier_name")))
    joined = (keyed.join(known, F.col("station_id") == F.col("_st"), "left")
              .join(stocked, (F.col("station_id") == F.col("_ts")) & (F.col("fuel_key") == F.col("_tf")), "left"))
    rules = [
        ("unknown_station", F.col("_st").isNull()),
        ("no_tank", F.col("_ts").isNull()),
        ("bad_quantity", F.col("quantity_l").isNull() | (F.col("quantity_l") <= 0)),
        ("bad_unit_cost", F.col("unit_cost").isNull() | (F.col("unit_cost") <= 0)),
        ("no_supplier", F.col("supplier_key").isNull() | (F.col("supplier_key") == "")),
    ]
    return joined.withColumn("failed", failed_rules(rules)).drop("_st", "_ts", "_tf")


def supplier_list(valid: DataFrame) -> DataFrame:
    """(supplier_id, supplier_name, country, supplier_key): the suppliers of valid deliveries, numbered by
    natural key and spelled as on their first delivery."""
    names = valid.groupBy("supplier_key").agg(F.min_by(F.trim("supplier_name"), "delivery_id").alias("supplier_name"))
    numbered = number_new_ids(names, [F.col("supplier_key")], "supplier_id", 0)
    return (apply_defaults(numbered, {"country": F.lit(SUPPLIER_COUNTRY)})
            .select(F.col("supplier_id").cast("int"), "supplier_name", "country", "supplier_key"))


def load_deliveries(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Write ``out/suppliers``, ``out/deliveries`` and ``out/rejected``; return the valid deliveries.

    The checked rows are written once and read back for the three tables. A second run writes the same rows."""
    checked_deliveries(t.deliveries, t.stations, t.tanks).write.mode("overwrite").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    valid = checked.where(F.size("failed") == 0)
    supplier_list(valid).write.mode("overwrite").parquet(f"{out}/suppliers")
    suppliers = spark.read.parquet(f"{out}/suppliers")
    linked = (valid.drop("supplier_name").join(suppliers, "supplier_key")
              .select("delivery_id", "station_id", F.col("fuel_key").alias("fuel_type"), "supplier_id", "supplier_name",
                      "delivered_at", "quantity_l", "unit_cost",
                      F.round(F.col("quantity_l") * F.col("unit_cost"), 2).cast("decimal(18,2)").alias("total_cost")))
    linked.write.mode("overwrite").parquet(f"{out}/deliveries")
    (checked.where(F.size("failed") > 0).select(*t.deliveries.columns, "failed")
     .write.mode("overwrite").parquet(f"{out}/rejected"))
    return spark.read.parquet(f"{out}/deliveries")


def deliveries_load_job(spark: SparkSession, root: str) -> DataFrame:
    return load_deliveries(spark, Tables(spark, root), run_folder(spark, "deliveries_load"))


DELIVERIES_LOAD_SQL = """
WITH valid AS (
  SELECT d.*, lower(trim(fuel_type)) AS fuel_key, lower(trim(supplier_name)) AS supplier_key FROM deliveries d
  WHERE station_id IN (SELECT station_id FROM stations) AND quantity_l > 0 AND unit_cost > 0 AND trim(supplier_name) <> ''
    AND EXISTS (SELECT 1 FROM tanks t WHERE t.station_id = d.station_id
                AND lower(trim(t.fuel_type)) = lower(trim(d.fuel_type)))),
suppliers AS (SELECT supplier_key, arg_min(trim(supplier_name), delivery_id) AS supplier_name,
                     row_number() OVER (ORDER BY supplier_key)::INT AS supplier_id FROM valid GROUP BY 1)
SELECT delivery_id, station_id, fuel_key AS fuel_type, supplier_id, s.supplier_name, delivered_at, quantity_l, unit_cost,
       CAST(ROUND(quantity_l * unit_cost, 2) AS DECIMAL(18,2)) AS total_cost
FROM valid JOIN suppliers s USING (supplier_key)
"""


# ---------------------------------------------------------------- fuel_margin
def litre_ranges(moves: DataFrame, time_col: str, id_col: str, width: int) -> DataFrame:
    """Place each move on its tank's running count of litres and cut it at every multiple of ``width``.

    Adds ``_slice`` and the piece [``_from``, ``_to``) of the count that the move covers in that slice."""
    litres = F.col("litres").cast("decimal(18,3)")
    placed = running_balance(moves.withColumn("litres", litres), ["station_id", "fuel_type"], time_col, id_col,
                             "litres", "_to", bucket="hour")
    if "opening_l" in moves.columns:
        placed = placed.withColumn("_to", F.col("_to") + F.col("opening_l"))
    placed = placed.withColumn("_to", F.col("_to").cast("decimal(18,3)")).withColumn(
        "_from", (F.col("_to") - F.col("litres")).cast("decimal(18,3)"))
    first, last = F.floor(F.col("_from") / width), F.ceil(F.col("_to") / width) - 1
    cut = placed.withColumn("_slice", F.explode(F.sequence(first.cast("long"), last.cast("long"))))
    low, high = F.col("_slice") * width, (F.col("_slice") + 1) * width
    return (cut.withColumn("_from", F.greatest("_from", low.cast("decimal(18,3)")))
            .withColumn("_to", F.least("_to", high.cast("decimal(18,3)"))))


def fuel_margin(fuel_sales: DataFrame, deliveries: DataFrame, tanks: DataFrame, slice_litres: int = 5000) -> DataFrame:
    """Gross margin per station, fuel and UTC month, first in, first out.

    Supplies (opening stock, then deliveries in time order) and sales each cover a range of the tank's running
    litres; where a delivery's range meets a sale's, those litres cost the delivery's price. Ranges are cut into
    slices of ``slice_litres`` and joined slice by slice, so a sale meets only the deliveries beside it. Opening
    stock and litres beyond all deliveries have no known cost and stay out of revenue and cost."""
    sales = (latest_per_key(fuel_sales.select("sale_id", "station_id", "fuel_type", "sale_timestamp", "received_at",
                                              "quantity_l", "price_per_litre"),
                            ["sale_id"], ["received_at"], earliest=True, ties_are_copies=True)
             .where(F.col("quantity_l") > 0)
             .select("sale_id", "station_id", normalised("fuel_type").alias("fuel_type"), "sale_timestamp",
                     F.col("quantity_l").alias("litres"), "price_per_litre",
                     F.trunc(F.to_date("sale_timestamp"), "month").alias("month")))
    opening = (tanks.where(F.col("opening_stock_l") > 0)
               .groupBy("station_id", normalised("fuel_type").alias("fuel_type"))
               .agg(F.sum("opening_stock_l").cast("decimal(18,3)").alias("opening_l")))
    supplies = (deliveries.where(F.col("quantity_l") > 0)
                .select("delivery_id", "station_id", normalised("fuel_type").alias("fuel_type"), "delivered_at",
                        F.col("quantity_l").alias("litres"), "unit_cost")
                .join(opening, ["station_id", "fuel_type"], "left")
                .withColumn("opening_l", F.coalesce("opening_l", F.lit(0).cast("decimal(18,3)"))))
    keys = ["station_id", "fuel_type", "_slice"]
    sold = litre_ranges(sales, "sale_timestamp", "sale_id", slice_litres).select(
        *keys, "month", "price_per_litre", F.col("_from").alias("_sf"), F.col("_to").alias("_st"))
    bought = litre_ranges(supplies, "delivered_at", "delivery_id", slice_litres).select(
        *keys, "unit_cost", F.col("_from").alias("_df"), F.col("_to").alias("_dt"))
    litres = (F.least("_st", "_dt") - F.greatest("_sf", "_df")).cast("decimal(18,3)")
    group = ["station_id", "fuel_type", "month"]
    costed = (sold.join(bought, keys).where((F.col("_sf") < F.col("_dt")) & (F.col("_df") < F.col("_st")))
              .withColumn("_l", litres).groupBy(*group)
              .agg(F.sum("_l").alias("costed_litres"), F.sum(F.col("_l") * F.col("price_per_litre")).alias("revenue"),
                   F.sum(F.col("_l") * F.col("unit_cost")).alias("cost")))

    def exact(name: str, scale: int):
        return F.coalesce(F.round(name, scale), F.lit(0)).cast(f"decimal(18,{scale})").alias(name)

    return (sales.groupBy(*group).agg(F.sum("litres").cast("decimal(18,3)").alias("litres"))
            .join(costed, group, "left")
            .select(*group, "litres", exact("costed_litres", 3), exact("revenue", 2), exact("cost", 2))
            .withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(18,2)")))


def fuel_margin_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fuel_margin(t.fuel_sales, t.deliveries, t.tanks)


FUEL_MARGIN_SQL = """
WITH firsts AS (SELECT * FROM fuel_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at) = 1),
s AS (SELECT station_id, lower(trim(fuel_type)) AS fuel_type, date_trunc('month', sale_timestamp)::DATE AS month,
             quantity_l, price_per_litre, CAST(SUM(quantity_l) OVER (PARTITION BY station_id, lower(trim(fuel_type))
                                                                     ORDER BY sale_timestamp, sale_id) AS DECIMAL(18,3)) AS upto
      FROM firsts WHERE quantity_l > 0),
o AS (SELECT station_id, lower(trim(fuel_type)) AS fuel_type, SUM(opening_stock_l) AS opening FROM tanks
      WHERE opening_stock_l > 0 GROUP BY 1, 2),
d AS (SELECT d.station_id, lower(trim(d.fuel_type)) AS fuel_type, quantity_l, unit_cost,
             CAST(COALESCE(opening, 0) + SUM(quantity_l) OVER (PARTITION BY d.station_id, lower(trim(d.fuel_type))
                                                               ORDER BY delivered_at, delivery_id) AS DECIMAL(18,3)) AS upto
      FROM deliveries d LEFT JOIN o ON o.station_id = d.station_id AND o.fuel_type = lower(trim(d.fuel_type))
      WHERE quantity_l > 0),
m AS (SELECT s.station_id, s.fuel_type, month, price_per_litre, unit_cost,
             CAST(least(s.upto, d.upto) - greatest(s.upto - s.quantity_l, d.upto - d.quantity_l) AS DECIMAL(18,3)) AS l
      FROM s JOIN d ON d.station_id = s.station_id AND d.fuel_type = s.fuel_type
                   AND s.upto - s.quantity_l < d.upto AND d.upto - d.quantity_l < s.upto),
c AS (SELECT station_id, fuel_type, month, SUM(l) AS costed, CAST(ROUND(SUM(l * price_per_litre), 2) AS DECIMAL(18,2)) AS revenue,
             CAST(ROUND(SUM(l * unit_cost), 2) AS DECIMAL(18,2)) AS cost FROM m GROUP BY 1, 2, 3),
t AS (SELECT station_id, fuel_type, month, CAST(SUM(quantity_l) AS DECIMAL(18,3)) AS litres FROM s GROUP BY 1, 2, 3)
SELECT station_id, fuel_type, month, litres, COALESCE(costed, 0)::DECIMAL(18,3) AS costed_litres, COALESCE(revenue, 0) AS revenue,
       COALESCE(cost, 0) AS cost, COALESCE(revenue, 0) - COALESCE(cost, 0) AS margin
FROM t LEFT JOIN c USING (station_id, fuel_type, month)
"""


# ---------------------------------------------------------------- fuel_demand_forecast
def fuel_demand_forecast(fuel_sales: DataFrame, weeks: int = 12, decay: float = 0.8, tested_weeks: int = 4) -> DataFrame:
    """Litres that each station will sell of each fuel in the week after the one with the newest sale.

    The forecast is a mean of the last ``weeks`` whole weeks in which a week counts ``decay`` times the one after
    it; weeks without sales count as zero. The same forecast is made for the last ``tested_weeks`` whole weeks
    from what was known then, and ``typical_error_l`` is its mean distance from what was sold (NULL for a fuel too
    new to test). Columns: station_id, fuel_type, week_start, forecast_l, typical_error_l."""
    sales = (latest_per_key(fuel_sales.select("sale_id", "station_id", "fuel_type", "sale_timestamp", "received_at",
                                              "quantity_l"),
                            ["sale_id"], ["received_at"], earliest=True, ties_are_copies=True)
             .where(F.col("quantity_l") > 0))
    keys = ["station_id", "fuel_type"]
    sold = (sales.groupBy("station_id", normalised("fuel_type").alias("fuel_type"),
                          F.to_date(F.date_trunc("week", "sale_timestamp")).alias("week"))
            .agg(F.sum("quantity_l").cast("double").alias("litres")))
    current = F.to_date(F.date_trunc("week", fuel_sales.select(F.max("sale_timestamp")).scalar()))
    every_week = (sold.groupBy(*keys).agg(F.min("week").alias("_first")).where(F.col("_first") < current)
                  .select(*keys, F.explode(F.sequence("_first", F.date_sub(current, 7), F.expr("INTERVAL 7 DAYS")))
                          .alias("week")))
    weekly = every_week.join(sold, [*keys, "week"], "left").fillna(0.0, ["litres"])
    # a forecast is made while a week still runs, so the newest whole week lies two weeks before its target
    forecasts = (weekly.withColumn("_age", F.explode(F.sequence(F.lit(2), F.lit(weeks + 1))))
                 .withColumn("target", F.date_add("week", F.col("_age") * 7))
                 .where((F.col("target") == F.date_add(current, 7))
                        | F.col("target").between(F.date_sub(current, 7 * tested_weeks), F.date_sub(current, 7)))
                 .withColumn("_w", F.pow(F.lit(decay), F.col("_age")))
                 .groupBy(*keys, "target")
                 .agg((F.sum(F.col("_w") * F.col("litres")) / F.sum("_w")).alias("forecast")))
    compared = forecasts.join(weekly.withColumnRenamed("week", "target"), [*keys, "target"], "left")
    coming = F.col("target") == F.date_add(current, 7)
    return (compared.groupBy(*keys)
            .agg(F.max(F.when(coming, F.col("target"))).alias("week_start"),
                 F.round(F.max(F.when(coming, F.col("forecast"))), 1).alias("forecast_l"),
                 F.round(F.avg(F.abs(F.col("forecast") - F.col("litres"))), 1).alias("typical_error_l"))
            .where(F.col("week_start").isNotNull()))


def fuel_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return fuel_demand_forecast(Tables(spark, root).fuel_sales)
