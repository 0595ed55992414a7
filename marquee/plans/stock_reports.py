"""What runs short: films with too few copies, days without a fuel, and fuels to order first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.expressions import normalised
from marquee.operators.assignment import micros
from marquee.operators.relational import running_balance
from marquee.plans.fuel_loads import first_arrivals
from marquee.plans.rental_common import current_rentals
from marquee.sources.tables import Tables


# ---------------------------------------------------------------- film_shortages
def film_shortages(rentals: DataFrame, inventory: DataFrame, as_of: dt.datetime = dt.datetime(2027, 1, 1)) -> DataFrame:
    """Per film that was ever rented: its copies, the most out at once, when that was first, and how long all were out.

    Open rentals last until ``as_of``. Changes at one moment are added up first, and running sums are taken per month,
    so a film that everybody rents is spread over many tasks.
    """
    end = F.least(F.coalesce("return_date", F.lit(as_of).cast("timestamp_ntz")), F.lit(as_of).cast("timestamp_ntz"))
    copies = inventory.select("inventory_id", "film_id")
    held = (current_rentals(rentals).select("inventory_id", F.col("rental_date").alias("start"), end.alias("end"))
            .where(F.col("start") < F.col("end")).join(copies, "inventory_id"))
    # of rentals of one copy that overlap, each counts from where the earlier ones end
    earlier = Window.partitionBy("inventory_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where(F.col("start") < F.col("end"))
    changes = (held.select("film_id", F.explode(F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change")))).alias("c"))
        .groupBy("film_id", "c.moment").agg(F.sum("c.change").alias("change")).withColumn("tie", F.lit(0)))
    out = (running_balance(changes, ["film_id"], "moment", "tie", "change", "out", bucket="month")
           .join(copies.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies")), "film_id"))
    now, before = F.col("out") == F.col("copies"), F.col("out") - F.col("change") == F.col("copies")
    moment = micros("moment")
    return (out.groupBy("film_id", "copies").agg(
        F.max("out").alias("peak_out"), F.min_by("moment", F.struct(-F.col("out"), "moment")).alias("peak_at"),
        F.sum(F.when(now & ~before, -moment).when(before & ~now, moment).otherwise(0)).alias("sold_out"))
        .select("film_id", "copies", "peak_out", "peak_at", F.expr("sold_out div 1000000").alias("sold_out_seconds")))


def film_shortages_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return film_shortages(t.rentals, t.inventory)


FILM_SHORTAGES_SQL = """
WITH st AS (SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
h AS (SELECT i.inventory_id, i.film_id, rental_date AS s, least(coalesce(return_date, TIMESTAMP '2027-01-01'), TIMESTAMP '2027-01-01') AS e
      FROM st JOIN inventory i ON i.inventory_id = st.inventory_id),
u AS (SELECT inventory_id, film_id, e,
             greatest(s, coalesce(max(e) OVER (PARTITION BY inventory_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s)) AS s
      FROM h WHERE s < e),
c AS (SELECT film_id, m, SUM(d) AS d FROM (SELECT film_id, s AS m, 1 AS d FROM u WHERE s < e UNION ALL SELECT film_id, e, -1 FROM u WHERE s < e)
      GROUP BY 1, 2),
r AS (SELECT film_id, m, SUM(d) OVER (PARTITION BY film_id ORDER BY m) AS n, lead(m) OVER (PARTITION BY film_id ORDER BY m) AS until FROM c),
k AS (SELECT film_id, COUNT(*) AS copies FROM inventory GROUP BY 1)
SELECT r.film_id, any_value(copies)::BIGINT AS copies, MAX(n)::BIGINT AS peak_out, arg_min(m, (-n, m)) AS peak_at,
       (coalesce(SUM(epoch_us(until) - epoch_us(m)) FILTER (WHERE n = copies), 0) // 1000000)::BIGINT AS sold_out_seconds
FROM r JOIN k ON k.film_id = r.film_id GROUP BY r.film_id
"""


# ---------------------------------------------------------------- station_sale_gaps
def station_sale_gaps(sales: DataFrame, tanks: DataFrame) -> DataFrame:
    """Unbroken runs of UTC days on which a station sold none of a fuel that it has a tank for, within the days of all sales."""
    stocked = tanks.select("station_id", normalised("fuel_type").alias("fuel_type")).distinct()
    day = F.to_date("sale_timestamp")
    sold = (sales.where(F.col("quantity_l") > 0).select("station_id", normalised("fuel_type").alias("fuel_type"), day.alias("day"))
            .distinct().join(stocked, ["station_id", "fuel_type"], "left_semi"))
    # the days around the whole range count as sold, so gaps at either end are found like any other
    first, last = sales.select(F.min(day)).scalar(), sales.select(F.max(day)).scalar()
    edges = stocked.select("*", F.explode(F.array(F.date_sub(first, 1), F.date_add(last, 1))).alias("day"))
    before = F.lag("day").over(Window.partitionBy("station_id", "fuel_type").orderBy("day"))
    return (sold.unionByName(edges).select("station_id", "fuel_type", F.date_add(before, 1).alias("gap_start"),
                                           F.date_sub("day", 1).alias("gap_end"))
            .where(F.col("gap_start") <= F.col("gap_end"))
            .withColumn("days", F.date_diff("gap_end", "gap_start") + 1))


def station_sale_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return station_sale_gaps(t.fuel_sales, t.tanks)


STATION_SALE_GAPS_SQL = """
WITH d AS (SELECT unnest(generate_series(min(sale_timestamp)::DATE, max(sale_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS day FROM fuel_sales),
p AS (SELECT DISTINCT station_id, lower(trim(fuel_type)) AS fuel_type FROM tanks),
s AS (SELECT DISTINCT station_id, lower(trim(fuel_type)) AS fuel_type, sale_timestamp::DATE AS day FROM fuel_sales WHERE quantity_l > 0),
g AS (SELECT p.*, d.day, d.day - row_number() OVER (PARTITION BY p.station_id, p.fuel_type ORDER BY d.day)::INTEGER AS run
      FROM p CROSS JOIN d ANTI JOIN s ON s.station_id = p.station_id AND s.fuel_type = p.fuel_type AND s.day = d.day)
SELECT station_id, fuel_type, min(day) AS gap_start, max(day) AS gap_end, COUNT(*)::INTEGER AS days FROM g GROUP BY station_id, fuel_type, run
"""


# ---------------------------------------------------------------- fuel_reorder_plan
def fuel_reorder_plan(tanks: DataFrame, deliveries: DataFrame, sales: DataFrame,
                      as_of: dt.datetime = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc), days: int = 28) -> DataFrame:
    """Each station's fuels, the soonest empty first: stock, room for more, litres sold a day lately and days left.

    Missing and negative litres count as none. A fuel that didn't sell in the last ``days`` days has no number of days left.
    """
    keys, until = ["station_id", "fuel_type"], F.lit(as_of)
    total = lambda litres: F.sum(F.greatest(F.coalesce(litres, F.lit(0)), F.lit(0))).cast("decimal(24,3)")
    fuel = normalised("fuel_type").alias("fuel_type")
    held = tanks.groupBy("station_id", fuel).agg(total("capacity_l").alias("capacity_l"), total("opening_stock_l").alias("opening"))
    brought = deliveries.where(F.col("delivered_at") < until).groupBy("station_id", fuel).agg(total("quantity_l").alias("brought"))
    lately = F.col("sale_timestamp") >= until - F.make_dt_interval(days=F.lit(days))
    once = first_arrivals(sales.select("sale_id", "station_id", "fuel_type", "sale_timestamp", "quantity_l", "received_at"))
    sold = once.where(F.col("sale_timestamp") < until).groupBy("station_id", fuel).agg(
        total("quantity_l").alias("sold"), total(F.when(lately, F.col("quantity_l"))).alias("recent"))
    j = held.join(brought, keys, "left").join(sold, keys, "left").fillna(0, ["brought", "sold", "recent"])
    stock = (F.col("opening") + F.col("brought") - F.col("sold")).cast("decimal(24,3)")
    # litres times days over litres, so that only the result is rounded
    left = F.when(F.col("recent") > 0, F.greatest(F.col("stock_l"), F.lit(0)).cast("decimal(24,3)") * F.lit(days) / F.col("recent"))
    return (j.withColumn("stock_l", stock).select(
        *keys, F.col("capacity_l").cast("decimal(18,3)").alias("capacity_l"), F.col("stock_l").cast("decimal(18,3)").alias("stock_l"),
        F.greatest(F.col("capacity_l") - F.col("stock_l"), F.lit(0)).cast("decimal(18,3)").alias("room_l"),
        F.round(F.col("recent") / F.lit(days), 3).cast("decimal(18,3)").alias("daily_l"),
        F.round(left, 1).cast("decimal(18,1)").alias("days_left"))
        .orderBy(F.asc_nulls_last("days_left"), "station_id", "fuel_type"))


def fuel_reorder_plan_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fuel_reorder_plan(t.tanks, t.deliveries, t.fuel_sales)


FUEL_REORDER_PLAN_SQL = """
WITH t AS (SELECT station_id, lower(trim(fuel_type)) AS fuel_type, SUM(greatest(coalesce(capacity_l, 0), 0)) AS capacity,
                  SUM(greatest(coalesce(opening_stock_l, 0), 0)) AS opening FROM tanks GROUP BY 1, 2),
d AS (SELECT station_id, lower(trim(fuel_type)) AS fuel_type, SUM(greatest(coalesce(quantity_l, 0), 0)) AS l FROM deliveries
      WHERE delivered_at < TIMESTAMPTZ '2027-01-01 00:00:00+00' GROUP BY 1, 2),
o AS (SELECT * FROM fuel_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at) = 1),
s AS (SELECT station_id, lower(trim(fuel_type)) AS fuel_type, SUM(greatest(coalesce(quantity_l, 0), 0)) AS l,
             SUM(greatest(coalesce(quantity_l, 0), 0)) FILTER (WHERE sale_timestamp >= TIMESTAMPTZ '2026-12-04 00:00:00+00') AS recent
      FROM o WHERE sale_timestamp < TIMESTAMPTZ '2027-01-01 00:00:00+00' GROUP BY 1, 2),
j AS (SELECT t.station_id, t.fuel_type, capacity, opening + coalesce(d.l, 0) - coalesce(s.l, 0) AS stock, coalesce(recent, 0) AS recent
      FROM t LEFT JOIN d ON d.station_id = t.station_id AND d.fuel_type = t.fuel_type
      LEFT JOIN s ON s.station_id = t.station_id AND s.fuel_type = t.fuel_type)
SELECT station_id, fuel_type, capacity::DECIMAL(18,3) AS capacity_l, stock::DECIMAL(18,3) AS stock_l,
       greatest(capacity - stock, 0)::DECIMAL(18,3) AS room_l,
       -- thousandths and tenths are rounded as whole numbers, half up
       (((2 * (recent * 1000)::HUGEINT + 28) // 56) / 1000)::DECIMAL(18,3) AS daily_l,
       CASE WHEN recent > 0 THEN (((2 * (greatest(stock, 0) * 1000)::HUGEINT * 280 + (recent * 1000)::HUGEINT)
                                   // (2 * (recent * 1000)::HUGEINT)) / 10)::DECIMAL(18,1) END AS days_left
FROM j ORDER BY days_left NULLS LAST, station_id, fuel_type
"""
