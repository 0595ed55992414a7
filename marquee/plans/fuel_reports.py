"""Fuel-network reports: quarter summary, daily and monthly station sales, regional shares,
litre quantiles, loyalty activity, prices in force and employee checks.

Reports start from the valid sales of the load (one row per sale, canonical names,
recomputed totals). Station and price dimensions are small and joined after aggregating.
The price in force at a sale is an as-of lookup against validity intervals joined on
(station, fuel, month), so a sale meets only the few price rows of its own month.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.expressions import normalised, ratio_percent
from marquee.operators.relational import (as_of_lookup, latest_per_key, running_balance,
                                          validity_intervals)
from marquee.plans.fuel_loads import _FUEL_CLEAN_SQL, first_arrivals, valid_fuel_sales
from marquee.session import run_folder, shared_folder
from marquee.sources.snapshots import (parts_of, publish, published_files, published_parts, published_table,
                                       table_files)
from marquee.sources.tables import Tables


def _utc(value: str | dt.datetime) -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


# ---------------------------------------------------------------- latest_quarter_summary
def latest_quarter_summary(sales: DataFrame, stations: DataFrame) -> DataFrame:
    """Per region, station, city and fuel: sales of the UTC quarter holding the newest sale.

    One pass over the sales: totals per (quarter, station, fuel) are aggregated first and kept in a checkpoint;
    the latest quarter is picked from them, and station names are joined last.
    """
    methods = ("Cash", "Card", "Mobile", "Loyalty")
    ratio = F.col("total_amount") / F.col("quantity_l")
    per = (sales.groupBy(F.trunc(F.to_date("sale_timestamp"), "quarter").alias("quarter_start"),
                         "station_id", "fuel_type").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("quantity_l").alias("litres"),
        F.sum("total_amount").alias("revenue"), F.sum(ratio).alias("price_sum"), F.count(ratio).alias("price_n"),
        *[F.count_if(F.col("payment_method") == m).alias(f"{m.lower()}_sales") for m in methods]))
    shared_folder(sales.sparkSession)
    per = per.checkpoint()
    latest = per.where(F.col("quarter_start") == per.select(F.max("quarter_start")).scalar())
    st = stations.select("station_id", "region_name", "station_name", "city")
    sums = [F.sum(c).alias(c) for c in ("sale_count", "litres", "revenue", "price_sum", "price_n")]
    sums += [F.sum(f"{m.lower()}_sales").alias(f"{m.lower()}_sales") for m in methods]
    grouped = (latest.join(st, "station_id")
               .groupBy("quarter_start", "region_name", "station_name", "city", "fuel_type").agg(*sums))
    return (grouped.select(
        "quarter_start", F.date_sub(F.add_months("quarter_start", 3), 1).alias("quarter_end"),
        "region_name", "station_name", "city", "fuel_type",
        F.col("sale_count").cast("long").alias("sale_count"),
        F.round("litres", 2).cast("decimal(18,2)").alias("total_litres"),
        F.round("revenue", 2).cast("decimal(18,2)").alias("total_revenue"),
        F.round(F.col("price_sum") / F.col("price_n"), 3).cast("decimal(10,3)").alias("avg_price_per_litre"),
        *[F.col(f"{m.lower()}_sales").cast("long").alias(f"{m.lower()}_sales") for m in methods])
        .orderBy(F.desc("total_revenue"), "station_name", "fuel_type"))


def latest_quarter_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return latest_quarter_summary(valid_fuel_sales(t), t.stations)


LATEST_QUARTER_SUMMARY_SQL = _FUEL_CLEAN_SQL + """,
q AS (SELECT date_trunc('quarter', max(sale_timestamp))::DATE AS qs FROM valid)
SELECT q.qs AS quarter_start, (q.qs + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE AS quarter_end,
       s.region_name, s.station_name, s.city, v.fuel_type, COUNT(*)::BIGINT AS sale_count,
       CAST(ROUND(SUM(v.quantity_l), 2) AS DECIMAL(18,2)) AS total_litres,
       CAST(ROUND(SUM(v.total_amount), 2) AS DECIMAL(18,2)) AS total_revenue,
       CAST(ROUND(AVG(CAST(v.total_amount AS DECIMAL(38,11)) / v.quantity_l), 3) AS DECIMAL(10,3)) AS avg_price_per_litre,
       COUNT(*) FILTER (WHERE v.payment_method = 'Cash')::BIGINT AS cash_sales,
       COUNT(*) FILTER (WHERE v.payment_method = 'Card')::BIGINT AS card_sales,
       COUNT(*) FILTER (WHERE v.payment_method = 'Mobile')::BIGINT AS mobile_sales,
       COUNT(*) FILTER (WHERE v.payment_method = 'Loyalty')::BIGINT AS loyalty_sales
FROM valid v CROSS JOIN q JOIN stations s ON s.station_id = v.station_id
WHERE v.sale_timestamp >= q.qs AND v.sale_timestamp < q.qs + INTERVAL 3 MONTH
GROUP BY q.qs, s.region_name, s.station_name, s.city, v.fuel_type
"""


# ---------------------------------------------------------------- current_price / fuel_price_intervals
def current_price(fuel_prices: DataFrame, as_of: str | dt.datetime = "2027-01-01 00:00:00") -> DataFrame:
    """Per station and fuel, the latest price row at or before ``as_of`` (greatest price_id
    among rows of the same instant), with its promotion and the price to pay."""
    known = fuel_prices.where(F.col("effective_from") <= _utc(as_of))
    latest = latest_per_key(known, ["station_id", "fuel_type"], ["effective_from", "price_id"])
    return latest.select("station_id", "fuel_type", "price_id", "regular_price", "discounted_price",
                         "effective_from", F.col("discounted_price").isNotNull().alias("promotion"),
                         F.coalesce("discounted_price", "regular_price").alias("price_to_pay"))


def current_price_job(spark: SparkSession, root: str) -> DataFrame:
    return current_price(Tables(spark, root).fuel_prices)


CURRENT_PRICE_SQL = """
SELECT station_id, fuel_type, price_id, regular_price, discounted_price, effective_from,
       discounted_price IS NOT NULL AS promotion, coalesce(discounted_price, regular_price) AS price_to_pay
FROM fuel_prices WHERE effective_from <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY station_id, fuel_type ORDER BY effective_from DESC, price_id DESC) = 1
"""


def fuel_price_intervals(fuel_prices: DataFrame) -> DataFrame:
    """Price history as validity intervals [valid_from, valid_to); the current price has a
    NULL end. Corrections at the same instant keep only the greatest price_id."""
    iv = validity_intervals(fuel_prices, ["station_id", "fuel_type"], "effective_from", "price_id")
    return iv.select("station_id", "fuel_type", "price_id", "regular_price", "discounted_price",
                     "valid_from", "valid_to")


def fuel_price_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    return fuel_price_intervals(Tables(spark, root).fuel_prices)


FUEL_PRICE_INTERVALS_SQL = """
WITH k AS (SELECT * FROM fuel_prices
           QUALIFY row_number() OVER (PARTITION BY station_id, fuel_type, effective_from ORDER BY price_id DESC) = 1)
SELECT station_id, fuel_type, price_id, regular_price, discounted_price, effective_from AS valid_from,
       lead(effective_from) OVER (PARTITION BY station_id, fuel_type ORDER BY effective_from) AS valid_to
FROM k
"""


# ---------------------------------------------------------------- price_in_force_check
def price_in_force_check(fuel_sales: DataFrame, fuel_prices: DataFrame) -> DataFrame:
    """Each sale with the price in force at its station and fuel at sale time, and whether
    the charged price differs from it."""
    cols = ["sale_id", "station_id", "fuel_type", "sale_timestamp", "price_per_litre"]
    sales = (first_arrivals(fuel_sales.select(*cols, "received_at")).select(*cols)
             .withColumn("_fk", normalised("fuel_type")))
    iv = (fuel_price_intervals(fuel_prices.withColumn("fuel_type", normalised("fuel_type")))
          .select(F.col("station_id").alias("_ist"), F.col("fuel_type").alias("_ifk"), "price_id",
                  F.coalesce("discounted_price", "regular_price").alias("list_price"), "valid_from", "valid_to"))
    latest = fuel_sales.select(F.max("sale_timestamp")).scalar()
    matched = as_of_lookup(sales, iv, ["station_id", "_fk"], ["_ist", "_ifk"], "sale_timestamp", latest=latest)
    return matched.select(
        "sale_id", "station_id", "fuel_type", "sale_timestamp", "price_per_litre", "price_id", "list_price",
        F.when(F.col("list_price").isNotNull(), F.col("list_price") != F.col("price_per_litre")).alias("mismatch"))


def price_in_force_check_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return price_in_force_check(t.fuel_sales, t.fuel_prices)


PRICE_IN_FORCE_CHECK_SQL = """
WITH s AS (SELECT * FROM fuel_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at) = 1),
p AS (SELECT station_id, lower(trim(fuel_type)) AS fk, effective_from, price_id,
             coalesce(discounted_price, regular_price) AS list_price FROM fuel_prices),
m AS (SELECT s.sale_id, s.station_id, s.fuel_type, s.sale_timestamp, s.price_per_litre,
             arg_max(p.price_id, (p.effective_from, p.price_id)) AS price_id,
             arg_max(p.list_price, (p.effective_from, p.price_id)) AS list_price
      FROM s LEFT JOIN p ON p.station_id = s.station_id AND p.fk = lower(trim(s.fuel_type))
                        AND p.effective_from <= s.sale_timestamp
      GROUP BY ALL)
SELECT sale_id, station_id, fuel_type, sale_timestamp, price_per_litre, price_id, list_price,
       CASE WHEN list_price IS NOT NULL THEN list_price <> price_per_litre END AS mismatch FROM m
"""


# ---------------------------------------------------------------- station_daily_sales
def station_daily_sales(sales: DataFrame) -> DataFrame:
    """Litres, revenue and sale counts per station, fuel and UTC day."""
    return (sales.groupBy("station_id", "fuel_type", F.to_date("sale_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("sale_count"),
                 F.sum("quantity_l").cast("decimal(18,3)").alias("litres"),
                 F.sum("total_amount").cast("decimal(18,2)").alias("revenue")))


def station_daily_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return station_daily_sales(valid_fuel_sales(Tables(spark, root)))


STATION_DAILY_SALES_SQL = _FUEL_CLEAN_SQL + """
SELECT station_id, fuel_type, CAST(sale_timestamp AS DATE) AS day, COUNT(*)::BIGINT AS sale_count,
       CAST(SUM(quantity_l) AS DECIMAL(18,3)) AS litres, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS revenue
FROM valid GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- region_station_share
def region_station_share(sales: DataFrame, stations: DataFrame) -> DataFrame:
    """Per year and station: revenue, share of the region's revenue (percent, 4 decimals)
    and rank within the region (ties share a rank)."""
    per_station = (sales.groupBy(F.year("sale_timestamp").alias("year"), "station_id")
                   .agg(F.sum("total_amount").cast("decimal(18,2)").alias("revenue"))
                   .join(stations.select("station_id", "station_name", "region_name"), "station_id"))
    totals = per_station.groupBy("year", "region_name").agg(F.sum("revenue").alias("_total"))
    by_revenue = Window.partitionBy("year", "region_name").orderBy(F.desc("revenue"))
    ranked = per_station.withColumn("rank", F.rank().over(by_revenue))
    return (ranked.join(totals, ["year", "region_name"])
            .select(F.col("year").cast("int").alias("year"), "region_name", "station_id", "station_name", "revenue",
                    ratio_percent("revenue", "_total", 4).cast("decimal(9,4)").alias("share"),
                    F.col("rank").cast("int").alias("rank")))


def region_station_share_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return region_station_share(valid_fuel_sales(t), t.stations)


REGION_STATION_SHARE_SQL = _FUEL_CLEAN_SQL + """,
ps AS (SELECT year(v.sale_timestamp) AS yr, v.station_id, s.station_name, s.region_name,
              CAST(SUM(v.total_amount) AS DECIMAL(18,2)) AS revenue
       FROM valid v JOIN stations s ON s.station_id = v.station_id GROUP BY ALL),
t AS (SELECT yr, region_name, SUM(revenue) AS total FROM ps GROUP BY ALL)
SELECT ps.yr::INTEGER AS year, ps.region_name, ps.station_id, ps.station_name, ps.revenue,
       CAST(((CAST(ps.revenue * 100 AS HUGEINT) * 2000000 // CAST(t.total * 100 AS HUGEINT) + 1) // 2) / 10000 AS DECIMAL(9,4)) AS share,
       rank() OVER (PARTITION BY ps.yr, ps.region_name ORDER BY ps.revenue DESC)::INTEGER AS rank
FROM ps JOIN t ON t.yr = ps.yr AND t.region_name = ps.region_name
"""


# ---------------------------------------------------------------- station_litre_quantiles
def station_litre_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per station: exact sale count and approximate median and 95th percentile of litres
    (``percentile_approx`` summaries merge map-side, so a busy station costs no more)."""
    q = F.percentile_approx("quantity_l", [0.5, 0.95], accuracy)
    return (sales.groupBy("station_id").agg(F.count(F.lit(1)).alias("sale_count"), q.alias("_q"))
            .select("station_id", "sale_count", F.col("_q")[0].cast("decimal(8,3)").alias("median_l"),
                    F.col("_q")[1].cast("decimal(8,3)").alias("p95_l")))


def station_litre_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return station_litre_quantiles(valid_fuel_sales(Tables(spark, root)))


# ---------------------------------------------------------------- payment_method_pivot
def payment_method_pivot(sales: DataFrame) -> DataFrame:
    """Per station and UTC month, sale counts for each payment method side by side."""
    methods = ["Cash", "Card", "Mobile", "Loyalty"]
    wide = (sales.groupBy("station_id", F.trunc(F.to_date("sale_timestamp"), "month").alias("month"))
            .pivot("payment_method", methods).agg(F.count(F.lit(1))))
    cells = [F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m.lower()) for m in methods]
    return (wide.select("station_id", "month", *cells)
            .withColumn("total", sum((F.col(m.lower()) for m in methods), F.lit(0)).cast("long")))


def payment_method_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_method_pivot(valid_fuel_sales(Tables(spark, root)))


PAYMENT_METHOD_PIVOT_SQL = _FUEL_CLEAN_SQL + """
SELECT station_id, date_trunc('month', sale_timestamp)::DATE AS month,
       COUNT(*) FILTER (WHERE payment_method = 'Cash')::BIGINT AS cash,
       COUNT(*) FILTER (WHERE payment_method = 'Card')::BIGINT AS card,
       COUNT(*) FILTER (WHERE payment_method = 'Mobile')::BIGINT AS mobile,
       COUNT(*) FILTER (WHERE payment_method = 'Loyalty')::BIGINT AS loyalty,
       COUNT(*)::BIGINT AS total
FROM valid GROUP BY 1, 2
"""


# ---------------------------------------------------------------- loyalty_card_activity
def loyalty_card_activity(sales: DataFrame) -> DataFrame:
    """Per loyalty card of valid sales: visits, litres, spend, distinct stations, first and last visit."""
    return (sales.where(F.col("loyalty_card").isNotNull()).groupBy("loyalty_card").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("quantity_l").cast("decimal(18,3)").alias("litres"),
        F.sum("total_amount").cast("decimal(18,2)").alias("spend"),
        F.count_distinct("station_id").alias("stations"),
        F.min("sale_timestamp").alias("first_visit"), F.max("sale_timestamp").alias("last_visit")))


def loyalty_card_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return loyalty_card_activity(valid_fuel_sales(Tables(spark, root)))


LOYALTY_CARD_ACTIVITY_SQL = _FUEL_CLEAN_SQL + """
SELECT loyalty_card, COUNT(*)::BIGINT AS visits, CAST(SUM(quantity_l) AS DECIMAL(18,3)) AS litres,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS spend, COUNT(DISTINCT station_id)::BIGINT AS stations,
       MIN(sale_timestamp) AS first_visit, MAX(sale_timestamp) AS last_visit
FROM valid WHERE loyalty_card IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------------- employee_station_check
def employee_station_check(fuel_sales: DataFrame, staff: DataFrame) -> DataFrame:
    """Sales rung up by no one, an unknown or inactive person, or someone not assigned to
    the selling station (first applicable problem)."""
    sales = (first_arrivals(fuel_sales.select("sale_id", "station_id", "employee_id", "received_at"))
             .select("sale_id", "station_id", "employee_id"))
    people = staff.select(F.col("staff_id").alias("_sid"), F.col("is_active").alias("_active"),
                          F.col("station_id").alias("_station"))
    j = sales.join(people, F.col("employee_id") == F.col("_sid"), "left")
    problem = (F.when(F.col("employee_id").isNull(), "no_employee")
               .when(F.col("_sid").isNull(), "unknown_employee")
               .when(~F.col("_active"), "inactive")
               .when(F.col("_station").isNull() | (F.col("_station") != F.col("station_id")), "other_station"))
    return (j.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("sale_id", "station_id", "employee_id", "problem"))


def employee_station_check_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return employee_station_check(t.fuel_sales, t.staff)


EMPLOYEE_STATION_CHECK_SQL = """
WITH s AS (SELECT sale_id, station_id, employee_id FROM fuel_sales
           QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at) = 1),
j AS (SELECT s.*, CASE WHEN s.employee_id IS NULL THEN 'no_employee'
                       WHEN st.staff_id IS NULL THEN 'unknown_employee'
                       WHEN NOT st.is_active THEN 'inactive'
                       WHEN st.station_id IS NULL OR st.station_id <> s.station_id THEN 'other_station' END AS problem
      FROM s LEFT JOIN staff st ON st.staff_id = s.employee_id)
SELECT * FROM j WHERE problem IS NOT NULL
"""


# ---------------------------------------------------------------- stock_balance
def stock_balance(sales: DataFrame, deliveries: DataFrame, tanks: DataFrame) -> DataFrame:
    """Each tank's stock after every delivery and sale, flagging moments outside 0..capacity.

    ``tanks``: (station_id, fuel_type, capacity_l, opening_l); ``deliveries``:
    (station_id, fuel_type, delivered_at, quantity_l). At one instant deliveries count
    before sales. The running sum is taken per tank in two levels (per hour, then within
    the hour), so a busy tank is split across many tasks.
    """
    ins = deliveries.select("station_id", "fuel_type", F.col("delivered_at").alias("moment"),
                            F.lit("delivery").alias("move"), F.lit(0).alias("_kind"),
                            F.lit(None).cast("bigint").alias("sale_id"),
                            F.col("quantity_l").cast("decimal(18,3)").alias("change_l"))
    outs = sales.select("station_id", "fuel_type", F.col("sale_timestamp").alias("moment"),
                        F.lit("sale").alias("move"), F.lit(1).alias("_kind"), "sale_id",
                        (-F.col("quantity_l")).cast("decimal(18,3)").alias("change_l"))
    moves = ins.unionByName(outs).withColumn("_tie", F.struct("_kind", F.coalesce("sale_id", F.lit(-1)), "change_l"))
    bal = running_balance(moves, ["station_id", "fuel_type"], "moment", "_tie", "change_l", "_moved", bucket="hour")
    return (bal.join(tanks, ["station_id", "fuel_type"])
            .withColumn("stock_l", (F.col("opening_l") + F.col("_moved")).cast("decimal(18,3)"))
            .select("station_id", "fuel_type", "moment", "move", "sale_id", "change_l", "stock_l", "capacity_l",
                    ((F.col("stock_l") < 0) | (F.col("stock_l") > F.col("capacity_l"))).alias("out_of_bounds")))


def refresh_stock_balance(spark: SparkSession, sales: DataFrame, deliveries: DataFrame, tanks: DataFrame, out: str,
                          unit: str = "month") -> DataFrame:
    """`stock_balance`, kept under ``out`` and carried on from there by later runs.

    Besides the balances, a run stores what each tank gained or lost in each ``unit`` of time ("month" or "day"). The next run
    compares these sums with those of the moves that it is given, and starts at the first unit that differs, with the stock
    that the tanks had before it. Earlier balances stay as they are. New opening stocks or capacities change everything."""
    folder = f"{out}/loads/{uuid.uuid4().hex}"
    keys, start = ["station_id", "fuel_type"], lambda moment: F.to_date(F.date_trunc(unit, moment))
    moves = (sales.select(*keys, start("sale_timestamp").alias("period"), "sale_id", F.col("sale_timestamp").alias("moment"),
                          (-F.col("quantity_l")).cast("decimal(18,3)").alias("change_l"))
             .unionByName(deliveries.select(*keys, start("delivered_at").alias("period"), F.lit(None).cast("bigint").alias("sale_id"),
                                            F.col("delivered_at").alias("moment"), F.col("quantity_l").cast("decimal(18,3)").alias("change_l")))
             # the tanks come before all moves, in a year without any
             .unionByName(tanks.select(*keys, F.lit("1900-01-01").cast("date").alias("period"), F.lit(None).cast("bigint").alias("sale_id"),
                                       F.lit(None).cast("timestamp").alias("moment"), F.col("opening_l").alias("change_l"),
                                       "capacity_l"), allowMissingColumns=True))
    digest = F.sum(F.xxhash64("sale_id", "moment", "change_l", "capacity_l").cast("decimal(38,0)"))
    moves.groupBy(*keys, "period").agg(F.sum("change_l").alias("change_l"), digest.alias("digest")).write.parquet(f"{folder}/sums")
    sums = spark.read.parquet(f"{folder}/sums")

    first = sums.select(F.min("period")).first()[0]
    if "stock_sums" in published_files(spark, out):
        known = published_table(spark, out, "stock_sums")
        first = sums.exceptAll(known).union(known.exceptAll(sums)).select(F.min("period")).first()[0]
    parts = published_parts(spark, out, "stock_balance")
    if first is not None:
        before = (sums.where(F.col("period") < first).groupBy(*keys).agg(F.sum("change_l").alias("_before")))
        # at the very start nothing lies before, and the tanks' own opening stock counts
        opening = tanks.join(before, keys, "left").withColumn("opening_l", F.coalesce("_before", "opening_l")).drop("_before")
        fresh = stock_balance(sales.where(start("sale_timestamp") >= first), deliveries.where(start("delivered_at") >= first), opening)
        fresh.withColumn("period", start("moment")).write.partitionBy("period").parquet(f"{folder}/balance")
        gone = {f"stock_balance/period={period}": [] for period in parts if period >= first.isoformat()}
        publish(spark, out, gone | parts_of(spark.read.schema(fresh.schema).parquet(f"{folder}/balance"), "stock_balance")
                | {"stock_sums": table_files(sums)})
        parts = published_parts(spark, out, "stock_balance")
    files = [file for part in parts.values() for file in part]
    return spark.read.schema(BALANCE_SCHEMA).parquet(*files) if files else spark.createDataFrame([], BALANCE_SCHEMA)


BALANCE_SCHEMA = ("station_id int, fuel_type string, moment timestamp, move string, sale_id bigint, change_l decimal(18,3), "
                  "stock_l decimal(18,3), capacity_l decimal(18,3), out_of_bounds boolean")


def stock_balance_job(spark: SparkSession, root: str) -> DataFrame:
    """The balance of each station's fuels over all tanks that hold them, from valid sales and the deliveries that
    brought something. Fuel names are trimmed and lower-cased; what has no tank is listed by check_stocked_fuels."""
    t = Tables(spark, root)
    fuel = normalised("fuel_type")
    tanks = (t.tanks.groupBy("station_id", fuel.alias("fuel_type"))
             .agg(F.sum("capacity_l").cast("decimal(18,3)").alias("capacity_l"),
                  F.coalesce(F.sum("opening_stock_l"), F.lit(0)).cast("decimal(18,3)").alias("opening_l")))
    return refresh_stock_balance(spark, valid_fuel_sales(t).withColumn("fuel_type", fuel),
                                 t.deliveries.where(F.col("quantity_l") > 0).withColumn("fuel_type", fuel), tanks,
                                 run_folder(spark, "stock_balance"))


# ---------------------------------------------------------------- fuel_promotion_uptake
def promotion_uptake(sales: DataFrame, fuel_prices: DataFrame, latest: Column | None = None) -> DataFrame:
    """Per station and UTC month: valid sales, litres, litres sold while a promotion was in
    force for that fuel, their share of the litres (percent, 2 decimals) and how many sales
    were charged exactly the promotion price. ``latest``, a time at or after every sale, spares a pass over them."""
    s = sales.select("sale_id", "station_id", "sale_timestamp", "quantity_l", "price_per_litre",
                     normalised("fuel_type").alias("_fk"))
    iv = (fuel_price_intervals(fuel_prices.withColumn("fuel_type", normalised("fuel_type")))
          .select(F.col("station_id").alias("_ist"), F.col("fuel_type").alias("_ifk"), "discounted_price",
                  "valid_from", "valid_to"))
    m = as_of_lookup(s, iv, ["station_id", "_fk"], ["_ist", "_ifk"], "sale_timestamp", latest=latest)
    promo = F.col("discounted_price").isNotNull()
    per = (m.groupBy("station_id", F.trunc(F.to_date("sale_timestamp"), "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("sale_count"),
                F.sum("quantity_l").cast("decimal(18,3)").alias("litres"),
                F.coalesce(F.sum(F.when(promo, F.col("quantity_l"))), F.lit(0)).cast("decimal(18,3)").alias("promo_litres"),
                F.count_if(promo & (F.col("price_per_litre") == F.col("discounted_price"))).alias("promo_price_sales")))
    share = F.round(F.col("promo_litres").cast("decimal(20,3)") * F.lit(100).cast("decimal(3,0)")
                    / F.col("litres").cast("decimal(20,3)"), 2).cast("decimal(9,2)")
    return per.select("station_id", "month", "sale_count", "litres", "promo_litres",
                      share.alias("promo_share"), "promo_price_sales")


def fuel_promotion_uptake_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return promotion_uptake(valid_fuel_sales(t), t.fuel_prices, t.fuel_sales.select(F.max("sale_timestamp")).scalar())


FUEL_PROMOTION_UPTAKE_SQL = _FUEL_CLEAN_SQL + """,
p AS (SELECT station_id, lower(trim(fuel_type)) AS fk, effective_from, price_id, discounted_price FROM fuel_prices),
m0 AS (SELECT v.sale_id, v.station_id, v.sale_timestamp, v.quantity_l, v.price_per_litre,
              arg_max(p.price_id, (p.effective_from, p.price_id)) AS pid
       FROM valid v LEFT JOIN p ON p.station_id = v.station_id AND p.fk = lower(trim(v.fuel_type))
                                AND p.effective_from <= v.sale_timestamp
       GROUP BY ALL),
m AS (SELECT m0.*, fp.discounted_price AS disc FROM m0 LEFT JOIN fuel_prices fp ON fp.price_id = m0.pid)
SELECT station_id, date_trunc('month', sale_timestamp)::DATE AS month, COUNT(*)::BIGINT AS sale_count,
       CAST(SUM(quantity_l) AS DECIMAL(18,3)) AS litres,
       CAST(COALESCE(SUM(quantity_l) FILTER (WHERE disc IS NOT NULL), 0) AS DECIMAL(18,3)) AS promo_litres,
       CAST(ROUND(CAST(COALESCE(SUM(quantity_l) FILTER (WHERE disc IS NOT NULL), 0) AS DECIMAL(20,3)) * 100
                  / CAST(SUM(quantity_l) AS DECIMAL(20,3)), 2) AS DECIMAL(9,2)) AS promo_share,
       COUNT(*) FILTER (WHERE disc IS NOT NULL AND price_per_litre = disc)::BIGINT AS promo_price_sales
FROM m GROUP BY 1, 2
"""
