"""Sales-history reports over the order star schema: channel rankings, quarterly and
regional pivots.

A sale's channel is ``o_orderpriority``; money is held as ``decimal(18,2)`` from the first
step, so sums are exact. Rankings aggregate per customer first and rank with
``rank() <= k`` (planned with a partial ``WindowGroupLimit``, so each map task ships at
most ``k`` rows per channel); channel totals come from their own aggregate, joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.expressions import grouped_number, money, ratio_percent
from marquee.operators.relational import rank_within
from marquee.sources.tables import Tables


def _order_amounts(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("o_orderpriority").alias("channel_desc"),
                         F.col("o_custkey").alias("cust_id"),
                         F.col("o_totalprice").cast("decimal(18,2)").alias("amount"),
                         "o_orderdate")


# ---------------------------------------------------------------- top_customers_per_channel
def top_customers_per_channel(orders: DataFrame, customer: DataFrame, k: int = 5) -> DataFrame:
    """Per channel, customers ranked in the top ``k`` by amount (ties kept), with the amount
    and their share of the whole channel as text (``1,234.50`` and ``0.1234 %``)."""
    per_cust = (_order_amounts(orders).groupBy("channel_desc", "cust_id")
                .agg(F.sum("amount").cast("decimal(20,2)").alias("cust_amount")))
    totals = per_cust.groupBy("channel_desc").agg(F.sum("cust_amount").cast("decimal(20,2)").alias("channel_total"))
    top = rank_within(per_cust, ["channel_desc"], [F.desc("cust_amount")], k)
    share = ratio_percent("cust_amount", "channel_total", 4)
    totals = totals.withColumnRenamed("channel_desc", "_channel")
    return (top.join(totals, F.col("channel_desc").eqNullSafe(F.col("_channel")))
            .join(customer.select(F.col("c_custkey").alias("cust_id"), F.col("c_name").alias("cust_name")), "cust_id")
            .orderBy("channel_desc", F.desc("cust_amount"), "cust_id")
            .select("channel_desc", "cust_id", "cust_name",
                    grouped_number("cust_amount", 2).alias("amount_sold"),
                    F.concat(F.format_number(share, 4), F.lit(" %")).alias("sales_percentage")))


def top_customers_per_channel_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_customers_per_channel(t.orders, t.customer)


TOP_CUSTOMERS_PER_CHANNEL_SQL = """
WITH pc AS (SELECT o_orderpriority AS channel_desc, o_custkey AS cust_id,
                   SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS cust_amount
            FROM orders GROUP BY 1, 2),
t AS (SELECT channel_desc, SUM(cust_amount) AS total FROM pc GROUP BY 1),
r AS (SELECT pc.*, rank() OVER (PARTITION BY channel_desc ORDER BY cust_amount DESC) AS rk FROM pc)
SELECT r.channel_desc, r.cust_id, c.c_name AS cust_name,
       format('{:,.2f}', ROUND(r.cust_amount, 2)::DOUBLE) AS amount_sold,
       format('{:.4f}', ((CAST(r.cust_amount * 100 AS HUGEINT) * 2000000 // CAST(t.total * 100 AS HUGEINT) + 1) // 2)::DOUBLE / 10000) || ' %' AS sales_percentage
FROM r JOIN t ON t.channel_desc IS NOT DISTINCT FROM r.channel_desc JOIN customer c ON c.c_custkey = r.cust_id
WHERE r.rk <= 5
"""


# ---------------------------------------------------------------- quarterly_pivot
def _region_sales(lineitem: DataFrame, orders: DataFrame, part: DataFrame, customer: DataFrame,
                  nation: DataFrame, region: DataFrame, order_filter, part_filter,
                  regions: Sequence[str]) -> DataFrame:
    """Lineitem sales joined to their order, part and the ordering customer's region.

    The selective dimension filters are applied first, so the large joins only carry
    rows that survive them.
    """
    parts = part.where(part_filter).select(F.col("p_partkey").alias("l_partkey"), "p_name", "p_type")
    regs = region.where(F.col("r_name").isin(list(regions))).select("r_regionkey", "r_name")
    custs = (customer.select("c_custkey", "c_nationkey")
             .join(nation.select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_regionkey").alias("r_regionkey")),
                   "c_nationkey")
             .join(regs, "r_regionkey")
             .select(F.col("c_custkey").alias("o_custkey"), "r_name"))
    ords = orders.where(order_filter).select("o_orderkey", "o_custkey", "o_orderdate").join(custs, "o_custkey")
    return (lineitem.select("l_orderkey", "l_partkey", money("l_extendedprice").alias("amount"))
            .join(parts, "l_partkey")
            .join(ords.withColumnRenamed("o_orderkey", "l_orderkey"), "l_orderkey"))


def quarterly_pivot(lineitem: DataFrame, orders: DataFrame, part: DataFrame, customer: DataFrame,
                    nation: DataFrame, region: DataFrame, category: str = "PROMO",
                    region_name: str = "ASIA", year: int = 2000) -> DataFrame:
    """Per product name, sales of one category and customer region in each quarter of a year."""
    in_year = (F.col("o_orderdate") >= F.lit(f"{year}-01-01").cast("timestamp_ntz")) & \
              (F.col("o_orderdate") < F.lit(f"{year + 1}-01-01").cast("timestamp_ntz"))
    sales = _region_sales(lineitem, orders, part, customer, nation, region, in_year,
                          F.col("p_type") == category, [region_name])
    quarters = [1, 2, 3, 4]
    wide = (sales.withColumn("_q", F.quarter("o_orderdate"))
            .groupBy(F.col("p_name").alias("product_name")).pivot("_q", quarters).agg(F.sum("amount")))
    cells = [F.coalesce(F.col(str(q)), F.lit(0)).cast("decimal(18,2)") for q in quarters]
    return (wide.select("product_name", *[c.alias(f"q{q}") for c, q in zip(cells, quarters)])
            .withColumn("year_sum", (F.col("q1") + F.col("q2") + F.col("q3") + F.col("q4")).cast("decimal(18,2)"))
            .orderBy(F.desc("year_sum"), "product_name"))


def quarterly_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quarterly_pivot(t.lineitem, t.orders, t.part, t.customer, t.nation, t.region)


_SALES_JOIN = """
FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey
JOIN part p ON p.p_partkey = l.l_partkey
JOIN customer c ON c.c_custkey = o.o_custkey
JOIN nation n ON n.n_nationkey = c.c_nationkey
JOIN region r ON r.r_regionkey = n.n_regionkey
"""

QUARTERLY_PIVOT_SQL = f"""
WITH s AS (SELECT p.p_name, quarter(o.o_orderdate) AS q, CAST(l.l_extendedprice AS DECIMAL(18,2)) AS amount
{_SALES_JOIN}
WHERE p.p_type = 'PROMO' AND r.r_name = 'ASIA' AND year(o.o_orderdate) = 2000)
SELECT p_name AS product_name,
{",".join(f"  CAST(COALESCE(SUM(amount) FILTER (WHERE q = {q}), 0) AS DECIMAL(18,2)) AS q{q}" for q in range(1, 5))},
  CAST(SUM(amount) AS DECIMAL(18,2)) AS year_sum
FROM s GROUP BY p_name ORDER BY year_sum DESC, product_name
"""


# ---------------------------------------------------------------- persistent_top_customers
def persistent_top_customers(orders: DataFrame, customer: DataFrame,
                             years: Sequence[int] = (1998, 1999, 2001), k: int = 300) -> DataFrame:
    """Customers in their channel's top ``k`` in every listed year, with the amount summed
    over those years (one scan: yearly totals are ranked, then summed)."""
    years = sorted(set(years))
    yearly = (_order_amounts(orders)
              .where(F.col("o_orderdate") >= F.lit(f"{years[0]}-01-01").cast("timestamp_ntz"))
              .where(F.col("o_orderdate") < F.lit(f"{years[-1] + 1}-01-01").cast("timestamp_ntz"))
              .withColumn("year", F.year("o_orderdate"))
              .where(F.col("year").isin(years))
              .groupBy("channel_desc", "year", "cust_id").agg(F.sum("amount").alias("yearly")))
    ranked = rank_within(yearly, ["channel_desc", "year"], [F.desc("yearly")], k)
    kept = (ranked.groupBy("channel_desc", "cust_id")
            .agg(F.count(F.lit(1)).alias("_years"), F.sum("yearly").cast("decimal(18,2)").alias("amount_sold"))
            .where(F.col("_years") == len(years)))
    return (kept.join(customer.select(F.col("c_custkey").alias("cust_id"), F.col("c_name").alias("cust_name")), "cust_id")
            .orderBy(F.desc("amount_sold"), "channel_desc", "cust_id")
            .select("channel_desc", "cust_id", "cust_name", "amount_sold"))


def persistent_top_customers_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return persistent_top_customers(t.orders, t.customer)


PERSISTENT_TOP_CUSTOMERS_SQL = """
WITH y AS (SELECT o_orderpriority AS channel_desc, year(o_orderdate) AS yr, o_custkey AS cust_id,
                  SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS yearly
           FROM orders WHERE year(o_orderdate) IN (1998, 1999, 2001) GROUP BY 1, 2, 3),
r AS (SELECT *, rank() OVER (PARTITION BY channel_desc, yr ORDER BY yearly DESC) AS rk FROM y),
k AS (SELECT channel_desc, cust_id, CAST(SUM(yearly) AS DECIMAL(18,2)) AS amount_sold FROM r WHERE rk <= 300
      GROUP BY 1, 2 HAVING COUNT(*) = 3)
SELECT k.channel_desc, k.cust_id, c.c_name AS cust_name, k.amount_sold
FROM k JOIN customer c ON c.c_custkey = k.cust_id
ORDER BY amount_sold DESC, channel_desc, cust_id
"""


# ---------------------------------------------------------------- region_comparison
def region_comparison(lineitem: DataFrame, orders: DataFrame, part: DataFrame, customer: DataFrame,
                      nation: DataFrame, region: DataFrame,
                      months: Sequence[str] = ("2000-01", "2000-02", "2000-03"),
                      regions: Sequence[str] = ("AMERICA", "EUROPE")) -> DataFrame:
    """Monthly sales per product category for each listed region side by side, as
    whole-unit text with thousands separators (``'0'`` where a region has none)."""
    months = sorted(months)
    first = F.lit(f"{months[0]}-01").cast("timestamp_ntz")
    last_y, last_m = (int(x) for x in months[-1].split("-"))
    after = F.lit(f"{last_y + (last_m == 12)}-{last_m % 12 + 1:02d}-01").cast("timestamp_ntz")
    window = (F.col("o_orderdate") >= first) & (F.col("o_orderdate") < after)
    sales = (_region_sales(lineitem, orders, part, customer, nation, region, window, F.lit(True), regions)
             .withColumn("calendar_month_desc", F.date_format("o_orderdate", "yyyy-MM"))
             .where(F.col("calendar_month_desc").isin(list(months))))
    wide = (sales.groupBy("calendar_month_desc", F.col("p_type").alias("prod_category"))
            .pivot("r_name", list(regions)).agg(F.sum("amount")))
    cols = [F.coalesce(F.format_number(F.round(F.col(r), 0), 0), F.lit("0"))
            .alias(f"{r.lower().replace(' ', '_')}_sales") for r in regions]
    return wide.select("calendar_month_desc", "prod_category", *cols).orderBy("calendar_month_desc", "prod_category")


def region_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return region_comparison(t.lineitem, t.orders, t.part, t.customer, t.nation, t.region)


REGION_COMPARISON_SQL = f"""
WITH s AS (SELECT strftime(o.o_orderdate, '%Y-%m') AS m, p.p_type, r.r_name,
                  CAST(l.l_extendedprice AS DECIMAL(18,2)) AS amount
{_SALES_JOIN}
WHERE strftime(o.o_orderdate, '%Y-%m') IN ('2000-01', '2000-02', '2000-03') AND r.r_name IN ('AMERICA', 'EUROPE'))
SELECT m AS calendar_month_desc, p_type AS prod_category,
  COALESCE(format('{{:,.0f}}', ROUND(SUM(amount) FILTER (WHERE r_name = 'AMERICA'), 0)::DOUBLE), '0') AS america_sales,
  COALESCE(format('{{:,.0f}}', ROUND(SUM(amount) FILTER (WHERE r_name = 'EUROPE'), 0)::DOUBLE), '0') AS europe_sales
FROM s GROUP BY 1, 2 ORDER BY 1, 2
"""
