"""What renters do over time: films rented by the same people, retention by cohort, and the update of the
most active renter's contact details."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.loading import update_where
from marquee.plans.rental_common import current_rentals
from marquee.session import run_folder
from marquee.sources.tables import Tables

# renters whose films are compared as sets; 2^10 sets at most
SET_RENTERS = 10


# ---------------------------------------------------------------- rented_together
def rented_together(rentals: DataFrame, inventory: DataFrame, k: int = 5) -> DataFrame:
    """Per film, the ``k`` other films that most renters rented too (at least two), ties by smaller film id.

    Pairs of one renter's films grow with the square of their number, and a corporate account may have rented
    nearly all films. So the ``SET_RENTERS`` renters with the most films are never expanded into pairs: each
    film carries the set of them that rented it, and two films share as many as their sets do. Films with equal
    sets are alike to them, so of each set only the k + 1 smallest film ids can reach a film's list unless another
    renter links the two. That bounds the extra candidates and leaves the counts exact."""
    state = current_rentals(rentals.select("rental_id", "inventory_id", "customer_id", "last_update"))
    seen = state.join(inventory.select("inventory_id", "film_id"), "inventory_id").select("customer_id", "film_id").distinct()
    busiest = (seen.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").limit(SET_RENTERS)
               .select("customer_id"))
    films = seen.select("film_id").distinct()
    sets = (films.join(seen.join(F.broadcast(busiest), "customer_id").groupBy("film_id")
                       .agg(F.sort_array(F.collect_set("customer_id")).alias("fans")), "film_id", "left")
            .withColumn("fans", F.coalesce("fans", F.array().cast("array<bigint>"))))
    others = seen.join(F.broadcast(busiest), "customer_id", "left_anti")
    pairs = (others.join(others.withColumnRenamed("film_id", "other_film_id"), "customer_id")
             .where(F.col("film_id") != F.col("other_film_id"))
             .groupBy("film_id", "other_film_id").agg(F.count(F.lit(1)).alias("_n"))
             .join(sets, "film_id")
             .join(sets.select(F.col("film_id").alias("other_film_id"), F.col("fans").alias("_fans")), "other_film_id")
             .select("film_id", "other_film_id", (F.col("_n") + F.size(F.array_intersect("fans", "_fans"))).alias("shared")))
    by_id = Window.partitionBy("fans").orderBy("film_id")
    smallest = (sets.where(F.size("fans") > 1).withColumn("_i", F.row_number().over(by_id)).where(F.col("_i") <= k + 1)
                .select(F.col("fans").alias("_fans"), F.col("film_id").alias("other_film_id")))
    # sets meet through the renters they have in common
    distinct_sets = sets.where(F.size("fans") > 1).select("fans").distinct().withColumn("_fan", F.explode("fans"))
    alike = (distinct_sets.join(distinct_sets.withColumnRenamed("fans", "_fans"), "_fan")
             .groupBy("fans", "_fans").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") > 1))
    ranked = Window.partitionBy("fans").orderBy(F.desc("shared"), "other_film_id")
    per_set = (alike.join(smallest, "_fans").withColumn("_i", F.row_number().over(ranked)).where(F.col("_i") <= k + 1)
               .select("fans", "other_film_id", "shared"))
    through_sets = (sets.join(per_set, "fans").where(F.col("film_id") != F.col("other_film_id"))
                    .select("film_id", "other_film_id", "shared"))
    # a pair found both ways counts in full where another renter links it
    found = (pairs.where(F.col("shared") > 1).unionByName(through_sets)
             .groupBy("film_id", "other_film_id").agg(F.max("shared").cast("long").alias("shared")))
    best = Window.partitionBy("film_id").orderBy(F.desc("shared"), "other_film_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("film_id", "rank", "other_film_id", "shared"))


def rented_together_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rented_together(t.rentals, t.inventory)


RENTED_TOGETHER_SQL = """
WITH r AS (SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
s AS (SELECT DISTINCT customer_id, film_id FROM r JOIN inventory USING (inventory_id)),
p AS (SELECT a.film_id, b.film_id AS other_film_id, COUNT(*)::BIGINT AS shared
      FROM s a JOIN s b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY 1, 2 HAVING COUNT(*) > 1)
SELECT film_id, row_number() OVER (PARTITION BY film_id ORDER BY shared DESC, other_film_id)::INT AS rank, other_film_id, shared
FROM p QUALIFY rank <= 5
"""


# ---------------------------------------------------------------- renter_cohorts
def renter_cohorts(rentals: DataFrame) -> DataFrame:
    """Per month of first rental and month since: how many of those renters rented, and their share.

    Rentals shrink to one row per renter and month first, so a busy account is no larger than others."""
    state = current_rentals(rentals.select("rental_id", "customer_id", "rental_date", "last_update"))
    months = state.select("customer_id", F.trunc(F.to_date("rental_date"), "month").alias("month")).distinct()
    first = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    counts = (first.groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_renters")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_renters"))).over(Window.partitionBy("cohort_month"))
    share = F.col("active_renters").cast("decimal(18,0)") / F.col("cohort_size").cast("decimal(18,0)")
    return (counts.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "cohort_size", "active_renters",
                    F.round(share, 4).cast("decimal(5,4)").alias("retention")))


def renter_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return renter_cohorts(Tables(spark, root).rentals)


RENTER_COHORTS_SQL = """
WITH r AS (SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
m AS (SELECT DISTINCT customer_id, date_trunc('month', rental_date)::DATE AS month FROM r),
f AS (SELECT customer_id, MIN(month) AS cohort_month FROM m GROUP BY 1),
z AS (SELECT cohort_month, COUNT(*)::BIGINT AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
       COUNT(*)::BIGINT AS active_renters,
       CAST(((20000 * COUNT(*) + cohort_size) // (2 * cohort_size)) / 10000.0 AS DECIMAL(5,4)) AS retention
FROM m JOIN f USING (customer_id) JOIN z USING (cohort_month) GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- top_renter_update
def top_renter_update(renters: DataFrame, rentals: DataFrame, payments: DataFrame, min_rentals: int = 43,
                      min_payments: int = 43, first_name: str = "Orla", last_name: str = "Fenwick",
                      email: str = "orla.fenwick@post.example", as_of: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """Every renter, with new contact details for the most active one, whose account is reactivated.

    The most active renter has the most rentals among those reaching both minimums; ties go to the smallest id.
    If nobody reaches them, nothing changes."""
    rented = (current_rentals(rentals.select("rental_id", "customer_id", "last_update"))
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_r")).where(F.col("_r") >= min_rentals))
    paid = (payments.select("customer_id", "payment_id").distinct()
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_p")).where(F.col("_p") >= min_payments))
    active = rented.join(paid, "customer_id").join(renters.select("customer_id"), "customer_id", "left_semi")
    top = active.agg(F.min_by("customer_id", F.struct(-F.col("_r"), "customer_id"))).scalar()
    return update_where(renters, F.col("customer_id") == top,
                        {"first_name": F.lit(first_name), "last_name": F.lit(last_name), "email": F.lit(email),
                         "activebool": F.lit(True)},
                        stamp=("last_update", F.lit(as_of).cast("timestamp_ntz")))


def top_renter_update_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the updated renters table to a new folder and return it."""
    t = Tables(spark, root)
    out = f"{run_folder(spark, 'top_renter_update')}/renters"
    top_renter_update(t.renters, t.rentals, t.payments).write.parquet(out)
    return spark.read.parquet(out)


TOP_RENTER_UPDATE_SQL = """
WITH r AS (SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
a AS (SELECT customer_id, COUNT(*) AS n FROM r WHERE customer_id IN (SELECT customer_id FROM renters)
      GROUP BY 1 HAVING COUNT(*) >= 43),
p AS (SELECT customer_id FROM payments GROUP BY 1 HAVING COUNT(DISTINCT payment_id) >= 43),
top AS (SELECT customer_id FROM a JOIN p USING (customer_id) ORDER BY n DESC, customer_id LIMIT 1),
f AS (SELECT *, customer_id IN (SELECT customer_id FROM top) AS changed FROM renters)
SELECT customer_id, store_id, CASE WHEN changed THEN 'Orla' ELSE first_name END AS first_name,
       CASE WHEN changed THEN 'Fenwick' ELSE last_name END AS last_name,
       CASE WHEN changed THEN 'orla.fenwick@post.example' ELSE email END AS email, country, activebool OR changed AS activebool,
       create_date, CASE WHEN changed THEN TIMESTAMP '2026-07-01' ELSE last_update END AS last_update, changed
FROM f
"""
