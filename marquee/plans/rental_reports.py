"""Rental-store reports: catalog filters, revenue, rankings, activity gaps and lookups.

Each report is a function of DataFrames and parameters returning a lazy DataFrame; the
``*_job(spark, root)`` twins read the tables stored under ``root`` and apply defaults.
Aggregation always happens before joining to dimensions, so joins see one row per
group instead of one per fact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from types import EllipsisType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.expressions import age_label, normalised
from marquee.operators.relational import empty_fallback, max_step, number_rows, number_within, rank_within
from marquee.plans.rental_common import (current_rentals, film_genres, payment_copies,
                                         rental_copies, unique_payments)
from marquee.sources.tables import Tables, series


def _ts(value: str | dt.date | dt.datetime) -> F.Column:
    return F.lit(value if not isinstance(value, str) else dt.datetime.fromisoformat(value)).cast("timestamp_ntz")


def _year_bounds(year: int) -> tuple[F.Column, F.Column]:
    return _ts(dt.datetime(year, 1, 1)), _ts(dt.datetime(year + 1, 1, 1))


# ---------------------------------------------------------------- catalog_filter
def catalog_filter(films: DataFrame, category: str = "Comedy", years: tuple[int, int] = (2017, 2019),
                   min_rate: float = 1) -> DataFrame:
    """Films of one genre (ignoring case and outer white space) released in ``years`` (inclusive)
    whose rental rate is strictly above ``min_rate``, sorted by title then id."""
    trimmed = lambda c: F.regexp_replace(c, r"^\s+|\s+$", "")
    want = F.lower(trimmed(F.lit(category)))
    return (films
            .where(F.col("release_year").between(years[0], years[1]))
            .where(F.col("rental_rate") > F.lit(min_rate))
            .where(F.exists("categories", lambda c: F.lower(trimmed(c)) == want))
            .select("film_id", "title")
            .orderBy("title", "film_id"))


def catalog_filter_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_filter(Tables(spark, root).films)


CATALOG_FILTER_SQL = r"""
SELECT film_id, title FROM films
WHERE release_year BETWEEN 2017 AND 2019 AND rental_rate > 1
  AND len(list_filter(categories, lambda c: lower(regexp_replace(c, '^\s+|\s+$', '', 'g')) = 'comedy')) > 0
ORDER BY title, film_id
"""


# ---------------------------------------------------------------- store_revenue
def full_address(address: str = "address", address2: str = "address2") -> F.Column:
    extra = F.when(F.col(address2).isNotNull() & (F.trim(F.col(address2)) != ""),
                   F.concat(F.lit(", "), F.col(address2))).otherwise(F.lit(""))
    return F.concat(F.col(address), extra)


def store_revenue(payments: DataFrame, rentals: DataFrame, inventory: DataFrame, stores: DataFrame,
                  since: str | dt.datetime = "2017-04-01 00:00:00") -> DataFrame:
    """Revenue since ``since`` per store owning the rented copy, with the store's address."""
    paid = unique_payments(payments.where(F.col("payment_date") >= _ts(since)))
    per_store = (payment_copies(paid, rentals, inventory)
                 .groupBy("store_id").agg(F.sum("amount").cast("decimal(18,2)").alias("revenue")))
    return (per_store.join(stores, "store_id")
            .select("store_id", full_address().alias("full_address"), "revenue"))


def store_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return store_revenue(t.payments, t.rentals, t.inventory, t.stores)


_PAYMENTS_ONCE = "(SELECT DISTINCT * FROM payments)"
_RENTAL_COPY = "(SELECT rental_id, any_value(inventory_id) AS inventory_id FROM rentals GROUP BY rental_id)"

STORE_REVENUE_SQL = f"""
SELECT s.store_id,
       s.address || CASE WHEN s.address2 IS NOT NULL AND trim(s.address2) <> ''
                         THEN ', ' || s.address2 ELSE '' END AS full_address,
       CAST(SUM(p.amount) AS DECIMAL(18,2)) AS revenue
FROM {_PAYMENTS_ONCE} p
JOIN {_RENTAL_COPY} r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN stores s ON s.store_id = i.store_id
WHERE p.payment_date >= TIMESTAMP '2017-04-01 00:00:00'
GROUP BY s.store_id, s.address, s.address2
"""


# ---------------------------------------------------------------- top_contributors
def top_contributors(actors: DataFrame, film_actors: DataFrame, films: DataFrame,
                     since: int = 2015, k: int = 5) -> DataFrame:
    """The ``k`` actors credited in the most films released from ``since`` on."""
    recent = films.where(F.col("release_year") >= since).select("film_id")
    credits = (film_actors.select("actor_id", "film_id").distinct()
               .join(recent, "film_id", "left_semi"))
    counts = credits.groupBy("actor_id").agg(F.count(F.lit(1)).alias("number_of_movies"))
    return (counts.join(actors.select("actor_id", "first_name", "last_name"), "actor_id")
            .orderBy(F.desc("number_of_movies"), "first_name", "last_name", "actor_id")
            .limit(k)
            .select("actor_id", "first_name", "last_name", "number_of_movies"))


def top_contributors_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_contributors(t.actors, t.film_actors, t.films)


TOP_CONTRIBUTORS_SQL = """
WITH credits AS (
  SELECT DISTINCT fa.actor_id, fa.film_id FROM film_actors fa
  JOIN films f ON f.film_id = fa.film_id WHERE f.release_year >= 2015)
SELECT a.actor_id, a.first_name, a.last_name, COUNT(*)::BIGINT AS number_of_movies
FROM credits c JOIN actors a ON a.actor_id = c.actor_id
GROUP BY a.actor_id, a.first_name, a.last_name
ORDER BY number_of_movies DESC, a.first_name, a.last_name, a.actor_id
LIMIT 5
"""


# ---------------------------------------------------------------- category_counts_by_year
GENRE_COLUMNS = {"drama": "Drama", "travel": "Travel", "documentary": "Documentary"}


def category_counts_by_year(films: DataFrame, genres: dict[str, str] | None = None) -> DataFrame:
    """Per release year, the number of films in each genre (exact match), zeros kept."""
    genres = genres or GENRE_COLUMNS
    counts = [F.count_if(F.array_contains("categories", value)).alias(name)
              for name, value in genres.items()]
    return (films.where(F.col("release_year").isNotNull())
            .groupBy("release_year").agg(*counts)
            .orderBy(F.desc("release_year")))


def category_counts_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return category_counts_by_year(Tables(spark, root).films)


CATEGORY_COUNTS_BY_YEAR_SQL = """
SELECT release_year,
       COUNT(*) FILTER (WHERE list_contains(categories, 'Drama'))::BIGINT AS drama,
       COUNT(*) FILTER (WHERE list_contains(categories, 'Travel'))::BIGINT AS travel,
       COUNT(*) FILTER (WHERE list_contains(categories, 'Documentary'))::BIGINT AS documentary
FROM films WHERE release_year IS NOT NULL
GROUP BY release_year ORDER BY release_year DESC
"""


# ---------------------------------------------------------------- top_staff
def top_staff(payments: DataFrame, rentals: DataFrame, inventory: DataFrame, staff: DataFrame,
              year: int = 2017, k: int = 3) -> DataFrame:
    """The ``k`` staff with the most payment revenue in ``year``, with the store of their
    last payment (smallest store id among payments at the latest time with a known copy).

    One aggregate pass: ``max(struct(payment_date, -store_id))`` picks the latest time and,
    since NULL sorts lowest, the smallest known store at that time.
    """
    lo, hi = _year_bounds(year)
    paid = unique_payments(payments.where((F.col("payment_date") >= lo) & (F.col("payment_date") < hi)))
    inv = inventory.select("inventory_id", "store_id")
    linked = (paid.join(rental_copies(rentals, paid), "rental_id", "left")
              .join(inv, "inventory_id", "left"))
    per_staff = linked.groupBy("staff_id").agg(
        F.sum("amount").cast("decimal(18,2)").alias("total_revenue"),
        F.max(F.struct(F.col("payment_date"), (-F.col("store_id")).alias("neg_store"))).alias("_last"))
    return (per_staff.join(staff.select("staff_id", "first_name", "last_name"), "staff_id")
            .select("staff_id", "first_name", "last_name", "total_revenue",
                    (-F.col("_last.neg_store")).cast("int").alias("last_store_id"))
            .orderBy(F.desc_nulls_last("total_revenue"), "staff_id")
            .limit(k))


def top_staff_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_staff(t.payments, t.rentals, t.inventory, t.staff)


TOP_STAFF_SQL = f"""
WITH p AS (
  SELECT p.*, i.store_id FROM {_PAYMENTS_ONCE} p
  LEFT JOIN {_RENTAL_COPY} r ON r.rental_id = p.rental_id
  LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
  WHERE p.payment_date >= TIMESTAMP '2017-01-01' AND p.payment_date < TIMESTAMP '2018-01-01'),
agg AS (
  SELECT staff_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_revenue, MAX(payment_date) AS last_ts
  FROM p GROUP BY staff_id),
last_store AS (
  SELECT a.staff_id, MIN(p.store_id) AS last_store_id FROM agg a
  JOIN p ON p.staff_id = a.staff_id AND p.payment_date = a.last_ts GROUP BY a.staff_id)
SELECT s.staff_id, s.first_name, s.last_name, a.total_revenue, CAST(l.last_store_id AS INTEGER) AS last_store_id
FROM agg a JOIN staff s ON s.staff_id = a.staff_id LEFT JOIN last_store l ON l.staff_id = a.staff_id
ORDER BY a.total_revenue DESC NULLS LAST, s.staff_id LIMIT 3
"""


# ---------------------------------------------------------------- top_rented
def top_rented(rentals: DataFrame, inventory: DataFrame, films: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` films rented most over all their copies, with rating and age label."""
    per_film = (rental_copies(rentals).join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.count(F.lit(1)).alias("rental_count")))
    return (per_film.join(films.select("film_id", "title", "rating"), "film_id")
            .orderBy(F.desc("rental_count"), "title", "film_id")
            .limit(k)
            .select("film_id", "title", "rental_count", "rating", age_label("rating").alias("expected_age")))


def top_rented_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_rented(t.rentals, t.inventory, t.films)


TOP_RENTED_SQL = f"""
SELECT f.film_id, f.title, COUNT(*)::BIGINT AS rental_count, f.rating,
       CASE f.rating WHEN 'G' THEN 'All ages (0+)' WHEN 'PG' THEN '0+ (parental guidance)'
            WHEN 'PG-13' THEN '13+' WHEN 'R' THEN '17+' WHEN 'NC-17' THEN '18+' END AS expected_age
FROM {_RENTAL_COPY} r JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN films f ON f.film_id = i.film_id
GROUP BY f.film_id, f.title, f.rating
ORDER BY rental_count DESC, f.title, f.film_id LIMIT 5
"""


# ---------------------------------------------------------------- actor_inactivity / longest_gap
def _credit_years(actors: DataFrame, film_actors: DataFrame, films: DataFrame) -> DataFrame:
    """(actor_id, release_year) of credits of known actors on films with a year."""
    years = films.where(F.col("release_year").isNotNull()).select("film_id", "release_year")
    return (film_actors.select("actor_id", "film_id")
            .join(actors.select("actor_id"), "actor_id", "left_semi")
            .join(years, "film_id")
            .select("actor_id", "release_year"))


def actor_inactivity(actors: DataFrame, film_actors: DataFrame, films: DataFrame,
                     as_of: dt.date = dt.date(2026, 12, 31), k: int = 5) -> DataFrame:
    """The ``k`` actors longest without a credited release, counted in calendar years."""
    latest = (_credit_years(actors, film_actors, films)
              .groupBy("actor_id").agg(F.max("release_year").alias("latest_release_year")))
    return (latest.join(actors.select("actor_id", "first_name", "last_name"), "actor_id")
            .withColumn("years_inactive", (F.lit(as_of.year) - F.col("latest_release_year")).cast("int"))
            .orderBy(F.desc("years_inactive"), "actor_id")
            .limit(k)
            .select("actor_id", "first_name", "last_name",
                    F.col("latest_release_year").cast("int").alias("latest_release_year"), "years_inactive"))


def actor_inactivity_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return actor_inactivity(t.actors, t.film_actors, t.films)


ACTOR_INACTIVITY_SQL = """
SELECT a.actor_id, a.first_name, a.last_name, MAX(f.release_year)::INTEGER AS latest_release_year,
       (2026 - MAX(f.release_year))::INTEGER AS years_inactive
FROM film_actors fa JOIN actors a ON a.actor_id = fa.actor_id
JOIN films f ON f.film_id = fa.film_id AND f.release_year IS NOT NULL
GROUP BY a.actor_id, a.first_name, a.last_name
ORDER BY years_inactive DESC, a.actor_id LIMIT 5
"""


def longest_gap(actors: DataFrame, film_actors: DataFrame, films: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` actors with the longest break between consecutive credited release years.

    Distinct years per actor are few (one per calendar year), so the ``lead`` window that
    measures the steps stays small even for the busiest actor.
    """
    gaps = max_step(_credit_years(actors, film_actors, films), ["actor_id"], "release_year", "max_gap_years")
    return (gaps.join(actors.select("actor_id", "first_name", "last_name"), "actor_id")
            .orderBy(F.desc("max_gap_years"), "actor_id")
            .limit(k)
            .select("actor_id", "first_name", "last_name", F.col("max_gap_years").cast("int").alias("max_gap_years")))


def longest_gap_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return longest_gap(t.actors, t.film_actors, t.films)


LONGEST_GAP_SQL = """
WITH y AS (
  SELECT DISTINCT fa.actor_id, f.release_year FROM film_actors fa
  JOIN actors a ON a.actor_id = fa.actor_id
  JOIN films f ON f.film_id = fa.film_id WHERE f.release_year IS NOT NULL),
s AS (SELECT actor_id, lead(release_year) OVER (PARTITION BY actor_id ORDER BY release_year) - release_year AS step FROM y)
SELECT a.actor_id, a.first_name, a.last_name, MAX(step)::INTEGER AS max_gap_years
FROM s JOIN actors a ON a.actor_id = s.actor_id
GROUP BY a.actor_id, a.first_name, a.last_name HAVING MAX(step) IS NOT NULL
ORDER BY max_gap_years DESC, a.actor_id LIMIT 5
"""


# ---------------------------------------------------------------- quarter_revenue
def _quarter_of(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    first_month = 3 * ((day.month - 1) // 3) + 1
    start = dt.datetime(day.year, first_month, 1)
    end = dt.datetime(day.year + (first_month + 3 > 12), (first_month + 3 - 1) % 12 + 1, 1)
    return start, end


def genre_revenue(payments: DataFrame, rentals: DataFrame, inventory: DataFrame, films: DataFrame,
                  start: F.Column, end: F.Column) -> DataFrame:
    """Revenue per genre of payments in [start, end): summed per film first, then per genre."""
    paid = unique_payments(payments.where((F.col("payment_date") >= start) & (F.col("payment_date") < end)))
    per_film = (payment_copies(paid, rentals, inventory)
                .groupBy("film_id").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")))
    return (per_film.join(film_genres(films), "film_id")
            .groupBy("category").agg(F.sum("amount").cast("decimal(18,2)").alias("total_sales_revenue")))


def quarter_revenue(payments: DataFrame, rentals: DataFrame, inventory: DataFrame, films: DataFrame,
                    day: dt.date | None = dt.date(2017, 5, 15)) -> DataFrame:
    """Payment revenue per genre for the calendar quarter containing ``day``."""
    if day is None:
        raise ValueError("day must be a date, not NULL")
    start, end = _quarter_of(day)
    return genre_revenue(payments, rentals, inventory, films, _ts(start), _ts(end))


def quarter_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quarter_revenue(t.payments, t.rentals, t.inventory, t.films)


def _genre_revenue_sql(start: str, end: str) -> str:
    return f"""
WITH pf AS (
  SELECT i.film_id, SUM(p.amount) AS amount FROM {_PAYMENTS_ONCE} p
  JOIN {_RENTAL_COPY} r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  WHERE p.payment_date >= TIMESTAMP '{start}' AND p.payment_date < TIMESTAMP '{end}'
  GROUP BY i.film_id),
g AS (SELECT DISTINCT film_id, unnest(categories) AS category FROM films)
SELECT g.category, CAST(SUM(pf.amount) AS DECIMAL(18,2)) AS total_sales_revenue
FROM pf JOIN g ON g.film_id = pf.film_id WHERE g.category IS NOT NULL
GROUP BY g.category
"""


QUARTER_REVENUE_SQL = _genre_revenue_sql("2017-04-01", "2017-07-01")


def current_quarter_revenue(spark: SparkSession, payments: DataFrame, rentals: DataFrame,
                            inventory: DataFrame, films: DataFrame, as_of: dt.date | None = None,
                            view_name: str = "current_quarter_revenue") -> DataFrame:
    """Genre revenue of the quarter containing ``as_of`` (default: the date of each read),
    registered as a temporary view whose plan is re-evaluated on every read."""
    if as_of is None:
        start = F.trunc(F.current_date(), "quarter")
        end = F.add_months(start, 3)
        df = genre_revenue(payments, rentals, inventory, films, start.cast("timestamp_ntz"),
                           end.cast("timestamp_ntz"))
    else:
        df = quarter_revenue(payments, rentals, inventory, films, as_of)
    df.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def current_quarter_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return current_quarter_revenue(spark, t.payments, t.rentals, t.inventory, t.films,
                                   as_of=dt.date(2026, 11, 20))


CURRENT_QUARTER_REVENUE_SQL = _genre_revenue_sql("2026-10-01", "2027-01-01")


# ---------------------------------------------------------------- most_popular_by_country
def most_popular_by_country(rentals: DataFrame, renters: DataFrame, inventory: DataFrame,
                            films: DataFrame, countries: Sequence[str] | EllipsisType = ...,
                            default_top: int = 3) -> DataFrame:
    """Per requested renter country, the film its renters rented most (lowest id on ties).

    Without ``countries``, the ``default_top`` most common ones are chosen inside the plan;
    None or an empty list is an error.
    """
    if countries is not ... and not countries:
        raise ValueError("countries must name at least one country")
    people = renters.select("customer_id", "country").where(F.col("country").isNotNull())
    if countries is ...:
        wanted = (people.groupBy("country").agg(F.count(F.lit(1)).alias("_n"))
                  .orderBy(F.desc("_n"), "country").limit(default_top).select("country"))
        people = people.join(wanted, "country", "left_semi")
    else:
        people = people.where(F.col("country").isin(list(countries)))
    per_film = (current_rentals(rentals).select("rental_id", "customer_id", "inventory_id")
                .join(people, "customer_id")
                .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("country", "film_id").agg(F.count(F.lit(1)).alias("rental_count")))
    best = (per_film.groupBy("country")
            .agg(F.max(F.struct(F.col("rental_count"), (-F.col("film_id")).alias("neg_film"))).alias("_b"))
            .select("country", (-F.col("_b.neg_film")).alias("film_id"), F.col("_b.rental_count").alias("rental_count")))
    return (best.join(films, "film_id")
            .select("country", "film_id", F.col("title").alias("film"), "rating",
                    F.trim("language").alias("language"), "length", "release_year", "rental_count"))


def most_popular_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return most_popular_by_country(t.rentals, t.renters, t.inventory, t.films)


MOST_POPULAR_BY_COUNTRY_SQL = """
WITH r AS (SELECT rental_id, arg_max(customer_id, last_update) AS customer_id,
                  arg_max(inventory_id, last_update) AS inventory_id FROM rentals GROUP BY rental_id),
top AS (SELECT country FROM renters WHERE country IS NOT NULL GROUP BY country
        ORDER BY COUNT(*) DESC, country LIMIT 3),
c AS (SELECT rn.country, i.film_id, COUNT(*)::BIGINT AS rental_count FROM r
      JOIN renters rn ON rn.customer_id = r.customer_id
      JOIN inventory i ON i.inventory_id = r.inventory_id
      WHERE rn.country IN (SELECT country FROM top) GROUP BY rn.country, i.film_id),
b AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY rental_count DESC, film_id) AS rn FROM c)
SELECT b.country, f.film_id, f.title AS film, f.rating, trim(f.language) AS language, f.length,
       f.release_year, b.rental_count
FROM b JOIN films f ON f.film_id = b.film_id WHERE b.rn = 1
"""


# ---------------------------------------------------------------- in_stock_by_title
def in_stock_by_title(films: DataFrame, inventory: DataFrame, rentals: DataFrame, renters: DataFrame,
                      pattern: str | None = "%harbor%") -> DataFrame:
    """Copies of films whose title matches ``pattern`` (SQL wildcards, any case) that are not
    out on rent, each with its last renter, numbered by rental date (NULLs last), title, copy.

    When no copy qualifies, one message row is returned instead.
    """
    if pattern is None:
        raise ValueError("pattern must not be NULL")
    matching = films.where(F.col("title").ilike(pattern)).select("film_id", "title", "language")
    copies = inventory.select("inventory_id", "film_id").join(matching, "film_id")
    # a rental's copy never changes between versions, so only rentals of matching copies
    # need their current state
    relevant = rentals.join(copies.select("inventory_id"), "inventory_id", "left_semi")
    state = current_rentals(relevant).select("rental_id", "inventory_id", "customer_id",
                                             "rental_date", "return_date")
    out = state.where(F.col("return_date").isNull()).select("inventory_id")
    free = copies.join(out, "inventory_id", "left_anti")
    last = (state.join(free.select("inventory_id"), "inventory_id", "left_semi")
            .groupBy("inventory_id")
            .agg(F.max_by(F.struct("customer_id", "rental_date"),
                          F.struct("rental_date", "rental_id")).alias("_last"))
            .select("inventory_id", F.col("_last.customer_id").alias("customer_id"),
                    F.col("_last.rental_date").alias("rental_date")))
    people = renters.select("customer_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
                            .alias("customer_name"))
    rows = (free.join(last, "inventory_id", "left").join(people, "customer_id", "left")
            .select("inventory_id", F.col("title").alias("film_title"), F.trim("language").alias("language"),
                    "customer_name", "rental_date"))
    numbered = number_rows(rows, [F.asc_nulls_last("rental_date"), F.asc("film_title"), F.asc("inventory_id")])
    numbered = numbered.select("row_num", "inventory_id", "film_title", "language", "customer_name", "rental_date")
    spark = films.sparkSession
    message = spark.createDataFrame(
        [(1, None, f"Film with title matching '{pattern}' was not found in stock.", None, None, None)],
        "row_num bigint, inventory_id bigint, film_title string, language string, "
        "customer_name string, rental_date timestamp_ntz")
    return empty_fallback(numbered, message)


def in_stock_by_title_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return in_stock_by_title(t.films, t.inventory, t.rentals, t.renters)


IN_STOCK_BY_TITLE_SQL = """
WITH st AS (SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
copies AS (SELECT i.inventory_id, f.title, f.language FROM inventory i JOIN films f ON f.film_id = i.film_id
           WHERE f.title ILIKE '%harbor%'),
free AS (SELECT * FROM copies c WHERE NOT EXISTS (
           SELECT 1 FROM st WHERE st.inventory_id = c.inventory_id AND st.return_date IS NULL)),
last AS (SELECT inventory_id, customer_id, rental_date FROM st
         QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) = 1),
rows AS (SELECT f.inventory_id, f.title AS film_title, trim(f.language) AS language,
                rn.first_name || ' ' || rn.last_name AS customer_name, l.rental_date
         FROM free f LEFT JOIN last l ON l.inventory_id = f.inventory_id
         LEFT JOIN renters rn ON rn.customer_id = l.customer_id),
numbered AS (SELECT row_number() OVER (ORDER BY rental_date ASC NULLS LAST, film_title, inventory_id)::BIGINT AS row_num, * FROM rows)
SELECT row_num, inventory_id, film_title, language, customer_name, rental_date FROM numbered
UNION ALL
SELECT 1, NULL, 'Film with title matching ''%harbor%'' was not found in stock.', NULL, NULL, NULL
WHERE NOT EXISTS (SELECT 1 FROM rows)
"""


# ---------------------------------------------------------------- active_customers
def active_customers(renters: DataFrame, rentals: DataFrame, payments: DataFrame,
                     min_rentals: int = 43, min_payments: int = 43) -> DataFrame:
    """Renters with at least ``min_rentals`` rentals and ``min_payments`` payments.

    Each child table is aggregated on its own and then joined, so rentals are never
    multiplied by payments.
    """
    r = (current_rentals(rentals).groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("rental_count")).where(F.col("rental_count") >= min_rentals))
    p = (unique_payments(payments).groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("payment_count")).where(F.col("payment_count") >= min_payments))
    return (renters.select("customer_id", "first_name", "last_name").join(r, "customer_id").join(p, "customer_id")
            .orderBy(F.desc("rental_count"), F.desc("payment_count"), "customer_id"))


def active_customers_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return active_customers(t.renters, t.rentals, t.payments)


ACTIVE_CUSTOMERS_SQL = """
WITH r AS (SELECT rental_id, arg_max(customer_id, last_update) AS customer_id FROM rentals GROUP BY rental_id),
rc AS (SELECT customer_id, COUNT(*)::BIGINT AS rental_count FROM r GROUP BY customer_id),
pc AS (SELECT customer_id, COUNT(DISTINCT payment_id)::BIGINT AS payment_count FROM payments GROUP BY customer_id)
SELECT rn.customer_id, rn.first_name, rn.last_name, rc.rental_count, pc.payment_count
FROM renters rn JOIN rc ON rc.customer_id = rn.customer_id JOIN pc ON pc.customer_id = rn.customer_id
WHERE rc.rental_count >= 43 AND pc.payment_count >= 43
ORDER BY rc.rental_count DESC, pc.payment_count DESC, rn.customer_id
"""


# ---------------------------------------------------------------- top_films_per_category
def top_films_per_category(payments: DataFrame, rentals: DataFrame, inventory: DataFrame,
                           films: DataFrame, k: int = 3) -> DataFrame:
    """The top ``k`` films by payment revenue in each genre, ties kept."""
    per_film = (payment_copies(unique_payments(payments), rentals, inventory, all_time=True)
                .groupBy("film_id").agg(F.sum("amount").cast("decimal(18,2)").alias("revenue")))
    ranked = rank_within(per_film.join(film_genres(films), "film_id"), ["category"],
                         [F.desc_nulls_last("revenue")], k)
    return (ranked.join(films.select("film_id", "title"), "film_id")
            .select("category", "film_id", "title", "revenue", F.col("rank").cast("int").alias("rank")))


def top_films_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_films_per_category(t.payments, t.rentals, t.inventory, t.films)


TOP_FILMS_PER_CATEGORY_SQL = f"""
WITH pf AS (
  SELECT i.film_id, CAST(SUM(p.amount) AS DECIMAL(18,2)) AS revenue FROM {_PAYMENTS_ONCE} p
  JOIN {_RENTAL_COPY} r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
  GROUP BY i.film_id),
g AS (SELECT DISTINCT film_id, unnest(categories) AS category FROM films),
rk AS (SELECT g.category, pf.film_id, pf.revenue,
              rank() OVER (PARTITION BY g.category ORDER BY pf.revenue DESC NULLS LAST) AS rank
       FROM pf JOIN g ON g.film_id = pf.film_id WHERE g.category IS NOT NULL)
SELECT rk.category, rk.film_id, f.title, rk.revenue, rk.rank::INTEGER AS rank
FROM rk JOIN films f ON f.film_id = rk.film_id WHERE rk.rank <= 3
"""


# ---------------------------------------------------------------- renter_lifetime
def renter_lifetime(renters: DataFrame, rentals: DataFrame, inventory: DataFrame,
                    payments: DataFrame) -> DataFrame:
    """Per renter: rentals, distinct films, payments, net spend, first and last rental."""
    r = (current_rentals(rentals).select("rental_id", "customer_id", "inventory_id", "rental_date")
         .join(inventory.select("inventory_id", "film_id"), "inventory_id", "left")
         .groupBy("customer_id").agg(F.count(F.lit(1)).alias("rentals"),
                                     F.count_distinct("film_id").alias("films"),
                                     F.min("rental_date").alias("first_rental"),
                                     F.max("rental_date").alias("last_rental")))
    p = (unique_payments(payments).groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("spend")))
    return (renters.select("customer_id").join(r, "customer_id", "left").join(p, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
                    F.coalesce("films", F.lit(0)).cast("long").alias("films"),
                    F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
                    F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(18,2)").alias("spend"),
                    "first_rental", "last_rental"))


def renter_lifetime_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return renter_lifetime(t.renters, t.rentals, t.inventory, t.payments)


RENTER_LIFETIME_SQL = """
WITH r AS (SELECT rental_id, arg_max(customer_id, last_update) AS customer_id,
                  arg_max(inventory_id, last_update) AS inventory_id,
                  arg_max(rental_date, last_update) AS rental_date FROM rentals GROUP BY rental_id),
ra AS (SELECT r.customer_id, COUNT(*) AS rentals, COUNT(DISTINCT i.film_id) AS films,
              MIN(r.rental_date) AS first_rental, MAX(r.rental_date) AS last_rental
       FROM r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY r.customer_id),
pa AS (SELECT customer_id, COUNT(*) AS payments, SUM(amount) AS spend FROM (SELECT DISTINCT * FROM payments) GROUP BY customer_id)
SELECT rn.customer_id, COALESCE(ra.rentals, 0)::BIGINT AS rentals, COALESCE(ra.films, 0)::BIGINT AS films,
       COALESCE(pa.payments, 0)::BIGINT AS payments, CAST(COALESCE(pa.spend, 0) AS DECIMAL(18,2)) AS spend,
       ra.first_rental, ra.last_rental
FROM renters rn LEFT JOIN ra ON ra.customer_id = rn.customer_id LEFT JOIN pa ON pa.customer_id = rn.customer_id
"""


# ---------------------------------------------------------------- store_month_pivot
def store_month_pivot(payments: DataFrame, rentals: DataFrame, inventory: DataFrame,
                      year: int = 2017) -> DataFrame:
    """One row per store with payment revenue per month of ``year`` as columns m01..m12."""
    lo, hi = _year_bounds(year)
    paid = unique_payments(payments.where((F.col("payment_date") >= lo) & (F.col("payment_date") < hi)))
    linked = payment_copies(paid, rentals, inventory).withColumn("_m", F.month("payment_date"))
    months = list(range(1, 13))
    monthly = [F.coalesce(F.sum(F.when(F.col("_m") == m, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias(f"m{m:02d}")
               for m in months]
    return linked.groupBy("store_id").agg(*monthly, F.sum("amount").cast("decimal(18,2)").alias("total"))


def store_month_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return store_month_pivot(t.payments, t.rentals, t.inventory)


STORE_MONTH_PIVOT_SQL = f"""
WITH p AS (
  SELECT i.store_id, month(p.payment_date) AS m, p.amount FROM {_PAYMENTS_ONCE} p
  JOIN {_RENTAL_COPY} r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
  WHERE p.payment_date >= TIMESTAMP '2017-01-01' AND p.payment_date < TIMESTAMP '2018-01-01')
SELECT store_id,
{",".join(f"  CAST(COALESCE(SUM(amount) FILTER (WHERE m = {m}), 0) AS DECIMAL(18,2)) AS m{m:02d}" for m in range(1, 13))},
  CAST(SUM(amount) AS DECIMAL(18,2)) AS total
FROM p GROUP BY store_id
"""


# ---------------------------------------------------------------- overdue_rentals
def overdue_rentals(rentals: DataFrame, inventory: DataFrame, films: DataFrame, renters: DataFrame,
                    as_of: str | dt.datetime = "2026-12-31 00:00:00") -> DataFrame:
    """Rentals out at ``as_of`` past their film's rental duration, with whole days overdue."""
    at = _ts(as_of)
    known = rentals.where(F.col("last_update") <= at)
    state = current_rentals(known)
    out = state.where((F.col("rental_date") < at) & (F.col("return_date").isNull() | (F.col("return_date") > at)))
    dur = inventory.select("inventory_id", "film_id").join(films.select("film_id", "rental_duration"), "film_id")
    due = (out.join(dur, "inventory_id")
           .withColumn("due", F.col("rental_date") + F.make_dt_interval(F.col("rental_duration").cast("int")))
           .where(F.col("due") < at))
    micros = F.unix_micros(at.cast("timestamp")) - F.unix_micros(F.col("due").cast("timestamp"))
    return (due.join(renters.select("customer_id", "first_name", "last_name"), "customer_id", "left")
            .select("rental_id", "customer_id", "first_name", "last_name", "film_id", "due",
                    F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("days_overdue")))


def overdue_rentals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return overdue_rentals(t.rentals, t.inventory, t.films, t.renters)


OVERDUE_RENTALS_SQL = """
WITH st AS (SELECT * FROM rentals WHERE last_update <= TIMESTAMP '2026-12-31 00:00:00'
            QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
o AS (SELECT st.*, f.film_id, st.rental_date + to_days(f.rental_duration::INTEGER) AS due FROM st
      JOIN inventory i ON i.inventory_id = st.inventory_id JOIN films f ON f.film_id = i.film_id
      WHERE st.rental_date < TIMESTAMP '2026-12-31 00:00:00'
        AND (st.return_date IS NULL OR st.return_date > TIMESTAMP '2026-12-31 00:00:00'))
SELECT o.rental_id, o.customer_id, rn.first_name, rn.last_name, o.film_id, o.due,
       floor((epoch_us(TIMESTAMP '2026-12-31 00:00:00') - epoch_us(o.due)) / 86400000000)::INTEGER AS days_overdue
FROM o LEFT JOIN renters rn ON rn.customer_id = o.customer_id
WHERE o.due < TIMESTAMP '2026-12-31 00:00:00'
"""


# ---------------------------------------------------------------- store_monthly_reach
def store_monthly_reach(rentals: DataFrame, inventory: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per store and month: exact rentals, approximate distinct renters and films (HLL++)."""
    r = (current_rentals(rentals).select("rental_id", "customer_id", "inventory_id", "rental_date")
         .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
         .withColumn("month", F.trunc(F.to_date("rental_date"), "month")))
    return r.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.approx_count_distinct("customer_id", rsd).alias("renters"),
        F.approx_count_distinct("film_id", rsd).alias("films"))


def store_monthly_reach_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return store_monthly_reach(t.rentals, t.inventory)


# ---------------------------------------------------------------- payment_rental_reconcile
def payment_rental_reconcile(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Findings between rentals (current state) and payments (once each): rentals never
    paid, payments naming an unknown rental, and payments by someone other than the renter.

    One full outer join on rental_id covers all three; payments without a rental id are
    outside the reconciliation.
    """
    r = current_rentals(rentals).select("rental_id", F.col("customer_id").alias("renter"))
    p = (unique_payments(payments).where(F.col("rental_id").isNotNull())
         .select("payment_id", F.col("rental_id").alias("p_rental"), F.col("customer_id").alias("payer")))
    j = r.join(p, r["rental_id"] == p["p_rental"], "full_outer")
    kind = (F.when(F.col("payment_id").isNull(), "unpaid").when(F.col("rental_id").isNull(), "unknown_rental")
            .when(F.col("payer") != F.col("renter"), "other_payer"))
    return (j.select(kind.alias("kind"), F.coalesce("rental_id", "p_rental").alias("rental_id"), "payment_id",
                     F.when(F.col("payment_id").isNull(), F.col("renter")).otherwise(F.col("payer")).alias("customer_id"))
            .where(F.col("kind").isNotNull()))


def payment_rental_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payment_rental_reconcile(t.rentals, t.payments)


PAYMENT_RENTAL_RECONCILE_SQL = """
WITH r AS (SELECT rental_id, arg_max(customer_id, last_update) AS renter FROM rentals GROUP BY rental_id),
p AS (SELECT DISTINCT payment_id, rental_id, customer_id FROM payments WHERE rental_id IS NOT NULL)
SELECT 'unpaid' AS kind, r.rental_id, NULL::BIGINT AS payment_id, r.renter AS customer_id FROM r
WHERE r.rental_id NOT IN (SELECT rental_id FROM p)
UNION ALL
SELECT 'unknown_rental', p.rental_id, p.payment_id, p.customer_id FROM p WHERE p.rental_id NOT IN (SELECT rental_id FROM r)
UNION ALL
SELECT 'other_payer', p.rental_id, p.payment_id, p.customer_id FROM p JOIN r ON r.rental_id = p.rental_id
WHERE p.customer_id <> r.renter
"""


# ---------------------------------------------------------------- late_returns_by_store
def late_returns_by_store(rentals: DataFrame, inventory: DataFrame, films: DataFrame) -> DataFrame:
    """Per store of the copy and month of return: returned rentals (current state, returned
    on or after the rental date), how many came back after the film's rental duration, the
    share late (percent, 2 decimals) and the average days out (2 decimals)."""
    done = (current_rentals(rentals)
            .where(F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date")))
            .select("inventory_id", "rental_date", "return_date"))
    dur = inventory.select("inventory_id", "film_id", "store_id").join(
        films.select("film_id", "rental_duration"), "film_id")
    micros = F.unix_micros(F.col("return_date").cast("timestamp")) - F.unix_micros(F.col("rental_date").cast("timestamp"))
    due = F.col("rental_date") + F.make_dt_interval(F.col("rental_duration").cast("int"))
    per = (done.join(dur, "inventory_id")
           .groupBy("store_id", F.trunc(F.to_date("return_date"), "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("returned"), F.count_if(F.col("return_date") > due).alias("late"),
                F.sum(micros).alias("_micros")))
    return per.select(
        "store_id", "month", "returned", "late",
        F.round(F.col("late").cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
                / F.col("returned").cast("decimal(20,0)"), 2).cast("decimal(9,2)").alias("late_share"),
        F.round(F.col("_micros").cast("decimal(30,0)")
                / (F.col("returned").cast("decimal(20,0)") * F.lit(86_400_000_000).cast("decimal(12,0)")), 2)
        .cast("decimal(12,2)").alias("avg_days_out"))


def late_returns_by_store_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return late_returns_by_store(t.rentals, t.inventory, t.films)


LATE_RETURNS_BY_STORE_SQL = """
WITH st AS (SELECT rental_id, arg_max(inventory_id, last_update) AS inventory_id,
                   arg_max(rental_date, last_update) AS rental_date, max(last_update) AS lu
            FROM rentals GROUP BY rental_id),
rd AS (SELECT r.rental_id, r.return_date FROM rentals r JOIN st ON st.rental_id = r.rental_id AND st.lu = r.last_update
       GROUP BY ALL),
d AS (SELECT st.inventory_id, st.rental_date, rd.return_date FROM st JOIN rd ON rd.rental_id = st.rental_id
      WHERE rd.return_date IS NOT NULL AND rd.return_date >= st.rental_date),
j AS (SELECT i.store_id, date_trunc('month', d.return_date)::DATE AS month, d.return_date,
             d.return_date > d.rental_date + to_days(f.rental_duration::INTEGER) AS is_late,
             epoch_us(d.return_date) - epoch_us(d.rental_date) AS micros
      FROM d JOIN inventory i ON i.inventory_id = d.inventory_id JOIN films f ON f.film_id = i.film_id)
SELECT store_id, month, COUNT(*)::BIGINT AS returned, COUNT(*) FILTER (WHERE is_late)::BIGINT AS late,
       CAST(ROUND(CAST(COUNT(*) FILTER (WHERE is_late) AS DECIMAL(20,0)) * 100 / CAST(COUNT(*) AS DECIMAL(20,0)), 2) AS DECIMAL(9,2)) AS late_share,
       CAST(ROUND(CAST(SUM(micros) AS DECIMAL(30,0)) / (CAST(COUNT(*) AS DECIMAL(20,0)) * CAST(86400000000 AS DECIMAL(12,0))), 2) AS DECIMAL(12,2)) AS avg_days_out
FROM j GROUP BY 1, 2
"""


# ---------------------------------------------------------------- film_availability
def film_availability(films: DataFrame, inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Per film: copies held, copies out on rent now (a current rental state with no return
    date), copies free, and the number of stores holding a copy; films without copies show
    zeros. Copy-level facts are aggregated before joining to the catalog."""
    out = (current_rentals(rentals).where(F.col("return_date").isNull())
           .select("inventory_id").distinct().withColumn("_out", F.lit(1)))
    per_film = (inventory.select("inventory_id", "film_id", "store_id").join(out, "inventory_id", "left")
                .groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"),
                                        F.count("_out").alias("out_now"),
                                        F.count_distinct("store_id").alias("stores")))
    return (films.select("film_id", "title").join(per_film, "film_id", "left")
            .select("film_id", "title",
                    F.coalesce("copies", F.lit(0)).cast("long").alias("copies"),
                    F.coalesce("out_now", F.lit(0)).cast("long").alias("out_now"),
                    (F.coalesce("copies", F.lit(0)) - F.coalesce("out_now", F.lit(0))).cast("long").alias("free"),
                    F.coalesce("stores", F.lit(0)).cast("long").alias("stores")))


def film_availability_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return film_availability(t.films, t.inventory, t.rentals)


FILM_AVAILABILITY_SQL = """
WITH st AS (SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
o AS (SELECT DISTINCT inventory_id FROM st WHERE return_date IS NULL),
pf AS (SELECT i.film_id, COUNT(*) AS copies, COUNT(o.inventory_id) AS out_now, COUNT(DISTINCT i.store_id) AS stores
       FROM inventory i LEFT JOIN o ON o.inventory_id = i.inventory_id GROUP BY i.film_id)
SELECT f.film_id, f.title, COALESCE(pf.copies, 0)::BIGINT AS copies, COALESCE(pf.out_now, 0)::BIGINT AS out_now,
       (COALESCE(pf.copies, 0) - COALESCE(pf.out_now, 0))::BIGINT AS free, COALESCE(pf.stores, 0)::BIGINT AS stores
FROM films f LEFT JOIN pf ON pf.film_id = f.film_id
"""


# ---------------------------------------------------------------- film_web_names
def film_web_names(films: DataFrame) -> DataFrame:
    """Each film's name in web addresses: its title in lower case with hyphens for spaces, such as ``quiet-harbor``.

    Films that share a title are numbered by id from the second on: ``quiet-harbor_2``. Underscores in titles become
    hyphens, so no two films share a name."""
    name = F.replace(F.replace(normalised("title"), F.lit(" "), F.lit("-")), F.lit("_"), F.lit("-"))
    numbered = number_within(films.select("film_id", name.alias("name")), ["name"], [F.col("film_id")], "nth")
    return numbered.select("film_id", F.concat("name", F.when(F.col("nth") > 1, F.concat(F.lit("_"), "nth")).otherwise(F.lit("")))
                           .alias("web_name"))


def film_web_names_job(spark: SparkSession, root: str) -> DataFrame:
    return film_web_names(Tables(spark, root).films)


FILM_WEB_NAMES_SQL = """
WITH n AS (SELECT film_id, replace(replace(lower(trim(title)), ' ', '-'), '_', '-') AS name FROM films),
r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY film_id) AS nth FROM n)
SELECT film_id, name || CASE WHEN nth > 1 THEN '_' || nth ELSE '' END AS web_name FROM r
"""


# ---------------------------------------------------------------- unbooked_receipts
def unbooked_receipts(payments: DataFrame) -> DataFrame:
    """Receipt numbers (payment ids) from the first to the last used that no payment with an amount has.

    Blocks of 65,536 numbers are joined with the numbers booked in them, and the missing ones are listed afterwards, so
    that wide gaps between receipts are never shuffled.
    """
    first, last = payments.agg(F.min("payment_id"), F.max("payment_id")).first()
    if first is None:
        return payments.select("payment_id").limit(0)
    booked = (payments.where(F.col("amount").isNotNull()).groupBy(F.shiftright("payment_id", 16).alias("block"))
              .agg(F.collect_set("payment_id").alias("booked")))
    start = F.shiftleft("block", 16)
    numbers = F.sequence(F.greatest(start, F.lit(first).cast("long")), F.least(start + F.lit(65535), F.lit(last).cast("long")))
    missing = F.when(F.col("booked").isNull(), numbers).otherwise(F.array_except(numbers, "booked"))
    # the blocks are few, but their numbers are not: a task lists 256 blocks
    return (series(payments.sparkSession, first >> 16, last >> 16, "block").join(booked, "block", "left")
            .repartition(((last - first) >> 24) + 1).select(F.explode(missing).alias("payment_id")))


def unbooked_receipts_job(spark: SparkSession, root: str) -> DataFrame:
    return unbooked_receipts(Tables(spark, root).payments)


UNBOOKED_RECEIPTS_SQL = """
SELECT payment_id FROM (SELECT unnest(generate_series(min(payment_id), max(payment_id))) AS payment_id FROM payments)
WHERE payment_id NOT IN (SELECT payment_id FROM payments WHERE amount IS NOT NULL)
"""
