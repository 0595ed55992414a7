"""Reports that SQL users call by name, in place of a table: ``SELECT * FROM quarter_revenue(DATE '2017-05-15')``.

Each function holds its report as Spark SQL over the tables' own names, so a call reads the tables as they are then. A
NULL argument is an error even where no table has a row: it is checked in a branch of its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.quality import union_all
from marquee.sources.tables import Tables, table_path

_REPORTED = ("payments", "rentals", "inventory", "films", "renters")

QUARTER_REVENUE_FUNCTION = """
quarter_revenue(day DATE COMMENT 'any day of the quarter')
RETURNS TABLE (category STRING, total_sales_revenue DECIMAL(18,2))
COMMENT 'Payment revenue per film genre in the calendar quarter of a day'
RETURN
  SELECT g.category, CAST(SUM(p.amount) AS DECIMAL(18,2))
  FROM (SELECT payment_id, any_value(rental_id) AS rental_id, any_value(amount) AS amount FROM {payments}
        WHERE payment_date >= CAST(trunc(quarter_revenue.day, 'quarter') AS TIMESTAMP_NTZ)
          AND payment_date < CAST(add_months(trunc(quarter_revenue.day, 'quarter'), 3) AS TIMESTAMP_NTZ)
        GROUP BY payment_id) p
  JOIN (SELECT rental_id, any_value(inventory_id) AS inventory_id FROM {rentals} GROUP BY rental_id) r ON r.rental_id = p.rental_id
  JOIN {inventory} i ON i.inventory_id = r.inventory_id
  JOIN (SELECT film_id, explode(array_distinct(categories)) AS category FROM {films}) g ON g.film_id = i.film_id
  WHERE g.category IS NOT NULL
  GROUP BY g.category
  UNION ALL
  SELECT NULL, NULL FROM (SELECT 1) WHERE quarter_revenue.day IS NULL AND CAST(raise_error('day must be a date, not NULL') AS BOOLEAN)
"""

MOST_POPULAR_BY_COUNTRY_FUNCTION = """
most_popular_by_country(countries ARRAY<STRING> COMMENT 'names as renters have them')
RETURNS TABLE (country STRING, film_id BIGINT, film STRING, rating STRING, language STRING, length SMALLINT,
               release_year INT, rental_count BIGINT)
COMMENT 'For each country, the film that its renters rented most'
RETURN
  SELECT b.country, f.film_id, f.title, f.rating, trim(f.language), f.length, f.release_year, b.best.n
  FROM (SELECT country, max(struct(n, -film_id AS reverse_id)) AS best
        FROM (SELECT c.country, i.film_id, count(*) AS n
              FROM (SELECT rental_id, max_by(struct(customer_id, inventory_id), last_update) AS held FROM {rentals} GROUP BY rental_id) r
              JOIN {renters} c ON c.customer_id = r.held.customer_id
              JOIN {inventory} i ON i.inventory_id = r.held.inventory_id
              WHERE array_contains(most_popular_by_country.countries, c.country)
              GROUP BY c.country, i.film_id)
        GROUP BY country) b
  JOIN {films} f ON f.film_id = -b.best.reverse_id
  UNION ALL
  SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM (SELECT 1)
  WHERE coalesce(size(most_popular_by_country.countries), 0) < 1
    AND CAST(raise_error('countries must name at least one country') AS BOOLEAN)
"""

# numbering takes the copies found, not the tables, through one task
IN_STOCK_BY_TITLE_FUNCTION = """
in_stock_by_title(pattern STRING COMMENT 'part of a title with SQL wildcards, in any case')
RETURNS TABLE (row_num BIGINT, inventory_id BIGINT, film_title STRING, language STRING, customer_name STRING, rental_date TIMESTAMP_NTZ)
COMMENT 'Copies in stock of the films whose title matches a pattern, each with its last renter'
RETURN
  WITH copies AS (
    SELECT i.inventory_id, f.title, f.language FROM {inventory} i JOIN {films} f ON f.film_id = i.film_id
    WHERE f.title ILIKE in_stock_by_title.pattern),
  held AS (
    SELECT inventory_id, rental_id, max_by(struct(customer_id, rental_date, return_date), last_update) AS last
    FROM {rentals} GROUP BY inventory_id, rental_id),
  copy_state AS (
    SELECT inventory_id, bool_or(last.return_date IS NULL) AS is_out,
           max_by(last, struct(last.rental_date, rental_id)) AS last
    FROM held GROUP BY inventory_id),
  found AS (
    SELECT c.inventory_id, c.title, trim(c.language) AS language, r.first_name || ' ' || r.last_name AS customer_name, s.last.rental_date
    FROM copies c LEFT JOIN copy_state s ON s.inventory_id = c.inventory_id LEFT JOIN {renters} r ON r.customer_id = s.last.customer_id
    WHERE NOT coalesce(s.is_out, false))
  SELECT row_number() OVER (ORDER BY rental_date ASC NULLS LAST, title, inventory_id), * FROM found
  UNION ALL
  SELECT 1, NULL, 'Film with title matching ''' || in_stock_by_title.pattern || ''' was not found in stock.', NULL, NULL, NULL
  FROM (SELECT count(*) AS n FROM found) WHERE n = 0
  UNION ALL
  SELECT NULL, NULL, NULL, NULL, NULL, NULL FROM (SELECT 1)
  WHERE in_stock_by_title.pattern IS NULL AND CAST(raise_error('pattern must not be NULL') AS BOOLEAN)
"""

REPORT_FUNCTIONS = (QUARTER_REVENUE_FUNCTION, MOST_POPULAR_BY_COUNTRY_FUNCTION, IN_STOCK_BY_TITLE_FUNCTION)


def create_report_functions(spark: SparkSession, tables: Mapping[str, str]) -> None:
    """Make the report functions callable in this session; ``tables`` gives what SQL calls each table."""
    for function in REPORT_FUNCTIONS:
        spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION " + function.format(**tables))


def report_functions_job(spark: SparkSession, root: str) -> DataFrame:
    """Create the functions over the tables stored under ``root`` and count the rows of one call of each."""
    renters = Tables(spark, root).renters
    create_report_functions(spark, {name: f"parquet.`{table_path(root, name)}`" for name in _REPORTED})
    common = (renters.where("country IS NOT NULL").groupBy("country").count()
              .orderBy(F.desc("count"), "country").limit(3).select("country").collect())
    calls = {"quarter_revenue": dt.date(2017, 5, 15), "in_stock_by_title": "%harbor%",
             # without any country in the table, a name that nobody has
             "most_popular_by_country": F.array(*[F.lit(name) for name in [row.country for row in common] or [""]])}
    return union_all([spark.sql(f"SELECT '{name}' AS function_name, count(*) AS row_count FROM {name}(:argument)", {"argument": argument})
                      for name, argument in calls.items()])


