"""Data-quality jobs over the rental and fuel tables: missing values, key uniqueness,
references, row rules, closed value lists, formats and declared widths.

The declared constraints of both schemas live here as data (lists of keys, references,
rules and widths), so the same definitions drive the checks and the all-or-nothing load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.expressions import LOYALTY_CARD_PATTERN, PAYMENT_METHODS, normalised
from marquee.operators.quality import (duplicate_keys, null_counts, orphans, outside_allowed, rule_failures,
                                       union_all, value_failures)
from marquee.sources.tables import PROJECT_TABLES, SCHEMAS, Tables

# declared references: (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("film_actors", "actor_id", "actors", "actor_id"),
    ("film_actors", "film_id", "films", "film_id"),
    ("inventory", "film_id", "films", "film_id"),
    ("inventory", "store_id", "stores", "store_id"),
    ("renters", "store_id", "stores", "store_id"),
    ("rentals", "inventory_id", "inventory", "inventory_id"),
    ("rentals", "customer_id", "renters", "customer_id"),
    ("rentals", "staff_id", "staff", "staff_id"),
    ("payments", "customer_id", "renters", "customer_id"),
    ("payments", "staff_id", "staff", "staff_id"),
    ("payments", "rental_id", "rentals", "rental_id"),
    ("staff", "store_id", "stores", "store_id"),
    ("staff", "station_id", "stations", "station_id"),
    ("stores", "manager_staff_id", "staff", "staff_id"),
    ("fuel_prices", "station_id", "stations", "station_id"),
    ("fuel_sales", "station_id", "stations", "station_id"),
    ("fuel_sales", "employee_id", "staff", "staff_id"),
]

# closed value lists of the schemas
ALLOWED_VALUES = {
    ("fuel_sales", "payment_method"): PAYMENT_METHODS,
    ("films", "rating"): ["G", "PG", "PG-13", "R", "NC-17"],
    ("stations", "station_status"): ["Active", "Inactive", "Under Maintenance"],
    ("staff", "role_name"): ["Cashier", "Manager", "Technician", "Security", "Supervisor", "Clerk", "Store Manager"],
}

# declared text widths in characters
TEXT_WIDTHS = {
    ("stations", "station_name"): 150, ("stations", "address"): 250, ("stations", "city"): 100,
    ("stations", "phone"): 20, ("staff", "first_name"): 80, ("staff", "last_name"): 80,
    ("staff", "email"): 150, ("fuel_sales", "loyalty_card"): 20, ("fuel_sales", "payment_method"): 20,
    ("films", "title"): 255,
}


def unique_checks(t: Tables) -> list[tuple[str, DataFrame, list]]:
    """(name, table, key expressions) of the primary, composite and case-blind keys."""
    return [
        ("rentals_pk", t.rentals, [F.col("rental_id")]),
        ("payments_pk", t.payments, [F.col("payment_id")]),
        ("fuel_sales_pk", t.fuel_sales, [F.col("sale_id")]),
        ("film_actors_pk", t.film_actors, [F.col("actor_id"), F.col("film_id")]),
        ("renters_email", t.renters, [normalised("email")]),
        ("films_title", t.films, [normalised("title")]),
        ("staff_username", t.staff, [F.lower("username")]),
        ("stations_name", t.stations, [F.col("station_name")]),
    ]


def row_rules(t: Tables) -> dict[str, tuple[DataFrame, dict]]:
    """Row-level business rules per table."""
    q, p = F.col("quantity_l"), F.col("price_per_litre")
    return {
        "fuel_prices": (t.fuel_prices, {
            "price_regular_positive": F.col("regular_price") > 0,
            "price_discount_range": (F.col("discounted_price") > 0) & (F.col("discounted_price") < F.col("regular_price")),
        }),
        "fuel_sales": (t.fuel_sales, {
            "sale_quantity_positive": q > 0,
            "sale_price_positive": p > 0,
            "sale_total_derived": F.col("total_amount") == F.round(q * p, 2),
        }),
        "rentals": (t.rentals, {"rental_return_after_start": F.col("return_date") >= F.col("rental_date")}),
        "films": (t.films, {
            "film_year_domain": F.col("release_year").between(1901, 2155),
            "film_length_positive": F.col("length") > 0,
        }),
        "staff": (t.staff, {"staff_hired_since_2000": F.col("hire_date") >= F.lit(dt.date(2000, 1, 1))}),
        "stations": (t.stations, {"station_opened_since_2000": F.col("opened_date") >= F.lit(dt.date(2000, 1, 1))}),
    }


def check_not_null(t: Tables, tables=PROJECT_TABLES) -> DataFrame:
    return union_all([null_counts(t.get(name), name) for name in tables])


def check_unique(t: Tables) -> DataFrame:
    return union_all([duplicate_keys(df, name, key) for name, df, key in unique_checks(t)])


def check_foreign_keys(t: Tables, refs=FOREIGN_KEYS) -> DataFrame:
    return union_all([orphans(t.get(c), cc, t.get(p), pc, f"{c}.{cc}") for c, cc, p, pc in refs])


def check_rules(t: Tables) -> DataFrame:
    return union_all([rule_failures(df, rules) for df, rules in row_rules(t).values()])


def check_allowed(t: Tables) -> DataFrame:
    checks = [outside_allowed(t.get(tab), c, values, f"{tab}.{c}") for (tab, c), values in ALLOWED_VALUES.items()]
    checks.append(outside_allowed(t.fuel_sales, "fuel_type", t.fuel_prices.select("fuel_type"), "fuel_sales.fuel_type"))
    return union_all(checks)


def email_ok(c: str):
    """An '@' followed later by a '.'."""
    return F.col(c).like("%@%.%")


def check_patterns(t: Tables) -> DataFrame:
    return union_all([
        value_failures(t.staff, {"staff_email": (F.col("email"), ~email_ok("email"))}),
        value_failures(t.renters, {"renters_email": (F.col("email"), ~email_ok("email"))}),
        value_failures(t.stations, {"station_phone": (F.col("phone"), ~F.col("phone").startswith("+"))}),
        value_failures(t.fuel_sales, {"loyalty_card": (F.col("loyalty_card"),
                                                       ~F.col("loyalty_card").rlike(LOYALTY_CARD_PATTERN))}),
    ])


def check_fits(t: Tables) -> DataFrame:
    per_table: dict[str, dict] = {}
    for (tab, c), width in TEXT_WIDTHS.items():
        per_table.setdefault(tab, {})[f"{tab}.{c}"] = (F.col(c), F.char_length(c) > width)
    total = F.round(F.col("quantity_l") * F.col("price_per_litre"), 2)
    per_table["fuel_sales"]["fuel_sales.total_derived"] = (total, F.abs(total) >= F.lit(10 ** 8))
    return union_all([value_failures(t.get(tab), checks) for tab, checks in per_table.items()])


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    return check_not_null(Tables(spark, root))


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    return check_unique(Tables(spark, root))


def check_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return check_foreign_keys(Tables(spark, root))


def check_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return check_rules(Tables(spark, root))


def check_allowed_job(spark: SparkSession, root: str) -> DataFrame:
    return check_allowed(Tables(spark, root))


def check_patterns_job(spark: SparkSession, root: str) -> DataFrame:
    return check_patterns(Tables(spark, root))


def check_fits_job(spark: SparkSession, root: str) -> DataFrame:
    return check_fits(Tables(spark, root))


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}' AS fk_name, CAST({cc} AS BIGINT) AS value, COUNT(*)::BIGINT AS rows FROM {c} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for c, cc, p, pc in FOREIGN_KEYS)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, {render} AS key_value, COUNT(*)::BIGINT AS rows FROM {tab} "
    f"WHERE {notnull} GROUP BY 2 HAVING COUNT(*) > 1"
    for name, tab, render, notnull in [
        ("rentals_pk", "rentals", "CAST(rental_id AS VARCHAR)", "rental_id IS NOT NULL"),
        ("payments_pk", "payments", "CAST(payment_id AS VARCHAR)", "payment_id IS NOT NULL"),
        ("fuel_sales_pk", "fuel_sales", "CAST(sale_id AS VARCHAR)", "sale_id IS NOT NULL"),
        ("film_actors_pk", "film_actors", "CAST(actor_id AS VARCHAR) || '|' || CAST(film_id AS VARCHAR)",
         "actor_id IS NOT NULL AND film_id IS NOT NULL"),
        ("renters_email", "renters", "lower(trim(email))", "email IS NOT NULL"),
        ("films_title", "films", "lower(trim(title))", "title IS NOT NULL"),
        ("staff_username", "staff", "lower(username)", "username IS NOT NULL"),
        ("stations_name", "stations", "station_name", "station_name IS NOT NULL"),
    ])

CHECK_RULES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule_name, COUNT(*)::BIGINT AS rows, COUNT(*) FILTER (WHERE NOT ({rule}))::BIGINT AS failed FROM {tab}"
    for name, tab, rule in [
        ("price_regular_positive", "fuel_prices", "regular_price > 0"),
        ("price_discount_range", "fuel_prices", "discounted_price > 0 AND discounted_price < regular_price"),
        ("sale_quantity_positive", "fuel_sales", "quantity_l > 0"),
        ("sale_price_positive", "fuel_sales", "price_per_litre > 0"),
        ("sale_total_derived", "fuel_sales", "total_amount = ROUND(quantity_l * price_per_litre, 2)"),
        ("rental_return_after_start", "rentals", "return_date >= rental_date"),
        ("film_year_domain", "films", "release_year BETWEEN 1901 AND 2155"),
        ("film_length_positive", "films", "length > 0"),
        ("staff_hired_since_2000", "staff", "hire_date >= DATE '2000-01-01'"),
        ("station_opened_since_2000", "stations", "opened_date >= DATE '2000-01-01'"),
    ])

CHECK_ALLOWED_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{tab}.{c}' AS check_name, {c} AS value, COUNT(*)::BIGINT AS rows FROM {tab} "
     f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in values)}) GROUP BY {c}"
     for (tab, c), values in ALLOWED_VALUES.items()]
    + ["SELECT 'fuel_sales.fuel_type', fuel_type, COUNT(*)::BIGINT FROM fuel_sales WHERE fuel_type IS NOT NULL "
       "AND fuel_type NOT IN (SELECT fuel_type FROM fuel_prices WHERE fuel_type IS NOT NULL) GROUP BY fuel_type"])

CHECK_PATTERNS_SQL = """
SELECT 'staff_email' AS check_name, COUNT(email)::BIGINT AS checked, COUNT(*) FILTER (WHERE email NOT LIKE '%@%.%')::BIGINT AS failed FROM staff
UNION ALL SELECT 'renters_email', COUNT(email), COUNT(*) FILTER (WHERE email NOT LIKE '%@%.%') FROM renters
UNION ALL SELECT 'station_phone', COUNT(phone), COUNT(*) FILTER (WHERE NOT starts_with(phone, '+')) FROM stations
UNION ALL SELECT 'loyalty_card', COUNT(loyalty_card),
  COUNT(*) FILTER (WHERE NOT regexp_full_match(loyalty_card, 'LCD-[0-9]{10}')) FROM fuel_sales
"""

CHECK_FITS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{tab}.{c}' AS check_name, COUNT({c})::BIGINT AS checked, "
     f"COUNT(*) FILTER (WHERE length({c}) > {w})::BIGINT AS failed FROM {tab}"
     for (tab, c), w in TEXT_WIDTHS.items()]
    + ["SELECT 'fuel_sales.total_derived', COUNT(quantity_l * price_per_litre), "
       "COUNT(*) FILTER (WHERE abs(ROUND(quantity_l * price_per_litre, 2)) >= 100000000) FROM fuel_sales"])

CHECK_NOT_NULL_SQL_TEMPLATE = ("SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*)::BIGINT AS rows, "
                               "COUNT(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS nulls FROM {t}")


def check_not_null_sql() -> str:
    """DuckDB twin of ``check_not_null`` over the declared columns of the twelve tables."""
    return "\nUNION ALL\n".join(CHECK_NOT_NULL_SQL_TEMPLATE.format(t=t, c=f.name)
                                for t in PROJECT_TABLES for f in SCHEMAS[t].fields)


CHECK_NOT_NULL_SQL = check_not_null_sql()
