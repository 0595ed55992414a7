"""Fuel-network loads: clean the point-of-sale feed, validate every received row, record
sales given by names, and apply text patches to editable sale columns.

The feed holds resends (same sale, later ``received_at``), stray spellings of fuel and
payment names and rule breakers. One sale is kept per ``sale_id`` (its first arrival,
via a ``min_by`` aggregate), names are mapped to their canonical spelling, the total is
recomputed, and rows are split into valid sales and rejected rows that name every
broken rule. Dimension lookups are joins against small tables (stations, staff, the
fuel names), which adaptive execution broadcasts after measuring them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.expressions import (LOYALTY_CARD_PATTERN, PAYMENT_METHODS, canonical_choice,
                                           failed_rules, normalised)
from marquee.operators.loading import number_new_ids
from marquee.operators.relational import latest_per_key
from marquee.session import run_folder
from marquee.sources.tables import Tables

def derived_total(quantity: str | Column = "quantity_l", price: str | Column = "price_per_litre") -> Column:
    """quantity x price rounded half away from zero to cents."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return F.round(q * p, 2)


def fuel_names(fuel_prices: DataFrame) -> DataFrame:
    """(fuel_key, fuel_name): the canonical fuel names of the price list by natural key."""
    return (fuel_prices.select(normalised("fuel_type").alias("fuel_key"), F.col("fuel_type"))
            .groupBy("fuel_key").agg(F.min("fuel_type").alias("fuel_name")))


def annotate_sales(sales: DataFrame, stations: DataFrame, staff: DataFrame,
                   fuel_prices: DataFrame) -> DataFrame:
    """Add canonical names, the recomputed total and the ordered list of broken rules."""
    st = stations.select(F.col("station_id").alias("_st")).distinct()
    emp = staff.select(F.col("staff_id").alias("_emp")).distinct()
    q, p = F.col("quantity_l"), F.col("price_per_litre")
    total = derived_total()
    joined = (sales.withColumn("fuel_key", normalised("fuel_type"))
              .join(fuel_names(fuel_prices), "fuel_key", "left")
              .join(st, F.col("station_id") == F.col("_st"), "left")
              .join(emp, F.col("employee_id") == F.col("_emp"), "left")
              .withColumn("method_name", canonical_choice("payment_method", PAYMENT_METHODS))
              .withColumn("derived_total", total.try_cast("decimal(10,2)")))
    rules = [
        ("unknown_station", F.col("_st").isNull()),
        ("unknown_fuel", F.col("fuel_name").isNull()),
        ("no_employee", F.col("_emp").isNull()),
        ("bad_quantity", q.isNull() | (q <= 0)),
        ("bad_price", p.isNull() | (p <= 0)),
        ("bad_method", F.col("method_name").isNull()),
        ("bad_card", F.col("loyalty_card").isNotNull() & ~F.col("loyalty_card").rlike(LOYALTY_CARD_PATTERN)),
        ("total_overflow", total.isNotNull() & F.col("derived_total").isNull()),
    ]
    return joined.withColumn("failed", failed_rules(rules)).drop("_st", "_emp", "fuel_key")


def _as_sale(df: DataFrame) -> DataFrame:
    return df.select("sale_id", "station_id", F.col("fuel_name").alias("fuel_type"), "employee_id",
                     "loyalty_card", "sale_timestamp", "quantity_l", "price_per_litre",
                     F.col("derived_total").alias("total_amount"), F.col("method_name").alias("payment_method"))


def first_arrivals(fuel_sales: DataFrame) -> DataFrame:
    """One row per sale: its first arrival (least ``received_at``)."""
    return latest_per_key(fuel_sales, ["sale_id"], ["received_at"], earliest=True)


def checked_fuel_sales(fuel_sales: DataFrame, stations: DataFrame, staff: DataFrame,
                       fuel_prices: DataFrame) -> DataFrame:
    """Each sale's first arrival with canonical names, derived total and broken rules."""
    return annotate_sales(first_arrivals(fuel_sales), stations, staff, fuel_prices)


def split_checked(checked: DataFrame, feed_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(valid sales, rejected rows as received with their rules)."""
    valid = _as_sale(checked.where(F.size("failed") == 0))
    rejected = checked.where(F.size("failed") > 0).select(*feed_columns, "failed")
    return valid, rejected


def clean_fuel_sales(fuel_sales: DataFrame, stations: DataFrame, staff: DataFrame,
                     fuel_prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid sales, rejected sales) with one candidate per sale: its first arrival."""
    return split_checked(checked_fuel_sales(fuel_sales, stations, staff, fuel_prices), fuel_sales.columns)


def valid_fuel_sales(t: Tables) -> DataFrame:
    """The valid sales of the feed stored under ``t`` (lazy; nothing is written)."""
    return clean_fuel_sales(t.fuel_sales, t.stations, t.staff, t.fuel_prices)[0]


def load_fuel_sales(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Write valid sales to ``out/sales`` and rejects to ``out/rejected``; return the sales.

    The checked rows are written once and read back for both, so a lost executor costs no second check."""
    checked_fuel_sales(t.fuel_sales, t.stations, t.staff, t.fuel_prices).write.mode("overwrite").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    valid, rejected = split_checked(checked, t.fuel_sales.columns)
    valid.write.mode("overwrite").parquet(f"{out}/sales")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/sales")


def fuel_sales_load_job(spark: SparkSession, root: str) -> DataFrame:
    return load_fuel_sales(spark, Tables(spark, root), run_folder(spark, "fuel_sales_load"))


_FUEL_CLEAN_SQL = """
WITH first AS (SELECT * FROM fuel_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at) = 1),
names AS (SELECT lower(trim(fuel_type)) AS k, min(fuel_type) AS fuel_name FROM fuel_prices GROUP BY 1),
a AS (
  SELECT f.*, n.fuel_name,
         CASE lower(trim(f.payment_method)) WHEN 'cash' THEN 'Cash' WHEN 'card' THEN 'Card'
              WHEN 'mobile' THEN 'Mobile' WHEN 'loyalty' THEN 'Loyalty' END AS method_name,
         CAST(ROUND(f.quantity_l * f.price_per_litre, 2) AS DECIMAL(10,2)) AS derived_total,
         f.station_id IN (SELECT station_id FROM stations) AS st_ok,
         f.employee_id IN (SELECT staff_id FROM staff) AS emp_ok
  FROM first f LEFT JOIN names n ON n.k = lower(trim(f.fuel_type))),
valid AS (
  SELECT sale_id, station_id, fuel_name AS fuel_type, employee_id, loyalty_card, sale_timestamp,
         quantity_l, price_per_litre, derived_total AS total_amount, method_name AS payment_method
  FROM a WHERE st_ok AND fuel_name IS NOT NULL AND coalesce(emp_ok, false) AND quantity_l > 0
    AND price_per_litre > 0 AND method_name IS NOT NULL
    AND (loyalty_card IS NULL OR regexp_full_match(loyalty_card, 'LCD-[0-9]{10}')))
"""

FUEL_SALES_LOAD_SQL = _FUEL_CLEAN_SQL + "SELECT * FROM valid"


# ---------------------------------------------------------------- validate_fuel_sales
VALIDATION_RULES = ["resend", "unknown_station", "unknown_fuel", "no_employee", "bad_quantity", "bad_price",
                    "bad_method", "bad_card", "total_mismatch"]


def validated_rows(fuel_sales: DataFrame, stations: DataFrame, staff: DataFrame,
                   fuel_prices: DataFrame) -> DataFrame:
    """Every stored row, as received, with ``failed`` (broken rules in reporting order) and
    ``valid``. A row is valid when it breaks nothing or only ``total_mismatch`` (the load
    recomputes totals); the valid rows are exactly the sales the load keeps."""
    firsts = fuel_sales.groupBy("sale_id").agg(F.min("received_at").alias("_first"))
    annotated = annotate_sales(fuel_sales.join(firsts, "sale_id"), stations, staff, fuel_prices)
    mismatch = F.col("total_amount") != derived_total()
    failed = F.concat(F.array(F.when(F.col("received_at") > F.col("_first"), F.lit("resend"))),
                      F.col("failed"),
                      F.array(F.when(mismatch, F.lit("total_mismatch"))))
    out = annotated.withColumn("failed", F.filter(failed, lambda x: x.isNotNull()))
    only_mismatch = F.filter("failed", lambda x: x != F.lit("total_mismatch"))
    return out.select(*fuel_sales.columns, "failed", (F.size(only_mismatch) == 0).alias("valid"))


def validate_fuel_sales(fuel_sales: DataFrame, stations: DataFrame, staff: DataFrame,
                        fuel_prices: DataFrame) -> DataFrame:
    """(sale_id, received_at, failed, valid) for every stored row."""
    return validated_rows(fuel_sales, stations, staff, fuel_prices).select("sale_id", "received_at", "failed", "valid")


def validate_fuel_sales_to(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Write valid rows, rejected rows with their rules, the per-row verdicts and a count
    per rule; the annotated rows are written once and read back for the others."""
    validated_rows(t.fuel_sales, t.stations, t.staff, t.fuel_prices).write.mode("overwrite").parquet(f"{out}/annotated")
    rows = spark.read.parquet(f"{out}/annotated")
    rows.select("sale_id", "received_at", "failed", "valid").write.mode("overwrite").parquet(f"{out}/checked")
    rows.where("valid").drop("failed", "valid").write.mode("overwrite").parquet(f"{out}/valid")
    rows.where(~F.col("valid")).drop("valid").write.mode("overwrite").parquet(f"{out}/rejected")
    (rows.select(F.explode("failed").alias("rule")).groupBy("rule").count()
     .write.mode("overwrite").parquet(f"{out}/rule_counts"))
    return spark.read.parquet(f"{out}/checked")


def validate_fuel_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_fuel_sales_to(spark, Tables(spark, root), run_folder(spark, "validate_fuel_sales"))


VALIDATE_FUEL_SALES_SQL = """
WITH names AS (SELECT DISTINCT lower(trim(fuel_type)) AS k FROM fuel_prices),
a AS (
  SELECT f.sale_id, f.received_at,
    list_filter([
      CASE WHEN f.received_at > min(f.received_at) OVER (PARTITION BY f.sale_id) THEN 'resend' END,
      CASE WHEN f.station_id NOT IN (SELECT station_id FROM stations) THEN 'unknown_station' END,
      CASE WHEN lower(trim(f.fuel_type)) NOT IN (SELECT k FROM names) THEN 'unknown_fuel' END,
      CASE WHEN f.employee_id IS NULL OR f.employee_id NOT IN (SELECT staff_id FROM staff) THEN 'no_employee' END,
      CASE WHEN f.quantity_l IS NULL OR f.quantity_l <= 0 THEN 'bad_quantity' END,
      CASE WHEN f.price_per_litre IS NULL OR f.price_per_litre <= 0 THEN 'bad_price' END,
      CASE WHEN lower(trim(f.payment_method)) NOT IN ('cash', 'card', 'mobile', 'loyalty') THEN 'bad_method' END,
      CASE WHEN f.loyalty_card IS NOT NULL AND NOT regexp_full_match(f.loyalty_card, 'LCD-[0-9]{10}') THEN 'bad_card' END,
      CASE WHEN f.total_amount <> ROUND(f.quantity_l * f.price_per_litre, 2) THEN 'total_mismatch' END
    ], lambda x: x IS NOT NULL) AS failed
  FROM fuel_sales f)
SELECT sale_id, received_at, failed, len(list_filter(failed, lambda x: x <> 'total_mismatch')) = 0 AS valid FROM a
"""


# ---------------------------------------------------------------- fuel_sale_requests
def _unique_match(lookup: DataFrame, key_cols: list[str], value: str, alias: str) -> DataFrame:
    """Per key: the value when exactly one lookup row matches, and how many matched."""
    return (lookup.groupBy(*key_cols)
            .agg(F.min(value).alias(alias), F.count(F.lit(1)).alias(f"{alias}_n")))


def record_sale_requests(requests: DataFrame, stations: DataFrame, fuel_prices: DataFrame,
                         staff: DataFrame, known_cards: DataFrame, existing_sales: DataFrame) -> DataFrame:
    """Resolve sales given by names, in order: station, fuel (one on the station's price list), active employee at
    that station, optional loyalty card (exact). The first failing lookup rejects the request
    with a message; an ambiguous name is a failure too, and so are litres or prices that aren't above
    zero and unknown payment methods. Accepted requests get new sale ids after the largest existing
    one and a recomputed total; with their details they are complete sales.
    """
    st = _unique_match(stations.select(normalised("station_name").alias("_sk"), "station_id"),
                       ["_sk"], "station_id", "_station")
    fu = fuel_names(fuel_prices).select(F.col("fuel_key").alias("_fk"), F.col("fuel_name").alias("_canon"))
    emp = _unique_match(staff.where(F.col("is_active"))
                        .select(normalised("first_name").alias("_ef"), normalised("last_name").alias("_el"),
                                F.col("station_id").alias("_station"), "staff_id"),
                        ["_ef", "_el", "_station"], "staff_id", "_emp")
    cards = known_cards.select(F.col("loyalty_card").alias("_card")).distinct()
    sold = fuel_prices.select(F.col("station_id").alias("_station"), normalised("fuel_type").alias("_fk"),
                              F.lit(True).alias("_sold")).distinct()
    r = (requests.withColumn("_sk", normalised("station_name"))
         .withColumn("_fk", normalised("fuel_name"))
         .withColumn("_ef", normalised("employee_first")).withColumn("_el", normalised("employee_last"))
         .join(st, "_sk", "left")
         .withColumn("_station", F.when(F.col("_station_n") == 1, F.col("_station")))
         .join(fu, "_fk", "left").join(sold, ["_station", "_fk"], "left")
         .join(emp, ["_ef", "_el", "_station"], "left")
         .withColumn("_emp", F.when(F.col("_emp_n") == 1, F.col("_emp")))
         .join(cards, F.col("loyalty_card") == F.col("_card"), "left"))
    names = F.concat_ws(" ", "employee_first", "employee_last")
    err = (F.when(F.col("_station").isNull(), F.concat(F.lit("unknown station: "), F.coalesce("station_name", F.lit("none given"))))
           .when(F.col("_canon").isNull(), F.concat(F.lit("unknown fuel: "), F.coalesce("fuel_name", F.lit("none given"))))
           .when(F.col("_sold").isNull(), F.concat(F.lit("not sold at this station: "), F.col("_canon")))
           .when(F.col("_emp").isNull(), F.concat(F.lit("nobody of that name works there: "), names))
           .when(F.col("loyalty_card").isNotNull() & F.col("_card").isNull(),
                 F.concat(F.lit("unregistered card: "), F.col("loyalty_card")))
           .when(~F.coalesce(F.col("quantity_l") > 0, F.lit(False)), "litres must be above zero")
           .when(~F.coalesce(F.col("price_per_litre") > 0, F.lit(False)), "the price must be above zero")
           .when(~F.coalesce(F.col("payment_method").isin(list(PAYMENT_METHODS)), F.lit(False)), "unknown payment method"))
    checked = r.withColumn("error", err)
    accepted = checked.where(F.col("error").isNull())
    base = existing_sales.select(F.max("sale_id")).scalar()
    numbered = number_new_ids(accepted, [F.col("request_id")], "sale_id", base)
    total = derived_total().cast("decimal(10,2)")
    details = ["loyalty_card", "sale_timestamp", "quantity_l", "price_per_litre", "payment_method"]
    ok = numbered.select(
        "request_id", F.lit("recorded").alias("status"), "sale_id",
        F.col("_station").alias("station_id"), F.col("_canon").alias("fuel_type"), F.col("_emp").alias("employee_id"),
        total.alias("total_amount"), *details, F.lit("recorded").alias("message"))
    bad = checked.where(F.col("error").isNotNull()).select(
        "request_id", F.lit("rejected").alias("status"), F.lit(None).cast("bigint").alias("sale_id"),
        F.lit(None).cast("int").alias("station_id"), F.lit(None).cast("string").alias("fuel_type"),
        F.lit(None).cast("int").alias("employee_id"), F.lit(None).cast("decimal(10,2)").alias("total_amount"),
        *details, F.col("error").alias("message"))
    return ok.unionByName(bad)


def fuel_sale_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Record the sales that stations gave by name, with the cards of enrolled members: write the new sales and
    each request's outcome to a new folder, and return the outcomes."""
    t, out = Tables(spark, root), run_folder(spark, "fuel_sale_requests")
    members = t.requests.where((F.col("kind") == "member") & F.col("loyalty_card").isNotNull())
    given = t.requests.where(F.col("kind") == "sale").select(
        "request_id", "station_name", "fuel_name", "employee_first", "employee_last", "loyalty_card", "sale_timestamp",
        "quantity_l", "price_per_litre", "payment_method")
    (record_sale_requests(given, t.stations, t.fuel_prices, t.staff, members, t.fuel_sales)
     .write.parquet(f"{out}/outcomes"))
    outcomes = spark.read.parquet(f"{out}/outcomes")
    (outcomes.where(F.col("status") == "recorded")
     .select("sale_id", "station_id", "fuel_type", "employee_id", "loyalty_card", "sale_timestamp", "quantity_l",
             "price_per_litre", "total_amount", "payment_method").write.parquet(f"{out}/sales"))
    return outcomes


# ---------------------------------------------------------------- sale_patches
# columns a patch may change, with the type its text is cast to
PATCHABLE_COLUMNS = {
    "payment_method": "string",
    "quantity_l": "decimal(8,3)",
    "price_per_litre": "decimal(6,3)",
    "sale_timestamp": "timestamp",
}


def apply_sale_patches(sales: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply text patches (patch_id, sale_id, column_name, text_value) to sales.

    A patch is rejected when its column is not editable, its sale is unknown, its text is missing or
    does not cast to the column's type, or the value breaks a rule for sales. For each sale and column the patch with the
    greatest patch_id wins. The total is recomputed for patched sales. Returns
    (new sales table, one outcome row per patch with a message).
    """
    known = sales.select(F.col("sale_id").alias("_known")).distinct()
    typed = None
    for name, dtype in PATCHABLE_COLUMNS.items():
        cast = F.trim("text_value").try_cast(dtype).cast("string")
        typed = (F.when(F.col("column_name") == name, cast) if typed is None
                 else typed.when(F.col("column_name") == name, cast))
    out_of_range = (F.when(F.col("column_name") == "payment_method", ~F.col("_typed").isin(list(PAYMENT_METHODS)))
                    .when(F.col("column_name").isin("quantity_l", "price_per_litre"), F.col("_typed").try_cast("double") <= 0))
    err = (F.when(~F.coalesce(F.col("column_name").isin(list(PATCHABLE_COLUMNS)), F.lit(False)),
                  F.concat(F.lit("this column stays as it is; these may change: "), F.lit(", ".join(PATCHABLE_COLUMNS))))
           .when(F.col("_known").isNull(), "there is no such sale")
           .when(F.col("_typed").isNull(), "the value is missing or of another type")
           .when(out_of_range, "the value breaks a rule for sales"))
    p = (patches.join(known, F.col("sale_id") == F.col("_known"), "left")
         .withColumn("_typed", typed).withColumn("error", err))
    outcome = p.select(
        "patch_id", "sale_id", "column_name", "text_value",
        F.when(F.col("error").isNull(), "applied").otherwise("rejected").alias("status"),
        F.coalesce("error", F.lit("applied")).alias("message"))
    last = (p.where(F.col("error").isNull())
            .withColumn("_c", F.concat(F.lit("_p_"), F.col("column_name")))
            .groupBy(F.col("sale_id").alias("_sid"))
            .pivot("_c", [f"_p_{c}" for c in PATCHABLE_COLUMNS])
            .agg(F.max_by(F.struct(F.lit(True).alias("set"), F.col("_typed").alias("v")), F.col("patch_id"))))
    patched = sales.join(last, sales["sale_id"] == last["_sid"], "left")
    cols = []
    for c in sales.columns:
        if c in PATCHABLE_COLUMNS:
            cols.append(F.when(F.col(f"_p_{c}.set"), F.col(f"_p_{c}.v").cast(PATCHABLE_COLUMNS[c]))
                        .otherwise(sales[c]).alias(c))
        else:
            cols.append(sales[c])
    out = patched.select(*cols)
    out = out.withColumn("total_amount", derived_total().try_cast("decimal(10,2)")).select(*sales.columns)
    return out, outcome


def sale_patches_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply the corrections asked for to the valid sales: write the corrected sales and each correction's outcome
    to a new folder, and return the outcomes."""
    t, out = Tables(spark, root), run_folder(spark, "sale_patches")
    patches = t.requests.where(F.col("kind") == "change").select(
        F.col("request_id").alias("patch_id"), "sale_id", "column_name", "text_value")
    sales, outcomes = apply_sale_patches(valid_fuel_sales(t), patches)
    sales.write.parquet(f"{out}/sales")
    outcomes.write.parquet(f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes")
