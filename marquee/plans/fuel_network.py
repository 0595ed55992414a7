"""The fuel network as a database of twelve linked tables.

The received tables name regions, fuels, roles, suppliers and card holders by text. Here each gets a table of its
own and a number, and every row refers to the numbers. Parents are written before children, and all tables become current together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.expressions import LOYALTY_CARD_PATTERN, normalised
from marquee.operators.loading import number_new_ids, resolve_optional_key
from marquee.operators.relational import latest_per_key
from marquee.plans.fuel_loads import load_fuel_sales
from marquee.plans.fuel_supply import load_deliveries
from marquee.session import run_folder
from marquee.sources.snapshots import publish, table_files
from marquee.sources.tables import Tables


def _named(names: DataFrame, id_name: str) -> DataFrame:
    """Distinct names of the only column, numbered from 1 in their order."""
    (name,) = names.columns
    return number_new_ids(names.where(F.col(name).isNotNull()).distinct(), [F.col(name)], id_name, 0)


def build_fuel_network(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Write the twelve tables under ``out`` and publish them there; returns each table's place in the order and its rows.

    Fuels are the same if their names are, without outer spaces and case. Prices, tanks and staff of unknown stations
    are left out. Deliveries and sales are checked as in their own loads; a sale also needs an employee of the network and, if it
    names a card, a card that was given out. ``out/rejected_sales`` holds the sales that fail here, with the reason, and
    the two loads' folders beside it those that fail there.
    """
    written: dict[str, DataFrame] = {}

    def write(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{out}/{name}")
        written[name] = spark.read.parquet(f"{out}/{name}")
        return written[name]

    fuel = normalised("fuel_type").alias("fuel_name")
    at_stations = t.staff.join(t.stations.select("station_id"), "station_id", "left_semi")
    deliveries = load_deliveries(spark, t, f"{out}/received_deliveries")
    sales = load_fuel_sales(spark, t, f"{out}/received_sales")

    regions = write("regions", _named(t.stations.select("region_name"), "region_id"))
    fuels = write("fuel_types", _named(t.fuel_prices.select(fuel).union(t.tanks.select(fuel)), "fuel_type_id"))
    roles = write("employee_roles", _named(t.staff.where("station_id IS NOT NULL").select("role_name"), "role_id"))
    write("suppliers", spark.read.parquet(f"{out}/received_deliveries/suppliers").drop("supplier_key"))
    stations = write("stations", t.stations.join(regions, "region_name", "left").drop("region_name"))
    cards = t.requests.where((F.col("kind") == "member") & F.col("loyalty_card").rlike(LOYALTY_CARD_PATTERN))
    customers = write("customers", _named(cards.select("loyalty_card"), "customer_id"))

    def linked(rows: DataFrame) -> DataFrame:
        """Rows of known stations, with the fuel's id in place of its name."""
        return (rows.withColumn("fuel_name", fuel).join(fuels, "fuel_name").drop("fuel_name", "fuel_type")
                .join(stations.select("station_id"), "station_id", "left_semi"))

    write("station_fuel", linked(t.tanks.select("station_id", "fuel_type")).distinct())
    write("fuel_prices", latest_per_key(linked(t.fuel_prices), ["station_id", "fuel_type_id", "effective_from"], ["price_id"]))
    employees = write("employees", at_stations.join(roles, "role_name", "left").drop("role_name", "store_id")
                      .withColumnRenamed("staff_id", "employee_id"))
    write("deliveries", deliveries.select("delivery_id", "station_id", "supplier_id", "delivered_at"))
    write("delivery_items", linked(deliveries).select("delivery_id", "fuel_type_id", "quantity_l", "unit_cost", "total_cost"))

    by_employees = sales.join(employees.select("employee_id"), "employee_id", "left_semi")
    card = F.col("loyalty_card")
    write("fuel_sales", linked(resolve_optional_key(by_employees, customers, card, card, "customer_id", "customer_id"))
          .drop("loyalty_card"))
    strangers = sales.join(employees.select("employee_id"), "employee_id", "left_anti").withColumn("reason", F.lit("unknown_employee"))
    lost_cards = (by_employees.where(card.isNotNull()).join(customers, "loyalty_card", "left_anti")
                  .withColumn("reason", F.lit("unknown_card")))
    strangers.unionByName(lost_cards).write.parquet(f"{out}/rejected_sales")

    publish(spark, out, {name: table_files(table) for name, table in written.items()})
    # one row per table
    return spark.createDataFrame([(name, i + 1, table.count()) for i, (name, table) in enumerate(written.items())],
                                 "table_name string, load_order int, rows bigint")


def fuel_network_job(spark: SparkSession, root: str) -> DataFrame:
    return build_fuel_network(spark, Tables(spark, root), run_folder(spark, "fuel_network"))


FUEL_NETWORK_SQL = """
WITH known AS (SELECT station_id FROM stations),
card AS (SELECT DISTINCT loyalty_card FROM requests WHERE kind = 'member' AND regexp_full_match(loyalty_card, 'LCD-[0-9]{10}')),
emp AS (SELECT * FROM staff WHERE station_id IN (SELECT station_id FROM known)),
delivered AS (SELECT * FROM deliveries d WHERE station_id IN (SELECT station_id FROM known) AND quantity_l > 0 AND unit_cost > 0
  AND trim(supplier_name) <> '' AND EXISTS (SELECT 1 FROM tanks t WHERE t.station_id = d.station_id AND lower(trim(t.fuel_type)) = lower(trim(d.fuel_type)))),
first AS (SELECT * FROM fuel_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at) = 1),
sold AS (SELECT * FROM first WHERE station_id IN (SELECT station_id FROM known) AND quantity_l > 0 AND price_per_litre > 0
  AND lower(trim(fuel_type)) IN (SELECT lower(trim(fuel_type)) FROM fuel_prices) AND employee_id IN (SELECT staff_id FROM emp)
  AND lower(trim(payment_method)) IN ('cash', 'card', 'mobile', 'loyalty')
  AND (loyalty_card IS NULL OR loyalty_card IN (SELECT loyalty_card FROM card)))
SELECT 'regions' AS table_name, 1 AS load_order, COUNT(DISTINCT region_name)::BIGINT AS rows FROM stations
UNION ALL SELECT 'fuel_types', 2, COUNT(DISTINCT lower(trim(fuel_type))) FROM (SELECT fuel_type FROM fuel_prices UNION ALL SELECT fuel_type FROM tanks)
UNION ALL SELECT 'employee_roles', 3, COUNT(DISTINCT role_name) FROM staff WHERE station_id IS NOT NULL
UNION ALL SELECT 'suppliers', 4, COUNT(DISTINCT lower(trim(supplier_name))) FROM delivered
UNION ALL SELECT 'stations', 5, COUNT(*) FROM stations
UNION ALL SELECT 'customers', 6, COUNT(*) FROM card
UNION ALL SELECT 'station_fuel', 7, COUNT(DISTINCT (station_id, lower(trim(fuel_type)))) FROM tanks WHERE station_id IN (SELECT station_id FROM known)
UNION ALL SELECT 'fuel_prices', 8, COUNT(DISTINCT (station_id, lower(trim(fuel_type)), effective_from)) FROM fuel_prices
  WHERE station_id IN (SELECT station_id FROM known)
UNION ALL SELECT 'employees', 9, COUNT(*) FROM emp
UNION ALL SELECT 'deliveries', 10, COUNT(*) FROM delivered
UNION ALL SELECT 'delivery_items', 11, COUNT(*) FROM delivered
UNION ALL SELECT 'fuel_sales', 12, COUNT(*) FROM sold
"""
