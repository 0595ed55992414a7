"""Declared schemas and readers for the rental, fuel and sales-history tables.

Tables are read with their declared ``StructType`` rather than an inferred one, so a feed
whose files drift in type fails loudly at the scan instead of deep inside a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.session import apply_settings
from marquee.sources.snapshots import published_files


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, SH = T.StringType(), T.IntegerType(), T.LongType(), T.ShortType()
B, D, TS, NTZ, DBL = T.BooleanType(), T.DateType(), T.TimestampType(), T.TimestampNTZType(), T.DoubleType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


SCHEMAS: dict[str, T.StructType] = {
    # rental store
    "stores": _schema(("store_id", I), ("manager_staff_id", I), ("address", S), ("address2", S),
                      ("city", S), ("country", S), ("last_update", NTZ)),
    "staff": _schema(("staff_id", I), ("first_name", S), ("last_name", S), ("email", S),
                     ("store_id", I), ("station_id", I), ("role_name", S), ("is_active", B),
                     ("hire_date", D), ("username", S), ("password_hash", S), ("last_update", NTZ)),
    "films": _schema(("film_id", L), ("title", S), ("description", S), ("release_year", I),
                     ("language", S), ("rental_duration", SH), ("rental_rate", dec(4, 2)),
                     ("length", SH), ("replacement_cost", dec(5, 2)), ("rating", S),
                     ("categories", T.ArrayType(S)), ("last_update", NTZ)),
    "actors": _schema(("actor_id", L), ("first_name", S), ("last_name", S), ("last_update", NTZ)),
    "film_actors": _schema(("actor_id", L), ("film_id", L), ("last_update", NTZ)),
    "inventory": _schema(("inventory_id", L), ("film_id", L), ("store_id", I), ("last_update", NTZ)),
    "renters": _schema(("customer_id", L), ("store_id", I), ("first_name", S), ("last_name", S),
                       ("email", S), ("country", S), ("activebool", B), ("create_date", D),
                       ("last_update", NTZ)),
    "rentals": _schema(("rental_id", L), ("rental_date", NTZ), ("inventory_id", L),
                       ("customer_id", L), ("return_date", NTZ), ("staff_id", I), ("last_update", NTZ)),
    "payments": _schema(("payment_id", L), ("customer_id", L), ("staff_id", I), ("rental_id", L),
                        ("amount", dec(5, 2)), ("payment_date", NTZ)),
    # fuel network
    "stations": _schema(("station_id", I), ("station_name", S), ("address", S), ("city", S),
                        ("region_name", S), ("phone", S), ("station_status", S), ("opened_date", D)),
    "fuel_prices": _schema(("price_id", L), ("station_id", I), ("fuel_type", S),
                           ("regular_price", dec(6, 3)), ("discounted_price", dec(6, 3)),
                           ("effective_from", TS)),
    "fuel_sales": _schema(("sale_id", L), ("station_id", I), ("fuel_type", S), ("employee_id", I),
                          ("loyalty_card", S), ("sale_timestamp", TS), ("received_at", TS),
                          ("quantity_l", dec(8, 3)), ("price_per_litre", dec(6, 3)),
                          ("total_amount", dec(10, 2)), ("payment_method", S)),
    "tanks": _schema(("tank_id", L), ("station_id", I), ("fuel_type", S), ("capacity_l", dec(10, 2)),
                     ("opening_stock_l", dec(10, 2))),
    "deliveries": _schema(("delivery_id", L), ("station_id", I), ("fuel_type", S), ("supplier_name", S),
                          ("delivered_at", TS), ("quantity_l", dec(10, 2)), ("unit_cost", dec(6, 3))),
    # what counters and stations asked for; each kind of request fills its own columns
    "requests": _schema(("request_id", L), ("kind", S), ("title", S), ("store_id", I), ("customer_id", L),
                        ("staff_id", I), ("rental_date", NTZ), ("return_date", NTZ), ("station_name", S),
                        ("fuel_name", S), ("employee_first", S), ("employee_last", S), ("loyalty_card", S),
                        ("sale_timestamp", TS), ("quantity_l", dec(8, 3)), ("price_per_litre", dec(6, 3)),
                        ("payment_method", S), ("sale_id", L), ("column_name", S), ("text_value", S)),
    # statements run on the database: declared columns, memberships, grants and revokes
    "ddl_log": _schema(("entry_id", L), ("action", S), ("role_name", S), ("group_role", S), ("table_name", S),
                       ("privilege", S), ("namespace", S), ("column_name", S), ("declared_type", S),
                       ("description", S)),
    # sales history (star schema)
    "region": _schema(("r_regionkey", I), ("r_name", S)),
    "nation": _schema(("n_nationkey", I), ("n_name", S), ("n_regionkey", I)),
    "customer": _schema(("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", DBL),
                        ("c_mktsegment", S)),
    "supplier": _schema(("s_suppkey", L), ("s_name", S), ("s_nationkey", I), ("s_acctbal", DBL)),
    "part": _schema(("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I),
                    ("p_retailprice", DBL)),
    "orders": _schema(("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", DBL),
                      ("o_orderdate", NTZ), ("o_orderpriority", S)),
    "lineitem": _schema(("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
                        ("l_quantity", DBL), ("l_extendedprice", DBL), ("l_discount", DBL),
                        ("l_tax", DBL), ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", NTZ)),
}

RENTAL_TABLES = ("stores", "staff", "films", "actors", "film_actors", "inventory", "renters",
                 "rentals", "payments")
FUEL_TABLES = ("stations", "fuel_prices", "fuel_sales")
# the twelve tables of both domains, in the order reports list them
PROJECT_TABLES = ("stores", "staff", "stations", "fuel_prices", "fuel_sales", "films", "actors",
                  "film_actors", "inventory", "renters", "rentals", "payments")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).rentals`` reads ``rentals`` on first use.

    Tables published under ``root`` (see `marquee.sources.snapshots`) are read as they were when the accessor was made,
    the others from ``<root>/<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, root: str):
        apply_settings(spark)
        self.spark, self.root, self._cache = spark, root, {}
        self._published = published_files(spark, root)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            if name in self._published:
                self._cache[name] = self.spark.read.schema(SCHEMAS[name]).parquet(*self._published[name])
            else:
                self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def series(spark: SparkSession, first: int, last: int, name: str = "x") -> DataFrame:
    """Integers ``first`` to ``last``, both ends included, as column ``name``."""
    return spark.range(first, last + 1).withColumnRenamed("id", name)
