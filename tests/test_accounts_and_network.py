"""Laws of the renters' extracts, merged accounts and the linked fuel tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.plans.access_jobs import renter_extract
from marquee.plans.fuel_network import build_fuel_network
from marquee.sources.snapshots import published_files, published_table
from marquee.sources.tables import Tables


def test_every_reference_of_the_network_finds_its_parent(spark, sf_small, scratch):
    counts = build_fuel_network(spark, Tables(spark, sf_small), scratch)
    t = {name: published_table(spark, scratch, name) for name in published_files(spark, scratch)}
    assert {r.table_name: r.rows for r in counts.collect()} == {name: df.count() for name, df in t.items()}
    parents = {"region_id": "regions", "fuel_type_id": "fuel_types", "role_id": "employee_roles", "supplier_id": "suppliers",
               "station_id": "stations", "customer_id": "customers", "employee_id": "employees", "delivery_id": "deliveries"}
    for column, parent in parents.items():
        assert t[parent].select(column).distinct().count() == t[parent].count(), parent
        for name, df in t.items():
            if column in df.columns and name != parent:
                assert df.where(F.col(column).isNotNull()).join(t[parent], column, "left_anti").isEmpty(), (name, column)
    assert not any(c in df.columns for df in (t["fuel_sales"], t["fuel_prices"]) for c in ("fuel_type", "loyalty_card"))
    assert not t["fuel_sales"].where("customer_id IS NULL").isEmpty()
    received = spark.read.parquet(f"{scratch}/received_sales/sales").count()
    assert received == t["fuel_sales"].count() + spark.read.parquet(f"{scratch}/rejected_sales").count()
