"""Requests from counters and the statement log, on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from marquee.plans import access_jobs, fuel_loads, fuel_reports, upkeep_jobs
from marquee.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 12, 1)


def at(day):
    return DAY + dt.timedelta(days=day)


def test_stored_sale_requests_and_corrections_write_sales(spark, sf_small):
    for job in (fuel_loads.fuel_sale_requests_job, fuel_loads.sale_patches_job):
        outcomes = job(spark, sf_small)
        folder = outcomes.inputFiles()[0].rsplit("/outcomes/", 1)[0]
        sales = spark.read.parquet(f"{folder}/sales")
        assert sales.count() > 0
        assert sales.where("quantity_l <= 0 OR price_per_litre <= 0 OR total_amount <> round(quantity_l * price_per_litre, 2) "
                           "OR payment_method NOT IN ('Cash', 'Card', 'Mobile', 'Loyalty')").count() == 0


def test_stock_balance_pools_the_tanks_of_a_fuel(spark, sf_small):
    balance = fuel_reports.stock_balance_job(spark, sf_small)
    assert balance.count() > 0
    assert balance.select("station_id", "fuel_type", "capacity_l").distinct().groupBy("station_id", "fuel_type").count() \
        .where("count > 1").count() == 0


def log_rows(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows, 1)], SCHEMAS["ddl_log"])


def test_granted_again_is_held_and_deep_groups_pass_privileges_on(spark, scratch):
    rows = [("GRANT", "g40", None, "films", "SELECT", None, None, None, None),
            ("REVOKE", "g40", None, "films", "SELECT", None, None, None, None),
            ("GRANT", "g40", None, "films", "SELECT", None, None, None, None),
            ("GRANT", "g40", None, "staff", "SELECT", None, None, None, None),
            ("REVOKE", "g40", None, "staff", "SELECT", None, None, None, None)]
    rows += [("MEMBER", f"g{i}", f"g{i + 1}", None, None, None, None, None, None) for i in range(40)]
    log_rows(spark, rows).write.parquet(f"{scratch}/ddl_log.parquet")
    held = access_jobs.effective_privileges_job(spark, scratch).collect()
    assert {(r.role, r.table_name) for r in held} == {(f"g{i}", "films") for i in range(41)}


def test_declared_tables_take_the_last_type_and_refuse_unknown_ones(spark, scratch):
    def column(table, name, kind, text=None):
        return ("COLUMN", None, None, table, None, "declared_shop", name, kind, text)

    log = log_rows(spark, [column("items", "id", "BIGINT"), column("items", " PRICE ", "TEXT"),
                           column("items", "tags", "TEXT[]", "the item's tags"), column("items", "price", "NUMERIC(6,3)"),
                           column("items", "price", None, "a price without a new type"),
                           column("drafts", "value", "MONEY")])
    for _ in range(2):
        rows = upkeep_jobs.create_declared_tables(spark, log, scratch).collect()
        assert {(r.table_name, r.column_name, r.data_type, r.created) for r in rows} == {
            ("items", "id", "BIGINT", True), ("items", "price", "DECIMAL(6,3)", True),
            ("items", "tags", "ARRAY<STRING>", True), ("drafts", "value", None, False)}
        assert spark.table("declared_shop.items").columns == ["id", "price", "tags"]
        assert not spark.catalog.tableExists("declared_shop.drafts")
