"""Report error paths, sort orders, approximation bounds, re-run laws and upkeep jobs."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.plans import access_jobs, fuel_loads, fuel_reports, rental_reports, upkeep_jobs
from marquee.plans.rental_common import current_rentals
from marquee.sources.tables import SCHEMAS, Tables

from helpers import bag


def test_argument_errors_raise_before_reading(spark, sf_small):
    t = Tables(spark, sf_small)
    with pytest.raises(ValueError):
        rental_reports.quarter_revenue(t.payments, t.rentals, t.inventory, t.films, None)
    with pytest.raises(ValueError):
        rental_reports.in_stock_by_title(t.films, t.inventory, t.rentals, t.renters, None)
    with pytest.raises(ValueError):
        rental_reports.most_popular_by_country(t.rentals, t.renters, t.inventory, t.films, [])
    with pytest.raises(PermissionError):
        access_jobs.staff_columns_extract(t.staff, ["staff_id", "password_hash"])


def test_in_stock_message_row_and_numbering(spark, sf_small):
    t = Tables(spark, sf_small)
    none = rental_reports.in_stock_by_title(t.films, t.inventory, t.rentals, t.renters, "%no such title%").collect()
    assert len(none) == 1 and none[0].row_num == 1 and none[0].inventory_id is None
    assert none[0].film_title == "Film with title matching '%no such title%' was not found in stock."
    rows = rental_reports.in_stock_by_title(t.films, t.inventory, t.rentals, t.renters, "%a%").collect()
    assert sorted(r.row_num for r in rows) == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.row_num)
    keys = [(r.rental_date is None, r.rental_date or dt.datetime.min, r.film_title, r.inventory_id) for r in ordered]
    assert keys == sorted(keys)


def test_unknown_country_gives_no_row(spark, sf_small):
    t = Tables(spark, sf_small)
    top = rental_reports.most_popular_by_country(t.rentals, t.renters, t.inventory, t.films).collect()
    known = top[0].country
    got = rental_reports.most_popular_by_country(t.rentals, t.renters, t.inventory, t.films,
                                                 [known, "Nowhere Land", known.upper() + "x"]).collect()
    assert [r.country for r in got] == [known]


def test_top_k_sorted_and_cut(spark, sf_small):
    t = Tables(spark, sf_small)
    rows = rental_reports.top_rented(t.rentals, t.inventory, t.films, k=7).collect()
    assert len(rows) == 7
    assert [(-r.rental_count, r.title, r.film_id) for r in rows] == sorted((-r.rental_count, r.title, r.film_id)
                                                                           for r in rows)


def test_current_quarter_view_is_registered(spark, sf_small):
    t = Tables(spark, sf_small)
    df = rental_reports.current_quarter_revenue(spark, t.payments, t.rentals, t.inventory, t.films)
    assert spark.catalog.tableExists("current_quarter_revenue")
    assert df.columns == ["category", "total_sales_revenue"]


def test_litre_quantiles_within_one_percent_of_rank(spark, sf_small):
    sales = fuel_loads.valid_fuel_sales(Tables(spark, sf_small))
    got = {r.station_id: r for r in fuel_reports.station_litre_quantiles(sales).collect()}
    per_station: dict[int, list] = {}
    for r in sales.select("station_id", "quantity_l").collect():
        per_station.setdefault(r.station_id, []).append(r.quantity_l)
    for sid, values in per_station.items():
        values.sort()
        n = len(values)
        assert got[sid].sale_count == n
        for q, v in ((0.5, got[sid].median_l), (0.95, got[sid].p95_l)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= max(1, 0.01 * n)


def test_monthly_reach_within_five_percent(spark, sf_small):
    t = Tables(spark, sf_small)
    approx = {(r.store_id, r.month): r for r in rental_reports.store_monthly_reach(t.rentals, t.inventory).collect()}
    exact = (current_rentals(t.rentals).join(t.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
             .groupBy("store_id", F.trunc(F.to_date("rental_date"), "month").alias("month"))
             .agg(F.count_distinct("customer_id").alias("r"), F.count_distinct("film_id").alias("f")).collect())
    ok = sum(abs(approx[(e.store_id, e.month)].renters - e.r) <= 0.05 * e.r
             and abs(approx[(e.store_id, e.month)].films - e.f) <= 0.05 * e.f for e in exact)
    assert ok >= 0.95 * len(exact)


def test_sale_patches_last_wins_and_rejections(spark):
    sales = spark.createDataFrame(
        [(1, 7, "Diesel", 3, None, dt.datetime(2025, 1, 1, 8), 10.0, 2.0, 20.0, "Cash")],
        "sale_id bigint, station_id int, fuel_type string, employee_id int, loyalty_card string, "
        "sale_timestamp timestamp, quantity_l double, price_per_litre double, total_amount double, "
        "payment_method string").select(
        "sale_id", "station_id", "fuel_type", "employee_id", "loyalty_card", "sale_timestamp",
        F.col("quantity_l").cast("decimal(8,3)").alias("quantity_l"),
        F.col("price_per_litre").cast("decimal(6,3)").alias("price_per_litre"),
        F.col("total_amount").cast("decimal(10,2)").alias("total_amount"), "payment_method")
    patches = spark.createDataFrame([(1, 1, "quantity_l", "5.5"), (2, 1, "quantity_l", "4.25"),
                                     (3, 1, "total_amount", "1"), (4, 2, "quantity_l", "1"),
                                     (5, 1, "price_per_litre", "abc")],
                                    "patch_id int, sale_id bigint, column_name string, text_value string")
    table, outcome = fuel_loads.apply_sale_patches(sales, patches)
    row = table.first()
    assert row.quantity_l == pytest.approx(4.25) and float(row.total_amount) == pytest.approx(8.5)
    status = {r.patch_id: r.status for r in outcome.collect()}
    assert status == {1: "applied", 2: "applied", 3: "rejected", 4: "rejected", 5: "rejected"}


def test_sale_requests_resolve_in_order(spark, sf_small):
    t = Tables(spark, sf_small)
    st = t.stations.orderBy("station_id").first()
    emp = (t.staff.where((F.col("station_id") == st.station_id) & F.col("is_active"))
           .orderBy("staff_id").first())
    fuel = t.fuel_prices.where(F.col("station_id") == st.station_id).first().fuel_type
    ts = dt.datetime(2026, 6, 1, 12)
    base = (st.station_name, fuel, emp.first_name, emp.last_name, None, ts, 10.0, 2.5, "Cash")
    reqs = [(1,) + base, (2, "No Such Station") + base[1:], (3, st.station_name, "Kerosene") + base[2:],
            (4,) + base[:2] + ("Nobody", "Here") + base[4:], (5,) + base[:4] + ("LCD-0000000000",) + base[5:]]
    df = spark.createDataFrame(reqs, "request_id int, station_name string, fuel_name string, employee_first string, "
                                     "employee_last string, loyalty_card string, sale_timestamp timestamp, "
                                     "quantity_l double, price_per_litre double, payment_method string")
    df = (df.withColumn("quantity_l", F.col("quantity_l").cast("decimal(8,3)"))
          .withColumn("price_per_litre", F.col("price_per_litre").cast("decimal(6,3)")))
    cards = spark.createDataFrame([("LCD-1111111111",)], "loyalty_card string")
    out = {r.request_id: r for r in
           fuel_loads.record_sale_requests(df, t.stations, t.fuel_prices, t.staff, cards, t.fuel_sales).collect()}
    names = {n.station_name for n in t.stations.where(F.lower(F.trim("station_name")) ==
                                                      st.station_name.strip().lower()).collect()}
    if len(names) == 1:
        assert out[1].status == "recorded" and out[1].message == "recorded"
        assert out[3].message == "unknown fuel: Kerosene"
        assert out[4].message == "nobody of that name works there: Nobody Here"
        assert out[5].message == "unregistered card: LCD-0000000000"
    assert out[2].message == "unknown station: No Such Station"


def test_compact_truncate_and_footprint(spark, sf_small):
    compacted = upkeep_jobs.compact_table_job(spark, sf_small, files=3)
    rentals = Tables(spark, sf_small).rentals
    assert bag(compacted.collect()) == bag(rentals.collect())
    files = compacted.select(F.input_file_name()).distinct().count()
    assert files <= 3
    empty = upkeep_jobs.truncate_table_job(spark, sf_small)
    assert empty.count() == 0 and empty.schema == rentals.schema
    fp = {r.table_name: r for r in upkeep_jobs.table_footprint_job(spark, sf_small).collect()}
    assert fp["rentals"].rows == rentals.count() and fp["rentals"].files >= 1
    assert fp["rentals"].bytes == sum(os.path.getsize(p) for p in glob.glob(f"{sf_small}/rentals.parquet*")
                                      if os.path.isfile(p))


def test_create_tables_is_rerunnable(spark, sf_small, scratch):
    declarations = Tables(spark, sf_small).ddl_log.where("action = 'COLUMN'")
    first = upkeep_jobs.create_declared_tables(spark, declarations, scratch)
    second = upkeep_jobs.create_declared_tables(spark, declarations, scratch)
    assert bag(first.collect()) == bag(second.collect())
    tables = {(r.namespace, r.table_name) for r in first.where("created").collect()}
    assert tables and all(spark.catalog.tableExists(f"{namespace}.{table}") for namespace, table in tables)


def test_stock_balance_matches_running_sum(spark):
    t0 = dt.datetime(2025, 1, 6)
    sales = spark.createDataFrame(
        [(i, 1, "Diesel", t0 + dt.timedelta(hours=h), Decimal(q)) for i, (h, q) in
         enumerate([(1, "30"), (5, "50"), (30, "40"), (30, "1"), (200, "20")])] +
        [(99, 2, "LPG", t0 + dt.timedelta(hours=2), Decimal("5"))],
        "sale_id bigint, station_id int, fuel_type string, sale_timestamp timestamp, quantity_l decimal(8,3)")
    deliveries = spark.createDataFrame([(1, "Diesel", t0 + dt.timedelta(hours=30), Decimal("100"))],
                                       "station_id int, fuel_type string, delivered_at timestamp, quantity_l decimal(8,3)")
    tanks = spark.createDataFrame([(1, "Diesel", Decimal("150"), Decimal("60")), (2, "LPG", Decimal("10"), Decimal("1"))],
                                  "station_id int, fuel_type string, capacity_l decimal(18,3), opening_l decimal(18,3)")
    got = [(r.station_id, r.move, float(r.stock_l), r.out_of_bounds) for r in
           fuel_reports.stock_balance(sales, deliveries, tanks).orderBy("station_id", "moment", "move", "sale_id").collect()]
    # at one instant the delivery counts before the sales
    # opening 60: -30, -50 (dry), +100 delivered, then -40 and -1 at the same instant, -20 a week later
    assert got == [(1, "sale", 30.0, False), (1, "sale", -20.0, True), (1, "delivery", 80.0, False),
                   (1, "sale", 40.0, False), (1, "sale", 39.0, False), (1, "sale", 19.0, False),
                   (2, "sale", -4.0, True)]


def test_empty_quarter_no_rows_and_extract_is_one_renter(spark, sf_small):
    t = Tables(spark, sf_small)
    assert rental_reports.quarter_revenue(t.payments, t.rentals, t.inventory, t.films, dt.date(1990, 2, 1)).count() == 0
    rows = access_jobs.renter_extract(t.renters, t.rentals, t.payments).collect()
    assert rows and len({r.customer_id for r in rows}) == 1
    assert access_jobs.renter_extract(t.renters, t.rentals, t.payments, "client_nobody_here").count() == 0


def test_in_stock_never_rented_copy_has_null_renter(spark):
    d = dt.datetime(2020, 1, 1)
    films = spark.createDataFrame([(1, "HARBOR LIGHTS", None, 2000, "English ", 3, Decimal("1.00"), 90, Decimal("9.99"),
                                    "G", ["Drama"], d)], SCHEMAS["films"])
    inventory = spark.createDataFrame([(10, 1, 1, d), (11, 1, 1, d), (12, 1, 1, d)], SCHEMAS["inventory"])
    rentals = spark.createDataFrame([(1, d, 10, 7, d + dt.timedelta(days=2), 1, d + dt.timedelta(days=2)),
                                     (2, d, 11, 7, None, 1, d)], SCHEMAS["rentals"])
    renters = spark.createDataFrame([(7, 1, "Ann", "Lee", None, None, True, d.date(), d)], SCHEMAS["renters"])
    got = sorted(rental_reports.in_stock_by_title(films, inventory, rentals, renters).collect(), key=lambda r: r.row_num)
    assert [(r.row_num, r.inventory_id, r.customer_name, r.language) for r in got] == \
        [(1, 10, "Ann Lee", "English"), (2, 12, None, "English")]
