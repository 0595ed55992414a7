"""Fuel supply and renter reports on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from marquee.plans.fuel_supply import fuel_demand_forecast, fuel_margin, load_deliveries
from marquee.plans.renter_reports import rented_together
from marquee.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 3, 2)  # a Monday


def sale(sale_id, day, litres, price="2.000", station=1):
    at = DAY + dt.timedelta(days=day)
    return (sale_id, station, "Diesel", 1, None, at, at, D(litres), D(price), D("1.00"), "Cash")


def test_margin_draws_on_opening_stock_then_deliveries(spark):
    sales = spark.createDataFrame([sale(1, 0, "60"), sale(2, 1, "50"), sale(3, 2, "90"), sale(4, 40, "100")],
                                  SCHEMAS["fuel_sales"])
    tanks = spark.createDataFrame([(1, 1, "diesel ", D("500"), D("40")), (2, 1, "DIESEL", D("500"), D("30"))],
                                  SCHEMAS["tanks"])
    deliveries = spark.createDataFrame([
        (1, 1, " Diesel", "a", DAY + dt.timedelta(days=9), D("100"), D("1.000")),
        (2, 1, "Diesel", "a", DAY + dt.timedelta(days=9), D("50"), D("1.500")),
        (3, 1, "Diesel", "a", DAY, None, D("9.000"))], SCHEMAS["deliveries"])
    # 70 l come from opening stock, 100 l at 1.00, 50 l at 1.50; the last 80 l have no known cost
    for width in (7, 5000):
        rows = {r["month"].month: r for r in fuel_margin(sales, deliveries, tanks, width).collect()}
        assert (rows[3]["litres"], rows[3]["costed_litres"], rows[3]["revenue"], rows[3]["cost"]) == (
            D("200"), D("130"), D("260"), D("145"))
        assert (rows[4]["costed_litres"], rows[4]["cost"], rows[4]["margin"]) == (D("20"), D("30"), D("10"))


def test_steady_sales_are_forecast_exactly_and_gaps_count_as_zero(spark):
    steady = [sale(i, 7 * i, "30") for i in range(10)]
    gappy = [sale(100 + i, 7 * i, "30", station=2) for i in range(0, 9, 2)]
    rows = {r["station_id"]: r for r in
            fuel_demand_forecast(spark.createDataFrame(steady + gappy, SCHEMAS["fuel_sales"])).collect()}
    assert (rows[1]["forecast_l"], rows[1]["typical_error_l"]) == (30.0, 0.0)
    assert rows[1]["week_start"] == (DAY + dt.timedelta(days=70)).date()
    assert 10 < rows[2]["forecast_l"] < 20 and rows[2]["typical_error_l"] > 10


class GivenTables:
    """Tables held in memory under their names."""

    def __init__(self, **tables):
        self.__dict__.update(tables)


def test_deliveries_load_names_every_broken_rule_and_reruns_alike(spark, scratch):
    station = spark.createDataFrame([(1, "A", "x", "y", "z", None, "Active", dt.date(2020, 1, 1))], SCHEMAS["stations"])
    tanks = spark.createDataFrame([(1, 1, "Diesel", D("500"), D("0"))], SCHEMAS["tanks"])
    deliveries = spark.createDataFrame([
        (4, 1, " DIESEL", "north OIL ", DAY, D("10.05"), D("1.100")),
        (2, 1, "Diesel", " North Oil", DAY, D("1"), D("1.005")),
        (3, 1, "Diesel", "Amber", DAY, D("1"), D("1.000")),
        (1, 9, "LPG", " ", DAY, None, D("0"))], SCHEMAS["deliveries"])
    t = GivenTables(stations=station, tanks=tanks, deliveries=deliveries)
    for _ in range(2):
        rows = {r["delivery_id"]: r for r in load_deliveries(spark, t, scratch).collect()}
        assert {i: (r["supplier_id"], r["supplier_name"], r["total_cost"]) for i, r in rows.items()} == {
            2: (2, "North Oil", D("1.01")), 3: (1, "Amber", D("1.00")), 4: (2, "North Oil", D("11.06"))}
        assert {r["country"] for r in spark.read.parquet(f"{scratch}/suppliers").collect()} == {"Georgia"}
        rejected = spark.read.parquet(f"{scratch}/rejected").collect()
        assert [(r["delivery_id"], r["failed"]) for r in rejected] == [
            (1, ["unknown_station", "no_tank", "bad_quantity", "bad_unit_cost", "no_supplier"])]


def test_films_shared_only_by_the_busiest_renters_are_found(spark):
    # renters 1 and 2 rented all 30 films; renters 11 to 25 rented films 1 and 30
    seen = [(c, f) for c in (1, 2) for f in range(1, 31)] + [(c, f) for c in range(11, 26) for f in (1, 30)]
    rentals = spark.createDataFrame([(i, DAY, f, c, None, 1, DAY) for i, (c, f) in enumerate(seen)], SCHEMAS["rentals"])
    copies = spark.createDataFrame([(f, f, 1, DAY) for f in range(1, 31)], SCHEMAS["inventory"])
    rows = {}
    for r in rented_together(rentals, copies, k=3).orderBy("rank").collect():
        rows.setdefault(r["film_id"], []).append((r["other_film_id"], r["shared"]))
    assert rows[1] == [(30, 17), (2, 2), (3, 2)]
    assert rows[2] == [(1, 2), (3, 2), (4, 2)]
    assert len(rows) == 30
