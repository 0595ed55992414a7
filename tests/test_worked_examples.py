"""Worked examples and edge cases on small hand-built rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marquee.plans import fuel_loads, fuel_reports, rental_reports, sales_reports
from marquee.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def test_latest_quarter_summary_worked_example(spark):
    cities = {1: "Northby", 2: "Eastham"}
    stations = spark.createDataFrame(
        [(i, f"Station {c}", "addr", c, "West", "+995", "Active", dt.date(2015, 1, 1)) for i, c in cities.items()],
        SCHEMAS["stations"])
    # 10 * 2.000 + 30 * 1.000, 8 * 2.500 and 100 * 1.500
    q2 = [(1, "LPG", "10", "2.000", "Card"), (1, "LPG", "30", "1.000", "Cash"), (2, "LPG", "8", "2.500", "Mobile"),
          (2, "Super 98", "100", "1.500", "Card")]
    rows = [(i + 1, st, fuel, 1, None, dt.datetime(2026, 4, 2 + i, 10, tzinfo=UTC), Decimal(q), Decimal(p),
             (Decimal(q) * Decimal(p)).quantize(Decimal("0.01")), m) for i, (st, fuel, q, p, m) in enumerate(q2)]
    rows.append((99, 1, "Diesel", 1, None, dt.datetime(2026, 3, 31, 23, 59, tzinfo=UTC), Decimal("10"),
                 Decimal("2.500"), Decimal("25.00"), "Cash"))
    sales = spark.createDataFrame(rows, "sale_id bigint, station_id int, fuel_type string, employee_id int, "
                                        "loyalty_card string, sale_timestamp timestamp, quantity_l decimal(8,3), "
                                        "price_per_litre decimal(6,3), total_amount decimal(10,2), payment_method string")
    got = fuel_reports.latest_quarter_summary(sales, stations).collect()
    assert len(got) == 3
    assert {(r.quarter_start, r.quarter_end) for r in got} == {(dt.date(2026, 4, 1), dt.date(2026, 6, 30))}
    assert sum(r.total_revenue for r in got) == Decimal("220.00")
    top = got[0]
    assert (top.city, top.fuel_type, top.total_litres, top.avg_price_per_litre, top.total_revenue, top.card_sales) == \
        ("Eastham", "Super 98", Decimal("100.00"), Decimal("1.500"), Decimal("150.00"), 1)
    assert (got[1].total_litres, got[1].avg_price_per_litre, got[1].total_revenue) == (Decimal("40.00"), Decimal("1.500"), Decimal("50.00"))
    assert [r.total_revenue for r in got] == sorted((r.total_revenue for r in got), reverse=True)


def _films(spark, rows):
    return spark.createDataFrame(
        [(fid, title, None, year, "English             ", 3, Decimal("4.99"), 90, Decimal("19.99"), "PG", cats,
          dt.datetime(2020, 1, 1)) for fid, title, year, cats in rows], SCHEMAS["films"])


def test_category_counts_keep_years_with_zero_counts(spark):
    films = _films(spark, [(1, "A", 2001, ["Drama", "Travel"]), (2, "B", 2002, ["Comedy"]), (3, "C", 2002, None),
                           (4, "D", None, ["Drama"])])
    got = {r.release_year: (r.drama, r.travel, r.documentary) for r in rental_reports.category_counts_by_year(films).collect()}
    assert got == {2001: (1, 1, 0), 2002: (0, 0, 0)}


def test_store_address_suffix_only_when_set(spark):
    stores = spark.createDataFrame([(1, 1, "1 Main St", None, "X", "Y", dt.datetime(2020, 1, 1)),
                                    (2, 1, "2 Main St", "   ", "X", "Y", dt.datetime(2020, 1, 1)),
                                    (3, 1, "3 Main St", "Suite 4", "X", "Y", dt.datetime(2020, 1, 1))],
                                   SCHEMAS["stores"])
    got = {r.store_id: r.a for r in stores.select("store_id", rental_reports.full_address().alias("a")).collect()}
    assert got == {1: "1 Main St", 2: "2 Main St", 3: "3 Main St, Suite 4"}


def test_top_staff_takes_lower_store_on_a_tie(spark):
    t = dt.datetime(2017, 5, 1, 12)
    payments = spark.createDataFrame([(1, 9, 5, 10, Decimal("2.00"), t), (2, 9, 5, 11, Decimal("3.00"), t),
                                      (3, 9, 5, 12, Decimal("1.00"), t - dt.timedelta(days=1))], SCHEMAS["payments"])
    rentals = spark.createDataFrame([(10, t, 100, 9, None, 5, t), (11, t, 101, 9, None, 5, t),
                                     (12, t, 102, 9, None, 5, t)], SCHEMAS["rentals"])
    inventory = spark.createDataFrame([(100, 1, 7, t), (101, 1, 3, t), (102, 1, 1, t)], SCHEMAS["inventory"])
    staff = spark.createDataFrame([(5, "Ann", "Lee", None, 3, None, "Clerk", True, dt.date(2010, 1, 1), "ann", None, t)],
                                  SCHEMAS["staff"])
    got = rental_reports.top_staff(payments, rentals, inventory, staff).collect()
    assert [(r.staff_id, r.total_revenue, r.last_store_id) for r in got] == [(5, Decimal("6.00"), 3)]


def test_longest_gap_leaves_out_one_year_actors(spark):
    films = _films(spark, [(1, "A", 2000, []), (2, "B", 2004, []), (3, "C", 2005, []), (4, "D", 2010, [])])
    actors = spark.createDataFrame([(1, "A", "X", dt.datetime(2020, 1, 1)), (2, "B", "Y", dt.datetime(2020, 1, 1))],
                                   SCHEMAS["actors"])
    credits = spark.createDataFrame([(1, 1, dt.datetime(2020, 1, 1)), (1, 2, dt.datetime(2020, 1, 1)),
                                     (1, 3, dt.datetime(2020, 1, 1)), (2, 4, dt.datetime(2020, 1, 1))],
                                    SCHEMAS["film_actors"])
    got = rental_reports.longest_gap(actors, credits, films).collect()
    assert [(r.actor_id, r.max_gap_years) for r in got] == [(1, 4)]


def test_channel_top_five_keeps_ties_and_shares(spark):
    orders = spark.createDataFrame(
        [(i, i, "O", float(v), dt.datetime(2000, 1, 1), "1-URGENT") for i, v in
         enumerate([100, 90, 80, 70, 60, 60, 10], start=1)], SCHEMAS["orders"])
    customer = spark.createDataFrame([(i, f"Customer#{i}", 1, 0.0, "X") for i in range(1, 8)], SCHEMAS["customer"])
    got = sales_reports.top_customers_per_channel(orders, customer).collect()
    assert sorted(r.cust_id for r in got) == [1, 2, 3, 4, 5, 6]
    first = [r for r in got if r.cust_id == 1][0]
    assert (first.amount_sold, first.sales_percentage) == ("100.00", "21.2766 %")


def test_quarterly_pivot_fills_missing_quarters_and_persistent_needs_every_year(spark):
    region = spark.createDataFrame([(1, "ASIA")], SCHEMAS["region"])
    nation = spark.createDataFrame([(1, "JAPAN", 1)], SCHEMAS["nation"])
    customer = spark.createDataFrame([(1, "C1", 1, 0.0, "X"), (2, "C2", 1, 0.0, "X")], SCHEMAS["customer"])
    part = spark.createDataFrame([(1, "bolt", "B", "PROMO", 1, 1.0)], SCHEMAS["part"])
    orders = spark.createDataFrame([(1, 1, "O", 5.0, dt.datetime(2000, 2, 1), "2-HIGH"),
                                    (2, 1, "O", 5.0, dt.datetime(2000, 11, 1), "2-HIGH")], SCHEMAS["orders"])
    lineitem = spark.createDataFrame([(1, 1, 1, 1, 1.0, 12.345, 0.0, 0.0, "N", "O", dt.datetime(2000, 2, 2)),
                                      (2, 1, 1, 1, 1.0, 7.5, 0.0, 0.0, "N", "O", dt.datetime(2000, 11, 2))],
                                     SCHEMAS["lineitem"])
    got = sales_reports.quarterly_pivot(lineitem, orders, part, customer, nation, region).collect()
    assert [(r.product_name, r.q1, r.q2, r.q3, r.q4, r.year_sum) for r in got] == \
        [("bolt", Decimal("12.35"), Decimal("0.00"), Decimal("0.00"), Decimal("7.50"), Decimal("19.85"))]
    yearly = spark.createDataFrame(
        [(10 + i, c, "O", 1.0, dt.datetime(y, 1, 1), "2-HIGH") for i, (c, y) in
         enumerate([(1, 1998), (1, 1999), (1, 2001), (2, 1998), (2, 1999)])], SCHEMAS["orders"])
    kept = sales_reports.persistent_top_customers(yearly, customer).collect()
    assert [(r.cust_id, r.amount_sold) for r in kept] == [(1, Decimal("3.00"))]


def test_sale_request_rejects_inactive_or_other_station_staff(spark):
    t = dt.datetime(2026, 5, 1, 9, tzinfo=UTC)
    stations = spark.createDataFrame([(1, "North", "a", "Gori", "R", "+1", "Active", dt.date(2015, 1, 1)),
                                      (2, "South", "a", "Gori", "R", "+1", "Active", dt.date(2015, 1, 1))],
                                     SCHEMAS["stations"])
    staff = spark.createDataFrame([(11, "Ann", "Lee", None, None, 1, "Cashier", False, dt.date(2015, 1, 1), "ann", None,
                                    dt.datetime(2020, 1, 1)),
                                   (12, "Bob", "Kim", None, None, 2, "Cashier", True, dt.date(2015, 1, 1), "bob", None,
                                    dt.datetime(2020, 1, 1))], SCHEMAS["staff"])
    prices = spark.createDataFrame([(1, 1, "Diesel", Decimal("2.500"), None, t), (2, 2, "Diesel", Decimal("2.500"), None, t),
                                    (3, 1, "LPG", Decimal("1.500"), None, t)], SCHEMAS["fuel_prices"])
    requests = spark.createDataFrame(
        [(1, "north", "DIESEL", "ann", "lee", None, t, Decimal("10.000"), Decimal("2.500"), "Cash"),
         (2, "North", "Diesel", "Bob", "Kim", None, t, Decimal("10.000"), Decimal("2.500"), "Cash"),
         (3, "South", "Diesel", "Bob", "Kim", None, t, Decimal("10.000"), Decimal("2.500"), "Cash"),
         (4, "South", "LPG", "Bob", "Kim", None, t, Decimal("10.000"), Decimal("2.500"), "Cash"),
         (5, "South", "Diesel", "Bob", "Kim", None, t, Decimal("-1.000"), Decimal("2.500"), "Cash"),
         (6, "South", "Diesel", "Bob", "Kim", None, t, Decimal("1.000"), Decimal("2.500"), "Voucher")],
        "request_id int, station_name string, fuel_name string, employee_first string, employee_last string, "
        "loyalty_card string, sale_timestamp timestamp, quantity_l decimal(8,3), price_per_litre decimal(6,3), "
        "payment_method string")
    cards = spark.createDataFrame([], "loyalty_card string")
    existing = spark.createDataFrame([(500,)], "sale_id bigint")
    got = {r.request_id: r for r in
           fuel_loads.record_sale_requests(requests, stations, prices, staff, cards, existing).collect()}
    assert got[1].status == "rejected" and got[1].message == "nobody of that name works there: ann lee"
    assert got[2].status == "rejected"
    assert [got[i].message for i in (4, 5, 6)] == ["not sold at this station: LPG", "litres must be above zero",
                                                   "unknown payment method"]
    assert (got[3].status, got[3].sale_id, got[3].total_amount) == ("recorded", 501, Decimal("25.00"))
