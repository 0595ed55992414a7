"""Streams over feed files built here: resends across batches, late sales, restarts."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest

from marquee.plans import fuel_loads
from marquee.sources.tables import SCHEMAS
from marquee.streaming import fuel_sales
from marquee.streaming.fuel_sales import hourly_totals, run_fuel_sales_stream, streamed_rejects, streamed_sales
from marquee.streaming.rental_feeds import (daily_payments, open_rentals, run_payment_stream,
                                            run_rental_state_stream)

from helpers import bag

T0 = dt.datetime(2025, 3, 1, 9, 0, tzinfo=dt.timezone.utc)


def _sale(sid, station, hours_late, arrival_h, fuel="Diesel", emp=11, qty="10.000", method="Cash"):
    sale_ts = T0 + dt.timedelta(hours=arrival_h) - dt.timedelta(hours=hours_late)
    return (sid, station, fuel, emp, None, sale_ts, T0 + dt.timedelta(hours=arrival_h),
            Decimal(qty), Decimal("2.500"), Decimal("25.00"), method)


def _dims(spark):
    stations = spark.createDataFrame([(1, "North", "a", "c", "R", None, "Active", dt.date(2010, 1, 1)),
                                      (2, "South", "a", "c", "R", None, "Active", dt.date(2010, 1, 1))],
                                     SCHEMAS["stations"])
    staff = spark.createDataFrame([(11, "Ann", "Lee", None, None, 1, "Cashier", True, dt.date(2015, 1, 1), "ann",
                                    None, dt.datetime(2020, 1, 1))], SCHEMAS["staff"])
    prices = spark.createDataFrame([(1, 1, "Diesel", Decimal("2.500"), None, T0)], SCHEMAS["fuel_prices"])
    return stations, staff, prices


def test_fuel_stream_equals_batch_load_across_restart(spark, scratch):
    stations, staff, prices = _dims(spark)
    first = [_sale(1, 1, 0, 0), _sale(2, 1, 30, 1), _sale(3, 2, 0, 2, fuel=" diesel ", method="CASH "),
             _sale(4, 1, 0, 3, qty="-1.000"), _sale(1, 1, 0, 5)]        # sale 1 resent in the same batch
    second = [_sale(2, 1, 30, 40), _sale(5, 1, 240, 41), _sale(6, 9, 0, 42)]  # resend of 2, 10 days late, bad station
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    schema = SCHEMAS["fuel_sales"]
    spark.createDataFrame(first, schema).write.mode("append").parquet(landing)
    run_fuel_sales_stream(spark, landing, stations, staff, prices, out, ckpt)
    spark.createDataFrame(second, schema).write.mode("append").parquet(landing)
    run_fuel_sales_stream(spark, landing, stations, staff, prices, out, ckpt)
    run_fuel_sales_stream(spark, landing, stations, staff, prices, out, ckpt)   # nothing new: no change
    feed = spark.createDataFrame(first + second, schema)
    valid, rejected = fuel_loads.clean_fuel_sales(feed, stations, staff, prices)
    assert bag(streamed_sales(spark, out).collect()) == bag(valid.collect())
    assert sorted(r.sale_id for r in streamed_rejects(spark, out).collect()) == [4, 6]
    assert sorted(r.sale_id for r in valid.collect()) == [1, 2, 3, 5]
    hourly = {(r.station_id, r.hour): r.sale_count for r in hourly_totals(spark, out).collect()}
    late = (T0 + dt.timedelta(hours=41 - 240)).replace(minute=0, tzinfo=None)
    assert hourly[(1, late)] == 1 and sum(hourly.values()) == 4


def test_a_small_batch_writes_few_files(spark, scratch):
    feed = spark.createDataFrame([_sale(i, 1, 0, i % 50) for i in range(400)], SCHEMAS["fuel_sales"])
    feed.write.parquet(f"{scratch}/landing")
    run_fuel_sales_stream(spark, f"{scratch}/landing", *_dims(spark), f"{scratch}/out", f"{scratch}/ckpt")
    assert streamed_sales(spark, f"{scratch}/out").count() == 400
    assert all(len(glob.glob(f"{scratch}/out/{table}/*/*.parquet")) == 1 for table in ("sales", "seen"))


@pytest.mark.parametrize("broadcast_ids", [2_000_000, 0])
def test_resends_within_and_across_batches(spark, scratch, monkeypatch, broadcast_ids):
    monkeypatch.setattr(fuel_sales, "BROADCAST_IDS", broadcast_ids)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    batches = [[_sale(1, 1, 0, 1), _sale(2, 1, 0, 3, qty="3.000"), _sale(2, 1, 0, 2, qty="2.000")],
               [_sale(1, 2, 0, 5), _sale(1, 2, 0, 6), _sale(2, 2, 0, 6), _sale(3, 1, 0, 8, qty="8.000"), _sale(3, 1, 0, 7), _sale(4, 1, 0, 9)]]
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS["fuel_sales"]).write.mode("append").parquet(landing)
        run_fuel_sales_stream(spark, landing, *_dims(spark), out, ckpt)
    kept = sorted((r.sale_id, r.station_id, int(r.quantity_l)) for r in streamed_sales(spark, out).collect())
    assert kept == [(1, 1, 10), (2, 1, 2), (3, 1, 10), (4, 1, 10)]


def test_sales_that_come_once_are_not_shuffled(spark, scratch, monkeypatch):
    plans = []
    annotate = fuel_sales.annotate_sales

    def noted(sales, *dims):
        plans.append(sales._jdf.queryExecution().executedPlan().toString())
        return annotate(sales, *dims)

    monkeypatch.setattr(fuel_sales, "annotate_sales", noted)
    spark.createDataFrame([_sale(i % 90, 1, 0, i) for i in range(100)], SCHEMAS["fuel_sales"]).write.parquet(f"{scratch}/landing")
    run_fuel_sales_stream(spark, f"{scratch}/landing", *_dims(spark), f"{scratch}/out", f"{scratch}/ckpt")
    assert streamed_sales(spark, f"{scratch}/out").count() == 90
    above_first_scan = plans[0].split("Scan")[0]
    assert "Union" in above_first_scan and "Exchange" not in above_first_scan, plans[0]


def test_rental_state_and_daily_payments_streams(spark, scratch):
    d = dt.datetime(2025, 1, 1)
    rows1 = [(1, d, 100, 7, None, 1, d), (2, d, 101, 8, None, 1, d)]
    rows2 = [(1, d, 100, 7, d + dt.timedelta(days=2), 1, d + dt.timedelta(days=2)),
             (2, d, 101, 8, d + dt.timedelta(days=1), 1, d - dt.timedelta(days=1)),   # older version arrives late
             (3, d + dt.timedelta(days=1), 102, 9, None, 1, d + dt.timedelta(days=1)),
             (3, d + dt.timedelta(days=1), 102, 9, None, 1, d + dt.timedelta(days=1))]
    inv = spark.createDataFrame([(100, 1, 10, d), (101, 1, 10, d), (102, 2, 20, d)], SCHEMAS["inventory"])
    landing, out, ckpt = f"{scratch}/r", f"{scratch}/rout", f"{scratch}/rck"
    spark.createDataFrame(rows1, SCHEMAS["rentals"]).write.mode("append").parquet(landing)
    run_rental_state_stream(spark, landing, out, ckpt)
    spark.createDataFrame(rows2, SCHEMAS["rentals"]).write.mode("append").parquet(landing)
    run_rental_state_stream(spark, landing, out, ckpt)
    got = {r.store_id: (r.open_rentals, r.oldest_open) for r in open_rentals(spark, out, inv).collect()}
    assert got == {10: (1, d), 20: (1, d + dt.timedelta(days=1))}

    p1 = [(1, 7, 5, 1, Decimal("1.00"), d), (2, 7, 5, 2, None, d)]
    p2 = [(1, 7, 5, 1, Decimal("1.00"), d), (3, 8, 5, 3, Decimal("-0.50"), d + dt.timedelta(hours=3)),
          (4, 8, 6, None, None, d)]
    pl, pout, pck = f"{scratch}/p", f"{scratch}/pout", f"{scratch}/pck"
    spark.createDataFrame(p1, SCHEMAS["payments"]).write.mode("append").parquet(pl)
    run_payment_stream(spark, pl, pout, pck)
    spark.createDataFrame(p2, SCHEMAS["payments"]).write.mode("append").parquet(pl)
    run_payment_stream(spark, pl, pout, pck)
    daily = {(r.staff_id, r.day): (r.payments, r.amount) for r in daily_payments(spark, pout).collect()}
    assert daily == {(5, d.date()): (3, Decimal("0.50")), (6, d.date()): (1, None)}


def test_payment_stream_with_a_repeat_window(spark, scratch):
    d = dt.datetime(2025, 1, 1)
    first = [(1, 7, 5, 1, Decimal("1.00"), d), (2, 7, 5, 2, Decimal("2.00"), d)]
    second = [(1, 7, 5, 1, Decimal("1.00"), d), (3, 8, 5, 3, Decimal("4.00"), d + dt.timedelta(days=1))]
    pl, pout, pck = f"{scratch}/p", f"{scratch}/pout", f"{scratch}/pck"
    spark.createDataFrame(first, SCHEMAS["payments"]).write.mode("append").parquet(pl)
    run_payment_stream(spark, pl, pout, pck, repeat_window="30 days")
    spark.createDataFrame(second, SCHEMAS["payments"]).write.mode("append").parquet(pl)
    run_payment_stream(spark, pl, pout, pck, repeat_window="30 days")
    daily = {(r.staff_id, r.day): (r.payments, r.amount) for r in daily_payments(spark, pout).collect()}
    assert daily == {(5, d.date()): (2, Decimal("3.00")), (5, (d + dt.timedelta(days=1)).date()): (1, Decimal("4.00"))}
