"""Tables that change together, and deletes and updates by file; all rows are made up."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators.loading import delete_where
from marquee.operators.rewriting import delete_from_files, update_in_files
from marquee.plans import fuel_reports
from marquee.sources.snapshots import publish, published_files, table_files
from marquee.sources.tables import SCHEMAS, Tables

from helpers import bag


def payments_in_files(spark, folder, renters=20):
    """Payments of ``renters`` renters, each in a file of their own, and one file of payments by nobody."""
    rows = [(i, i % renters if i % 7 else None, 1, None, None, dt.datetime(2020, 1, 1)) for i in range(400)]
    df = spark.createDataFrame(rows, SCHEMAS["payments"])
    df.repartitionByRange(renters + 1, "customer_id").write.parquet(folder)
    return spark.read.schema(SCHEMAS["payments"]).parquet(folder)


def test_purging_a_renter_of_one_file_writes_one_file(spark, scratch):
    payments = payments_in_files(spark, f"{scratch}/payments")
    before = table_files(payments)
    predicate = F.col("customer_id") == 3
    after = delete_from_files(payments, predicate, f"{scratch}/new")
    assert len(before) > 15 and len(set(before) - set(after)) == 1 and len(set(after) - set(before)) == 1
    publish(spark, scratch, {"payments": after})
    assert bag(Tables(spark, scratch).payments.collect()) == bag(delete_where(payments, predicate)[0].collect())
    assert payments.count() == 400


def test_nothing_to_delete_writes_nothing(spark, scratch):
    payments = payments_in_files(spark, f"{scratch}/payments")
    assert delete_from_files(payments, F.col("customer_id") == 77, f"{scratch}/new") == table_files(payments)


def test_update_in_files_changes_the_named_rows(spark, scratch):
    payments = payments_in_files(spark, f"{scratch}/payments")
    hits = spark.createDataFrame([(5,), (5,), (None,)], "customer_id long")
    after = update_in_files(payments, "customer_id", hits, {"staff_id": F.col("staff_id") + 1}, f"{scratch}/new")
    assert len(set(after) - set(table_files(payments))) == 1
    got = spark.read.schema(SCHEMAS["payments"]).parquet(*after)
    want = payments.withColumn("staff_id", F.when(F.col("customer_id") == 5, 2).otherwise(F.col("staff_id")))
    assert bag(got.collect()) == bag(want.collect())


def test_a_snapshot_without_its_success_mark_does_not_count(spark, scratch):
    payments = payments_in_files(spark, f"{scratch}/payments")
    publish(spark, scratch, {"payments": table_files(payments)[:1]})
    half = spark.createDataFrame([("payments", "nowhere")], "table_name string, file string")
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/snapshots/00000002")
    assert published_files(spark, scratch) == {"payments": table_files(payments)[:1]}
    publish(spark, scratch, {"payments": table_files(payments)})
    assert len(published_files(spark, scratch)["payments"]) == len(table_files(payments))


@pytest.mark.parametrize("unit", ["day", "month"])
def test_a_late_delivery_recomputes_later_balances_only(spark, scratch, unit):
    at = lambda month, day, hour=12: dt.datetime(2020, month, day, hour)
    tanks = spark.createDataFrame([(1, "diesel", decimal.Decimal(500), decimal.Decimal(90)), (2, "lpg", decimal.Decimal(50), decimal.Decimal(9))],
                                  "station_id int, fuel_type string, capacity_l decimal(18,3), opening_l decimal(18,3)")
    sales = [(i, 1 + i % 2, ("diesel", "lpg")[i % 2], at(1 + i % 4, 1 + i % 25), decimal.Decimal(i % 7 + 1)) for i in range(80)]
    sales = spark.createDataFrame(sales, "sale_id long, station_id int, fuel_type string, sale_timestamp timestamp, quantity_l decimal(8,3)")
    deliveries = [(1, "diesel", at(1, 2), decimal.Decimal(70)), (1, "diesel", at(4, 2), decimal.Decimal(30)), (2, "lpg", at(2, 5), decimal.Decimal(20))]

    def run(rows, folder):
        frame = spark.createDataFrame(rows, "station_id int, fuel_type string, delivered_at timestamp, quantity_l decimal(10,2)")
        got = fuel_reports.refresh_stock_balance(spark, sales, frame, tanks, f"{scratch}/{folder}", unit)
        assert bag(got.collect()) == bag(fuel_reports.stock_balance(sales, frame, tanks).collect())
        return {k: v for k, v in published_files(spark, f"{scratch}/{folder}").items() if k.startswith("stock_balance/")}

    first = run(deliveries, "out")
    assert run(deliveries, "out") == first
    late = run(deliveries + [(2, "lpg", at(3, 10, 7), decimal.Decimal(11))], "out")
    since = "stock_balance/period=2020-03-10" if unit == "day" else "stock_balance/period=2020-03-01"
    assert {k for k in late if late[k] != first.get(k)} == {k for k in late if k >= since} != set(late)
    assert run(deliveries, "out").keys() == first.keys()
