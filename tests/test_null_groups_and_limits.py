"""Groups without a key, deep memberships and values at the edge of rounding; all rows are made up."""

import pytest
from pyspark.sql import functions as F

from marquee.functions.expressions import money
from marquee.operators.components import connected_components
from marquee.operators.relational import number_within
from marquee.operators.upkeep import file_footprint
from marquee.plans.rental_reports import most_popular_by_country
from marquee.plans.sales_reports import top_customers_per_channel


def test_rows_without_a_group_are_numbered(spark):
    rows = spark.createDataFrame([(None, 2), (None, 1), ("a", 5)], "g string, x int")
    got = {(r.g, r.x, r.n) for r in number_within(rows, ["g"], [F.col("x")], "n").collect()}
    assert got == {(None, 1, 1), (None, 2, 2), ("a", 5, 1)}


def test_orders_without_a_channel_are_a_channel(spark):
    orders = spark.createDataFrame([(1, None, 30.0), (1, "web", 10.0)], "o_custkey long, o_orderpriority string, o_totalprice double")
    orders = orders.withColumn("o_orderdate", F.current_timestamp()).withColumn("o_orderkey", F.lit(1))
    customer = spark.createDataFrame([(1, "Ann")], "c_custkey long, c_name string")
    got = {(r.channel_desc, r.amount_sold) for r in top_customers_per_channel(orders, customer).collect()}
    assert got == {(None, "30.00"), ("web", "10.00")}


def test_long_chain_is_one_group(spark):
    links = spark.createDataFrame([(i, f"k{i + d}") for i in range(150) for d in (0, 1)], "id int, key string")
    got = connected_components(links, "id", "key", links.select("id")).collect()
    assert {(r.group_id, r.group_size) for r in got} == {(0, 150)} and len(got) == 150


def test_money_rounds_once(spark):
    values = spark.createDataFrame([(1.0049996,), (1.005001,)], "x double")
    assert [str(r[0]) for r in values.select(money("x")).collect()] == ["1.00", "1.01"]


def test_files_without_rows_are_counted(spark, scratch):
    spark.range(0).coalesce(1).write.parquet(f"{scratch}/empty")
    row = file_footprint(spark.read.parquet(f"{scratch}/empty"), "empty").first()
    assert row.rows == 0 and row.files == 1 and row.bytes > 0


def test_no_countries_is_an_error():
    for countries in (None, []):
        with pytest.raises(ValueError):
            most_popular_by_country(None, None, None, None, countries)
