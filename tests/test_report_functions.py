"""Reports called from SQL give what the DataFrame reports give."""

import datetime as dt

import pytest

from marquee.plans import rental_reports
from marquee.plans.report_functions import create_report_functions, report_functions_job
from marquee.sources.tables import SCHEMAS, Tables

from helpers import bag


@pytest.fixture(scope="module")
def t(spark, sf_small):
    report_functions_job(spark, sf_small)
    return Tables(spark, sf_small)


@pytest.mark.parametrize("day", ["2017-05-15", "2017-06-30", "2020-01-01", "1990-01-01"])
def test_quarter_revenue(spark, t, day):
    want = rental_reports.quarter_revenue(t.payments, t.rentals, t.inventory, t.films, dt.date.fromisoformat(day))
    got = spark.sql(f"SELECT * FROM quarter_revenue(DATE '{day}')")
    assert got.columns == want.columns and bag(got.collect()) == bag(want.collect())


def test_most_popular_by_country(spark, t):
    names = [r.country for r in t.renters.select("country").distinct().limit(5).collect() if r.country] + ["Nowhere"]
    want = rental_reports.most_popular_by_country(t.rentals, t.renters, t.inventory, t.films, names)
    got = spark.sql("SELECT * FROM most_popular_by_country(array({}))".format(", ".join(f"'{n}'" for n in names)))
    assert got.columns == want.columns and bag(got.collect()) == bag(want.collect())


@pytest.mark.parametrize("pattern", ["%harbor%", "%A%", "no such title"])
def test_in_stock_by_title(spark, t, pattern):
    want = rental_reports.in_stock_by_title(t.films, t.inventory, t.rentals, t.renters, pattern)
    got = spark.sql(f"SELECT * FROM in_stock_by_title('{pattern}')")
    assert got.columns == want.columns and bag(got.collect()) == bag(want.collect())


def test_null_and_empty_arguments_are_errors_on_empty_tables_too(spark, scratch):
    for name in ("payments", "rentals", "inventory", "films", "renters"):
        spark.createDataFrame([], SCHEMAS[name]).createOrReplaceTempView(f"no_{name}")
    create_report_functions(spark, {name: f"no_{name}" for name in ("payments", "rentals", "inventory", "films", "renters")})
    for call in ("quarter_revenue(NULL)", "most_popular_by_country(NULL)", "most_popular_by_country(array())", "in_stock_by_title(NULL)"):
        for columns in ("*", "count(*)"):
            with pytest.raises(Exception, match="must"):
                spark.sql(f"SELECT {columns} FROM {call}").collect()
    assert spark.sql("SELECT * FROM quarter_revenue(DATE '2020-01-01')").isEmpty()


def test_row_counts(spark, sf_small):
    t = Tables(spark, sf_small)
    want = {"quarter_revenue": rental_reports.quarter_revenue_job, "most_popular_by_country": rental_reports.most_popular_by_country_job,
            "in_stock_by_title": rental_reports.in_stock_by_title_job}
    got = {r.function_name: r.row_count for r in report_functions_job(spark, t.root).collect()}
    assert got == {name: job(spark, sf_small).count() for name, job in want.items()}
