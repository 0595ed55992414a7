"""Unbooked receipts between payments that are far apart; all payments are made up."""

import time

from pyspark.sql import functions as F

from marquee.plans.rental_reports import unbooked_receipts

from helpers import shuffled_bytes


def payments(spark, rows):
    return spark.createDataFrame(rows, "payment_id long, amount double")


def test_wide_gaps_are_not_shuffled(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        start = time.time()
        missing = unbooked_receipts(payments(spark, [(-70_000, 1.0), (5, 1.0), (5, 1.0), (30_000_000, 1.0)]))
        got = missing.agg(F.count("payment_id"), F.min("payment_id"), F.max("payment_id"), F.count_if(F.col("payment_id") == 5)).first()
        assert tuple(got) == (30_070_001 - 3, -69_999, 29_999_999, 0)
        assert shuffled_bytes(start) < 1_000_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_payments_without_an_amount_book_nothing(spark):
    assert sorted(r.payment_id for r in unbooked_receipts(payments(spark, [(1, None), (3, 2.0), (4, None), (4, 1.0), (6, None)])).collect()) == [
        1, 2, 5, 6]
    assert unbooked_receipts(payments(spark, [])).count() == 0
