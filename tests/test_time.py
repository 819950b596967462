"""Local time, minute keys and run-time measures."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from usagemart.functions import timefmt


def test_local_dates_and_minutes_across_clock_changes(spark):
    cases = [
        ("2024-01-01 03:00:00", dt.date(2023, 12, 31), "22:00"),
        ("2024-03-10 06:59:00", dt.date(2024, 3, 10), "01:59"),
        ("2024-03-10 07:00:00", dt.date(2024, 3, 10), "03:00"),
        ("2024-11-03 05:30:00", dt.date(2024, 11, 3), "01:30"),
        ("2024-11-03 06:30:00", dt.date(2024, 11, 3), "01:30"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string") \
        .select(timefmt.to_local(F.col("t").cast("timestamp_ntz")).alias("l"))
    rows = df.select(F.to_date("l").alias("d"), timefmt.minute_label(timefmt.minute_key(F.col("l"))).alias("m")).collect()
    assert [(r.d, r.m) for r in rows] == [(c[1], c[2]) for c in cases]


def test_minute_key_bounds(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00",), ("2024-01-01 23:59:59",), (None,)], "t string")
    keys = [r.k for r in df.select(timefmt.minute_key(F.col("t").cast("timestamp_ntz")).alias("k")).collect()]
    assert keys == [1, 1440, 0]


def test_run_stamp_is_new_york_time(spark):
    r = spark.range(1).select(timefmt.run_stamp().alias("s")).first()
    assert r.s == dt.datetime(2026, 3, 9, 8, 0)


def test_elapsed_seconds(spark):
    df = spark.createDataFrame(
        [(Decimal("1000.000000"), Decimal("3500.000000")), (Decimal("0"), Decimal("1005")), (None, Decimal("1")),
         (Decimal("0"), Decimal("2000000000"))], "s decimal(20,6), e decimal(20,6)")
    got = [r.x for r in df.select(timefmt.elapsed_seconds_decimal("s", "e").alias("x")).collect()]
    assert got == [Decimal("2.50"), Decimal("1.01"), None, None]


def test_epoch_ms_to_utc(spark):
    df = spark.createDataFrame([(Decimal("1756685541762.158000"),)], "ms decimal(20,6)")
    assert df.select(timefmt.epoch_ms_to_utc("ms").alias("t")).first().t == dt.datetime(2025, 9, 1, 0, 12, 21, 762158)


def test_mean_is_rounded_once(spark):
    from usagemart.functions.timefmt import half_up_mean
    rows = spark.range(10001).selectExpr("cast(if(id < 5000, 0.01, 0) as decimal(10, 2)) as s")
    assert rows.agg(half_up_mean("s")).first()[0] == 0
    assert str(spark.sql("select cast(-0.01 as decimal(10,2)) s union all select 0.00").agg(half_up_mean("s")).first()[0]) == "-0.01"
