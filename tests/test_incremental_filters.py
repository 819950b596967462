"""High-water marks, unseen keys and change comparisons."""

import datetime as dt

from pyspark.sql import functions as F

from usagemart.operators import dimension as dim
from usagemart.operators import incremental as inc


def _ids(df, col="id"):
    return sorted((r[col] for r in df.collect()), key=lambda v: (v is not None, v))


def test_key_watermark(spark):
    src = spark.createDataFrame([(0,), (1,), (5,), (9,)], "id long")
    target = spark.createDataFrame([(1,), (5,)], "id long")
    empty = spark.createDataFrame([], "id long")
    assert _ids(inc.after_watermark(src, "id", target, "id")) == [9]
    assert _ids(inc.after_watermark(src, "id", empty, "id")) == [0, 1, 5, 9]        # an empty target admits all
    assert _ids(inc.after_watermark(src, "id", empty, "id", floor=F.lit(0))) == [1, 5, 9]
    assert _ids(inc.after_watermark(src, "id", None, "id")) == [0, 1, 5, 9]


def test_time_watermark(spark):
    src = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 1, 3),)], "t timestamp_ntz")
    target = spark.createDataFrame([(dt.datetime(2024, 1, 2),)], "u timestamp_ntz")
    assert [r.t for r in inc.after_time_watermark(src, "t", target, "u").collect()] == [dt.datetime(2024, 1, 3)]


def test_watermark_through_a_dimension(spark):
    dim_df = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "sk long, nk long")
    fact = spark.createDataFrame([(1,), (2,)], "sk long")
    src = spark.createDataFrame([(15,), (20,), (25,), (35,)], "nk long")
    assert _ids(inc.after_fact_watermark(src, "nk", fact, dim_df, "sk", "nk"), "nk") == [25, 35]
    with_zero = spark.createDataFrame([(0,), (5,)], "nk long")
    assert _ids(inc.after_fact_watermark(with_zero, "nk", fact.limit(0), dim_df, "sk", "nk"), "nk") == [0, 5]


def test_unseen_is_null_safe(spark):
    src = spark.createDataFrame([(None,), (1,), (2,)], "id long")
    stored = spark.createDataFrame([(1,)], "id long")
    with_null = spark.createDataFrame([(None,), (1,)], "id long")
    assert _ids(inc.unseen(src, stored, "id")) == [None, 2]
    assert _ids(inc.unseen(src, with_null, "id")) == [2]


def test_change_comparisons(spark):
    df = spark.createDataFrame([("a", "a"), ("a", None), (None, "a"), (None, None), (None, "")], "e string, m string")
    def flags(**kw):
        return [r.c for r in df.select(dim.changed([F.col("e")], [F.col("m")], **kw).alias("c")).collect()]
    assert flags() == [False, True, True, False, True]
    assert flags(null_safe=False) == [False, False, False, False, False]
    assert flags(blank_nulls=True) == [False, False, True, False, False]
