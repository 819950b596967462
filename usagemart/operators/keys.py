"""Dense surrogate keys and key lookups.

``dense_keys`` numbers rows 1..n (plus an offset) in key order without the
single-partition window that ``row_number().over(Window.orderBy(key))``
plans.  Rows are sorted into ranges and stored with their place in their
range; a range starts after the rows of all lower ones.  There are as many
ranges as the session has shuffle partitions, fewer for small tables, and only
their sizes, one row each, are added up in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagemart.sources.store import fresh_dir

#: Bits that ``monotonically_increasing_id`` leaves for the row's place in its partition.
PLACE_BITS = 33


def dense_keys(df: DataFrame, order_by: str | list[str], key_col: str, offset: Column | int = 0, ranges: int | None = None) -> DataFrame:
    """Add ``key_col`` = offset + rank in the order of ``order_by`` (1..n, no gaps).

    Rows that are equal there get neighbouring numbers in any order.
    ``offset`` may be a column (for example a scalar subquery on the stored
    maximum key).  The numbered rows are stored in the session's work folder,
    so that both the numbers and the sizes of the ranges come from one sort.
    """
    order = [order_by] if isinstance(order_by, str) else order_by
    dealt = df.repartitionByRange(*order) if ranges is None else df.repartitionByRange(ranges, *order)
    placed = dealt.sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    path = fresh_dir(df.sparkSession, "numbered")
    placed.write.parquet(path)
    rows = df.sparkSession.read.schema(placed.schema).parquet(path).withColumn("_range", F.shiftright("_place", PLACE_BITS))
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    offset = offset if isinstance(offset, Column) else F.lit(offset)
    number = offset + F.col("_before") + F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1) + 1
    return rows.join(F.broadcast(before), "_range").withColumn(key_col, number.cast("bigint")).drop("_range", "_place", "_before")


def max_key(existing: DataFrame | None, key_col: str) -> Column:
    """Stored maximum key as a scalar subquery (0 for no or an empty table)."""
    if existing is None:
        return F.lit(0).cast("bigint")
    return F.coalesce(existing.select(F.max(key_col)).scalar(), F.lit(0)).cast("bigint")


def lookup_key(df: DataFrame, ref_col: str, dim: DataFrame, dim_nk: str, dim_sk: str,
               out_col: str, broadcast: bool = False) -> DataFrame:
    """Add ``out_col``: the dimension's surrogate key for ``df[ref_col]``, 0 when NULL or unmatched.

    Soft-deleted members still match.  The dimension side is joined as-is;
    Spark's adaptive execution broadcasts it when its measured size is small.
    ``broadcast=True`` is only for dimensions of a fixed, known size.
    """
    side = dim.select(F.col(dim_nk).alias("_nk"), F.col(dim_sk).alias("_sk"))
    if broadcast:
        side = F.broadcast(side)
    joined = df.join(side, F.col(ref_col) == F.col("_nk"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_sk"), F.lit(0)).cast("bigint")).drop("_nk", "_sk")
