"""Incremental-load filters: high-water marks and unseen keys.

High-water marks read the target's maximum through a scalar subquery, which
Spark evaluates once and pushes into the source scan as a filter.  The
warehouse jobs default to ``unseen`` (an anti join on the detail key): it
also admits late keys below the mark and does not depend on load clocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def after_watermark(df: DataFrame, col: str, existing: DataFrame | None, existing_col: str,
                    floor: Column | None = None) -> DataFrame:
    """Rows whose ``col`` is above the target's maximum ``existing_col``.

    ``floor`` applies when the target is empty; with no floor an empty target
    admits every row.  A missing target (None) admits every row.
    """
    if existing is None:
        return df
    mark = existing.select(F.max(existing_col)).scalar()
    if floor is not None:
        mark = F.coalesce(mark, floor)
        return df.where(F.col(col) > mark)
    return df.where(mark.isNull() | (F.col(col) > mark))


def after_time_watermark(df: DataFrame, col: str, existing: DataFrame | None, existing_col: str) -> DataFrame:
    """Rows loaded after the target's latest stamp (floor 1900-01-01 00:00)."""
    return after_watermark(df, col, existing, existing_col,
                           floor=F.lit("1900-01-01 00:00:00").cast("timestamp_ntz"))


def after_fact_watermark(df: DataFrame, col: str, fact: DataFrame | None, dim: DataFrame, sk: str,
                         nk: str) -> DataFrame:
    """Rows whose natural key is above the largest natural key the fact already references.

    The fact holds surrogate keys, so the mark is read through the dimension:
    the dimension members the fact points at (a semi join), then their maximum
    natural key.  A fact without rows admits every row.
    """
    if fact is None:
        return df
    referenced = dim.join(fact.select(F.col(sk)).distinct(), sk, "left_semi")
    return after_watermark(df, col, referenced, nk)


def unseen(df: DataFrame, existing: DataFrame | None, key: str, existing_key: str | None = None) -> DataFrame:
    """Rows whose key is not in the target yet (NULL-safe: a stored NULL blocks only NULL)."""
    if existing is None:
        return df
    stored = existing.select(F.col(existing_key or key).alias("_stored_key"))
    return df.join(stored, df[key].eqNullSafe(stored["_stored_key"]), "left_anti")
