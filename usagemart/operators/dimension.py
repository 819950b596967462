"""Dimension upkeep: first loads, type-1 sync with soft deletes, insert-only extension.

A mutable dimension has one row per natural key with a surrogate key, an
``is_deleted`` flag and an ``updated_at`` stamp, and keeps no history.  A
sync compares the stored dimension with the newest members in one full outer
join on the natural key and sorts every key into one class:

* ``deleted``  - stored live member missing from the source: flagged, attributes kept, stamped;
* ``updated``  - stored member present in the source whose tracked values differ
  (NULL-safely) or which was deleted: takes the source's attributes, revived, stamped;
* ``new``      - key never stored: inserted with keys after the stored maximum, in key order;
* ``same``     - everything else keeps every value.

Surrogate keys never change, so facts written earlier keep pointing at the
right member.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagemart.operators.keys import dense_keys, max_key

DELETED, UPDATED, NEW, SAME = "deleted", "updated", "new", "same"


def first_load(members: DataFrame, nk: str, sk: str, stamp: Column, columns: list[str]) -> DataFrame:
    """Number members 1..n in natural-key order, mark them live and stamp them."""
    keyed = dense_keys(members, nk, sk)
    return keyed.withColumn("is_deleted", F.lit(False)).withColumn("updated_at", stamp).select(*columns)


def changed(existing: list[Column], incoming: list[Column], null_safe: bool = True,
            blank_nulls: bool = False) -> Column:
    """Any pair differs.

    NULL-safe by default.  ``null_safe=False`` misses changes to or from NULL;
    ``blank_nulls=True`` reads a stored NULL as '' first, so only a change
    from NULL to non-empty text counts among NULL changes.
    """
    if blank_nulls:
        existing = [F.coalesce(a, F.lit("")) for a in existing]
        null_safe = False
    if null_safe:
        diffs = [~a.eqNullSafe(b) for a, b in zip(existing, incoming)]
    else:
        diffs = [F.coalesce(a != b, F.lit(False)) for a, b in zip(existing, incoming)]
    return reduce(lambda x, y: x | y, diffs, F.lit(False))


def classify(existing: DataFrame, members: DataFrame, nk: str, sk: str, tracked: list[str]) -> DataFrame:
    """Full outer join of stored and incoming members with a ``_class`` column.

    Stored attributes are prefixed ``_e_``, incoming ones ``_m_``.
    """
    attrs = [c for c in members.columns if c != nk]
    e = existing.select(nk, sk, "is_deleted", "updated_at", *[F.col(a).alias("_e_" + a) for a in attrs])
    m = members.select(nk, *[F.col(a).alias("_m_" + a) for a in attrs]).withColumn("_in", F.lit(True))
    j = e.join(m, nk, "full_outer")
    in_e, in_m = F.col(sk).isNotNull(), F.col("_in").isNotNull()
    diff = changed([F.col("_e_" + c) for c in tracked], [F.col("_m_" + c) for c in tracked])
    cls = (F.when(~in_e, F.lit(NEW))
           .when(~in_m, F.when(F.col("is_deleted"), F.lit(SAME)).otherwise(F.lit(DELETED)))
           .when(F.col("is_deleted") | diff, F.lit(UPDATED))
           .otherwise(F.lit(SAME)))
    return j.withColumn("_class", cls)


def sync(existing: DataFrame | None, members: DataFrame, nk: str, sk: str, tracked: list[str],
         stamp: Column, columns: list[str], changes_only: bool = False) -> DataFrame:
    """Next state of a mutable dimension from the stored one and the incoming members.

    ``members`` has one row per natural key.  ``existing`` is None on a first run.
    ``changes_only`` leaves out the members that stay the same.
    """
    if existing is None:
        return first_load(members, nk, sk, stamp, columns)
    attrs = [c for c in members.columns if c != nk]
    j = classify(existing, members, nk, sk, tracked)
    take_new = F.col("_class").isin(UPDATED, NEW)
    touched = F.col("_class") != F.lit(SAME)
    out = j.select(
        nk, sk, "_class",
        *[F.when(take_new, F.col("_m_" + a)).otherwise(F.col("_e_" + a)).alias(a) for a in attrs],
        F.when(F.col("_class") == DELETED, F.lit(True))
         .when(take_new, F.lit(False)).otherwise(F.col("is_deleted")).alias("is_deleted"),
        F.when(touched, stamp).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    if changes_only:
        # New members are numbered ahead of the other changes, so the members are compared once for both.
        changes = out.where(touched).withColumn("_known", F.col("_class") != NEW)
        numbered = dense_keys(changes, ["_known", nk], "_number", offset=max_key(existing, sk))
        return numbered.withColumn(sk, F.when(F.col("_known"), F.col(sk)).otherwise(F.col("_number"))).select(*columns)
    kept = out.where(F.col("_class") != NEW).drop("_class")
    added = dense_keys(out.where(F.col("_class") == NEW).drop("_class", sk), nk, sk,
                       offset=max_key(existing, sk))
    return kept.select(*columns).unionByName(added.select(*columns))


def extend(existing: DataFrame | None, batch: DataFrame, nk: str, sk: str, stamp: Column,
           columns: list[str]) -> DataFrame:
    """Rows of an insert-only dimension to append: batch keys never stored.

    New keys continue after the stored maximum in natural-key order, so
    batches never restart numbering or collide.  The anti join is NULL-safe,
    so a stored NULL key does not block later rows.
    """
    fresh = batch
    if existing is not None:
        stored = existing.select(F.col(nk).alias("_nk"))
        fresh = batch.join(stored, batch[nk].eqNullSafe(stored["_nk"]), "left_anti")
    keyed = dense_keys(fresh, nk, sk, offset=max_key(existing, sk))
    return keyed.withColumn("updated_at", stamp).select(*columns)
