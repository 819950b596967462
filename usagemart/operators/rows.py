"""Whole-row fingerprints.

Counting exactly repeated rows needs whole rows to meet in one place.
Shuffling a fixed-size fingerprint instead of the row keeps long text
columns out of the shuffle.  The fingerprint is SHA-256 of the row's JSON
form: field names are included and NULL fields are left out, so two rows get
the same JSON exactly when they are equal (NULLs comparing equal), and
timestamps keep their microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def row_fingerprint(df: DataFrame, columns: list[str] | None = None) -> Column:
    """SHA-256 (hex) of the JSON form of the given columns (all by default)."""
    cols = columns if columns is not None else df.columns
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), _JSON_OPTIONS), 256)
