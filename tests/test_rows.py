"""Row fingerprints tell rows apart exactly as whole-row comparison does."""

import datetime as dt
from decimal import Decimal

from usagemart.operators.rows import row_fingerprint


def test_fingerprints_match_row_equality(spark):
    # Made-up rows: NULLs in different places, microsecond differences, look-alike texts.
    rows = [
        (1, "a", None, dt.datetime(2024, 1, 1, 0, 0, 0, 1), Decimal("1.500000")),
        (1, "a", None, dt.datetime(2024, 1, 1, 0, 0, 0, 1), Decimal("1.500000")),
        (1, "a", None, dt.datetime(2024, 1, 1, 0, 0, 0, 2), Decimal("1.500000")),
        (1, None, "a", dt.datetime(2024, 1, 1, 0, 0, 0, 1), Decimal("1.500000")),
        (1, "a", "", dt.datetime(2024, 1, 1, 0, 0, 0, 1), Decimal("1.500000")),
        (1, 'a","b', None, None, None),
        (1, "a", '","b', None, None),
        (None, None, None, None, None),
        (None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "id long, x string, y string, t timestamp_ntz, m decimal(20,6)")
    prints = [r.f for r in df.select(row_fingerprint(df).alias("f")).collect()]
    for i in range(len(rows)):
        for j in range(len(rows)):
            assert (prints[i] == prints[j]) == (rows[i] == rows[j]), (rows[i], rows[j])
