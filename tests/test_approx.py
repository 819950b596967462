"""Approximate reports stay within their error bounds against brute force."""

import bisect
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from usagemart.functions.timefmt import elapsed_seconds_double
from usagemart.plans import reports

from conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_user_estimates(spark, folder):
    source = os.path.join(data_root(), folder)
    approx = {(r.local_date, r.database_id): (r.users_estimate, r.queries)
              for r in reports.approx_distinct_users_by_database_day(spark, source).collect()}
    exact = {(r.local_date, r.database_id): (r.users, r.queries)
             for r in reports.distinct_users_by_database_day(spark, source).collect()}
    assert approx.keys() == exact.keys()
    within4 = 0
    for key, (u, q) in exact.items():
        est, q2 = approx[key]
        assert q2 == q
        if u <= 10:
            assert abs(est - u) <= 1
        assert abs(est - u) <= max(1, 0.10 * u)
        within4 += abs(est - u) <= 0.04 * u or abs(est - u) <= 1
    assert within4 >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runtime_percentile_rank_error(spark, folder):
    source = os.path.join(data_root(), folder)
    current = reports.Sources(spark, source).current_log()
    values = defaultdict(list)
    for r in current.where(F.col("status") == "success").select(
            "database_id", elapsed_seconds_double("start_running_time", "end_time").alias("s")).collect():
        if r.s is not None:
            values[r.database_id].append(r.s)
    for r in reports.approx_runtime_percentiles_by_database(spark, source).collect():
        vals = sorted(values[r.database_id])
        n = len(vals)
        assert r.queries == n
        for p, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in vals
            below, at_or_below = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_exact_percentiles_by_buckets(spark):
    import random
    rng = random.Random(5)
    # Made-up run times: one large group with many repeats and negatives, tiny groups of 1 and 2 rows.
    rows = [(1, float(rng.choice([rng.uniform(-5, 50), 7.0, 7.0, 0.0]))) for _ in range(3000)]
    rows += [(2, 3.5), (3, 1.0), (3, 9.0)]
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r.k: (r.queries, r.p50, r.p95, r.p99) for r in reports.exact_percentiles(df, "k", "v").collect()}
    expected = {}
    for key in {k for k, _ in rows}:
        vals = sorted(v for k, v in rows if k == key)
        n = len(vals)
        def pct(p):
            pos = p * (n - 1)
            lo = int(pos)
            hi = min(lo + 1, n - 1)
            return vals[lo] + (pos - lo) * (vals[hi] - vals[lo])
        expected[key] = (n, pct(0.5), pct(0.95), pct(0.99))
    assert got.keys() == expected.keys()
    for key in got:
        assert got[key][0] == expected[key][0]
        for a, b in zip(got[key][1:], expected[key][1:]):
            assert abs(a - b) <= 1e-9 * max(1.0, abs(b))
