"""Activity analyses against brute force."""

import os
from collections import defaultdict

import pytest

from usagemart.plans import activity
from usagemart.sources.tables import Sources

from conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_transitions(spark, folder):
    log = Sources(spark, os.path.join(data_root(), folder)).query_log
    versions = defaultdict(set)
    for r in log.select("id", "changed_on", "extracted_at", "status", "database_id").collect():
        if r.id is not None:
            versions[r.id].add(tuple(r)[1:])
    low = lambda v: (v is not None, v)  # NULL first
    counts = defaultdict(lambda: [0, set()])
    for i, vs in versions.items():
        ordered = sorted(vs, key=lambda v: (low(v[0]), low(v[1]), low(v[2])))
        for prev, cur in zip(ordered, ordered[1:]):
            if prev[2] != cur[2]:
                c = counts[(cur[3], prev[2], cur[2])]
                c[0] += 1
                c[1].add(i)
    got = {(r.database_id, r.from_status, r.to_status): (r.transitions, r.queries)
           for r in activity.query_status_transitions(spark, os.path.join(data_root(), folder)).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in counts.items()}


def test_sessions_across_hour_buckets(spark):
    from decimal import Decimal
    minute = 60_000
    # Made-up start times (ms): a long chain every 20 minutes over many hours, an exact
    # 30-minute gap (same session), a 30 minutes + 1 ms gap (new session), ties, a second user.
    starts = [(1, i * 20 * minute, "success") for i in range(40)]
    base = 100 * 60 * minute
    starts += [(1, base, "failed"), (1, base, "success"), (1, base + 30 * minute, "success"),
               (1, base + 60 * minute + 1, "timed_out")]
    starts += [(2, 5 * minute, "success"), (2, 3 * 60 * minute, "failed")]
    rows = [(i, u, Decimal(t), s) for i, (u, t, s) in enumerate(starts)]
    df = spark.createDataFrame(rows, "id long, user_id long, start_time decimal(20,6), status string")
    by_user = {}
    for i, u, t, s in rows:
        by_user.setdefault(u, []).append((t, i, s))
    expected = set()
    for u, items in by_user.items():
        items.sort()
        session = [items[0]]
        for prev, cur in zip(items, items[1:]):
            if cur[0] - prev[0] > 1_800_000:
                expected.add((u, session[0][0], session[-1][0], len(session),
                              sum(x[2] in ("failed", "timed_out") for x in session)))
                session = []
            session.append(cur)
        expected.add((u, session[0][0], session[-1][0], len(session),
                      sum(x[2] in ("failed", "timed_out") for x in session)))
    got = {tuple(r) for r in activity.build_user_query_sessions(df).collect()}
    assert got == expected


def test_concurrency_edges(spark):
    import datetime as dt
    from decimal import Decimal
    day, hour = 86_400_000, 3_600_000
    d0 = 20_000 * day
    # Made-up run intervals (ms): one ending exactly at midnight, one starting there,
    # one spanning four days, back-to-back half-open intervals, a zero-length run.
    intervals = [
        (1, d0 + 22 * hour, d0 + day), (1, d0 + day, d0 + day + hour), (1, d0 + 23 * hour, d0 + day + 30 * 60_000),
        (1, d0 + 2 * hour, d0 + 5 * day + hour), (1, d0 + 3 * day + 5, d0 + 3 * day + 10),
        (1, d0 + 3 * day + 10, d0 + 3 * day + 20), (2, d0, d0), (2, d0 + 5, d0 + 6),
    ]
    rows = [(i, db, Decimal(s), Decimal(e)) for i, (db, s, e) in enumerate(intervals)]
    df = spark.createDataFrame(rows, "id long, database_id long, start_running_time decimal(20,6), end_time decimal(20,6)")
    expected = {}
    for db in {r[1] for r in rows}:
        iv = [(int(s), int(e)) for _, d, s, e in rows if d == db and e > s]
        days = {dd for s, e in iv for dd in range(s // day, (e - 1) // day + 1)}
        for dd in days:
            cands = sorted({dd * day} | {t for s, e in iv for t in (s, e) if dd * day <= t < (dd + 1) * day})
            counts = [(sum(s <= t < e for s, e in iv), t) for t in cands]
            peak = max(c for c, _ in counts)
            if peak > 0:
                expected[(db, dd)] = (peak, min(t for c, t in counts if c == peak))
    got = {}
    for r in activity.build_query_concurrency_peak(df).collect():
        dd = (r.day - dt.date(1970, 1, 1)).days
        got[(r.database_id, dd)] = (r.peak_running, int(r.peak_at))
    assert got == expected


def test_status_transitions_across_hour_buckets(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    hour = dt.timedelta(hours=1)
    # Made-up versions of two queries: many versions over many hours, NULL times and statuses, a copy.
    rows = [(1, None, t0, "running", 1), (1, None, t0 + hour, None, 1)]
    statuses = ["running", "running", "success", "failed", "failed", "running", None, "timed_out"]
    for k, st in enumerate(statuses):
        rows.append((1, t0 + k * 40 * dt.timedelta(minutes=1), t0 + k * hour, st, 1 + k % 2))
    rows.append(rows[-1])
    rows += [(2, t0, t0, "running", 3), (2, t0, t0, "success", 3), (2, t0 + 5 * hour, t0 + 6 * hour, "success", 3)]
    df = spark.createDataFrame(rows, "id long, changed_on timestamp_ntz, extracted_at timestamp_ntz, status string, database_id long")
    from collections import defaultdict
    low = lambda v: (v is not None, v)
    per_id = defaultdict(set)
    for r in rows:
        per_id[r[0]].add(r[1:])
    counts = defaultdict(lambda: [0, set()])
    for i, vs in per_id.items():
        ordered = sorted(vs, key=lambda v: (low(v[0]), low(v[1]), low(v[2])))
        for prev, cur in zip(ordered, ordered[1:]):
            if prev[2] != cur[2]:
                c = counts[(cur[3], prev[2], cur[2])]
                c[0] += 1
                c[1].add(i)
    got = {(r.database_id, r.from_status, r.to_status): (r.transitions, r.queries)
           for r in activity.build_query_status_transitions(df).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in counts.items()}
