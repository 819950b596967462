"""Chart history, high-water marks and the refreshed query fact against brute-force versions."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from usagemart.functions.timefmt import to_local
from usagemart.plans import fact_refresh, history
from usagemart.sources.tables import Sources

from conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rows_valid_on_a_date_are_that_extract(spark, folder):
    source = os.path.join(data_root(), folder)
    charts, states = Sources(spark, source).charts, history.chart_history(spark, source).cache()
    assert not states.groupBy("chart_id", "version").count().where("count > 1").count()
    for (day,) in charts.select("extract_date").distinct().collect():
        want = charts.where(F.col("extract_date") == F.lit(day)).select("id", *history.CHART_STATE).distinct()
        got = history.as_of(states, day).select("chart_id", *history.CHART_STATE)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_returning_states_and_gaps_start_new_versions(spark):
    day = lambda n: dt.date(2024, 1, n)
    # made-up extracts on the 1st, 2nd, 4th and 5th: x changes and changes back, y has a gap, z stays NULL
    rows = [("x", 1, "a"), ("x", 2, "b"), ("x", 4, "a"), ("x", 5, "a"), ("x", 5, "a"), ("y", 1, "c"), ("y", 4, "c"), ("z", 2, None), ("z", 4, None)]
    table = spark.createDataFrame([(key, day(n), state) for key, n, state in rows], "key string, extract_date date, state string")
    got = sorted(map(tuple, history.unbroken_states(table, "key", ["state"]).collect()))
    assert got == [("x", 1, day(1), day(2), "a"), ("x", 2, day(2), day(4), "b"), ("x", 3, day(4), None, "a"),
                   ("y", 1, day(1), day(2), "c"), ("y", 2, day(4), day(5), "c"), ("z", 1, day(2), day(5), None)]


def test_marks_lose_late_ids(spark):
    day = lambda n: dt.date(2024, 1, n)
    batches = {1: [0, -5, 7, 7], 2: [7, 3, 9, -6], 4: [3, 10, 8]}
    rows = spark.createDataFrame([(day(n), key) for n, keys in batches.items() for key in keys], "batch_date date, id long")
    seen, expected = set(), []
    for n, keys in batches.items():
        new, mark = set(keys) - seen, max(seen, default=None)
        expected.append((day(n), len(set(keys)), len(new), mark, sum(mark is not None and key <= mark for key in new), len(set(keys) & seen)))
        seen |= set(keys)
    assert sorted(map(tuple, history.mark_losses(rows).collect())) == expected


def test_audit_covers_all_tables(spark, sf_small):
    rows = history.high_water_mark_audit(spark, sf_small).collect()
    assert len({row.table_name for row in rows}) == 5 and all(row.ids == row.new_ids + row.repeated_ids for row in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_fact_matches_daily_runs_by_hand(spark, scratch, folder):
    source = os.path.join(data_root(), folder)
    fact = fact_refresh.query_fact_refresh(spark, source, scratch)
    got = {row.id: (row.version_changed_on, row.version_extracted_at, row.updated_at, row.total_rows)
           for row in fact_refresh.CommittedTables(spark, scratch).read(fact_refresh.FACT).collect()}
    stamp = to_local(F.timestamp_add("DAY", F.lit(1), F.to_date("extracted_at").cast("timestamp_ntz"))).alias("stamp")
    days = defaultdict(set)
    for row in Sources(spark, source).query_log.select("id", "changed_on", "extracted_at", "status", "rows", stamp).collect():
        days[row.extracted_at.date()].add(tuple(row))
    order = lambda row: (row[1] is not None, row[1] or dt.datetime.min, row[2])
    stored = {}
    for day in sorted(days):
        batch = defaultdict(list)
        for row in days[day]:
            batch[row[0]].append(row)
        for key, rows in batch.items():
            if key not in stored:
                stored[key] = max(rows, key=order)
            final = [row for row in rows if row[3] not in (None, "running") and order(row) > order(stored[key])]
            if final:
                stored[key] = max(final, key=order)
    assert {key: (row[1], row[2], row[5]) for key, row in stored.items()} == {key: row[:3] for key, row in got.items()}
    assert fact.count() == len(stored) == fact.select("sk_superset_query_details").distinct().count()
    # a repeated batch writes nothing
    load = fact_refresh.CommittedTables(spark, scratch).begin()
    dims = [load.read(name) for name in ("dim_user", "dim_database", "dim_query")]
    assert fact_refresh.refresh_query_fact(load, Sources(spark, source).query_log.where("extracted_at >= timestamp_ntz'2026-01-01 00:00:00'"), *dims).count() == 0
