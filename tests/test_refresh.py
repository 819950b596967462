"""Refreshed chart rows, late members and overlooked changes against row-by-row replays."""

import datetime as dt
import os
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from usagemart.plans import fact_refresh, history
from usagemart.sources.commits import CommittedTables
from usagemart.sources.tables import Sources

from conftest import data_root


def by_day(extracts, *columns):
    """Rows of each extract by id."""
    days = defaultdict(dict)
    for row in extracts.select("extract_date", "id", *columns).collect():
        days[row[0]][row[1]] = tuple(row)[2:]
    return dict(sorted(days.items()))


def minute(moment):
    """Local date and minute key."""
    if moment is None:
        return None, 0
    local = moment.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("America/New_York"))
    return local.date(), local.hour * 60 + local.minute + 1


@pytest.mark.parametrize("folder", ["odd"])
def test_chart_rows_follow_their_charts(spark, scratch, folder):
    source = os.path.join(data_root(), folder)
    src = Sources(spark, source)
    got = {row.sk_superset_chart_details: tuple(row)[:9] + (row.updated_at,) for row in fact_refresh.chart_fact_refresh(spark, source, scratch).collect()}
    tables = CommittedTables(spark, scratch)
    keys = {name: {row[0]: row[1] for row in tables.read(name).select(nk, sk).collect()} for name, nk, sk in [
        ("dim_user", "nk_superset_user", "sk_superset_user"), ("dim_database", "nk_superset_database", "sk_superset_database"),
        ("dim_dataset", "nk_superset_dataset_details", "sk_superset_dataset_details"), ("dim_chart", "nk_superset_chart_details", "sk_superset_chart_details"),
        ("dim_chart_type", "nk_superset_chart_type", "sk_superset_chart_type")]}
    datasets, known, stored = by_day(src.datasets, "database_id"), defaultdict(set), {}
    extracts = {"dim_user": by_day(src.users), "dim_database": by_day(src.databases), "dim_dataset": datasets}
    for day, charts in by_day(src.charts, "created_on", "changed_on", "created_by_fk", "changed_by_fk", "datasource_id", "viz_type").items():
        for name, days in extracts.items():
            known[name] |= set(days.get(day, ()))
        key = lambda name, member: keys[name][member] if member in known[name] else 0
        for chart, (created, changed, creator, editor, dataset, kind) in charts.items():
            row = (*minute(created), *minute(changed), key("dim_user", creator), key("dim_user", editor),
                   key("dim_database", datasets[day].get(dataset, (None,))[0]), key("dim_dataset", dataset), keys["dim_chart_type"].get(kind, 0))
            if chart not in stored or stored[chart][:-1] != row:
                stored[chart] = (*row, dt.datetime.combine(day, dt.time(12)).replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("America/New_York")).replace(tzinfo=None))
    assert got == {keys["dim_chart"][chart]: row for chart, row in stored.items()}
    assert len({row[-1] for row in got.values()}) > 1  # some rows were written by later runs
    assert fact_refresh.refresh_chart_fact(tables.begin(), src, day).isEmpty()  # the last extract again


def test_late_members_reach_stored_rows(spark, scratch):
    source = os.path.join(data_root(), "odd")
    src = Sources(spark, source)
    got = {(row.query_id, row.reference, row.member_id, row.extract_date) for row in fact_refresh.late_member_repair(spark, source, scratch).collect()}
    log = [tuple(row) for row in src.query_log.select("id", "changed_on", "extracted_at", "user_id", "database_id").collect()]
    known, fact, expected = {"user": set(), "database": set()}, {}, set()
    users, databases = by_day(src.users), by_day(src.databases)
    for day in users:
        known["user"] |= set(users[day])
        known["database"] |= set(databases[day])
        for query, row in fact.items():
            for reference, (member, found) in row.items():
                if not found and member in known[reference]:
                    row[reference] = member, True
                    expected.add((query, reference, member, day))
        landed = [row for row in log if day == max(users) or row[2] <= dt.datetime.combine(day, dt.time(12))]
        newest = {}
        for row in sorted(landed, key=lambda row: (row[1] is not None, row[1] or dt.datetime.min, row[2])):
            newest[row[0]] = row
        for query, (*_, user, database) in newest.items():
            fact.setdefault(query, {"user": (user, user in known["user"]), "database": (database, database in known["database"])})
    assert got == expected and expected
    stored = CommittedTables(spark, scratch).read(fact_refresh.FACT).collect()
    assert {row.id: (row.sk_superset_user > 0, row.sk_superset_database > 0) for row in stored} == {query: (row["user"][1], row["database"][1]) for query, row in fact.items()}
    # nothing is left to load, so another run changes nothing
    commits = CommittedTables(spark, scratch).numbers()
    assert fact_refresh.late_member_repair(spark, source, scratch).count() == len(expected) and CommittedTables(spark, scratch).numbers() == commits


def test_overlooked_changes(spark):
    day = lambda n: dt.date(2024, 1, n)
    # made-up members over extracts on the 1st, 2nd and 4th: (plain value, dataset_name)
    members = {1: {1: (None, "a"), 2: ("x", "a")},  # from NULL: overlooked
               2: {1: (None, "a"), 2: ("x", "b")},  # the other value gives it away
               3: {1: ("x", None), 2: ("x", "b")},  # NULL counts as '' before: seen
               4: {1: ("x", None), 2: ("x", "")},  # but not if it becomes ''
               5: {1: ("x", "b"), 2: (None, None), 4: (None, None)},  # to NULL: overlooked once
               6: {1: (None, "a"), 4: ("x", "a")},  # not in the extract before
               7: {1: (None, None), 2: (None, None), 4: ("x", None)}}
    rows = [(key, day(n), *values) for key, states in members.items() for n, values in states.items()]
    table = spark.createDataFrame(rows + rows[:3], "id long, extract_date date, value string, dataset_name string")
    got = sorted((row.id, row.extract_date, row.changed_values) for row in history.unnoticed_changes(table, ["value", "dataset_name"]).collect())
    assert got == [(1, day(2), "value"), (4, day(2), "dataset_name"), (5, day(2), "dataset_name, value"), (7, day(4), "value")]


def test_overlooked_changes_cover_all_extract_tables(spark):
    rows = history.overlooked_updates(spark, os.path.join(data_root(), "odd")).collect()
    assert {row.table_name for row in rows} == {"bi_users", "bi_databases", "bi_datasets", "bi_charts"}
    assert len({tuple(row)[:3] for row in rows}) == len(rows)
