"""Whole-warehouse loads: continuing, repeating, interrupting, undoing and refreshing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from usagemart.plans import warehouse
from usagemart.plans.audits import ConflictingKeysError, assert_no_conflicting_ids, build_source_key_audit
from usagemart.plans.staging import build_stage_queries
from usagemart.functions.timefmt import run_stamp
from usagemart.sources.commits import CommitConflict, CommittedTables
from usagemart.sources.schemas import EXTRACT_TABLES
from usagemart.sources.tables import Sources

from conftest import data_root


@pytest.fixture(scope="module")
def source():
    return os.path.join(data_root(), "sf0.001")


def landings(spark, source, folder, day):
    """The part of ``source`` that had landed by noon of ``day``."""
    src = Sources(spark, source)
    for name in EXTRACT_TABLES:
        src.raw(name).where(F.col("extract_date") <= F.lit(day)).write.parquet(f"{folder}/{name}.parquet")
    src.query_log.where(F.col("extracted_at") <= F.lit(dt.datetime.combine(day, dt.time(12))).cast("timestamp_ntz")).write.parquet(f"{folder}/bi_query_log.parquet")
    return folder


def contents(wh, table):
    return sorted(map(str, wh.read(table).collect()))


def sound(wh, source):
    rows = warehouse.reconciled(wh, Sources(wh.spark, source)).collect()
    assert {row.table_name for row in rows} == set(warehouse.TABLES)
    return [row for row in rows if row.missing_keys or row.repeated_keys or row.broken_references]


def test_warehouse_life(spark, source, scratch):
    """An early first load, nightly runs over everything that landed since, an undo, and a full refresh on one root."""
    root = f"{scratch}/warehouse"
    early = landings(spark, source, f"{scratch}/early", dt.date(2026, 3, 7))
    wh = warehouse.first_load(spark, early, root)
    users, facts = {row.nk_superset_user: row.sk_superset_user for row in wh.read("dim_user").collect()}, contents(wh, warehouse.QUERY_FACT)
    stamps = {row.id: row.dw_loaded_at for row in wh.read(warehouse.STAGED_QUERIES).collect()}
    wh = warehouse.nightly(spark, source, root)
    assert not sound(wh, source) and wh.tables.numbers() == [1, 2, 3]
    # keys and facts stay as they were, and only queries with a newer version get a new stamp
    assert users.items() <= {row.nk_superset_user: row.sk_superset_user for row in wh.read("dim_user").collect()}.items()
    assert set(facts) <= set(contents(wh, warehouse.QUERY_FACT))
    newer = {row.id for row in Sources(spark, source).query_log.where("extracted_at > timestamp_ntz'2026-03-07 12:00:00'").select("id").distinct().collect()}
    assert {row.id for row in wh.read(warehouse.STAGED_QUERIES).collect() if row.dw_loaded_at != stamps.get(row.id)} <= newer
    # the staged log equals one made from the whole log, stamps aside
    whole = build_stage_queries(Sources(spark, source).current_log(), run_stamp()).drop("dw_loaded_at")
    staged = wh.read(warehouse.STAGED_QUERIES).drop("dw_loaded_at")
    assert staged.exceptAll(whole).isEmpty() and whole.exceptAll(staged).isEmpty()

    # nothing new: no commit; then the last two runs are undone and loaded again
    rows = {row.table_name: row for row in warehouse.warehouse_rollback(spark, source, root).collect()}
    assert set(rows) == set(warehouse.TABLES) and wh.tables.numbers() == [1, 2, 3, 4, 5, 6]
    for table, row in rows.items():
        assert contents(wh, table) == sorted(map(str, wh.read(table, 3).collect()))
        assert row.rows_loaded == row.rows_reloaded and row.changed_keys >= row.rows_loaded - row.rows_restored
    assert rows["dim_user"].changed_keys > 0

    deleted = wh.read("dim_user").where("is_deleted").count()
    counts = {row.table_name: row.rows for row in warehouse.warehouse_full_refresh(spark, source, root, "2026-03-20 12:00:00").collect()}
    renumbered = wh.read("dim_user").collect()
    assert deleted > 0 and counts["dim_user"] == len(renumbered) == rows["dim_user"].rows_reloaded - deleted
    assert sorted(row.sk_superset_user for row in renumbered) == list(range(1, len(renumbered) + 1))
    assert {row.updated_at for row in renumbered} == {dt.datetime(2026, 3, 20, 8)}

    # made-up damage: a query's row twice, the second time for an unknown user, and a chart that is gone from its dimension only
    def ledger():
        return {row.table_name: tuple(row)[1:] for row in warehouse.reconciled(wh, Sources(spark, source)).collect()}
    before, load = ledger(), wh.tables.begin()
    load.append(warehouse.QUERY_FACT, load.read(warehouse.QUERY_FACT).where("sk_superset_query_details = 1").withColumn("sk_superset_user", F.lit(10**9).cast("long")))
    load.replace("dim_chart", load.read("dim_chart").where("sk_superset_chart_details > 1"), "nk_superset_chart_details")
    load.commit()
    assert {table: tuple(b - a for a, b in zip(before[table], row)) for table, row in ledger().items() if row != before[table]} == {
        warehouse.QUERY_FACT: (0, 1, 0, 1, 1), "dim_chart": (0, -1, 1, 0, 0), warehouse.CHART_FACT: (0, 0, 1, 0, 1)}


def test_interrupted_load_leaves_no_trace(spark, source, scratch, monkeypatch):
    def fail(*args):
        raise KeyboardInterrupt
    monkeypatch.setattr(warehouse, "load_log", fail)
    with pytest.raises(KeyboardInterrupt):
        warehouse.first_load(spark, source, scratch)
    wh = warehouse.Warehouse(spark, scratch)
    assert wh.tables.numbers() == [] and wh.read("dim_user") is None and wh.tables.state()["loaded"] == {}


def test_missing_extract_stops_the_run(spark, source, scratch):
    landings(spark, source, f"{scratch}/partial", dt.date(2026, 3, 7))
    Sources(spark, source).users.limit(0).write.mode("overwrite").parquet(f"{scratch}/partial/bi_users.parquet")
    with pytest.raises(warehouse.MissingExtract, match="bi_users"):
        warehouse.nightly(spark, f"{scratch}/partial", f"{scratch}/warehouse")
    assert warehouse.Warehouse(spark, f"{scratch}/warehouse").tables.numbers() == []


def test_load_stops_on_conflicting_ids(spark):
    # Made-up extract: id 2 is delivered twice with different names; id 1 twice identically.
    users = spark.createDataFrame(
        [(1, "a", dt.date(2024, 1, 1)), (1, "a", dt.date(2024, 1, 1)), (2, "b", dt.date(2024, 1, 1)),
         (2, "B", dt.date(2024, 1, 1))], "id long, username string, extract_date date")
    audit = build_source_key_audit({"bi_users": users})
    row = audit.first()
    assert (row.row_count, row.distinct_ids, row.identical_repeats, row.conflicting_ids) == (4, 2, 1, 1)
    with pytest.raises(ConflictingKeysError):
        assert_no_conflicting_ids(audit)
    assert_no_conflicting_ids(build_source_key_audit({"bi_users": users.where("username != 'B'")}))


def test_key_audit_reads_an_extract_once(spark):
    day, later = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    # made-up extracts: rows without an id, one of them twice, an id with two versions and one twice with the same
    rows = [(None, "a", day), (None, "a", day), (None, "b", day), (1, "a", day), (1, None, day), (2, None, day), (2, None, day), (1, "a", later), (3, "c", None)]
    audit = build_source_key_audit({"t": spark.createDataFrame(rows, "id long, username string, extract_date date")})
    assert {tuple(row)[1:] for row in audit.collect()} == {(day, 7, 3, 2, 2, 2, 1), (later, 1, 0, 1, 0, 0, 0), (None, 1, 0, 1, 0, 0, 0)}
    assert audit._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_kept_rows_are_computed_once_and_let_go(spark, source):
    extract = lambda: Sources(spark, source).users.where(F.col("extract_date") == F.lit(dt.date(2026, 3, 7)))
    kept = lambda: "InMemoryRelation" in extract().distinct()._jdf.queryExecution().withCachedData().toString()
    with pytest.raises(KeyboardInterrupt), warehouse.kept_on_disk(extract()):
        assert kept()
        raise KeyboardInterrupt
    assert not kept()


# The tables underneath ------------------------------------------------------------


def test_upserts_write_only_their_rows_and_the_newest_wins(spark, scratch):
    store, expected = CommittedTables(spark, scratch), {}
    for night, (low, high) in enumerate([(0, 1000), (900, 1010), (1005, 1020), (5, 6), (2000, 2000), (1019, 1021)]):
        load = store.begin()
        rows = spark.range(low, high).select("id", F.lit(night).alias("night"))
        assert load.upsert("t", rows, "id").count() == high - low
        load.commit()
        expected |= dict.fromkeys(range(low, high), night)
        assert {row.id: row.night for row in store.read("t").collect()} == expected
    layers = [layer["rows"] for layer in store.state()["tables"]["t"]["layers"]]
    assert layers[0] == 1000 and all(a >= 2 * b for a, b in zip(layers, layers[1:]))
    assert store.read("t", 1).count() == 1000 and store.read("t", 2).where("night = 0").count() == 900


def test_commits_differ_in_rows_that_were_written_between_them(spark, scratch):
    store = CommittedTables(spark, scratch)
    for low, high in ((0, 1000), (990, 1010), (2000, 2001)):
        load = store.begin()
        load.upsert("upserted", spark.range(low, high).select("id", F.lit(low).alias("night")), "id")
        load.append("appended", spark.range(low, high))
        load.replace("replaced", spark.range(high))
        load.commit()
    ids = lambda table, before, after: [sorted(row.id for row in rows.collect()) for rows in store.differing(table, before, after)]
    assert ids("upserted", 3, 1) == [[*range(990, 1010), 2000], [*range(990, 1000)]]
    assert ids("appended", 3, 1) == [[*range(990, 1010), 2000], []]
    assert ids("replaced", 1, 2) == [[*range(1000)], [*range(1010)]]
    assert store.restore(1) == 4 and ids("upserted", 1, 4) == ids("appended", 1, 4) == ids("replaced", 1, 4) == [[], []]


def test_looking_for_new_keys_opens_only_layers_that_can_hold_them(spark, scratch):
    load = CommittedTables(spark, scratch).begin()
    for low, n in ((0, 900), (1000, 300), (5000, 100)):
        load.append("t", spark.range(low, low + n), "id")
    near = lambda low, high: load.read_near("t", spark.range(low, high))
    assert len({os.path.dirname(file) for file in near(1100, 1400).inputFiles()}) == 1 and near(1100, 1400).count() == 200
    assert near(880, 1001).count() == 21 and near(7000, 7100).count() == 0 and near(0, 0).count() == 0


def test_second_of_two_loads_at_once_fails(spark, scratch):
    store = CommittedTables(spark, scratch)
    first, second = store.begin(), store.begin()
    for load in (first, second):
        load.replace("t", spark.range(3))
    first.commit()
    with pytest.raises(CommitConflict):
        second.commit()
    assert store.restore(0) == 2 and store.read("t") is None and store.read("t", 1).count() == 3
