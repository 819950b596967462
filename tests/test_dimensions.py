"""Dimension upkeep: keys, syncs over several runs, insert-only extension."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from usagemart.functions.timefmt import run_stamp
from usagemart.operators import dimension as dim
from usagemart.operators.keys import dense_keys
from usagemart.plans import dimensions as dims
from usagemart.sources.tables import Sources, extract_at, extract_dates

from conftest import data_root

CHART_COLS = dims.CHART_DIM


def _members(spark, rows):
    return spark.createDataFrame(rows, "nk_superset_chart_details long, chart_name string, chart_description string")


def _as_dict(df):
    return {r.nk_superset_chart_details: r for r in df.collect()}


def test_chart_dimension_over_three_runs(spark):
    run1 = [(1, "A", None), (2, "B", "x"), (3, "C", "y"), (5, "E", "z"), (6, "F", "w")]
    run2 = [(1, "A", "new"), (2, "B", None), (4, "D", "late"), (5, "E2", "z"), (6, "F", "w"), (7, "G", None)]
    run3 = [(1, "A", "new"), (2, "B", None), (3, "C", "y"), (4, "D", "late"), (5, "E2", "z"), (6, "F", "w"), (7, "G", None)]
    nk, sk = "nk_superset_chart_details", "sk_superset_chart_details"
    s1, s2, s3 = (run_stamp(dt.datetime(2024, 1, d, 12)) for d in (1, 2, 3))
    d1 = dim.sync(None, _members(spark, run1), nk, sk, dims.CHART_TRACKED, s1, CHART_COLS)
    d1 = spark.createDataFrame(d1.collect(), d1.schema)
    assert {k: v.sk_superset_chart_details for k, v in _as_dict(d1).items()} == {1: 1, 2: 2, 3: 3, 5: 4, 6: 5}
    d2 = dim.sync(d1, _members(spark, run2), nk, sk, dims.CHART_TRACKED, s2, CHART_COLS)
    d2 = spark.createDataFrame(d2.collect(), d2.schema)
    m2 = _as_dict(d2)
    assert m2[1].chart_description == "new" and m2[1].updated_at == dt.datetime(2024, 1, 2, 7)
    assert m2[2].chart_description is None and m2[2].updated_at == dt.datetime(2024, 1, 2, 7)
    assert m2[3].is_deleted and m2[3].chart_name == "C"
    assert m2[4].sk_superset_chart_details == 6 and m2[7].sk_superset_chart_details == 7
    assert m2[5].chart_name == "E2" and m2[5].sk_superset_chart_details == 4
    assert m2[6].updated_at == dt.datetime(2024, 1, 1, 7)
    d3 = dim.sync(d2, _members(spark, run3), nk, sk, dims.CHART_TRACKED, s3, CHART_COLS)
    m3 = _as_dict(spark.createDataFrame(d3.collect(), d3.schema))
    assert not m3[3].is_deleted and m3[3].sk_superset_chart_details == 3
    assert m3[6].updated_at == dt.datetime(2024, 1, 1, 7)
    # A rerun on the same extract changes nothing.
    again = dim.sync(spark.createDataFrame(d3.collect(), d3.schema), _members(spark, run3), nk, sk,
                     dims.CHART_TRACKED, s3, CHART_COLS)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, d3.collect()))


def test_dense_keys_match_global_rank_across_buckets(spark):
    ids = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("k")).distinct()
    keyed = dense_keys(ids, "k", "sk", offset=10, ranges=12)
    got = sorted((r.k, r.sk) for r in keyed.collect())
    expected = [(k, i + 11) for i, k in enumerate(sorted(r.k for r in ids.collect()))]
    assert got == expected


def test_changes_of_a_sync_come_from_one_comparison(spark):
    """Only new, changed, deleted and returned members, with the keys of a whole sync; stored and incoming rows are compared once."""
    columns, stamp = ["sk", "nk", "name", "is_deleted", "updated_at"], F.lit("now")
    stored = spark.createDataFrame([(1, 10, "same", False, "old"), (2, 20, None, False, "old"), (3, 30, "gone", False, "old"), (7, 40, "back", True, "old"),
                                    (5, 50, "gone before", True, "old")], "sk long, nk long, name string, is_deleted boolean, updated_at string")
    members = spark.createDataFrame([(10, "same"), (20, "named"), (40, "back"), (35, None), (5, "low"), (None, "no key")], "nk long, name string")
    sync = lambda **options: dim.sync(stored, members, "nk", "sk", ["name"], stamp, columns, **options)
    changes = sync(changes_only=True)
    rows = sorted(map(tuple, changes.collect()))
    assert rows == sorted(tuple(row) for row in sync().collect() if row.updated_at == "now")
    assert rows == [(2, 20, "named", False, "now"), (3, 30, "gone", True, "now"), (7, 40, "back", False, "now"),
                    (8, None, "no key", False, "now"), (9, 5, "low", False, "now"), (10, 35, None, False, "now")]
    leaves = changes._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert "LogicalRDD" not in [leaves.apply(at).nodeName() for at in range(leaves.size())]


def test_extend_continues_keys_and_ignores_stored_codes(spark):
    cols = ["sk_superset_chart_type", "nk_superset_chart_type", "chart_type_name", "updated_at"]
    existing = spark.createDataFrame([(1, "pie", "Pie Chart", dt.datetime(2024, 1, 1))],
                                     "sk_superset_chart_type long, nk_superset_chart_type string, chart_type_name string, updated_at timestamp_ntz")
    batch = spark.createDataFrame([("pie", "Pie Chart"), ("sankey", "sankey"), ("bar", "Time-series Bar Chart")],
                                  "nk_superset_chart_type string, chart_type_name string")
    rows = dim.extend(existing, batch, "nk_superset_chart_type", "sk_superset_chart_type", run_stamp(), cols).collect()
    assert sorted((r.nk_superset_chart_type, r.sk_superset_chart_type) for r in rows) == [("bar", 2), ("sankey", 3)]


def test_chart_type_labels(spark):
    df = spark.createDataFrame([("dist_bar",), ("cal_heatmap",), ("sankey",), (None,)], "c string")
    got = {r.c: r.l for r in dims.label_codes(df, "c", dims.chart_type_labels(spark), "l").collect()}
    assert got == {"dist_bar": "Bar Chart", "cal_heatmap": "Calendar Heatmap ", "sankey": "sankey", None: None}


def _replay_by_hand(spark, source_dir, name):
    """The sync rules applied row by row in Python, over each extract's members."""
    table, members, nk, sk, tracked, columns = dims.MUTABLE_DIMENSIONS[name]
    extracts = Sources(spark, source_dir).raw(table)
    stored = {}
    for day in extract_dates(extracts):
        stamp = spark.range(1).select(run_stamp(dt.datetime.combine(day, dt.time(12))).alias("s")).first().s
        incoming = {r[nk]: r.asDict() for r in members(extract_at(extracts, day)).collect()}
        top = max((m[sk] for m in stored.values()), default=0)
        for key, m in stored.items():
            if key not in incoming and not m["is_deleted"]:
                m.update(is_deleted=True, updated_at=stamp)
        for key in sorted(incoming):
            new = incoming[key]
            if key in stored:
                old = stored[key]
                if old["is_deleted"] or any(old[c] != new[c] for c in tracked):
                    old.update(new, is_deleted=False, updated_at=stamp)
            else:
                top += 1
                stored[key] = dict(new, **{sk: top, "is_deleted": False, "updated_at": stamp})
    return sorted(tuple(m[c] for c in columns) for m in stored.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, job", [
    ("dim_user", dims.dim_user_sync),
    ("dim_database", dims.dim_database_sync),
    ("dim_dataset", dims.dim_dataset_sync),
    ("dim_chart", dims.dim_chart_sync),
])
def test_sync_replay_matches_rules_by_hand(spark, scratch, folder, name, job):
    source_dir = os.path.join(data_root(), folder)
    columns = dims.MUTABLE_DIMENSIONS[name][5]
    got = sorted(tuple(r[c] for c in columns) for r in job(spark, source_dir, store_root=scratch).collect())
    assert got == _replay_by_hand(spark, source_dir, name)


def test_incremental_chart_fact_appends_each_chart_once_with_stable_keys(spark, scratch):
    from usagemart.plans import facts
    from usagemart.sources.store import TableStore
    source = os.path.join(data_root(), "sf0.001")
    fact = facts.fact_charts_incremental(spark, source, store_root=scratch).collect()
    store = TableStore(spark, scratch)
    chart_keys = {r.sk_superset_chart_details: r.nk_superset_chart_details
                  for r in store.read_latest("dim_chart").collect()}
    charts = Sources(spark, source).charts
    first_seen = {r.id: r.d for r in charts.groupBy("id").agg(F.min("extract_date").alias("d")).collect()}
    assert len(fact) == len(first_seen) == len({r.sk_superset_chart_details for r in fact})
    for r in fact:
        chart_id = chart_keys[r.sk_superset_chart_details]
        stamp = dt.datetime.combine(first_seen[chart_id], dt.time(12))
        local = spark.range(1).select(run_stamp(stamp).alias("s")).first().s
        assert r.updated_at == local and r.count_of_charts == 1


def test_dense_keys_on_text_keys_across_buckets(spark):
    codes = spark.range(0, 3000).select(F.format_string("code_%05d", (F.col("id") * 7919) % 3001).alias("c")).distinct()
    keyed = dense_keys(codes, "c", "sk", ranges=12)
    got = sorted((r.c, r.sk) for r in keyed.collect())
    assert got == [(c, i + 1) for i, c in enumerate(sorted(r.c for r in codes.collect()))]
