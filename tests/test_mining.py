"""Table mining over whole logs, against a plain-Python statement of the rules."""

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from usagemart.functions import sqltext
from usagemart.plans import mining
from usagemart.sources.tables import Sources

from conftest import data_root

BANNER = sqltext.EDITOR_BANNER


def names_by_rules(text):
    """The default extraction as a scan over single characters; None for an unparsable text."""
    def keyword(at, words):
        return next((w for w in words if text.startswith(w, at) and text[at + len(w):at + len(w) + 1].isspace()), None)

    starts, at = [], 0
    while at < len(text):
        word = text[at].isspace() and keyword(at + 1, ("from", "join"))
        at += 6 if word else 1
        if word:
            starts.append(at)
    names = []
    for start, end in zip(starts, [*(s - 5 for s in starts[1:]), len(text)]):
        # collect the first word after the start, jumping over words that are no names
        word, at = "", start
        while at < end:
            skipped = keyword(at, ("group by", "where", "limit", "order by", "having", "right", "left", "inner", "union", "select", "full", "and"))
            between = keyword(at + 1, ("on", "as")) if text[at].isspace() else None
            if skipped and at + len(skipped) < end or between and at + 1 + len(between) < end:
                at += len(skipped) + 1 if skipped else len(between) + 2
                separator = True
            else:
                separator = text[at] in " \t\r\n"
                if not separator:
                    word += text[at]
                at += 1
            if separator and word:
                break
        if not word:
            return None
        if not set(word) & set("()*"):
            names.append(word.replace("--", ""))
    return list(dict.fromkeys(names))


def mined_by_rules(sql):
    if sql is None:
        return None, "", True
    clean = sql.replace(BANNER, "").lower()
    names = names_by_rules(clean)
    tables = "scrapping invalid" if names is None else "; ".join(names)
    valid = all(part in clean for part in tables.split("; "))
    return clean[:65000], tables[:65000], valid


def strict_by_rules(sql):
    if sql is None:
        return []
    text, name = sql.replace(BANNER, ""), re.compile(r'\s*((?:[\w$.]|"[^"]*")+)')
    after = (name.match(text, word.end()) for word in re.finditer(r"\b(?:from|join)\b", text, flags=re.I))
    found = [match.group(1) for match in after if match]
    return list(dict.fromkeys(n.lower().replace('"', "") for n in found))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def logs(spark, request):
    src = Sources(spark, os.path.join(data_root(), request.param))
    current = src.current_log()
    mined = mining.build_query_tables(mining.build_pending_queries(current, None))
    return current, spark.createDataFrame(mined.collect(), mined.schema)


def test_query_tables_follow_the_rules_on_every_query(logs):
    current, mined = logs
    texts = {r.id: r.sql for r in current.select("id", "sql").collect()}
    got = {r.id: (r.sql, r.tables, r.validation) for r in mined.collect()}
    assert got.keys() == texts.keys()
    bad = [i for i, sql in texts.items() if got[i] != mined_by_rules(sql)]
    assert not bad, [(texts[i][:200], got[i][1][:200], mined_by_rules(texts[i])[1][:200]) for i in bad[:3]]


def test_strict_names_follow_the_rules_on_every_query(spark, logs):
    current, _ = logs
    texts = {r.id: r.sql for r in current.select("id", "sql").collect()}
    text = F.replace(F.col("sql"), F.lit(BANNER), F.lit(""))
    got = {r.id: list(r.n) if r.n is not None else [] for r in current.select("id", sqltext.strict_names(text).alias("n")).collect()}
    bad = [i for i, sql in texts.items() if got[i] != strict_by_rules(sql)]
    assert not bad, [(texts[i][:200], got[i], strict_by_rules(texts[i])) for i in bad[:3]]


def _names(mined_rows):
    out = {}
    for r in mined_rows:
        t = r.tables
        out[r.id] = [] if t in ("", "scrapping invalid") or t is None else t.split("; ")
    return out


def test_reports_on_mined_names(logs):
    current, mined = logs
    cur = {r.id: r for r in current.select("id", "user_id", "database_id", "status").collect()}
    names = _names(mined.collect())
    # table_usage_by_user
    usage = defaultdict(lambda: [set(), set()])
    for i, ns in names.items():
        for n in set(ns):
            u = usage[(cur[i].user_id, n)]
            u[0].add(i)
            if cur[i].status in ("failed", "timed_out"):
                u[1].add(i)
    got = {(r.user_id, r.table_name): (r.queries, r.failed)
           for r in mining.build_table_usage_by_user(current, mined).collect()}
    assert got == {k: (len(v[0]), len(v[1])) for k, v in usage.items()}
    # table_cooccurrence
    pairs = defaultdict(set)
    for i, ns in names.items():
        distinct = sorted(set(ns))
        for a in range(len(distinct)):
            for b in range(a + 1, len(distinct)):
                pairs[(distinct[a], distinct[b])].add(i)
    got = {(r.table_a, r.table_b): r.queries for r in mining.build_table_cooccurrence(mined).collect()}
    assert got == {k: len(v) for k, v in pairs.items()}
    # top_tables_per_database
    per_db = defaultdict(lambda: defaultdict(set))
    for i, ns in names.items():
        if cur[i].database_id is not None:
            for n in ns:
                per_db[cur[i].database_id][n].add(i)
    expected = set()
    for db, counts in per_db.items():
        ranked = sorted(counts.items(), key=lambda kv: (-len(kv[1]), kv[0].encode()))[:10]
        expected |= {(db, k + 1, n, len(ids)) for k, (n, ids) in enumerate(ranked)}
    got = {tuple(r) for r in mining.build_top_tables_per_database(current, mined).collect()}
    assert got == expected
    # extraction_quality_by_database
    mined_rows = {r.id: r for r in mined.collect()}
    quality = defaultdict(lambda: [0, 0, 0, 0])
    for i, r in cur.items():
        q = quality[r.database_id]
        m = mined_rows[i]
        q[0] += 1
        q[1] += not m.validation
        q[2] += m.tables == "scrapping invalid"
        q[3] += m.tables == ""
    got = {r.database_id: (r.queries, r.failed_validation, r.unparsable, r.no_tables)
           for r in mining.build_extraction_quality(current, mined).collect()}
    assert got == {k: tuple(v) for k, v in quality.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lineage_follows_the_rules(spark, folder):
    src = Sources(spark, os.path.join(data_root(), folder))
    from usagemart.sources.tables import snapshot
    datasets = {r.id: r for r in snapshot(src.datasets).collect()}
    charts = snapshot(src.charts).collect()

    def sql_names(sql):
        names = names_by_rules(sql.lower())
        return [] if names in (None, [""]) else names

    expected_ds = set()
    for d in datasets.values():
        if d.sql is not None:
            expected_ds |= {(d.id, n, k + 1) for k, n in enumerate(sql_names(d.sql))}
    assert {tuple(r) for r in mining.build_dataset_lineage(snapshot(src.datasets)).collect()} == expected_ds
    expected_ct = set()
    for c in charts:
        d = datasets.get(c.datasource_id)
        if c.datasource_type != "table" or d is None:
            continue
        if d.sql is None:
            name = (d.table_name if d.schema is None else d.schema + "." + d.table_name).lower()
            expected_ct.add((c.id, name, "physical"))
        else:
            expected_ct |= {(c.id, n, "sql") for n in sql_names(d.sql)}
    got = {tuple(r) for r in mining.build_chart_table_lineage(snapshot(src.charts), snapshot(src.datasets)).collect()}
    assert got == expected_ct


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_shared_by_datasets_and_queries(spark, folder):
    from usagemart.sources.tables import snapshot
    src = Sources(spark, os.path.join(data_root(), folder))
    datasets, queries, users, with_sql = (defaultdict(set) for _ in range(4))
    for d in snapshot(src.datasets, columns=["id", "database_id", "sql", "schema", "table_name"]).collect():
        if d.sql is None:
            names = [(d.table_name if d.schema is None else d.schema + "." + d.table_name).lower()]
        else:
            names = names_by_rules(d.sql.lower()) or []
        for name in filter(None, names):
            datasets[d.database_id, name].add(d.id)
            if d.sql is not None:
                with_sql[d.database_id, name].add(d.id)
    current = src.current_log()
    owners = {r.id: r for r in current.select("id", "database_id", "user_id").collect()}
    for row in mining.build_query_tables(mining.build_pending_queries(current, None)).collect():
        for name in set((row.tables or "").split("; ")) - {"", sqltext.INVALID_TABLES}:
            key = owners[row.id].database_id, name
            queries[key].add(row.id)
            users[key] |= {owners[row.id].user_id} - {None}
    expected = {(*key, len(datasets[key]), len(with_sql[key]), len(queries[key]), len(users[key])) for key in datasets.keys() & queries.keys()}
    found = [tuple(r) for r in mining.dataset_table_usage(spark, os.path.join(data_root(), folder)).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_table_popularity(spark, logs):
    current, mined = logs
    local = spark.createDataFrame(
        current.select("id", "user_id", sqltext.F.convert_timezone(F.lit("UTC"), F.lit("America/New_York"),
                                                                    F.col("changed_on")).alias("t")).collect())
    cur = {r.id: r for r in local.collect()}
    stats = defaultdict(lambda: [set(), set(), []])
    for i, ns in _names(mined.collect()).items():
        for n in set(ns):
            s = stats[n]
            s[0].add(i)
            if cur[i].user_id is not None:
                s[1].add(cur[i].user_id)
            if cur[i].t is not None:
                s[2].append(cur[i].t)
    expected = {n: (len(s[0]), len(s[1]), min(s[2], default=None), max(s[2], default=None)) for n, s in stats.items()}
    got = {r.table_name: (r.queries, r.users, r.first_seen, r.last_seen)
           for r in mining.build_table_popularity(current, mined).collect()}
    assert got == expected


def test_query_tables_mines_each_query_once(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    first = mining.query_tables(spark, source, store_root=scratch).count()
    second = mining.query_tables(spark, source, store_root=scratch)
    assert second.count() == first == second.select("id").distinct().count()
    assert first == Sources(spark, source).query_log.select("id").distinct().count()


def test_edge_cases_of_names(spark):
    # made-up statements
    rows = spark.createDataFrame([("select 1 from -- note",), ("rows from join of a",)], "sql string")
    names = [tuple(r) for r in rows.select(sqltext.lineage_names("sql"), sqltext.strict_names("sql")).collect()]
    assert names[0][0] == []
    assert names[1][1] == ["join", "of"]


def test_mining_twice_under_one_label_keeps_the_table(spark, scratch):
    from usagemart.sources.store import TableStore
    current = spark.createDataFrame([(1, "select * from a.b")], "id long, sql string")
    store = TableStore(spark, scratch)
    for _ in range(2):
        assert mining.run_query_tables(spark, current, store, "r1").count() == 1
