"""Worked cases of SQL-text cleaning, feature flags and table extraction."""

import pytest

from usagemart.functions import sqltext, uri
from usagemart.plans.mining import build_query_tables, build_dataset_lineage

# (cleaned text, tables, validation), worked out by hand from the extraction rules.
EXTRACTION_CASES = [
    ("select * from s.a left join s.b on a.k = b.k", "s.a; s.b", True),
    ("select * from b join a on x join b on y", "b; a", True),
    ("select *\nfrom\n\tt\nwhere x", "t", True),
    ("select 1", "", True),
    ("select * from a, b", "a,", True),
    ("select * from t;", "t;", True),
    ("select * from (select * from t) x", "", True),
    ("select extract(year from ts) from t", "t", True),
    ("with c as (select * from t where x) select * from c", "t; c", True),
    ("select * from brand b", "br", True),
    ("select * from t--note\nwhere x", "tnote", False),
    ("select * from a join ", "scrapping invalid", False),
    # Unicode spaces start segments, but tokens split only on space, tab, CR and LF.
    ("select * from\u00a0t\u2003where x", "t\u2003", True),
    (None, "", True),
]

FLAG_CASES = [
    ("select a from t", set()),
    ("with c as (select count(*) from t) select * from c", {"cte", "count"}),
    ("select sum(x), avg (y) from a join b on k group by z having max(x) > min(x) order by 1",
     {"avg", "sum", "max", "min", "join", "group_by", "having", "order_by"}),
    ("select row_number() over (order by x) from t", {"order_by"}),
    ("select row_number () over () from t", {"row_number"}),
    ("select discount(x) from t", {"count"}),
    ("with recursive c as (select 1) select 1", set()),
    ("SELECT COUNT(*) FROM T", set()),
    ("select * from t where d = {{ day }}", {"params"}),
    ("select * from t where d in {{ filter_values('d') }}", {"params", "jinja_template"}),
    ("select {{ a\r }} from t", {"params"}),
    ("select {{ a\n }} from t", set()),
    (None, set()),
]


def test_table_extraction_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(EXTRACTION_CASES)], "id long, sql string")
    got = {r.id: (r.tables, r.validation) for r in build_query_tables(df).collect()}
    for i, (_, tables, valid) in enumerate(EXTRACTION_CASES):
        assert got[i] == (tables, valid), EXTRACTION_CASES[i]


def test_texts_are_cut_after_validation(spark):
    text = "select * from t where x = '" + "a" * 70000 + "'"
    row = build_query_tables(spark.createDataFrame([(1, text)], "id long, sql string")).first()
    assert len(row.sql) == sqltext.MAX_STORED_CHARS and row.tables == "t" and row.validation


def test_feature_flags(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(FLAG_CASES)], "id int, sql string")
    rows = df.select("id", *sqltext.feature_flags("sql"), *sqltext.template_flags("sql")).collect()
    for r in rows:
        got = {k[4:] for k, v in r.asDict().items() if k != "id" and v}
        assert got == FLAG_CASES[r.id][1], FLAG_CASES[r.id][0]


def test_strict_flags_ignore_case_and_need_whole_words(spark):
    df = spark.createDataFrame([("SELECT COUNT(*), ROW_NUMBER() OVER () FROM T",), ("select discount(x) from t",)], "s string")
    a, b = df.select(*sqltext.feature_flags("s", strict=True)).collect()
    assert a.has_count and a.has_row_number and not b.has_count


def test_strict_names(spark):
    # Made-up query text for the test.
    text = 'SELECT * FROM "Sch"."T" join x.y$ on 1 JOIN (select 1) z from t2 fromage from  b FROM t2'
    names = spark.createDataFrame([(text,)], "s string").select(sqltext.strict_names("s").alias("n")).first().n
    assert names == ["sch.t", "x.y$", "t2", "b"]


def test_normalize_sql(spark):
    text = sqltext.EDITOR_BANNER + "\n SELECT\u00a0a\t\x1c FROM  T \u3000"
    got = spark.createDataFrame([(text,)], "s string").select(sqltext.normalize_sql("s").alias("n")).first().n
    assert got == "select a from t"


def test_dataset_lineage_positions(spark):
    df = spark.createDataFrame([(1, "SELECT * FROM b JOIN a ON x JOIN b ON y"), (2, None), (3, "select 1")],
                               "id long, sql string")
    got = sorted(tuple(r) for r in build_dataset_lineage(df).collect())
    assert got == [(1, "a", 2), (1, "b", 1)]


@pytest.mark.parametrize("value, has, masked", [
    ("postgresql://u:secret@h:5432/db", True, "postgresql://u:XXXXXXXXXX@h:5432/db"),
    ("postgresql://u@h:5432/db", False, "postgresql://u@h:5432/db"),
    ("mysql://u:XXXXXXXXXX@h/db", False, "mysql://u:XXXXXXXXXX@h/db"),
    ("sqlite:///x.db", False, "sqlite:///x.db"),
    ("a://u:p@x@h", True, "a://u:XXXXXXXXXX@h"),
    ("a://u:@h", False, "a://u:@h"),
])
def test_uri_masking(spark, value, has, masked):
    # Made-up connection strings for the test.
    r = spark.createDataFrame([(value,)], "u string").select(
        uri.has_password("u").alias("h"), uri.mask_uri("u").alias("m")).first()
    assert (r.h, r.m) == (has, masked)
