"""Declared schemas of the raw landings.

The four metadata tables are nightly full extracts (``extract_date`` names the
extract).  The query log is a change feed: one row per captured version of a
query, stamped with ``extracted_at`` when it landed.  Timestamps are UTC
wall-clock values without a zone, so they are declared ``timestamp_ntz``.
"""

from pyspark.sql import types as T

_L, _S, _B, _I = T.LongType(), T.StringType(), T.BooleanType(), T.IntegerType()
_TS, _D = T.TimestampNTZType(), T.DateType()
_MS = T.DecimalType(20, 6)  # epoch milliseconds


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BI_USERS = _struct(
    ("id", _L), ("first_name", _S), ("last_name", _S), ("username", _S), ("email", _S),
    ("active", _B), ("created_on", _TS), ("changed_on", _TS), ("last_login", _TS),
    ("login_count", _I), ("fail_login_count", _I), ("extract_date", _D),
)

BI_DATABASES = _struct(
    ("id", _L), ("database_name", _S), ("sqlalchemy_uri", _S), ("allow_run_async", _B),
    ("cache_timeout", _I), ("configuration_method", _S), ("expose_in_sqllab", _B),
    ("extra", _S), ("force_ctas_schema", _S), ("impersonate_user", _B),
    ("select_as_create_table_as", _B), ("created_by_fk", _L), ("changed_by_fk", _L),
    ("created_on", _TS), ("changed_on", _TS), ("extract_date", _D),
)

BI_DATASETS = _struct(
    ("id", _L), ("table_name", _S), ("schema", _S), ("database_id", _L), ("sql", _S),
    ("is_sqllab_view", _B), ("main_dttm_col", _S), ("cache_timeout", _I), ("offset", _I),
    ("params", _S), ("perm", _S), ("schema_perm", _S), ("template_params", _S), ("uuid", _S),
    ("extra", _S), ("filter_select_enabled", _B), ("is_featured", _B), ("created_by_fk", _L),
    ("changed_by_fk", _L), ("created_on", _TS), ("changed_on", _TS), ("extract_date", _D),
)

BI_CHARTS = _struct(
    ("id", _L), ("slice_name", _S), ("viz_type", _S), ("datasource_id", _L),
    ("datasource_type", _S), ("datasource_name", _S), ("description", _S), ("params", _S),
    ("query_context", _S), ("perm", _S), ("schema_perm", _S), ("uuid", _S),
    ("created_by_fk", _L), ("changed_by_fk", _L), ("last_saved_by_fk", _L),
    ("created_on", _TS), ("changed_on", _TS), ("last_saved_at", _TS), ("extract_date", _D),
)

BI_QUERY_LOG = _struct(
    ("id", _L), ("client_id", _S), ("database_id", _L), ("user_id", _L), ("status", _S),
    ("tab_name", _S), ("sql_editor_id", _S), ("schema", _S), ("sql", _S), ("select_sql", _S),
    ("executed_sql", _S), ("limit", _I), ("limiting_factor", _S), ("select_as_cta", _B),
    ("select_as_cta_used", _B), ("ctas_method", _S), ("progress", _I), ("rows", _L),
    ("error_message", _S), ("start_time", _MS), ("start_running_time", _MS), ("end_time", _MS),
    ("tmp_table_name", _S), ("tmp_schema_name", _S), ("extra_json", _S),
    ("changed_on", _TS), ("extracted_at", _TS),
)

SCHEMAS = {
    "bi_users": BI_USERS,
    "bi_databases": BI_DATABASES,
    "bi_datasets": BI_DATASETS,
    "bi_charts": BI_CHARTS,
    "bi_query_log": BI_QUERY_LOG,
}

# The extract tables, in the order a load processes them.
EXTRACT_TABLES = ("bi_users", "bi_databases", "bi_datasets", "bi_charts")

# The 26 query-log columns that the staged log keeps (all but extracted_at),
# in the staged table's column order.
STAGED_QUERY_COLUMNS = (
    "id", "user_id", "database_id", "changed_on", "client_id", "ctas_method", "sql",
    "executed_sql", "extra_json", "limiting_factor", "limit", "progress", "rows", "schema",
    "select_as_cta", "select_as_cta_used", "select_sql", "sql_editor_id",
    "start_running_time", "start_time", "end_time", "status", "error_message", "tab_name",
    "tmp_schema_name", "tmp_table_name",
)
