"""Time expressions.

Source timestamps are UTC wall-clock values without a zone
(``timestamp_ntz``).  Reports use New York wall-clock time.  Every
conversion names its source zone explicitly, so results never depend on the
session time zone; ``date_format`` is avoided for the same reason.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TZ = "America/New_York"
DEFAULT_RUN_TS = "2026-03-09 12:00:00"

_EPOCH = "1970-01-01 00:00:00"


def to_local(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    """UTC wall-clock ``timestamp_ntz`` to wall-clock time in ``tz``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or 'YYYY-MM-DD HH:MM:SS' text."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def run_stamp(run_ts=DEFAULT_RUN_TS, tz: str = LOCAL_TZ) -> Column:
    """The load stamp of a run: its UTC start time as local wall-clock time."""
    return to_local(ntz_literal(run_ts), tz)


def day_start_stamp(day: _dt.date, days_after: int = 0) -> _dt.datetime:
    """Midnight UTC of ``day`` plus ``days_after`` days, as a naive datetime."""
    return _dt.datetime.combine(day, _dt.time()) + _dt.timedelta(days=days_after)


def noon_stamp(day: _dt.date) -> _dt.datetime:
    """12:00 UTC of ``day``: the stamp of the nightly run that loads that extract."""
    return _dt.datetime.combine(day, _dt.time(12))


def minute_key(local_ts: Column) -> Column:
    """Minute-of-day key 1..1440 (60*hour + minute + 1); 0 for NULL."""
    return F.coalesce(F.hour(local_ts) * 60 + F.minute(local_ts) + 1, F.lit(0)).cast("bigint")


def minute_label(key: Column) -> Column:
    """'HH:mm' text of a minute key 1..1440; NULL for 0 (the unknown minute)."""
    k = key - 1
    return F.when(key > 0, F.format_string("%02d:%02d", F.floor(k / 60).cast("int"), (k % 60).cast("int")))


def epoch_ms_to_utc(ms: Column | str) -> Column:
    """Epoch milliseconds (decimal) to a UTC ``timestamp_ntz`` with microsecond precision."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    micros = F.floor(ms * F.lit(1000)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, F.lit(_EPOCH).cast("timestamp_ntz"))


def week_start(d: Column) -> Column:
    """The Monday on or before date ``d``."""
    return F.date_sub(d, F.weekday(d))


def month_start(d: Column) -> Column:
    """First day of the month of date ``d``."""
    return F.trunc(d, "month")


def iso_weekday(d: Column) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return (F.weekday(d) + 1).cast("int")


def elapsed_seconds_decimal(start_ms: Column | str, end_ms: Column | str) -> Column:
    """Run seconds between two epoch-ms decimals, half-up to DECIMAL(8,2).

    NULL when either end is NULL or the value does not fit DECIMAL(8,2); a
    plain cast would fail the whole job on one absurd value.
    """
    start_ms = F.col(start_ms) if isinstance(start_ms, str) else start_ms
    end_ms = F.col(end_ms) if isinstance(end_ms, str) else end_ms
    seconds = (end_ms - start_ms) / F.lit(1000).cast("decimal(4,0)")
    return F.round(seconds, 2).try_cast("decimal(8,2)")


def elapsed_seconds_double(start_ms: Column | str, end_ms: Column | str) -> Column:
    """Run seconds as a double: the exact decimal quotient, then one rounding to double."""
    start_ms = F.col(start_ms) if isinstance(start_ms, str) else start_ms
    end_ms = F.col(end_ms) if isinstance(end_ms, str) else end_ms
    return ((end_ms - start_ms) / F.lit(1000).cast("decimal(4,0)")).cast("double")


def half_up_mean(seconds: str) -> Column:
    """Mean of a DECIMAL(.., 2) column, rounded half-up once to DECIMAL(8,2) by whole-number division."""
    hundredths, count = f"cast(abs(sum({seconds})) * 100 as decimal(38, 0))", f"count({seconds})"
    return F.expr(f"try_cast(sign(sum({seconds})) * ((2 * {hundredths} + {count}) div nullif(2 * {count}, 0)) * 0.01BD as decimal(8, 2))")
