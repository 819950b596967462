"""Reading a growing log in batches that stored tables keep up with."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagemart.functions.timefmt import ntz_literal, to_local
from usagemart.sources.commits import CommittedTables, Load

LOG = "bi_query_log"


def quarters(first: _dt.datetime, last: _dt.datetime) -> list[tuple[_dt.datetime, _dt.datetime]]:
    """Calendar quarters from ``first`` to ``last``, as start and end."""
    start, found = _dt.datetime(first.year, (first.month - 1) // 3 * 3 + 1, 1), []
    while start <= last:
        end = _dt.datetime(start.year + start.month // 10, (start.month + 2) % 12 + 1, 1)
        found.append((start, end))
        start = end
    return found


def landed_batches(tables: CommittedTables, log: DataFrame) -> Iterator[tuple[Load, DataFrame]]:
    """What has landed since the last commit of ``tables``, by calendar quarters, each with the load to store it in.

    The load is committed when the next batch is asked for, together with how
    far the log was read.  Loaders treat a batch of many landing days like one
    run per day, so a long backlog takes a few jobs.  An empty log makes one
    empty batch for tables that don't exist yet.
    """
    state = tables.state()
    since = state["loaded"].get(LOG)
    fresh = log if since is None else log.where(F.col("extracted_at") > ntz_literal(since))
    first, last = fresh.agg(F.min("extracted_at"), F.max("extracted_at")).first()
    if first is None and since is None:
        first = last = _dt.datetime(1970, 1, 1)
    for start, end in quarters(first, last) if first else []:
        load = tables.begin()
        yield load, fresh.where((F.col("extracted_at") >= ntz_literal(start)) & (F.col("extracted_at") < ntz_literal(end)))
        load.loaded[LOG] = min(last, end - _dt.timedelta(microseconds=1)).isoformat(" ")
        load.commit()


def landing_stamp(landed: str = "extracted_at") -> Column:
    """The load stamp of a daily run: the end of the UTC day on which a row landed, as local time."""
    return to_local(F.timestamp_add("DAY", F.lit(1), F.to_date(landed).cast("timestamp_ntz")))
