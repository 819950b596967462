"""Splitting documents into equal shards that keep linked documents together.

Balanced label propagation: every linked row starts in an arbitrary shard.  In
each round rows ask for the shard that holds most of their neighbours, and as
many may move as capacities allow.  In even rounds every shard may be asked for,
which lets rows of full shards swap; in odd rounds only shards with free places.  Rows without links are placed last and level all shards, so
counts differ by one at most.  Rows are linked through keys they share, never
as pairs, and a key's rows are only counted, so a key may belong to any share
of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagemart.llm.tables import discard, read_table, stored

SHARDS = 16
ROUNDS = 12
#: Rows numbered by one task.
ROWS_PER_TASK = 50_000
#: Keys with a larger share of all links are counted apart; there are fewer than this many, so their counts can be broadcast.
FREQUENT = 1000


def positions(rows: DataFrame, group: str, n: int) -> DataFrame:
    """Add ``at``, the place of each of the ``n`` rows within its group, from 0 without gaps.

    Groups are dealt over parts by ``row`` and parts numbered apart, so a large group takes many tasks.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(n // ROWS_PER_TASK + 1)))
    sizes = dealt.groupBy(group, "part").agg(F.count("*").alias("size"))
    before = sizes.select(group, "part", (F.sum("size").over(Window.partitionBy(group).orderBy("part")) - F.col("size")).alias("before"))
    place = F.row_number().over(Window.partitionBy(group, "part").orderBy("row"))
    return dealt.withColumn("place", place).join(before, [group, "part"]).withColumn("at", F.col("before") + F.col("place") - 1).drop("part", "place", "before")


def linked_rows(links: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``links`` (row, key) whose key has several rows, with ``common`` set for the keys that hold a large share of them."""
    sizes = stored(links.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "link-keys")
    limit = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // frequent
    common = sizes.where(F.col("n") > limit).select("key", F.lit(True).alias("common"))
    marked = links.join(F.broadcast(common), "key", "left")
    rest = marked.where("common is null").join(sizes.where(F.col("n") <= limit), "key", "left_semi")
    return marked.where("common").unionByName(rest.withColumn("common", F.lit(False)))


def wanted(links: DataFrame, labels: DataFrame, choice: list[bool], number: int) -> DataFrame:
    """Each row of ``labels`` (row, shard) with ``target``, the shard with most neighbours among its own and those of ``choice``.

    A row counts as one neighbour of its own.  Neighbours prefer the same one
    of equally good shards, by a hash of their key and the round's number.
    """
    shards = range(len(choice))
    placed = links.join(labels, "row")
    tie = lambda shard: F.pmod(F.xxhash64("key", F.lit(shard), F.lit(number)), F.lit(1 << 20))
    votes = placed.groupBy("key", "common").agg(*[F.count(F.when(F.col("shard") == shard, 1)).alias(f"n{shard}") for shard in shards]).select(
        "key", "common", *[F.when(F.col(f"n{shard}") > 0, F.col(f"n{shard}") * (1 << 20) + tie(shard)).otherwise(0).alias(f"n{shard}") for shard in shards])
    heard = placed.where("common").join(F.broadcast(votes.where("common").drop("common")), "key").unionByName(
        placed.where("not common").join(votes.where("not common").drop("common"), "key"))
    sums = heard.groupBy("row", "shard").agg(F.count("*").alias("keys"), *[F.sum(f"n{shard}").alias(f"n{shard}") for shard in shards])
    own = lambda shard: F.col(f"n{shard}") - (F.col("keys") - 1) * (1 << 20)
    votes_for = lambda shard: F.when(F.col("shard") == shard, own(shard)).when(F.lit(choice[shard]), F.col(f"n{shard}")).otherwise(-1)
    best = F.array_max(F.array(*[F.struct(votes_for(shard).alias("votes"), F.lit(shard).alias("shard")) for shard in shards]))
    return sums.select("row", "shard", best["shard"].alias("target"))


def quotas(demand: dict[tuple[int, int], int], free: list[int]) -> dict[tuple[int, int], int]:
    """How many rows may move between each two shards: as many as want to swap, and others while places are free."""
    free, allowed = list(free), {}
    for (source, target), n in sorted(demand.items()):
        swaps = min(n, demand.get((target, source), 0))
        extra = min(n - swaps, max(free[target], 0))
        free[target] -= extra
        allowed[source, target] = swaps + extra
    return allowed


def propagated(links: DataFrame, labels: DataFrame, capacity: list[int], rounds: int) -> DataFrame:
    """``labels`` (row, shard) after rows have moved to their neighbours, for ``rounds`` rounds or until none may move."""
    shards, idle = len(capacity), 0
    for number in range(rounds):
        load = {row.shard: row.n for row in labels.groupBy("shard").agg(F.count("*").alias("n")).collect()}
        free = [capacity[shard] - load.get(shard, 0) for shard in range(shards)]
        asked = stored(wanted(links, labels, [number % 2 == 0 or places > 0 for places in free], number).withColumn("way", F.col("shard") * shards + F.col("target")), "shard-wishes")
        demand = {(row.shard, row.target): row.n for row in asked.where("shard != target").groupBy("shard", "target").agg(F.count("*").alias("n")).collect()}
        allowed = quotas(demand, free)
        idle = 0 if any(allowed.values()) else idle + 1
        if idle:
            discard(asked)
            if idle == 2 or not demand and min(free) > 0:
                break
            continue
        quota = F.get(F.array(*[F.lit(allowed.get((way // shards, way % shards), 0)).cast("long") for way in range(shards * shards)]), F.col("way"))
        moved = positions(asked, "way", sum(load.values())).select("row", F.when(F.col("at") < quota, F.col("target")).otherwise(F.col("shard")).alias("shard"))
        old, labels = labels, stored(moved, "shard-labels")
        discard(old, asked)
    return labels


def levelled(rows: DataFrame, capacity: list[int]) -> DataFrame:
    """Give every row of ``rows`` (row, shard or NULL) a shard and its ``slot`` there, so that each shard is filled exactly."""
    shards, n = len(capacity), sum(capacity)
    grouped = rows.withColumn("group", F.coalesce("shard", F.lit(shards))).drop("shard")
    load = {row["group"]: row.n for row in grouped.groupBy("group").agg(F.count("*").alias("n")).collect()}
    kept = [min(load.get(shard, 0), capacity[shard]) for shard in range(shards)]
    # rows without a place queue up, first those without a shard, and fill the free places shard by shard
    queue, queued = {shards: 0}, load.get(shards, 0)
    for shard in range(shards):
        queue[shard] = queued - kept[shard]
        queued += load.get(shard, 0) - kept[shard]
    numbered = positions(grouped, "group", n).withColumn("next", F.col("at") + F.get(F.array(*[F.lit(queue[group]).cast("long") for group in range(shards + 1)]), F.col("group")))
    stays = F.col("at") < F.get(F.array(*[F.lit(places).cast("long") for places in [*kept, 0]]), F.col("group"))
    shard, slot, end = F.lit(None).cast("int"), F.lit(None).cast("long"), n - sum(kept)
    for number in reversed(range(shards)):
        start = end - (capacity[number] - kept[number])
        inside = F.col("next") >= start
        shard = F.when(inside & (F.col("next") < end), F.lit(number)).otherwise(shard)
        slot = F.when(inside & (F.col("next") < end), F.col("next") - start + kept[number]).otherwise(slot)
        end = start
    return numbered.withColumns({"shard": F.when(stays, F.col("group")).otherwise(shard).cast("int"), "slot": F.when(stays, F.col("at")).otherwise(slot)}).drop("group", "at", "next")


def balanced_shards(docs: DataFrame, keys: Column, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` and ``slot``, rows that share a key together where they fit.

    ``keys`` is an array of long keys for each row; NULL keys and a NULL array
    link nothing.  Shards are numbered from 0 and hold equally many rows, give
    or take one; slots number each shard's rows from 0 without gaps.  Every row
    counts, repeated ones too.  A shard or slot column of ``docs`` is replaced.
    """
    table = stored(docs.select(F.struct(*[column for column in docs.columns if column not in ("shard", "slot")]).alias("doc"),
                               F.array_distinct(keys).alias("keys"), F.monotonically_increasing_id().alias("row")), "documents-to-shard")
    n = table.count()
    capacity = [n // shards + (shard < n % shards) for shard in range(shards)]
    links = stored(linked_rows(table.select("row", F.explode("keys").alias("key")).where("key is not null")), "links")
    start = stored(links.select("row").distinct().withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")), "shard-labels")
    labels = propagated(links, start, capacity, rounds)
    placed = levelled(table.select("row", "doc").join(labels, "row", "left"), capacity)
    return placed.select("doc.*", "shard", "slot")


def job(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` in 16 shards with equally many rows and equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"))
    return balanced_shards(docs, F.array("key")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
