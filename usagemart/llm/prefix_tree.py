"""How conversations share their beginnings, as a tree of common prefixes.

Turns are numbered by a dictionary, conversations sorted by their turns and cut
into ranges.  Each range becomes a ternary search tree, in which a turn is found
by comparing numbers instead of looking through all continuations; inserting
medians first keeps it balanced.  Totals are then added up from the last node to
the first.  Only prefixes that also begin a conversation of a neighbouring range
are incomplete; these few are summed afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagemart.llm.tables import discard, read_table, small_batches, stored

#: Turns in one range; a task keeps a few hundred bytes for each.
TURNS_PER_RANGE = 100_000
#: Members that end at an incomplete node travel in pieces of this size.
PIECE = 1000

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
         "key binary, parent_key binary, range int, piece int, ends binary")
TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


class Tree:
    """A ternary search tree over sequences of numbers.

    Nodes are numbered as they are made, so parents come before children.  Node
    0 is the empty sequence.  ``low`` and ``high`` lead to alternatives for a
    node's number, ``down`` to the next place in the sequence.
    """

    def __init__(self) -> None:
        self.value, self.low, self.high, self.down, self.parent, self.depth, self.size = [0], [0], [0], [0], [0], [0], [0]

    def add(self, parent: int, value: int, size: int) -> int:
        for column, entry in ((self.value, value), (self.low, 0), (self.high, 0), (self.down, 0), (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.size, size)):
            column.append(entry)
        return len(self.value) - 1

    def insert(self, values: list[int], sizes: list[int]) -> int:
        """The node of a sequence, made if need be."""
        node = 0
        for value, size in zip(values, sizes):
            links, at = self.down, node
            while links[at] and self.value[links[at]] != value:
                at = links[at]
                links = self.low if value < self.value[at] else self.high
            if not links[at]:
                links[at] = self.add(node, value, size)
            node = links[at]
        return node

    def path(self, values: list[int]) -> Iterator[int]:
        """Nodes of all prefixes of ``values`` that the tree has."""
        node = 0
        yield node
        for value in values:
            node = self.down[node]
            while node and self.value[node] != value:
                node = self.low[node] if value < self.value[node] else self.high[node]
            if not node:
                return
            yield node


def medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first, then the middles of both halves, and so on."""
    ranges = [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def digest(conv_ids: list[int]) -> str:
    return sha256(",".join(map(str, conv_ids)).encode()).hexdigest()


def range_nodes(number: int, rows: list[tuple[list[int], int, list[int]]], before: list[int] | None, after: list[int] | None) -> Iterator[tuple]:
    """``NODES`` rows of one range of conversations (turns, conv_id, sizes).

    ``before`` and ``after`` are the turns of its neighbours.  Prefixes of
    these get a key.  What they share with ``before`` was counted there, and a
    childless prefix of ``after`` is left to the ranges that follow.
    """
    rows.sort()
    sequences = []
    for turns, same in groupby(rows, key=lambda row: row[0]):
        same = list(same)
        sequences.append((turns, same[0][2], [conv_id for _, conv_id, _ in same]))
    tree, ends = Tree(), {}
    for at in medians(len(sequences)):
        turns, sizes, members = sequences[at]
        ends[tree.insert(turns, sizes)] = members

    known = set() if before is None else set(tree.path(before))
    unfinished = set() if after is None else set(tree.path(after))
    keys: dict[int, bytes] = {}
    for turns in (before, after):
        name = blake2b(digest_size=16)
        for node in tree.path(turns or []):
            if node:
                name.update(tree.value[node].to_bytes(8, "little", signed=True))
            keys[node] = name.digest()

    n = len(tree.value)
    first, convs, children, leaves, saved = [None] * n, [0] * n, [0] * n, [0] * n, [0] * n
    for node in reversed(range(n)):
        members = ends.get(node, [])
        first[node] = min(least for least in (first[node], *members[:1]) if least is not None)
        convs[node] += len(members)
        leaves[node] += not tree.down[node] and node not in unfinished
        saved[node] += (convs[node] - (node not in known)) * tree.size[node]
        if node:
            parent = tree.parent[node]
            first[parent] = first[node] if first[parent] is None else min(first[parent], first[node])
            children[parent] += node not in known
            convs[parent] += convs[node]
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    for node in range(n):
        parent, members = tree.parent[node], ends.get(node, [])
        shared = node in keys
        yield (first[node], tree.depth[node], first[parent] if node and parent not in keys else None, convs[node], children[node], leaves[node], saved[node],
               None if shared else digest(members), keys.get(node), keys.get(parent) if node else None, number, None, None)
        for start in range(0, len(members) if shared else 0, PIECE):
            piece = ",".join(map(str, members[start:start + PIECE])).encode()
            yield (None,) * 8 + (keys[node], None, number, start // PIECE, piece)


def digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each key's pieces, joined by commas in order, one piece in memory at a time."""
    def run(batches):
        key, state = None, None
        for batch in small_batches(batches, 500):
            found = []
            for next_key, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if next_key == key:
                    state.update(b",")
                else:
                    if key is not None:
                        found.append((key, state.hexdigest()))
                    key, state = next_key, sha256()
                state.update(piece)
            yield pa.RecordBatch.from_pylist([{"key": name, "sha": sha} for name, sha in found], pa.schema([("key", pa.binary()), ("sha", pa.string())]))
        if key is not None:
            yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "sha": [state.hexdigest()]})
    return pieces.repartition("key").sortWithinPartitions("key", "range", "piece").select("key", "ends").mapInArrow(run, "key binary, sha string")


def sequences(turns: DataFrame) -> DataFrame:
    """Each conversation of ``turns`` (conv_id, turn, role, text) as arrays: numbers of its turns, and bytes of their texts.

    Turns go by ``turn``, NULL first, equal ones by role and then in an order
    that depends on the turn alone.  A conversation's numbers must fit into one
    task, at some 50 bytes for a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.octet_length(text).alias("size"),
        F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)).alias("name"))
    dictionary = stored(named.select("name").distinct().withColumn("number", F.monotonically_increasing_id()), "turn-numbers")
    items = named.join(dictionary, "name").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "number", "size"))).alias("items"))
    return items.select("conv_id", F.col("items.number").alias("turns"), F.col("items.size").alias("sizes"))


def prefix_tree(conversations: DataFrame, turns_per_range: int = TURNS_PER_RANGE) -> DataFrame:
    """One row for each different beginning of ``conversations`` (conv_id, turns, sizes), the empty one included.

    ``turns`` are arrays of numbers; equal ones stand for equal turns, whose
    bytes ``sizes`` holds.  Columns: ``conv_id``, the least of the conversations
    that begin so; ``depth``, the number of turns; ``parent_conv_id``, the one
    of the beginning a turn shorter; ``n_convs``; ``n_children``, the different
    next turns; ``n_leaves``, the different whole ends below; ``saved_tokens``,
    the bytes saved here and below if common turns are kept once;
    ``ends_sha256``, a digest of the conversations that end here.  No
    conversations, no rows.
    """
    kept = stored(conversations.select("conv_id", "turns", "sizes"), "conversations")
    ranges = kept.agg(F.coalesce(F.sum(F.size("turns") + 1), F.lit(0))).first()[0] // turns_per_range + 1
    dealt = stored(kept.repartitionByRange(ranges, "turns", "conv_id").withColumn("range", F.spark_partition_id()), "conversation-ranges")
    discard(kept)
    order = Window.orderBy("range")  # one row for each range
    ends = dealt.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last")).select(
        "range", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))

    def build(key, rows, neighbours):
        conversations = list(zip(*(rows.column(name).to_pylist() for name in ("turns", "conv_id", "sizes"))))
        before, after = neighbours.column("before")[0].as_py(), neighbours.column("after")[0].as_py()
        columns = zip(*range_nodes(key[0].as_py(), conversations, before, after))
        kinds = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.binary()]
        return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)], [field.split()[0] for field in NODES.split(", ")])

    parts = stored(dealt.groupBy("range").cogroup(ends.groupBy("range")).applyInArrow(build, NODES), "prefixes")
    nodes = parts.where("ends is null")
    shared = nodes.where("key is not null").groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in TOTALS])
    named = shared.join(digests(parts.where("ends is not null")), "key", "left").withColumns({
        "ends_sha256": F.coalesce("sha", F.lit(digest([]))), "parent_conv_id": F.lit(None).cast("long")})
    columns = ["conv_id", "depth", "parent_conv_id", *TOTALS, "ends_sha256"]
    whole = nodes.where("key is null").select("parent_key", *columns).unionByName(named.select("parent_key", *columns))
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    return whole.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent")).select(columns)


def branched(conversations: DataFrame, family: int = 5, most: int = 8) -> DataFrame:
    """Conversations as continuations of a common start.

    The first ``h`` turns of each are replaced by those of the first
    conversation of its family of ``family`` neighbouring ids, where ``h``, 0
    to ``most``, is drawn by its id.
    """
    start = F.col("conv_id") - F.col("conv_id") % family
    heads = conversations.where(F.col("conv_id") % family == 0).select(
        F.col("conv_id").alias("start"), F.slice("turns", 1, most).alias("head"), F.slice("sizes", 1, most).alias("head_sizes"))
    h = (F.crc32(F.col("conv_id").cast("string")) % (most + 1)).cast("int")

    def spliced(head: str, own: str):
        rest = F.slice(own, F.col("h") + 1, F.greatest(F.size(own) - F.col("h"), F.lit(0)))
        return F.when(F.col(head).isNull(), rest).otherwise(F.concat(F.slice(head, F.lit(1), F.col("h")), rest)).alias(own)

    return conversations.withColumns({"start": start, "h": h}).join(heads, "start", "left").select("conv_id", spliced("head", "turns"), spliced("head_sizes", "sizes"))


def job(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of ``conversations``, branched so that families of five share their start."""
    return prefix_tree(branched(stored(sequences(read_table(spark, folder, "conversations")), "turn-sequences")))
