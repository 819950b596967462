"""From buckets of possibly similar items to verified groups, without pairing up whole buckets."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagemart.llm.tables import discard, stored


def similar_groups(members: DataFrame, verify: Callable[[DataFrame], DataFrame], passes: int = 1) -> DataFrame:
    """Groups (id, root) of items that are linked, directly or through others, by similar pairs within buckets.

    ``members`` has (bucket, id).  It is read in so many ``passes``, each for a
    part of the buckets, so that only this part is shuffled at a time.  ``verify`` takes candidate pairs (a, b),
    a < b, and returns (a, b, linked) for those that are linked, plus all that
    could both resemble a third item.  The result is the same as if every two
    members of a bucket were compared.  In each round a bucket's leaders are
    compared with all its members outside their group.  A member leaves only
    when no link of its own can be missing:

    * as a leader, since it has met everyone;
    * after it was linked to a leader, if no member outside the group is near
      enough to that leader to resemble the linked one;
    * when its bucket holds a single group.

    A bucket starts with one leader and gets more in each round.
    """
    none = F.lit(None).cast("long")
    tables = [stored(shared(members.where(F.pmod("bucket", F.lit(passes)) == number)).select(
        "bucket", "id", F.col("id").alias("root"), F.lit(0).cast("long").alias("links")), "buckets") for number in range(passes)]
    open_members = reduce(DataFrame.unionByName, tables)
    groups, leaders_each = stored(open_members.select("id", none.alias("root")).limit(0), "groups"), 1
    while not open_members.isEmpty():
        # Every group sends its best linked member, which may be what the others were copied from; slots by id let large groups send more.
        slots = F.array(F.pmod(F.xxhash64("root", F.lit(leaders_each)), F.lit(leaders_each)),
                        F.pmod(F.xxhash64("id", F.lit(leaders_each)), F.lit(max(leaders_each // 4, 1))) + leaders_each)
        # buckets lean on different leaders, so that no single odd item decides for all of them
        rank = F.struct("links", F.when(F.col("bucket") % 2 == 0, F.bitwise_not("id")).otherwise(F.col("id")))
        leaders = stored(open_members.withColumn("slot", F.explode(slots)).groupBy("bucket", "slot").agg(F.max_by(F.struct("id", "root"), rank).alias("leader")).select(
            "bucket", F.col("leader.id").alias("leader"), F.col("leader.root").alias("leader_root")).distinct(), "leaders")
        compared = open_members.join(leaders, "bucket").where("root != leader_root").select(
            "bucket", "leader", "id", F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
        verified = stored(verify(compared.select("a", "b").distinct()).select("a", "b", "linked"), "links")
        links = verified.where("linked").select("a", "b")
        known = groups
        groups = components(links.unionByName(known.select(F.col("id").alias("a"), F.col("root").alias("b"))))

        root_of = lambda name: groups.select(F.col("id").alias(name), F.col("root").alias(f"{name}_root"))
        met = compared.join(verified, ["a", "b"]).select("bucket", "leader", "id", "linked")
        outside = met.where("not linked").join(root_of("id"), "id", "left").join(root_of("leader"), "leader", "left").where(
            F.coalesce("id_root", "id") != F.coalesce("leader_root", "leader"))
        settled = met.where("linked").join(outside.select("bucket", "leader"), ["bucket", "leader"], "left_anti").select("bucket", "id")
        gone = settled.unionByName(leaders.select("bucket", F.col("leader").alias("id"))).distinct()
        counts = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("new_links"))
        rest = open_members.join(gone, ["bucket", "id"], "left_anti").join(root_of("id"), "id", "left").join(counts, "id", "left").select(
            "bucket", "id", F.coalesce("id_root", "id").alias("root"), (F.col("links") + F.coalesce("new_links", F.lit(0))).alias("links"))
        still_open = stored(several_groups(rest), "buckets")
        discard(*tables, leaders, verified, known)
        tables, open_members = [still_open], still_open
        leaders_each *= 4
    return groups


def near(a: set, b: set) -> bool:
    """Whether a third set can have a Jaccard similarity of 0.8 or more with both.

    One minus the similarity is a distance, so sets within 0.2 of a third are
    within 0.4 of each other: they share at least 0.6 of their items.
    """
    return comparable(len(a), len(b)) and near_sizes(len(a), len(b), len(a & b))


def comparable(a: int, b: int) -> bool:
    """Whether sets of these sizes can be ``near``."""
    return 5 * min(a, b) >= 3 * max(a, b)


def near_sizes(a: int, b: int, common: int) -> bool:
    """``near`` for sets of sizes ``a`` and ``b`` with so many common items."""
    return 5 * common >= 3 * (a + b - common)


def several(name: str) -> Column:
    """Whether a bucket holds more than one value of a column.

    Buckets are shuffled and sorted once; their short rows pass through a buffer that can spill.
    """
    bucket = Window.partitionBy("bucket")
    return F.min(name).over(bucket) < F.max(name).over(bucket)


def several_groups(members: DataFrame) -> DataFrame:
    """Members (bucket, id, root, links) of buckets that hold at least two groups."""
    return members.withColumn("several", several("root")).where("several").select("bucket", "id", "root", "links")


def shared(members: DataFrame) -> DataFrame:
    """Members (bucket, id), once each, of buckets that hold at least two different ids."""
    return members.withColumn("several", several("id")).where("several").select("bucket", "id").distinct()


def components(links: DataFrame) -> DataFrame:
    """Distributed union-find: (id, root) for every id in ``links`` (a, b); the root is the group's least id.

    Rounds of large-star and small-star contraction hang every node under the
    least one it can see; the number of rounds grows with the logarithm of a
    group's size.  Neighbours are only aggregated, never gathered, so a group
    of any size is spread over all tasks.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).where("id != root").distinct(), "edges")
    while True:
        parents = edges.groupBy("id").agg(F.count("*").alias("n"), F.min("root").alias("root"))
        unfinished = parents.where("n > 1").select("id").limit(1).unionByName(
            edges.join(parents.select(F.col("id").alias("root")), "root", "left_semi").select("id").limit(1))
        if unfinished.isEmpty():
            return edges
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.least("id", F.min("root")).alias("least"))
        large = both.where("root > id").join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root")).distinct()
        lowest = large.groupBy("id").agg(F.min("root").alias("least"))
        small = large.join(lowest, "id").select(F.col("root").alias("id"), F.col("least").alias("root")).where("id != root")
        contracted = stored(small.unionByName(lowest.select("id", F.col("least").alias("root"))).distinct(), "edges")
        discard(edges)
        edges = contracted
