"""Near-duplicate documents by order-preserving MinHash and banded alignment.

A document's items are its runs of five words, each labelled with how often it
occurred before.  Each sketch takes the few items with the least hashes and
keeps them in text order, so texts collide when they share passages in the same
order: the sketch follows edit similarity where plain MinHash sees only sets.
Candidates are verified by aligning the two sequences of word runs within a
band as wide as the similarity allows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.llm.linking import comparable, near_sizes, similar_groups
from usagemart.llm.tables import read_table, small_batches, stored, text_bytes
from usagemart.llm.words import words

RUN_WORDS = 5
SIMILARITY = 0.8
#: Sketches per document and items per sketch: a pair at the threshold shares half of them, a pair at 0.3 hardly one.
SKETCHES, ITEMS = 16, 3

SKETCHED = "id long, copy binary, sketches array<long>"


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def runs(tokens: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' runs of five words in a row, and how many each text has; a shorter text is one run."""
    number: dict[bytes, int] = {}
    padded = [text + [b""] * (RUN_WORDS - len(text)) for text in tokens]
    ids = np.array([number.setdefault(word, len(number)) for text in padded for word in text], np.int64)
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in number], np.uint64)[ids]
    combined = np.zeros(len(hashes) - RUN_WORDS + 1, np.uint64)
    for place in range(RUN_WORDS):
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + hashes[place:len(hashes) - RUN_WORDS + 1 + place]
    sizes = np.array([len(text) for text in padded])
    whole = np.ones(len(hashes), bool)  # runs that don't reach into the next text
    ends = np.cumsum(sizes)
    for place in range(1, RUN_WORDS):
        whole[ends - place] = False
    return mixed(combined[whole[:len(combined)]]), sizes - RUN_WORDS + 1


def labelled_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Like ``runs``, but each hash also depends on how often the text had that run before, so all of a text's differ."""
    hashes, sizes = runs([words(text) for text in texts])
    text = np.repeat(np.arange(len(sizes)), sizes)
    own = hashes ^ mixed(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    ordered = own[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    repeats = np.arange(len(own)) - np.repeat(first, np.diff(first, append=len(own)))
    labelled = hashes.copy()
    labelled[order] += repeats.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
    return labelled, sizes


def sketch(texts: list[bytes]) -> np.ndarray:
    """One row of ``SKETCHES`` numbers per text."""
    labelled, sizes = labelled_runs(texts)
    starts = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(sizes)), sizes)
    result = np.empty((len(texts), SKETCHES), np.uint64)
    highest = np.uint64(0xFFFFFFFFFFFFFFFF)
    for number in range(SKETCHES):
        values = mixed(labelled ^ np.uint64(0x632BE59BD9B4E019 * (number + 1) & 0xFFFFFFFFFFFFFFFF))
        places = np.full((len(texts), ITEMS), len(values))
        for item in range(ITEMS):
            least = np.minimum.reduceat(values, starts)
            found = np.flatnonzero(values == np.repeat(least, sizes))[::-1]
            places[text[found], item] = found  # the first one where several tie
            left = sizes > item
            places[~left, item] = len(values)
            values[places[left, item]] = highest
        places.sort(axis=1)  # text order
        chosen = np.append(labelled, np.uint64(0))[places]
        key = np.full(len(texts), number + 1, np.uint64)
        for item in range(ITEMS):
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + chosen[:, item])
        result[:, number] = key
    return result.view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """Digest and sketches of every text of ``docs`` (id, text)."""
    def run(batches):
        for batch in small_batches(batches, 500):
            texts = text_bytes(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([hashlib.blake2b(text, digest_size=16).digest() for text in texts], pa.binary()),
                 pa.array(list(sketch(texts)), pa.list_(pa.int64()))], ["id", "copy", "sketches"])
    return docs.mapInArrow(run, SKETCHED)


def aligned(a: list, b: list, similarity: float = SIMILARITY) -> bool:
    """Whether an alignment matches enough items: matched / (all - matched) >= ``similarity``.

    The items of each list must differ.  Matches may lie as far off the
    diagonal as the similarity allows unmatched items, no farther.  One row of
    the alignment within this band is one integer, whose zero bits mark where
    the number of matches grows; each item of ``b`` updates all its bits at once.
    """
    total = len(a) + len(b)
    band = int(total * (1 - similarity) / (1 + similarity) + 1e-9)
    if abs(len(a) - len(b)) > band:
        return False
    place = {item: i for i, item in enumerate(a)}
    if total - 2 * len(place.keys() & set(b)) > band:
        return False
    base, top, matched = 0, min(len(a), band), 0
    row = (1 << top) - 1
    for j, item in enumerate(b):
        if top < len(a) and top <= j + band:
            row |= 1 << top - base
            top += 1
        if base < j - band and base < top:
            matched += not row & 1
            row >>= 1
            base += 1
        i = place.get(item, -1)
        if base <= i < top and (match := row & 1 << i - base):
            row = (row + match | row - match) & (1 << top - base) - 1
    matched += top - base - row.bit_count()
    return total - 2 * matched <= band


class Items:
    """A text's labelled runs in text order and sorted."""

    def __init__(self, runs: np.ndarray):
        self.runs = runs
        self.places = np.argsort(runs)
        self.ordered = runs[self.places]


def compare(a: Items, b: Items) -> tuple[bool, bool]:
    """Whether two texts are near enough to resemble a third one, and whether they align."""
    if not comparable(len(a.runs), len(b.runs)):
        return False, False
    at = np.minimum(np.searchsorted(a.ordered, b.ordered), len(a.runs) - 1)
    same = a.ordered[at] == b.ordered
    common = int(np.count_nonzero(same))
    if not near_sizes(len(a.runs), len(b.runs), common):
        return False, False
    total = len(a.runs) + len(b.runs)
    if total - 2 * common > int(total * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9):
        return True, False
    matches = np.full(len(b.runs), -1)
    matches[b.places[same]] = a.places[at[same]]
    matches = matches[matches >= 0]
    in_order = bool((matches[1:] > matches[:-1]).all())  # then all common items match at once
    return True, in_order or aligned(a.runs.tolist(), b.runs.tolist())


def similar_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts from ``texts`` (id, text), and whether they align.

    Pairs that neither align nor could both align with a third text are left out.
    """
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")

    def run(batches):
        for batch in small_batches(batches, 500):
            pairs = list(zip(text_bytes(batch.column(2)), text_bytes(batch.column(3))))
            distinct = list(dict.fromkeys(text for pair in pairs for text in pair))
            if not distinct:
                continue
            found, sizes = labelled_runs(distinct)
            items = {text: Items(own) for text, own in zip(distinct, np.split(found, np.cumsum(sizes)[:-1]))}
            close, linked = zip(*(compare(items[a], items[b]) for a, b in pairs))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], ["a", "b", "linked"]).filter(pa.array(close, pa.bool_()))

    return both.mapInArrow(run, "a long, b long, linked boolean")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are at least 0.8 alike.

    One row per input row: ``doc_id``, ``class_id`` (the group's least id),
    ``text_id`` (the least id with exactly this text) and ``kept``, true for
    the one document that stays of each group.  NULL counts as the empty text,
    and all empty texts are copies of each other.  Rows that repeat an id are
    copies or near copies like any others, and all rows of the kept id are
    kept.  Rows without an id are never grouped and always kept.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketched = stored(sketches(docs), "sketches")
    first = sketched.where("id is not null").groupBy("copy").agg(F.min("id").alias("text_id"))
    distinct = stored(sketched.join(first, "copy").where("id = text_id").select("id", "copy", F.posexplode("sketches").alias("number", "bucket")).dropDuplicates(["id", "copy", "number"]).select("bucket", "id"), "members")
    shared = distinct.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    candidates = distinct.join(shared, "bucket", "left_semi").select("id").distinct()
    texts = stored(docs.join(candidates, "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")
    groups = similar_groups(distinct, lambda pairs: similar_texts(pairs, texts))
    classes = first.join(groups, first.text_id == groups.id, "left").select("copy", "text_id", F.coalesce("root", "text_id").alias("class_id"))
    return sketched.join(classes, "copy", "left").select(
        F.col("id").alias("doc_id"), F.when(F.col("id").isNotNull(), F.col("class_id")).alias("class_id"), F.when(F.col("id").isNotNull(), F.col("text_id")).alias("text_id"),
        F.coalesce(F.col("id") == F.col("class_id"), F.lit(True)).alias("kept"))


def job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
