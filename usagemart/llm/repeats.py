"""Exact removal of repeated passages of at least 100 bytes, anywhere in the corpus.

A full suffix sort names every position of the text and moves it several
times.  Here a small set of positions is sorted instead, chosen like a
difference cover so that both copies of any 100-byte string hold one at the
same offset; but it is chosen by content (the least hash among the 24-byte
strings of a window), which needs about 3 % of the positions.

Each anchor answers for the string starts that chose it.  Anchors are sorted by
their 24-byte string and then by their whole context:

* a context that occurred earlier makes all of its starts repeats at once;
* an anchor whose 24 bytes occur nowhere else has no repeats;
* where equal anchors stand in different contexts, at the ends of repeated
  passages, the same comparison goes on with ranges of up to eight starts, each
  named by the bytes that all of its strings share, and then with single starts.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagemart.llm.tables import read_table, small_batches, stored, text_bytes

LENGTH = 100
ANCHOR = 24
BASE = 0x9E3779B97F4A7C15 | 1
#: Starts of a range in the second comparison.
BLOCK = 8
NAMED = "doc_id long, start int, size int, lead int, name long, context long, again boolean"
CUT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    inverse = np.uint64(pow(BASE, -1, 1 << 64))
    up, down = np.full(size, np.uint64(BASE)), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


LETTERS = np.random.default_rng(17).integers(1, 1 << 63, 256, np.uint64)


class Hashes:
    """Hashes of any substring of a text from its prefix sums."""

    def __init__(self, text: np.ndarray):
        size = 1 << max(20, int(len(text)).bit_length())
        up, self.down = powers(size)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(LETTERS[text] * up[:len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        values = (self.sums[end] - self.sums[start]) * self.down[start]
        values ^= values >> np.uint64(31)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        return values ^ (values >> np.uint64(29))

    def every(self, length: int) -> np.ndarray:
        values = (self.sums[length:] - self.sums[:-length]) * self.down[:len(self.sums) - length]
        values ^= values >> np.uint64(31)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        return values ^ (values >> np.uint64(29))


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in a row, where each begins, and their lengths."""
    sizes = np.array([len(text) for text in texts], np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes


def least_places(values: np.ndarray, window: int) -> np.ndarray:
    """For each window of ``window`` values the place of the least one, the first among equals."""
    least, place, covered = values, np.arange(len(values), dtype=np.int32), 1
    while covered < window:
        step = min(covered, window - covered)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.minimum(least[step:], least[:-step])
        covered += step
    return place


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Anchors of all texts: text number, first start, number of starts, how far the anchor leads the first start, and hashes of anchor and context."""
    text, begins, sizes = joined(texts)
    if len(text) < LENGTH:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = Hashes(text)
    grams = hashes.every(ANCHOR)
    chosen = least_places(grams, LENGTH - ANCHOR + 1)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(chosen)]
    inside = np.arange(len(chosen)) + LENGTH <= (begins + sizes)[owner]
    starts = np.flatnonzero(inside)
    changes = np.flatnonzero(np.concatenate([[True], (np.diff(chosen[starts]) != 0) | (np.diff(owner[starts]) != 0)])) if len(starts) else starts
    first, last = starts[changes], starts[np.append(changes[1:], len(starts)) - 1] if len(starts) else starts
    at = chosen[first].astype(np.int64)
    context = hashes.of(first, last + LENGTH) * np.uint64(BASE) + (at - first).astype(np.uint64) * np.uint64(128) + (last - first).astype(np.uint64)
    return owner[first], first - begins[owner[first]], last - first + 1, at - first, grams[at], context


def not_first(doc: np.ndarray, start: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Rows whose keys occur at an earlier (doc, start) among these rows."""
    order = np.lexsort((start, doc, *keys))
    same = np.ones(max(0, len(order) - 1), bool)
    for key in keys:
        same &= key[order][1:] == key[order][:-1]
    moved = (doc[order][1:] != doc[order][:-1]) | (start[order][1:] != start[order][:-1])
    group = np.concatenate([[0], np.cumsum(~same)])[:len(order)]
    heads = np.flatnonzero(np.concatenate([[True], ~same]))[:len(order)]
    away = np.concatenate([[False], moved])[:len(order)]
    # a copy of the very first position (a row delivered twice) is not a later one
    since = np.cumsum(away)
    result = np.zeros(len(order), bool)
    result[order] = since > since[heads][group]
    return result


def named(doc, start, size, lead, name, context) -> pa.RecordBatch:
    """Ranges of starts in the columns of ``NAMED``; ``again`` marks those whose context came earlier in the same batch."""
    again = not_first(doc, start, context, name)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), *(pa.array(column.astype(np.int32)) for column in (start, size, lead)), pa.array(name.view(np.int64)), pa.array(context.view(np.int64)), pa.array(again)],
        ["doc_id", "start", "size", "lead", "name", "context", "again"])


def find_anchors(docs: DataFrame) -> DataFrame:
    """The ranges of starts that chose the same anchor, in every document."""
    def run(batches):
        for batch in small_batches(batches, 500):
            number, *columns = anchors(text_bytes(batch.column(1)))
            yield named(batch.column(0).to_numpy(zero_copy_only=False)[number], *columns)
    return docs.mapInArrow(run, NAMED)


def compare(found: DataFrame) -> DataFrame:
    """Ranges whose strings all occur earlier (``open`` false), and those of which some may (``open`` true)."""
    # what is known to repeat only passes through, spread evenly, so frequent passages stay small groups
    key = F.when(F.col("again"), F.xxhash64("doc_id", "start")).otherwise(F.col("name"))
    found = found.select("doc_id", "start", "size", "lead", "context", "again", key.alias("key")).repartition("key").sortWithinPartitions("key", "context", "doc_id", "start")
    same_name, same_context = Window.partitionBy("key"), Window.partitionBy("key", "context").orderBy("doc_id", "start")
    compared = found.withColumns({
        "repeated": F.col("again") | (F.rank().over(same_context) > 1),
        "mixed": F.min("context").over(same_name) != F.max("context").over(same_name)})
    return compared.where("repeated or mixed").select("doc_id", "start", "size", "lead", (~F.col("repeated")).alias("open"))


def ranges(parts: DataFrame) -> DataFrame:
    """Start, size and lead of all ranges of a document, packed into one array of numbers."""
    return parts.groupBy("doc_id").agg(F.collect_list((F.col("start").cast("long") * 256 + F.col("size")) * 256 + F.col("lead")).alias("ranges"))


def unpacked(column: pa.Array, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """All starts in the ranges of a batch: place in the joined texts, row, range, and how far the anchor leads."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    row, start, size, lead = np.repeat(np.arange(len(counts)), counts), flat >> 16, flat >> 8 & 255, flat & 255
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    number = np.repeat(np.arange(len(size)), size)
    return (begins[row] + start)[number] + within, row[number], number, lead[number] - within


def narrowed(docs: DataFrame, parts: DataFrame, width: int) -> DataFrame:
    """Cut ranges into blocks of up to ``width`` starts, at the same places before equal anchors."""
    def run(batches):
        for batch in small_batches(batches, 500):
            text, begins, _ = joined(text_bytes(batch.column(1)))
            at, row, number, lead = unpacked(batch.column(2), begins)
            if not len(at):
                continue
            heads = np.flatnonzero(np.concatenate([[True], (np.diff(number) != 0) | (np.diff(lead // width) != 0)]))
            first, last, row = at[heads], at[np.append(heads[1:], len(at)) - 1], row[heads]
            hashes = Hashes(text)
            block_end = first + lead[heads] - lead[heads] // width * width  # the last start of the full block, even if the range ends before
            context = hashes.of(first, last + LENGTH) ^ hashes.of(first + LENGTH // 3, last + LENGTH) * np.uint64(BASE)
            yield named(batch.column(0).to_numpy(zero_copy_only=False)[row], first - begins[row], last - first + 1, lead[heads], hashes.of(block_end, block_end - width + 1 + LENGTH), context)

    return docs.join(ranges(parts), "doc_id").select("doc_id", "text", "ranges").mapInArrow(run, NAMED)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one; strings are judged on the input.  One row per input row: bytes before,
    bytes and maximal runs removed, and the SHA-256 of what is left
    (``with_text`` adds it as ``kept``, in binary, as a cut may fall inside a
    character).  NULL counts as the empty text.  Rows that repeat an id with
    the same text are one document.  Rows without an id stay whole and are not
    compared.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    known = docs.where("doc_id is not null")
    whole = stored(compare(find_anchors(known)), "repeated-ranges")
    # one plan from here on, so that the documents are shuffled by id once and read again
    blocks = compare(narrowed(known, whole.where("open"), BLOCK))
    single = compare(narrowed(known, blocks.where("open"), 1))
    repeated = ranges(whole.where("not open").unionByName(blocks.where("not open")).unionByName(single.where("not open")))

    def run(batches):
        for batch in small_batches(batches, 500):
            texts = text_bytes(batch.column(1))
            text, begins, sizes = joined(texts)
            at, *_ = unpacked(batch.column(2), begins)
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + LENGTH, -1)
            gone = np.cumsum(change)[:-1] > 0
            rows = []
            for begin, size in zip(begins, sizes):
                own = gone[begin:begin + size]
                kept = text[begin:begin + size][~own].tobytes()
                rows.append((int(size), int(own.sum()), int((np.diff(own.astype(np.int8), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows))
            arrays = [batch.column(0), *(pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))]
            yield pa.RecordBatch.from_arrays(arrays[:None if with_text else 5], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:None if with_text else 5])

    nameless = docs.where("doc_id is null").withColumn("ranges", F.lit(None).cast("array<long>"))
    return known.join(repeated, "doc_id", "left").select("doc_id", "text", "ranges").unionByName(nameless).mapInArrow(run, CUT + (", kept binary" if with_text else ""))


def job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated passages."""
    return remove_repeats(read_table(spark, folder, "documents"))
