"""Finding benchmark passages in training text with a positional inverted index.

Each batch of documents is a segment of the index: for every benchmark term it
holds the sorted positions where the term stands (its postings).  A phrase is
looked up from its rarest term in that segment; the positions of the other
terms, shifted by their place in the phrase, are intersected with it from rare
to frequent, so most phrases end after one or two short lists.  Segments are
independent, as the whole phrase lies in one document: the index is spread
over all tasks and never shuffled.

The benchmark is what gets broadcast.  Its size is measured first, and a large
one is cut into blocks of bounded size that pass over the documents in turn.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.llm.tables import read_table, small_batches, text_bytes
from usagemart.llm.words import words

#: Consecutive item words that count as a passage; a shorter item is one passage.
PHRASE_WORDS = 13
#: How many places a word may be off its own for a proximity match.
SLACK = 2
#: Bytes of benchmark text that one broadcast may hold.
BLOCK_BYTES = 8 << 20
#: Documents per index segment.
SEGMENT_ROWS = 2000
NONE = 0

FOUND = "doc_id long, n_words long, hits array<int>, items array<string>, near_items array<string>"


@dataclass
class Phrases:
    """Distinct passages of a block of items as rows of term numbers, padded with ``NONE``."""

    terms: dict[bytes, int]
    rows: np.ndarray
    owners: list[list[str]]


def phrases(items: Iterable[tuple[str, bytes]], size: int = PHRASE_WORDS) -> Phrases:
    owners: dict[tuple[bytes, ...], set[str]] = {}
    for item, text in items:
        tokens = words(text)
        for start in range(max(1, len(tokens) - size + 1) if tokens else 0):
            owners.setdefault(tuple(tokens[start:start + size]), set()).add(item)
    terms = {word: number for number, word in enumerate(sorted({word for phrase in owners for word in phrase}), NONE + 1)}
    rows = np.full((len(owners), size), NONE, np.int32)
    for row, phrase in zip(rows, owners):
        row[:len(phrase)] = [terms[word] for word in phrase]
    return Phrases(terms, rows, [sorted(of) for of in owners.values()])


def search(text: np.ndarray, wanted: Phrases, slack: int = SLACK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``text`` (term numbers) where phrases occur: phrase rows, start positions, and whether exactly.

    ``text`` must begin and end with at least ``size + slack`` times ``NONE``.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    if not len(wanted.rows):
        return none
    postings = np.argsort(text, kind="stable")
    frequency = np.bincount(text, minlength=len(wanted.terms) + 1)
    first = np.cumsum(frequency) - frequency
    lengths = np.where(wanted.rows == NONE, np.iinfo(np.int64).max, frequency[wanted.rows])
    rarest_first = np.argsort(lengths, axis=1, kind="stable")
    live = np.flatnonzero(lengths.min(axis=1))
    anchor = rarest_first[live, 0]
    anchor_term = wanted.rows[live, anchor]
    count = frequency[anchor_term]
    phrase = np.repeat(live, count)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = postings[np.repeat(first[anchor_term], count) + within] - np.repeat(anchor, count)
    inside = (start >= slack) & (start + wanted.rows.shape[1] + slack <= len(text))
    phrase, start = phrase[inside], start[inside]
    exact = np.ones(len(start), bool)
    for rank in range(1, wanted.rows.shape[1]):
        offset = rarest_first[phrase, rank]
        term = wanted.rows[phrase, offset]
        here = text[start + offset] == term
        near = here.copy()
        for shift in range(1, slack + 1):
            near |= (text[start + offset - shift] == term) | (text[start + offset + shift] == term)
        padding = term == NONE
        exact &= here | padding
        kept = near | padding
        phrase, start, exact = phrase[kept], start[kept], exact[kept]
    return phrase, start, exact


def segment(texts: list[bytes], wanted: Phrases) -> Iterator[tuple[int, np.ndarray, set[str], set[str]]]:
    """For each text: its words, a flag for each word in an exact match, and the items found exactly and nearby."""
    margin = wanted.rows.shape[1] + SLACK
    number = wanted.terms.get
    numbered = [[number(word, NONE) for word in words(text)] for text in texts]
    sizes = np.array([len(tokens) for tokens in numbered], np.int64)
    starts = margin + np.cumsum(sizes + margin) - (sizes + margin)
    everything = np.full(int((sizes + margin).sum()) + margin, NONE, np.int32)
    for start, tokens in zip(starts, numbered):
        everything[start:start + len(tokens)] = tokens
    phrase, start, exact = search(everything, wanted)
    change = np.zeros(len(everything) + 1, np.int64)
    np.add.at(change, start[exact], 1)
    np.add.at(change, start[exact] + (wanted.rows[phrase[exact]] != NONE).sum(axis=1), -1)
    covered = np.cumsum(change) > 0
    found: list[tuple[set[str], set[str]]] = [(set(), set()) for _ in texts]
    for doc, row, whole in set(zip((np.searchsorted(starts, start, "right") - 1).tolist(), phrase.tolist(), exact.tolist())):
        found[doc][0 if whole else 1].update(wanted.owners[row])
    for begin, size, (items, near) in zip(starts, sizes, found):
        yield int(size), covered[begin:begin + size], items, near


def search_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Search every document for every passage of ``items``.

    One row per document row: ``n_words``; ``hits``, the runs of words inside
    exact matches as start, end, start, end, ...; ``items``, the ids found
    exactly; ``near_items``, ids of which some passage stands there with words
    up to two places off.  NULL and empty texts have no words and match
    nothing; an item with words but no id is not searched for; rows that share
    an item id form one item.  Only the named columns are read.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text")).where("item is not null and text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    found = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                        *(F.array().cast(kind).alias(name) for name, kind in (("hits", "array<int>"), ("items", "array<string>"), ("near_items", "array<string>"))))
    for block in range(blocks):
        own = items.where(F.pmod(F.hash("item"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast([(row.item, bytes(row.text)) for row in own.toLocalIterator()])
        found = found.mapInArrow(_pass(shared), "text string, " + FOUND).select(found.columns)
    return found.drop("text")


def _pass(shared):
    def run(batches):
        wanted = phrases(shared.value)
        for batch in small_batches(batches, SEGMENT_ROWS):
            counts, hits, items, near_items = [], [], [], []
            earlier = (batch.column(name).to_pylist() for name in ("hits", "items", "near_items"))
            for (size, covered, exact, near), old_hits, old_exact, old_near in zip(segment(text_bytes(batch.column("text")), wanted), *earlier):
                for start, end in zip(old_hits[::2], old_hits[1::2]):
                    covered[start:end] = True
                counts.append(size)
                hits.append(np.flatnonzero(np.diff(covered, prepend=False, append=False)))
                items.append(sorted(exact.union(old_exact)))
                near_items.append(sorted(near.union(old_near)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("text"), batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                 pa.array(items, pa.list_(pa.string())), pa.array(near_items, pa.list_(pa.string()))],
                ["text", "doc_id", "n_words", "hits", "items", "near_items"])
    return run


def contamination(found: DataFrame) -> DataFrame:
    """Judge search results: contaminated if at least a twentieth of the words lie in benchmark passages."""
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, at: at - total)  # end - start of each run, summed
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), F.size("near_items").cast("long").alias("n_near_items"),
    ).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat benchmark items, and how much of them."""
    return contamination(search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")))
