"""Frequent phrases whose words belong together, mined with weighted acyclic automata.

An n-gram's count is the sum over everything that starts with it.  So each text
position becomes one record of up to four words, and sorted records build an
automaton of counts incrementally: the records that pass a state lie next to each
other, so it is final where they end, and only one batch of records is in memory.
Ranges of prefixes are built by separate tasks; states that two batches or ranges
share are summed afterwards.  A phrase is scored by looking up both parts of each
cut among the counted states.

A position's record only grows over frequent word pairs.  These are counted
first and kept in a filter of fixed size, whose false positives cost time but
never change a count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagemart.llm.near_documents import mixed
from usagemart.llm.tables import discard, read_table, small_batches, stored, text_bytes

MIN_COUNT = 30
MAX_WORDS = 4
#: Percent of a phrase's occurrences that lie in one longer phrase and make it redundant.
COVERED_PERCENT = 80
TOP = 2000
#: Words that a task numbers and sorts at once.  Each takes up to 150 bytes; larger shards only save some equal records.
SHARD_WORDS = 1_000_000
#: Slots of 64 bits in the filter of frequent pairs (8 MB); 10 million pairs fill it to a third.
FILTER_SLOTS = 1 << 20

BREAK = b"."
#: A-Z to lower case, tabs to spaces, everything that ends a piece to one sign.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 9)


def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray, list[bytes], np.ndarray]]:
    """Texts (lang, text) as numbers: languages, each word's language, the vocabulary, each word; word 0 is a break."""
    def numbering(*first):
        numbers = defaultdict(count().__next__)
        for item in first:
            numbers[item]
        return numbers

    words, langs, texts, owners, held = numbering(BREAK), numbering(), [], [], 0
    for batch in small_batches(batches, 500):
        for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            tokens = text.translate(PLAIN).replace(BREAK, b" . ").split()
            tokens.append(BREAK)
            texts.append(np.fromiter(map(words.__getitem__, tokens), np.int64, len(tokens)))
            owners.append(langs[lang])
            held += len(tokens)
            if held >= SHARD_WORDS:
                yield list(langs), np.repeat(owners, [len(text) for text in texts]), list(words), np.concatenate(texts)
                words, langs, texts, owners, held = numbering(BREAK), numbering(), [], [], 0
    if texts:
        yield list(langs), np.repeat(owners, [len(text) for text in texts]), list(words), np.concatenate(texts)


def pair_codes(langs: list[str], lang: np.ndarray, words: list[bytes], ids: np.ndarray) -> np.ndarray:
    """A 64-bit code for each word with its successor and language; 0 where a break lies between."""
    word = np.array([xxhash.xxh3_64_intdigest(word) for word in words], np.uint64)[ids]
    code = np.array([xxhash.xxh3_64_intdigest(lang) for lang in langs], np.uint64)[lang[:-1]]
    codes = mixed(mixed(code + word[:-1]) * np.uint64(0x9E3779B97F4A7C15) + word[1:])
    return np.where((ids[:-1] != 0) & (ids[1:] != 0), codes, np.uint64(0))


def pair_counts(texts: DataFrame) -> DataFrame:
    """Counts (pair, n) of neighbouring words by code, summed within each task's shards only."""
    def run(batches):
        for shard in shards(batches):
            pairs, counts = np.unique(pair_codes(*shard), return_counts=True)
            yield from pa.table({"pair": pairs.view(np.int64), "n": counts}).to_batches(100_000)
    return texts.mapInArrow(run, "pair long, n long").where("pair != 0")


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """Bits that are set for every pair of ``pairs`` (pair): three in the slot that its lowest bits name."""
    bit = lambda place: F.expr(f"shiftleft(1L, cast(shiftrightunsigned(pair, {place}) & 63 as int))")
    slots = pairs.groupBy((F.col("pair").bitwiseAND(FILTER_SLOTS - 1)).alias("slot")).agg(
        F.bit_or(bit(40).bitwiseOR(bit(46)).bitwiseOR(bit(52))).alias("bits")).toArrow()
    found = np.zeros(FILTER_SLOTS, np.int64)
    found[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return found.view(np.uint64)


def in_filter(bits: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    slots, one = bits[(pairs & np.uint64(FILTER_SLOTS - 1)).astype(np.int64)], np.uint64(1)
    found = pairs != 0
    for place in (40, 46, 52):
        found &= (slots >> (pairs >> np.uint64(place) & np.uint64(63)) & one).astype(bool)
    return found


def escaped(word: bytes) -> bytes:
    return word.replace(b"\1", b"\1\2").replace(b"\0", b"\1\1")


def plain(word: bytes) -> bytes:
    return word.replace(b"\1\1", b"\0").replace(b"\1\2", b"\1")


def records(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """Each position's words, as far as its pairs are frequent, with the number of equal ones in the task's shard.

    ``key`` holds the first word, the language and the other words.  \\0 stands between them, never inside, so keys sort
    right after each of their prefixes; the first word tells more keys apart than the language, which makes sorting cheaper.
    """
    def run(batches):
        for langs, lang, words, ids in shards(batches):
            linked = np.append(in_filter(bits, pair_codes(langs, lang, words, ids)), False)
            length, reach = (ids != 0).astype(np.int8), linked.copy()
            for place in range(1, MAX_WORDS):
                length += reach
                reach[:-place] &= linked[place:]
                reach[-place:] = False
            names = pa.array(langs, pa.string())
            word_keys, lang_keys = pa.array(map(escaped, words), pa.binary()), pa.array([escaped(name.encode()) for name in langs], pa.binary())
            for size in range(1, MAX_WORDS + 1):
                at = np.flatnonzero(length == size)
                name = lang[at] * len(words) + ids[at]
                for place in range(1, size):
                    name = np.unique(name, return_inverse=True)[1] * len(words) + ids[at + place]
                _, first, counts = np.unique(name, return_index=True, return_counts=True)
                for start in range(0, len(first), 100_000):
                    some = at[first[start:start + 100_000]]
                    first_word, *others = [word_keys.take(pa.array(ids[some + place])) for place in range(size)]
                    key = pc.binary_join_element_wise(first_word, lang_keys.take(pa.array(lang[some])), *others, b"\0")
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(lang[some])), key, pa.array(counts[start:start + 100_000])], ["lang", "key", "n"])
    return texts.mapInArrow(run, "lang string, key binary, n long")


def states(keys: pa.Array, n: np.ndarray) -> Iterator[tuple[str, bytes, int, int]]:
    """States (lang, phrase, words, n) that sorted ``keys`` with counts ``n`` pass, if they have ``MIN_COUNT`` or may go on before or after these keys."""
    labels = pc.split_pattern(keys, "\0")
    length = pc.list_value_length(labels).to_numpy()
    grid = np.full((len(keys), MAX_WORDS + 1), -1)  # a row for each key: the numbers of its labels, then -1
    grid[np.arange(MAX_WORDS + 1) < length[:, None]] = labels.flatten().dictionary_encode().indices.to_numpy()
    leaves = np.ones(grid.shape, bool)  # whether a key leaves the state that the key before it had reached at this label
    leaves[1:] = np.logical_or.accumulate(grid[1:] != grid[:-1], axis=1)
    for words in range(1, MAX_WORDS + 1):
        starts = np.flatnonzero(leaves[:, words])
        counts = np.add.reduceat(n, starts)
        wanted = counts >= MIN_COUNT
        wanted[[0, -1]] = True  # the keys before or after these may pass them too
        wanted &= grid[starts, words] >= 0
        for key, count in zip(keys.take(pa.array(starts[wanted])).to_pylist(), counts[wanted].tolist()):
            first_word, lang, *others = map(plain, key.split(b"\0")[:words + 1])
            yield lang.decode(), b" ".join([first_word, *others]), words, count


def counted(sorted_records: DataFrame) -> DataFrame:
    """Counts (lang, phrase, words, n) of all states with at least ``MIN_COUNT``, from records (key, n) sorted by key."""
    def run(batches):
        for batch in small_batches(batches, 20_000):
            lang, phrase, words, n = zip(*states(batch.column(0), batch.column(1).to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()),
                                              pa.array(words, pa.int32()), pa.array(n, pa.int64())], ["lang", "phrase", "words", "n"])

    found = sorted_records.mapInArrow(run, "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def scored(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with the counts l, r of the parts of their weakest cut, and its score."""
    words = F.split("phrase", " ", -1)
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = phrases.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "words", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    count_of = lambda side, name: phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    both = cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
    score = F.expr("cast(cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r) as long)")
    return both.withColumn("score", score).groupBy("lang", "phrase", "words", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def independent(candidates: DataFrame) -> DataFrame:
    """Candidates whose occurrences do not mostly lie within one longer candidate."""
    words = F.split("phrase", " ", -1)
    inner = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: F.array_join(F.slice(words, start, size), " ")))))
    covered = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    wide = lambda name: F.col(name).cast("decimal(20, 0)")
    return candidates.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (wide("longer") * 100 < wide("a") * COVERED_PERCENT)).drop("longer")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words per language whose words attract each other most.

    Columns: lang, rank, phrase, its count a, the counts l and r of its two
    parts at the weakest cut, the language's number of words n, and score,
    2,000,000 a / (l + r) rounded down.  Words are lower-cased in A-Z and end at
    spaces and tabs; phrases never cross ``.,;:!?`` or line ends.  NULL texts
    are empty, a NULL language is ``und``, repeated rows count each time, ties
    in score go to the more frequent phrase, then to byte order.  No words, no
    rows.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    bits = pair_filter(pair_counts(texts).groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT))
    found = stored(records(texts, bits), "phrase-records")
    phrases = stored(counted(found.select("key", "n").repartitionByRange("key").sortWithinPartitions("key")), "phrases")
    totals = stored(found.groupBy("lang").agg(F.sum("n").alias("n")), "word-totals")
    discard(found)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = independent(stored(scored(phrases), "scored-phrases")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def job(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
