"""Byte-pair encoding and decoding as a streaming transducer.

Whole texts are cut into the tokenizer's pieces, and each piece runs through a
transducer that holds only a window of bytes.  How many bytes must follow a
token before it can no longer change is a property of the merge list, computed
once by :func:`sufficient_lookahead`; tokens with that much text behind them
are emitted and forgotten, so a piece of any length takes constant memory.

Decoding feeds token bytes into an incremental UTF-8 state machine, which holds
back the bytes of an unfinished character until the next token completes it.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import sys
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.llm.tables import read_table, small_batches

TOKENIZER_FILE = "byte_bpe_50k.json"

#: The split pattern of byte-level tokenizers: words, contractions, numbers, other signs, white space.
PIECES = regex.compile(r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same pattern for texts in Latin script, which the standard library splits twice as fast.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
LATIN_PIECES = re.compile(rf" ?[{LATIN}]+|'(?:[stmd]|re|ve|ll)| ?[^\s{LATIN}0-9]+| ?[0-9]+|\s+(?!\S)|\s+")
NOT_LATIN = re.compile(rf"[^\t-\r -~{LATIN}×÷]")

#: Texts are cut at white space into blocks of about this many characters, so ids never pile up.
BLOCK_CHARS = 1 << 18
#: Pieces remembered per Python worker, and the longest one worth remembering.
REMEMBERED = 400_000
REMEMBERED_BYTES = 64

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(byte): byte for byte in shown}
    hidden = [byte for byte in range(256) if byte not in set(shown)]
    return letters | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[int, int, int]], lengths: list[int]) -> int:
    """Bytes that must follow a token before no later byte can change it.

    ``merges`` lists (left, right, merged) token ids by priority.  A merge of
    two tokens is prevented from the right only if an end of its right part
    joins the following text first, hence by an earlier merge, which in turn
    only a still earlier one can prevent.  Priorities fall along such a chain,
    so one pass in priority order finds the longest: ``reach[i]`` is how far
    merge i looks beyond the start of its right part.
    """
    made_by = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
    ranks: dict[int, list[int]] = {}  # left part -> priorities of its merges
    best: dict[int, list[int]] = {}  # and the longest reach up to each of them
    longest = 0
    for rank, (left, right, _) in enumerate(merges):
        beyond, end, before = 0, right, rank
        while True:
            earlier = bisect_left(ranks.get(end, ()), before)
            if earlier:
                beyond = max(beyond, best[end][earlier - 1])
            if end not in made_by:
                break
            before = made_by[end]
            end = merges[before][1]
        reach = lengths[right] + beyond
        ranks.setdefault(left, []).append(rank)
        reaches = best.setdefault(left, [])
        reaches.append(max(reach, reaches[-1] if reaches else 0))
        longest = max(longest, reach)
    return longest


class Transducer:
    """Encodes and decodes with one byte-level vocabulary.

    ``definition`` is the text of a tokenizer file (JSON) of kind BPE with a
    byte-level split and no normalizer.
    """

    def __init__(self, definition: str):
        data = json.loads(definition)
        letters = byte_letters()
        vocabulary = data["model"]["vocab"]
        specials = {token["content"]: token["id"] for token in data["added_tokens"]}
        self.token_bytes = [b""] * (1 + max([*vocabulary.values(), *specials.values()]))
        for token, number in vocabulary.items():
            self.token_bytes[number] = bytes(letters[letter] for letter in token)
        for token, number in specials.items():
            self.token_bytes[number] = token.encode()
        self.lengths = np.array([len(b) for b in self.token_bytes])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.all_bytes = np.frombuffer(b"".join(self.token_bytes), np.uint8)
        self.specials = {text: np.uint32(number).astype("<u4").tobytes() for text, number in specials.items()}
        self.special_pattern = regex.compile("|".join(regex.escape(s) for s in sorted(specials, key=len, reverse=True))) if specials else None
        merges = []
        for pair in data["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merges.append((vocabulary[left], vocabulary[right], vocabulary[left + right]))
        self.merges = {(left, right): rank << 32 | merged for rank, (left, right, merged) in enumerate(merges)}
        keys = np.array([left << 32 | right for left, right, _ in merges], np.int64)
        self.by_key = np.argsort(keys)
        self.keys = np.append(keys[self.by_key], np.int64(-1))
        self.merged = np.array([merged for *_, merged in merges], np.uint32)
        self.byte_ids = [0] * 256
        for token, number in vocabulary.items():
            if len(token) == 1:
                self.byte_ids[letters[token]] = number
        self.lookahead = sufficient_lookahead(merges, [len(b) for b in self.token_bytes])
        self.window = 4 * (self.lookahead + max(map(len, self.token_bytes)))
        self.pieces = Remembered(lambda piece: b"".join(map(packed, self.transduce(piece.encode()))))

    def merge(self, data: bytes) -> list[int]:
        """Token ids of a short run of bytes: the earliest merge first, leftmost among equals."""
        byte_ids, find, none = self.byte_ids, self.merges.get, 1 << 62
        ids = [byte_ids[byte] for byte in data]
        pairs = [find(pair, none) for pair in zip(ids, ids[1:])]
        while pairs and (first := min(pairs)) != none:
            at = pairs.index(first)
            merged = ids[at] = first & 0xFFFFFFFF
            del ids[at + 1], pairs[at]
            if at:
                pairs[at - 1] = find((ids[at - 1], merged), none)
            if at < len(pairs):
                pairs[at] = find((merged, ids[at + 1]), none)
        return ids

    def transduce(self, data: bytes) -> Iterator[list[int]]:
        """Token ids of one piece in stable runs; holds at most one window of it at a time."""
        start = 0
        while len(data) - start > self.window:
            ids = self.merge(data[start:start + self.window])
            end, stable = 0, 0
            for token in ids:
                if end + len(self.token_bytes[token]) + self.lookahead > self.window:
                    break
                end += len(self.token_bytes[token])
                stable += 1
            yield ids[:stable]
            start += end
        yield self.merge(data[start:])

    def priorities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Priority of each pair's merge, or the number of merges where there is none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[at] == keys, self.by_key[np.minimum(at, len(self.by_key) - 1)], len(self.by_key))

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode many short pieces at once, those of one length as the rows of a matrix."""
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            if len(data := piece.encode()) <= REMEMBERED_BYTES:
                by_length.setdefault(len(data), []).append((piece, data))
        for width, group in by_length.items():
            names = np.array([piece for piece, _ in group], object)
            ids = np.array(self.byte_ids, np.uint32)[np.frombuffer(b"".join(data for _, data in group), np.uint8)].reshape(-1, width)
            ranks = self.priorities(ids[:, :-1], ids[:, 1:])
            while len(ids):
                rows = np.arange(len(ids))
                at = ranks.argmin(1) if width > 1 else np.zeros(len(ids), int)
                done = ranks[rows, at] == len(self.by_key) if width > 1 else np.ones(len(ids), bool)
                final = ids[done].astype("<u4").tobytes()
                for i, piece in enumerate(names[done]):
                    self.pieces[piece] = final[4 * width * i:4 * width * (i + 1)]
                names, ids, ranks, at = names[~done], ids[~done], ranks[~done], at[~done]
                if not len(ids):
                    break
                rows = np.arange(len(ids))
                ids[rows, at] = self.merged[ranks[rows, at]]
                others = np.ones(ids.shape, bool)
                others[rows, at + 1] = False
                ids = ids[others].reshape(len(ids), -1)
                ranks = ranks[others[:, 1:]].reshape(len(ids), -1)
                width -= 1
                for side in (at - 1, at):  # the pairs beside the merged one are new
                    inside = (side >= 0) & (side < width - 1)
                    row, column = rows[inside], side[inside]
                    ranks[row, column] = self.priorities(ids[row, column], ids[row, column + 1])

    def split(self, text: str) -> Iterator[list[str] | bytes]:
        """The pieces of a whole text block by block; special tokens come as their ids."""
        start = 0
        if self.special_pattern:
            for match in self.special_pattern.finditer(text):
                yield from blocks(text, start, match.start())
                yield self.specials[match.group()]
                start = match.end()
        yield from blocks(text, start, len(text))

    def encode(self, parts: Iterable[list[str] | bytes]) -> Iterator[bytes]:
        """Ids of a split text as runs of little-endian unsigned 32-bit integers."""
        for part in parts:
            yield part if isinstance(part, bytes) else b"".join(map(self.pieces.__getitem__, part))

    def encode_text(self, text: str) -> list[int]:
        """All ids of one text."""
        return np.frombuffer(b"".join(self.encode(self.split(text))), "<u4").tolist()

    def decode(self, runs: Iterable[bytes]) -> Iterator[str]:
        """Text of runs of ids; broken UTF-8 becomes U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for run in runs:
            ids = np.frombuffer(run, "<u4")
            lengths = self.lengths[ids]
            ends = np.cumsum(lengths)
            at = np.arange(lengths.sum()) + np.repeat(self.starts[ids] - ends + lengths, lengths)
            yield machine.decode(self.all_bytes[at].tobytes())
        yield machine.decode(b"", True)


def blocks(text: str, start: int, end: int) -> Iterator[list[str]]:
    """Pieces of ``text[start:end]`` in blocks cut where white space follows a sign, as a piece always begins there."""
    while start < end:
        stop = min(end, start + BLOCK_CHARS)
        while stop < end and not (text[stop].isspace() and not text[stop - 1].isspace()):
            stop += 1
        block = text[start:stop]
        yield (PIECES if NOT_LATIN.search(block) else LATIN_PIECES).findall(block)
        start = stop


class Remembered(dict):
    """Results by string, computed when first asked for.

    When half full it becomes the older half and starts anew; what is asked
    for again moves back, so frequent strings stay and memory is bounded.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= REMEMBERED_BYTES:
            self[key] = value
        return value

    def __setitem__(self, key: str, value: bytes) -> None:
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        super().__setitem__(key, value)

    def unknown(self, keys: set[str]) -> set[str]:
        return keys.difference(self).difference(self.older)


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes() if sys.byteorder == "big" else array("I", ids).tobytes()


@lru_cache(maxsize=2)
def transducer(definition: str) -> Transducer:
    """One transducer per Python worker and vocabulary."""
    return Transducer(definition)


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode every text, decode the ids again, and return the digests of both; ``with_ids`` adds the token ids themselves.

    One row per input row, repeated rows included: ``n_tokens``, the SHA-256 of
    the ids (as little-endian unsigned 32-bit integers) and of the decoded
    text.  NULL counts as the empty text; ids may be NULL; other columns are
    not read.  ``definition`` (about 2 MB) is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        coder = transducer(shared.value)
        for batch in small_batches(batches, 500):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            parts = [list(coder.split(text)) if len(text) <= BLOCK_CHARS // 4 else None for text in texts]
            coder.learn(coder.pieces.unknown({piece for split in parts for part in split or () if isinstance(part, list) for piece in part}))
            counts, ids_digests, text_digests, kept = [], [], [], []
            for text, split in zip(texts, parts):
                of_ids, of_text, count = hashlib.sha256(), hashlib.sha256(), 0

                def watched(runs):
                    nonlocal count
                    for ids in runs:
                        of_ids.update(ids)
                        count += len(ids) // 4
                        if with_ids:
                            kept.append(ids)
                        yield ids

                for part in coder.decode(watched(coder.encode(split or coder.split(text)))):
                    of_text.update(part.encode())
                counts.append(count)
                ids_digests.append(of_ids.hexdigest())
                text_digests.append(of_text.hexdigest())
            columns = {"doc_id": batch.column(0).cast(pa.int64()), "n_tokens": pa.array(counts, pa.int64()),
                       "ids_sha256": pa.array(ids_digests, pa.string()), "decoded_sha256": pa.array(text_digests, pa.string())}
            if with_ids:
                ends = np.cumsum([0, *counts]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(kept), "<u4").astype(np.int32))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, ENCODED + ", ids array<int>" * with_ids)


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer file's text; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return encode_documents(read_table(spark, folder, "documents"), tokenizer_definition())
