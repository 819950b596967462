"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule; policies are versioned sets of rules, so applying
another policy, or asking what each rule costs, is a bitwise operation on the
ledger and never touches the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.llm.tables import read_table, small_batches, text_bytes

#: Words of a window that counts as repeated when the text holds it twice.
REPEAT_WORDS = 5
#: Signs that ordinary prose rarely holds.
SYMBOLS = b"#*$%&|<>"

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_shouts", "n_immediate_repeats")
MEASURED = "doc_id long, " + ", ".join(f"{name} long" for name in MEASUREMENTS)


@dataclass(frozen=True)
class Rule:
    """A rule's name and the SQL condition, over the measurements, under which a document fails it."""

    name: str
    fails: str


#: Bit i of the ledger is rule i.  Append new rules; never reorder, as stored ledgers keep their bits.
RULES = (
    Rule("too_few_words", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("word_length", "n_words > 0 and (word_chars < 2 * n_words or word_chars > 20 * n_words)"),
    Rule("duplicate_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("upper_case", "n_letters > 0 and 10 * n_upper > 4 * n_letters"),
    Rule("shouting", "5 * n_shouts > n_words"),
    Rule("stuttering", "10 * n_immediate_repeats > n_words"),
)

#: Versioned policies: the rules whose failure rejects a document.
POLICIES = {
    "basic-1": ("too_few_words", "repeated_passages"),
    "prose-1": tuple(rule.name for rule in RULES),
}


def mask(policy: str) -> int:
    """The ledger bits that a policy looks at."""
    names = [rule.name for rule in RULES]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def measure(text: bytes, numbers: dict[bytes, int]) -> tuple[int, ...]:
    """The measurements of one UTF-8 text; ``numbers`` is scratch space that numbers its words."""
    tokens = text.split()  # on the ASCII white space: space, \\t, \\n, \\v, \\f, \\r
    n = len(tokens)
    continuation = np.frombuffer(text, np.uint8) & 0xC0 == 0x80
    spaces = sum(map(text.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    numbers.clear()
    ids = np.fromiter((numbers.setdefault(token, len(numbers)) for token in tokens), np.int64, n)
    letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return (n, len(text) - int(continuation.sum()) - spaces, sum(int(letters[sign]) for sign in SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(ids, len(numbers)), len(lines), int(letters[65:91].sum()), int(letters[65:91].sum() + letters[97:123].sum()),
            text.count(b"!!"), int((ids[1:] == ids[:-1]).sum()))


def repeated_words(ids: np.ndarray, distinct: int, size: int = REPEAT_WORDS) -> int:
    """Words that lie in a window of ``size`` words found at least twice in the text."""
    if len(ids) <= size:
        return 0
    names, many = ids, distinct
    for width in range(1, size):  # name windows one word longer at a time, so names stay exact
        if many * distinct >= 1 << 62:
            found, names = np.unique(names, return_inverse=True)
            many = len(found)
        names, many = names[:-1] * distinct + ids[width:], many * distinct
    _, names, counts = np.unique(names, return_inverse=True, return_counts=True)
    change = np.zeros(len(ids) + 1, np.int64)
    at = np.flatnonzero(counts[names] > 1)
    change[at] += 1
    change[at + size] -= 1
    return int((np.cumsum(change) > 0).sum())


def measurements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every text once, one row per input row.

    NULL and empty texts have no words, lines or letters.  Repeated rows give
    repeated results; only the named columns are read.
    """
    def run(batches):
        numbers: dict[bytes, int] = {}
        for batch in small_batches(batches, 1000):
            rows = np.array([measure(text, numbers) for text in text_bytes(batch.column(1))], np.int64).reshape(-1, len(MEASUREMENTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(column) for column in rows.T)], ["doc_id", *MEASUREMENTS])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, MEASURED)


def ledger(measured: DataFrame) -> DataFrame:
    """Add ``failures``: bit i is set if the document fails rule i."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule rejects.

    One pass of counts over the ledger; an empty ledger gives zeros.
    """
    wanted = mask(policy)
    chosen = [(i, rule.name) for i, rule in enumerate(RULES) if wanted >> i & 1]
    failed = F.col("failures").bitwiseAND(F.lit(wanted))
    counts = entries.agg(*(F.count_if(failed.bitwiseAND(F.lit(1 << i)) != 0).alias(f"failed_{i}") for i, _ in chosen),
                         *(F.count_if(failed == 1 << i).alias(f"alone_{i}") for i, _ in chosen))
    return counts.select(F.explode(F.array(*(
        F.struct(F.lit(name).alias("rule"), F.col(f"failed_{i}").alias("failed"), F.col(f"alone_{i}").alias("failed_alone")) for i, name in chosen))).alias("r")).select("r.*")


def job(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and the verdict of the prose policy for all documents."""
    entries = ledger(measurements(read_table(spark, folder, "documents")))
    return entries.withColumn("base_failed", ~passes("basic-1")).withColumn("kept", passes("prose-1"))
