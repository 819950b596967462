"""Toxicity classifier: a bidirectional gated recurrent network over overlapping windows of words.

Each word enters as the sum of two learned parts: its own vector, if it was
frequent enough in training, and the mean vector of its character trigrams, so
unseen spellings still carry meaning.  Two recurrent layers read a window
forwards and backwards, attention pools their states, and a document scores as
its worst window.  Training and inference are plain numpy; inference runs
inside Spark tasks over every window of every text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.llm.tables import read_table, small_batches, text_bytes
from usagemart.llm.words import words

#: Words of a window, and how far the next one starts after it.
WINDOW, STRIDE = 32, 24
#: Size of word vectors and of each direction's state.
INPUTS, STATES = 16, 8
#: Trigrams are hashed into so many vectors.
TRIGRAMS = 1 << 13
#: Words in at least so many training documents get a vector of their own.
FREQUENT = 4
#: The bound on training data: documents of each label (0, 1).  All windows of these are used.
TRAINING_DOCUMENTS = (1200, 600)
#: In the first epoch all windows of a toxic document count as toxic, later only its worst ones.
EPOCHS, ALL_WINDOWS_EPOCHS, BATCH, RATE = 7, 1, 256, 0.02

SCORED = "doc_id long, logit double"


def sigmoid(x):
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Network:
    """Parameters, and what turns a window's score into a document's probability."""

    vocabulary: dict[bytes, int]
    weights: dict[str, np.ndarray]
    scale: tuple[float, float] = (1.0, 0.0)


def fresh(vocabulary: dict[bytes, int], seed: int = 7) -> Network:
    rng = np.random.default_rng(seed)
    normal = lambda *shape, by=0.1: (rng.standard_normal(shape) * by).astype(np.float32)
    weights = {"word": normal(len(vocabulary) + 2, INPUTS), "trigram": normal(TRIGRAMS, INPUTS), "attention": normal(2 * STATES, 2 * STATES, by=0.25),
               "focus": normal(2 * STATES, by=0.25), "out": normal(2 * STATES, by=0.25), "bias": np.full(1, -1.0, np.float32)}
    for side in "fb":
        weights |= {f"in_{side}": normal(INPUTS, 3 * STATES, by=0.25), f"gate_{side}": np.zeros(3 * STATES, np.float32), f"state_{side}": normal(STATES, 3 * STATES, by=0.3)}
    return Network(vocabulary, weights)


def trigrams(distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character trigrams of all words in a row, and where each word's begin."""
    text = np.frombuffer(b"".join(b"^" + word + b"$" for word in distinct), np.uint8).astype(np.int64)
    ends = np.cumsum([len(word) + 2 for word in distinct])
    codes = (text[:-2] * 961 + text[1:-1] * 31 + text[2:]) * 2654435761 % (1 << 32) >> 19
    within = np.ones(len(text) - 2, bool)  # without those that reach into the next word
    within[ends[:-1] - 1] = within[ends[:-1] - 2] = False
    sizes = np.diff(ends, prepend=0) - 2
    return codes[within], np.cumsum(sizes) - sizes


def word_vectors(net: Network, distinct: list[bytes]) -> tuple[np.ndarray, tuple]:
    """Input vectors of distinct words; row 0 of the result stands for padding."""
    own = np.array([1, *(net.vocabulary.get(word, 0) for word in distinct)])
    vectors = net.weights["word"][own]
    if not distinct:
        return vectors, (own, None, None, None)
    codes, starts = trigrams(distinct)
    sizes = np.diff(starts, append=len(codes)).astype(np.float32)[:, None]
    vectors[1:] += np.add.reduceat(net.weights["trigram"][codes], starts, axis=0) / sizes
    return vectors, (own, codes, starts, sizes)


def read(gates: np.ndarray, recurrent: np.ndarray, keep: bool):
    """Run one direction: ``gates`` (steps, windows, 3 * STATES) are the projected inputs; returns all states."""
    steps, count, _ = gates.shape
    h = np.zeros((count, STATES), np.float32)
    states, tape = np.empty((steps, count, STATES), np.float32), []
    for t in range(steps):
        from_state = h @ recurrent
        both = sigmoid(gates[t, :, :2 * STATES] + from_state[:, :2 * STATES])
        update, reset = both[:, :STATES], both[:, STATES:]
        new = np.tanh(gates[t, :, 2 * STATES:] + reset * from_state[:, 2 * STATES:])
        if keep:
            tape.append((h, update, reset, new, from_state[:, 2 * STATES:]))
        h = new + update * (h - new)
        states[t] = h
    return states, tape


def unread(d_states: np.ndarray, tape: list, recurrent: np.ndarray):
    """Gradients of one direction's projected inputs and recurrent weights."""
    d_gates = np.empty((*d_states.shape[:2], 3 * STATES), np.float32)
    d_recurrent, d_h = np.zeros_like(recurrent), np.zeros_like(d_states[0])
    for t in reversed(range(len(tape))):
        h, update, reset, new, candidate = tape[t]
        d_h = d_h + d_states[t]
        d_new = d_h * (1 - update) * (1 - new * new)
        d_update = d_h * (h - new) * update * (1 - update)
        d_reset = d_new * candidate * reset * (1 - reset)
        d_gates[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
        d_from = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        d_recurrent += h.T @ d_from
        d_h = d_h * update + d_from @ recurrent.T
    return d_gates, d_recurrent


def forward(net: Network, projected: dict[str, np.ndarray], at: np.ndarray, keep: bool = False):
    """Logits of windows; ``at`` (windows, WINDOW) are rows of the projected word vectors, 0 for padding."""
    w, steps = net.weights, at.T
    ahead, tape_f = read(projected["f"][steps], w["state_f"], keep)
    back, tape_b = read(projected["b"][steps[::-1]], w["state_b"], keep)
    states = np.concatenate([ahead, back[::-1]], axis=2)
    hidden = np.tanh(states @ w["attention"])
    focus = hidden @ w["focus"] - 1e4 * (steps == 0)
    focus = np.exp(focus - focus.max(axis=0))
    focus /= focus.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", focus, states)
    return pooled @ w["out"] + w["bias"][0], (states, hidden, focus, pooled, tape_f, tape_b)


def project(net: Network, vectors: np.ndarray) -> dict[str, np.ndarray]:
    return {side: vectors @ net.weights[f"in_{side}"] + net.weights[f"gate_{side}"] for side in "fb"}


def gradients(net: Network, distinct: list[bytes], at: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss over windows."""
    w = net.weights
    vectors, (own, codes, starts, sizes) = word_vectors(net, distinct)
    logits, (states, hidden, focus, pooled, tape_f, tape_b) = forward(net, project(net, vectors), at, keep=True)
    d_logit = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    grads = {"out": pooled.T @ d_logit, "bias": d_logit.sum(keepdims=True)}
    d_pooled = d_logit[:, None] * w["out"]
    d_focus = np.einsum("nh,tnh->tn", d_pooled, states)
    d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
    grads["focus"] = np.einsum("tn,tnh->h", d_focus, hidden)
    d_hidden = d_focus[:, :, None] * w["focus"] * (1 - hidden * hidden)
    grads["attention"] = np.einsum("tni,tnj->ij", states, d_hidden, optimize=True)
    d_states = focus[:, :, None] * d_pooled + d_hidden @ w["attention"].T
    d_vectors, steps = np.zeros_like(vectors), at.T
    for side, tape, d_side, order in (("f", tape_f, d_states[:, :, :STATES], steps), ("b", tape_b, d_states[::-1, :, STATES:], steps[::-1])):
        d_gates, grads[f"state_{side}"] = unread(d_side, tape, w[f"state_{side}"])
        d_gates, order = d_gates.reshape(-1, 3 * STATES), order.reshape(-1)
        grads[f"in_{side}"] = vectors[order].T @ d_gates
        grads[f"gate_{side}"] = d_gates.sum(axis=0)
        np.add.at(d_vectors, order, d_gates @ w[f"in_{side}"].T)
    grads["word"], grads["trigram"] = np.zeros_like(w["word"]), np.zeros_like(w["trigram"])
    np.add.at(grads["word"], own, d_vectors)
    if distinct:
        counts = np.diff(starts, append=len(codes))
        np.add.at(grads["trigram"], codes, np.repeat(d_vectors[1:] / sizes, counts, axis=0))
    return grads


def fit(windows: list[list[bytes]], labels: list[int], documents: list[int]) -> Network:
    """Train on windows, sorted by document, that carry their document's label."""
    seen: Counter[bytes] = Counter()
    for _, own in groupby(zip(documents, windows), itemgetter(0)):
        seen.update({word for _, window in own for word in window})
    net = fresh({word: number for number, word in enumerate(sorted(word for word, n in seen.items() if n >= FREQUENT), 2)})
    del seen
    rng, target = np.random.default_rng(11), np.array(labels, np.float32)
    first, second = ({name: np.zeros_like(value) for name, value in net.weights.items()} for _ in range(2))
    step = 0
    of, every = np.array(documents), np.arange(len(windows))
    for epoch in range(EPOCHS if windows else 0):
        if epoch >= ALL_WINDOWS_EPOCHS:
            scorer = Scorer(net)  # a few windows at a time, as the trigrams of all words would take much memory at once
            logits = np.concatenate([scorer.logits([b" ".join(window) for window in windows[i:i + 1000]]) for i in range(0, len(windows), 1000)])
            worst = np.maximum.reduceat(logits, np.flatnonzero(np.diff(of, prepend=of[0] - 1)))[np.cumsum(np.diff(of, prepend=of[0]) != 0)]
            every = np.flatnonzero((target == 0) | (logits > worst - 1))
        order = rng.permutation(every)
        for begin in range(0, len(order), BATCH):
            rows = order[begin:begin + BATCH]
            distinct: dict[bytes, int] = {}
            at = np.zeros((len(rows), WINDOW), np.int64)
            for place, row in zip(at, rows):
                place[:len(windows[row])] = [distinct.setdefault(word, len(distinct) + 1) for word in windows[row]]
            step += 1
            rate = RATE * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for name, grad in gradients(net, list(distinct), at, target[rows]).items():
                if name in ("word", "trigram"):
                    grad += 1e-5 * net.weights[name]
                first[name] += 0.1 * (grad - first[name])
                second[name] += 0.001 * (grad * grad - second[name])
                net.weights[name] -= (rate * first[name] / (np.sqrt(second[name]) + 1e-8)).astype(np.float32)
    return net


class Scorer:
    """Scores texts with a trained network, remembering the projected vectors of words it has met."""

    LIMIT = 200_000

    def __init__(self, net: Network):
        self.net = net
        self.forget()

    def forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        padding = project(self.net, word_vectors(self.net, [])[0])
        self.projected = {side: np.repeat(padding[side], 1024, axis=0) for side in "fb"}

    def numbers(self, tokens: list[list[bytes]]) -> None:
        new = list(set().union(*tokens).difference(self.rows))
        if len(self.rows) + len(new) > self.LIMIT and self.rows:
            self.forget()
            new = list(set().union(*tokens))
        if new:
            begin, end = len(self.rows) + 1, len(self.rows) + 1 + len(new)
            self.rows.update(zip(new, range(begin, end)))
            vectors = project(self.net, word_vectors(self.net, new)[0][1:])
            for side in "fb":
                if end > len(self.projected[side]):
                    self.projected[side] = np.concatenate([self.projected[side], np.zeros((max(end, 2 * len(self.projected[side])) - len(self.projected[side]), 3 * STATES), np.float32)])
                self.projected[side][begin:end] = vectors[side]

    def logits(self, texts: list[bytes]) -> list[float]:
        """The highest window logit of each text; a text without words is one empty window."""
        tokens = [words(text) for text in texts]
        self.numbers(tokens)
        find = self.rows.__getitem__
        windows, owner = [], []
        for number, text in enumerate(tokens):
            ids = np.zeros(max(len(text), WINDOW), np.int64)
            ids[:len(text)] = list(map(find, text))
            starts = window_starts(len(text))
            windows.append(np.lib.stride_tricks.sliding_window_view(ids, WINDOW)[starts])
            owner.append(len(starts))
        at = np.concatenate(windows)
        scores = np.concatenate([forward(self.net, self.projected, at[i:i + 2048])[0] for i in range(0, len(at), 2048)])
        return np.maximum.reduceat(scores, np.cumsum(owner) - owner).tolist()


def window_starts(n_words: int) -> np.ndarray:
    """Starts of overlapping windows that cover every word; the last one ends with the text."""
    last = max(0, n_words - WINDOW)
    return np.append(np.arange(0, last, STRIDE), last)


def window_logits(docs: DataFrame, net: Network) -> DataFrame:
    """The highest window logit per row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches):
        scorer = Scorer(shared.value)
        for batch in small_batches(batches, 400):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scorer.logits(text_bytes(batch.column(1))), pa.float64())], ["doc_id", "logit"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCORED)


def held_out() -> Column:
    """A fifth of the documents, by id, whose labels are never used in training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Network:
    """Fit the network on a bounded sample of labelled documents (doc_id, toxic).

    Up to ``TRAINING_DOCUMENTS`` of each label, chosen by a hash of the id, are
    read whole.  Rows with NULL labels or texts are not used; without labels
    the network stays untrained.
    """
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", "toxic")
    sample = None
    for label, most in enumerate(TRAINING_DOCUMENTS):
        chosen = usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        sample = chosen if sample is None else sample.unionByName(chosen)
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 400):
            rows = []
            for doc, text, label in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), batch.column(2).to_pylist()):
                tokens = words(text)
                rows += [(doc, b" ".join(tokens[start:start + WINDOW]), label) for start in np.unique(window_starts(len(tokens)))]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.int32()))], ["doc_id", "words", "toxic"])

    found = sorted(texts.select(F.col("doc_id").cast("long"), "text", F.col("toxic").cast("int")).mapInArrow(cut, "doc_id long, words binary, toxic int").collect())
    net = fit([bytes(row.words).split() for row in found], [row.toxic for row in found], [row.doc_id for row in found])
    scored = window_logits(texts, net).join(F.broadcast(sample), "doc_id").select("logit", "toxic").collect() if found else []
    net.scale = calibrated(np.array([row.logit for row in scored]), np.array([row.toxic for row in scored], float))
    return net


def calibrated(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn a document's highest logit into a probability of its label."""
    if len(set(labels.tolist())) < 2:
        return 1.0, 0.0
    centre, spread = logits.mean(), logits.std() + 1e-6
    x, a, b = (logits - centre) / spread, 1.0, 0.0
    for _ in range(2000):
        error = sigmoid(a * x + b) - labels
        a, b = a - 0.5 * ((error * x).mean() + 1e-3 * a), b - 0.5 * error.mean()
    return a / spread, b - a * centre / spread


def score(docs: DataFrame, net: Network) -> DataFrame:
    """Toxicity of every row: ``score`` from 0 to 1, and ``predicted`` (1 from 0.5 on).

    All overlapping windows of the whole text are read.  NULL and empty texts
    score as one window without words; only doc_id and text are read.
    """
    a, b = net.scale
    return window_logits(docs, net).select("doc_id", (1 / (1 + F.exp(-(F.col("logit") * F.lit(float(a)) + F.lit(float(b)))))).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a network trained on the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents")
    return score(docs, train(docs, read_table(spark, folder, "labels"))).select("doc_id", held_out().alias("held_out"), "score", "predicted")
