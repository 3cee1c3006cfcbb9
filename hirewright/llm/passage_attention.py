"""A quality classifier that learns from document labels which passages to look at.

A text is a bag of passages. Each passage is encoded from its words and pairs of words,
hashed to a fixed number of features, and from what it is made of: kinds of characters,
word length, repetition, length. A gated attention layer weighs the passages, and the
weighted sum is scored. Only documents carry labels; the weights that say which
passages matter are learned with the rest.

Training runs on the driver over a sample of whole documents, bounded by their number and
by that of their passages. Encoding and scoring run over
all documents where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirewright.llm.scratch import saved
from hirewright.llm.words import WordHasher, runs, text_blocks

PASSAGE = 128  # words
SAMPLE = 6000  # labelled documents to learn from, at most
SAMPLE_PASSAGES = 40_000  # passages of all these documents together, at most
HASHED = 128  # features for words, and as many for pairs of words
HIDDEN, GATE = 16, 8
EPOCHS, STEP, DECAY = 60, 0.01, 1e-4

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _classes() -> np.ndarray:
    """Byte to character class: small, capital, digit, white space, non-ASCII, control, each sign."""
    kind = np.full(256, 5)
    kind[97:123], kind[65:91], kind[48:58], kind[128:] = 0, 1, 2, 4
    kind[list(b" \t\n\x0b\x0c\r")] = 3
    kind[list(_PUNCTUATION)] = np.arange(6, 6 + len(_PUNCTUATION))
    return kind


_CLASS = _classes()
_KINDS = 6 + len(_PUNCTUATION)
FEATURES = _KINDS + 2 * HASHED + 5


def encode(data: np.ndarray, bounds: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of a block of texts, and each text's first passage.

    Every text has at least one passage, so an empty text is encoded too.
    """
    words, first = hasher.words(data, bounds)
    starts, ends = hasher.cut(data, bounds)
    counts = np.diff(first)
    passages = np.maximum(1, -(-counts // PASSAGE))
    cuts = np.concatenate(([0], np.cumsum(passages)))
    text = np.repeat(np.arange(len(counts)), passages)
    word = first[text] + (np.arange(cuts[-1]) - cuts[text]) * PASSAGE  # first word of each passage
    size = np.diff(np.append(word, len(words)))

    head = np.arange(cuts[-1]) == cuts[text]
    byte = np.where(head, bounds[text], np.append(starts, len(data))[word])
    length = np.diff(np.append(byte, len(data)))
    of_byte = np.repeat(np.arange(len(byte)), length)
    kinds = np.bincount(of_byte * _KINDS + _CLASS[data], minlength=len(byte) * _KINDS).reshape(-1, _KINDS)

    of_word = np.repeat(np.arange(len(word)), size)
    hashed = np.zeros((len(word), 2 * HASHED))
    for part, n in enumerate((1, 2)):
        grams = (runs(words, n) >> np.uint64(40)) % np.uint64(HASHED)
        inside = of_word[: len(grams)]
        counts_of = np.bincount(inside * HASHED + grams.astype(np.int64), minlength=len(word) * HASHED)
        hashed[:, part * HASHED : (part + 1) * HASHED] = counts_of.reshape(-1, HASHED)

    repeated = np.zeros(len(words))
    if len(words) >= 3:
        owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
        phrases = runs(words, 3) ^ (owner[:-2] * np.uint64(0x9E3779B97F4A7C15))
        _, place, times = np.unique(phrases, return_inverse=True, return_counts=True)
        repeated[:-2] = times[place] > 1
    sums = lambda values: np.diff(np.concatenate(([0.0], np.cumsum(values)))[np.append(word, len(words))])
    some = np.maximum(size, 1)
    extra = [
        sums(ends - starts) / some / 10,
        sums(repeated) / some,
        np.log1p(size) / 5,
        np.log1p(counts[text]) / 5,
        (counts[text] < 50).astype(float),
    ]
    shares = np.sqrt(kinds / np.maximum(length, 1)[:, None])
    return np.column_stack([shares, np.sqrt(hashed / some[:, None]), *extra]).astype(np.float32), cuts


@dataclass
class AttentionModel:
    """Encoder (w, b), gated attention (v, u, a) and scorer (c, d)."""

    w: np.ndarray
    b: np.ndarray
    v: np.ndarray
    u: np.ndarray
    a: np.ndarray
    c: np.ndarray
    d: np.ndarray

    @classmethod
    def new(cls, seed: int = 1) -> AttentionModel:
        draw = np.random.default_rng(seed).normal
        return cls(
            draw(0, FEATURES**-0.5, (FEATURES, HIDDEN)), np.zeros(HIDDEN), draw(0, HIDDEN**-0.5, (HIDDEN, GATE)),
            draw(0, HIDDEN**-0.5, (HIDDEN, GATE)), draw(0, GATE**-0.5, GATE), draw(0, HIDDEN**-0.5, HIDDEN), np.zeros(1),
        )

    def forward(self, x: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Scores from 0 to 1 of the texts whose passages are ``x[cuts[i]:cuts[i + 1]]``."""
        hidden = np.tanh(x @ self.w + self.b)
        signal, gate = np.tanh(hidden @ self.v), 1 / (1 + np.exp(-hidden @ self.u))
        weight = np.exp(np.clip((signal * gate) @ self.a, -30, 30))
        text = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        weight = weight / np.add.reduceat(weight, cuts[:-1])[text]
        pooled = np.add.reduceat(hidden * weight[:, None], cuts[:-1])
        score = 1 / (1 + np.exp(-np.clip(pooled @ self.c + self.d, -30, 30)))
        return score, (hidden, signal, gate, weight, text, pooled)

    def gradients(self, x: np.ndarray, cuts: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy, in the order of the fields."""
        score, (hidden, signal, gate, weight, text, pooled) = self.forward(x, cuts)
        error = (score - label) / len(label)
        to_pooled = error[:, None] * self.c
        each = (hidden * to_pooled[text]).sum(axis=1)
        to_logit = weight * (each - np.add.reduceat(weight * each, cuts[:-1])[text])
        to_signal = to_logit[:, None] * self.a * gate * (1 - signal**2)
        to_gate = to_logit[:, None] * self.a * signal * gate * (1 - gate)
        to_hidden = weight[:, None] * to_pooled[text] + to_signal @ self.v.T + to_gate @ self.u.T
        inner = to_hidden * (1 - hidden**2)
        return [
            x.T @ inner, inner.sum(axis=0), hidden.T @ to_signal, hidden.T @ to_gate,
            (signal * gate).T @ to_logit, pooled.T @ error, error.sum(keepdims=True),
        ]


def train(bags: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> AttentionModel:
    """Fit a model by Adam on mini-batches of 64 documents."""
    model, draw = AttentionModel.new(seed), np.random.default_rng(seed)
    names = [f.name for f in fields(model)]
    mean = [np.zeros_like(getattr(model, n)) for n in names]
    square = [np.zeros_like(m) for m in mean]
    turn = 0
    for epoch in range(EPOCHS if bags else 0):
        order = draw.permutation(len(bags))
        for at in range(0, len(bags), 64):
            chosen = order[at : at + 64]
            cuts = np.concatenate(([0], np.cumsum([len(bags[i]) for i in chosen])))
            turn += 1
            for k, gradient in enumerate(model.gradients(np.concatenate([bags[i] for i in chosen]), cuts, labels[chosen])):
                value = getattr(model, names[k])
                mean[k] = 0.9 * mean[k] + 0.1 * gradient
                square[k] = 0.999 * square[k] + 0.001 * gradient**2
                change = mean[k] / (1 - 0.9**turn) / (np.sqrt(square[k] / (1 - 0.999**turn)) + 1e-8)
                setattr(model, names[k], value - STEP * (1 - epoch / EPOCHS) * change - DECAY * STEP * value)
    return model


def sample_bags(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Encoded passages and labels of at most ``size`` labelled documents, always in the same order.

    Documents are taken whole, in the order of a hash of their key, while all their passages
    fit into ``SAMPLE_PASSAGES``. Rows that repeat a key count as one document.
    """
    lot = F.xxhash64("key")
    chosen = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max(label).cast("double").alias("label"))
    chosen = saved(chosen.orderBy(lot, "key").limit(size), "quality-sample")
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).join(chosen, "key")
    texts = texts.groupBy("key", "label").agg(F.min("text").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for row, end, data, bounds in text_blocks(batch.column("text")):
                x, cuts = encode(data, bounds, hasher)
                bags = [x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                arrays = [batch.column("lot")[row:end], batch.column("label")[row:end], pa.array(np.diff(cuts)), pa.array(bags, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["lot", "label", "passages", "bag"])

    rows = texts.select(lot.alias("lot"), "label", "text").mapInArrow(cut, "lot long, label double, passages long, bag binary")
    so_far = F.sum("passages").over(Window.orderBy("lot").rowsBetween(Window.unboundedPreceding, 0))  # over the sample only
    rows = saved(rows, "quality-bags").withColumn("so_far", so_far).where(F.col("so_far") <= SAMPLE_PASSAGES)
    found = rows.orderBy("lot").select("label", "bag").toArrow()
    bags = [np.frombuffer(b.as_buffer(), dtype=np.float32).reshape(-1, FEATURES) for b in found.column("bag")]
    return bags, found.column("label").to_numpy()


def learn(docs: DataFrame, labels: DataFrame, key="doc_id", text="text", label="quality", size: int = SAMPLE) -> AttentionModel:
    """A model from the labelled documents; without any label it scores by its starting weights."""
    bags, values = sample_bags(docs, labels, key, text, label, size)
    return train(bags, values)


def score(docs: DataFrame, model: AttentionModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key and score, the likelihood of label 1. Null texts count as empty."""
    kind = docs.schema[key].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for row, end, data, bounds in text_blocks(batch.column(text)):
                scores = model.forward(*encode(data, bounds, hasher))[0]
                yield pa.RecordBatch.from_arrays([batch.column(key)[row:end], pa.array(scores.astype(np.float64))], [key, "score"])

    return docs.select(key, text).mapInArrow(judge, f"`{key}` {kind}, score double")


def score_with_holdout(docs: DataFrame, labels: DataFrame, key="doc_id", text="text", label="quality") -> DataFrame:
    """Score every document with a model that has seen no held-out label.

    A document is held out when the CRC-32 of its key as text leaves 1 when divided by 3.
    """
    held_out = F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))
    model = learn(docs, labels.where(~held_out), key, text, label)
    scored = score(docs, model, key, text)
    return scored.select(key, held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
