"""Text quality by a factorisation machine.

Features are the shares of hashed words, and statistics of structure and length.  Besides a
weight, every feature has a short vector; the inner product of two vectors is the weight of
the pair.  All pairs are scored in linear time, as half of the square of the sum minus the
sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashing import WHITE_SPACE, words_of_texts

TRAINING_TEXTS = 3000   # labelled texts of each class that a model is fitted on, at most
BUCKETS = 1 << 14
FACTORS = 8
_WORD_SCALE = 4.0

# Byte classes: other, upper case, lower case, digit, white space, line feed, punctuation, non-ASCII.
_CLASSES = np.zeros(256, np.uint8)
for _class, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), b" \t\r\f\v", b"\n", (*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)), range(128, 256)), 1):
    _CLASSES[list(_bytes)] = _class
STATISTICS = 16


def statistics(text: bytes, words: np.ndarray, distinct: int) -> np.ndarray:
    """Structure and length of one text, each about 0 to 1."""
    held = np.zeros(8)
    for at in range(0, len(text), 1 << 20):
        held += np.bincount(_CLASSES[np.frombuffer(text[at:at + (1 << 20)], np.uint8)], minlength=8)
    lines = text.split(b"\n")
    count = max(1, len(words))
    pairs = words[1:] * np.uint64(3) + words[:-1]
    return np.array([
        *held / max(1, len(text)), distinct / count, len(np.unique(pairs)) / count, (words[1:] == words[:-1]).sum() / count,
        len(set(lines)) / len(lines), min(1.0, len(text) / count / 20), np.log1p(len(text)) / 12, np.log1p(len(lines)) / 8, 1.0])


def features(texts: Sequence[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: feature numbers and values; statistics come after the word buckets."""
    for at, words in words_of_texts(texts, WHITE_SPACE):
        buckets, counts = np.unique(words % np.uint64(BUCKETS), return_counts=True)
        distinct = len(np.unique(words))
        yield (np.concatenate([buckets.astype(np.int32), np.arange(BUCKETS, BUCKETS + STATISTICS, dtype=np.int32)]),
               np.concatenate([_WORD_SCALE * counts / max(1, len(words)), statistics(texts[at] or b"", words, distinct)]))


@dataclass
class FactorisationMachine:
    """``table`` holds per feature its weight, then its vector."""

    table: np.ndarray
    bias: float = 0.0

    def scores(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of rows laid end to end, and the sums of their vectors."""
        rows = self.table[numbers] * values[:, None]
        sums = np.add.reduceat(rows, starts)
        squares = np.add.reduceat(rows[:, 1:] ** 2, starts)
        return self.bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1), sums[:, 1:]


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 12, rate: float = 0.05,
        shrink: float = 1e-4, seed: int = 0) -> FactorisationMachine:
    """Fit by AdaGrad; both classes weigh the same.  Without both classes the score is constant."""
    random = np.random.default_rng(seed)
    table = random.normal(0, 0.05, (BUCKETS + STATISTICS, 1 + FACTORS))
    table[:, 0] = 0
    model = FactorisationMachine(table)
    if len(set(labels.tolist())) < 2:
        model.table[:] = 0
        model.bias = 4.0 * (2 * labels.mean() - 1) if len(labels) else 0.0
        return model
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    seen, seen_bias = np.full(table.shape, 1e-6), 1e-6
    for _ in range(rounds):
        order = random.permutation(len(rows))
        for at in range(0, len(order), 64):
            some = order[at:at + 64]
            numbers, values = (np.concatenate([rows[i][k] for i in some]) for k in (0, 1))
            sizes = np.array([len(rows[i][0]) for i in some])
            score, sums = model.scores(numbers, values, np.cumsum(sizes) - sizes)
            error = weight[some] * (1 / (1 + np.exp(-score.clip(-30, 30))) - labels[some]) / len(some)
            each = np.repeat(np.arange(len(some)), sizes)
            step = np.column_stack([values, values[:, None] * (sums[each] - values[:, None] * table[numbers, 1:])]) * error[each, None]
            touched, where = np.unique(numbers, return_inverse=True)
            slope = np.stack([np.bincount(where, column, len(touched)) for column in step.T], axis=1) + shrink * table[touched] / len(some)
            seen[touched] += slope ** 2
            table[touched] -= rate * slope / np.sqrt(seen[touched])
            seen_bias += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(seen_bias)
    return model


def train_quality(examples: DataFrame) -> FactorisationMachine:
    """Fit a model on a bounded table of ``label`` (0 or 1) and ``text`` (bytes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(features(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([n.tobytes() for n, _ in found], pa.binary()),
                pa.array([v.astype(np.float32).tobytes() for _, v in found], pa.binary())], ["label", "numbers", "values"])

    # In a fixed order, so that a model does not depend on which task ends first.
    got = examples.select("label", "text").mapInArrow(run, "label int, numbers binary, values binary").toPandas()
    got = got.sort_values(["label", "numbers", "values"])
    rows = [(np.frombuffer(n, np.int32), np.frombuffer(v, np.float32).astype(np.float64))
            for n, v in zip(got["numbers"], got["values"], strict=True)]
    return fit(rows, got["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: FactorisationMachine, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text: the key and ``score`` (0 to 1, higher: label 1 is likelier).

    Null and empty texts are scored by their statistics alone.  Repeated rows are scored
    each; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scores(n, v, np.zeros(1, np.int64))[0][0] for n, v in features(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1 / (1 + np.exp(-np.array(found, float).clip(-30, 30))))], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text).cast("binary")).mapInArrow(
        run, f"key {kind}, score double").withColumnRenamed("key", key)
