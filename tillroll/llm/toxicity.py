"""Toxicity by a bidirectional gated recurrent network with attention pooling.

A word enters as the sum of three learned vectors: of the word itself, of its first and of
its last characters, so that unseen forms of a known stem are recognised.  The network reads
overlapping windows of words in both directions, attention weighs the steps, and the most
toxic window decides for the text.  Labels mark whole texts, so training turns step by step
to the window of each toxic text that looks worst.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import in_parts
from tillroll.llm.hashing import NOT_ALPHANUMERIC, mix, word_blocks

TRAINING_TEXTS = 1200   # labelled texts of each class that a model is fitted on, at most
WINDOW, STRIDE = 32, 24
LEFT_OUT = 0.3          # inputs hidden at random while training, so that none is relied on alone
TOXIC_SHARE = 0.3       # toxic windows per clean one in training, at least
WORDS, HEADS, TAILS = 1 << 14, 1 << 13, 1 << 12
HEAD_BYTES, TAIL_BYTES = 4, 3
VECTOR, HIDDEN = 8, 8
THRESHOLD = 0.7         # score from which a text counts as toxic
_BLANK = WORDS + HEADS + TAILS


def word_inputs(texts: Sequence[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts: the first one's index, words per text, and three input numbers per word."""
    for first, _, hashes, counts, data, (starts, ends) in word_blocks(texts, NOT_ALPHANUMERIC):
        head, tail = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
        for i in range(HEAD_BYTES):
            head = head * np.uint64(256) + np.where(starts + i < ends, data[np.minimum(starts + i, len(data) - 1)], 0)
        for i in range(TAIL_BYTES):
            tail = tail * np.uint64(256) + np.where(ends - 1 - i >= starts, data[ends - 1 - i], 0)
        yield first, counts, np.stack([
            hashes % np.uint64(WORDS), WORDS + mix(head) % np.uint64(HEADS), WORDS + HEADS + mix(tail) % np.uint64(TAILS)
        ], axis=1).astype(np.int32)


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words of all windows (-1: none) and the text of each window.

    The last window of a text ends with it; a text without words has one empty window.
    """
    each = 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE))
    owner = np.repeat(np.arange(len(counts)), each)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
    start = np.minimum(number * STRIDE, np.maximum(0, counts - WINDOW)[owner])
    inside = start[:, None] + np.arange(WINDOW)
    return np.where(inside < counts[owner, None], inside + (np.cumsum(counts) - counts)[owner, None], -1), owner


@dataclass
class Network:
    """Weights; the first axis of those of the recurrence is the direction."""

    vectors: np.ndarray     # input number -> vector; the last row stands for no word
    enter: np.ndarray       # 2 x VECTOR x 3 HIDDEN
    offset: np.ndarray      # 2 x 1 x 3 HIDDEN
    recur: np.ndarray       # 2 x HIDDEN x 3 HIDDEN
    look: np.ndarray        # attention over 2 HIDDEN
    leave: np.ndarray       # output over 2 HIDDEN
    bias: np.ndarray
    shift: float = 0.0

    def tables(self) -> np.ndarray:
        """Input vectors with the entrance weights applied, both directions side by side."""
        return np.concatenate([self.vectors @ self.enter[0], self.vectors @ self.enter[1]], axis=1)

    def read(self, entered: np.ndarray, keep: bool = False):
        """Run the recurrence over (steps, 2, windows, 3 HIDDEN) inputs; the second direction is reversed."""
        size = HIDDEN
        state = np.zeros((2, entered.shape[2], size), np.float32)
        states, kept = np.empty((len(entered), *state.shape), np.float32), []
        for step, inputs in enumerate(entered):
            back = state @ self.recur
            gates = 0.5 + 0.5 * np.tanh(0.5 * (inputs[..., :2 * size] + back[..., :2 * size]))
            update, reset = gates[..., :size], gates[..., size:]
            fresh = np.tanh(inputs[..., 2 * size:] + reset * back[..., 2 * size:])
            if keep:
                kept.append((state, update, reset, fresh, back[..., 2 * size:]))
            state = fresh + update * (state - fresh)
            states[step] = state
        return states, kept

    def pool(self, states: np.ndarray, blank: np.ndarray):
        """Attention over steps (steps, windows, 2 HIDDEN) and the log-odds of each window."""
        both = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
        weight = np.where(blank, -1e9, both @ self.look)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, both)
        return both, weight, pooled, pooled @ self.leave + self.bias


def _empty_network(seed: int) -> Network:
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    # Words that training never met add nothing.
    vectors = np.zeros((_BLANK + 1, VECTOR), np.float32)
    return Network(vectors, draw(2, VECTOR, 3 * HIDDEN), np.zeros((2, 1, 3 * HIDDEN), np.float32), draw(2, HIDDEN, 3 * HIDDEN),
                   draw(2 * HIDDEN), draw(2 * HIDDEN), np.zeros(1, np.float32))


def slopes(net: Network, inputs: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the mean logistic loss over windows of (windows, steps, 3) input numbers."""
    steps = inputs.transpose(1, 0, 2)
    summed = net.vectors[steps].sum(axis=2)
    turned = np.stack([summed, summed[::-1]], axis=1)
    states, kept = net.read(turned @ net.enter + net.offset, keep=True)
    blank = steps.min(axis=2) == _BLANK
    both, weight, pooled, score = net.pool(states, blank)
    error = ((1 / (1 + np.exp(-score.clip(-30, 30))) - labels) / len(labels)).astype(np.float32)
    out = {"leave": pooled.T @ error, "bias": error.sum(keepdims=True)}
    to_pooled = error[:, None] * net.leave
    along = np.einsum("tbh,bh->tb", both, to_pooled)
    to_look = weight * (along - (weight * along).sum(axis=0))
    out["look"] = np.einsum("tb,tbh->h", to_look, both)
    to_both = weight[..., None] * to_pooled + to_look[..., None] * net.look
    to_states = np.stack([to_both[..., :HIDDEN], to_both[::-1, :, HIDDEN:]], axis=1)
    to_entered = np.empty((len(steps), 2, len(labels), 3 * HIDDEN), np.float32)
    out["recur"] = np.zeros_like(net.recur)
    carried = np.zeros_like(states[0])
    for step in range(len(steps) - 1, -1, -1):
        before, update, reset, fresh, back = kept[step]
        to_state = to_states[step] + carried
        to_fresh = to_state * (1 - update) * (1 - fresh ** 2)
        to_update = to_state * (before - fresh) * update * (1 - update)
        to_reset = to_fresh * back * reset * (1 - reset)
        to_entered[step] = np.concatenate([to_update, to_reset, to_fresh], axis=2)
        to_back = np.concatenate([to_update, to_reset, to_fresh * reset], axis=2)
        out["recur"] += before.transpose(0, 2, 1) @ to_back
        carried = to_state * update + to_back @ net.recur.transpose(0, 2, 1)
    out["offset"] = to_entered.sum(axis=(0, 2))[:, None]
    out["enter"] = np.einsum("tdbv,tdbh->dvh", turned, to_entered, optimize=True)
    to_turned = to_entered @ net.enter.transpose(0, 2, 1)
    to_summed = to_turned[:, 0] + to_turned[::-1, 1]
    out["vectors"] = np.repeat(to_summed.reshape(-1, VECTOR), 3, axis=0)
    return out, score


def window_scores(net: Network, inputs: np.ndarray, places: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Log-odds of windows given as word positions; -1 marks steps without a word."""
    words, scores = np.concatenate([inputs, np.full((1, 3), _BLANK, np.int32)]), []
    # Few windows at a time, as the network's inputs are many times larger than the words.
    for at in range(0, len(places), 512):
        some = places[at:at + 512].T
        each = words[some]
        entered = tables[each[..., 0]]
        entered += tables[each[..., 1]]
        entered += tables[each[..., 2]]
        entered = entered.reshape(*some.shape, 2, 3 * HIDDEN) + net.offset[:, 0]
        turned = np.stack([entered[:, :, 0], entered[::-1, :, 1]], axis=1)
        scores.append(net.pool(net.read(turned)[0], some < 0)[3])
    return np.concatenate(scores)


def fit(texts: list[np.ndarray], labels: np.ndarray, rounds: int = 5, rate: float = 0.05, seed: int = 0) -> Network:
    """Fit on texts given as input numbers.  Without both classes the score is constant."""
    net, random = _empty_network(seed), np.random.default_rng(seed)
    if len(set(labels.tolist())) < 2:
        net.leave[:], net.bias[:] = 0, 4 * (2 * labels.mean() - 1) if len(labels) else 0
        return net
    counts = np.array([len(t) for t in texts])
    inputs = np.concatenate([*texts, np.full((1, 3), _BLANK, np.int32)])
    places, owner = windows(counts)
    seen = {name: np.full_like(getattr(net, name), 1e-6) for name in ("vectors", "enter", "offset", "recur", "look", "leave", "bias")}
    toxic = labels[owner] == 1
    # A first look at some windows of each text, then at the worst of each toxic one.
    some_windows = max(4, 12_000 // len(texts))
    draw = lambda: random.random(len(owner)) * np.bincount(owner)[owner] < some_windows
    chosen = np.flatnonzero(draw())
    for turn in range(rounds):
        bad = chosen[toxic[chosen]]
        missing = max(0, int(TOXIC_SHARE * (len(chosen) - len(bad))) - len(bad)) if len(bad) else 0
        order = random.permutation(np.concatenate([chosen, random.choice(bad, missing)]))
        for at in range(0, len(order), 128):
            some = order[at:at + 128]
            batch = inputs[places[some]]
            batch = np.where(random.random(batch.shape) < LEFT_OUT, _BLANK, batch)
            slope, _ = slopes(net, batch, labels[owner[some]])
            touched, where = np.unique(batch.transpose(1, 0, 2).ravel(), return_inverse=True)
            rows = np.stack([np.bincount(where, column, len(touched)) for column in slope.pop("vectors").T], axis=1)
            rows[touched == _BLANK] = 0
            seen["vectors"][touched] += rows ** 2
            net.vectors[touched] -= rate * rows / np.sqrt(seen["vectors"][touched])
            for name, value in slope.items():
                seen[name] += value ** 2
                getattr(net, name)[...] -= rate * value / np.sqrt(seen[name])
        scores, tables = np.empty(len(places), np.float32), net.tables()
        for at in range(0, len(places), 4096):
            some = places[at:at + 4096]
            low, high = np.where(some < 0, len(inputs), some).min(), some.max() + 1
            scores[at:at + 4096] = window_scores(net, inputs[low:high], np.where(some < 0, -1, some - low), tables)
        worst = np.lexsort((-scores, owner))
        worst = worst[np.concatenate([[True], np.diff(owner[worst]) > 0])]
        chosen = np.unique(np.concatenate([worst, np.flatnonzero(draw() & ~toxic)]))
    # Put the cut between the classes at the threshold.
    top, cut = scores[worst], np.sort(scores[worst])
    middles = (cut[1:] + cut[:-1]) / 2
    right = [(top[labels == 1] > m).mean() + (top[labels == 0] <= m).mean() for m in middles]
    best = np.flatnonzero(np.isclose(right, max(right)))
    net.shift = float(np.log(THRESHOLD / (1 - THRESHOLD)) - middles[best[len(best) // 2]])
    return net


def train_toxicity(examples: DataFrame) -> Network:
    """Fit a network on a bounded table of ``label`` (0 or 1) and ``text`` (bytes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts: list[list[bytes]] = [[] for _ in range(batch.num_rows)]
            for first, counts, inputs in word_inputs(batch.column(1).to_pylist()):
                for i, part in enumerate(np.split(inputs, np.cumsum(counts)[:-1])):
                    texts[first + i].append(part.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([b"".join(t) for t in texts], pa.binary())], ["label", "inputs"])

    # In a fixed order, so that a model does not depend on which task ends first.
    got = examples.select("label", "text").mapInArrow(run, "label int, inputs binary").toPandas().sort_values(["label", "inputs"])
    return fit([np.frombuffer(i, np.int32).reshape(-1, 3) for i in got["inputs"]], got["label"].to_numpy(np.float32))


def _scores(texts: Sequence[bytes | None], net: Network, tables: np.ndarray) -> np.ndarray:
    worst = np.full(len(texts), -30.0)
    held = np.zeros((0, 3), np.int32)
    for (first, counts, inputs), after in pairwise(chain(word_inputs(texts), [(-1, None, None)])):
        inputs, counts = np.concatenate([held, inputs]), counts + len(held)
        held = held[:0]
        if after[0] == first:
            # A long text goes on: windows stay where they would be without the cut.
            last = max(0, (len(inputs) - WINDOW) // STRIDE * STRIDE)
            held, inputs = inputs[last:], inputs[:last + WINDOW]
            if len(inputs) < WINDOW:
                continue
            counts = np.array([len(inputs)])
        places, owner = windows(counts)
        np.maximum.at(worst, first + owner, window_scores(net, inputs, places, tables))
    return 1 / (1 + np.exp(-(worst + net.shift).clip(-30, 30)))


def score_toxicity(docs: DataFrame, net: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text: the key and ``score`` (0 to 1, higher: toxic is likelier).

    The score is that of the worst window.  Null and empty texts are one empty window.
    Repeated rows are scored each; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = net.tables()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_scores(batch.column(1).to_pylist(), net, tables))], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text).cast("binary")).mapInArrow(
        run, f"key {kind}, score double").withColumnRenamed("key", key)


def drop_toxic(docs: DataFrame, net: Network, threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below ``threshold``."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = net.tables()
        for batch in in_parts(batches):
            texts = batch.column(place).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array(_scores(texts, net, tables) < threshold))

    return docs.mapInArrow(run, docs.schema)
