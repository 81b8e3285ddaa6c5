"""Personal data in texts, by exact patterns and a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers.  They miss what runs
together, such as a phone number followed by a card number, and what is written another way.  So
stretches with many digits or a spelled-out ``(at)`` are cut into pieces, and the field scores
whole runs of pieces as one of the kinds by features of the run: its digits, its check sum, its
separators, what stands around it.  Dynamic programming then picks boundaries and kinds that
score best together.  The field learns from the patterns' own matches in a sample of the texts:
alone, side by side, written another way, or spoilt.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
TRAINING_TEXTS = 20_000     # texts that are searched for examples, at most about
EXAMPLES_PER_KIND = 300
MOST_PIECES = 24            # of one span that the field adds
BLOCK_RUNS = 4096           # scored at once
CAUTION = 2.0               # log-odds that a span must have over plain text

Span = tuple[int, int, int]     # start, end, place in KINDS

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME_END = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Where spans may be added: at least seven digits close together, or a spelled-out at sign.
_AT = r"\x20?[\[({<]\x20?[aA][tT]\x20?[\])}>]\x20?"
_STRETCH = re.compile(r"[+(]{0,2}[0-9](?:[\x20()+./:,;-]{0,3}[0-9]){6,}+")
_SPELLED = re.compile(_AT)
_SIGN = re.compile(_AT + "|@")
_PIECE = re.compile(rf"({_AT}|@)|([0-9]+)|([^\W\d_]+)|.", re.DOTALL)


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    twice = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def exact_spans(text: str) -> list[Span]:
    """What the patterns match, leftmost and without overlaps for each kind, by start and kind."""
    found: list[Span] = []
    last = 0
    at = text.find("@")
    while at >= 0:
        if host := _HOST.match(text, at):
            start = at
            while start > last and not _NAME_END.match(text, start - 1):
                start -= 1
            if start < at:
                found.append((start, host.end(), 0))
                last = host.end()
        at = text.find("@", max(at + 1, last))
    found += [(m.start(), m.end(), 1) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), m.end(), 2))
    found += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text in which the field looks for spans."""
    for m in _STRETCH.finditer(text):
        yield m.span()
    for m in _SPELLED.finditer(text):
        yield max(0, m.start() - 64), min(len(text), m.end() + 64)


def cut_up(text: str, start: int, end: int) -> tuple[list[int], list[int]]:
    """Where the pieces of a stretch begin, and its end; and their kinds: 1 at sign, 2 digits, 3 letters, 0 other."""
    bounds, kinds = [], []
    for m in _PIECE.finditer(text, start, end):
        bounds.append(m.start())
        kinds.append(m.lastindex or 0)
    return [*bounds, end], kinds


def candidates(text: str, bounds: list[int], kinds: list[int], taken: bytearray) -> Iterator[tuple[int, int, list[bool]]]:
    """Runs of pieces that might be a span: the first piece, the end, and features.

    Runs leave out the characters that ``taken`` marks.
    """
    for i, kind in enumerate(kinds):
        if kind < 2 and text[bounds[i]] not in "+(":
            continue
        digits = letters = ats = 0
        for j in range(i, min(len(kinds), i + MOST_PIECES)):
            if taken[bounds[j]]:
                break
            digits += bounds[j + 1] - bounds[j] if kinds[j] == 2 else 0
            letters += kinds[j] == 3
            ats += kinds[j] == 1
            if digits > 19 and not ats or ats > 1 or letters and not ats and digits:
                break
            if kinds[j] > 1 and (ats or digits > 6 and not letters):
                yield i, j + 1, _features(text, bounds[i], bounds[j + 1], ats)


def _address_features(run: str) -> list[bool]:
    sign = _SIGN.search(run)
    name, host = run[:sign.start()], run[sign.end():]
    return [
        True,
        "." in host and not host.endswith("."),
        " " in host,
        _NAME_END.search(name) is not None,
    ]


def _number_features(run: str) -> list[bool]:
    groups = [part for part in _NOT_DIGIT.split(run) if part]
    marks = set(_NOT_DIGIT.findall(run))
    digits = "".join(groups)
    count, parts = len(digits), len(groups)
    checks = 12 <= count <= 19 and passes_luhn(digits)
    dotted = parts == 4 and marks == {"."}
    return [
        # How many digits, and whether a card number could have them.
        count < 9, 9 <= count <= 11, 12 <= count <= 15, count > 15, checks, 12 <= count <= 19 and not checks,
        # How they are grouped.
        parts == 1, parts > 5, parts in (3, 4) and all(len(g) < 5 for g in groups), parts > 1 and all(len(g) == 4 for g in groups),
        len(groups[-1]) == 4, parts > 1 and len(groups[-2]) == 3, dotted, dotted and all(map(_small, groups)),
        # What stands between them.
        run[0] == "+", run[0] == "(", "+" in run[1:], run.count("(") != run.count(")"), len(marks) > 2,
        any(mark.strip("( )-.+") for mark in marks),
    ]


ADDRESS_FEATURES, NUMBER_FEATURES = len(_address_features("a@b")), len(_number_features("1"))
FEATURES = 3 + ADDRESS_FEATURES + NUMBER_FEATURES


def _features(text: str, start: int, end: int, ats: int) -> list[bool]:
    """What the field knows about a whole run and its neighbours."""
    run, before, after = text[start:end], text[start - 1:start] if start else "", text[end:end + 1]
    return [
        True, before.isalnum() or before != "" and before in "+.,:/-", after.isalnum(),
        *(_address_features(run) if ats else [False] * ADDRESS_FEATURES),
        *([False] * NUMBER_FEATURES if ats else _number_features(run)),
    ]


@dataclass
class Field:
    """Weights of the features for each kind; a kind that was never seen weighs nothing."""

    weights: np.ndarray
    known: np.ndarray

    def added_spans(self, text: str, fixed: list[Span]) -> list[Span]:
        """The spans that score best together, none of which touches a ``fixed`` one."""
        found: list[Span] = []
        taken = bytearray()
        for start, end in stretches(text) if self.known.any() else ():
            if not taken:
                taken = bytearray(len(text))
                for a, b, _ in fixed:
                    taken[a:b] = b"\1" * (b - a)
            bounds, kinds = cut_up(text, start, end)
            scored = []
            for block in batched(candidates(text, bounds, kinds, taken), BLOCK_RUNS):
                scores = np.where(self.known, np.array([row for _, _, row in block]) @ self.weights.T - CAUTION, -np.inf)
                scored += [(*block[at][:2], int(scores[at].argmax()), float(scores[at].max())) for at in np.flatnonzero(scores.max(axis=1) > 0)]
            for i, j, kind in best_runs(len(kinds), scored):
                found.append((bounds[i], bounds[j], kind))
                taken[bounds[i]:bounds[j]] = b"\1" * (bounds[j] - bounds[i])
        return found


def best_runs(length: int, scored: list[tuple[int, int, int, float]]) -> list[Span]:
    """Choose runs (first piece, end, kind, score) without overlaps and with the largest sum.

    Pieces outside of runs score nothing, so the best labelling up to a piece either leaves
    it out or ends a run there.
    """
    ending: dict[int, list[tuple[int, int, float]]] = {}
    for i, j, kind, score in scored:
        ending.setdefault(j, []).append((i, kind, score))
    if not ending:
        return []
    best, back = [0.0] * (length + 1), [None] * (length + 1)
    for j in range(1, length + 1):
        best[j] = best[j - 1]
        for i, kind, score in ending.get(j, ()):
            if best[i] + score > best[j]:
                best[j], back[j] = best[i] + score, (i, j, kind)
    chosen, j = [], length
    while j > 0:
        if back[j]:
            chosen.append(back[j])
            j = back[j][0]
        else:
            j -= 1
    return chosen[::-1]


def _another_way(match: str, kind: int, draw: random.Random) -> str:
    """A match as people also write it."""
    if kind == 0:
        return match.replace("@", draw.choice(["@", " (at) ", "[at]", " [at] "]))
    if kind == 2:
        digits, mark = _NOT_DIGIT.sub("", match), draw.choice(["", " ", "-", "."])
        return mark.join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if kind == 3:
        digits = _NOT_DIGIT.sub("", match)[-10:]
        return draw.choice([match, match, f"({digits[:3]}) {digits[3:6]}-{digits[6:]}", f"{digits[:3]}-{digits[3:6]}-{digits[6:]}"])
    return match


def _no_span(match: str, kind: int, draw: random.Random) -> str:
    """Numbers that are no personal data: a spoilt match, or a date, time, amount or version."""
    digits = _NOT_DIGIT.sub("", match) or "0"
    other = "".join(draw.choice("0123456789") for _ in range(12))
    plain = [f"20{other[:2]}-0{other[2]}-1{other[3]} 1{other[4]}:3{other[5]}", f"1{other[0]}/0{other[1]}/20{other[2:4]}", f"{other[:3]},{other[3:6]},{other[6:9]}",
             f"{other[:2]}.{other[2:6]} {other[6:8]}.{other[8:]}", other[:draw.choice([7, 8, 9, 10, 11])], f"{other[:4]} {other[4:8]}", f"20{other[:2]}-20{other[2:4]}"]
    if kind == 1:
        plain.append(f"{draw.randint(256, 999)}." + match.split(".", 1)[1])
    if kind == 2:
        plain += [digits[:-1] + str((int(digits[-1]) + draw.randint(1, 9)) % 10)] * 4
    return draw.choice(plain)


def invented_lines(matches: list[tuple[int, str]], count: int, seed: int = 0) -> list[tuple[str, list[Span]]]:
    """Lines put together from matches, with the spans that they hold."""
    draw = random.Random(seed)
    lines = []
    for _ in range(count):
        line, spans = draw.choice(["", "a ", "so. "]), []
        for _ in range(draw.choice([1, 1, 2, 2, 3])):
            kind, match = draw.choice(matches)
            real = draw.random() < 0.6
            part = _another_way(match, kind, draw) if real else _no_span(match, kind, draw)
            if real:
                spans.append((len(line), len(line) + len(part), kind))
            line += part + draw.choice([" ", " ", " ", ", ", "; ", " b ", ". "])
        lines.append((line, spans))
    return lines


def fit(lines: list[tuple[str, list[Span]]], rounds: int = 150, rate: float = 0.3, shrink: float = 1e-3) -> Field:
    """Maximise the likelihood of the spans; all stretches move through the recursions together."""
    runs, features, wanted, longest, count = [], [], [], 0, 0
    for line, spans in lines:
        true = {(a, b): kind for a, b, kind in spans}
        for start, end in stretches(line):
            bounds, kinds = cut_up(line, start, end)
            for i, j, row in candidates(line, bounds, kinds, bytearray(len(line))):
                runs.append((count, i, j))
                features.append(row)
                wanted.append(true.get((bounds[i], bounds[j]), -1))
            longest, count = max(longest, len(bounds)), count + 1
    weights = np.zeros((len(KINDS), FEATURES))
    known = np.isin(np.arange(len(KINDS)), wanted)
    if not known.any():
        return Field(weights, known)
    where, table = np.array(runs), np.array(features, np.float64)
    truth = np.array(wanted)[:, None] == np.arange(len(KINDS))
    by_end = [np.flatnonzero(where[:, 2] == j) for j in range(longest + 1)]
    by_start = [np.flatnonzero(where[:, 1] == i) for i in range(longest + 1)]
    row, first, last = where.T
    seen = np.full(weights.shape, 1e-6)
    for _ in range(rounds):
        scores = np.where(known, table @ weights.T, -1e9)
        level = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.zeros((longest + 1, count)), np.zeros((longest + 1, count))
        for j in range(1, longest + 1):
            ahead[j] = ahead[j - 1]
            np.logaddexp.at(ahead[j], row[by_end[j]], ahead[first[by_end[j]], row[by_end[j]]] + level[by_end[j]])
        for i in range(longest - 1, -1, -1):
            behind[i] = behind[i + 1]
            np.logaddexp.at(behind[i], row[by_start[i]], behind[last[by_start[i]], row[by_start[i]]] + level[by_start[i]])
        chance = np.exp(scores + (ahead[first, row] + behind[last, row] - ahead[longest, row])[:, None])
        slope = (truth - chance).T @ table / count - shrink * weights
        seen += slope ** 2
        weights += rate * slope / np.sqrt(seen)
    return Field(weights, known)


def train_field(docs: DataFrame, text: str = "text") -> Field:
    """Learn from the matches of the exact patterns in a sample of the texts.

    At most about ``TRAINING_TEXTS`` texts are searched and ``EXAMPLES_PER_KIND`` matches kept.
    """
    share = min(1.0, TRAINING_TEXTS / max(1, docs.count()))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(kind, held[a:b]) for held in batch.column(0).to_pylist() for a, b, kind in exact_spans(held)}
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int32()), pa.array([m for _, m in found], pa.string())], ["kind", "match"])

    draw = F.pmod(F.xxhash64(text, F.lit(11)), F.lit(1 << 30)) < int(share * (1 << 30))
    matches = docs.where(draw & F.col(text).rlike("[0-9@]")).select(text).mapInArrow(examples, "kind int, match string").where("length(match) < 100")
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("match"), "match"))
    kept = matches.distinct().withColumn("place", place).where(f"place <= {EXAMPLES_PER_KIND}").orderBy("kind", "place")
    rows = [(r[0], r[1]) for r in kept.collect()]
    return fit(invented_lines(rows, 1500)) if rows else fit([])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, field: Field, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns the key; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, which count what the exact
    patterns match; ``base_sha256``, a digest of those matches; ``spans``, all spans as
    ``kind:start:end`` in characters, by start; and ``n_added``, those found by the field alone.
    Null texts count as empty and have no spans; repeated rows are searched each; other columns
    are not read.  An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hashes, listed, added = [], [], [], []
            for held in batch.column(1):
                held = held.as_py() or ""
                base = exact_spans(held)
                more = field.added_spans(held, base)
                counts.append([sum(s[2] == kind for s in base) for kind in range(len(KINDS))])
                hashes.append(hashlib.sha256(_listed(base).encode()).hexdigest())
                listed.append(_listed(sorted(base + more, key=lambda s: (s[0], s[2]))))
                added.append(len(more))
            each = np.array(counts, np.int64).reshape(-1, len(KINDS)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, each), pa.array(hashes, pa.string()), pa.array(listed, pa.string()), pa.array(added, pa.int64())],
                ["key", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_added"])

    kind = docs.schema[key].dataType.simpleString()
    numbers = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select(F.col(key), F.col(text)).mapInArrow(
        run, f"key {kind}, {numbers}, base_sha256 string, spans string, n_added long").withColumnRenamed("key", key)
