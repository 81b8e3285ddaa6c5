"""Token counts that follow edits without encoding the whole text again.

A byte-level BPE tokenizer first cuts a text into pre-tokens and encodes each on its own.
Here every document keeps a segment tree over blocks of pre-tokens: a leaf holds the
characters and tokens of its block, an inner node the sums of its two children.  An edit
finds its leaves by character position, encodes only them (and their neighbours as far as
pre-tokens moved) and adds the change along the paths to the root.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import in_parts

#: How the tokenizer cuts texts into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_PRETOKENS = 64
# Characters beyond a pre-token that may decide where it ends.
LOOK_AHEAD = 2
_REMEMBERED = 200_000

EDIT_TYPE = "array<struct<start: int, end: int, text: string>>"


class Counter:
    """Counts tokens by the ranks of a byte-level BPE; remembers frequent pre-tokens."""

    def __init__(self, ranks: str):
        import tiktoken

        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary
        self._cut = regex.compile(PATTERN).finditer
        self._words = regex.compile(PATTERN).findall
        self._known: dict[str, int] = {}
        self.encoded = 0

    def tokens(self, pretokens: Sequence[str]) -> int:
        """Tokens of some pre-tokens together."""
        known, total = self._known, 0
        self.encoded += len(pretokens)
        for word in pretokens:
            count = known.get(word)
            if count is None:
                count = len(self._encode(word))
                if len(known) >= _REMEMBERED:
                    known.clear()
                known[word] = count
            total += count
        return total

    def blocks(self, text: str) -> tuple[list[int], list[int]]:
        """Characters and tokens of each block of pre-tokens of ``text``."""
        words = self._words(text)
        groups = [words[i:i + BLOCK_PRETOKENS] for i in range(0, len(words), BLOCK_PRETOKENS)]
        return [sum(map(len, g)) for g in groups], [self.tokens(g) for g in groups]

    def ends(self, text: str, start: int) -> Iterator[tuple[str, int]]:
        """Pre-tokens from ``start`` on, each with its end."""
        for found in self._cut(text, start):
            yield found[0], found.end()


class SegmentTree:
    """Sums of characters and tokens over the blocks of one text."""

    def __init__(self, chars: Sequence[int], tokens: Sequence[int]):
        self.leaves = 1 << max(0, len(chars) - 1).bit_length()
        self.chars = [0] * self.leaves + list(chars) + [0] * (self.leaves - len(chars))
        self.tokens = [0] * self.leaves + list(tokens) + [0] * (self.leaves - len(tokens))
        for node in range(self.leaves - 1, 0, -1):
            self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
            self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def set(self, leaf: int, chars: int, tokens: int) -> None:
        node = self.leaves + leaf
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node >>= 1

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and the position where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.leaves, start

    def edit(self, text: str, start: int, end: int, new: str, counter: Counter) -> str:
        """Replace ``text[start:end]`` and bring the sums up to date; returns the new text."""
        changed = text[:start] + new + text[end:]
        shift = len(changed) - len(text)
        # Pre-tokens that end just before the edit may grow into it.
        first, begin = self.find(max(0, min(start - LOOK_AHEAD, len(text) - 1)))
        if begin > max(0, start - LOOK_AHEAD):
            begin = self.find(begin)[1]
        last, until = first, begin + self.chars[self.leaves + first]
        held: list[str] = []
        at = begin
        cuts = counter.ends(changed, begin)
        while True:
            # A block border behind the edit at which a pre-token ends again: the rest is as before.
            while until < end or until + shift < at:
                if last + 1 >= self.leaves or until >= len(text):
                    break
                last += 1
                until += self.chars[self.leaves + last]
            if at == until + shift and until >= end:
                break
            word, at = next(cuts, ("", len(changed)))
            if not word:
                break
            held.append(word)
        self.set(first, at - begin, counter.tokens(held))
        for leaf in range(first + 1, last + 1):
            self.set(leaf, 0, 0)
        return changed


@lru_cache(maxsize=2)
def _counter(name: str) -> Counter:
    return Counter(SparkFiles.get(name))


def _ship(docs: DataFrame, ranks: str) -> str:
    """Send the rank file (1 MB) to all executors; returns its name there."""
    docs.sparkSession.sparkContext.addFile(ranks)
    return ranks.rstrip("/").rpartition("/")[2]


def count_tokens(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Count the tokens of whole texts and keep each text's tree.

    ``ranks`` is the path of a ``.tiktoken`` rank file.  Returns the key, the text,
    ``n_tokens``, and the leaves of the tree as ``block_chars`` and ``block_tokens``.  Null
    and empty texts have no tokens and no blocks.  Repeated rows are counted each.  Other
    columns are not read.
    """
    name = _ship(docs, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            done = [_counter(name).blocks(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([sum(t) for _, t in done], pa.int64()),
                 pa.array([c for c, _ in done], pa.list_(pa.int32())), pa.array([t for _, t in done], pa.list_(pa.int32()))],
                ["key", "text", "n_tokens", "block_chars", "block_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(
        run, f"key {kind}, text string, n_tokens long, block_chars array<int>, block_tokens array<int>"
    ).withColumnRenamed("key", key)


def apply_edits(counted: DataFrame, ranks: str, key: str = "doc_id", edits: str = "edits") -> DataFrame:
    """Apply edits to counted texts; encode only what they touch.

    ``counted`` comes from ``count_tokens`` with a column of ``EDIT_TYPE``: character ranges
    of the text, in order and without overlap, and their replacements (null: removed).  Null
    or no edits leave a text as it is.  Returns the columns of ``count_tokens``, brought up to
    date, and ``n_encoded``, the pre-tokens that were encoded again.
    """
    name = _ship(counted, ranks)
    columns = [key, "text", "n_tokens", "block_chars", "block_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            keys, *old = (batch.column(i) for i in range(6))
            out = [[], [], [], [], []]
            for text, total, chars, tokens, changes in zip(*(c.to_pylist() for c in old), strict=True):
                before = _counter(name).encoded
                if changes:
                    tree = SegmentTree(chars, tokens)
                    # From the end, so that positions of earlier edits stay right.
                    for change in reversed(changes):
                        text = tree.edit(text, change["start"], change["end"], change["text"] or "", _counter(name))
                    total, chars, tokens = tree.tokens[1], tree.chars[tree.leaves:], tree.tokens[tree.leaves:]
                for column, value in zip(out, (text, total, chars, tokens, _counter(name).encoded - before), strict=True):
                    column.append(value)
            kinds = (pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64())
            yield pa.RecordBatch.from_arrays([keys, *map(pa.array, out, kinds)], [*columns, "n_encoded"])

    kind = counted.schema[key].dataType.simpleString()
    return counted.select(*columns, edits).mapInArrow(
        run, f"`{key}` {kind}, text string, n_tokens long, block_chars array<int>, block_tokens array<int>, n_encoded long")


#: Mail addresses, and runs of ten or more digits with usual separators.  The last repetition gives
#: nothing back, so that Java matches long runs in a loop and not by recursion, which overflows the stack.
PERSONAL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}|\+?\d(?:[ ().-]{0,2}\d){9,}+"


def redactions(text: Column, pattern: str = PERSONAL, replacement: str = "[redacted]") -> Column:
    """Edits that replace every match of ``pattern``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # Each match with the piece before it; the piece behind the last match has none.  Both
    # lists are arguments here: inside the function below they would be built for every match.
    pairs = F.zip_with(F.split(text, pattern), found, lambda piece, match: F.struct(
        F.length(piece).alias("skipped"), F.length(match).alias("length")))
    placed = F.aggregate(
        F.filter(pairs, lambda pair: pair["length"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(EDIT_TYPE).alias("edits")),
        lambda state, pair: _next_edit(state, pair["skipped"], pair["length"], replacement),
        lambda state: state["edits"])
    return F.when(text.rlike(pattern), placed)


def _next_edit(state: Column, skipped: Column, length: Column, replacement: str) -> Column:
    start = state["at"] + skipped
    edit = F.struct(start.alias("start"), (start + length).alias("end"), F.lit(replacement).alias("text"))
    return F.struct((start + length).alias("at"), F.array_append(state["edits"], edit).alias("edits"))
