"""Vectorised 64-bit hashes of the words of whole texts.

Texts arrive as UTF-8 bytes.  A word is a maximal run of bytes outside a set of
separator bytes; bytes of non-ASCII characters always belong to words.  The hash
of a word is a polynomial over its bytes, read from running sums, so no Python
code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the inclusive ``ranges``."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    table = np.full(count, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_UP, _DOWN = _powers(_MULTIPLIER, CHUNK_BYTES + 2), _powers(_INVERSE, CHUNK_BYTES + 2)


def _pieces(text: bytes, table: np.ndarray) -> Iterator[bytes]:
    """Cut a long text at separators; only a word longer than a chunk exceeds it."""
    start = 0
    while len(text) - start > CHUNK_BYTES:
        window = np.frombuffer(text, np.uint8, CHUNK_BYTES, start)
        cuts = np.flatnonzero(table[window])
        end = start + int(cuts[-1]) + 1 if len(cuts) else start + CHUNK_BYTES
        while not len(cuts) and end < len(text) and not table[text[end]]:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def _hash_block(parts: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    inside = ~table[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if len(data) < len(_UP) else (_powers(_MULTIPLIER, len(data) + 1), _powers(_INVERSE, len(data) + 1))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    counts = np.bincount(np.searchsorted(np.cumsum(lengths), starts, side="right"), minlength=len(parts))
    return hashes, counts, data, np.stack([starts, ends])


def word_blocks(texts: Sequence[bytes | None], table: np.ndarray
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hash ``texts`` in blocks of about ``CHUNK_BYTES``.

    Yields (first text, texts in the block, word hashes, words per text, bytes of the
    block, start and end of each word in them).  ASCII letters count as lower case.
    Null texts have no words.  A text longer than a block comes alone, in several
    blocks that name the same first text.  ``table`` must mark the space.
    """
    parts: list[bytes] = []
    first = size = 0
    for at, text in enumerate(texts):
        text = (text or b"").lower()
        if parts and size + len(text) + 1 > CHUNK_BYTES:
            yield first, len(parts), *_hash_block(parts, table)
            parts, size = [], 0
        if not parts:
            first = at
        if len(text) >= CHUNK_BYTES:
            for piece in _pieces(text, table):
                yield at, 1, *_hash_block([piece], table)
            continue
        parts.append(text)
        size += len(text) + 1
    if parts:
        yield first, len(parts), *_hash_block(parts, table)


def words_of_texts(texts: Sequence[bytes | None], table: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (index, word hashes) of each text, in order."""
    held: list[np.ndarray] = []
    held_at = -1
    for first, count, hashes, counts, _, _ in word_blocks(texts, table):
        if held and held_at != first:
            yield held_at, np.concatenate(held)
            held = []
        if count == 1:
            held.append(hashes)
            held_at = first
            continue
        ends = np.cumsum(counts)
        for i in range(count):
            yield first + i, hashes[ends[i] - counts[i]:ends[i]]
    if held:
        yield held_at, np.concatenate(held)
