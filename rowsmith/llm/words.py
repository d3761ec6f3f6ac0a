"""Words and their hashes for whole batches of texts at once.

A word is a run of characters other than blank and the five ASCII control blanks
(tab to carriage return). All of these are single bytes in UTF-8, so words are cut
and hashed on the encoded bytes with numpy, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Bytes of text hashed at once; larger pieces only cost memory.
CHUNK_BYTES = 1 << 16

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers_cache: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    if not _powers_cache or len(_powers_cache[0]) < n:
        size = 1 << max(n, CHUNK_BYTES).bit_length()
        inverse = pow(_BASE, -1, 1 << 64)
        _powers_cache[:] = [
            np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, b, dtype=np.uint64)]))
            for b in (_BASE, inverse)
        ]
    return _powers_cache[0], _powers_cache[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_chunk(data: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.concatenate([[False], ~_BLANK[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.empty(0, dtype=np.uint64)
    powers, inverses = _powers(len(raw))
    codes = _BYTE_CODES[_LOWER[raw] if lower else raw]
    sums = np.add.accumulate(codes * powers[: len(raw)])
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = (sums[ends - 1] - before) * inverses[starts]
    return starts, ends, mix(hashes)


def hash_words(texts: Iterable[str | None], lower: bool = False) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: its index, UTF-8 bytes, word starts, word ends and 64-bit word hashes.

    Null and blank texts have no words. `lower` hashes A-Z as a-z.
    """
    pending: list[tuple[int, bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        data = b"" if text is None else text.encode("utf-8", "surrogatepass")
        if pending and size + len(data) > CHUNK_BYTES:
            yield from _flush(pending, lower)
            pending, size = [], 0
        if len(data) > 4 * CHUNK_BYTES:
            yield i, data, *_hash_long(data, lower)
            continue
        pending.append((i, data))
        size += len(data) + 1
    if pending:
        yield from _flush(pending, lower)


def _hash_long(data: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for one long text, in slices that end at a blank."""
    blanks = np.flatnonzero(_BLANK[np.frombuffer(data, dtype=np.uint8)])
    cuts = [0]
    while cuts[-1] < len(data):
        at = np.searchsorted(blanks, cuts[-1] + CHUNK_BYTES)
        cuts.append(int(blanks[at]) + 1 if at < len(blanks) else len(data))
    parts = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        starts, ends, hashes = _hash_chunk(data[a:b], lower)
        parts.append((starts + a, ends + a, hashes))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _flush(pending: list[tuple[int, bytes]], lower: bool):
    starts, ends, hashes = _hash_chunk(b" ".join(d for _, d in pending), lower)
    at = 0
    offsets = []
    for _, data in pending:
        offsets.append(at)
        at += len(data) + 1
    cuts = np.searchsorted(starts, np.array([*offsets, at]))
    for (i, data), offset, a, b in zip(pending, offsets, cuts[:-1], cuts[1:]):
        yield i, data, starts[a:b] - offset, ends[a:b] - offset, hashes[a:b]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words; fewer words give one hash of all, none give none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k: k + n]
    return mix(total + np.uint64(size))
