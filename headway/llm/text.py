"""Words, shingles and rolling hashes of Arrow text columns, in numpy.

A word is a maximal run of bytes other than space and the controls 0x09-0x0D;
UTF-8 never uses those bytes inside a character, so working on bytes gives the
same words as working on characters.  Texts are handled in blocks of whole
documents, which bounds memory whatever the Arrow batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
SEGMENT = 1 << 20

SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, data, offsets)`` for runs of whole documents.

    ``data`` holds the UTF-8 bytes of documents ``first`` to ``last - 1`` and
    ``offsets`` their bounds in it.  A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each document's first word (with an end mark)."""
    solid = ~separators[data]
    begins, finishes = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    finishes[:-1] &= ~solid[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[cuts] = solid[cuts]
    finishes[cuts - 1] = solid[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _segment_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(SEGMENT + 1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        x = np.full(n, base, np.uint64)
        x[0] = 1
        out.append(np.multiply.accumulate(x))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes in every span; spans ascend by start and by end."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + SEGMENT, "right")))
        piece = data[base:ends[j - 1]]
        power, inverse = _segment_powers() if len(piece) <= SEGMENT else _powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * power[:len(piece)], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[e] - sums[s]) * inverse[s]
        i = j
    return mix(out)


def rolling(hashes: np.ndarray, k: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``k`` consecutive values.

    Runs of doubling length are combined, so the cost is logarithmic in ``k``.
    """
    if len(hashes) < k:
        return np.empty(0, np.uint64)
    done, total, power, length = None, 0, hashes, 1
    while True:
        if k & length:
            if done is None:
                done = power
            else:
                n = min(len(done), len(power) - total)
                done = done[:n] * np.uint64(pow(_STEP, length, 1 << 64)) + power[total:total + n]
            total += length
        if total == k:
            return mix(done[:len(hashes) - k + 1])
        n = len(power) - length
        power = power[:n] * np.uint64(pow(_STEP, length, 1 << 64)) + power[length:]
        length *= 2


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    out, length = values, 1
    while length * 2 <= width:
        out = np.minimum(out[:-length], out[length:])
        length *= 2
    rest = width - length
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def owners(first: np.ndarray) -> np.ndarray:
    """Document index of every word, from :func:`word_bounds`' first words."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def binaries(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive groups of ``counts`` values as one binary each."""
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts * values.dtype.itemsize, out=bounds[1:])
    values = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.large_binary(), len(counts),
                                 [None, pa.py_buffer(bounds), pa.py_buffer(values)]).cast(pa.binary())


class CodedPieces(dict):
    """What pieces of text are encoded to, kept in memory up to ``limit`` bytes."""

    def __init__(self, limit: int = 48 << 20):
        super().__init__()
        self._limit, self._bytes = limit, 0

    def make_room(self) -> None:
        """Drop the older half if the limit is reached."""
        if self._bytes > self._limit:
            for piece in list(islice(self, len(self) // 2)):
                del self[piece]
            self._bytes //= 2

    def learn(self, pieces: list, codes: list[bytes]) -> None:
        """Keep the codes of new pieces; an entry takes about 170 bytes besides its contents."""
        self.update(zip(pieces, codes, strict=True))
        self._bytes += 170 * len(pieces) + sum(map(len, pieces)) + sum(map(len, codes))
