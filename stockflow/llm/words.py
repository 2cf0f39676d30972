"""Words of whole texts as flat numpy arrays.

Text operators of this package read an Arrow column of texts as one byte
buffer and work on all its words at once.  A word is a run of characters other
than the six ASCII white-space characters; other Unicode spaces belong to
words.  A block holds whole texts only, about ``BLOCK_BYTES`` of them, so the
memory of a task depends on its longest text and not on its number of rows.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1_000_000

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters(fold_case: bool) -> np.ndarray:
    """A fixed 64-bit value for each byte, 0 for white space."""
    codes = np.arange(256)
    if fold_case:
        codes[65:91] += 32
    values = mix((codes + 1).astype(np.uint64) * _BASE)
    values[SPACE] = 0
    return values


_EXACT, _FOLDED = _letters(False), _letters(True)
_POWERS = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base squared ... modulo 2**64; kept between blocks."""
    have = _POWERS.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + BLOCK_BYTES // 4), base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 2 * BLOCK_BYTES:
            _POWERS[int(base)] = have
    return have[:n]


@dataclass
class Block:
    """Some whole texts. ``data`` holds each text between two spaces;
    ``bounds`` has where each text's part begins, and the end."""

    data: np.ndarray
    bounds: np.ndarray

    def __post_init__(self) -> None:
        space = SPACE[self.data]
        step = np.flatnonzero(space[1:] != space[:-1]) + 1
        self.starts, self.ends = step[::2], step[1::2]
        #: Word numbers where each text begins, and the end.
        self.first = np.searchsorted(self.starts, self.bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes; ``fold_case`` ignores the case of A-Z."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        values = (_FOLDED if fold_case else _EXACT)[self.data]
        values *= _powers(_BASE, len(values))
        sums = np.add.reduceat(values, self.starts)
        return mix(sums * _powers(_BASE_INVERSE, len(values))[self.starts])


def spare_memory() -> None:
    """Give unused memory back to the system: Spark keeps worker processes for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def portions(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Runs of whole texts of at most ``size`` bytes, or a single longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield texts.slice(at, stop - at)
        at = stop


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a column in order, null as an empty text."""
    for part in portions(texts, size):
        filled = pc.fill_null(part.cast(pa.large_string()), "")
        part = pc.binary_join_element_wise(
            *(pa.scalar(x, pa.large_string()) if isinstance(x, str) else x for x in ("", filled, "", " ")))
        bounds = np.frombuffer(part.buffers()[1], dtype=np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
        yield Block(data, bounds - bounds[0])
        del filled, part, data
    spare_memory()
