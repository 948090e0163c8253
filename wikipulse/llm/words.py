"""Words of whole text columns, found and hashed with numpy straight from their UTF-8 bytes.

A word is a run of bytes other than ASCII white space (or than any byte of a table given).  Hashes are 64-bit and depend on the
bytes alone, so they agree between tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 1 << 20
SLICE_BYTES = 4 << 20

#: Bytes between words: ASCII white space, or everything in ASCII but letters and digits.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = _CODES.copy()
_LOWER[65:91] = _CODES[97:123]
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the multiplier and of its inverse modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        inverse = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
        for name, base in (("up", MULTIPLIER), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def prefix_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial sums of the bytes, from which :func:`span_hash` hashes any span."""
    up, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _CODES)[data] * up[:-1], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end): equal bytes give equal hashes wherever they stand."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offsets of its rows in them; a null row is empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), bounds


@dataclass
class Words:
    """Words of consecutive rows: ``row`` counts from ``first``; spans are offsets into ``data``."""

    first: int
    rows: int
    data: np.ndarray
    bounds: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def edges(self) -> np.ndarray:
        """Where each row's words begin in the word arrays, with the end of the last."""
        return np.searchsorted(self.row, np.arange(self.rows + 1))


def _spans(data: np.ndarray, cuts: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words; ``cuts`` are row borders, which end a word too."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gaps[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] |= inside[cuts + 1]
    last[cuts - 1] |= inside[cuts]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def blocks(data: np.ndarray, start: int, stop: int, bounds: np.ndarray, gaps: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut [start, stop) into blocks that split no word, each about BLOCK_BYTES long."""
    while start < stop:
        end = min(start + BLOCK_BYTES, stop)
        reach = BLOCK_BYTES
        while end < stop:
            border = bounds[np.searchsorted(bounds, end, "right") - 1]
            near = np.flatnonzero(gaps[data[max(start, end - 4096) : end]])
            if border > start or len(near):
                end = max(int(border), max(start, end - 4096) + int(near[-1]) + 1 if len(near) else 0)
                break
            reach *= 2  # a word longer than the block
            end = min(start + reach, stop)
        yield start, end
        start = end


def words(column, lower: bool = False, gaps: np.ndarray = SPACE) -> Iterator[Words]:
    """The words of every row, a few megabytes of rows at a time (one row at least)."""
    data, bounds = utf8(column)
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + SLICE_BYTES, "right")) - 1)
        j = min(j, n)
        own = bounds[i : j + 1]
        parts = []
        for a, b in blocks(data, int(own[0]), int(own[-1]), own, gaps):
            cuts = own[np.searchsorted(own, a) : np.searchsorted(own, b, "right")] - a
            s, e = _spans(data[a:b], cuts, gaps)
            parts.append((s + a, e + a, span_hash(prefix_sums(data[a:b], lower), s, e)))
        start, end, code = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
        yield Words(i, j - i, data, own, np.searchsorted(own, start, "right") - 1, start, end, code)
        i = j


def grams(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive codes (none when there are fewer)."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = codes[:n].copy()
    for k in range(1, size):
        out = out * MULTIPLIER + codes[k : k + n]
    return mix(out)
