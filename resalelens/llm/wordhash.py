"""Words of many texts as spans and 64-bit hashes, found by NumPy over the texts' UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
WHITE = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_set(chars: bytes) -> np.ndarray:
    """Table of 256 flags, true for the bytes in `chars`."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (one-to-one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least `n` of each."""
    if len(_POWERS[0]) < n:
        n = max(n, CHUNK_BYTES)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0], _POWERS[1]


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of consecutive texts and the offset of each (and of the end), about `most` bytes at
    once or one longer text; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    k = 0
    while k < len(texts):
        end = max(k + 1, int(np.searchsorted(offsets, offsets[k] + most, "right")) - 1)
        yield data[offsets[k]:offsets[end]], offsets[k:end + 1] - offsets[k]
        k = end


def spans(data: np.ndarray, cuts: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that are not in `space`; none crosses one of `cuts`."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~space[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[cuts] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return starts, ends


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each span, the same wherever the span stands; A-Z count as a-z if `fold_case`."""
    power, inverse = _powers(len(data) + 1)
    values = _RANDOM.copy()
    if fold_case:
        values[65:91] = values[97:123]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
