"""Words and shingles of whole texts as numpy hash arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII letters in lower case, digits and all bytes of non-ASCII characters stay; every other byte becomes a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


#: Bytes of a column that a task works on together, but for one longer value.
SLICE_BYTES = 1 << 21


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices of about ``most`` bytes (or list elements) of ``column``, at least one row each."""
    for batch in batches:
        values = batch.column(column)
        listed = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
        sizes = pc.fill_null(pc.list_value_length(values) if listed else pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
        place = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
        edges = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_table = {"n": 1 << 16, "up": _powers(_BASE, 1 << 16), "down": _powers(_INVERSE, 1 << 16)}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values``, from a prefix sum of the values times powers."""
    if len(values) > _table["n"]:
        n = 2 * len(values)
        _table.update(n=n, up=_powers(_BASE, n), down=_powers(_INVERSE, n))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _table["up"][: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _table["down"][starts])


def words(raw: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; none for null."""
    return raw.translate(WORD_BYTES).split() if raw else []


def word_hashes(raw: bytes | None) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text, in order; no word becomes a Python object."""
    if not raw:
        return np.empty(0, np.uint64)
    text = np.frombuffer(raw.translate(WORD_BYTES), np.uint8)
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = text != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return span_hashes(_BYTE_VALUES[text], edges[::2], edges[1::2])


def shingle_hashes(raw: bytes | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run of all its words."""
    hashes = word_hashes(raw)
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : k + len(total)]
    return np.unique(mixed(total))
