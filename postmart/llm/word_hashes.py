"""64-bit hashes of words and word windows, computed over whole Arrow text columns.

Words are maximal runs of bytes other than space and ``\\t \\n \\v \\f \\r``.  The hashes
are the same in every process and run, so they can be shuffled and joined on.
Everything works on the column's UTF-8 bytes with numpy; no text becomes a Python string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time.  It bounds the memory of the intermediate arrays.
SEGMENT_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Separators of terms: every ASCII byte but letters and digits.
NOT_IN_TERMS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOW_BASE = np.uint64(0xD1342543DE82EF95)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, size=256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


def _powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1) modulo 2**64, by doubling."""
    out = np.ones(count, dtype=np.uint64)
    done = 1
    while done < count:
        step = min(done, count - done)
        out[done : done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


_POWERS: dict[str, np.ndarray] = {}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if count > SEGMENT_BYTES * 2:
        return _powers(_BASE, count), _powers(_BASE_INVERSE, count)
    if not _POWERS:
        _POWERS["up"] = _powers(_BASE, SEGMENT_BYTES * 2)
        _POWERS["down"] = _powers(_BASE_INVERSE, SEGMENT_BYTES * 2)
    return _POWERS["up"], _POWERS["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = 4 * SEGMENT_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``limit`` text bytes; a longer row stands alone."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(text))
    low = 0
    while low < batch.num_rows:
        high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
        high = min(max(high, low + 1), batch.num_rows)
        yield batch.slice(low, high - low)
        low = high


def hash_ranges(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Hashes of byte ranges: equal bytes have equal hashes, wherever they lie."""
    up, down = _power_tables(len(raw))
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(values[raw] * up[: len(raw)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def _segment_words(
    raw: np.ndarray, cuts: np.ndarray, values: np.ndarray, separators: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Word starts and hashes of one segment; ``cuts`` are row starts inside it."""
    word = np.zeros(len(raw) + 2, dtype=bool)
    np.logical_not(separators[raw], out=word[1:-1])
    starts = word[1:-1] & ~word[:-2]
    ends = word[1:-1] & ~word[2:]
    inner = cuts[(cuts > 0) & (cuts < len(raw))]
    starts[inner] = word[inner + 1]
    ends[inner - 1] = word[inner]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return first, hash_ranges(raw, first, last, values)


def hash_words(
    column: pa.Array, lower: bool = False, separators: np.ndarray = _IS_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a text column.

    Returns the word hashes of all rows in order, and ``len(column) + 1`` offsets that
    say which words belong to each row.  With ``lower``, A-Z count as a-z.  ``separators`` says of
    each byte whether it stands between words.
    """
    raw, offsets = text_bytes(column)
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    positions, hashes = [], []
    low = 0
    while low < len(raw):
        high = min(low + SEGMENT_BYTES, len(raw))
        while high < len(raw) and not separators[raw[high]]:
            ahead = np.flatnonzero(separators[raw[high : high + SEGMENT_BYTES]])
            high = high + int(ahead[0]) if len(ahead) else min(high + SEGMENT_BYTES, len(raw))
        inside = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)]
        first, found = _segment_words(raw[low:high], np.unique(inside - low), values, separators)
        positions.append(first + low)
        hashes.append(found)
        low = high
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(positions), offsets)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words, by the run's first word."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = words[:count].copy()
    for shift in range(1, size):
        out *= _WINDOW_BASE
        out += words[shift : shift + count]
    return mix(out)
