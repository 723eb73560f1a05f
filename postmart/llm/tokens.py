"""Token ids of texts, encoded once per distinct part instead of once per occurrence.

Both supported vocabularies encode words, runs of punctuation and single line breaks apart.  So texts are
cut there, and the ids of a text are the joined ids of its parts.  Known parts are found by a hash of
their bytes, for a whole column at once; only new parts become Python strings and are encoded.
Among N distinct parts of all texts, the chance that any takes another's ids is below N * 2**-43.
"""

from __future__ import annotations

import os
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa

from postmart.llm.word_hashes import SEGMENT_BYTES, hash_ranges, text_bytes

#: Parts that a Python worker remembers, and ids it keeps for them; it starts over beyond that.
CACHED_PARTS = 1 << 20
CACHED_IDS = 1 << 23
_SLOT_BITS = 21

_BYTES = np.arange(256)
_LETTER = np.array([chr(byte).isalpha() and byte < 128 for byte in _BYTES])
#: Punctuation but apostrophes, which belong to words, and underscores.
_MARK = np.array([33 <= byte < 127 and not chr(byte).isalnum() and chr(byte) not in "'_" for byte in _BYTES])
_VISIBLE = (_BYTES > 32) & (_BYTES < 127)
#: First bytes of characters that may be white space: U+0085, U+00A0, U+1680, U+2000 to U+205F, U+3000.
_MAYBE_SPACE = np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_WIDE_SPACES = np.array([0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _cuts(raw: np.ndarray, row_ends: np.ndarray) -> np.ndarray:
    """Places between rows, and where a text may be cut: both sides encode as they do together.

    These are before a space that a character follows, between a letter and punctuation, and around a
    single line break.  Where later bytes would have to decide, there is no cut.
    """
    ahead = np.zeros((3, len(raw) + 3), np.uint8)  # the next three bytes of every place
    for shift, row in enumerate(ahead, 1):
        row[: max(len(raw) - shift, 0)] = raw[shift:]
    following = ahead[0, : len(raw)]
    accented = (raw == 0xC3) & (following >= 0x80) & (following != 0x97) & (following != 0xB7)
    starts, ends = _LETTER[raw] | accented, _LETTER[raw]
    ends[1:] |= accented[:-1]
    mark, visible = _MARK[raw], _VISIBLE[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:-1] = (ends[:-1] & mark[1:]) | (mark[:-1] & starts[1:])
    breaks = np.flatnonzero((raw[1:-1] == 10) & visible[:-2] & visible[2:]) + 1
    cut[breaks] = cut[breaks + 1] = True

    space = (raw == 32) & (_VISIBLE[following] | (following >= 0x80))
    unsure = np.flatnonzero(space & _MAYBE_SPACE[following])
    first, second, third = (row[unsure].astype(np.int64) for row in ahead)
    wide = (third == 0) | np.isin(first << 16 | second << 8 | third, _WIDE_SPACES)
    space[unsure[np.where(first == 0xC2, (second == 0x85) | (second == 0xA0) | (second == 0), wide)]] = False
    space[row_ends[row_ends > 0] - 1] = False
    cut[:-1] |= space
    cut[row_ends] = True
    cut[0] = False
    return np.flatnonzero(cut)


class PartEncoder:
    """Encodes text columns through a cache of parts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._parts = np.zeros(1 << _SLOT_BITS, np.int32)
        self._starts = np.zeros(1, np.int64)  # ends of all parts' ids, behind one another
        self._ids = np.zeros(0, np.uint32)

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Number of each known part, -1 for the others.  A key has two places in the table."""
        found = np.full(len(keys), -1, np.int64)
        for slot in (keys >> np.uint64(64 - _SLOT_BITS), keys & np.uint64((1 << _SLOT_BITS) - 1)):
            hit = self._keys[slot] == keys
            found[hit] = self._parts[slot[hit]]
        return found

    def _learn(self, keys: np.ndarray, parts: list[str]) -> np.ndarray:
        """Encode new parts; returns their numbers."""
        encoded = [one.ids for one in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        numbers = np.arange(len(parts)) + len(self._starts) - 1
        ends = self._starts[-1] + np.cumsum([len(ids) for ids in encoded])
        self._starts = np.concatenate([self._starts, ends])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(encoded), np.uint32)])
        first = keys >> np.uint64(64 - _SLOT_BITS)
        slot = np.where(self._keys[first] == 0, first, keys & np.uint64((1 << _SLOT_BITS) - 1))
        self._keys[slot], self._parts[slot] = keys, numbers
        # Of several new parts that chose one place, only the one whose key is there can be found.
        self._parts[slot] = np.where(self._keys[slot] == keys, numbers, self._parts[slot])
        return numbers

    def _encode_segment(self, raw: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the parts between the cuts, and where each part's ids begin."""
        if len(self._starts) > CACHED_PARTS or len(self._ids) > CACHED_IDS:
            self._forget()
        starts, ends = cuts[:-1], cuts[1:]
        keys = hash_ranges(raw, starts, ends)
        part = self._look_up(keys)
        missing = np.flatnonzero(part < 0)
        if len(missing):
            new, at, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            at = missing[at]
            text = raw.tobytes()
            part[missing] = self._learn(new, [text[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])[back]
        begins = self._starts[part]
        counts = self._starts[part + 1] - begins
        offsets = np.concatenate([[0], np.cumsum(counts)])
        return self._ids[np.repeat(begins - offsets[:-1], counts) + np.arange(offsets[-1])], offsets

    def encode_column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows behind one another, and ``len(column) + 1`` offsets of the rows; null is empty."""
        raw, rows = text_bytes(column)
        found, offsets = [], np.zeros(len(rows), np.int64)
        low = before = 0
        size = SEGMENT_BYTES
        while low < len(raw):
            high = min(low + size, len(raw))
            inside = rows[np.searchsorted(rows, low, "right") : np.searchsorted(rows, high, "right")] - low
            cuts = _cuts(raw[low:high], inside)
            if high < len(raw):
                if not len(cuts):  # one very long part
                    size *= 2
                    continue
            elif not len(cuts) or cuts[-1] != high - low:
                cuts = np.append(cuts, high - low)
            cuts = np.concatenate([[0], cuts])
            ids, begins = self._encode_segment(raw[low : low + cuts[-1]], cuts)
            done = slice(np.searchsorted(rows, low, "right"), np.searchsorted(rows, low + cuts[-1], "right"))
            offsets[done] = before + begins[np.searchsorted(cuts, rows[done] - low)]
            found.append(ids)
            low, before, size = low + int(cuts[-1]), before + len(ids), SEGMENT_BYTES
        return (np.concatenate(found) if found else np.empty(0, np.uint32)), offsets

    def encode(self, column: pa.Array) -> list[bytes]:
        """Each row's ids as little-endian unsigned 32-bit integers."""
        ids, offsets = self.encode_column(column)
        data = ids.astype("<u4", copy=False).tobytes()
        return [data[4 * a : 4 * b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


_ENCODERS: dict[str, PartEncoder] = {}


def encoder(path: str) -> PartEncoder:
    """The worker's encoder for a vocabulary file; it lives as long as the worker."""
    if path not in _ENCODERS:
        _ENCODERS.clear()  # one vocabulary's cache at a time
        _ENCODERS[path] = PartEncoder(path)
    return _ENCODERS[path]


def ids_crc32(ids: bytes | memoryview) -> int:
    """Unsigned crc32 of ids stored as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids)
