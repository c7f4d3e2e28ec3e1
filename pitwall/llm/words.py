"""Words of many texts at once, as NumPy arrays over one byte buffer.

Operators that look at every word of a corpus use these inside Arrow tasks. A word is a run of bytes
of a given class; it is hashed together with all others by one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
ALNUM = np.array([chr(b).isascii() and chr(b).isalnum() or b >= 128 for b in range(256)])
LETTERS = np.array([chr(b).isascii() and chr(b).isalpha() or b >= 128 for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def text_blocks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``BLOCK_BYTES`` of text each, never less than a row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < batch.num_rows:
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0][0]) < size:
        size = max(size, BLOCK_BYTES + (1 << 20))
        _powers[0] = tuple(np.cumprod(np.concatenate(([np.uint64(1)], np.full(size, x))))
                           for x in (_BASE, _INVERSE))
    return _powers[0]


class Words:
    """The words of an array of texts without nulls.

    ``starts`` and ``ends`` are places in ``data``; the words of text i are those from ``first[i]``
    to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, kind: np.ndarray):
        apart = pc.binary_join_element_wise(  # a word never runs on into the next text
            texts.cast(pa.large_string()), *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
        _, offsets, data = apart.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[apart.offset:apart.offset + len(apart) + 1]
        self.data = (np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
                     if len(texts) else np.zeros(0, np.uint8))
        inside = kind[self.data].view(np.int8)
        edges = np.diff(inside, prepend=np.int8(0))
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.first = np.searchsorted(self.starts, offsets - offsets[0])
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of other stretches of the buffer."""
        power, inverse = _power_tables(len(self.data) + 1)
        if not hasattr(self, "_sums"):
            self._sums = np.concatenate(([np.uint64(0)], np.cumsum(
                (self.data + np.uint64(1)) * power[:len(self.data)], dtype=np.uint64)))
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        return mixed((self._sums[ends] - self._sums[starts]) * inverse[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(words: list[str]) -> np.ndarray:
    """The hashes that ``Words`` gives to single words."""
    return Words(pa.array(words, pa.string()), np.arange(256) != 10).hashes()
