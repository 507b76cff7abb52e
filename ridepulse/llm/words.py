"""Words of whole texts as numpy arrays, for one Arrow column at a time.

A word is a run of bytes other than ASCII white space (space, tab to carriage return).  Words and
windows of words are named by 64-bit hashes of their content, so that equal text has the same name
in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """data: the bytes of all texts; start, end: of each word in it; first: the first word of each text, and the end."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    @property
    def names(self) -> np.ndarray:
        return span_names(self.data, self.start, self.end)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins; a null text is empty."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words never reach from one text into the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    end = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def words_of(column: pa.Array) -> Words:
    return split_bytes(*text_bytes(column))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def span_names(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    names = mix((end - start).astype(np.uint64) + _BASE)
    open_spans, at = np.flatnonzero(end > start), start
    at = start[open_spans]
    while len(open_spans):
        left = end[open_spans] - at
        names[open_spans] = mix(names[open_spans] ^ (eights[at] & _LOW_BYTES[np.minimum(left, 8)])) * _BASE
        more = left > 8
        open_spans, at = open_spans[more], at[more] + 8
    return names


def window_names(names: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window of `size` words within one text starts, and the hash of its word sequence."""
    count = max(0, len(names) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size if count else 0):
        total = total * _BASE + names[k : k + count]
    text_end = np.repeat(first[1:], np.diff(first))[:count]
    at = np.flatnonzero(np.arange(count) + size <= text_end)
    return at, mix(total[at])


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about max_bytes of text (or one longer text), to bound a task's memory."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to
