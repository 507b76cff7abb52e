"""Remove passages that an earlier document already holds.

Recompression names the words of every text in rounds: runs of one symbol, then pairs of symbols, each
get a new symbol.  Names are hashes of content, so equal passages get equal symbols inside in every
task and round without a shared dictionary.  Long symbols that an earlier document also holds settle
the inside of long repeats; only the windows that reach over such a symbol's edge, and those of other
text, are compared one by one.

A document is earlier if its id is smaller; rows that share an id don't remove each other's text, and
rows without an id come last.  Null texts are empty, and texts shorter than a window are kept whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.exchange import answered, answers_for, ask, ask_again, in_blocks, packed
from ridepulse.llm.words import Words, mix, window_names, words_of

_SYMBOLS, _WINDOWS = 0, 1
KEPT = "doc_id long, n_words long, n_removed long, kept_text string"


def recompress(names: np.ndarray, row: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after some rounds: name, first word and number of words of each; none reaches over a text's end."""
    start, size = np.arange(len(names)), np.ones(len(names), np.int64)
    for turn in range(rounds if len(names) else 0):
        new = np.append(True, (names[1:] != names[:-1]) | (row[start[1:]] != row[start[:-1]]))
        at = np.flatnonzero(new)
        run = np.diff(np.append(at, len(names)))
        names = np.where(run > 1, mix(names[at] ^ mix(run.astype(np.uint64))), names[at])
        start, size = start[at], np.add.reduceat(size, at)

        left = (mix(names + np.uint64(turn + 1)) & np.uint64(1)) == 0
        pair = np.append(left[:-1] & ~left[1:] & (row[start[:-1]] == row[start[1:]]), False)
        at = np.flatnonzero(pair)
        names[at] = mix(mix(names[at]) + names[at + 1])
        size[at] += size[at + 1]
        single = ~np.append(False, pair[:-1])
        names, start, size = names[single], start[single], size[single]
    return names, start, size


def _first_docs(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in the order of their first use, the first document of each, and the key of each entry."""
    keys, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    order = np.argsort(first)
    place = np.empty(len(keys), np.int64)
    place[order] = np.arange(len(keys))
    return keys[order], docs[first[order]], place[inverse]


def _held_earlier(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether another block has the key in a smaller document."""
    _, inverse = np.unique(keys, return_inverse=True)
    least = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(least, inverse, docs)
    return docs > least[inverse]


def _covered(words: int, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    change = np.zeros(words + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + size, -1)
    return np.cumsum(change)[:-1] > 0


def _joined(words: Words, row: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    start, end, row = words.start[keep], words.end[keep], row[keep]
    data = words.data.copy()
    inside = np.zeros(len(data) + 1, np.int8)
    inside[start] += 1
    np.subtract.at(inside, end, 1)
    taken = np.cumsum(inside[:-1], dtype=np.int8) > 0
    gaps = end[:-1][row[1:] == row[:-1]]
    taken[gaps], data[gaps] = True, 32
    rows = len(words.first) - 1
    sizes = np.bincount(row, end - start, rows) + np.maximum(0, np.bincount(row, minlength=rows) - 1)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(rows, pa.py_buffer(offsets), pa.py_buffer(data[taken])).cast(pa.string())


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13, rounds: int = 12) -> DataFrame:
    """Per document its words, how many were removed, and the text that is left (words joined by one space).

    A word goes if any `window` consecutive words around it also stand in a document with a smaller id.
    """
    blocks, buckets = in_blocks(docs, doc_id, text)

    def read(table: pa.Table) -> tuple[pa.Table, Words, np.ndarray, np.ndarray, np.ndarray]:
        table = table.sort_by("doc_id").combine_chunks()
        words = words_of(table.column("text").combine_chunks())
        row = words.row
        return table, words, words.names, row, pc.fill_null(table.column("doc_id"), np.iinfo(np.int64).max).to_numpy()[row]

    def symbols(names: np.ndarray, row: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
        found, start, size = recompress(names, row, rounds)
        long = size >= window
        return start[long], size[long], *_first_docs(found[long], docs[start[long]])

    def settled(answers: pa.Table, names: np.ndarray, row: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words that repeated symbols cover; starts and names of the windows that they leave open."""
        start, size, keys, first, key = symbols(names, row, docs)
        repeated = answers_for(answers, _SYMBOLS, keys, buckets, bool)[key] | (docs[start] > first[key])
        return start[repeated], size[repeated], _covered(len(names), start[repeated], size[repeated] - window + 1)

    def open_windows(names: np.ndarray, first: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, found = window_names(names, first, window)
        return at[~inside[at]], found[~inside[at]]

    def send_symbols(table: pa.Table) -> pa.Table:
        table, words, names, row, docs = read(table)
        _, _, keys, first, _ = symbols(names, row, docs)
        return packed(table.column("block")[0].as_py(), _SYMBOLS, keys, first, buckets)

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, words, names, row, docs = read(table)
        at, found = open_windows(names, words.first, settled(answers, names, row, docs)[2])
        keys, first, _ = _first_docs(found, docs[at])
        return packed(table.column("block")[0].as_py(), _WINDOWS, keys, first, buckets)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, words, names, row, docs = read(table)
        start, size, inside = settled(answers, names, row, docs)
        at, found = open_windows(names, words.first, inside)
        keys, first, key = _first_docs(found, docs[at])
        repeated = at[answers_for(answers, _WINDOWS, keys, buckets, bool)[key] | (docs[at] > first[key])]
        gone = _covered(len(names), start, size) | _covered(len(names), repeated, window)
        rows = table.num_rows
        return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(np.diff(words.first), pa.int64()),
                         "n_removed": pa.array(np.bincount(row[gone], minlength=rows), pa.int64()), "kept_text": _joined(words, row, ~gone)})

    known_symbols = answered(ask(blocks, send_symbols), np.int64, _held_earlier)
    known_windows = answered(ask_again(blocks, known_symbols, send_windows), np.int64, _held_earlier)
    return ask_again(blocks, known_symbols.union(known_windows), remove, KEPT)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Sizes of each document before and after removal, and a digest of what is left."""
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
