"""Find benchmark items inside training documents, edited copies included.

Runs of three words of each item are its seeds.  Every place where a document holds a seed joins the item
to the passage around it; Smith-Waterman alignment then scores how much of the item the passage holds,
with words as letters.  Passages that lack too many of the item's words to reach the threshold are not aligned.

Case and ASCII punctuation do not count.  Items are handled in blocks of bounded size, so a benchmark of
any size fits.  Null and empty texts and items under three words match nothing, and repeated
items or documents are each reported once per id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.words import Words, slices, split_bytes, text_bytes, window_names

_BLOCK_BYTES = 4 << 20
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32


def plain_words(column: pa.Array) -> Words:
    """Lower-case words without ASCII punctuation."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    return split_bytes(_PLAIN[data], offsets)


def align(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Smith-Waterman score of one item against each row of passages: 1 for an equal word, -1 for another or a gap."""
    best, step = np.zeros(len(passages)), np.arange(passages.shape[1] + 1)
    scores = np.zeros((len(passages), len(step)))
    for word in item:
        here = np.zeros_like(scores)
        here[:, 1:] = np.maximum(scores[:, :-1] + np.where(passages == word, 1, -1), scores[:, 1:] - 1)
        scores = np.maximum(np.maximum.accumulate(np.maximum(here, 0) + step, axis=1) - step, 0)
        best = np.maximum(best, scores.max(axis=1))
    return best


class Items:
    """Word names and seeds of a block of benchmark items."""

    def __init__(self, texts: list[str | None], size: int):
        words = plain_words(pa.array(texts, pa.string()))
        self.size, self.names, self.first = size, words.names, words.first
        at, seeds = window_names(self.names, self.first, size)
        order = np.argsort(seeds, kind="stable")
        self.seed, self.at, self.item = seeds[order], at[order] - self.first[words.row[at[order]]], words.row[at[order]]

    def hits(self, words: Words, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions and seeds that agree; equal seeds of several items each count."""
        at, found = window_names(names, words.first, self.size)
        low = np.searchsorted(self.seed, found)
        held = np.flatnonzero(self.seed[np.minimum(low, len(self.seed) - 1)] == found) if len(self.seed) else np.zeros(0, np.int64)
        low, high = low[held], np.searchsorted(self.seed, found[held], "right")
        many = high - low
        place = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        return np.repeat(at[held], many), place

    def matches(self, column: pa.Array, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and share of the item's words that an alignment in the text keeps, where it is at least `threshold`."""
        words = plain_words(column)
        names, row = words.names, words.row
        at, seed = self.hits(words, names)
        order = np.argsort(self.item[seed], kind="stable")
        item, start, text = self.item[seed][order], (at - self.at[seed])[order], row[at[order]]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        padded = np.append(names, np.zeros(1, np.uint64))
        ones, begins = np.unique(item, return_index=True)
        for one, begin, end in zip(ones, begins, np.searchsorted(item, ones, "right"), strict=True):
            own = self.names[self.first[one] : self.first[one + 1]]
            reach = len(own)
            # Copies that begin within the same `reach` words lie in one passage.
            rows, stretch = np.unique(np.stack([text[begin:end], start[begin:end] // reach]), axis=1)
            span = stretch[:, None] * reach - reach // 2 + np.arange(3 * reach)
            outside = (span < words.first[rows][:, None]) | (span >= words.first[rows + 1][:, None])
            passages = padded[np.where(outside, len(names), span)]
            likely = _words_held(own, passages) / reach >= threshold
            rows, score = rows[likely], align(own, passages[likely]) / reach
            rows, score = rows[score >= threshold], score[score >= threshold]
            found.append((rows, np.full(len(rows), one), score))
        return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _words_held(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """How many of the item's words occur in each passage, which no alignment score exceeds."""
    known, times = np.unique(item, return_counts=True)
    place = np.minimum(np.searchsorted(known, passages), len(known) - 1)
    held = np.zeros((len(passages), len(known) + 1), bool)
    held[np.arange(len(passages))[:, None], np.where(known[place] == passages, place, len(known))] = True
    return held[:, :-1] @ times


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", seed_words: int = 3, threshold: float = 0.5) -> DataFrame:
    """doc_id, item_id and overlap for each item of which a document holds at least `threshold`.

    overlap is the best alignment score over the item's number of words: 1 for a whole copy.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks, found = size // _BLOCK_BYTES + 1, None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ids, known = np.array([-1 if r.item_id is None else r.item_id for r in part], np.int64), Items([r.text for r in part], seed_words)

        def match(batches: Iterator[pa.RecordBatch], known: Items = known, ids: np.ndarray = ids) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                row, item, score = known.matches(batch.column("text"), threshold)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(ids[item]), pa.array(score)], ["doc_id", "item_id", "overlap"])

        matched = rows.mapInArrow(match, "doc_id long, item_id long, overlap double")
        found = matched if found is None else found.union(matched)
    return found.groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))
