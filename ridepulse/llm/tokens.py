"""Exact token counts at every token end of a text, so that budgets need no second encoding.

The tokenizer never joins a piece across the start of a run of spaces, so the count at the end of a
word is the count at the end of the word before it plus the word's own tokens.  Each distinct word is
encoded once per task, and the ends of its tokens are kept, so a long text without spaces can be cut too.
A prefix table per document then answers how many tokens a prefix has and how much text fits a budget.
A character of several tokens has one entry, at its end.

Null texts are empty and have no prefixes; repeated rows are counted each by itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.llm.words import slices

#: Spaces with the word after them, or the spaces that end a text.
_PIECE = re.compile(r" *[^ ]+| +")
_SPACE_MARK = "▁"


class WordCounter:
    """Token ends of words under a sentencepiece model, remembered for up to `remember` distinct words or `most_bytes` of ends."""

    def __init__(self, model_file: str, remember: int = 400_000, most_bytes: int = 64 << 20):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.remember, self.most_bytes = remember, most_bytes
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _steps(self, word: str, pieces: list) -> bytes:
        """Characters and tokens from each token end to the next, as pairs of 32-bit integers; the space before the word counts."""
        data, steps, at, tokens, chars = word[1:].encode(), [], 0, 0, 1
        for piece in pieces:
            tokens += 1
            if piece.end > at or piece.begin == piece.end == 0 and piece.piece == _SPACE_MARK:
                steps += [chars + len(data[at : piece.end].decode()), tokens]
                at, tokens, chars = piece.end, 0, 0
        if tokens or at < len(data):
            steps += [chars + len(data[at:].decode()), tokens]
        return np.array(steps, np.int32).tobytes()

    def steps(self, words: list[str]) -> np.ndarray:
        """The steps of all words in a row; a word begins with the space that the tokenizer puts before a text."""
        if len(self.known) > self.remember or self.held > self.most_bytes:
            self.known, self.held = {}, 0
        known = self.known
        if new := [w for w in dict.fromkeys(words) if w not in known]:
            for word, found in zip(new, self.model.encode([w[1:] for w in new], num_threads=1, return_type="proto"), strict=True):
                known[word] = self._steps(word, found.pieces)
                self.held += len(known[word])
            known[" "] = np.array([1, 1], np.int32).tobytes()
        return np.frombuffer(b"".join([known[w] for w in words]), np.int32).reshape(-1, 2)

    def prefixes(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Characters and tokens of the text up to each token end."""
        words = _PIECE.findall(" " + text.replace(_SPACE_MARK, " ")) if text else []
        ends = np.cumsum(self.steps(words), axis=0, dtype=np.int32)
        chars, tokens = ends[:, 0] - 1, ends[:, 1]
        return chars[chars > 0], tokens[chars > 0]


@lru_cache(maxsize=2)
def _counter(model_file: str) -> WordCounter:
    return WordCounter(model_file)


def prefix_tokens(docs: DataFrame, model_file: str, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Carried columns with prefix_chars and prefix_tokens: one entry per token end of the whole text.

    model_file lies on the submitting machine and is sent to the executors with the job.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c not in ("prefix_chars", "prefix_tokens")]
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    kept = docs.select(*dict.fromkeys([*carry, text]))
    ints = T.ArrayType(T.IntegerType())

    def lists(parts: list[np.ndarray]) -> pa.Array:
        ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(SparkFiles.get(name))
        for batch in slices(batches, text):
            found = [counter.prefixes(x.as_py() or "") for x in batch.column(text)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carry), *(lists([f[k] for f in found]) for k in (0, 1))],
                [*carry, "prefix_chars", "prefix_tokens"])

    schema = T.StructType([*(kept.schema[c] for c in carry), T.StructField("prefix_chars", ints), T.StructField("prefix_tokens", ints)])
    return kept.mapInArrow(count, schema)


def token_total() -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at("prefix_tokens", F.lit(-1)), F.lit(0)).cast("long")


def ends_within(budget: int) -> Column:
    """How many entries of the prefix table fit into `budget` tokens."""
    over = F.array_position(F.transform("prefix_tokens", lambda n: n > budget), F.lit(True))
    return F.when(over > 0, over - 1).otherwise(F.size("prefix_tokens").cast("long"))


def chars_within(budget: int) -> Column:
    """Length of the longest prefix of whole tokens that fits into `budget` tokens."""
    ends = ends_within(budget).cast("int")
    return F.when(ends > 0, F.element_at("prefix_chars", ends)).otherwise(0).cast("long")
