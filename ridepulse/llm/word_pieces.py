"""Encode texts by byte-pair merges and decode them again, cutting where no token can reach across.

Two bytes that stand side by side inside no token of the vocabulary mark a certain cut: no merge can join
them, so what lies before and after is encoded independently and concatenated.  White space is such a cut
everywhere.  The words between are cut again at such byte pairs, and each distinct fragment is encoded once
per task.

Null texts are empty and give no tokens; repeated rows are encoded each by itself.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ridepulse.llm.words import slices

_ASCII_WHITE = " \t\n\x0b\x0c\r"
_FRAGMENTS = 30_000


class FragmentEncoder:
    """Token ids under a byte-level BPE file of the tokenizers library whose tokens hold no white space.

    The last `remember` words seen are kept, at most twice as many, and about `most_bytes` of them with their ids.  Fragments are
    mostly whole words, so few are kept by themselves.
    """

    def __init__(self, model_file: str, remember: int = 250_000, most_bytes: int = 32 << 20):
        from tokenizers import Tokenizer, models

        with open(model_file, encoding="utf-8") as file:
            spec = json.load(file)
        model, added = spec["model"], spec["added_tokens"]
        suffix = model.get("end_of_word_suffix") or ""
        bare = [token.removesuffix(suffix) or token for token in model["vocab"]]
        self.library = Tokenizer.from_file(model_file)
        self.joined = {pair for token in bare for pair in pairwise(token)}
        space = self.library.pre_tokenizer.pre_tokenize_str(" ")
        if space or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] or set(t["content"]) & set(_ASCII_WHITE) for t in added):
            raise ValueError(f"{os.path.basename(model_file)}: white space does not part all tokens")
        self.added = {t["content"]: pack("<I", t["id"]) for t in added}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        build = lambda **end: models.BPE(vocab=model["vocab"], merges=merges, **end)
        ids = lambda bpe: lru_cache(_FRAGMENTS)(lambda fragment: b"".join([pack("<I", t.id) for t in bpe.tokenize(fragment)]))
        self.last = ids(build(end_of_word_suffix=suffix) if suffix else build())
        self.inner = ids(build()) if suffix else self.last
        self.remember, self.most_bytes = remember, most_bytes
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.held = 0

    def fragments(self, word: str) -> list[str]:
        """A word in the vocabulary's alphabet, cut at byte pairs that no token holds."""
        if self.joined.issuperset(zip(word, word[1:])):
            return [word]
        cuts = [k for k, pair in enumerate(pairwise(word), 1) if pair not in self.joined]
        return [word[a:b] for a, b in pairwise([0, *cuts, len(word)])]

    def _ids(self, piece: str) -> bytes:
        *inner, last = self.fragments(piece)
        return b"".join([*map(self.inner, inner), self.last(last)]) if inner else self.last(last)

    def _encode_alone(self, word: str) -> bytes:
        """Ids of what stands between white space: special tokens as they are, the rest by fragments."""
        ids: list[bytes] = []
        for part in self.special.split(word) if self.special else [word]:
            if part in self.added:
                ids.append(self.added[part])
            elif part:
                for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part)):
                    ids.append(self._ids(piece))
        return b"".join(ids)

    def _encode_all(self, words: list[str]) -> list[bytes]:
        """Ids of many words, normalized and split in one go unless one of them holds a special token or other white space."""
        text = " ".join(words)
        normal = self.library.normalizer.normalize_str(text)
        ends = list(accumulate(len(word) + 1 for word in normal.split(" ")))
        if len(ends) != len(words) or self.special and self.special.search(text):
            return [self._encode_alone(word) for word in words]
        found, at = [[] for _ in words], 0
        for piece, (start, _) in self.library.pre_tokenizer.pre_tokenize_str(normal):
            while start >= ends[at]:
                at += 1
            found[at].append(self._ids(piece))
        return [b"".join(ids) for ids in found]

    def encode(self, text: str) -> bytes:
        """The ids of a text, four little-endian bytes each."""
        known, words = self.known, text.encode().split()
        if new := set(words).difference(known):
            if len(known) > self.remember or self.held > self.most_bytes:
                self.older, self.known, self.held, new = known, {}, 0, set(words)
                known = self.known
            again = [word for word in new if word in self.older]
            first = [word for word in new if word not in self.older]
            found = [*map(self.older.get, again), *self._encode_all([word.decode() for word in first])]
            for word, ids in zip(again + first, found, strict=True):
                known[word] = ids
                self.held += len(word) + len(ids)
        return b"".join([known[word] for word in words])


class TokenDecoder:
    """Texts of token ids under a file of the tokenizers library; it needs none of what encoding keeps in memory."""

    def __init__(self, model_file: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(model_file)
        self.names = [self.library.id_to_token(i) for i in range(self.library.get_vocab_size())]

    def decode(self, ids: bytes) -> str:
        """The text of token ids; a file without a decoder of its own puts a space between tokens."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        return self.library.decode(numbers, skip_special_tokens=False) if self.library.decoder else " ".join([self.names[i] for i in numbers])


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> FragmentEncoder:
    return FragmentEncoder(model_file)


@lru_cache(maxsize=2)
def _decoder(model_file: str) -> TokenDecoder:
    return TokenDecoder(model_file)


def encoded(docs: DataFrame, model_file: str, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Carried columns with token_ids: the ids of the whole text, four little-endian bytes each.

    Special tokens are read where their strings stand in a text, and none are added.  model_file lies on the
    submitting machine and is sent to the executors with the job.  A carried column named token_ids is replaced.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c != "token_ids"]
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    kept = docs.select(*dict.fromkeys([*carry, text]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        for batch in slices(batches, text):
            ids = pa.array([encoder.encode(x.as_py() or "") for x in batch.column(text)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), ids], [*carry, "token_ids"])

    return kept.mapInArrow(encode, T.StructType([*(kept.schema[c] for c in carry), T.StructField("token_ids", T.BinaryType())]))


def decoded(tokens: DataFrame, model_file: str) -> DataFrame:
    """All columns of `encoded` with decoded_text, as the library joins the tokens; null ids give an empty text."""
    tokens.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    tokens = tokens.drop("decoded_text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(SparkFiles.get(name))
        for batch in slices(batches, "token_ids"):
            texts = pa.array([decoder.decode(x.as_py() or b"") for x in batch.column("token_ids")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded_text"])

    return tokens.mapInArrow(decode, T.StructType([*tokens.schema.fields, T.StructField("decoded_text", T.StringType())]))
