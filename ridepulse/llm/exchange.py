"""Ask for each 64-bit key of a block of documents what the whole corpus knows about it.

Documents are grouped into blocks of a few megabytes.  A block sends each distinct key once, packed into
one row per bucket of the key space; whoever holds a bucket sees that part of all blocks' keys and sends
an answer per key back to the block.  A key that stands in every document costs one entry per block, so
no key or group of copies fills a task, and both directions move packed arrays instead of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
ANSWERS = "block long, kind int, bucket int, answers binary"
_KEYS = "block long, kind int, bucket int, keys binary, notes binary"


def in_blocks(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, int]:
    """doc_id and text of every document with the number of its block, and how many blocks there are."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, total // BLOCK_BYTES)
    return rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))), blocks


def _buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int32)


def _to_bytes(values: np.ndarray) -> bytes:
    """Fixed-size values as planes of equal bytes, which Spark's shuffle compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _from_bytes(data: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(size, len(data) // size)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def packed(block: int, kind: int, keys: np.ndarray, notes: np.ndarray, buckets: int) -> pa.Table:
    """A block's distinct keys, each with a note for the bucket's holder, as one row per bucket."""
    bucket = _buckets(keys, buckets)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    pack = lambda values: pa.array([_to_bytes(part) for part in np.split(values[order], first[1:])][: len(found)], pa.binary())
    return pa.table({"block": pa.array(np.full(len(found), block, np.int64)), "kind": pa.array(np.full(len(found), kind, np.int32)),
                     "bucket": pa.array(found), "keys": pack(keys), "notes": pack(notes)})


def answers_for(table: pa.Table, kind: int, keys: np.ndarray, buckets: int, dtype: type) -> np.ndarray:
    """The answers to the keys that `packed` sent, in the order of the keys."""
    rows = sorted((b, a) for k, b, a in zip(*(table.column(c).to_pylist() for c in ("kind", "bucket", "answers")), strict=True) if k == kind)
    found = np.zeros(len(keys), dtype)
    if rows:
        found[np.argsort(_buckets(keys, buckets), kind="stable")] = np.concatenate([_from_bytes(a, dtype) for _, a in rows])
    return found


def answered(asked: DataFrame, notes: type, answer: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """ANSWERS for packed keys; answer(keys, notes) gives one value per key of a whole bucket, repeats included."""

    def hold(table: pa.Table) -> pa.Table:
        sent = [_from_bytes(x, np.uint64) for x in table.column("keys").to_pylist()]
        noted = [_from_bytes(x, notes) for x in table.column("notes").to_pylist()]
        found = np.split(answer(np.concatenate(sent), np.concatenate(noted)), np.cumsum([len(x) for x in sent])[:-1])
        return table.select(["block", "kind", "bucket"]).append_column("answers", pa.array(map(_to_bytes, found), pa.binary()))

    return asked.groupBy("bucket").applyInArrow(hold, ANSWERS)


def ask(blocks: DataFrame, send: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """The packed keys of every block."""
    return blocks.groupBy("block").applyInArrow(send, _KEYS)


def ask_again(blocks: DataFrame, answers: DataFrame, send: Callable[[pa.Table, pa.Table], pa.Table], schema: str = _KEYS) -> DataFrame:
    """send(documents, answers) for every block; by default it returns further packed keys."""
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(send, schema)
