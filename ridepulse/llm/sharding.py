"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a row's hash.  It starts as one bucket; a bucket over
the byte limit is split on its next bit, all others stay, until every bucket fits.  Adding rows later
splits only the buckets that they overfill.

Only the rows' hashes and sizes are summed to build the directory, in cells far smaller than a shard.
Rows that no hash bit can separate are numbered first, so repeated rows spread too; a single row over
the limit gets a shard of its own.  Null texts count as empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window as W
from pyspark.sql import functions as F

_CELLS_PER_SHARD_BITS = 5
_MOST_BITS = 62


def _prefix(key: Column | str, bits: int | Column) -> Column:
    """The leading bits of a 62-bit key."""
    shift = F.lit(_MOST_BITS) - bits if isinstance(bits, Column) else F.lit(_MOST_BITS - bits)
    return F.call_function("shiftright", F.col(key) if isinstance(key, str) else key, shift.cast("int"))


def directory(cells: DataFrame, cell_bits: int, max_bytes: int) -> DataFrame:
    """For each cell (cell, bytes, rows) the bucket that holds it: bits, and shard as its bits in text."""
    depths = cells.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(cell_bits)))).withColumn(
        "prefix", F.call_function("shiftright", "cell", (F.lit(cell_bits) - F.col("bits")).cast("int")))
    fitting = depths.groupBy("bits", "prefix").agg(F.sum("bytes").alias("total"), F.sum("rows").alias("held")).filter(
        (F.col("total") <= max_bytes) | (F.col("held") <= 1) | (F.col("bits") == cell_bits))
    first = depths.join(fitting, ["bits", "prefix"]).groupBy("cell").agg(F.min(F.struct("bits", "prefix", "total", "held")).alias("b"))
    name = F.when(F.col("b.bits") == 0, "").otherwise(F.lpad(F.bin("b.prefix"), F.col("b.bits"), F.lit("0")))
    return first.select("cell", F.col("b.bits").alias("shard_bits"), name.alias("shard"), F.col("b.total").alias("shard_bytes"),
                        ((F.col("b.total") > max_bytes) & (F.col("b.held") > 1)).alias("_overfull"))


def extendible_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", max_bytes: int = 64 << 20) -> DataFrame:
    """All rows with shard (bits of the bucket, '' for a single one), shard_bits and shard_bytes."""
    made = ["shard", "shard_bits", "shard_bytes"]
    rows = docs.drop(*made).withColumns({
        "_key": F.call_function("shiftrightunsigned", F.xxhash64(key), F.lit(64 - _MOST_BITS)),
        "_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long")})
    total = rows.agg(F.coalesce(F.sum("_bytes"), F.lit(0))).first()[0]
    bits = min(_MOST_BITS, max(0, math.ceil(math.log2(max(1.0, total / max_bytes)))) + _CELLS_PER_SHARD_BITS)
    shards, settled = None, False
    while not settled:
        cells = rows.groupBy(_prefix("_key", bits).alias("cell")).agg(F.sum("_bytes").alias("bytes"), F.count("*").alias("rows"))
        found = directory(cells, bits, max_bytes)
        settled = found.filter("_overfull").isEmpty()
        if not settled and bits == _MOST_BITS:
            same = W.partitionBy("_key").orderBy("_bytes")
            rows = rows.withColumn("_key", F.call_function("shiftrightunsigned", F.xxhash64("_key", F.row_number().over(same)), F.lit(64 - _MOST_BITS)))
        elif not settled:
            bits = min(_MOST_BITS, bits + 8)
        shards = found
    return rows.withColumn("_cell", _prefix("_key", bits)).join(shards.withColumnRenamed("cell", "_cell"), "_cell").drop("_cell", "_key", "_bytes", "_overfull")
