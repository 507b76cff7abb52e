"""Test traffic from the historical trip export: null filling, column-wise resampling,
re-keying and re-timing.

Every non-time column is drawn independently and uniformly with replacement from that column's
values, which keeps each column's distribution and drops correlations between columns.  Draws
are hashes of (row number, column name, seed), and the export is indexed by a content hash, so
the same parameters give the same rows however the data is partitioned.  All draws of a row
are fetched with ONE shuffle join against the indexed export and folded back per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ..schemas import RIDE_FIELDS, RIDE_SCHEMA

TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
DEFAULT_NOW = dt.datetime(2024, 4, 1, 0, 0, 0)

# Minimum number of index buckets: rows are ranked within a bucket and buckets are offset by
# earlier counts; more buckets (the session's shuffle partitions) spread a large export.
INDEX_BUCKETS = 64


def seed_fill(seed: DataFrame) -> DataFrame:
    """Every null becomes 0 in numeric columns and the text '0' in text columns."""
    out = []
    for f in seed.schema.fields:
        zero = F.lit("0") if isinstance(f.dataType, T.StringType) else F.lit(0).cast(f.dataType)
        out.append(F.coalesce(F.col(f.name), zero).alias(f.name))
    return seed.select(*out)


def dense_index(df: DataFrame, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Attach ``_idx`` = 0..n-1 ordered by a content hash, whatever the number of buckets.

    Buckets are ranges of the hash, so ranking within them gives one order over all rows.
    """
    h = F.shiftrightunsigned(F.xxhash64(*df.columns), 1)
    keyed = df.withColumn("_h", h).withColumn(
        "_b", F.shiftright(F.shiftright("_h", 31) * F.lit(buckets).cast("bigint"), 32))
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.partitionBy(F.lit(0)).orderBy("_b")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_b", "_off")
    w = Window.partitionBy("_b").orderBy("_h", *df.columns)
    ranked = keyed.withColumn("_rn", F.row_number().over(w)).join(F.broadcast(offsets), "_b")
    return ranked.select(*df.columns, (F.col("_off") + F.col("_rn") - 1).alias("_idx"))


def _draw(i: F.Column, name: str, seed: int, modulus) -> F.Column:
    return F.pmod(F.xxhash64(i, F.lit(name), F.lit(seed)), modulus)


def resample(spark: SparkSession, seed_table: DataFrame, n: int | None = None, seed: int = 42,
             now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """``n`` synthetic rides resampled column by column from the (null-filled) export."""
    filled = seed_fill(seed_table)
    value_cols = [c for c in filled.columns if c not in TIME_COLUMNS]
    buckets = max(INDEX_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    indexed = dense_index(filled.select(*value_cols), buckets).cache()
    size = indexed.count()
    n = size if n is None else n
    if size == 0 or n == 0:
        return spark.createDataFrame([], RIDE_SCHEMA)
    ids = spark.range(n).withColumnRenamed("id", "i")
    draws = ids.select("i", F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), _draw(F.col("i"), c, seed, F.lit(size)).alias("_idx"))
        for c in value_cols])).alias("d")).select("i", "d.c", "d._idx")
    # One row per value, so that the join carries the drawn value and not its whole row.
    values = indexed.select("_idx", F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in value_cols])).alias("s"))
    picked = draws.join(values.select("_idx", "s.c", "s.v"), ["_idx", "c"])
    kinds = dict(filled.dtypes)
    folded = picked.groupBy("i").agg(*[
        F.max(F.when(F.col("c") == c, F.col("v"))).cast(kinds[c]).alias(c) for c in value_cols])
    target = {f.name: f.dataType for f in RIDE_SCHEMA.fields}
    now_lit = F.lit(now)
    k = _draw(F.col("i"), "pickup_minutes", seed, F.lit(22)) + 1
    gid_hex = F.lpad(F.hex(F.col("i")), 12, "0")
    seed_hex = F.md5(F.lit(str(seed)))
    columns = {
        "user_id": (_draw(F.col("i"), "user_id", seed, F.lit(100)) + 1).cast("int"),
        "generated_id": F.concat(F.substring(seed_hex, 1, 8), F.lit("-"), F.substring(seed_hex, 9, 4),
                                 F.lit("-4"), F.substring(seed_hex, 13, 3), F.lit("-8"),
                                 F.substring(seed_hex, 16, 3), F.lit("-"), gid_hex),
        "tpep_dropoff_datetime": F.date_format(now_lit, "yyyy-MM-dd'T'HH:mm:ss"),
        "tpep_pickup_datetime": F.date_format(
            now_lit - F.make_dt_interval(F.lit(0), F.lit(0), k), "yyyy-MM-dd'T'HH:mm:ss"),
        "platform": F.lit(None).cast("string"), "room": F.lit(None).cast("string"),
        "stage": F.lit(None).cast("string"),
    }
    out = []
    for name in RIDE_FIELDS:
        if name in columns:
            out.append(columns[name].alias(name))
        else:
            out.append(F.col(name).try_cast(target[name]).alias(name))
    return folded.select(*out)
