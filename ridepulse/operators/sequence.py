"""Ordered per-rider sequences that stay parallel when one rider holds a large share of rides.

A window over a whole rider would put a fleet account's rides in one task.  Instead rows are
windowed per (rider, day) and each day's first row takes its predecessor from a small per-day
summary (the last row of each day), so the work splits by day even for the hottest rider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def with_previous(df: DataFrame, key: str, bucket: F.Column, order: list[str],
                  carry: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each carried column: the values of the preceding row in
    ``order`` within ``key``, crossing bucket boundaries.  Order columns must be non-null."""
    rows = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    rows = rows.withColumns({f"prev_{c}": F.lag(c).over(w) for c in carry}) \
               .withColumn("_pos", F.row_number().over(w))
    fields = [F.col(o).alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in carry]
    last = rows.groupBy(key, "_bucket").agg(F.max(F.struct(*fields)).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    last = last.withColumn("_prev_last", F.lag("_last").over(wb)).select(key, "_bucket", "_prev_last")
    joined = rows.join(last, [key, "_bucket"], "left")
    return joined.withColumns({
        f"prev_{c}": F.when(F.col("_pos") == 1, F.col(f"_prev_last.{c}")).otherwise(F.col(f"prev_{c}"))
        for c in carry}).drop("_prev_last", "_pos")


def running_count(df: DataFrame, key: str, flag: str, order: list[str]) -> DataFrame:
    """Add ``_run``: the number of rows with ``flag`` set up to and including each row, within
    ``key`` in ``order``; computed per (key, _bucket) plus offsets of earlier buckets."""
    w = Window.partitionBy(key, "_bucket").orderBy(*order) \
              .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.withColumn("_local", F.sum(F.col(flag).cast("int")).over(w))
    per_bucket = df.groupBy(key, "_bucket").agg(F.sum(F.col(flag).cast("int")).alias("_n"))
    wb = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_offset", F.coalesce(F.sum("_n").over(wb), F.lit(0))).drop("_n")
    return rows.join(per_bucket, [key, "_bucket"], "left") \
               .withColumn("_run", F.col("_local") + F.col("_offset")).drop("_local", "_offset")
