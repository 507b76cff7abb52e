"""Approximate aggregates: sketches in place of exact distinct counts and sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def approx_daily_active_riders(enriched: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct riders per drop-off day, with the exact ride count."""
    r = enriched.filter(F.col("user_id").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull())
    return r.groupBy(F.to_date("tpep_dropoff_datetime").alias("dropoff_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("riders_estimate"),
        F.count(F.lit(1)).alias("rides"))


def approx_duration_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile duration per pickup zone from a quantile summary."""
    r = enriched.filter(F.col("trip_duration").isNotNull() & F.col("PULocationID").isNotNull())
    q = r.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("rides"),
        F.percentile_approx("trip_duration", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("PULocationID", "rides", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def heavy_dropoff_zones(landing: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Drop-off zones taking at least ``min_share`` of all rides.

    Zone ids are few, so a map-side combined count per id is both exact and cheaper than a
    sketch; the share test then runs on that tiny aggregate.
    """
    counts = (landing.filter(F.col("DOLocationID").isNotNull())
              .groupBy("DOLocationID").agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return (counts.withColumn("_total", total).filter(F.col("n") >= F.col("_total") * min_share)
            .select("DOLocationID", F.col("n").cast("double").alias("rides_estimate")))
