"""The day on which a zone's daily demand changed for good, by cumulative sums."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

FIRST_DAY, LAST_DAY = dt.date(2024, 1, 1), dt.date(2024, 3, 31)


def demand_shifts(rides: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY, least_score: float = 2.0) -> DataFrame:
    """Per pickup zone the day that parts its daily pickups best, the means on both sides and how clear the shift is.

    After k of n days, n times the pickups so far less k times all pickups is furthest from 0 at a lasting change.
    The score sets that against what days in random order would give.
    """
    n, day = (last - first).days + 1, F.to_date("tpep_pickup_datetime")
    daily = rides.filter(F.col("pulocationid").isNotNull() & day.between(first, last)).groupBy("pulocationid", (F.datediff(day, F.lit(first)) + 1).alias("k")).agg(F.count("*").alias("pickups"))
    # A row per zone and day of the span; days without pickups count 0.
    days = daily.select("pulocationid").distinct().withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(n)))).join(daily, ["pulocationid", "k"], "left").na.fill(0, ["pickups"])
    zone = Window.partitionBy("pulocationid")
    sums = days.withColumns({"so_far": F.sum("pickups").over(zone.orderBy("k")), "total": F.sum("pickups").over(zone)})
    drift = F.abs(n * F.col("so_far") - F.col("k") * F.col("total"))
    best = sums.groupBy("pulocationid").agg(
        F.max(F.struct(drift.alias("drift"), (-F.col("k")).alias("before"), "so_far", "total")).alias("at"), F.stddev_pop("pickups").alias("spread"))
    moved, k = F.col("at.drift") > 0, -F.col("at.before")
    score = F.when(moved, F.col("at.drift") / (F.lit(float(n)) ** 1.5 * F.col("spread"))).otherwise(0.0)
    return best.select(
        "pulocationid", F.when(moved, F.date_add(F.lit(first), k)).alias("shift_date"), F.when(moved, F.col("at.so_far") / k).alias("mean_before"),
        F.when(moved, (F.col("at.total") - F.col("at.so_far")) / (n - k)).alias("mean_after"), score.alias("score"), (score > least_score).alias("shifted"))
