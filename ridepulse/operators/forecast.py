"""Hourly pickup forecasts per zone.

A zone's rate for an hour of day is its mean over the training days, drawn toward what the zone's total
and the city's daily profile predict.  Quiet zones lean on the profile, busy ones on their own counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

DEFAULT_START, DEFAULT_SPLIT, DEFAULT_END = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 25), dt.datetime(2024, 4, 1)


def between(demand: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows of the demand series with ``start <= hour_start < end``."""
    return demand.filter((F.col("hour_start") >= F.lit(start)) & (F.col("hour_start") < F.lit(end)))


def fit_rates(demand: DataFrame, days: int, prior_days: int = 28) -> DataFrame:
    """The model: pickups per hour (``predicted``) for every zone of the series and hour of day.

    ``demand`` (hour_start, pulocationid, rides) covers ``days`` whole days; the profile weighs as much as
    ``prior_days`` of them.
    """
    seen = demand.groupBy("pulocationid", F.hour("hour_start").alias("hour")).agg(F.sum("rides").alias("seen"))
    zones = seen.groupBy("pulocationid").agg(F.sum("seen").alias("zone_rides"))
    every_hour = zones.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    profile = seen.groupBy("hour").agg(F.sum("seen").alias("hour_rides"))
    share = F.col("hour_rides") / F.sum("hour_rides").over(Window.partitionBy(F.lit(0)))  # over 24 rows
    shares = profile.select("hour", share.alias("share"))
    expected = F.col("zone_rides") / days * F.coalesce("share", F.lit(0.0))
    return every_hour.join(seen, ["pulocationid", "hour"], "left").join(F.broadcast(shares), "hour", "left").select(
        "pulocationid", "hour", ((F.coalesce("seen", F.lit(0)) + prior_days * expected) / (days + prior_days)).alias("predicted"))


def forecast(rates: DataFrame, demand: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every hour from ``start`` until before ``end`` for every zone of the model, beside its actual pickups."""
    hours = F.sequence(F.lit(start), F.lit(end - dt.timedelta(hours=1)), F.expr("INTERVAL 1 HOUR"))
    slots = rates.select("pulocationid", F.col("hour").alias("hour_of_day"), "predicted",
                         F.explode(F.filter(hours, lambda h: F.hour(h) == F.col("hour"))).alias("hour_start"))
    actual = between(demand, start, end).select("hour_start", "pulocationid", "rides")
    return slots.join(actual, ["hour_start", "pulocationid"], "left").select(
        "hour_start", "pulocationid", F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"), "predicted")
