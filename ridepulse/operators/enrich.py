"""Ride enrichment: zone names for pickup and drop-off, parsed times and trip duration.

Both lookups are left outer joins.  Spark broadcasts the zone table while its size is under the
session's broadcast threshold, so the rides are not shuffled.  A zone id listed twice multiplies the matching
rides, exactly as a plain join does; unknown or null ids get a null name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from ..functions.times import duration_minutes, ride_time
from ..schemas import ENRICHED_FIELDS, ENRICHMENT


def zone_names(zones: DataFrame) -> DataFrame:
    """Zone id (as BIGINT, the rides' id type) and zone name."""
    return zones.select(F.col("LocationID").cast("bigint").alias("LocationID"),
                        F.col("Zone").alias("Zone"))


def role_lookups(zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The zone lookup renamed into a pickup and a drop-off lookup."""
    names = zone_names(zones)
    pickup = names.select(F.col("LocationID").alias("PULocationID"),
                          F.col("Zone").alias("PULocationName"))
    dropoff = names.select(F.col("LocationID").alias("DOLocationID"),
                           F.col("Zone").alias("DOLocationName"))
    return pickup, dropoff


def with_zones_and_times(rides: DataFrame, zones: DataFrame,
                         lookups: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """All columns of the rides with both times parsed, then zone names and trip duration."""
    pickup, dropoff = lookups or role_lookups(zones)
    joined = (rides.join(pickup, "PULocationID", "left")
                   .join(dropoff, "DOLocationID", "left"))
    typed = joined.withColumns({c: ride_time(F.col(c)) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")})
    duration = duration_minutes(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    return typed.withColumn("trip_duration", duration).select(*rides.columns, *ENRICHMENT)


def enrich(rides: DataFrame, zones: DataFrame, keep: Iterable[str] = (),
           lookups: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Enriched rides: the 23 ride fields with parsed times, zone names and trip duration.

    ``keep`` names extra input columns (such as landing attributes) carried after the
    enriched ones.  ``lookups`` lets a caller reuse the role lookups.
    """
    return with_zones_and_times(rides, zones, lookups).select(*ENRICHED_FIELDS, *keep)
