"""Data-quality checks over landed rides and the zone lookup.

Each check is a plain aggregation with map-side combine; none needs a window over a
possibly hot key (null ride ids, the fleet rider) and small lookups are broadcast after a
size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.money import MONEY_DECIMAL
from ..functions.times import minutes_between, ride_time
from ..schemas import FARE_COMPONENTS, LANDING_FIELDS


def duplicate_landings(landing: DataFrame) -> DataFrame:
    """Ride ids found on more than one landed row: copies, exact copies and landing span."""
    rows = landing.filter(F.col("generated_id").isNotNull())
    per_row = rows.groupBy(*LANDING_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy("generated_id").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_distinct"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"),
        F.count_distinct("file_name").alias("distinct_files"))
    return per_id.filter(F.col("copies") > 1).select(
        "generated_id", F.col("copies").cast("bigint"),
        (F.col("copies") - F.col("_distinct")).cast("bigint").alias("exact_copies"),
        "first_landed", "last_landed", F.col("distinct_files").cast("bigint"))


def late_landings(landing: DataFrame, threshold_minutes: float = 60.0) -> DataFrame:
    """Rows that landed more than the threshold after their parsed drop-off."""
    drop = ride_time(F.col("tpep_dropoff_datetime"))
    lag = minutes_between(drop, F.col("landed_at"))
    return (landing.select("generated_id", "user_id", drop.alias("dropoff_at"), "landed_at",
                           "file_name", lag.alias("lag_minutes"))
            .filter(F.col("dropoff_at").isNotNull() & (F.col("lag_minutes") > threshold_minutes)))


def _known_ids(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("LocationID").cast("bigint").alias("_zid")).distinct()


def ride_field_quality(landing: DataFrame, zones: DataFrame) -> DataFrame:
    """Per landing day: rows, null keys, unparsable times, null times, unknown zones, repeated ids."""
    known = _known_ids(zones)
    pu_known = known.select(F.col("_zid").alias("PULocationID"), F.lit(True).alias("_pu_known"))
    do_known = known.select(F.col("_zid").alias("DOLocationID"), F.lit(True).alias("_do_known"))
    rows = (landing.join(pu_known, "PULocationID", "left").join(do_known, "DOLocationID", "left")
                   .withColumn("landing_date", F.to_date("landed_at")))
    pu_t, do_t = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    unknown = ((F.col("PULocationID").isNotNull() & F.col("_pu_known").isNull())
               | (F.col("DOLocationID").isNotNull() & F.col("_do_known").isNull()))
    per_day = rows.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_id").isNull() | F.col("PULocationID").isNull()
                   | F.col("DOLocationID").isNull()).alias("null_keys"),
        F.count_if(pu_t.isNotNull() & ride_time(pu_t).isNull()).alias("bad_pickup"),
        F.count_if(do_t.isNotNull() & ride_time(do_t).isNull()).alias("bad_dropoff"),
        F.count_if(pu_t.isNull() | do_t.isNull()).alias("null_times"),
        F.count_if(unknown).alias("unknown_zone"),
        F.count_if(F.col("generated_id").isNotNull()).alias("_with_id"))
    # Every id keeps exactly one row (on its earliest landing day); the others are repeats.
    firsts = (landing.filter(F.col("generated_id").isNotNull())
              .groupBy("generated_id").agg(F.min("landed_at").alias("_first"))
              .groupBy(F.to_date("_first").alias("landing_date"))
              .agg(F.count(F.lit(1)).alias("_firsts")))
    out = per_day.join(firsts, "landing_date", "left")
    return out.select(
        "landing_date", *[F.col(c).cast("bigint").alias(c) for c in
                          ["rows", "null_keys", "bad_pickup", "bad_dropoff", "null_times", "unknown_zone"]],
        (F.col("_with_id") - F.coalesce(F.col("_firsts"), F.lit(0))).cast("bigint").alias("repeated_ids"))


def unknown_zone_ids(landing: DataFrame, zones: DataFrame) -> DataFrame:
    """Location ids the zone lookup does not know, with their use as pickup and drop-off."""
    roles = landing.select(F.inline(F.array(
        F.struct(F.col("PULocationID").alias("location_id"), F.lit(True).alias("is_pickup")),
        F.struct(F.col("DOLocationID").alias("location_id"), F.lit(False).alias("is_pickup")))))
    counts = (roles.filter(F.col("location_id").isNotNull()).groupBy("location_id")
              .agg(F.count_if("is_pickup").alias("as_pickup"),
                   F.count_if(~F.col("is_pickup")).alias("as_dropoff")))
    known = _known_ids(zones).withColumnRenamed("_zid", "location_id")
    return counts.join(known, "location_id", "left_anti").select(
        F.col("location_id").cast("bigint"), F.col("as_pickup").cast("bigint"),
        F.col("as_dropoff").cast("bigint"))


def zone_id_conflicts(zones: DataFrame) -> DataFrame:
    """Zone ids listed more than once, with their distinct names sorted by code point."""
    return (zones.groupBy(F.col("LocationID").cast("int").alias("LocationID"))
            .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("Zone")).alias("zones"))
            .filter(F.col("rows") > 1).select("LocationID", F.col("rows").cast("bigint"), "zones"))


def fare_component_mismatch(landing: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows whose total differs from the exact sum of its fare components by more than a cent."""
    parts = [F.col(c) for c in FARE_COMPONENTS]
    complete = landing.filter(F.greatest(*[p.isNull() for p in parts + [F.col("total_amount")]]) == F.lit(False))
    exact = parts[0].cast(MONEY_DECIMAL)
    for p in parts[1:]:
        exact = exact + p.cast(MONEY_DECIMAL)
    comp = F.bround(exact, 2)
    diff = F.col("total_amount").cast(MONEY_DECIMAL) - comp
    return (complete.select("generated_id", "user_id", "total_amount", comp.alias("_comp"), diff.alias("_diff"))
            .filter(F.abs(F.col("_diff")) > F.lit(tolerance))
            .select("generated_id", "user_id", "total_amount",
                    F.col("_comp").cast("double").alias("component_sum"),
                    F.col("_diff").cast("double").alias("difference")))
