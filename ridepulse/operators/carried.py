"""Questions about what came before or after in time, answered in bins so that a busy key is not one task.

Each bin of a key is ordered by itself; what it needs to know of the bins around it comes from one summary row
per key and bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.times import minutes_between

_RIDES_PER_TASK = 250_000
_EVENT = ["message_id", "sent_at", "message", "status"]


def overlapping_rides(rides: DataFrame) -> DataFrame:
    """Rides (ride table keyed by ride id) that share time with another ride of their rider.

    A ride overlaps those that begin before its end, less those that end by its beginning.  Its partner is the
    earliest ride that has not ended when it begins; if that is the ride itself, then the next one to begin.
    """
    timed = rides.select("generated_id", "user_id", F.col("tpep_pickup_datetime").alias("start"), F.col("tpep_dropoff_datetime").alias("end")).filter(
        "user_id IS NOT NULL AND end > start")
    # A ride goes once to each bin that it begins or ends in; its beginning and end become rows of their own only there.
    bins_of = F.array_distinct(F.array(F.to_date("start"), F.to_date("end")))
    dealt = timed.select("user_id", F.struct("start", "generated_id", "end").alias("ride"), F.explode(bins_of).alias("bin")).repartition(
        rides.count() // _RIDES_PER_TASK + 1, "user_id", "bin")
    # At one moment ends come before beginnings, as rides that only touch don't overlap.
    both = F.array(F.struct(F.col("ride.end").alias("at"), F.lit(0).alias("begins")), F.struct(F.col("ride.start").alias("at"), F.lit(1).alias("begins")))
    events = dealt.select("user_id", "bin", "ride", F.explode(both).alias("e")).select("user_id", "bin", "ride", "e.*").filter(F.to_date("at") == F.col("bin"))
    ended, begun = F.when(F.col("begins") == 0, F.col("ride")), F.when(F.col("begins") == 1, F.col("ride"))

    earlier, later = (Window.partitionBy("user_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in (F.asc("bin"), F.desc("bin")))
    bins = events.groupBy("user_id", "bin").agg(F.sum("begins").alias("n"), F.count("*").alias("all"), F.min(ended).alias("ended"), F.min(begun).alias("begun"))
    around = bins.select(
        "user_id", "bin", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begun_before"), F.coalesce(F.sum(F.col("all") - F.col("n")).over(earlier), F.lit(0)).alias("ended_before"),
        F.min("ended").over(later).alias("ended_after"), F.min("begun").over(later).alias("begun_after"))

    in_bin = Window.partitionBy("user_id", "bin")
    so_far = in_bin.orderBy("at", "begins", "ride").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_come = in_bin.orderBy(F.desc("at"), F.desc("begins"), F.desc("ride")).rowsBetween(Window.unboundedPreceding, -1)
    seen = events.withColumns({
        "begun_here": F.sum("begins").over(so_far), "ended_here": F.sum(1 - F.col("begins")).over(so_far),
        "open": F.min(ended).over(to_come), "next": F.last(begun, ignorenulls=True).over(to_come)}).join(around, ["user_id", "bin"])
    at_start, open_ = F.col("begins") == 1, F.least("open", "ended_after")
    # Those begun before the ride's end, less those ended by its beginning and the ride itself.
    counted = F.when(at_start, -F.col("ended_here") - F.col("ended_before") - 1).otherwise(F.col("begun_here") + F.col("begun_before"))
    partner = F.when(at_start, F.when(open_ == F.col("ride"), F.coalesce("next", "begun_after")).otherwise(open_))
    parts = seen.select("user_id", "bin", "ride", counted.alias("overlaps"), partner.alias("partner"))
    # Most rides begin and end in one bin: those of them that overlap none go no further.
    for by in (["user_id", "bin", "ride"], ["user_id", "ride"]):
        parts = parts.groupBy(*by).agg(F.sum("overlaps").alias("overlaps"), F.max("partner").alias("partner")).filter(
            (F.col("overlaps") != 0) | (F.to_date("ride.start") != F.to_date("ride.end")))
    return parts.filter("overlaps > 0").select(
        "ride.generated_id", "user_id", F.col("ride.start").alias("pickup_at"), F.col("ride.end").alias("dropoff_at"), F.col("overlaps").cast("bigint"),
        F.col("partner.generated_id").alias("partner_id"),
        minutes_between(F.greatest("ride.start", "partner.start"), F.least("ride.end", "partner.end")).alias("shared_minutes"))


def failure_last_event(failures: DataFrame, docs: DataFrame) -> DataFrame:
    """Each job failure with the last tracker event that its run had logged by then."""
    event = F.struct(F.col("received_ts").alias("at"), *_EVENT)
    logged = docs.filter("stream_id IS NOT NULL AND received_ts IS NOT NULL").select(
        "stream_id", F.col("received_ts").alias("at"), event.alias("event"), F.lit(None).cast(failures.schema).alias("failure"))
    failed = failures.withColumn("at", F.col("failed_at").cast("timestamp")).select(
        "stream_id", "at", F.lit(None).cast(logged.schema["event"].dataType).alias("event"), F.struct(*failures.columns).alias("failure"))
    rows = logged.unionByName(failed).withColumn("bin", F.to_date("at"))
    earlier = Window.partitionBy("stream_id").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("stream_id", "bin").agg(F.max("event").alias("event")).select("stream_id", "bin", F.max("event").over(earlier).alias("before"))
    # The frame holds all events of the same moment.
    so_far = Window.partitionBy("stream_id", "bin").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = rows.withColumn("last", F.max("event").over(so_far)).filter("failure IS NOT NULL").join(before, ["stream_id", "bin"]).withColumn("last", F.coalesce("last", "before"))
    return last.select(
        "failure.failure_id", "stream_id", "failure.function_name", "failure.failed_at", F.col("last.message_id").alias("event_id"), F.col("last.at").alias("event_at"),
        F.col("last.message").alias("event_message"), F.col("last.status").alias("event_status"), minutes_between(F.col("last.at"), F.col("failure.failed_at")).alias("minutes_before"))
