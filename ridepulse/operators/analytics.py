"""Ride analytics over the keyed ride tables: flows, rankings, rollups and rider histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.money import exact_sum_rounded
from ..functions.times import minutes_between
from .sequence import running_count, with_previous


def zone_pair_flows(rides: DataFrame) -> DataFrame:
    """Volume, revenue and mean duration per (pickup zone name, drop-off zone name)."""
    return rides.groupBy("pulocationname", "dolocationname").agg(
        F.count(F.lit(1)).alias("rides"),
        exact_sum_rounded(F.col("total_amount")).alias("revenue"),
        F.avg("trip_duration").alias("mean_duration"))


def top_routes(rides: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most travelled (pickup id, drop-off id) pairs; a top-k report."""
    counts = (rides.filter(F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())
              .groupBy("pulocationid", "dolocationid").agg(F.count(F.lit(1)).alias("rides")))
    order = [F.col("rides").desc(), F.col("pulocationid").asc(), F.col("dolocationid").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "pulocationid", "dolocationid", F.col("rides").cast("bigint"))


def zone_revenue_rollup(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue by drop-off borough and zone with borough subtotals and a grand total."""
    lookup = zones.select(F.col("LocationID").cast("int").alias("dolocationid"),
                          F.col("Borough").alias("borough"), F.col("Zone").alias("zone"))
    joined = rides.join(lookup, "dolocationid", "left")
    g = joined.rollup("borough", "zone").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("rides"),
        exact_sum_rounded(F.col("total_amount")).alias("revenue"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return g.select(level.cast("int").alias("level"), "borough", "zone",
                    F.col("rides").cast("bigint"), "revenue")


def hourly_zone_demand(rides: DataFrame) -> DataFrame:
    """Pickups and passengers per pickup zone per clock hour."""
    return (rides.filter(F.col("tpep_pickup_datetime").isNotNull() & F.col("pulocationid").isNotNull())
            .groupBy(F.date_trunc("HOUR", "tpep_pickup_datetime").alias("hour_start"), "pulocationid")
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("passengers")))


def rider_ride_gaps(rides: DataFrame) -> DataFrame:
    """Each ride with the rider's previous ride (by pickup, then id) and the idle minutes between."""
    r = rides.filter(F.col("tpep_pickup_datetime").isNotNull() & F.col("user_id").isNotNull()) \
             .select("generated_id", "user_id", F.col("tpep_pickup_datetime").alias("pickup_at"),
                     F.col("tpep_dropoff_datetime").alias("dropoff_at"))
    seq = with_previous(r, "user_id", F.to_date("pickup_at"), ["pickup_at", "generated_id"],
                        ["generated_id", "dropoff_at"])
    return seq.select("generated_id", "user_id", "pickup_at",
                      F.col("prev_generated_id"), F.col("prev_dropoff_at").alias("prev_dropoff"),
                      minutes_between(F.col("prev_dropoff_at"), F.col("pickup_at")).alias("gap_minutes"))


def rider_sessions(rides: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Rider sessions: a pickup more than ``gap_minutes`` after the previous one starts a new one."""
    r = rides.filter(F.col("tpep_pickup_datetime").isNotNull() & F.col("user_id").isNotNull()) \
             .select("generated_id", "user_id", F.col("tpep_pickup_datetime").alias("pickup_at"),
                     F.col("tpep_dropoff_datetime").alias("dropoff_at"))
    order = ["pickup_at", "generated_id"]
    seq = with_previous(r, "user_id", F.to_date("pickup_at"), order, ["pickup_at"])
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    seq = seq.withColumn("_new", F.col("prev_pickup_at").isNotNull()
                         & (F.col("pickup_at") > F.col("prev_pickup_at") + gap))
    numbered = running_count(seq, "user_id", "_new", order)
    return (numbered.groupBy("user_id", (F.col("_run") + 1).cast("int").alias("session_no"))
            .agg(F.min("pickup_at").alias("session_start"), F.max("dropoff_at").alias("session_end"),
                 F.count(F.lit(1)).alias("rides")))


def rider_first_seen(rides: DataFrame) -> DataFrame:
    """Per rider: first and last ride date, rides, active days and lifetime spend."""
    r = rides.filter(F.col("tpep_dropoff_datetime").isNotNull() & F.col("user_id").isNotNull()) \
             .withColumn("_d", F.to_date("tpep_dropoff_datetime"))
    return r.groupBy("user_id").agg(
        F.min("_d").alias("first_date"), F.max("_d").alias("last_date"),
        F.count(F.lit(1)).alias("rides"), F.count_distinct("_d").alias("active_days"),
        exact_sum_rounded(F.col("total_amount")).alias("spend"))


def weekly_retention(rides: DataFrame) -> DataFrame:
    """Weekly cohorts by first ride week with the riders active in each later week."""
    weeks = (rides.filter(F.col("tpep_dropoff_datetime").isNotNull() & F.col("user_id").isNotNull())
             .select("user_id", F.to_date(F.date_trunc("week", "tpep_dropoff_datetime")).alias("week"))
             .distinct())
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(cohort, "user_id")
    active = active.withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("riders"))
            .join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", F.col("riders").cast("bigint"),
                    F.col("cohort_size").cast("bigint")))


def tip_rate_by_payment(rides: DataFrame) -> DataFrame:
    """Tip share of fare and share of tipped rides per payment type, over positive fares."""
    r = rides.filter((F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    return r.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("rides"),
        (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate"),
        (F.count_if(F.col("tip_amount") > 0) / F.count(F.lit(1))).alias("tipped_share"))


def top_riders_by_month(rides: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` riders with most rides per month (rides desc, then user id); a top-k report."""
    per = (rides.filter(F.col("tpep_dropoff_datetime").isNotNull() & F.col("user_id").isNotNull())
           .groupBy(F.trunc(F.to_date("tpep_dropoff_datetime"), "month").alias("month"), "user_id")
           .agg(F.count(F.lit(1)).alias("rides")))
    w = Window.partitionBy("month").orderBy(F.col("rides").desc(), F.col("user_id").asc())
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "user_id", F.col("rides").cast("bigint")))


def weekday_active_riders(table: DataFrame) -> DataFrame:
    """Distinct riders and rides per weekday (1 Monday .. 7 Sunday) of drop-off."""
    r = table.filter(F.col("tpep_dropoff_datetime").isNotNull())
    return r.groupBy((F.weekday(F.to_date("tpep_dropoff_datetime")) + 1).cast("int").alias("weekday")).agg(
        F.count_distinct("user_id").alias("riders"), F.count(F.lit(1)).alias("rides"))


def monthly_revenue(table: DataFrame) -> DataFrame:
    """Revenue and rides per drop-off month (null drop-offs form their own group)."""
    return table.groupBy(F.trunc(F.to_date("tpep_dropoff_datetime"), "month").alias("month")).agg(
        exact_sum_rounded(F.col("total_amount")).alias("revenue"), F.count(F.lit(1)).alias("rides"))


def route_upsert_losses(enriched: DataFrame, route_table: DataFrame) -> DataFrame:
    """Per rider, distinct rides versus rows kept by the route-keyed table, where some were lost."""
    rides = (enriched.filter(F.col("user_id").isNotNull() & F.col("PULocationID").isNotNull()
                             & F.col("DOLocationID").isNotNull() & F.col("generated_id").isNotNull())
             .select("user_id", "generated_id").distinct()
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("rides")))
    kept = route_table.groupBy("user_id").agg(F.count(F.lit(1)).alias("kept"))
    out = rides.join(kept, "user_id", "left").withColumn("kept", F.coalesce("kept", F.lit(0)))
    return (out.withColumn("lost", F.col("rides") - F.col("kept")).filter(F.col("lost") > 0)
            .select("user_id", F.col("rides").cast("bigint"), F.col("kept").cast("bigint"),
                    F.col("lost").cast("bigint")))


def rider_home_zones(table: DataFrame) -> DataFrame:
    """Per rider the zone of most pickups and of most drop-offs; a tie goes to the lowest zone id."""
    riders = table.filter(F.col("user_id").isNotNull())

    def most_used(role: str, prefix: str) -> DataFrame:
        zone = F.col(f"{prefix}locationid")
        used = riders.groupBy("user_id", zone.alias("id")).agg(
            F.count(F.lit(1)).alias("n"), F.min(f"{prefix}locationname").alias("zone"))
        best = F.max(F.when(F.col("id").isNotNull(), F.struct("n", (-F.col("id")).alias("order"), "id", "zone")))
        return used.groupBy("user_id").agg(F.sum("n").alias("rides"), best.alias("best")).select(
            "user_id", "rides", F.col("best.id").alias(f"{role}_id"), F.col("best.zone").alias(f"{role}_zone"),
            F.coalesce("best.n", F.lit(0)).cast("bigint").alias(f"{role}_rides"))

    return most_used("pickup", "pu").join(most_used("dropoff", "do").drop("rides"), "user_id")
