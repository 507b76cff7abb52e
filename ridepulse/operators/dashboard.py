"""Dashboard figures over the route-keyed ride table as it stood at the end of a day.

For a day ``as_of`` the table is rebuilt from rides whose drop-off date is on or before that
day (null dates stay), resolved by route, and split into today's rows (drop-off on ``as_of``)
and history (everything else, null dates included).

``daily_kpis`` backfills every day at once without rebuilding the table per day: a key's
winning row as of day D is the best of its per-day best rows up to D, so a running minimum of
the winning rank over a key's (at most one per day) candidate rows finds, in one pass, on
which days each key has a row dated that very day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.money import MONEY_DECIMAL, exact_sum_rounded, round_cents
from ..functions.times import batch_id
from ..schemas import ROUTE_KEY
from .upsert import conform, resolve_by_route, storable_rows, win_order, with_tie_break

DEFAULT_AS_OF = dt.date(2024, 2, 15)


def dropoff_date(col: str = "tpep_dropoff_datetime") -> Column:
    return F.to_date(F.col(col))


def table_as_of(enriched_with_batch: DataFrame, as_of: dt.date) -> DataFrame:
    """The route-keyed table as it stood at the end of ``as_of``: cut by date, then resolve."""
    day = dropoff_date()
    cut = enriched_with_batch.filter(day.isNull() | (day <= F.lit(as_of)))
    return resolve_by_route(conform(storable_rows(cut)))


def split_day(table: DataFrame, as_of: dt.date) -> DataFrame:
    """Label each row of the table 'today' or 'history' with its drop-off date."""
    day = dropoff_date()
    return table.withColumns({
        "dropoff_date": day,
        "day_class": F.when(day == F.lit(as_of), F.lit("today")).otherwise(F.lit("history")),
    })


def _per_rider(split: DataFrame) -> DataFrame:
    """One row per rider: today's rows and sums, and whether any history row exists."""
    today = F.col("day_class") == "today"
    return split.groupBy("user_id").agg(
        F.count_if(today).alias("t_rows"),
        F.count_if(~today).alias("h_rows"),
        F.sum(F.when(today, F.col("total_amount").cast(MONEY_DECIMAL))).alias("t_amount"),
        F.sum(F.when(today, F.col("trip_distance").cast(MONEY_DECIMAL))).alias("t_distance"))


def kpis(split: DataFrame) -> DataFrame:
    """One row of headline figures from a labelled table, in one pass; an empty day gives zeros.

    Rows are folded per rider first (map-side combined), so new riders need no join between
    today's and history's rider sets.
    """
    r = _per_rider(split)
    active = F.col("t_rows") > 0
    return r.agg(
        F.count_if(active).cast("bigint").alias("total_count"),
        F.coalesce(F.bround(F.sum("t_amount"), 2), F.lit(0)).cast("double").alias("total_amount"),
        F.coalesce(F.bround(F.sum("t_distance"), 2), F.lit(0)).cast("double").alias("total_distance"),
        F.count_if(active & (F.col("h_rows") == 0)).cast("bigint").alias("new_users"),
        F.coalesce(F.sum("t_rows"), F.lit(0)).cast("bigint").alias("all_trips_count"))


def new_riders(split: DataFrame) -> DataFrame:
    """Distinct riders of today's rows that appear in no history row."""
    return _per_rider(split).filter((F.col("t_rows") > 0) & (F.col("h_rows") == 0)).select("user_id")


def ride_list(split: DataFrame) -> DataFrame:
    """Today's rides as listed on the dashboard."""
    return split.filter(F.col("day_class") == "today").select(
        "user_id", round_cents(F.col("fare_amount")).alias("fare_amount"),
        round_cents(F.col("tip_amount")).alias("tip_amount"), "trip_duration",
        F.col("passenger_count").cast("int").alias("count_passenger"),
        F.col("dolocationname").alias("destination"))


def daily_kpis(enriched_with_batch: DataFrame) -> DataFrame:
    """Headline figures for every drop-off day, each as the table stood at the end of that day."""
    days = (enriched_with_batch.select(dropoff_date().alias("as_of"))
            .filter(F.col("as_of").isNotNull()).distinct())
    rows = with_tie_break(conform(storable_rows(enriched_with_batch))).withColumn("d", dropoff_date())

    # Best row per (key, day); null-dated rows form their own candidate per key.
    per_day = Window.partitionBy(*ROUTE_KEY, "d").orderBy(*win_order())
    cand = rows.withColumn("_r", F.row_number().over(per_day)).filter("_r = 1").drop("_r")

    # Rank a key's candidates by the winning order, then take the running best over days.
    by_key = Window.partitionBy(*ROUTE_KEY)
    cand = cand.withColumn("_rank", F.row_number().over(by_key.orderBy(*win_order())))
    running = by_key.orderBy(F.col("d").asc_nulls_first()) \
                    .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cand = cand.withColumn("_best", F.min("_rank").over(running))
    today = cand.filter(F.col("d").isNotNull() & (F.col("_rank") == F.col("_best")))

    first_seen = cand.groupBy(*ROUTE_KEY).agg(
        F.when(F.max(F.col("d").isNull()), F.lit(None).cast("date"))
         .otherwise(F.min("d")).alias("e"))
    return _figures_by_day(days, today, first_seen)


def _figures_by_day(days: DataFrame, today: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Headline figures for every ``as_of`` in days; a day without rows gives zeros.

    today holds each day's rows (day ``d``), first_seen the day ``e`` since when each key is in the table
    (null: always).
    """
    figures = today.groupBy(F.col("d").alias("as_of")).agg(
        F.count_distinct("user_id").alias("total_count"),
        exact_sum_rounded(F.col("total_amount")).alias("total_amount"),
        exact_sum_rounded(F.col("trip_distance")).alias("total_distance"),
        F.count(F.lit(1)).alias("all_trips_count"))

    # A rider is new on D when every key of theirs present by D has its winner dated D.
    starts = first_seen.groupBy("user_id", "e").agg(F.count(F.lit(1)).alias("n_keys"))
    today_keys = today.groupBy("user_id", "d").agg(F.count(F.lit(1)).alias("n_today"))
    events = (starts.select("user_id", F.col("e").alias("d"), "n_keys",
                            F.lit(None).cast("bigint").alias("n_today"), F.lit(0).alias("kind"))
              .unionByName(today_keys.select("user_id", "d", F.lit(0).cast("bigint").alias("n_keys"),
                                             "n_today", F.lit(1).alias("kind"))))
    cum = Window.partitionBy("user_id").orderBy(F.col("d").asc_nulls_first(), "kind") \
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("present", F.sum("n_keys").over(cum))
    new = (events.filter((F.col("kind") == 1) & (F.col("present") == F.col("n_today")))
                 .groupBy(F.col("d").alias("as_of")).agg(F.count(F.lit(1)).alias("new_users")))

    out = days.join(figures, "as_of", "left").join(new, "as_of", "left")
    return out.select(
        "as_of",
        F.coalesce("total_count", F.lit(0)).cast("bigint").alias("total_count"),
        F.coalesce("total_amount", F.lit(0.0)).cast("double").alias("total_amount"),
        F.coalesce("total_distance", F.lit(0.0)).cast("double").alias("total_distance"),
        F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
        F.coalesce("all_trips_count", F.lit(0)).cast("bigint").alias("all_trips_count"))


def best_by_landing_day(rows: DataFrame) -> DataFrame:
    """The winning row of every route key and ``landing_date``; the rows come from ``with_tie_break``.

    Rows are moved once, by route, so that figures over a route's landing dates need not move them again.
    """
    same_day = Window.partitionBy(*ROUTE_KEY, "landing_date").orderBy(*win_order())
    return rows.repartition(*ROUTE_KEY).withColumn("_place", F.row_number().over(same_day)).filter("_place = 1").drop("_place")


def landing_day_kpis(days: DataFrame, best: DataFrame) -> DataFrame:
    """Headline figures for every ``as_of`` in days, over the table of rides landed by the end of that day.

    Later landings win, so a key's best row of one landing day stands until the key's next landing day.  It
    is one of today's rows on its drop-off date, if it stands then.
    """
    by_key = Window.partitionBy(*ROUTE_KEY).orderBy("landing_date")
    stood = best.withColumns({"d": dropoff_date(), "replaced": F.lead("landing_date").over(by_key)})
    today = stood.filter((F.col("d") >= F.col("landing_date")) & (F.col("replaced").isNull() | (F.col("d") < F.col("replaced"))))
    return _figures_by_day(days, today, best.groupBy(*ROUTE_KEY).agg(F.min("landing_date").alias("e")))


def revenue_restatement(enriched_with_batch: DataFrame) -> DataFrame:
    """Each drop-off day's revenue as the route-keyed table had it at the day's close, and as it has it now.

    The best row of a key's micro-batch stands in the table until the key's next micro-batch, so one look
    at that next batch tells whether a row stood at its day's close and whether it still stands.
    """
    rows = with_tie_break(conform(storable_rows(enriched_with_batch))).withColumn("dropoff_date", dropoff_date())
    days = rows.select("dropoff_date").filter(F.col("dropoff_date").isNotNull()).distinct()
    in_batch = Window.partitionBy(*ROUTE_KEY, "batch_id").orderBy(*win_order())
    stood = rows.withColumn("_place", F.row_number().over(in_batch)).filter("_place = 1").withColumns({
        "next_batch": F.lead("batch_id").over(Window.partitionBy(*ROUTE_KEY).orderBy("batch_id")),
        "closing_batch": batch_id(F.date_add("dropoff_date", 1).cast("timestamp_ntz"))})
    current = F.col("next_batch").isNull()
    in_time = F.col("batch_id") < F.col("closing_batch")
    reported = in_time & (current | (F.col("next_batch") >= F.col("closing_batch")))
    figures = stood.filter(F.col("dropoff_date").isNotNull()).groupBy("dropoff_date").agg(
        F.count_if(reported).alias("reported_rides"),
        exact_sum_rounded(F.when(reported, F.col("total_amount"))).alias("reported_amount"),
        F.count_if(current).alias("current_rides"),
        exact_sum_rounded(F.when(current, F.col("total_amount"))).alias("current_amount"),
        F.count_if(current & ~in_time).alias("added_rides"),
        F.count_if(reported & ~current).alias("removed_rides"))
    return days.join(figures, "dropoff_date", "left").na.fill(0)
