"""How many riders ranges of days reached and share, from one small stored summary per landing and drop-off date.

A summary is a theta sketch of rider ids.  Sketches of any days merge into one of their union, and two can be
intersected, so no question needs the rides again.  Landing dates that were not summarised yet, or have grown,
add rows; the rest stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..session import read_if_written

#: Entries of a sketch as a power of two: a standard error of 0.8 %, and exact up to 16,384 riders.
SKETCH_SIZE = 14
_SUMMARIES = T.StructType([T.StructField("landing_date", T.DateType()), T.StructField("rides", T.LongType()),
                           T.StructField("day", T.DateType()), T.StructField("riders", T.BinaryType())])


def add_summaries(rides: DataFrame, path: str) -> None:
    """Summarise enriched rides with ``landed_at`` for landing dates whose number of rides the summaries don't have."""
    dated = rides.withColumn("landing_date", F.to_date("landed_at"))
    sizes = dated.groupBy("landing_date").agg(F.count("*").alias("rides"))
    known = read_if_written(rides.sparkSession, path, _SUMMARIES)
    if known is not None:
        sizes = sizes.join(known.select("landing_date", "rides").distinct(), ["landing_date", "rides"], "left_anti")
    # One row per calendar date.
    lacking = {row.landing_date: row.rides for row in sizes.collect()}
    if lacking:
        sizes = rides.sparkSession.createDataFrame(list(lacking.items()), _SUMMARIES[:2])
        riders = dated.filter(F.col("landing_date").isin(list(lacking))).groupBy("landing_date", F.to_date("tpep_dropoff_datetime").alias("day")).agg(
            F.theta_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("riders"))
        riders.join(F.broadcast(sizes), "landing_date").select(*_SUMMARIES.names).coalesce(8).write.mode("append").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """day and riders, one or more sketches per drop-off date."""
    return spark.read.schema(_SUMMARIES).parquet(path).filter("day IS NOT NULL").select("day", "riders")


def weeks(summaries: DataFrame) -> list[tuple[dt.date, dt.date]]:
    """First and last day of every week (Monday to Sunday) with riders."""
    found = summaries.filter(F.theta_sketch_estimate("riders") > 0).select(F.trunc("day", "week").alias("monday")).distinct().orderBy("monday").collect()
    return [(row.monday, row.monday + dt.timedelta(days=6)) for row in found]


def reach(summaries: DataFrame, pairs: list[tuple[dt.date, dt.date, dt.date, dt.date]]) -> DataFrame:
    """Estimated riders of both ranges of each pair (first_from, first_to, second_from, second_to), and riders with a ride in both."""
    spark = summaries.sparkSession
    dates = lambda names: T.StructType([T.StructField(name, T.DateType()) for name in names])
    ranges = spark.createDataFrame(sorted({pair[k : k + 2] for pair in pairs for k in (0, 2)}), dates(["since", "until"]))
    merged = summaries.join(F.broadcast(ranges), F.col("day").between(F.col("since"), F.col("until")), "right").groupBy("since", "until").agg(
        F.theta_union_agg("riders", F.lit(SKETCH_SIZE)).alias("riders"))
    side = lambda name: merged.select(F.col("since").alias(f"{name}_from"), F.col("until").alias(f"{name}_to"), F.col("riders").alias(name))
    asked = spark.createDataFrame(pairs, dates(["first_from", "first_to", "second_from", "second_to"]))
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return asked.join(side("first"), ["first_from", "first_to"]).join(side("second"), ["second_from", "second_to"]).select(
        *asked.columns, count("first").alias("first_riders"), count("second").alias("second_riders"), count(F.theta_intersection("first", "second")).alias("shared_riders"))
