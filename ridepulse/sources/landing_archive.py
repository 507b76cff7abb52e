"""A dated archive of landed rides: few large Parquet files in place of many one-ride files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.rows import row_hash
from ..schemas import LANDING_FIELDS
from ..session import read_if_written


def _fingerprints(rides: DataFrame) -> DataFrame:
    """Per landing date the number of rides and the sum of their hashes, which ignores order but not repeats."""
    return rides.groupBy(F.to_date("landed_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("rides"), F.sum(row_hash(LANDING_FIELDS).cast("decimal(38,0)")).alias("hashes"))


def archive_landings(landing: DataFrame, archive_dir: str) -> None:
    """Add the landed rides that the archive lacks, repeats counted, then check the archive against them.

    Rows already there are never rewritten.  ``landing`` holds everything landed so far.
    """
    spark, rides = landing.sparkSession, landing.select(*LANDING_FIELDS)
    archived = read_if_written(spark, archive_dir, rides.schema)
    new = rides if archived is None else rides.exceptAll(archived)
    # Rebalancing gives each date few files, and splits a date too large for one task.
    (new.withColumn("landing_date", F.to_date("landed_at")).hint("rebalance", "landing_date")
        .write.mode("append").partitionBy("landing_date").parquet(archive_dir))
    differing = _fingerprints(rides).exceptAll(_fingerprints(read_archive(spark, archive_dir, rides)))
    if not differing.isEmpty():
        raise RuntimeError(f"the archive at {archive_dir} differs from the landed rides")


def read_archive(spark: SparkSession, archive_dir: str, like: DataFrame) -> DataFrame:
    """Archived rides with the columns and types of ``like``."""
    return spark.read.schema(like.schema).parquet(archive_dir).select(*like.columns)


def archive_summary(archive: DataFrame) -> DataFrame:
    """Per landing date its source files, rides, landing span and archive files."""
    return archive.groupBy(F.to_date("landed_at").alias("landing_date")).agg(
        F.count_distinct("file_name").alias("source_files"), F.count(F.lit(1)).alias("rides"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"),
        F.count_distinct("_metadata.file_path").alias("archive_files"))
