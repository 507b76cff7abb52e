"""Readers for the tables a deployment keeps as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from ..schemas import LANDING_FIELDS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed ride records: the 23 ride fields plus file name and landing time."""
    return read_table(spark, tables_dir, "trip_landing").select(*LANDING_FIELDS)


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full zone lookup (id, borough, zone, service zone)."""
    return read_table(spark, tables_dir, "taxi_zones")


def file_state(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A digest of a table's file names, sizes and times, which changes whenever the table is written; no content is read."""
    files = spark.read.format("binaryFile").load(f"{tables_dir.rstrip('/')}/{name}.parquet").select("path", "length", "modificationTime")
    return str(files.agg(F.sum(F.xxhash64("*") % 1_000_000_000_039)).first()[0])


def zone_table(zones: DataFrame) -> DataFrame:
    """Zone id and name, typed: LocationID INT and Zone text unchanged; repeats kept."""
    return zones.select(F.col("LocationID").cast("int").alias("LocationID"),
                        F.col("Zone").cast("string").alias("Zone"))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV files with a header line as typed columns, found by header name in any order.

    Quotes inside quoted text are doubled.  An empty field is null and ``""`` is empty text; blanks and line
    breaks inside quotes are kept.  A value that does not fit its type is an error.
    """
    # An empty field is read as the null marker, here a text that no CSV file holds, so that "" stays a text.
    text = (spark.read.option("header", True).option("nullValue", "\u0000").option("escape", '"').option("multiLine", True).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
