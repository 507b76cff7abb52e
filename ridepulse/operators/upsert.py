"""The keyed ride table: an append-only batch log resolved to the latest row per key.

Parquet has no MERGE, so every stream micro-batch writes its conformed rows (with their
landing-hour ``batch_id``) into its own ``epoch=N`` folder, which makes replaying a batch
idempotent; a backfill writes one dataset that a rerun replaces.  Readers resolve the log to one row per key: the highest batch, then the latest
drop-off (nulls last), then the highest ride id (nulls last), then the lowest pickup and
drop-off zone names (nulls last).  Resolution uses ``row_number() == 1``, which Spark plans
with a partial WindowGroupLimit before the shuffle, so a hot key is cut down map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.times import batch_id
from ..schemas import ENRICHED_FIELDS, INTEGER_FIELDS, ROUTE_KEY

NULL_KEY_FIELDS = ["user_id", "PULocationID", "DOLocationID"]

# Stored columns that break ties which the winning order leaves: as they are, and in millionths.
TIE_BREAK = ["user_id", "dolocationid", "pulocationid", "ratecodeid", "vendorid", "passenger_count", "payment_type",
             "platform", "room", "stage", "store_and_fwd_flag"]
TIE_BREAK_AMOUNTS = ["congestion_surcharge", "extra", "fare_amount", "improvement_surcharge", "mta_tax", "tip_amount",
                     "tolls_amount", "total_amount", "trip_distance"]


def with_tie_break(rows: DataFrame) -> DataFrame:
    """Add ``tie_break``, a digest of the columns that the winning order leaves out.

    It makes resolution deterministic between rows that agree on the whole winning order, and lets a
    report shuffle and sort the digest instead of every column.  Any SQL engine computes the same digest.
    """
    parts = [F.col(c) for c in TIE_BREAK] + [F.unix_micros("tpep_pickup_datetime")]
    parts += [F.floor(F.col(c) * 1_000_000 + 0.5) for c in TIE_BREAK_AMOUNTS]
    return rows.withColumn("tie_break", F.md5(F.concat_ws(",", *[F.coalesce(p.cast("string"), F.lit("?")) for p in parts])))


def win_order() -> list:
    """Winning order among rows that share a key; the rows come from ``with_tie_break``."""
    return [F.col("batch_id").desc_nulls_last(),
            F.col("tpep_dropoff_datetime").desc_nulls_last(),
            F.col("generated_id").desc_nulls_last(),
            F.col("pulocationname").asc_nulls_last(),
            F.col("dolocationname").asc_nulls_last(),
            F.col("tie_break")]


def with_batch_id(df: DataFrame, landed_at: str = "landed_at") -> DataFrame:
    """Add the micro-batch id (landing clock hour counted from the origin)."""
    return df.withColumn("batch_id", batch_id(F.col(landed_at)))


def null_key_reason() -> F.Column:
    """The null key fields in the order user_id, PULocationID, DOLocationID, joined by ','."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in NULL_KEY_FIELDS])


def rejected_rows(enriched: DataFrame) -> DataFrame:
    """Enriched rows that cannot be stored because a primary-key field is null, with the reason."""
    cond = F.col("user_id").isNull() | F.col("PULocationID").isNull() | F.col("DOLocationID").isNull()
    return enriched.filter(cond).withColumn("reason", null_key_reason())


def storable_rows(enriched: DataFrame) -> DataFrame:
    """Enriched rows whose key fields are all present."""
    return enriched.filter(F.col("user_id").isNotNull() & F.col("PULocationID").isNotNull()
                           & F.col("DOLocationID").isNotNull())


def conform(enriched: DataFrame, extra: list[str] | tuple = ("batch_id",)) -> DataFrame:
    """Storage conformance: lower-case names, integer fields as INT (out of range gives null)."""
    cols = []
    for c in ENRICHED_FIELDS:
        col = F.col(c)
        if c in INTEGER_FIELDS:
            col = col.try_cast("int")
        cols.append(col.alias(c.lower()))
    return enriched.select(*cols, *extra)


def latest_per_key(log: DataFrame, key: list[str]) -> DataFrame:
    """One row per key from the conformed batch log, chosen by the table's winning order."""
    w = Window.partitionBy(*key).orderBy(*win_order())
    stored = [c.lower() for c in ENRICHED_FIELDS]
    return (with_tie_break(log).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
               .select(*stored))


def resolve_by_route(log: DataFrame) -> DataFrame:
    """The ride table keyed by the rider's route (user, drop-off zone id, pickup zone id)."""
    return latest_per_key(log, ROUTE_KEY)


def resolve_by_ride(log: DataFrame) -> DataFrame:
    """The ride table keyed by the producer's ride id; rows without an id are left out."""
    return latest_per_key(log.filter(F.col("generated_id").isNotNull()), ["generated_id"])


def write_log(conformed: DataFrame, path: str) -> None:
    """Write a whole backfill of conformed rows (carrying ``batch_id``); rerunning replaces it."""
    conformed.write.mode("overwrite").parquet(path)


def write_batch(conformed: DataFrame, log_root: str, batch: int) -> None:
    """Write one micro-batch's conformed rows into its own folder; a replay replaces only it."""
    conformed.write.mode("overwrite").parquet(f"{log_root}/epoch={batch}")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a ride log back (a backfill, or the per-epoch folders a stream wrote)."""
    return spark.read.parquet(path)
