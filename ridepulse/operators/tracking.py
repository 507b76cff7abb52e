"""Tracker log operators: index routing, feeds, counts, scans and error events.

The tracker log is a table of decoded envelopes (see ``sources.tracker``).  Storing it
partitioned by index turns the per-index reads of the dashboard into partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.codes import classify_error, status_name
from ..functions.times import log_time_text, ride_time
from ..schemas import STATUS_FAILED, STATUS_SUCCESS, STATUS_TRIGGERED, TRACKER_INDEX


def index_store(decoded: DataFrame) -> DataFrame:
    """Accepted envelopes as (message_id, index_name, event_chanel, document text)."""
    return decoded.filter("accepted").select("message_id", "index_name", "event_chanel", "document")


def write_index_store(store: DataFrame, path: str) -> None:
    """Store documents partitioned by index; a null index gets its own default partition."""
    store.write.mode("append").partitionBy("index_name").parquet(path)


def index_counts(decoded: DataFrame) -> DataFrame:
    """Accepted rows per index (null index its own group); rejects reported on the null-index row."""
    per_index = (decoded.groupBy(F.when(F.col("accepted"), F.col("index_name")).alias("index_name"),
                                 F.col("accepted"))
                 .agg(F.count(F.lit(1)).alias("n")))
    folded = per_index.groupBy("index_name").agg(
        F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)).alias("accepted"),
        F.sum(F.when(~F.col("accepted"), F.col("n")).otherwise(0)).alias("rejected"))
    return folded.select("index_name", F.col("accepted").cast("bigint"), F.col("rejected").cast("bigint"))


def room_outbox(decoded: DataFrame) -> DataFrame:
    """Live-update messages addressed to the room of each document's ride id."""
    acc = decoded.filter("accepted")
    gid = F.col("doc.generated_id")
    return acc.filter(gid.isNotNull()).select(
        "message_id", F.col("event_chanel").alias("channel"),
        F.array(gid).alias("rooms"), F.col("document").alias("payload"))


def of_index(docs: DataFrame, index: str = TRACKER_INDEX) -> DataFrame:
    return docs.filter(F.col("index_name") == F.lit(index))


def status_feed(docs: DataFrame, index: str = TRACKER_INDEX) -> DataFrame:
    """Documents of the index that carry a status: progress, alerts, errors and others; one that is no integer shows as null."""
    return of_index(docs, index).filter("has_status").select(
        "message_id", "status", "message", "stream_id", "function_name", "received_at")


def alert_feed(docs: DataFrame, index: str = TRACKER_INDEX) -> DataFrame:
    """Triggered alerts of the index: alert text and the time the alert was raised."""
    return of_index(docs, index).filter(F.col("status") == STATUS_TRIGGERED).select(
        "message_id", F.col("details").alias("alert_message"),
        ride_time(F.col("datetime")).alias("trigger_date"))


def monthly_alert_counts(docs: DataFrame, index: str = TRACKER_INDEX) -> DataFrame:
    """Triggered alerts per calendar month of their log time."""
    return (of_index(docs, index).filter(F.col("status") == STATUS_TRIGGERED)
            .groupBy(F.trunc(F.col("received_ts"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("alerts")))


def status_labels(docs: DataFrame) -> DataFrame:
    """Documents per index and status code, with the code's name."""
    return (docs.filter(F.col("status").isNotNull())
            .groupBy("index_name", "status").agg(F.count(F.lit(1)).alias("documents"))
            .select("index_name", "status", status_name(F.col("status")).alias("status_name"),
                    "documents"))


def log_scan(docs: DataFrame, index: str = TRACKER_INDEX, cap: int = 10000) -> DataFrame:
    """The newest ``cap`` documents of one index as a flat table (an ordered top-k)."""
    ordered = of_index(docs, index).orderBy(
        F.col("received_ts").desc_nulls_last(), F.col("message_id").asc(), F.col("sent_at").desc())
    return ordered.limit(cap).select(
        "message_id", "received_at", "stream_id", "function_name", "index_name", "message",
        "status", "duration", "length", "alerts", "error_code", "trace_logs", "function_failed",
        "generated_id")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per stream run: time span, progress, alerts, errors, batches and rides processed."""
    s = F.col("status")
    return (docs.filter(F.col("stream_id").isNotNull()).groupBy("stream_id").agg(
        F.min("received_ts").alias("first_received"),
        F.max("received_ts").alias("last_received"),
        F.count_if(s == STATUS_SUCCESS).alias("progress"),
        F.count_if(s == STATUS_TRIGGERED).alias("alerts"),
        F.count_if(s == STATUS_FAILED).alias("errors"),
        F.count_if(F.col("duration").isNotNull()).alias("batches"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("rides")))


def batch_time_stats(docs: DataFrame) -> DataFrame:
    """Daily statistics of batch run time and size from the batch-metrics documents."""
    m = docs.filter(F.col("duration").isNotNull()).withColumn("day", F.to_date("received_ts"))
    # The median is the smallest duration with at least half of the day's durations at or below it.
    w = Window.partitionBy("day").orderBy("duration")
    ranked = m.withColumns({"_k": F.row_number().over(w), "_n": F.count(F.lit(1)).over(Window.partitionBy("day"))})
    med = (ranked.filter(F.col("_k") == F.ceil(F.col("_n") / 2))
                 .select("day", F.col("duration").alias("median_duration")))
    stats = m.groupBy("day").agg(
        F.count(F.lit(1)).alias("batches"), F.avg("duration").alias("mean_duration"),
        F.max("duration").alias("max_duration"), F.sum("length").cast("bigint").alias("rides"))
    return stats.join(med, stats["day"].eqNullSafe(med["day"]), "left").select(
        stats["day"], "batches", "mean_duration", "max_duration", "median_duration", "rides")


def error_events(failures: DataFrame, index: str = TRACKER_INDEX) -> DataFrame:
    """Each raw job failure classified by error code as a FAILED tracker event."""
    code, trace = classify_error(F.col("error_text"))
    return failures.select(
        "failure_id", code.alias("error_code"), trace.alias("trace_logs"),
        F.col("function_name").alias("function_failed"),
        F.lit(STATUS_FAILED).cast("int").alias("status"),
        log_time_text(F.col("failed_at")).alias("received_at"),
        "stream_id", "function_name", F.lit(index).alias("index_name"))
