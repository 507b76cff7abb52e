"""Alert rules evaluated per micro-batch, and the events, metrics and emails they produce.

All rules and the batch size come from ONE aggregate over the batch (``count_if`` per rule),
then an ``inline`` of per-rule structs turns the counts into alert rows.  Rules are data: a list of
``(id, details, predicate)`` where the predicate is a Column or an SQL boolean expression,
so new rules need no code.  A null predicate value is no match.
"""

from __future__ import annotations

import re
import traceback
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.times import log_time_text
from ..schemas import STATUS_SUCCESS, STATUS_TRIGGERED, TRACKER_INDEX

FARE_DETAILS = "Total amount > 1000 and trip distance < 100"
BLOCKED_DETAILS = "Dropoff location is in the LOCATION_BLACKLIST"
LATE_DETAILS = "Pickup datetime is higher than 9pm night"

# Zone names whose drop-offs raise the blocked-destination alert.
DEFAULT_BLOCKLIST = ("Seaport",)

ALERT_MESSAGE_PREFIX = "Alert triggered : "
EMAIL_SUBJECT = "sample_message"
EMAIL_TEXT = "Alerts triggered, please check the logging system for more details."

# The three progress events logged for every batch that completes, in step order.
PROGRESS_STEPS = ("First Pipeline executed successfully.",
                  "Data processing finished successfully.",
                  "Data inserted into the database successfully.")


def fare_anomaly(amount: float = 1000, distance: float = 100) -> Column:
    """Rule 1: total above ``amount`` over a distance below ``distance`` (both strict)."""
    return (F.col("total_amount") > F.lit(amount)) & (F.col("trip_distance") < F.lit(distance))


def blocked_dropoff(blocklist=DEFAULT_BLOCKLIST) -> Column:
    """Rule 2: drop-off zone name exactly in the blocklist (case-sensitive, untrimmed)."""
    return F.col("DOLocationName").isin(list(blocklist))


def late_pickup(hour: int = 21) -> Column:
    """Rule 3: pickup hour of day above ``hour`` (22:00 to 23:59 by default)."""
    return F.hour(F.col("tpep_pickup_datetime")) > F.lit(hour)


@dataclass(frozen=True)
class Rule:
    id: str
    details: str
    predicate: Column | str

    def column(self) -> Column:
        p = self.predicate
        return F.expr(p) if isinstance(p, str) else p


def default_rules() -> list[Rule]:
    return [Rule("1", FARE_DETAILS, fare_anomaly()),
            Rule("2", BLOCKED_DETAILS, blocked_dropoff()),
            Rule("3", LATE_DETAILS, late_pickup())]


def default_sql_rules() -> list[Rule]:
    """The default rules written as SQL boolean expressions over enriched ride columns."""
    return [Rule("1", FARE_DETAILS, "total_amount > 1000 AND trip_distance < 100"),
            Rule("2", BLOCKED_DETAILS, "DOLocationName IN ('Seaport')"),
            Rule("3", LATE_DETAILS, "hour(tpep_pickup_datetime) > 21")]


def matches(rule: Rule) -> Column:
    """True only where the predicate holds; null counts as no match."""
    return F.coalesce(rule.column(), F.lit(False))


def rule_counts(batch: DataFrame, rules: list[Rule], group: list[str] = ("batch_id",)) -> DataFrame:
    """One row per group: ``length`` (rows) and ``m_<id>`` (matching rows) per rule, one scan."""
    aggs = [F.count(F.lit(1)).alias("length")]
    aggs += [F.count_if(matches(r)).alias(f"m_{r.id}") for r in rules]
    return batch.groupBy(*group).agg(*aggs)


def rule_rows(counts: DataFrame, rules: list[Rule], group: list[str]) -> DataFrame:
    """Per-rule counts as rows (group, id, details, matches), one row per rule and group."""
    per_rule = F.array(*[F.struct(F.lit(r.id).alias("id"), F.lit(r.details).alias("details"),
                                  F.col(f"m_{r.id}").cast("bigint").alias("matches")) for r in rules])
    return counts.select(*group, F.inline(per_rule))


def alerts_from_counts(counts: DataFrame, rules: list[Rule], raised_at: Column,
                       group: list[str] = ("batch_id",)) -> DataFrame:
    """Alert rows (group, id, status, details, matches, datetime) for rules with a match."""
    return (rule_rows(counts, rules, list(group)).filter(F.col("matches") > 0)
            .select(*group, "id", F.lit("ALERT").alias("status"), "details", "matches",
                    raised_at.alias("datetime")))


def batch_alerts(batch: DataFrame, rules: list[Rule] | None = None,
                 raised_at: Column | None = None) -> DataFrame:
    """One alert per (batch, rule) that any ride of the batch matches."""
    rules = rules or default_rules()
    counts = rule_counts(batch, rules)
    return alerts_from_counts(counts, rules, raised_at if raised_at is not None else F.current_timestamp())


def alert_events(alerts: DataFrame, stream_id: str, logged_at: Column | None = None) -> DataFrame:
    """Tracker events with status TRIGGERED for raised alerts."""
    logged_at = logged_at if logged_at is not None else F.current_timestamp()
    return alerts.select(
        "batch_id", "id",
        F.concat(F.lit(ALERT_MESSAGE_PREFIX), F.col("details")).alias("message"),
        F.lit(STATUS_TRIGGERED).cast("int").alias("status"),
        "details", "datetime",
        log_time_text(logged_at).alias("received_at"),
        F.lit(stream_id).alias("stream_id"),
        F.lit(None).cast("string").alias("function_name"),
        F.lit(TRACKER_INDEX).alias("index_name"))


def email_outbox(alerts: DataFrame, recipients: str) -> DataFrame:
    """Exactly one notification email per batch with any alert; recipients split on ','."""
    to = F.split(F.lit(recipients), ",", -1)
    return (alerts.select("batch_id").distinct()
                  .select("batch_id", F.lit(EMAIL_SUBJECT).alias("subject"), to.alias("to"),
                          F.create_map(F.lit("msg"), F.lit(EMAIL_TEXT)).alias("variables")))


def batch_metrics(counts: DataFrame, alerts: DataFrame, durations: DataFrame | None = None) -> DataFrame:
    """Per batch: rows held, rules fired and run time in seconds with its log message.

    ``durations`` (batch_id, duration) carries measured run times; without it the time of
    the whole evaluation is unknown per batch and reported as 0.
    """
    fired = alerts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("alerts"))
    out = counts.select("batch_id", F.col("length").cast("bigint").alias("length")) \
                .join(fired, "batch_id", "left")
    if durations is not None:
        out = out.join(durations, "batch_id", "left")
    else:
        out = out.withColumn("duration", F.lit(0.0))
    duration = F.coalesce(F.col("duration").cast("double"), F.lit(0.0))
    return out.select("batch_id", "length",
                      F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint").alias("alerts"),
                      duration.alias("duration"),
                      F.concat(F.lit("Batch execution time: "), duration.cast("string"),
                               F.lit(" seconds")).alias("message"))


def progress_events(batches: DataFrame, stream_id: str, logged_at: Column | None = None) -> DataFrame:
    """Three SUCCESS progress events per completed batch (two enrichment steps and the store)."""
    logged_at = logged_at if logged_at is not None else F.current_timestamp()
    steps = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(m).alias("message"))
                      for i, m in enumerate(PROGRESS_STEPS)])
    return (batches.select("batch_id").distinct()
            .select("batch_id", F.inline(steps))
            .select("batch_id", F.col("step").cast("int").alias("step"), "message",
                    F.lit(STATUS_SUCCESS).cast("int").alias("status"),
                    log_time_text(logged_at).alias("received_at"),
                    F.lit(stream_id).alias("stream_id"),
                    F.lit(None).cast("string").alias("function_name"),
                    F.lit(TRACKER_INDEX).alias("index_name")))


def backtest(rides: DataFrame, predicate: str) -> DataFrame:
    """Per landing day: enriched rides, those that match ``predicate``, and micro-batches with a match.

    ``rides`` carries ``landed_at`` and ``batch_id``; the predicate may name only enriched ride
    columns and must be boolean, else it is an error.
    """
    kind = rides.drop("landed_at", "batch_id").select(F.expr(predicate).alias("hit")).schema["hit"].dataType
    if kind.typeName() != "boolean":
        raise ValueError(f"an alert rule must be boolean, not {kind.typeName()}: {predicate}")
    batches = rides.groupBy(F.to_date("landed_at").alias("landing_date"), "batch_id").agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(F.coalesce(F.expr(predicate), F.lit(False))).alias("hits"))
    return batches.groupBy("landing_date").agg(
        F.sum("rides").alias("rides"), F.sum("hits").alias("hits"), F.count_if(F.col("hits") > 0).alias("alerts"))


def step_events(spark: SparkSession, steps: list[str], stream_id: str) -> DataFrame:
    """One SUCCESS progress event per finished preprocessing step."""
    rows = [(i, f"Preprocessing step {name} finished successfully.") for i, name in enumerate(steps, 1)]
    return spark.createDataFrame(rows, "step INT, message STRING").withColumns({
        "batch_id": F.lit(None).cast("bigint"), "status": F.lit(STATUS_SUCCESS), "stream_id": F.lit(stream_id),
        "received_at": log_time_text(F.current_timestamp())})


def failure(spark: SparkSession, stream_id: str, function: str, error: Exception, batch: str = "") -> DataFrame:
    """A raised error as a raw job failure: its code if its text is one, else the whole trace."""
    text = str(error) if re.fullmatch(r" *[+-]?\d+ *", str(error)) else "".join(traceback.format_exception(error))
    return spark.createDataFrame([(f"{stream_id}/{function}/{batch}", stream_id, function, text)],
                                 "failure_id STRING, stream_id STRING, function_name STRING, error_text STRING"
                                 ).withColumn("failed_at", F.current_timestamp())
