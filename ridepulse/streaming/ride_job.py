"""The streaming ride job: watch the landing folder, enrich each micro-batch, upsert the ride
table, raise alerts and log progress, metrics and errors.

Each trigger is handled by ``foreachBatch``.  Rows carry the micro-batch id of their
landing hour, so alerts and upsert order are the same however many landing hours one trigger
picks up.  A landing hour that spans several triggers is reported again by each, with the counts of
all of them; ``latest_outputs`` reads the last report.  Every table has a folder
per epoch, which a replay of the epoch replaces, and the tracker log takes only events that it lacks, so a
restart on the same checkpoint adds nothing twice.  The
batch is persisted once, all rules and the batch size come from one aggregate, and the
persisted batch is released when the epoch ends.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators import alerts as A
from ..operators import tracker_log, upsert
from ..operators.enrich import enrich, role_lookups
from ..operators.preprocess import Step, StepFailed, run_steps
from ..operators.tracking import error_events


@dataclass
class RideStreamOutputs:
    """Folders the job writes, one per table; each but the tracker log holds ``epoch=N`` sub-folders.

    ``log_dir`` names a tracker log shared with other jobs.
    """
    root: str
    log_dir: str | None = None

    @property
    def rides(self) -> str: return f"{self.root}/ride_log"
    @property
    def rejects(self) -> str: return f"{self.root}/rejected_rides"
    @property
    def counts(self) -> str: return f"{self.root}/batch_counts"
    @property
    def alerts(self) -> str: return f"{self.root}/alerts"
    @property
    def tracker(self) -> str: return self.log_dir or f"{self.root}/tracker_log"
    @property
    def emails(self) -> str: return f"{self.root}/email_outbox"
    @property
    def metrics(self) -> str: return f"{self.root}/batch_metrics"
    @property
    def checkpoint(self) -> str: return f"{self.root}/_checkpoint"


@dataclass
class RideStreamJob:
    zones: DataFrame
    outputs: RideStreamOutputs
    stream_id: str
    recipients: str
    rules: list = field(default_factory=A.default_rules)
    steps: list[Step] | None = None  # preprocessing before rules and storage; its rows keep landed_at

    def __post_init__(self):
        lookups = role_lookups(self.zones)
        if self.steps is None:
            self.steps = [Step("enrich", lambda rides: enrich(rides, self.zones, ["landed_at"], lookups))]

    def _write(self, df: DataFrame, root: str, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/epoch={epoch}")

    def process(self, batch: DataFrame, epoch: int) -> None:
        started = time.time()
        try:
            rows = upsert.with_batch_id(run_steps(batch, self.steps)).drop("landed_at").persist()
        except Exception as err:
            self._log_error(batch.sparkSession, epoch, err)
            raise
        try:
            logged_at = F.current_timestamp()
            self._write(upsert.conform(upsert.storable_rows(rows)), self.outputs.rides, epoch)
            self._write(upsert.rejected_rows(rows), self.outputs.rejects, epoch)
            counts = self._counts_so_far(rows, epoch, started).persist()
            alerts = A.alerts_from_counts(counts, self.rules, logged_at).persist()
            self._write(alerts, self.outputs.alerts, epoch)
            self._write(A.email_outbox(alerts, self.recipients), self.outputs.emails, epoch)
            progress = A.progress_events(counts, self.stream_id, logged_at)
            events = A.alert_events(alerts, self.stream_id, logged_at)
            metrics = A.batch_metrics(counts, alerts, counts.select("batch_id", "duration"))
            self._write(metrics, self.outputs.metrics, epoch)
            log = (tracker_log.progress(progress).unionByName(tracker_log.alerts(events))
                   .unionByName(tracker_log.metrics(metrics, self.stream_id)))
            tracker_log.append(log, self.outputs.tracker)
            counts.unpersist()
            alerts.unpersist()
        except Exception as err:
            self._log_error(batch.sparkSession, epoch, err)
            raise
        finally:
            rows.unpersist()

    def _counts_so_far(self, rows: DataFrame, epoch: int, started: float) -> DataFrame:
        """Rule counts and run time of the epoch's landing hours, earlier epochs included.

        The trigger's run time is shared among its landing hours by their number of rides.
        """
        now = A.rule_counts(rows, self.rules)
        share = F.col("length") / F.sum("length").over(Window.partitionBy(F.lit(0)))
        self._write(now.withColumn("duration", F.lit(time.time() - started) * share), self.outputs.counts, epoch)
        log = rows.sparkSession.read.parquet(self.outputs.counts).filter(F.col("epoch") <= epoch)
        touched = log.filter(F.col("epoch") == epoch).select("batch_id")
        figures = [c for c in log.columns if c not in ("batch_id", "epoch")]
        return log.join(touched, "batch_id", "left_semi").groupBy("batch_id").agg(*[F.sum(c).alias(c) for c in figures])

    def _log_error(self, spark: SparkSession, epoch: int, err: Exception) -> None:
        """Log one FAILED event for the epoch; the error is then raised so the batch is replayed."""
        failed = err.step if isinstance(err, StepFailed) else "process"
        failure = A.failure(spark, self.stream_id, failed, err, f"epoch={epoch}")
        tracker_log.append(tracker_log.errors(error_events(failure)), self.outputs.tracker)

    def start(self, stream: DataFrame, available_now: bool = True):
        writer = (stream.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.outputs.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


def read_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Read one of the job's tables back (all epochs)."""
    return spark.read.parquet(root).drop("epoch")


def latest_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Read alerts, emails, metrics or log events back: the last report of each landing hour."""
    last = F.max("epoch").over(Window.partitionBy("batch_id"))
    return spark.read.parquet(root).withColumn("_last", last).filter("epoch = _last").drop("epoch", "_last")
