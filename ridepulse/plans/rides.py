"""Ride jobs: enrichment, the keyed ride tables, alert rules, dashboard figures and analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import alerts as A
from ..operators import analytics, approx, carried, dashboard, demand_shifts, forecast, model, preprocess, quality, reach, tracker_log, upsert
from ..operators.enrich import enrich
from ..operators.tracking import error_events
from ..operators.ride_store import RIDE_KEY, RideStore
from ..schemas import ROUTE_KEY
from ..session import lasting_dir, new_output_dir, tracker_log_dir
from ..sources.tables import file_state, read_landing, read_zones, zone_table as _zone_table

DEFAULT_RECIPIENTS = "ops@example.com,alerts@example.com"
DEFAULT_STREAM_ID = "batch-backfill"


def enriched_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rides with their landing time and micro-batch id."""
    landing = read_landing(spark, tables_dir)
    rides = enrich(landing, read_zones(spark, tables_dir), keep=["landed_at"])
    return upsert.with_batch_id(rides)


def enriched_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rides with zone names, parsed times and trip duration."""
    return enrich(read_landing(spark, tables_dir), read_zones(spark, tables_dir))


def zone_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup's id and name, typed."""
    return _zone_table(read_zones(spark, tables_dir))


def _rule_rides(spark: SparkSession, tables_dir: str, predicate) -> DataFrame:
    rows = enriched_landing(spark, tables_dir)
    return rows.filter(F.coalesce(predicate, F.lit(False))).drop("landed_at")


def rule_fare_anomaly_rides(spark: SparkSession, tables_dir: str, amount: float = 1000,
                            distance: float = 100) -> DataFrame:
    """Rides behind the fare-anomaly rule."""
    return _rule_rides(spark, tables_dir, A.fare_anomaly(amount, distance))


def rule_blocked_dropoff_rides(spark: SparkSession, tables_dir: str,
                               blocklist=A.DEFAULT_BLOCKLIST) -> DataFrame:
    """Rides behind the blocked-destination rule."""
    return _rule_rides(spark, tables_dir, A.blocked_dropoff(blocklist))


def rule_late_pickup_rides(spark: SparkSession, tables_dir: str, hour: int = 21) -> DataFrame:
    """Rides behind the late-pickup rule."""
    return _rule_rides(spark, tables_dir, A.late_pickup(hour))


def batch_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per (micro-batch, rule) that any ride of the batch matches."""
    return A.batch_alerts(enriched_landing(spark, tables_dir))


def sql_rule_alerts(spark: SparkSession, tables_dir: str, rules: list | None = None) -> DataFrame:
    """Alerts from rules given as SQL boolean expressions."""
    rules = rules or A.default_sql_rules()
    counts = A.rule_counts(enriched_landing(spark, tables_dir), rules)
    return A.alerts_from_counts(counts, rules, F.current_timestamp()).drop("datetime")


def alert_rule_backtest(spark: SparkSession, tables_dir: str,
                        predicate: str = "hour(tpep_pickup_datetime) >= 21") -> DataFrame:
    """Hits and would-be alerts of a candidate SQL rule per landing day, before it is switched on."""
    return A.backtest(enriched_landing(spark, tables_dir), predicate)


def batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch size, rules fired and run time."""
    rows = enriched_landing(spark, tables_dir)
    rules = A.default_rules()
    counts = A.rule_counts(rows, rules).cache()
    alerts = A.alerts_from_counts(counts, rules, F.current_timestamp())
    return A.batch_metrics(counts, alerts)


def daily_rule_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides matching each rule per drop-off day, with their share of that day's rides."""
    rows = enriched_landing(spark, tables_dir).withColumn(
        "dropoff_date", F.to_date("tpep_dropoff_datetime"))
    rules = A.default_rules()
    counts = A.rule_counts(rows, rules, group=["dropoff_date"])
    long = A.rule_rows(counts, rules, ["dropoff_date", "length"])
    return (long.filter(F.col("matches") > 0).select(
        "dropoff_date", "id", F.col("matches").alias("rides"),
        (F.col("matches") / F.col("length")).alias("share")))


def _append_and_read(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    path = new_output_dir(spark, name)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def alert_log_events(spark: SparkSession, tables_dir: str, stream_id: str = DEFAULT_STREAM_ID) -> DataFrame:
    """Raised alerts as TRIGGERED tracker events, appended to the tracker log."""
    events = A.alert_events(A.batch_alerts(enriched_landing(spark, tables_dir)), stream_id)
    log_dir = tracker_log_dir(spark, tables_dir)
    tracker_log.append(tracker_log.alerts(events), log_dir)
    return tracker_log.read(spark, log_dir, tracker_log.ALERT).select(*events.columns)


def email_outbox(spark: SparkSession, tables_dir: str, recipients: str = DEFAULT_RECIPIENTS) -> DataFrame:
    """One notification email per micro-batch with any alert, written to the outbox table."""
    out = A.email_outbox(A.batch_alerts(enriched_landing(spark, tables_dir)), recipients)
    return _append_and_read(spark, out, "email_outbox")


def progress_log_events(spark: SparkSession, tables_dir: str, stream_id: str = DEFAULT_STREAM_ID) -> DataFrame:
    """Three progress events per completed micro-batch, appended to the tracker log."""
    events = A.progress_events(enriched_landing(spark, tables_dir), stream_id)
    log_dir = tracker_log_dir(spark, tables_dir)
    tracker_log.append(tracker_log.progress(events), log_dir)
    return tracker_log.read(spark, log_dir, tracker_log.PROGRESS).filter("batch_id IS NOT NULL").select(*events.columns)


def rejected_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rides with a null key field, written to the rejects table."""
    rejects = upsert.rejected_rows(enriched_landing(spark, tables_dir)).drop("landed_at")
    return _append_and_read(spark, rejects, "rejected_rides")


def _write_ride_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the conformed batch log of storable rides and the rejects; return the log as read back."""
    rows = enriched_landing(spark, tables_dir)
    log_path = new_output_dir(spark, "ride_log")
    upsert.write_log(upsert.conform(upsert.storable_rows(rows)), log_path)
    upsert.rejected_rows(rows).drop("landed_at").write.mode("append").parquet(
        new_output_dir(spark, "rejected_rides"))
    return upsert.read_log(spark, log_path)


def ride_table_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ride table keyed by route, written and read back; the latest write wins."""
    return _append_and_read(spark, upsert.resolve_by_route(_write_ride_log(spark, tables_dir)), "ride_table_by_route")


def ride_table_by_ride(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ride table keyed by the producer's ride id, written and read back."""
    rows = enriched_landing(spark, tables_dir)
    log_path = new_output_dir(spark, "ride_log_by_ride")
    upsert.write_log(upsert.conform(rows), log_path)
    return _append_and_read(spark, upsert.resolve_by_ride(upsert.read_log(spark, log_path)), "ride_table_by_ride")


def stored_rides(spark: SparkSession, tables_dir: str, key: list[str] = ROUTE_KEY) -> RideStore:
    """The lasting ride table with one row per ``key``, after loading the landing dates that are new or have changed."""
    store = RideStore(spark, lasting_dir(spark, tables_dir, "ride_table_by_" + "_".join(key)), tuple(key))
    zones, source, now = file_state(spark, tables_dir, "taxi_zones"), file_state(spark, tables_dir, "trip_landing"), store.version()
    if now is None or now.source != f"{source}/{zones}":
        landing = read_landing(spark, tables_dir)
        found = landing.groupBy(F.to_date("landed_at").alias("day")).agg(F.count("*"), F.sum(F.xxhash64(*landing.columns) % 1_000_000_007)).collect()
        marks = {day: f"{rides}/{content}/{zones}" for day, rides, content in found}
        known = now.marks if now else {}
        store.load(enriched_landing(spark, tables_dir), {day: mark for day, mark in marks.items() if known.get(day) != mark}, f"{source}/{zones}")
    return store


def lasting_ride_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new landing dates into the stored ride table and report what each date changed in it."""
    store = stored_rides(spark, tables_dir)
    store.register()
    return store.daily_figures()


def route_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ride table keyed by route, for reports."""
    return stored_rides(spark, tables_dir).table()


def ride_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ride table keyed by ride id, for reports."""
    return stored_rides(spark, tables_dir, RIDE_KEY).table()


def ride_table_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = dashboard.DEFAULT_AS_OF) -> DataFrame:
    """The route-keyed table as it stood at the end of ``as_of``."""
    return dashboard.table_as_of(enriched_landing(spark, tables_dir), as_of)


def _split(spark, tables_dir, as_of):
    return dashboard.split_day(ride_table_as_of(spark, tables_dir, as_of), as_of)


def day_split(spark: SparkSession, tables_dir: str, as_of: dt.date = dashboard.DEFAULT_AS_OF) -> DataFrame:
    """Each row of the table as of a day labelled today or history."""
    return _split(spark, tables_dir, as_of).select("user_id", "dolocationid", "pulocationid",
                                                   "dropoff_date", "day_class")


def dashboard_kpis(spark: SparkSession, tables_dir: str, as_of: dt.date = dashboard.DEFAULT_AS_OF) -> DataFrame:
    """The dashboard's headline figures for one day."""
    return dashboard.kpis(_split(spark, tables_dir, as_of))


def new_riders(spark: SparkSession, tables_dir: str, as_of: dt.date = dashboard.DEFAULT_AS_OF) -> DataFrame:
    """Riders active on a day with no other ride in the table as it then stood."""
    return dashboard.new_riders(_split(spark, tables_dir, as_of))


def ride_list(spark: SparkSession, tables_dir: str, as_of: dt.date = dashboard.DEFAULT_AS_OF) -> DataFrame:
    """The dashboard's list of a day's rides."""
    return dashboard.ride_list(_split(spark, tables_dir, as_of))


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures for every day, each as the table stood at the end of that day."""
    return dashboard.daily_kpis(enriched_landing(spark, tables_dir))


def weekday_active_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekday_active_riders(route_table(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_revenue(route_table(spark, tables_dir))


def route_upsert_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = enriched_landing(spark, tables_dir)
    return analytics.route_upsert_losses(rows, route_table(spark, tables_dir))


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.zone_pair_flows(ride_table(spark, tables_dir))


def top_routes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return analytics.top_routes(ride_table(spark, tables_dir), k)


def zone_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.zone_revenue_rollup(ride_table(spark, tables_dir), read_zones(spark, tables_dir))


def hourly_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_zone_demand(ride_table(spark, tables_dir))


def rider_ride_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rider_ride_gaps(ride_table(spark, tables_dir))


def rider_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 60) -> DataFrame:
    return analytics.rider_sessions(ride_table(spark, tables_dir), gap_minutes)


def rider_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rider_first_seen(ride_table(spark, tables_dir))


def rider_home_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rider's most frequent pickup zone and drop-off zone."""
    return analytics.rider_home_zones(ride_table(spark, tables_dir))


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekly_retention(ride_table(spark, tables_dir))


def overlapping_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides that a rider's account took at the same time as another."""
    return carried.overlapping_rides(ride_table(spark, tables_dir))


def zone_demand_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each pickup zone's demand changed for good."""
    return demand_shifts.demand_shifts(ride_table(spark, tables_dir))


def rider_reach(spark: SparkSession, tables_dir: str, pairs: list[tuple[dt.date, dt.date, dt.date, dt.date]] | None = None) -> DataFrame:
    """Estimated riders of pairs of day ranges and riders common to both, by default for every two weeks.

    Summaries of new landing dates are stored first; the answer reads only summaries.
    """
    path = lasting_dir(spark, tables_dir, "rider_summaries")
    reach.add_summaries(enriched_landing(spark, tables_dir), path)
    summaries = reach.read_summaries(spark, path)
    if pairs is None:
        weeks = reach.weeks(summaries)
        pairs = [(*one, *other) for k, one in enumerate(weeks) for other in weeks[k + 1 :]]
    return reach.reach(summaries, pairs)


def tip_rate_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.tip_rate_by_payment(ride_table(spark, tables_dir))


def top_riders_by_month(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_riders_by_month(ride_table(spark, tables_dir), k)


def approx_daily_active_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_active_riders(enriched_rides(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_duration_quantiles(enriched_rides(spark, tables_dir))


def approx_heavy_dropoff_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_dropoff_zones(read_landing(spark, tables_dir))


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_landings(read_landing(spark, tables_dir))


def late_landings(spark: SparkSession, tables_dir: str, threshold_minutes: float = 60.0) -> DataFrame:
    return quality.late_landings(read_landing(spark, tables_dir), threshold_minutes)


def ride_field_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ride_field_quality(read_landing(spark, tables_dir), read_zones(spark, tables_dir))


def unknown_zone_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_zone_ids(read_landing(spark, tables_dir), read_zones(spark, tables_dir))


def zone_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.zone_id_conflicts(read_zones(spark, tables_dir))


def fare_component_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fare_component_mismatch(read_landing(spark, tables_dir))


def duration_model(spark: SparkSession, tables_dir: str, split: dt.date = model.DEFAULT_SPLIT) -> DataFrame:
    """Train a duration model on earlier rides, save it, and score the later rides."""
    rows = model.model_rows(ride_table(spark, tables_dir))
    train, test = model.split_by_time(rows, split)
    fitted = model.fit(train.cache())
    fitted.write().overwrite().save(new_output_dir(spark, "duration_model"))
    return model.score(fitted, test)


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's revenue as reported when the day closed beside its revenue now."""
    return dashboard.revenue_restatement(enriched_landing(spark, tables_dir))


def zone_demand_forecast(spark: SparkSession, tables_dir: str, start: dt.datetime = forecast.DEFAULT_START,
                         split: dt.datetime = forecast.DEFAULT_SPLIT, end: dt.datetime = forecast.DEFAULT_END) -> DataFrame:
    """Learn each pickup zone's hourly demand from ``start`` to ``split``, save the model, and forecast until ``end``."""
    demand = hourly_zone_demand(spark, tables_dir)
    model_dir = new_output_dir(spark, "zone_demand_model")
    forecast.fit_rates(forecast.between(demand, start, split), (split - start).days).write.parquet(model_dir)
    return forecast.forecast(spark.read.parquet(model_dir), demand, split, end)


def configured_preprocessing(spark: SparkSession, tables_dir: str, steps: list[preprocess.Step] | None = None,
                             log_dir: str | None = None, stream_id: str = DEFAULT_STREAM_ID) -> DataFrame:
    """Landed rides after an ordered list of preprocessing steps, written and read back.

    Each finished step is logged as a success; a failing one is logged by name and fails the job.
    """
    steps = preprocess.default_steps(read_zones(spark, tables_dir)) if steps is None else steps
    log_dir = log_dir or tracker_log_dir(spark, tables_dir)
    landing, out = read_landing(spark, tables_dir), new_output_dir(spark, "preprocessed_rides")
    try:
        rides = preprocess.run_steps(landing, steps)
        rides.write.parquet(out)
    except Exception as error:
        failed = error.step if isinstance(error, preprocess.StepFailed) else preprocess.failing_step(landing, steps)
        tracker_log.append(tracker_log.errors(error_events(A.failure(spark, stream_id, failed or "write", error))), log_dir)
        raise
    tracker_log.append(tracker_log.progress(A.step_events(spark, [s.name for s in steps], stream_id)), log_dir)
    return spark.read.schema(rides.schema).parquet(out)
