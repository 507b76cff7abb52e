import datetime as dt
import os

import pytest
from pyspark.sql import Window, functions as F
from ridepulse.operators import upsert
from ridepulse.plans import rides
from ridepulse.session import new_output_dir


def test_replaying_a_batch_changes_nothing(spark, data_dir):
    rows = upsert.conform(upsert.storable_rows(rides.enriched_landing(spark, f"{data_dir}/sf0.001")))
    root = new_output_dir(spark, "replay")
    batches = [r[0] for r in rows.select("batch_id").distinct().orderBy("batch_id").limit(3).collect()]
    for b in batches + batches[:1]:
        upsert.write_batch(rows.filter(F.col("batch_id") == b), root, b)
    table = upsert.resolve_by_route(upsert.read_log(spark, root))
    once = upsert.resolve_by_route(rows.filter(F.col("batch_id").isin(batches)))
    assert table.exceptAll(once).count() == 0 and once.exceptAll(table).count() == 0


def test_dashboard_laws(spark, data_dir):
    k = rides.dashboard_kpis(spark, f"{data_dir}/sf0.01").first()
    assert k.new_users <= k.total_count <= k.all_trips_count
    assert rides.ride_list(spark, f"{data_dir}/sf0.01").count() == k.all_trips_count
    assert rides.new_riders(spark, f"{data_dir}/sf0.01").count() == k.new_users


def test_batch_alerts_equal_sql_rules(spark, data_dir):
    a = rides.batch_alerts(spark, f"{data_dir}/odd").drop("datetime")
    b = rides.sql_rule_alerts(spark, f"{data_dir}/odd")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    metrics = rides.batch_metrics(spark, f"{data_dir}/odd")
    fired = a.groupBy("batch_id").count()
    bad = metrics.join(fired, "batch_id", "left").filter(F.coalesce("count", F.lit(0)) != F.col("alerts"))
    assert bad.count() == 0


def test_email_outbox_one_per_alerting_batch(spark, data_dir):
    out = rides.email_outbox(spark, f"{data_dir}/sf0.01")
    alerts = rides.batch_alerts(spark, f"{data_dir}/sf0.01").select("batch_id").distinct()
    assert out.count() == alerts.count() == out.select("batch_id").distinct().count()
    first = out.first()
    assert first.to == ["ops@example.com", "alerts@example.com"] and first.subject == "sample_message"


def test_progress_events_three_per_batch(spark, data_dir):
    ev = rides.progress_log_events(spark, f"{data_dir}/sf0.001")
    per = ev.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.collect_set("step").alias("s"))
    assert per.filter((F.col("n") != 3) | (F.size("s") != 3)).count() == 0
