import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridepulse.operators import alerts as A
from ridepulse.operators.analytics import rider_home_zones
from ridepulse.plans import rides
from ridepulse.plans.rides import _append_and_read


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backtest_of_a_standing_rule_equals_its_alerts(spark, data_dir):
    tables = f"{data_dir}/odd"
    days = rides.alert_rule_backtest(spark, tables, "hour(tpep_pickup_datetime) > 21")
    totals = days.agg(F.sum("hits"), F.sum("alerts"), F.sum("rides")).first()
    raised = rides.batch_alerts(spark, tables).filter("id = '3'").agg(F.sum("matches"), F.count("*")).first()
    assert tuple(totals)[:2] == tuple(raised) and totals[2] == rides.enriched_rides(spark, tables).count()
    assert days.filter("alerts > hits or hits > rides or alerts > 24").isEmpty()


@pytest.mark.parametrize("predicate", ["total_amount + 1", "no_such_column > 1", "batch_id > 1"])
def test_backtest_rejects_an_invalid_rule(spark, data_dir, predicate):
    with pytest.raises(Exception, match="boolean|no_such_column|batch_id"):
        rides.alert_rule_backtest(spark, f"{data_dir}/odd", predicate)


def test_home_zones_of_made_up_riders(spark):
    rows = [(1, 5, "e", 9, None), (1, 5, "e", 9, None), (1, 4, "d", 8, "h"), (2, 7, "g", None, None), (2, 6, "f", None, None),
            (2, None, None, None, None), (None, 1, "a", 1, "a")]
    table = spark.createDataFrame(rows, "user_id int, pulocationid int, pulocationname string, dolocationid int, dolocationname string")
    found = {tuple(r) for r in rider_home_zones(table).select(
        "user_id", "rides", "pickup_id", "pickup_zone", "pickup_rides", "dropoff_id", "dropoff_zone", "dropoff_rides").collect()}
    assert found == {(1, 3, 5, "e", 2, 9, None, 2), (2, 3, 6, "f", 1, None, None, 0)}


def test_an_empty_log_can_be_read_and_index_names_stay_text(spark):
    alerts = A.batch_alerts(spark.createDataFrame(
        [(1, 5.0, 1.0, "x", dt.datetime(2024, 1, 1, 9))],
        "batch_id long, total_amount double, trip_distance double, DOLocationName string, tpep_pickup_datetime timestamp"))
    events = A.alert_events(alerts, "s")
    assert _append_and_read(spark, events, "empty-log", "index_name").count() == 0
    named = spark.createDataFrame([("a", "007")], "message string, index_name string")
    assert _append_and_read(spark, named, "named-log", "index_name").first().index_name == "007"
