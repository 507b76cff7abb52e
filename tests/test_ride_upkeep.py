"""Revenue restatement, demand forecast, rider erasure and CSV loading."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ridepulse.operators import forecast, upsert
from ridepulse.plans import rides
from ridepulse.schemas import ROUTE_KEY


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restatement_equals_tables_built_for_each_day(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    found = {r.dropoff_date: r for r in rides.revenue_restatement(spark, tables).collect()}
    rows = rides.enriched_landing(spark, tables).persist()
    stored = upsert.storable_rows(rows)
    days = {r[0] for r in stored.select(F.to_date("tpep_dropoff_datetime")).distinct().collect()} - {None}
    assert set(found) == days
    assert all(r.current_rides == r.reported_rides + r.added_rides - r.removed_rides for r in found.values())

    def figures(table, day):
        on_day = table.filter(F.to_date("tpep_dropoff_datetime") == F.lit(day))
        return on_day.agg(F.count("*"), F.coalesce(F.bround(F.sum(F.col("total_amount").cast("decimal(30,8)")), 2), F.lit(0)).cast("double")).first()

    now = upsert.resolve_by_route(upsert.conform(stored)).persist()
    for day in sorted(days)[::30]:
        landed = stored.filter(F.col("landed_at") < F.lit(dt.datetime.combine(day + dt.timedelta(1), dt.time())).cast("timestamp_ntz"))
        closing = upsert.resolve_by_route(upsert.conform(landed))
        r = found[day]
        assert (r.reported_rides, r.reported_amount) == tuple(figures(closing, day))
        assert (r.current_rides, r.current_amount) == tuple(figures(now, day))


def test_reports_shuffle_only_the_columns_they_need(spark, data_dir, capsys):
    rides.zone_pair_flows(spark, f"{data_dir}/sf0.001").explain("formatted")
    plan = capsys.readouterr().out
    exchanges = [part.split("Arguments")[0] for part in plan.split("\n\n") if ") Exchange" in part]
    assert exchanges and all("mta_tax" not in part and "room" not in part for part in exchanges)


def test_forecast_is_no_worse_than_the_seasonal_mean(spark, data_dir):
    out = rides.zone_demand_forecast(spark, f"{data_dir}/sf0.01").persist()
    demand = rides.hourly_zone_demand(spark, f"{data_dir}/sf0.01")
    past = forecast.between(demand, forecast.DEFAULT_START, forecast.DEFAULT_SPLIT)
    seasonal = past.groupBy("pulocationid", F.hour("hour_start").alias("h")).agg((F.sum("rides") / 84).alias("guess"))
    both = out.withColumn("h", F.hour("hour_start")).join(seasonal, ["pulocationid", "h"], "left").na.fill(0.0, ["guess"])
    error = both.agg(F.avg((F.col("predicted") - F.col("rides")) ** 2), F.avg((F.col("guess") - F.col("rides")) ** 2)).first()
    assert error[0] <= error[1]
    assert out.count() == 168 * past.select("pulocationid").distinct().count() == out.select("hour_start", "pulocationid").distinct().count()
    actual = forecast.between(demand, forecast.DEFAULT_SPLIT, forecast.DEFAULT_END).join(past, "pulocationid", "left_semi")
    assert out.agg(F.sum("rides")).first()[0] == actual.agg(F.sum("rides")).first()[0]
