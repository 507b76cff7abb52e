"""The live dashboard against a table rebuilt for every landing date."""

import os
import shutil
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import Window, functions as F

from ridepulse.operators import upsert
from ridepulse.operators.dashboard import best_by_landing_day
from ridepulse.plans import rides
from ridepulse.schemas import ROUTE_KEY


def _rebuilt(spark, tables):
    """Figures per landing date, from each date's own full table."""
    landed = rides.enriched_landing(spark, tables).withColumn("landing_date", F.to_date("landed_at"))
    dates = [r[0] for r in landed.select("landing_date").distinct().collect()]
    rows = upsert.with_tie_break(upsert.conform(upsert.storable_rows(landed), ("batch_id", "landing_date")))
    rows = rows.withColumn("place", F.row_number().over(Window.orderBy(*upsert.win_order()))).select(
        "user_id", "dolocationid", "pulocationid", "landing_date", "place", "total_amount", "trip_distance",
        F.to_date("tpep_dropoff_datetime").alias("day")).collect()
    expected = {}
    for date in dates:
        table = {}
        for r in rows:
            if r.landing_date <= date and (r[:3] not in table or r.place < table[r[:3]].place):
                table[r[:3]] = r
        by_day = defaultdict(list)
        for r in table.values():
            by_day[r.day == date].append(r)
        money = lambda name: float(sum(Decimal(repr(r[name])) for r in by_day[True] if r[name] is not None).quantize(
            Decimal("0.01"), ROUND_HALF_EVEN)) if any(r[name] is not None for r in by_day[True]) else 0.0
        riders = {r.user_id for r in by_day[True]}
        expected[date] = (len(riders), money("total_amount"), money("trip_distance"),
                          len(riders - {r.user_id for r in by_day[False]}), len(by_day[True]))
    return expected


def test_rides_move_once_for_all_looks_at_a_route(spark, capsys):
    rows = spark.createDataFrame([], "user_id int, dolocationid int, pulocationid int, landing_date date, batch_id long, tpep_dropoff_datetime timestamp, "
                                     "generated_id string, pulocationname string, dolocationname string, tie_break string")
    dates = Window.partitionBy(*ROUTE_KEY).orderBy("landing_date")
    best_by_landing_day(rows).withColumn("place", F.row_number().over(dates)).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
