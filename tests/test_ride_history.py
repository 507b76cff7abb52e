import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ridepulse.operators import carried, demand_shifts, reach
from ridepulse.plans import rides
from ridepulse.session import new_output_dir

START = dt.datetime(2024, 1, 1)


def _overlaps(found):
    """All pairs of one rider's rides."""
    by_rider, expected = defaultdict(list), {}
    for user, ride, start, end in found:
        if None not in (user, start, end) and end > start:
            by_rider[user].append((start, ride, end))
    for mine in by_rider.values():
        for start, ride, end in mine:
            if others := sorted(o for o in mine if o[1] != ride and o[0] < end and o[2] > start):
                shared = (min(end, others[0][2]) - max(start, others[0][0])).total_seconds() / 60
                expected[ride] = (len(others), others[0][1], round(shared, 6))
    return expected


def _checked_overlaps(table):
    expected = _overlaps([tuple(r) for r in table.select("user_id", "generated_id", "tpep_pickup_datetime", "tpep_dropoff_datetime").collect()])
    assert {r.generated_id: (r.overlaps, r.partner_id, round(r.shared_minutes, 6)) for r in carried.overlapping_rides(table).collect()} == expected
    return expected


def test_overlapping_rides_equal_a_pair_search(spark, data_dir):
    rng = random.Random(4)
    made = []
    for k in range(600):
        start = START + dt.timedelta(minutes=rng.randint(0, 6000))
        made.append((rng.choice([1, 1, 2, None]), f"r{k}", start, start + dt.timedelta(minutes=rng.choice([-5, 0, 5, 10, 30, 3000 if k % 40 == 0 else 60]))))
    schema = "user_id int, generated_id string, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp"
    assert len(_checked_overlaps(spark.createDataFrame(made, schema))) > 100
    assert _checked_overlaps(rides.ride_table(spark, f"{data_dir}/odd"))


def test_overlaps_are_searched_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(carried, "_RIDES_PER_TASK", 100, raising=False)
    # Each ride begins ten minutes after the one before and lasts fifteen, across midnights too.
    start = F.timestamp_seconds(1_704_100_000 + F.col("id") * 600)
    table = spark.range(1000).select(F.lit(1).alias("user_id"), F.lpad(F.col("id").cast("string"), 4, "0").alias("generated_id"),
                                     start.alias("tpep_pickup_datetime"), (start + F.expr("INTERVAL 15 MINUTES")).alias("tpep_dropoff_datetime"))
    found = carried.overlapping_rides(table)
    assert "11), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert found.groupBy("overlaps", "shared_minutes").count().orderBy("overlaps").collect() == [(1, 5.0, 2), (2, 5.0, 998)]


def test_demand_shifts_are_found_where_planted(spark):
    days = [demand_shifts.FIRST_DAY + dt.timedelta(days=k) for k in range(91)]
    planted = {1: [4] * 91, 2: [2] * 40 + [9] * 51, 3: [1] + [0] * 90, 4: [k % 3 for k in range(91)]}
    rows = [(zone, day) for zone, counts in planted.items() for day, count in zip(days, counts) for _ in range(count)] + [(None, days[3]), (5, dt.date(2023, 12, 31))]
    table = spark.createDataFrame(rows, "pulocationid int, day date").select("pulocationid", F.col("day").cast("timestamp").alias("tpep_pickup_datetime"))
    found = {r.pulocationid: r for r in demand_shifts.demand_shifts(table).collect()}
    assert set(found) == set(planted)
    for zone, counts in planted.items():
        drifts = [(abs(91 * sum(counts[:k]) - k * sum(counts)), -k) for k in range(1, 91)]
        drift, k = max(drifts)[0], -max(drifts)[1]
        mean = sum(counts) / 91
        spread = math.sqrt(sum((c - mean) ** 2 for c in counts) / 91)
        row = found[zone]
        if drift:
            assert (row.shift_date, row.mean_before, row.mean_after) == (days[k], pytest.approx(sum(counts[:k]) / k), pytest.approx(sum(counts[k:]) / (91 - k)))
            assert row.score == pytest.approx(drift / (91 * math.sqrt(91) * spread))
        else:
            assert (row.shift_date, row.mean_before, row.mean_after, row.score) == (None, None, None, 0)
    assert [zone for zone, row in found.items() if row.shifted] == [2] and found[2].shift_date == days[40]


def test_reach_is_answered_from_summaries(spark, data_dir):
    landed = rides.enriched_landing(spark, f"{data_dir}/sf0.001").persist()
    path = new_output_dir(spark, "reach-test")
    reach.add_summaries(landed.filter("landed_at < '2024-02-01'"), path)
    first = reach.read_summaries(spark, path).count()
    for _ in range(2):
        reach.add_summaries(landed, path)
    summaries = reach.read_summaries(spark, path)
    assert 0 < first < summaries.count() <= landed.select(F.to_date("landed_at"), F.to_date("tpep_dropoff_datetime")).distinct().count()
    day = dt.date(2024, 1, 8)
    pairs = [(day, day, day, day), (day, dt.date(2024, 2, 20), dt.date(2024, 2, 1), dt.date(2024, 3, 9)), (day, day, dt.date(2030, 1, 1), dt.date(2030, 1, 2))]
    riders = landed.select("user_id", F.to_date("tpep_dropoff_datetime")).dropna().distinct().collect()
    within = lambda a, b: {user for user, at in riders if a <= at <= b}
    found = {tuple(r)[:4]: tuple(r)[4:] for r in reach.reach(summaries, pairs).collect()}
    for pair in pairs:
        one, other = within(*pair[:2]), within(*pair[2:])
        exact = (len(one), len(other), len(one & other))
        assert all(abs(a - b) <= 0.03 * b + 0.005 * len(one | other) for a, b in zip(found[pair], exact)), (found[pair], exact)
    weeks = Counter(at - dt.timedelta(days=at.weekday()) for _, at in riders)
    assert rides.rider_reach(spark, f"{data_dir}/sf0.001").count() == math.comb(len(weeks), 2)
