import math

from pyspark.sql import Window, functions as F

from ridepulse.plans import rides


def test_daily_active_riders_within_tolerance(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    est = rides.approx_daily_active_riders(spark, tables)
    exact = (rides.enriched_rides(spark, tables)
             .filter(F.col("user_id").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull())
             .groupBy(F.to_date("tpep_dropoff_datetime").alias("dropoff_date"))
             .agg(F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n")))
    for r in est.join(exact, "dropoff_date").collect():
        assert abs(r.riders_estimate - r.exact) <= 0.1 * r.exact and r.rides == r.n


def test_duration_quantiles_rank_error(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    q = rides.approx_duration_quantiles(spark, tables)
    durations = (rides.enriched_rides(spark, tables)
                 .filter(F.col("trip_duration").isNotNull() & F.col("PULocationID").isNotNull())
                 .select("PULocationID", "trip_duration"))
    joined = durations.join(q, "PULocationID").groupBy("PULocationID", "rides", "p50", "p90", "p99").agg(
        *[F.avg((F.col("trip_duration") <= F.col(p)).cast("double")).alias(f"s_{p}") for p in ("p50", "p90", "p99")],
        F.count(F.lit(1)).alias("n"))
    for r in joined.collect():
        assert r.n == r.rides and r.p50 <= r.p90 <= r.p99
        for p, target in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            share = r[f"s_{p}"]
            # A value taken from the data can cover at most one extra row of ties beyond the target.
            assert share >= target - 0.01 or math.isclose(share, target, abs_tol=1.0 / r.n + 0.01)


def test_heavy_dropoff_zones(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = {r.DOLocationID: r.rides_estimate for r in rides.approx_heavy_dropoff_zones(spark, tables).collect()}
    landing = spark.read.parquet(f"{tables}/trip_landing.parquet").filter(F.col("DOLocationID").isNotNull())
    n = landing.count()
    exact = {r.DOLocationID: r["count"] for r in landing.groupBy("DOLocationID").count().collect()}
    for zid, c in exact.items():
        if c >= 0.01 * n:
            assert abs(got[zid] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert zid not in got


def test_duration_model_beats_the_median(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    scored = rides.duration_model(spark, tables).cache()
    assert scored.filter(F.col("predicted").isNull() | F.isnan("predicted")).count() == 0
    rows = rides.ride_table(spark, tables).filter(
        (F.col("trip_duration") > 0) & (F.col("trip_duration") <= 240) & F.col("trip_distance").isNotNull()
        & F.col("tpep_pickup_datetime").isNotNull())
    train = rows.filter(F.coalesce(F.to_date("tpep_dropoff_datetime") < F.lit("2024-03-01"), F.lit(False)))
    median = train.agg(F.percentile("trip_duration", 0.5)).first()[0]
    mae = scored.agg(F.avg(F.abs(F.col("predicted") - F.col("trip_duration")))).first()[0]
    base = scored.agg(F.avg(F.abs(F.lit(median) - F.col("trip_duration")))).first()[0]
    assert mae <= 0.6 * base
