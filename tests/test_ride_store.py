import datetime as dt

import pytest
from pyspark.sql import functions as F, types as T

from ridepulse.operators import ride_store, upsert
from ridepulse.operators.ride_store import RideStore
from ridepulse.plans import rides
from ridepulse.session import new_output_dir


def _same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _by_hand(rows):
    """Daily figures of (landing_date, key, batch, amount) rows, one key and date at a time."""
    table, figures = {}, []
    for day in sorted({row[0] for row in rows}):
        brought = {}
        for _, key, batch, amount in (row for row in rows if row[0] == day and row[1] is not None):
            brought[key] = max(brought.get(key, (batch, amount)), (batch, amount))
        new = len(brought.keys() - table.keys())
        table |= brought
        figures.append((day, new, len(brought) - new, len(table), round(sum(a or 0 for _, a in table.values()), 2)))
    return figures


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    return rides.enriched_landing(spark, f"{data_dir}/odd").persist()


def test_loads_in_any_order_end_in_the_same_table(spark, landed):
    store = RideStore(spark, new_output_dir(spark, "store-test"), most_newer=2)
    days = [r[0] for r in landed.select(F.to_date("landed_at")).distinct().orderBy(F.desc(F.to_date("landed_at"))).collect()]
    for number, part in enumerate([days[:1], days[1:3], days[3:], days[:1]]):
        store.load(landed, dict.fromkeys(part, str(number)))
        if number == 1:
            _same(store.table(), upsert.resolve_by_route(upsert.conform(upsert.storable_rows(landed.filter(F.to_date("landed_at").isin(days[:3]))))))
    _same(store.table(), upsert.resolve_by_route(upsert.conform(upsert.storable_rows(landed))))
    rejects = store.rejects().drop("landing_date")
    _same(rejects, upsert.rejected_rows(landed).select(*rejects.columns))
    figures = [tuple(r) for r in store.daily_figures().orderBy("landing_date").collect()]
    key = F.when(upsert.null_key_reason() == "", F.concat_ws("/", *upsert.NULL_KEY_FIELDS))
    # Zero amounts: the amount is compared below, as ties within an hour need the whole winning order.
    assert [f[:4] for f in figures] == [f[:4] for f in _by_hand([tuple(r) for r in landed.select(F.to_date("landed_at"), key, "batch_id", F.lit(0)).collect()])]
    assert figures[-1][4] == store.table().agg(F.bround(F.sum(F.col("total_amount").cast("decimal(30,8)")), 2).cast("double")).first()[0]


def test_a_failed_load_is_never_seen(spark, landed):
    store = RideStore(spark, new_output_dir(spark, "store-test"))
    [first, second] = [r[0] for r in landed.select(F.to_date("landed_at")).distinct().limit(2).collect()]
    store.load(landed, {first: "a"})
    before = store.table().collect()
    broken = landed.withColumn("user_id", F.when(F.to_date("landed_at") == second, F.raise_error(F.lit("made up for the test")).cast("int")).otherwise(F.col("user_id")))
    with pytest.raises(Exception):
        store.load(broken, {second: "b"})
    assert store.version().version == 1 and sorted(store.table().collect(), key=repr) == sorted(before, key=repr)


def test_later_runs_continue_the_table_and_sql_reads_it(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    figures = rides.lasting_ride_table(spark, tables)
    loaded = rides.stored_rides(spark, tables).version()
    _same(rides.lasting_ride_table(spark, tables), figures)
    assert rides.stored_rides(spark, tables).version() == loaded
    last = figures.orderBy(F.desc("landing_date")).first()
    assert spark.sql("SELECT count(*) FROM ride_table").first()[0] == last.table_rows == rides.ride_table_by_route(spark, tables).count()
    assert isinstance(last.landing_date, dt.date)


def test_reports_read_only_their_columns_of_the_stored_table(spark, data_dir):
    plan = rides.monthly_revenue(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<total_amount:double,tpep_dropoff_datetime:timestamp>" in plan and plan.count("FileScan") == 1


def test_a_load_deals_rows_into_small_ranges_before_it_sorts_them(spark, monkeypatch):
    """Two dates with 4,000 landings of 3,000 rides each."""
    monkeypatch.setattr("ridepulse.operators.ride_store._ROWS_PER_RANGE", 1000, raising=False)
    n = F.col("id") % 3000
    values = {"generated_id": n.cast("string"), "user_id": n.cast("int"), "PULocationID": F.lit(1), "DOLocationID": F.lit(2), "total_amount": F.col("id").cast("double")}
    fields = [*ride_store._ENRICHED[:-1], T.StructField("landed_at", T.TimestampNTZType())]
    day = F.when(F.col("id") < 4000, dt.datetime(2024, 1, 1)).otherwise(dt.datetime(2024, 1, 2)).cast("timestamp_ntz")
    landings = spark.range(8000).select(*[values.get(f.name, day if f.name == "landed_at" else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])
    store = RideStore(spark, new_output_dir(spark, "store-test"), ("generated_id",))
    store.load(upsert.with_batch_id(landings), dict.fromkeys([dt.date(2024, 1, 1), dt.date(2024, 1, 2)], "a"))
    # Few and small as they are, the rows are not put together into one task.
    assert all(len(spark.read.parquet(f"{store.root}/{folder}").inputFiles()) > 3 for folder in ("rides", "snapshots/*"))
    assert store.table().count() == 3000 and store.table().filter("pulocationid = 1 AND dolocationid = 2").count() == 3000
    # Ids from 4000 on landed last: all 3,000 keys have one.
    assert store.table().agg(F.min("total_amount")).first()[0] >= 4000
