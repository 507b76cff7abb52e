import datetime as dt

from pyspark.sql import functions as F

from ridepulse.functions.codes import classify_error, status_name
from ridepulse.functions.times import batch_id, duration_minutes, ride_time


def test_ride_time_accepts_only_the_strict_layout(spark):
    texts = ["2024-01-01T10:00:00", "2024-01-01 10:00:00.123456", "2024-02-30T10:00:00",
             "2024-01-01T10:00:00.1234567", "2024-01-01", "bad", "", None, "2024-1-01T10:00:00",
             "2024-01-01  10:00:00", "2024-02-29T23:59:59.5", "2024-01-01T10:00:00\n"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(ride_time(F.col("s"))).collect()]
    assert got == [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10, 0, 0, 123456), None,
                   None, None, None, None, None, None, None, dt.datetime(2024, 2, 29, 23, 59, 59, 500000), None]


def test_duration_truncates_each_time_to_the_second(spark):
    df = spark.createDataFrame([("2024-01-01 08:00:00.9", "2024-01-01 08:01:00.1"),
                                ("2024-01-01 08:10:00", "2024-01-01 08:00:00")], "a string, b string")
    got = [r[0] for r in df.select(duration_minutes(ride_time(F.col("a")), ride_time(F.col("b")))).collect()]
    assert got == [1.0, -10.0]


def test_batch_id_rounds_down_from_the_origin(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 12, 31, 23, 30),), (dt.datetime(2024, 1, 1, 0, 0),),
                                (dt.datetime(2024, 1, 1, 0, 59, 59),), (dt.datetime(2024, 1, 2, 1, 0),)],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(batch_id(F.col("t"))).collect()] == [-1, 0, 0, 25]


def test_error_classification(spark):
    texts = ["113", " 113", "107", "+107", "0113", "113.0", "-5", "20000", "boom", "", None, "113\n"]
    df = spark.createDataFrame([(t,) for t in texts], "e string")
    code, trace = classify_error(F.col("e"))
    got = [tuple(r) for r in df.select(code, trace).collect()]
    assert got == [("113", "TRACK_REPORTER_NOT_FOUND"), (" 113", "TRACK_REPORTER_NOT_FOUND"),
                   ("107", "ERROR_LOADING_BOTO3"), ("+107", "ERROR_LOADING_BOTO3"),
                   ("0113", "TRACK_REPORTER_NOT_FOUND"), ("-1", "113.0"), ("-1", "-5"), ("-1", "20000"),
                   ("-1", "boom"), ("-1", ""), ("-1", None), ("-1", "113\n")]


def test_status_names(spark):
    df = spark.createDataFrame([(c,) for c in [-1, 0, 1, 2, 3, 4, 5, None]], "s int")
    got = [r[0] for r in df.select(status_name(F.col("s"))).collect()]
    assert got == ["FAILED", "IN_PROGRESS", "SUCCESS", "SKIPPED", "INTERRUPTED", "TRIGGERED", None, None]
