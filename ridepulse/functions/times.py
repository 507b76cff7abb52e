"""Time expressions: strict ride-time parsing, durations and micro-batch ids."""

from pyspark.sql import Column, functions as F

# A ride time is yyyy-MM-dd, 'T' or one blank, HH:mm:ss and an optional fraction of up to 6 digits.
RIDE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# Micro-batches are clock hours of landing time counted from this origin.
BATCH_ORIGIN = "2024-01-01 00:00:00"

# Log times are written as text with microseconds.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def ride_time(text: Column) -> Column:
    """Parse ride time text to TIMESTAMP; text outside the strict layout or the calendar gives null."""
    return F.when(text.rlike(RIDE_TIME_PATTERN), F.try_to_timestamp(text))


def duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Minutes between two times, each truncated to whole seconds first; fractional and signed."""
    return (F.unix_timestamp(dropoff) - F.unix_timestamp(pickup)) / F.lit(60.0)


def minutes_between(start: Column, end: Column) -> Column:
    """Exact fractional minutes from start to end, at microsecond precision."""
    return (F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))) / F.lit(60e6)


def batch_id(landed_at: Column) -> Column:
    """Whole hours from the batch origin to a landing time, rounded down, as BIGINT.

    Truncating to the hour first makes the difference floor rather than round toward zero,
    so a landing shortly before the origin belongs to batch -1.
    """
    origin = F.lit(BATCH_ORIGIN).cast("timestamp_ntz")
    return F.timestamp_diff("HOUR", origin, F.date_trunc("HOUR", landed_at)).cast("bigint")


def hour_start(landed_at: Column) -> Column:
    """Start of the clock hour a landing time falls in."""
    return F.date_trunc("HOUR", landed_at)


def log_time_text(ts: Column) -> Column:
    """Format a time as tracker log text 'yyyy-MM-dd HH:mm:ss.ffffff'."""
    return F.date_format(ts, LOG_TIME_FORMAT)
