"""Fixed schemas and constants shared by every job."""

from pyspark.sql import types as T

_TYPES = {"BOOLEAN": T.BooleanType(), "INT": T.IntegerType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(), "STRING": T.StringType(),
          "TIMESTAMP": T.TimestampType()}


def table_schema(columns: str) -> T.StructType:
    """A schema from ``name TYPE`` pairs; unlike Spark's own parser it needs no running session."""
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in (c.split() for c in columns.split(","))])


# The 23 raw ride fields, in the order the producer's stream schema declares them.
RIDE_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("RatecodeID", T.LongType()),
    T.StructField("VendorID", T.LongType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("generated_id", T.StringType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("platform", T.StringType()),
    T.StructField("room", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("tpep_dropoff_datetime", T.StringType()),
    T.StructField("tpep_pickup_datetime", T.StringType()),
    T.StructField("trip_distance", T.DoubleType()),
])
RIDE_FIELDS = [f.name for f in RIDE_SCHEMA.fields]

# Columns of the historical trip export and of the zone lookup.
SEED_SCHEMA = table_schema(
    "VendorID BIGINT, tpep_pickup_datetime STRING, tpep_dropoff_datetime STRING, passenger_count DOUBLE, "
    "trip_distance DOUBLE, RatecodeID DOUBLE, store_and_fwd_flag STRING, PULocationID BIGINT, DOLocationID BIGINT, "
    "payment_type BIGINT, fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, "
    "improvement_surcharge DOUBLE, total_amount DOUBLE, congestion_surcharge DOUBLE")
ZONE_SCHEMA = table_schema("LocationID INT, Borough STRING, Zone STRING, service_zone STRING")

# Landed files carry two attributes of the file besides the ride.
LANDING_FIELDS = RIDE_FIELDS + ["file_name", "landed_at"]

# Enrichment appends these three columns to the ride fields.
ENRICHMENT = ["PULocationName", "DOLocationName", "trip_duration"]
ENRICHED_FIELDS = RIDE_FIELDS + ENRICHMENT

# Integer-typed ride fields; the keyed ride table stores them as 32-bit INT.
INTEGER_FIELDS = ["user_id", "DOLocationID", "PULocationID", "RatecodeID", "VendorID",
                  "passenger_count", "payment_type"]

# Primary key of the ride table keyed by route (stored, lower-case names).
ROUTE_KEY = ["user_id", "dolocationid", "pulocationid"]

# Components that add up to a ride's total.
FARE_COMPONENTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                   "improvement_surcharge", "congestion_surcharge"]

# Tracker log: the job's index, the channel of ingest audits and the provenance stamp.
TRACKER_INDEX = "traffic_processing_tracker"
SUMMARY_CHANNEL = "summary"
INGEST_STAGE = "traffic_event_handler"
INGEST_PLATFORM = "lambda"

# Status codes of tracker events and their names.
STATUS_NAMES = {-1: "FAILED", 0: "IN_PROGRESS", 1: "SUCCESS", 2: "SKIPPED",
                3: "INTERRUPTED", 4: "TRIGGERED"}
STATUS_FAILED = -1
STATUS_SUCCESS = 1
STATUS_TRIGGERED = 4

# Known job error codes and the names logged as their trace text.
ERROR_CODE_NAMES = {113: "TRACK_REPORTER_NOT_FOUND", 107: "ERROR_LOADING_BOTO3"}

# Fields a tracker document may carry, with their types.
TRACKER_DOC_SCHEMA = T.StructType([
    T.StructField("received_at", T.StringType()),
    T.StructField("stream_id", T.StringType()),
    T.StructField("function_name", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("length", T.StringType()),
    T.StructField("alerts", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("trace_logs", T.StringType()),
    T.StructField("function_failed", T.StringType()),
    T.StructField("generated_id", T.StringType()),
])
