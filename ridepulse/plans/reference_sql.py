"""Reference SQL for the deterministic ride and tracker jobs, written for DuckDB over the same
tables registered as views under their names.  Tests compare each job with its SQL; the SQL
states the result declaratively, without the job's execution strategy."""

# Ride times: strict layout, then a calendar-checked cast.
_RIDE_TIME = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
              "THEN TRY_CAST({c} AS TIMESTAMP) END")

ENRICHED_ROWS = f"""
WITH z AS (SELECT CAST(LocationID AS BIGINT) AS id, Zone FROM taxi_zones),
t AS (
  SELECT l.*, {_RIDE_TIME.format(c='l.tpep_pickup_datetime')} AS pu_ts,
         {_RIDE_TIME.format(c='l.tpep_dropoff_datetime')} AS do_ts
  FROM trip_landing l
),
enriched AS (
  SELECT t.user_id, t.DOLocationID, t.PULocationID, t.RatecodeID, t.VendorID, t.congestion_surcharge,
         t.extra, t.fare_amount, t.generated_id, t.improvement_surcharge, t.mta_tax, t.passenger_count,
         t.payment_type, t.platform, t.room, t.stage, t.store_and_fwd_flag, t.tip_amount, t.tolls_amount,
         t.total_amount, t.do_ts AS tpep_dropoff_datetime, t.pu_ts AS tpep_pickup_datetime,
         t.trip_distance, pz.Zone AS PULocationName, dz.Zone AS DOLocationName,
         date_diff('second', t.pu_ts, t.do_ts) / 60.0 AS trip_duration,
         date_diff('hour', TIMESTAMP '2024-01-01 00:00:00', date_trunc('hour', t.landed_at)) AS batch_id
  FROM t LEFT JOIN z pz ON t.PULocationID = pz.id LEFT JOIN z dz ON t.DOLocationID = dz.id
)"""

ENRICHED_RIDES_SQL = ENRICHED_ROWS + """
SELECT * EXCLUDE (batch_id) FROM enriched"""

# One text over the columns that the winning order leaves out; amounts and distances count in millionths.
_TIE_BREAK = ", ".join(
    [f"coalesce(CAST({c} AS VARCHAR), '?')" for c in (
        "user_id", "dolocationid", "pulocationid", "ratecodeid", "vendorid", "passenger_count", "payment_type",
        "platform", "room", "stage", "store_and_fwd_flag", "epoch_us(tpep_pickup_datetime)")]
    + [f"coalesce(CAST(TRY_CAST(floor({c} * 1000000 + 0.5) AS BIGINT) AS VARCHAR), '?')" for c in (
        "congestion_surcharge", "extra", "fare_amount", "improvement_surcharge", "mta_tax", "tip_amount",
        "tolls_amount", "total_amount", "trip_distance")])

_CONFORMED = """,
typed AS (
  SELECT TRY_CAST(user_id AS INT) AS user_id, TRY_CAST(DOLocationID AS INT) AS dolocationid,
         TRY_CAST(PULocationID AS INT) AS pulocationid, TRY_CAST(RatecodeID AS INT) AS ratecodeid,
         TRY_CAST(VendorID AS INT) AS vendorid, congestion_surcharge, extra, fare_amount, generated_id,
         improvement_surcharge, mta_tax, TRY_CAST(passenger_count AS INT) AS passenger_count,
         TRY_CAST(payment_type AS INT) AS payment_type, platform, room, stage, store_and_fwd_flag,
         tip_amount, tolls_amount, total_amount, tpep_dropoff_datetime, tpep_pickup_datetime,
         trip_distance, PULocationName AS pulocationname, DOLocationName AS dolocationname,
         trip_duration, batch_id
  FROM enriched {where}
),
conformed AS (SELECT *, md5(concat_ws(',', """ + _TIE_BREAK + """)) AS tie_break FROM typed)"""

_WIN_ORDER = ("batch_id DESC, tpep_dropoff_datetime DESC NULLS LAST, generated_id DESC NULLS LAST, "
              "pulocationname ASC NULLS LAST, dolocationname ASC NULLS LAST, tie_break")

_WIN_ORDER_C = ", ".join("c." + x.strip() for x in _WIN_ORDER.split(","))

_STORED = ("user_id, dolocationid, pulocationid, ratecodeid, vendorid, congestion_surcharge, extra, "
           "fare_amount, generated_id, improvement_surcharge, mta_tax, passenger_count, payment_type, "
           "platform, room, stage, store_and_fwd_flag, tip_amount, tolls_amount, total_amount, "
           "tpep_dropoff_datetime, tpep_pickup_datetime, trip_distance, pulocationname, dolocationname, "
           "trip_duration")

_NOT_NULL_KEY = "WHERE user_id IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL"

ROUTE_TABLE_ROWS = ENRICHED_ROWS + _CONFORMED.format(where=_NOT_NULL_KEY) + f""",
route_table AS (
  SELECT {_STORED} FROM conformed
  QUALIFY row_number() OVER (PARTITION BY user_id, dolocationid, pulocationid ORDER BY {_WIN_ORDER}) = 1
)"""

RIDE_TABLE_ROWS = ENRICHED_ROWS + _CONFORMED.format(where="WHERE generated_id IS NOT NULL") + f""",
ride_table AS (
  SELECT {_STORED} FROM conformed
  QUALIFY row_number() OVER (PARTITION BY generated_id ORDER BY {_WIN_ORDER}) = 1
)"""

RIDE_TABLE_BY_ROUTE_SQL = ROUTE_TABLE_ROWS + "\nSELECT * FROM route_table"
RIDE_TABLE_BY_RIDE_SQL = RIDE_TABLE_ROWS + "\nSELECT * FROM ride_table"

# The route table as it stood at the end of 2024-02-15.
AS_OF_TABLE_ROWS = ENRICHED_ROWS + _CONFORMED.format(
    where=_NOT_NULL_KEY + " AND (tpep_dropoff_datetime IS NULL OR CAST(tpep_dropoff_datetime AS DATE) <= DATE '2024-02-15')"
) + f""",
as_of AS (
  SELECT {_STORED}, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date,
         CASE WHEN CAST(tpep_dropoff_datetime AS DATE) = DATE '2024-02-15' THEN 'today' ELSE 'history' END AS day_class
  FROM conformed
  QUALIFY row_number() OVER (PARTITION BY user_id, dolocationid, pulocationid ORDER BY {_WIN_ORDER}) = 1
)"""

DASHBOARD_KPIS_SQL = AS_OF_TABLE_ROWS + """
SELECT (SELECT count(DISTINCT user_id) FROM as_of WHERE day_class = 'today') AS total_count,
       (SELECT CAST(coalesce(round_even(sum(CAST(total_amount AS DECIMAL(30,8))), 2), 0) AS DOUBLE) FROM as_of WHERE day_class = 'today') AS total_amount,
       (SELECT CAST(coalesce(round_even(sum(CAST(trip_distance AS DECIMAL(30,8))), 2), 0) AS DOUBLE) FROM as_of WHERE day_class = 'today') AS total_distance,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM as_of WHERE day_class = 'today'
                              EXCEPT SELECT DISTINCT user_id FROM as_of WHERE day_class = 'history')) AS new_users,
       (SELECT count(*) FROM as_of WHERE day_class = 'today') AS all_trips_count"""

NEW_RIDERS_SQL = AS_OF_TABLE_ROWS + """
SELECT DISTINCT user_id FROM as_of WHERE day_class = 'today'
EXCEPT SELECT DISTINCT user_id FROM as_of WHERE day_class = 'history'"""

RIDE_LIST_SQL = AS_OF_TABLE_ROWS + """
SELECT user_id, CAST(round_even(CAST(fare_amount AS DECIMAL(30,8)), 2) AS DOUBLE) AS fare_amount,
       CAST(round_even(CAST(tip_amount AS DECIMAL(30,8)), 2) AS DOUBLE) AS tip_amount, trip_duration,
       passenger_count AS count_passenger, dolocationname AS destination
FROM as_of WHERE day_class = 'today'"""

DAY_SPLIT_SQL = AS_OF_TABLE_ROWS + """
SELECT user_id, dolocationid, pulocationid, dropoff_date, day_class FROM as_of"""

# Every drop-off day, each with the table rebuilt as of that day (brute force over days).
DAILY_KPIS_SQL = ENRICHED_ROWS + _CONFORMED.format(where=_NOT_NULL_KEY) + f""",
days AS (SELECT DISTINCT CAST(tpep_dropoff_datetime AS DATE) AS as_of FROM enriched
         WHERE tpep_dropoff_datetime IS NOT NULL),
tbl AS (
  SELECT d.as_of, c.*, CAST(c.tpep_dropoff_datetime AS DATE) AS dd
  FROM days d JOIN conformed c
    ON c.tpep_dropoff_datetime IS NULL OR CAST(c.tpep_dropoff_datetime AS DATE) <= d.as_of
  QUALIFY row_number() OVER (PARTITION BY d.as_of, c.user_id, c.dolocationid, c.pulocationid ORDER BY {_WIN_ORDER_C}) = 1
),
today AS (SELECT * FROM tbl WHERE dd = as_of),
hist AS (SELECT DISTINCT as_of, user_id FROM tbl WHERE dd IS NULL OR dd <> as_of),
figs AS (
  SELECT as_of, count(DISTINCT user_id) AS total_count,
         CAST(round_even(sum(CAST(total_amount AS DECIMAL(30,8))), 2) AS DOUBLE) AS total_amount,
         CAST(round_even(sum(CAST(trip_distance AS DECIMAL(30,8))), 2) AS DOUBLE) AS total_distance,
         count(*) AS all_trips_count
  FROM today GROUP BY as_of
),
newu AS (
  SELECT as_of, count(*) AS new_users FROM (
    SELECT DISTINCT as_of, user_id FROM today
    EXCEPT SELECT as_of, user_id FROM hist) GROUP BY as_of
)
SELECT d.as_of, coalesce(f.total_count, 0) AS total_count, coalesce(f.total_amount, 0) AS total_amount,
       coalesce(f.total_distance, 0) AS total_distance, coalesce(n.new_users, 0) AS new_users,
       coalesce(f.all_trips_count, 0) AS all_trips_count
FROM days d LEFT JOIN figs f USING (as_of) LEFT JOIN newu n USING (as_of)"""

_RULES = """,
rules AS (
  SELECT *, coalesce(total_amount > 1000 AND trip_distance < 100, false) AS r1,
         coalesce(DOLocationName = 'Seaport', false) AS r2,
         coalesce(hour(tpep_pickup_datetime) > 21, false) AS r3
  FROM enriched
)"""

SQL_RULE_ALERTS_SQL = ENRICHED_ROWS + _RULES + """
SELECT batch_id, id, 'ALERT' AS status, details, matches FROM (
  SELECT batch_id, '1' AS id, 'Total amount > 1000 and trip distance < 100' AS details, count_if(r1) AS matches FROM rules GROUP BY batch_id
  UNION ALL
  SELECT batch_id, '2', 'Dropoff location is in the LOCATION_BLACKLIST', count_if(r2) FROM rules GROUP BY batch_id
  UNION ALL
  SELECT batch_id, '3', 'Pickup datetime is higher than 9pm night', count_if(r3) FROM rules GROUP BY batch_id
) WHERE matches > 0"""

DAILY_RULE_MATCHES_SQL = ENRICHED_ROWS + _RULES + """
SELECT dropoff_date, id, rides, rides / n AS share FROM (
  SELECT CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date, count(*) AS n,
         count_if(r1) AS m1, count_if(r2) AS m2, count_if(r3) AS m3
  FROM rules GROUP BY 1
) UNPIVOT (rides FOR id IN (m1 AS '1', m2 AS '2', m3 AS '3')) WHERE rides > 0"""

REJECTED_RIDES_SQL = ENRICHED_ROWS + """
SELECT *, concat_ws(',', CASE WHEN user_id IS NULL THEN 'user_id' END,
                         CASE WHEN PULocationID IS NULL THEN 'PULocationID' END,
                         CASE WHEN DOLocationID IS NULL THEN 'DOLocationID' END) AS reason
FROM enriched WHERE user_id IS NULL OR PULocationID IS NULL OR DOLocationID IS NULL"""

ZONE_PAIR_FLOWS_SQL = RIDE_TABLE_ROWS + """
SELECT pulocationname, dolocationname, count(*) AS rides,
       CAST(coalesce(round_even(sum(CAST(total_amount AS DECIMAL(30,8))), 2), 0) AS DOUBLE) AS revenue,
       avg(trip_duration) AS mean_duration
FROM ride_table GROUP BY ALL"""

RIDER_FIRST_SEEN_SQL = RIDE_TABLE_ROWS + """
SELECT user_id, min(CAST(tpep_dropoff_datetime AS DATE)) AS first_date,
       max(CAST(tpep_dropoff_datetime AS DATE)) AS last_date, count(*) AS rides,
       count(DISTINCT CAST(tpep_dropoff_datetime AS DATE)) AS active_days,
       CAST(coalesce(round_even(sum(CAST(total_amount AS DECIMAL(30,8))), 2), 0) AS DOUBLE) AS spend
FROM ride_table WHERE tpep_dropoff_datetime IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id"""

RIDER_RIDE_GAPS_SQL = RIDE_TABLE_ROWS + """
SELECT generated_id, user_id, tpep_pickup_datetime AS pickup_at,
       lag(generated_id) OVER w AS prev_generated_id, lag(tpep_dropoff_datetime) OVER w AS prev_dropoff,
       epoch_us(tpep_pickup_datetime) / 60e6 - epoch_us(lag(tpep_dropoff_datetime) OVER w) / 60e6 AS gap_minutes
FROM ride_table WHERE tpep_pickup_datetime IS NOT NULL AND user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY tpep_pickup_datetime, generated_id)"""

RIDER_SESSIONS_SQL = RIDE_TABLE_ROWS + """,
s AS (
  SELECT *, CASE WHEN lag(tpep_pickup_datetime) OVER w IS NOT NULL
                  AND tpep_pickup_datetime > lag(tpep_pickup_datetime) OVER w + INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS brk
  FROM ride_table WHERE tpep_pickup_datetime IS NOT NULL AND user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY tpep_pickup_datetime, generated_id)
),
n AS (SELECT *, 1 + sum(brk) OVER (PARTITION BY user_id ORDER BY tpep_pickup_datetime, generated_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM s)
SELECT user_id, CAST(session_no AS INT) AS session_no, min(tpep_pickup_datetime) AS session_start,
       max(tpep_dropoff_datetime) AS session_end, count(*) AS rides
FROM n GROUP BY user_id, session_no"""

WEEKLY_RETENTION_SQL = RIDE_TABLE_ROWS + """,
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', tpep_dropoff_datetime) AS DATE) AS week
      FROM ride_table WHERE tpep_dropoff_datetime IS NOT NULL AND user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.week) / 7 AS INT) AS week_offset,
       count(*) AS riders, (SELECT count(*) FROM c c2 WHERE c2.cohort_week = c.cohort_week) AS cohort_size
FROM w JOIN c USING (user_id) GROUP BY 1, 2"""

TOP_ROUTES_SQL = RIDE_TABLE_ROWS + """
SELECT CAST(row_number() OVER (ORDER BY rides DESC, pulocationid, dolocationid) AS INT) AS rank,
       pulocationid, dolocationid, rides
FROM (SELECT pulocationid, dolocationid, count(*) AS rides FROM ride_table
      WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 20"""

TOP_RIDERS_BY_MONTH_SQL = RIDE_TABLE_ROWS + """
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY rides DESC, user_id) AS INT) AS rank, user_id, rides
FROM (SELECT CAST(date_trunc('month', tpep_dropoff_datetime) AS DATE) AS month, user_id, count(*) AS rides
      FROM ride_table WHERE tpep_dropoff_datetime IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10"""

HOURLY_ZONE_DEMAND_SQL = RIDE_TABLE_ROWS + """
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, pulocationid, count(*) AS rides,
       coalesce(sum(passenger_count), 0) AS passengers
FROM ride_table WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL GROUP BY ALL"""

TIP_RATE_BY_PAYMENT_SQL = RIDE_TABLE_ROWS + """
SELECT payment_type, count(*) AS rides, sum(tip_amount) / sum(fare_amount) AS tip_rate,
       count_if(tip_amount > 0) / count(*) AS tipped_share
FROM ride_table WHERE fare_amount > 0 AND tip_amount IS NOT NULL GROUP BY payment_type"""

ZONE_REVENUE_ROLLUP_SQL = RIDE_TABLE_ROWS + """
SELECT CAST(CASE grouping(Borough, Zone) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INT) AS level,
       Borough AS borough, Zone AS zone, count(*) AS rides,
       CAST(coalesce(round_even(sum(CAST(total_amount AS DECIMAL(30,8))), 2), 0) AS DOUBLE) AS revenue
FROM ride_table r LEFT JOIN taxi_zones z ON r.dolocationid = z.LocationID
GROUP BY ROLLUP (Borough, Zone)"""

WEEKDAY_ACTIVE_RIDERS_SQL = ROUTE_TABLE_ROWS + """
SELECT CAST(isodow(tpep_dropoff_datetime) AS INT) AS weekday, count(DISTINCT user_id) AS riders, count(*) AS rides
FROM route_table WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1"""

MONTHLY_REVENUE_SQL = ROUTE_TABLE_ROWS + """
SELECT CAST(date_trunc('month', tpep_dropoff_datetime) AS DATE) AS month,
       CAST(coalesce(round_even(sum(CAST(total_amount AS DECIMAL(30,8))), 2), 0) AS DOUBLE) AS revenue,
       count(*) AS rides
FROM route_table GROUP BY 1"""

ROUTE_UPSERT_LOSSES_SQL = ROUTE_TABLE_ROWS + """,
r AS (SELECT user_id, count(DISTINCT generated_id) AS rides FROM enriched
      WHERE user_id IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
        AND generated_id IS NOT NULL GROUP BY user_id),
k AS (SELECT user_id, count(*) AS kept FROM route_table GROUP BY user_id)
SELECT user_id, rides, coalesce(kept, 0) AS kept, rides - coalesce(kept, 0) AS lost
FROM r LEFT JOIN k USING (user_id) WHERE rides - coalesce(kept, 0) > 0"""

DUPLICATE_LANDINGS_SQL = """
SELECT generated_id, count(*) AS copies,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_landing t2 WHERE t2.generated_id = t.generated_id)) AS exact_copies,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed, count(DISTINCT file_name) AS distinct_files
FROM trip_landing t WHERE generated_id IS NOT NULL GROUP BY generated_id HAVING count(*) > 1"""

LATE_LANDINGS_SQL = f"""
SELECT * FROM (
  SELECT generated_id, user_id, {_RIDE_TIME.format(c='tpep_dropoff_datetime')} AS dropoff_at, landed_at, file_name,
         (epoch_us(landed_at) - epoch_us({_RIDE_TIME.format(c='tpep_dropoff_datetime')})) / 60e6 AS lag_minutes
  FROM trip_landing) WHERE dropoff_at IS NOT NULL AND lag_minutes > 60"""

UNKNOWN_ZONE_IDS_SQL = """
WITH ids AS (SELECT PULocationID AS location_id, 1 AS p, 0 AS d FROM trip_landing
             UNION ALL SELECT DOLocationID, 0, 1 FROM trip_landing)
SELECT location_id, sum(p) AS as_pickup, sum(d) AS as_dropoff FROM ids
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY location_id"""

ZONE_ID_CONFLICTS_SQL = """
SELECT CAST(LocationID AS INT) AS LocationID, count(*) AS rows,
       list_sort(list_distinct(list(Zone) FILTER (WHERE Zone IS NOT NULL))) AS zones
FROM taxi_zones GROUP BY LocationID HAVING count(*) > 1"""

FARE_COMPONENT_MISMATCH_SQL = """
SELECT generated_id, user_id, total_amount, CAST(comp AS DOUBLE) AS component_sum,
       CAST(CAST(total_amount AS DECIMAL(30,8)) - comp AS DOUBLE) AS difference
FROM (SELECT *, round_even(CAST(fare_amount AS DECIMAL(30,8)) + CAST(extra AS DECIMAL(30,8))
        + CAST(mta_tax AS DECIMAL(30,8)) + CAST(tip_amount AS DECIMAL(30,8)) + CAST(tolls_amount AS DECIMAL(30,8))
        + CAST(improvement_surcharge AS DECIMAL(30,8)) + CAST(congestion_surcharge AS DECIMAL(30,8)), 2) AS comp
      FROM trip_landing
      WHERE fare_amount IS NOT NULL AND extra IS NOT NULL AND mta_tax IS NOT NULL AND tip_amount IS NOT NULL
        AND tolls_amount IS NOT NULL AND improvement_surcharge IS NOT NULL AND congestion_surcharge IS NOT NULL
        AND total_amount IS NOT NULL)
WHERE abs(CAST(total_amount AS DECIMAL(30,8)) - comp) > 0.01"""

RIDE_FIELD_QUALITY_SQL = f"""
WITH z AS (SELECT DISTINCT LocationID FROM taxi_zones),
f AS (SELECT generated_id, CAST(min(landed_at) AS DATE) AS d FROM trip_landing WHERE generated_id IS NOT NULL GROUP BY 1),
firsts AS (SELECT d, count(*) AS n FROM f GROUP BY d)
SELECT CAST(landed_at AS DATE) AS landing_date, count(*) AS rows,
       count_if(user_id IS NULL OR PULocationID IS NULL OR DOLocationID IS NULL) AS null_keys,
       count_if(tpep_pickup_datetime IS NOT NULL AND {_RIDE_TIME.format(c='tpep_pickup_datetime')} IS NULL) AS bad_pickup,
       count_if(tpep_dropoff_datetime IS NOT NULL AND {_RIDE_TIME.format(c='tpep_dropoff_datetime')} IS NULL) AS bad_dropoff,
       count_if(tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL) AS null_times,
       count_if((PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM z))
             OR (DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT LocationID FROM z))) AS unknown_zone,
       count_if(generated_id IS NOT NULL) - coalesce(any_value(firsts.n), 0) AS repeated_ids
FROM trip_landing LEFT JOIN firsts ON firsts.d = CAST(landed_at AS DATE)
GROUP BY CAST(landed_at AS DATE)"""

ZONE_TABLE_SQL = "SELECT CAST(LocationID AS INT) AS LocationID, Zone FROM taxi_zones"

SEED_FILL_SQL = """
SELECT coalesce(VendorID, 0) AS VendorID, coalesce(tpep_pickup_datetime, '0') AS tpep_pickup_datetime,
       coalesce(tpep_dropoff_datetime, '0') AS tpep_dropoff_datetime, coalesce(passenger_count, 0) AS passenger_count,
       coalesce(trip_distance, 0) AS trip_distance, coalesce(RatecodeID, 0) AS RatecodeID,
       coalesce(store_and_fwd_flag, '0') AS store_and_fwd_flag, coalesce(PULocationID, 0) AS PULocationID,
       coalesce(DOLocationID, 0) AS DOLocationID, coalesce(payment_type, 0) AS payment_type,
       coalesce(fare_amount, 0) AS fare_amount, coalesce(extra, 0) AS extra, coalesce(mta_tax, 0) AS mta_tax,
       coalesce(tip_amount, 0) AS tip_amount, coalesce(tolls_amount, 0) AS tolls_amount,
       coalesce(improvement_surcharge, 0) AS improvement_surcharge, coalesce(total_amount, 0) AS total_amount,
       coalesce(congestion_surcharge, 0) AS congestion_surcharge
FROM seed_trips"""

ERROR_EVENTS_SQL = """
SELECT failure_id,
       CASE WHEN regexp_full_match(trim(error_text), '[+-]?\\d+') AND TRY_CAST(trim(error_text) AS DECIMAL(38,0)) IN (113, 107)
            THEN error_text ELSE '-1' END AS error_code,
       CASE WHEN regexp_full_match(trim(error_text), '[+-]?\\d+') AND TRY_CAST(trim(error_text) AS DECIMAL(38,0)) = 113 THEN 'TRACK_REPORTER_NOT_FOUND'
            WHEN regexp_full_match(trim(error_text), '[+-]?\\d+') AND TRY_CAST(trim(error_text) AS DECIMAL(38,0)) = 107 THEN 'ERROR_LOADING_BOTO3'
            ELSE error_text END AS trace_logs,
       function_name AS function_failed, -1 AS status, strftime(failed_at, '%Y-%m-%d %H:%M:%S.%f') AS received_at,
       stream_id, function_name, 'traffic_processing_tracker' AS index_name
FROM job_failures"""
