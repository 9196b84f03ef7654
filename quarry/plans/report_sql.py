"""Plain SQL statements of what some reports return, over the raw tables.

Each constant is an independent statement of a report (DuckDB dialect,
tables registered as views under their names), used by the tests to
check the DataFrame implementation against a second engine.
"""

# Valid, de-duplicated trips of every monthly file (lowest src_row per key).
SILVER_TRIPS_SQL = r"""
WITH raw AS (
  SELECT *,
         regexp_extract(src_file, '^trips_(\d{4}-\d{2})\.parquet$', 1) AS period,
         CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS dist,
         CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare,
         CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS pax
  FROM trip_records
), checked AS (
  SELECT *,
    CASE
      WHEN period = '' OR tpep_pickup_datetime IS NULL
        OR tpep_pickup_datetime < CAST(period || '-01' AS TIMESTAMP)
        OR tpep_pickup_datetime >= CAST(period || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH THEN 'period'
      WHEN dist IS NULL OR dist < 0 THEN 'distance'
      WHEN fare IS NULL OR fare < 0 THEN 'fare'
      WHEN pax < 0 THEN 'passengers'
      WHEN tpep_dropoff_datetime IS NULL OR tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'time_order'
      WHEN PULocationID IS NULL OR DOLocationID IS NULL THEN 'required'
      WHEN VendorID IS NULL THEN 'vendor'
    END AS reason
  FROM raw
), keyed AS (
  SELECT *,
    md5(CAST(VendorID AS VARCHAR) || '|'
        || strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')
        || CASE WHEN microsecond(tpep_pickup_datetime) % 1000000 = 0 THEN ''
                ELSE '.' || lpad(CAST(microsecond(tpep_pickup_datetime) % 1000000 AS VARCHAR), 6, '0') END
        || '|' || CAST(PULocationID AS VARCHAR) || '|' || CAST(DOLocationID AS VARCHAR)
        || '|' || CAST(fare_amount AS VARCHAR)) AS trip_key
  FROM checked WHERE reason IS NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period, trip_key ORDER BY src_row) AS rn FROM keyed
)
SELECT period, trip_key,
       CAST(VendorID AS INTEGER) AS vendor_id,
       tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       CAST(trunc(coalesce(pax, 1)) AS INTEGER) AS passenger_count,
       trip_distance,
       CAST(PULocationID AS INTEGER) AS pu_location_id,
       CAST(DOLocationID AS INTEGER) AS do_location_id,
       CAST(payment_type AS INTEGER) AS payment_type,
       fare_amount, tip_amount, total_amount,
       epoch_us(tpep_dropoff_datetime - tpep_pickup_datetime) / 60000000.0 AS trip_duration_min,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS pickup_dow
FROM ranked WHERE rn = 1
"""

ZONE_HOUR_COUNTS_SQL = f"""
WITH t AS ({SILVER_TRIPS_SQL})
SELECT pu_location_id, pickup_hour, count(*) AS trips FROM t GROUP BY 1, 2
"""

TRIPS_BY_HOUR_SQL = f"""
WITH t AS ({SILVER_TRIPS_SQL})
SELECT pickup_hour, count(*) AS trips FROM t GROUP BY 1
"""

TOP_PICKUP_ZONES_SQL = f"""
WITH t AS ({SILVER_TRIPS_SQL}), z AS (
  SELECT pu_location_id, count(*) AS trips FROM t GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pu_location_id) AS INTEGER) AS rank,
       pu_location_id, trips
FROM z ORDER BY trips DESC, pu_location_id LIMIT 10
"""

ROUTE_FARES_SQL = f"""
WITH t AS ({SILVER_TRIPS_SQL})
SELECT pu_location_id, do_location_id, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance, count(*) AS trips
FROM t GROUP BY 1, 2 HAVING count(*) >= 20
"""

TOP_ROUTES_SQL = f"""
WITH r AS ({ROUTE_FARES_SQL}), top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY trips DESC, pu_location_id, do_location_id) AS INTEGER) AS rank
  FROM r ORDER BY trips DESC, pu_location_id, do_location_id LIMIT 25
)
SELECT rank, CAST(pu_location_id AS VARCHAR) || ' → ' || CAST(do_location_id AS VARCHAR) AS route,
       pu_location_id, do_location_id, trips, avg_fare, avg_distance,
       CAST(row_number() OVER (ORDER BY avg_fare, rank) AS INTEGER) AS fare_order
FROM top
"""

ROUTE_FARES_BY_HOUR_SQL = f"""
WITH t AS ({SILVER_TRIPS_SQL})
SELECT pu_location_id, do_location_id, pickup_hour, avg(fare_amount) AS avg_fare,
       avg(trip_duration_min) AS avg_duration_min, count(*) AS trips
FROM t GROUP BY 1, 2, 3 HAVING count(*) >= 20
"""

PAYMENT_TYPE_SUMMARY_SQL = f"""
WITH t AS ({SILVER_TRIPS_SQL})
SELECT period, payment_type, count(*) AS trips, sum(fare_amount) AS fare_total,
       coalesce(sum(tip_amount), 0.0) AS tip_total, avg(tip_amount) AS avg_tip
FROM t GROUP BY 1, 2
"""

DAILY_TRIP_TOTALS_SQL = f"""
WITH t AS ({SILVER_TRIPS_SQL})
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(fare_amount) AS fare_total, sum(total_amount) AS total_amount_sum,
       avg(trip_duration_min) AS avg_duration_min
FROM t GROUP BY 1
"""

ZONE_WEEKDAY_HOUR_COUNTS_SQL = f"""
WITH t AS ({SILVER_TRIPS_SQL})
SELECT pu_location_id, pickup_dow, pickup_hour, count(*) AS trips FROM t GROUP BY 1, 2, 3
"""

QUALITY_TOTALS_SQL = """
SELECT count(*) AS runs,
       count(*) FILTER (WHERE status = 'ERROR') AS failed_runs,
       CAST(coalesce(sum(rows_loaded), 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(sum(rows_rejected), 0) AS BIGINT) AS rows_rejected,
       CAST(coalesce(sum(rows_duplicate), 0) AS BIGINT) AS rows_duplicate
FROM run_log
"""

PROCESS_STATUS_SQL = """
SELECT process,
       bool_or(status = 'SUCCESS') AS completed,
       count(*) AS runs,
       count(*) FILTER (WHERE status = 'ERROR') AS failures,
       arg_max(status, (run_ts, run_id)) AS last_status,
       max(run_ts) AS last_run_ts
FROM run_log GROUP BY process
"""

RUN_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY run_ts DESC, run_id) AS INTEGER) AS rank,
       run_id, process, kind, run_ts, status, rows_read, rows_loaded, rows_rejected, rows_duplicate
FROM run_log
"""

REQUEST_REPLAYS_SQL = """
WITH r AS (SELECT DISTINCT request_id, received_at, body FROM api_requests)
SELECT body, count(*) AS sends,
       arg_min(request_id, (received_at, request_id)) AS first_request_id,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM r GROUP BY body HAVING count(*) >= 2
"""

FACT_CONTRACT_AUDIT_SQL = """
WITH k AS (SELECT event_key, count(*) AS n FROM price_facts GROUP BY 1)
SELECT 'key_null' AS rule, CAST(count(*) FILTER (WHERE event_key IS NULL) AS BIGINT) AS violations FROM price_facts
UNION ALL SELECT 'key_repeated', CAST(coalesce(sum(n) FILTER (WHERE event_key IS NOT NULL AND n > 1), 0) AS BIGINT) FROM k
UNION ALL SELECT 'id_too_long', CAST(count(*) FILTER (WHERE length(component_id) > 60) AS BIGINT) FROM price_facts
UNION ALL SELECT 'name_too_long', CAST(count(*) FILTER (WHERE length(component_name) > 200) AS BIGINT) FROM price_facts
UNION ALL SELECT 'currency_too_long', CAST(count(*) FILTER (WHERE length(currency) > 10) AS BIGINT) FROM price_facts
"""

BY_QUERY = {
    "silver_trips": SILVER_TRIPS_SQL,
    "zone_hour_counts": ZONE_HOUR_COUNTS_SQL,
    "zone_weekday_hour_counts": ZONE_WEEKDAY_HOUR_COUNTS_SQL,
    "trips_by_hour": TRIPS_BY_HOUR_SQL,
    "top_pickup_zones": TOP_PICKUP_ZONES_SQL,
    "route_fares": ROUTE_FARES_SQL,
    "top_routes": TOP_ROUTES_SQL,
    "busiest_routes_answer": TOP_ROUTES_SQL,
    "route_fares_by_hour": ROUTE_FARES_BY_HOUR_SQL,
    "payment_type_summary": PAYMENT_TYPE_SUMMARY_SQL,
    "daily_trip_totals": DAILY_TRIP_TOTALS_SQL,
    "quality_totals": QUALITY_TOTALS_SQL,
    "process_status": PROCESS_STATUS_SQL,
    "run_history": RUN_HISTORY_SQL,
    "fact_contract_audit": FACT_CONTRACT_AUDIT_SQL,
}
