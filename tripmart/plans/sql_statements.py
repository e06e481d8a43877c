"""The same queries restated as plain SQL for DuckDB, used to test the Spark jobs.

Each statement reads the input tables as views named after them
(``taxi_trips``, ``zone_lookup``, ...). Money is summed in whole cents and
per-trip measures in whole millionths, exactly as the jobs do, so both
engines give the same doubles regardless of row order. Queries whose result
is not fixed by their definition (tie order of sequence ids, the text form of
profiles, open remodellings) have no statement.
"""

from __future__ import annotations

# Raw trips: the 20 file fields with their raw names.
RAW_TRIPS_SQL = """
SELECT VendorID::BIGINT AS vendor_id,
       tpep_pickup_datetime::TIMESTAMP AS pickup_datetime,
       tpep_dropoff_datetime::TIMESTAMP AS dropoff_datetime,
       passenger_count::BIGINT AS passenger_count,
       trip_distance::DOUBLE AS trip_distance,
       RatecodeID::BIGINT AS ratecode_id,
       store_and_fwd_flag::VARCHAR AS store_and_fwd_flag,
       PULocationID::BIGINT AS pu_location_id,
       DOLocationID::BIGINT AS do_location_id,
       payment_type::BIGINT AS payment_type,
       fare_amount::DOUBLE AS fare_amount,
       extra::DOUBLE AS extra,
       mta_tax::DOUBLE AS mta_tax,
       tip_amount::DOUBLE AS tip_amount,
       tolls_amount::DOUBLE AS tolls_amount,
       improvement_surcharge::DOUBLE AS improvement_surcharge,
       total_amount::DOUBLE AS total_amount,
       congestion_surcharge::DOUBLE AS congestion_surcharge,
       Airport_fee::DOUBLE AS airport_fee,
       cbd_congestion_fee::DOUBLE AS cbd_congestion_fee
FROM taxi_trips
"""

RAW_COLUMNS = (
    "vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, ratecode_id, "
    "store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, "
    "tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, "
    "cbd_congestion_fee"
)
CLEAN_COLUMNS = (
    "vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pu_location_id, "
    "do_location_id, payment_type, fare_amount, tip_amount, total_amount, trip_duration_min, pickup_hour, "
    "pickup_dow, avg_speed_mph, tip_percentage"
)
METRIC_COLUMNS = CLEAN_COLUMNS + ", distance_category, time_period, day_type"

# Raw trips with the five derived columns and each cleaning rule as a flag.
ENRICHED_SQL = """
SELECT *,
       trip_distance / nullif(trip_duration_min / 60, 0) AS avg_speed_mph
FROM (
  SELECT *,
         date_sub('minute', pickup_datetime, dropoff_datetime)::BIGINT AS trip_duration_min,
         hour(pickup_datetime)::INTEGER AS pickup_hour,
         isodow(pickup_datetime)::INTEGER AS pickup_dow,
         CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount * 100 ELSE 0 END::DOUBLE AS tip_percentage
  FROM raw
)
"""

RULES_SQL = """
SELECT *,
       coalesce(fare_amount >= 0 AND total_amount >= 0, false) AS ok_amounts,
       coalesce(trip_distance BETWEEN 0.1 AND 100, false) AS ok_distance,
       coalesce(pu_location_id IS NOT NULL AND do_location_id IS NOT NULL, false) AS ok_zones,
       coalesce(pickup_datetime < dropoff_datetime, false) AS ok_chronology,
       coalesce(trip_duration_min >= 1, false) AS ok_duration,
       coalesce(avg_speed_mph <= 120 OR avg_speed_mph IS NULL, false) AS ok_speed
FROM enriched
"""

FIRST_RULE_SQL = """CASE WHEN NOT ok_amounts THEN 'amounts' WHEN NOT ok_distance THEN 'distance'
     WHEN NOT ok_zones THEN 'zones' WHEN NOT ok_chronology THEN 'chronology'
     WHEN NOT ok_duration THEN 'duration' WHEN NOT ok_speed THEN 'speed' END"""

LABELS_SQL = """
SELECT *,
       CASE WHEN trip_distance <= 1 THEN 'court' WHEN trip_distance <= 5 THEN 'moyen'
            WHEN trip_distance <= 10 THEN 'long' ELSE 'tres_long' END AS distance_category,
       CASE WHEN pickup_hour BETWEEN 6 AND 9 THEN 'rush_matinal' WHEN pickup_hour BETWEEN 10 AND 15 THEN 'journee'
            WHEN pickup_hour BETWEEN 16 AND 19 THEN 'rush_soir' WHEN pickup_hour BETWEEN 20 AND 23 THEN 'soiree'
            ELSE 'nuit' END AS time_period,
       CASE WHEN pickup_dow IN (6, 7) THEN 'weekend' ELSE 'semaine' END AS day_type
FROM clean
"""

# Common table expressions: raw, enriched, rules, clean and metrics.
TRIP_LAYERS = f"""
WITH raw AS ({RAW_TRIPS_SQL}),
enriched AS ({ENRICHED_SQL}),
rules AS ({RULES_SQL}),
clean AS (
  SELECT {CLEAN_COLUMNS} FROM rules
  WHERE ok_amounts AND ok_distance AND ok_zones AND ok_chronology AND ok_duration AND ok_speed
),
metrics AS (SELECT {METRIC_COLUMNS} FROM ({LABELS_SQL}))
"""


def _money_sum(x: str) -> str:
    return f"(sum({x}::DECIMAL(28, 12))::DOUBLE)"


def _money_mean(x: str) -> str:
    return f"({_money_sum(x)} / nullif(count({x}), 0))"


def _int_mean(x: str) -> str:
    return f"(sum({x})::DOUBLE / nullif(count({x}), 0))"


DAILY_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, count(*)::BIGINT AS total_trips,
       {_money_mean('trip_distance')} AS avg_distance,
       {_money_sum('total_amount')} AS total_revenue,
       {_money_mean('total_amount')} AS avg_revenue,
       {_int_mean('trip_duration_min')} AS avg_duration_min
FROM metrics GROUP BY 1
"""

ZONES_SQL = f"""
SELECT zone_id, total_trips,
       ((total_trips * 20000 + sum(total_trips) OVER ()) // (2 * sum(total_trips) OVER ()))::DOUBLE / 100
         AS popularity_pct,
       avg_revenue, total_revenue
FROM (
  SELECT pu_location_id AS zone_id, count(*)::BIGINT AS total_trips,
         {_money_mean('total_amount')} AS avg_revenue, {_money_sum('total_amount')} AS total_revenue
  FROM metrics GROUP BY 1
)
"""

HOURLY_SQL = f"""
SELECT pickup_hour, count(*)::BIGINT AS total_trips, {_money_mean('total_amount')} AS avg_revenue,
       {_money_mean('avg_speed_mph')} AS avg_speed
FROM metrics GROUP BY 1
"""

DAY_OF_WEEK_SQL = f"""
SELECT pickup_dow, day_type, count(*)::BIGINT AS total_trips, {_money_mean('total_amount')} AS avg_revenue,
       {_money_sum('total_amount')} AS total_revenue, {_money_mean('tip_percentage')} AS avg_tip_pct
FROM metrics GROUP BY 1, 2
"""

PAYMENT_SQL = f"""
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Carte' WHEN 2 THEN 'Cash' WHEN 3 THEN 'Gratuit' WHEN 4 THEN 'Litige'
            ELSE 'Autre' END AS payment_label,
       count(*)::BIGINT AS total_trips, {_money_mean('tip_amount')} AS avg_tip,
       {_money_mean('tip_percentage')} AS avg_tip_pct, {_money_sum('tip_amount')} AS total_tips
FROM metrics GROUP BY 1
"""

PERIOD_SQL = f"""
SELECT time_period, count(*)::BIGINT AS total_trips, {_money_mean('avg_speed_mph')} AS avg_speed,
       {_money_mean('trip_distance')} AS avg_distance, {_int_mean('trip_duration_min')} AS avg_duration_min
FROM metrics GROUP BY 1
"""

MART_LAYERS = f"""{TRIP_LAYERS},
daily AS ({DAILY_SQL}),
zones AS ({ZONES_SQL}),
hourly AS ({HOURLY_SQL}),
dow AS ({DAY_OF_WEEK_SQL}),
payments AS ({PAYMENT_SQL}),
periods AS ({PERIOD_SQL})
"""

LOAD_RAW_TRIPS_SQL = f"SELECT * FROM ({RAW_TRIPS_SQL})"
CLEAN_TRIPS_SQL = f"{TRIP_LAYERS} SELECT * FROM clean"
TRIP_METRICS_SQL = f"{TRIP_LAYERS} SELECT * FROM metrics"
DAILY_SUMMARY_SQL = f"{MART_LAYERS} SELECT * FROM daily"
ZONE_ANALYSIS_SQL = f"{MART_LAYERS} SELECT * FROM zones"
HOURLY_PATTERNS_SQL = f"{MART_LAYERS} SELECT * FROM hourly"
REVENUE_BY_DAY_OF_WEEK_SQL = f"{MART_LAYERS} SELECT * FROM dow"
TIPS_BY_PAYMENT_TYPE_SQL = f"{MART_LAYERS} SELECT * FROM payments"
SPEED_BY_TIME_PERIOD_SQL = f"{MART_LAYERS} SELECT * FROM periods"

KPI_SUMMARY_SQL = f"""{MART_LAYERS}
SELECT count(*)::BIGINT AS total_days, sum(total_trips)::BIGINT AS total_trips,
       round(avg(avg_revenue)::DECIMAL(38,10), 2)::DOUBLE AS avg_revenue_per_trip,
       round(avg(avg_distance)::DECIMAL(38,10), 2)::DOUBLE AS avg_distance_miles,
       round(sum(total_revenue::DECIMAL(38,2)), 0)::DOUBLE AS total_revenue
FROM daily
"""
DAILY_SERIES_SQL = f"{MART_LAYERS} SELECT * FROM daily ORDER BY trip_date"
HOURLY_SERIES_SQL = f"{MART_LAYERS} SELECT * FROM hourly ORDER BY pickup_hour"
ZONES_BY_VOLUME_SQL = f"{MART_LAYERS} SELECT * FROM zones ORDER BY total_trips DESC, zone_id"
TOP_ZONES_SQL = f"""{MART_LAYERS}
SELECT 'Zone ' || zone_id::VARCHAR AS zone, total_trips, popularity_pct, avg_revenue, total_revenue
FROM zones ORDER BY total_trips DESC, zone_id LIMIT 20
"""

# The data tests: (table, test name, failure condition) over each relation.
_NOT_NULL = {
    "clean_trips": ["pickup_datetime", "dropoff_datetime", "trip_distance", "pu_location_id", "do_location_id",
                    "fare_amount", "total_amount", "trip_duration_min"],
    "trip_metrics": ["pickup_datetime", "trip_distance", "distance_category", "time_period", "day_type",
                     "trip_duration_min"],
    "daily_summary": ["trip_date", "total_trips"],
    "zone_analysis": ["zone_id", "total_trips"],
    "hourly_patterns": ["pickup_hour", "total_trips"],
    "fact_trips": ["pickup_datetime", "total_amount"],
    "revenue_by_day_of_week": ["pickup_dow"],
    "tips_by_payment_type": ["payment_type"],
    "speed_by_time_period": ["time_period"],
}
_UNIQUE = {
    "daily_summary": "trip_date", "zone_analysis": "zone_id", "hourly_patterns": "pickup_hour",
    "tips_by_payment_type": "payment_type", "speed_by_time_period": "time_period",
}
_ROW_TESTS = [
    ("clean_trips", "check_fares", "fare_amount < 0 OR total_amount < 0"),
    ("clean_trips", "check_distances", "trip_distance < 0.1 OR trip_distance > 100"),
    ("clean_trips", "check_chronology", "pickup_datetime >= dropoff_datetime"),
    ("trip_metrics", "accepted_values_distance_category",
     "distance_category NOT IN ('court', 'moyen', 'long', 'tres_long')"),
    ("trip_metrics", "accepted_values_time_period",
     "time_period NOT IN ('rush_matinal', 'journee', 'rush_soir', 'soiree', 'nuit')"),
    ("trip_metrics", "accepted_values_day_type", "day_type NOT IN ('semaine', 'weekend')"),
    ("trip_metrics", "check_speed", "avg_speed_mph > 120"),
    ("daily_summary", "check_daily_totals", "total_trips <= 0 OR total_revenue < 0"),
]
_RELATION = {
    "clean_trips": "clean", "trip_metrics": "metrics", "daily_summary": "daily", "zone_analysis": "zones",
    "hourly_patterns": "hourly", "fact_trips": "metrics", "revenue_by_day_of_week": "dow",
    "tips_by_payment_type": "payments", "speed_by_time_period": "periods",
}
_LAYER = {"clean_trips": "staging", "trip_metrics": "intermediate"}


def _test_rows() -> str:
    parts = []
    for table, cols in _NOT_NULL.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, 'not_null_{c}' AS check_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS failures FROM {_RELATION[table]}")
    for table, c in _UNIQUE.items():
        parts.append(f"SELECT '{table}', 'unique_{c}', count(*)::BIGINT FROM "
                     f"(SELECT {c} FROM {_RELATION[table]} GROUP BY {c} HAVING count(*) > 1)")
    for table, name, cond in _ROW_TESTS:
        parts.append(f"SELECT '{table}', '{name}', count(*) FILTER (WHERE {cond})::BIGINT FROM {_RELATION[table]}")
    return "\nUNION ALL\n".join(parts)


RUN_CHECKS_SQL = f"""{MART_LAYERS},
tests AS ({_test_rows()})
SELECT table_name, check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM tests
"""

PUBLISH_MARTS_SQL = f"""{MART_LAYERS},
tests AS ({_test_rows()}),
layered AS (
  SELECT CASE table_name WHEN 'clean_trips' THEN 'staging' WHEN 'trip_metrics' THEN 'intermediate'
              ELSE 'marts' END AS layer, *
  FROM tests
),
gate AS (
  SELECT coalesce(sum(failures) FILTER (WHERE layer = 'staging'), 0) AS staging_failures,
         coalesce(sum(failures) FILTER (WHERE layer = 'intermediate'), 0) AS intermediate_failures
  FROM layered
)
SELECT layer, table_name, check_name,
       CASE WHEN skipped THEN NULL ELSE failures END AS failures,
       CASE WHEN skipped THEN 'skipped' WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
  SELECT l.*, (l.layer = 'intermediate' AND g.staging_failures > 0)
           OR (l.layer = 'marts' AND (g.staging_failures > 0 OR g.intermediate_failures > 0)) AS skipped
  FROM layered l, gate g
)
"""

GRADE_CHECKS_SQL = f"""{MART_LAYERS},
tests AS ({_test_rows()})
SELECT table_name, check_name, failures,
       CASE WHEN failures > 100 THEN 'error' WHEN failures > 10 THEN 'warn' ELSE 'pass' END AS grade,
       failures > 100 AS blocking
FROM tests
"""

BUILD_MARTS_UNGATED_SQL = f"""{MART_LAYERS}
SELECT 'clean_trips' AS table_name, count(*)::BIGINT AS row_count FROM clean
UNION ALL SELECT 'trip_metrics', count(*) FROM metrics
UNION ALL SELECT 'fact_trips', count(*) FROM metrics
UNION ALL SELECT 'daily_summary', count(*) FROM daily
UNION ALL SELECT 'zone_analysis', count(*) FROM zones
UNION ALL SELECT 'hourly_patterns', count(*) FROM hourly
UNION ALL SELECT 'revenue_by_day_of_week', count(*) FROM dow
UNION ALL SELECT 'tips_by_payment_type', count(*) FROM payments
UNION ALL SELECT 'speed_by_time_period', count(*) FROM periods
"""

CHECK_NOT_NULL_SQL = f"{MART_LAYERS} SELECT * FROM payments WHERE payment_type IS NULL"
CHECK_UNIQUE_SQL = f"""{TRIP_LAYERS}
SELECT vendor_id, pickup_datetime, count(*)::BIGINT AS row_count FROM metrics
GROUP BY 1, 2 HAVING count(*) > 1
"""
CHECK_ACCEPTED_VALUES_SQL = f"""{TRIP_LAYERS}
SELECT pickup_datetime, pu_location_id, distance_category, time_period, day_type FROM metrics
WHERE coalesce(distance_category NOT IN ('court', 'moyen', 'long', 'tres_long'), false)
   OR coalesce(time_period NOT IN ('rush_matinal', 'journee', 'rush_soir', 'soiree', 'nuit'), false)
   OR coalesce(day_type NOT IN ('semaine', 'weekend'), false)
"""
CHECK_FARES_SQL = f"{TRIP_LAYERS} SELECT * FROM clean WHERE fare_amount < 0 OR total_amount < 0"
CHECK_DISTANCES_SQL = f"{TRIP_LAYERS} SELECT * FROM clean WHERE trip_distance < 0.1 OR trip_distance > 100"
CHECK_CHRONOLOGY_SQL = f"{TRIP_LAYERS} SELECT * FROM clean WHERE pickup_datetime >= dropoff_datetime"
CHECK_SPEED_SQL = f"{TRIP_LAYERS} SELECT * FROM metrics WHERE avg_speed_mph > 120"
CHECK_DAILY_TOTALS_SQL = f"{MART_LAYERS} SELECT * FROM daily WHERE total_trips <= 0 OR total_revenue < 0"
CHECK_EXPRESSION_SQL = f"{TRIP_LAYERS} SELECT * FROM clean WHERE total_amount < fare_amount"
CHECK_FRESHNESS_SQL = f"""WITH raw AS ({RAW_TRIPS_SQL})
SELECT max_loaded_at,
       (epoch(TIMESTAMP '2026-01-03 00:00:00') - epoch(max_loaded_at)) / 3600.0 AS age_hours,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN (epoch(TIMESTAMP '2026-01-03 00:00:00') - epoch(max_loaded_at)) / 3600.0 > 96 THEN 'error'
            WHEN (epoch(TIMESTAMP '2026-01-03 00:00:00') - epoch(max_loaded_at)) / 3600.0 > 48 THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT max(pickup_datetime) AS max_loaded_at FROM raw)
"""
CHECK_RELATIONSHIP_SQL = f"""{TRIP_LAYERS}
SELECT column_name, location_id, failing_rows FROM (
  SELECT 'pu_location_id' AS column_name, pu_location_id AS location_id, count(*)::BIGINT AS failing_rows
  FROM metrics WHERE pu_location_id IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'do_location_id', do_location_id, count(*)::BIGINT FROM metrics WHERE do_location_id IS NOT NULL GROUP BY 2
) c
WHERE NOT EXISTS (SELECT 1 FROM zone_lookup z WHERE z.location_id = c.location_id)
"""

REJECTION_REPORT_SQL = f"""WITH raw AS ({RAW_TRIPS_SQL}),
enriched AS ({ENRICHED_SQL}),
rules AS ({RULES_SQL}),
tagged AS (SELECT *, {FIRST_RULE_SQL} AS first_rule FROM rules),
counts AS (
  SELECT 1 AS rule_order, 'amounts' AS rule, count(*) FILTER (WHERE NOT ok_amounts) AS failed_rows,
         count(*) FILTER (WHERE first_rule = 'amounts') AS first_failed_rows FROM tagged
  UNION ALL SELECT 2, 'distance', count(*) FILTER (WHERE NOT ok_distance),
         count(*) FILTER (WHERE first_rule = 'distance') FROM tagged
  UNION ALL SELECT 3, 'zones', count(*) FILTER (WHERE NOT ok_zones),
         count(*) FILTER (WHERE first_rule = 'zones') FROM tagged
  UNION ALL SELECT 4, 'chronology', count(*) FILTER (WHERE NOT ok_chronology),
         count(*) FILTER (WHERE first_rule = 'chronology') FROM tagged
  UNION ALL SELECT 5, 'duration', count(*) FILTER (WHERE NOT ok_duration),
         count(*) FILTER (WHERE first_rule = 'duration') FROM tagged
  UNION ALL SELECT 6, 'speed', count(*) FILTER (WHERE NOT ok_speed),
         count(*) FILTER (WHERE first_rule = 'speed') FROM tagged
  UNION ALL SELECT 7, 'kept', count(*) FILTER (WHERE first_rule IS NULL),
         count(*) FILTER (WHERE first_rule IS NULL) FROM tagged
),
total AS (SELECT count(*) AS n FROM raw)
SELECT rule_order::INTEGER AS rule_order, rule, failed_rows::BIGINT AS failed_rows,
       first_failed_rows::BIGINT AS first_failed_rows,
       ((failed_rows * 20000 + n) // (2 * n))::DOUBLE / 100 AS failed_pct
FROM counts, total
"""

QUARANTINE_REJECTED_TRIPS_SQL = f"""WITH raw AS ({RAW_TRIPS_SQL}),
enriched AS ({ENRICHED_SQL}),
rules AS ({RULES_SQL})
SELECT {RAW_COLUMNS}, {FIRST_RULE_SQL} AS rejected_rule FROM rules
WHERE NOT (ok_amounts AND ok_distance AND ok_zones AND ok_chronology AND ok_duration AND ok_speed)
"""

DUPLICATE_TRIPS_REPORT_SQL = f"""WITH raw AS ({RAW_TRIPS_SQL})
SELECT {RAW_COLUMNS}, count(*)::BIGINT AS copies FROM raw GROUP BY ALL HAVING count(*) > 1
"""

LONG_TRIPS_SQL = f"WITH raw AS ({RAW_TRIPS_SQL}) SELECT * FROM raw WHERE trip_distance > 20"

APPLY_RETENTION_SQL = f"""WITH raw AS ({RAW_TRIPS_SQL})
SELECT * FROM raw WHERE pickup_datetime >= TIMESTAMP '2025-03-01 00:00:00' OR pickup_datetime IS NULL
"""

OUT_OF_MONTH_ROWS_SQL = """
SELECT source_file, file_month, count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE tpep_pickup_datetime < file_month)::BIGINT AS earlier_rows,
       count(*) FILTER (WHERE tpep_pickup_datetime >= file_month + INTERVAL 1 MONTH)::BIGINT AS later_rows
FROM (
  SELECT *, try_strptime(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01', '%Y-%m-%d')::DATE
            AS file_month
  FROM taxi_trips
)
GROUP BY source_file, file_month
"""

WITH_ZONE_NAMES_SQL = f"""{MART_LAYERS}
SELECT z.zone_id, z.total_trips, z.popularity_pct, z.avg_revenue, z.total_revenue,
       l.borough, l.zone, l.service_zone
FROM zones z LEFT JOIN zone_lookup l ON l.location_id = z.zone_id
"""

ZONE_RANK_SQL = f"""{MART_LAYERS}
SELECT zone_id, total_trips, (rank() OVER (ORDER BY total_trips DESC))::INTEGER AS zone_rank FROM zones
"""

MOVING_AVERAGE_SQL = f"""{MART_LAYERS}
SELECT trip_date, total_trips,
       avg(total_trips) OVER (ORDER BY trip_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_trips
FROM daily
"""

DIFF_VS_YESTERDAY_SQL = f"""{MART_LAYERS}
SELECT trip_date, total_trips, (total_trips - lag(total_trips) OVER (ORDER BY trip_date))::BIGINT AS diff_trips
FROM daily
"""

MONTHLY_VOLUME_SQL = f"""{MART_LAYERS}
SELECT date_trunc('month', trip_date)::DATE AS trip_month, sum(total_trips)::BIGINT AS total_trips
FROM daily GROUP BY 1
"""

MONTHLY_DRIFT_SQL = f"""{MART_LAYERS},
months AS (
  SELECT date_trunc('month', trip_date)::DATE AS trip_month, sum(total_trips)::BIGINT AS total_trips,
         {_money_sum('total_revenue')} AS total_revenue
  FROM daily GROUP BY 1
),
priced AS (SELECT *, total_revenue / total_trips AS avg_revenue FROM months)
SELECT trip_month, total_trips, total_revenue, avg_revenue,
       (total_trips - lag(total_trips) OVER w) * 100.0 / nullif(lag(total_trips) OVER w, 0) AS trips_change_pct,
       (avg_revenue - lag(avg_revenue) OVER w) * 100.0 / nullif(lag(avg_revenue) OVER w, 0) AS revenue_change_pct
FROM priced WINDOW w AS (ORDER BY trip_month)
"""

WEEKDAY_VS_WEEKEND_SQL = f"""{TRIP_LAYERS}
SELECT day_type, count(*)::BIGINT AS total_trips, {_money_mean('total_amount')} AS avg_revenue,
       {_money_sum('total_amount')} AS total_revenue, {_money_mean('tip_percentage')} AS avg_tip_pct
FROM metrics GROUP BY 1
"""

TRIPS_BY_SUNDAY_WEEKDAY_SQL = f"""{TRIP_LAYERS}
SELECT dayofweek(pickup_datetime)::INTEGER AS sunday_dow, count(*)::BIGINT AS total_trips FROM metrics GROUP BY 1
"""

TRIP_DISTANCE_KM_SQL = f"""{TRIP_LAYERS}
SELECT vendor_id, pickup_datetime, pu_location_id, do_location_id, trip_distance,
       trip_distance * 1.60934 AS distance_km
FROM metrics
"""

TRIP_SURROGATE_KEYS_SQL = f"""{TRIP_LAYERS}
SELECT vendor_id, pickup_datetime, pu_location_id, total_amount,
       md5(concat_ws('|',
         CASE WHEN vendor_id IS NULL THEN chr(0) || 'N'
              ELSE length(vendor_id::VARCHAR)::VARCHAR || ':' || vendor_id::VARCHAR END,
         CASE WHEN pickup_datetime IS NULL THEN chr(0) || 'N'
              ELSE length(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'))::VARCHAR || ':'
                   || strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S') END)) AS trip_key
FROM metrics
"""

LOAD_SEED_SQL = "SELECT location_id, borough, zone, service_zone FROM zone_lookup"

TABLE_CHANGES_SQL = """
WITH ins AS (
  SELECT location_id, borough, zone, service_zone FROM zone_lookup
  EXCEPT ALL SELECT location_id, borough, zone, service_zone FROM zone_lookup_prev
), del AS (
  SELECT location_id, borough, zone, service_zone FROM zone_lookup_prev
  EXCEPT ALL SELECT location_id, borough, zone, service_zone FROM zone_lookup
), changes AS (
  SELECT *, 'INSERT' AS action FROM ins UNION ALL SELECT *, 'DELETE' FROM del
)
SELECT *, (count(DISTINCT action) OVER (PARTITION BY location_id)) = 2 AS is_update FROM changes
"""

ZONE_HISTORY_SCD2_SQL = """
WITH j AS (
  SELECT coalesce(n.location_id, p.location_id) AS location_id,
         p.location_id IS NOT NULL AS in_prev, n.location_id IS NOT NULL AS in_new,
         p.borough AS p_borough, p.zone AS p_zone, p.service_zone AS p_service,
         n.borough AS n_borough, n.zone AS n_zone, n.service_zone AS n_service,
         p.borough IS NOT DISTINCT FROM n.borough AND p.zone IS NOT DISTINCT FROM n.zone
           AND p.service_zone IS NOT DISTINCT FROM n.service_zone AS same
  FROM zone_lookup_prev p FULL OUTER JOIN zone_lookup n ON p.location_id = n.location_id
)
SELECT location_id, p_borough AS borough, p_zone AS zone, p_service AS service_zone,
       DATE '2025-01-01' AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM j WHERE in_prev AND in_new AND same
UNION ALL
SELECT location_id, p_borough, p_zone, p_service, DATE '2025-01-01', DATE '2025-07-01', false
FROM j WHERE in_prev AND NOT (in_new AND same)
UNION ALL
SELECT location_id, n_borough, n_zone, n_service, DATE '2025-07-01', NULL::DATE, true
FROM j WHERE in_new AND NOT (in_prev AND same)
"""

ZONE_OBJECTS_BY_BOROUGH_SQL = """
SELECT borough, count(*)::BIGINT AS zone_count,
       list({'location_id': location_id, 'borough': borough, 'zone': zone, 'service_zone': service_zone}
            ORDER BY location_id) AS zones
FROM zone_lookup GROUP BY borough
"""

_PENDING = """
SELECT s.file_name FROM stage_files s
WHERE s.file_name LIKE '%.parquet'
  AND NOT EXISTS (SELECT 1 FROM load_history h WHERE h.file_name = s.file_name
                  AND h.status IN ('LOADED', 'PARTIALLY_LOADED'))
"""

LOAD_NEW_FILES_SQL = f"""
SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, RatecodeID AS ratecode_id, store_and_fwd_flag,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       Airport_fee AS airport_fee, cbd_congestion_fee, source_file
FROM taxi_trips WHERE source_file IN ({_PENDING})
"""

LOAD_MATCHING_SQL = """
SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, RatecodeID AS ratecode_id, store_and_fwd_flag,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       Airport_fee AS airport_fee, cbd_congestion_fee, source_file
FROM taxi_trips
WHERE source_file IN (SELECT file_name FROM stage_files
                      WHERE regexp_full_match(file_name, '.*_2025-0[1-3]_.*[.]parquet'))
"""

FILE_LOAD_STATUS_SQL = """
SELECT s.file_name, s.size_bytes, coalesce(a.attempts, 0)::BIGINT AS attempts, a.last_status, a.last_load_time,
       s.file_name LIKE '%.parquet' AND NOT coalesce(a.loaded, false) AS pending
FROM stage_files s LEFT JOIN (
  SELECT file_name, count(*) AS attempts, arg_max(status, last_load_time) AS last_status,
         max(last_load_time) AS last_load_time, bool_or(status IN ('LOADED', 'PARTIALLY_LOADED')) AS loaded
  FROM load_history GROUP BY file_name
) a ON a.file_name = s.file_name
"""

REFRESH_DAILY_COUNTS_SQL = f"""{TRIP_LAYERS}
SELECT CAST(pickup_datetime AS DATE) AS trip_date, count(*)::BIGINT AS total_trips FROM clean GROUP BY 1
"""

DROPOFF_ZONE_ANALYSIS_SQL = f"""{TRIP_LAYERS}
SELECT zone_id, total_trips,
       ((total_trips * 20000 + sum(total_trips) OVER ()) // (2 * sum(total_trips) OVER ()))::DOUBLE / 100
         AS popularity_pct,
       avg_revenue, total_revenue
FROM (
  SELECT do_location_id AS zone_id, count(*)::BIGINT AS total_trips,
         {_money_mean('total_amount')} AS avg_revenue, {_money_sum('total_amount')} AS total_revenue
  FROM metrics GROUP BY 1
)
"""

ZONE_PAIR_FLOWS_SQL = f"""{TRIP_LAYERS}
SELECT pickup_zone_id, dropoff_zone_id, total_trips,
       ((total_trips * 20000 + sum(total_trips) OVER ()) // (2 * sum(total_trips) OVER ()))::DOUBLE / 100
         AS trip_share_pct,
       avg_revenue, total_revenue
FROM (
  SELECT pu_location_id AS pickup_zone_id, do_location_id AS dropoff_zone_id, count(*)::BIGINT AS total_trips,
         {_money_mean('total_amount')} AS avg_revenue, {_money_sum('total_amount')} AS total_revenue
  FROM metrics GROUP BY 1, 2
)
"""

BOROUGH_SUMMARY_SQL = f"""{TRIP_LAYERS},
boroughs AS (
  SELECT l.borough, count(DISTINCT m.pu_location_id)::BIGINT AS zone_count, count(*)::BIGINT AS total_trips,
         sum(floor(m.total_amount * 100 + 0.5)::BIGINT) AS cents, count(m.total_amount) AS priced
  FROM metrics m LEFT JOIN zone_lookup l ON l.location_id = m.pu_location_id
  GROUP BY 1
)
SELECT borough, zone_count, total_trips,
       ((total_trips * 20000 + sum(total_trips) OVER ()) // (2 * sum(total_trips) OVER ()))::DOUBLE / 100
         AS trip_share_pct,
       (cents::DOUBLE / 100) / nullif(priced, 0) AS avg_revenue, cents::DOUBLE / 100 AS total_revenue
FROM boroughs
"""

DAILY_BY_BOROUGH_SQL = f"""{TRIP_LAYERS}
SELECT trip_date, borough, total_trips, (cents::DOUBLE / 100) / nullif(priced, 0) AS avg_revenue,
       cents::DOUBLE / 100 AS total_revenue
FROM (
  SELECT CAST(m.pickup_datetime AS DATE) AS trip_date, l.borough, count(*)::BIGINT AS total_trips,
         sum(floor(m.total_amount * 100 + 0.5)::BIGINT) AS cents, count(m.total_amount) AS priced
  FROM metrics m LEFT JOIN zone_lookup l ON l.location_id = m.pu_location_id
  GROUP BY 1, 2
)
"""

HOURLY_BY_DAY_TYPE_SQL = f"""{TRIP_LAYERS}
SELECT day_type, pickup_hour, count(*)::BIGINT AS total_trips, {_money_mean('total_amount')} AS avg_revenue,
       {_money_mean('avg_speed_mph')} AS avg_speed
FROM metrics GROUP BY 1, 2
"""

# The rejection report per landed file: raw trips keep the file they came from.
RAW_TRIPS_WITH_SOURCE_SQL = RAW_TRIPS_SQL.replace("\nFROM taxi_trips", ",\n       source_file\nFROM taxi_trips")
REJECTION_BY_FILE_SQL = f"""WITH raw AS ({RAW_TRIPS_WITH_SOURCE_SQL}),
enriched AS ({ENRICHED_SQL}),
rules AS ({RULES_SQL}),
tagged AS (SELECT *, {FIRST_RULE_SQL} AS first_rule FROM rules),
per_file AS (
  SELECT source_file, count(*) AS n,
         count(*) FILTER (WHERE NOT ok_amounts) AS f1, count(*) FILTER (WHERE first_rule = 'amounts') AS ff1,
         count(*) FILTER (WHERE NOT ok_distance) AS f2, count(*) FILTER (WHERE first_rule = 'distance') AS ff2,
         count(*) FILTER (WHERE NOT ok_zones) AS f3, count(*) FILTER (WHERE first_rule = 'zones') AS ff3,
         count(*) FILTER (WHERE NOT ok_chronology) AS f4, count(*) FILTER (WHERE first_rule = 'chronology') AS ff4,
         count(*) FILTER (WHERE NOT ok_duration) AS f5, count(*) FILTER (WHERE first_rule = 'duration') AS ff5,
         count(*) FILTER (WHERE NOT ok_speed) AS f6, count(*) FILTER (WHERE first_rule = 'speed') AS ff6,
         count(*) FILTER (WHERE first_rule IS NULL) AS kept
  FROM tagged GROUP BY source_file
),
counts AS (
  SELECT source_file, n, 1 AS rule_order, 'amounts' AS rule, f1 AS failed_rows, ff1 AS first_failed_rows FROM per_file
  UNION ALL SELECT source_file, n, 2, 'distance', f2, ff2 FROM per_file
  UNION ALL SELECT source_file, n, 3, 'zones', f3, ff3 FROM per_file
  UNION ALL SELECT source_file, n, 4, 'chronology', f4, ff4 FROM per_file
  UNION ALL SELECT source_file, n, 5, 'duration', f5, ff5 FROM per_file
  UNION ALL SELECT source_file, n, 6, 'speed', f6, ff6 FROM per_file
  UNION ALL SELECT source_file, n, 7, 'kept', kept, kept FROM per_file
)
SELECT source_file, rule_order::INTEGER AS rule_order, rule, failed_rows::BIGINT AS failed_rows,
       first_failed_rows::BIGINT AS first_failed_rows,
       ((failed_rows * 20000 + n) // (2 * n))::DOUBLE / 100 AS failed_pct
FROM counts
"""


def statements() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query whose result the SQL fixes."""
    return {
        "load_raw_trips": LOAD_RAW_TRIPS_SQL,
        "clean_trips": CLEAN_TRIPS_SQL,
        "trip_metrics": TRIP_METRICS_SQL,
        "fact_trips": TRIP_METRICS_SQL,
        "daily_summary": DAILY_SUMMARY_SQL,
        "zone_analysis": ZONE_ANALYSIS_SQL,
        "hourly_patterns": HOURLY_PATTERNS_SQL,
        "revenue_by_day_of_week": REVENUE_BY_DAY_OF_WEEK_SQL,
        "tips_by_payment_type": TIPS_BY_PAYMENT_TYPE_SQL,
        "speed_by_time_period": SPEED_BY_TIME_PERIOD_SQL,
        "kpi_summary": KPI_SUMMARY_SQL,
        "daily_series": DAILY_SERIES_SQL,
        "hourly_series": HOURLY_SERIES_SQL,
        "zones_by_volume": ZONES_BY_VOLUME_SQL,
        "top_zones": TOP_ZONES_SQL,
        "run_checks": RUN_CHECKS_SQL,
        "publish_marts": PUBLISH_MARTS_SQL,
        "grade_checks": GRADE_CHECKS_SQL,
        "build_marts_ungated": BUILD_MARTS_UNGATED_SQL,
        "rejection_report": REJECTION_REPORT_SQL,
        "quarantine_rejected_trips": QUARANTINE_REJECTED_TRIPS_SQL,
        "duplicate_trips_report": DUPLICATE_TRIPS_REPORT_SQL,
        "long_trips": LONG_TRIPS_SQL,
        "apply_retention": APPLY_RETENTION_SQL,
        "stream_ingest": LOAD_RAW_TRIPS_SQL,
        "out_of_month_rows": OUT_OF_MONTH_ROWS_SQL,
        "check_not_null": CHECK_NOT_NULL_SQL,
        "check_unique": CHECK_UNIQUE_SQL,
        "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
        "check_fares": CHECK_FARES_SQL,
        "check_distances": CHECK_DISTANCES_SQL,
        "check_chronology": CHECK_CHRONOLOGY_SQL,
        "check_speed": CHECK_SPEED_SQL,
        "check_daily_totals": CHECK_DAILY_TOTALS_SQL,
        "check_expression": CHECK_EXPRESSION_SQL,
        "check_freshness": CHECK_FRESHNESS_SQL,
        "check_relationship": CHECK_RELATIONSHIP_SQL,
        "with_zone_names": WITH_ZONE_NAMES_SQL,
        "zone_rank": ZONE_RANK_SQL,
        "moving_average": MOVING_AVERAGE_SQL,
        "diff_vs_yesterday": DIFF_VS_YESTERDAY_SQL,
        "monthly_volume": MONTHLY_VOLUME_SQL,
        "monthly_drift": MONTHLY_DRIFT_SQL,
        "weekday_vs_weekend": WEEKDAY_VS_WEEKEND_SQL,
        "trips_by_sunday_weekday": TRIPS_BY_SUNDAY_WEEKDAY_SQL,
        "trip_distance_km": TRIP_DISTANCE_KM_SQL,
        "trip_surrogate_keys": TRIP_SURROGATE_KEYS_SQL,
        "load_seed": LOAD_SEED_SQL,
        "table_changes": TABLE_CHANGES_SQL,
        "append_changes": TABLE_CHANGES_SQL,
        "zone_history_scd2": ZONE_HISTORY_SCD2_SQL,
        "zone_objects_by_borough": ZONE_OBJECTS_BY_BOROUGH_SQL,
        "load_new_files": LOAD_NEW_FILES_SQL,
        "load_matching": LOAD_MATCHING_SQL,
        "file_load_status": FILE_LOAD_STATUS_SQL,
        "refresh_daily_counts": REFRESH_DAILY_COUNTS_SQL,
        "borough_summary": BOROUGH_SUMMARY_SQL,
        "daily_by_borough": DAILY_BY_BOROUGH_SQL,
        "dropoff_zone_analysis": DROPOFF_ZONE_ANALYSIS_SQL,
        "zone_pair_flows": ZONE_PAIR_FLOWS_SQL,
        "hourly_by_day_type": HOURLY_BY_DAY_TYPE_SQL,
        "rejection_by_file": REJECTION_BY_FILE_SQL,
    }
