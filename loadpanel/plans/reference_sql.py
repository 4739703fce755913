"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement reads the raw tables as views named after them and is an
independent, row-at-a-time formulation of a query's definition, used by the
tests to check the Spark plans.  They share the common table expressions
below, which spell out the meter-file parsing and hourly rollup directly.
"""

from __future__ import annotations

NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Readings of the latest delivery of each station-day, one row per header label.
READINGS_CTE = rf"""
hdr AS (
  SELECT path, string_split(text, ',') AS cells FROM meter_lines WHERE line_no = 2
),
hdr_labels AS (
  SELECT path, s.i AS slot, trim(replace(cells[s.i + 1], '`', '')) AS raw_label
  FROM hdr, LATERAL (SELECT unnest(generate_series(1, len(cells) - 1)) AS i) s
),
norm AS (
  SELECT path, slot,
    CASE WHEN len(string_split(raw_label, ':')) >= 2
          AND regexp_full_match(trim(string_split(raw_label, ':')[1]), '^[+-]?[0-9]+$')
          AND regexp_full_match(trim(string_split(raw_label, ':')[2]), '^[+-]?[0-9]+$')
      THEN lpad(CAST(CAST(trim(string_split(raw_label, ':')[1]) AS INTEGER) AS VARCHAR), 2, '0') || ':' ||
           lpad(CAST(CAST(trim(string_split(raw_label, ':')[2]) AS INTEGER) AS VARCHAR), 2, '0')
      ELSE raw_label END AS time_label
  FROM hdr_labels
),
days AS (
  SELECT CAST(regexp_extract(path, '([0-9]+)\.csv$', 1) AS BIGINT) AS customer_id,
         trim(string_split(text, ',')[1]) AS reading_date, delivered_at, path, line_no, text
  FROM meter_lines WHERE line_no >= 3 AND trim(text) <> ''
),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, reading_date
                                 ORDER BY delivered_at DESC, path DESC, line_no DESC) AS rn
    FROM days) WHERE rn = 1
),
readings AS (
  SELECT w.customer_id, w.reading_date, n.slot, n.time_label,
    CASE WHEN regexp_full_match(w.reading_date, '^[0-9]{{8}}$')
          AND regexp_full_match(n.time_label, '^([01][0-9]|2[0-3]):[0-5][0-9]$')
          AND try_strptime(w.reading_date, '%Y%m%d') IS NOT NULL
      THEN CAST(try_strptime(w.reading_date, '%Y%m%d') AS TIMESTAMP)
           + to_minutes(CAST(substr(n.time_label, 1, 2) AS BIGINT) * 60 + CAST(substr(n.time_label, 4, 2) AS BIGINT))
      END AS ts,
    CASE WHEN regexp_full_match(trim(string_split(w.text, ',')[n.slot + 1]), '{NUMBER}')
      THEN TRY_CAST(trim(string_split(w.text, ',')[n.slot + 1]) AS DOUBLE) END AS load_kwh,
    w.path
  FROM win w JOIN norm n ON w.path = n.path
)"""

STATIONS_CTE = r"""
p AS (SELECT DISTINCT * FROM participants),
l AS (SELECT DISTINCT * FROM locations),
bad AS (
  SELECT customer_id FROM p GROUP BY customer_id HAVING count(*) > 1
  UNION SELECT customer_id FROM l GROUP BY customer_id HAVING count(*) > 1
),
meta AS (
  SELECT p.customer_id, p.public_private, p.business_type, p.contract_type, p.detailed_type,
    CASE WHEN regexp_full_match(trim(p.contract_power_kw), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
      THEN TRY_CAST(trim(p.contract_power_kw) AS DOUBLE) END AS contract_power_kw,
    p.total_quantity, p.charger_7kw, p.charger_8kw, p.other_slow_charger, p.charger_50kw,
    p.other_fast_charger, l.participate_program, l.province, l.city, l.address
  FROM p LEFT JOIN l ON p.customer_id = l.customer_id
  WHERE p.customer_id NOT IN (SELECT customer_id FROM bad)
)"""

EVENTS_CTE = r"""
ev AS (
  SELECT customer_id,
    CAST(strptime(CAST(event_date AS VARCHAR), '%Y%m%d') AS TIMESTAMP) + to_hours(CAST(event_time AS BIGINT)) AS event_hour,
    coalesce(sum(performance_kwh), 0.0) AS dr_performance_kwh_hourly,
    count(*) AS dr_record_count, true AS is_dr_event
  FROM dr_records
  WHERE customer_id IS NOT NULL AND event_date IS NOT NULL AND event_time IS NOT NULL
    AND regexp_full_match(CAST(event_date AS VARCHAR), '^[0-9]{8}$')
    AND try_strptime(CAST(event_date AS VARCHAR), '%Y%m%d') IS NOT NULL
  GROUP BY 1, 2
)"""

HOURLY_CTE = f"""
{READINGS_CTE},
{STATIONS_CTE},
{EVENTS_CTE},
hourly AS (
  SELECT r.customer_id, date_trunc('hour', r.ts) AS timestamp_hour,
    CAST(sum(CAST(r.load_kwh AS DECIMAL(38, 10))) AS DOUBLE) AS load_kwh_hourly, CAST(count(r.load_kwh) AS INTEGER) AS observed_quarters,
    CAST(greatest(4 - count(r.load_kwh), 0) AS INTEGER) AS missing_quarters
  FROM readings r WHERE r.ts IS NOT NULL GROUP BY 1, 2
),
hourly_load AS (
  SELECT h.*, coalesce(e.is_dr_event, false) AS is_dr_event, e.dr_performance_kwh_hourly
  FROM hourly h
  LEFT JOIN ev e ON h.customer_id = e.customer_id AND h.timestamp_hour = e.event_hour
  WHERE h.customer_id IN (SELECT customer_id FROM meta)
)"""

FORECASTS_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, model, target_hour
                                 ORDER BY issued_at DESC, forecast_id DESC) AS rn
    FROM forecasts WHERE issued_at <= target_hour) WHERE rn = 1
),
eff AS (
  SELECT l.customer_id, l.model, l.target_hour, l.forecast_id, l.issued_at, h.load_kwh_hourly AS actual,
         l.predicted_kwh, l.predicted_level, l.level_probs
  FROM latest l JOIN hourly_load h ON l.customer_id = h.customer_id AND l.target_hour = h.timestamp_hour
  WHERE h.load_kwh_hourly IS NOT NULL
)"""

DR_EVENT_HOURS_SQL = f"WITH {EVENTS_CTE.strip()} SELECT * FROM ev"

STATION_METADATA_SQL = f"WITH {STATIONS_CTE.strip()} SELECT * FROM meta"

HOURLY_LOAD_SQL = f"""WITH {HOURLY_CTE.strip()}
SELECT h.customer_id, h.timestamp_hour, h.load_kwh_hourly, h.observed_quarters, h.missing_quarters,
       h.is_dr_event, h.dr_performance_kwh_hourly, m.public_private, m.business_type, m.contract_type,
       m.detailed_type, m.contract_power_kw, m.total_quantity, m.charger_7kw, m.charger_8kw,
       m.other_slow_charger, m.charger_50kw, m.other_fast_charger, m.participate_program, m.province,
       m.city, m.address
FROM hourly_load h JOIN meta m ON h.customer_id = m.customer_id"""

STATION_SUMMARY_SQL = f"""WITH {HOURLY_CTE.strip()}
SELECT r.customer_id,
  count(*) AS rows_total, count(r.load_kwh) AS non_null_rows, count(*) - count(r.load_kwh) AS missing_rows,
  (count(*) - count(r.load_kwh)) / count(*) AS missing_ratio,
  count(e.event_hour) AS dr_event_quarter_rows, count(DISTINCT e.event_hour) AS dr_event_hour_count,
  min(r.ts) AS start_timestamp, max(r.ts) AS end_timestamp
FROM readings r
LEFT JOIN ev e ON r.customer_id = e.customer_id AND date_trunc('hour', r.ts) = e.event_hour
WHERE r.customer_id IN (SELECT customer_id FROM meta)
GROUP BY r.customer_id"""

EFFECTIVE_FORECASTS_SQL = f"""WITH {HOURLY_CTE.strip()}, {FORECASTS_CTE.strip()}
SELECT * FROM eff"""

FORECAST_METRICS_SQL = f"""WITH {HOURLY_CTE.strip()}, {FORECASTS_CTE.strip()}
SELECT model, count(*) AS n, avg(abs(actual - predicted_kwh)) AS mae,
  sqrt(avg((actual - predicted_kwh) ^ 2)) AS rmse,
  100 * avg(CASE WHEN actual > 0 THEN abs(actual - predicted_kwh) / actual END) AS mape_pct,
  CASE WHEN var_pop(actual) <> 0 THEN 1 - avg((actual - predicted_kwh) ^ 2) / var_pop(actual) END AS r2
FROM eff WHERE predicted_kwh IS NOT NULL GROUP BY model"""

WEATHER_HOURLY_SQL = """WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city, start_epoch ORDER BY fetched_at DESC) AS rn
    FROM weather_responses) WHERE rn = 1
),
el AS (
  SELECT city, fetched_at, k,
    TIMESTAMP '1970-01-01 00:00:00' + to_seconds(start_epoch + k * step_seconds + 9 * 3600) AS timestamp_hour,
    temperature_2m[k + 1] AS temperature_c, relative_humidity_2m[k + 1] AS humidity_pct,
    precipitation[k + 1] AS precipitation_mm, wind_speed_10m[k + 1] AS wind_speed_kmh,
    cloud_cover[k + 1] AS cloud_cover_pct
  FROM latest, LATERAL (SELECT unnest(generate_series(0, CAST(ceil((end_epoch - start_epoch) / step_seconds) AS BIGINT) - 1)) AS k) s
  WHERE step_seconds > 0 AND start_epoch + k * step_seconds < end_epoch
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city, timestamp_hour ORDER BY fetched_at DESC) AS rn FROM el
  ) WHERE rn = 1
)
SELECT timestamp_hour, city, temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh,
       cloud_cover_pct, coalesce(precipitation_mm > 0, false) AS is_raining
FROM best"""

CLASSIFICATION_METRICS_SQL = f"""WITH {HOURLY_CTE.strip()}, {FORECASTS_CTE.strip()},
lv AS (
  SELECT model, predicted_level,
    CASE WHEN actual < 0.1 THEN 0 WHEN actual < 5 THEN 1 WHEN actual < 20 THEN 2 ELSE 3 END AS actual_level
  FROM eff WHERE predicted_level IS NOT NULL AND actual >= 0
),
cls AS (SELECT unnest([0, 1, 2, 3]) AS c),
per AS (
  SELECT model, c,
    sum(CASE WHEN actual_level = c AND predicted_level = c THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN predicted_level = c THEN 1 ELSE 0 END) AS pn,
    sum(CASE WHEN actual_level = c THEN 1 ELSE 0 END) AS an
  FROM lv, cls GROUP BY model, c
),
f AS (SELECT model, c, an, CASE WHEN pn + an > 0 THEN 2.0 * tp / (pn + an) END AS f1 FROM per)
SELECT t.model, t.n, t.accuracy, m.macro_f1, m.weighted_f1, m.f1_idle, m.f1_low, m.f1_medium, m.f1_high
FROM (SELECT model, count(*) AS n, avg(CASE WHEN actual_level = predicted_level THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM lv GROUP BY model) t
JOIN (SELECT model, avg(f1) AS macro_f1, sum(f1 * an) / sum(CASE WHEN f1 IS NOT NULL THEN an END) AS weighted_f1,
        max(CASE WHEN c = 0 THEN f1 END) AS f1_idle, max(CASE WHEN c = 1 THEN f1 END) AS f1_low,
        max(CASE WHEN c = 2 THEN f1 END) AS f1_medium, max(CASE WHEN c = 3 THEN f1 END) AS f1_high
      FROM f GROUP BY model) m ON t.model = m.model"""

REFERENCE_SQL = {
    "dr_event_hours": DR_EVENT_HOURS_SQL,
    "station_metadata": STATION_METADATA_SQL,
    "hourly_load": HOURLY_LOAD_SQL,
    "station_summary": STATION_SUMMARY_SQL,
    "effective_forecasts": EFFECTIVE_FORECASTS_SQL,
    "forecast_metrics": FORECAST_METRICS_SQL,
    "weather_hourly": WEATHER_HOURLY_SQL,
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
}

# The cleaning chain: summary, quality gate, period trim, gap fill, clamp, outlier flags.
CLEAN_CTE = f"""
{HOURLY_CTE.strip()},
summary AS (
  SELECT r.customer_id, count(*) - count(r.load_kwh) AS missing_rows,
         min(r.ts) AS start_timestamp, max(r.ts) AS end_timestamp
  FROM readings r WHERE r.customer_id IN (SELECT customer_id FROM meta) GROUP BY r.customer_id
),
gate0 AS (
  SELECT customer_id, missing_rows, start_timestamp, end_timestamp,
    CAST(floor(epoch(end_timestamp - start_timestamp) / 86400) AS BIGINT) + 1 AS active_days
  FROM summary
),
gate AS (
  SELECT customer_id, active_days,
    CASE WHEN active_days IS NOT NULL
      THEN least(greatest((missing_rows / 4.0) / (active_days * 24.0), 0.0), 1.0) END AS in_period_missing_ratio
  FROM gate0
),
trimmed AS (
  SELECT h.* FROM hourly_load h JOIN gate g ON h.customer_id = g.customer_id
  JOIN summary s ON h.customer_id = s.customer_id
  WHERE coalesce(g.in_period_missing_ratio < 0.7, false)
    AND h.timestamp_hour >= s.start_timestamp AND h.timestamp_hour <= s.end_timestamp
),
filled0 AS (
  SELECT *, last_value(load_kwh_hourly IGNORE NULLS) OVER (
      PARTITION BY customer_id ORDER BY timestamp_hour ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prev
  FROM trimmed
),
filled AS (
  SELECT *,
    CASE WHEN load_kwh_hourly IS NULL THEN prev ELSE load_kwh_hourly END AS f,
    load_kwh_hourly IS NULL AND prev IS NOT NULL AS imputed_ffill
  FROM filled0
),
clean AS (
  SELECT customer_id, timestamp_hour, is_dr_event, imputed_ffill,
    CASE WHEN f < 0 THEN 0.0 ELSE f END AS load_kwh_clean, coalesce(f < 0, false) AS load_flag_negative_corrected
  FROM filled
),
stats AS (
  SELECT *,
    avg(CASE WHEN NOT is_dr_event AND NOT imputed_ffill THEN load_kwh_clean END) OVER w AS station_mean,
    stddev_samp(CASE WHEN NOT is_dr_event AND NOT imputed_ffill THEN load_kwh_clean END) OVER w AS station_std,
    quantile_cont(CASE WHEN NOT is_dr_event AND NOT imputed_ffill THEN load_kwh_clean END, 0.25) OVER w AS station_q25,
    quantile_cont(CASE WHEN NOT is_dr_event AND NOT imputed_ffill THEN load_kwh_clean END, 0.75) OVER w AS station_q75
  FROM clean WINDOW w AS (PARTITION BY customer_id)
),
flagged AS (
  SELECT *,
    coalesce(abs(load_kwh_clean - station_mean) > 4 * station_std, false) AS load_flag_outlier_zscore,
    coalesce(load_kwh_clean > station_q75 + 1.5 * (station_q75 - station_q25), false) AS load_flag_outlier_iqr
  FROM stats
),
profile AS (
  SELECT * FROM flagged
  WHERE load_kwh_clean IS NOT NULL AND NOT is_dr_event AND NOT imputed_ffill
    AND NOT (load_flag_outlier_zscore OR load_flag_outlier_iqr)
)"""

# Modelling rows, capped target, lags and rolling statistics.
FEATURE_CTE = f"""
{CLEAN_CTE.strip()},
kept AS (
  SELECT customer_id, timestamp_hour, load_kwh_clean,
    quantile_cont(load_kwh_clean, 0.995) OVER (PARTITION BY customer_id) AS cap
  FROM clean WHERE load_kwh_clean IS NOT NULL AND NOT is_dr_event
),
modelling AS (
  SELECT customer_id, timestamp_hour, least(load_kwh_clean, cap) AS target, cap, load_kwh_clean > cap AS capped
  FROM kept
),
lagged AS (
  SELECT customer_id, timestamp_hour, target,
    lag(target, 1) OVER w AS load_lag_1h, lag(target, 2) OVER w AS load_lag_2h,
    lag(target, 3) OVER w AS load_lag_3h, lag(target, 24) OVER w AS load_lag_24h,
    lag(target, 168) OVER w AS load_lag_168h
  FROM modelling WINDOW w AS (PARTITION BY customer_id ORDER BY timestamp_hour)
),
split AS (
  SELECT *, CASE WHEN timestamp_hour < TIMESTAMP '2022-07-01 00:00:00' THEN 'train' ELSE 'test' END AS split
  FROM lagged WHERE load_lag_168h IS NOT NULL
)"""

STATION_QUALITY_GATE_SQL = f"""WITH {CLEAN_CTE.strip()}
SELECT customer_id, active_days, in_period_missing_ratio,
  coalesce(in_period_missing_ratio < 0.7, false) AS usable, coalesce(active_days < 180, false) AS short_window
FROM gate"""

GAP_FILL_AND_CLAMP_SQL = f"""WITH {CLEAN_CTE.strip()}
SELECT customer_id, timestamp_hour, load_kwh_clean, imputed_ffill, load_flag_negative_corrected FROM clean"""

OUTLIER_FLAGS_SQL = f"""WITH {CLEAN_CTE.strip()}
SELECT customer_id, timestamp_hour, load_kwh_clean, station_mean, station_std, station_q25, station_q75,
  load_flag_outlier_zscore, load_flag_outlier_iqr, load_flag_outlier_zscore OR load_flag_outlier_iqr AS load_flag_outlier
FROM flagged"""

MEAN_CLEAN_LOAD_BY_HOUR_SQL = f"""WITH {CLEAN_CTE.strip()}
SELECT CAST(hour(timestamp_hour) AS INTEGER) AS hour, avg(load_kwh_clean) AS mean_load_kwh, count(*) AS rows
FROM profile GROUP BY 1"""

MODELLING_ROWS_CAPPED_SQL = f"""WITH {FEATURE_CTE.strip()}
SELECT customer_id, timestamp_hour, target, cap, capped FROM modelling"""

LAG_FEATURES_SQL = f"""WITH {FEATURE_CTE.strip()}
SELECT * FROM lagged"""

TIME_SPLIT_SHARES_SQL = f"""WITH {FEATURE_CTE.strip()}
SELECT split, count(*) AS rows, count(DISTINCT customer_id) AS stations,
  count(*) / (SELECT count(*) FROM split) AS share
FROM split GROUP BY split"""

PERSISTENCE_BASELINE_SQL = f"""WITH {FEATURE_CTE.strip()}
SELECT 'persistence_24h' AS model, count(*) AS n, avg(abs(target - load_lag_24h)) AS mae,
  sqrt(avg((target - load_lag_24h) ^ 2)) AS rmse,
  100 * avg(CASE WHEN target > 0 THEN abs(target - load_lag_24h) / target END) AS mape_pct,
  CASE WHEN var_pop(target) <> 0 THEN 1 - avg((target - load_lag_24h) ^ 2) / var_pop(target) END AS r2
FROM split WHERE split = 'test'"""

STATION_HOUR_MEAN_BASELINE_SQL = f"""WITH {FEATURE_CTE.strip()},
means AS (SELECT customer_id, hour(timestamp_hour) AS h, avg(target) AS m FROM split WHERE split = 'train' GROUP BY 1, 2),
pred AS (
  SELECT t.target AS actual,
    coalesce(m.m, (SELECT avg(target) FROM split WHERE split = 'train')) AS predicted
  FROM split t LEFT JOIN means m ON t.customer_id = m.customer_id AND hour(t.timestamp_hour) = m.h
  WHERE t.split = 'test'
)
SELECT 'station_hour_mean' AS model, count(*) AS n, avg(abs(actual - predicted)) AS mae,
  sqrt(avg((actual - predicted) ^ 2)) AS rmse,
  100 * avg(CASE WHEN actual > 0 THEN abs(actual - predicted) / actual END) AS mape_pct,
  CASE WHEN var_pop(actual) <> 0 THEN 1 - avg((actual - predicted) ^ 2) / var_pop(actual) END AS r2
FROM pred"""

CLASS_WEIGHTS_SQL = f"""WITH {FEATURE_CTE.strip()},
lv AS (
  SELECT CASE WHEN target < 0 THEN -1 WHEN target < 0.1 THEN 0 WHEN target < 5 THEN 1
              WHEN target < 20 THEN 2 ELSE 3 END AS level
  FROM split WHERE split = 'train'
)
SELECT level, count(*) AS rows, (SELECT count(*) FROM lv) / (4.0 * count(*)) AS weight FROM lv GROUP BY level"""

REFERENCE_SQL.update({
    "mean_clean_load_by_hour": MEAN_CLEAN_LOAD_BY_HOUR_SQL,
})

ROLLING_FEATURES_SQL = f"""WITH {FEATURE_CTE.strip()}
SELECT customer_id, timestamp_hour,
  avg(target) OVER w6 AS load_roll_mean_6h, stddev_samp(target) OVER w6 AS load_roll_std_6h,
  avg(target) OVER w12 AS load_roll_mean_12h, stddev_samp(target) OVER w12 AS load_roll_std_12h,
  avg(target) OVER w24 AS load_roll_mean_24h, stddev_samp(target) OVER w24 AS load_roll_std_24h,
  avg(target) OVER w168 AS load_roll_mean_7d, stddev_samp(target) OVER w168 AS load_roll_std_7d
FROM modelling
WINDOW w6 AS (PARTITION BY customer_id ORDER BY timestamp_hour ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
       w12 AS (PARTITION BY customer_id ORDER BY timestamp_hour ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
       w24 AS (PARTITION BY customer_id ORDER BY timestamp_hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
       w168 AS (PARTITION BY customer_id ORDER BY timestamp_hour ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)"""

WEATHER_CTE = f"""
wx AS ({WEATHER_HOURLY_SQL.replace("WITH latest AS", "WITH latest AS", 1)})"""

WEATHER_DAILY_SQL = f"""WITH {WEATHER_CTE.strip()}
SELECT city, CAST(timestamp_hour AS DATE) AS day, avg(temperature_c) AS mean_temperature_c,
  avg(wind_speed_kmh) AS mean_wind_speed_kmh, avg(humidity_pct) AS mean_humidity_pct,
  avg(cloud_cover_pct) AS mean_cloud_cover_pct, count(*) AS hours
FROM wx GROUP BY 1, 2"""

WEATHER_MONTHLY_PRECIPITATION_SQL = f"""WITH {WEATHER_CTE.strip()}
SELECT city, last_day(CAST(timestamp_hour AS DATE)) AS month_end, coalesce(sum(precipitation_mm), 0.0) AS precipitation_mm
FROM wx GROUP BY 1, 2"""

LOAD_DISTRIBUTION_SQL = f"""WITH {HOURLY_CTE.strip()},
obs AS (SELECT * FROM hourly_load WHERE load_kwh_hourly IS NOT NULL AND NOT is_dr_event),
st AS (SELECT customer_id, avg(load_kwh_hourly) AS m FROM obs GROUP BY 1)
SELECT count(*) AS rows,
  quantile_cont(load_kwh_hourly, 0.10) AS p10, quantile_cont(load_kwh_hourly, 0.25) AS p25,
  quantile_cont(load_kwh_hourly, 0.50) AS p50, quantile_cont(load_kwh_hourly, 0.75) AS p75,
  quantile_cont(load_kwh_hourly, 0.90) AS p90, quantile_cont(load_kwh_hourly, 0.95) AS p95,
  quantile_cont(load_kwh_hourly, 0.99) AS p99,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE load_kwh_hourly = 0) / count(*) END AS zero_share,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE load_kwh_hourly < 0) END AS negative_count,
  (SELECT quantile_cont(m, 0.95) FROM st) AS p95_station_mean
FROM obs"""

DR_TIMING_SQL = f"""WITH {HOURLY_CTE.strip()},
dr AS (SELECT * FROM hourly_load WHERE is_dr_event AND load_kwh_hourly IS NOT NULL)
SELECT 'hour' AS dimension, CAST(hour(timestamp_hour) AS VARCHAR) AS value, count(*) AS rows FROM dr GROUP BY 1, 2
UNION ALL
SELECT 'year_month', strftime(timestamp_hour, '%Y-%m'), count(*) FROM dr GROUP BY 1, 2"""

GEOCODE_STATIONS_SQL = f"""WITH {STATIONS_CTE.strip()},
gz AS (SELECT lower(trim(query)) AS k, arg_min(lat, query) AS lat, arg_min(lon, query) AS lon FROM gazetteer GROUP BY 1),
j AS (
  SELECT m.customer_id, m.address, m.city, m.province, a.lat AS alat, a.lon AS alon, c.lat AS clat, c.lon AS clon
  FROM meta m
  LEFT JOIN gz a ON lower(trim(m.address)) = a.k
  LEFT JOIN gz c ON m.city IS NOT NULL AND m.province IS NOT NULL
                 AND lower(trim(m.city || ', ' || m.province || ', South Korea')) = c.k
)
SELECT customer_id, address, city, province,
  CASE WHEN alat IS NOT NULL THEN alat ELSE clat END AS lat,
  CASE WHEN alat IS NOT NULL THEN alon ELSE clon END AS lon,
  CASE WHEN alat IS NOT NULL THEN 'ok' WHEN clat IS NOT NULL THEN 'fallback_city' ELSE 'failed' END AS geocode_status
FROM j"""

REFERENCE_SQL.update({
    "weather_daily": WEATHER_DAILY_SQL,
    "weather_monthly_precipitation": WEATHER_MONTHLY_PRECIPITATION_SQL,
    "load_distribution": LOAD_DISTRIBUTION_SQL,
    "dr_timing": DR_TIMING_SQL,
    "geocode_stations": GEOCODE_STATIONS_SQL,
})

KWH_CTE = f"""{HOURLY_CTE.strip()}, {FORECASTS_CTE.strip()},
kwh AS (SELECT *, actual - predicted_kwh AS r FROM eff WHERE predicted_kwh IS NOT NULL)"""

LEVEL_CTE = f"""{HOURLY_CTE.strip()}, {FORECASTS_CTE.strip()},
lv AS (
  SELECT *, CASE WHEN actual < 0.1 THEN 0 WHEN actual < 5 THEN 1 WHEN actual < 20 THEN 2 ELSE 3 END AS actual_level
  FROM eff WHERE predicted_level IS NOT NULL AND actual >= 0
)"""

RESIDUAL_SUMMARY_SQL = f"""WITH {KWH_CTE}
SELECT model, count(*) AS n, avg(r) AS mean_residual, median(r) AS median_residual,
  stddev_samp(r) AS std_residual,
  CASE WHEN count(*) >= 3 AND stddev_pop(r) > 0 THEN skewness(r) END AS skewness
FROM kwh GROUP BY model"""

ERROR_BY_HOUR_WEEKDAY_SQL = f"""WITH {KWH_CTE}
SELECT model, 'hour' AS dimension, CAST(hour(target_hour) AS INTEGER) AS value, avg(abs(r)) AS mae,
  avg(r) AS mean_residual, count(*) AS rows FROM kwh GROUP BY 1, 2, 3
UNION ALL
SELECT model, 'weekday', CAST((dayofweek(target_hour) + 6) % 7 AS INTEGER), avg(abs(r)), avg(r), count(*)
FROM kwh GROUP BY 1, 2, 3"""

ERROR_BY_MAGNITUDE_SQL = f"""WITH {KWH_CTE},
b AS (
  SELECT model, abs(r) AS e, CASE WHEN actual <= 0 THEN NULL WHEN actual <= 1 THEN '0-1' WHEN actual <= 5 THEN '1-5'
    WHEN actual <= 15 THEN '5-15' WHEN actual <= 30 THEN '15-30' WHEN actual <= 50 THEN '30-50' ELSE '50+' END AS load_bin
  FROM kwh
),
grid AS (SELECT DISTINCT model, unnest(['0-1', '1-5', '5-15', '15-30', '30-50', '50+']) AS load_bin FROM kwh)
SELECT g.model, g.load_bin, avg(b.e) AS mae, count(b.e) AS rows
FROM grid g LEFT JOIN b ON g.model = b.model AND g.load_bin = b.load_bin GROUP BY 1, 2"""

WORST_PREDICTIONS_SQL = f"""WITH {KWH_CTE},
ranked AS (
  SELECT *, abs(r) AS abs_error,
    row_number() OVER (PARTITION BY model ORDER BY abs(r) DESC, customer_id, target_hour) AS rank
  FROM kwh
)
SELECT model, CAST(rank AS INTEGER) AS rank, customer_id, target_hour, CAST(hour(target_hour) AS INTEGER) AS hour,
  dayofweek(target_hour) IN (0, 6) AS is_weekend, actual, predicted_kwh, abs_error
FROM ranked WHERE rank <= 20"""

CONFUSION_MATRIX_SQL = f"""WITH {LEVEL_CTE},
grid AS (SELECT DISTINCT model, a.x AS actual_level, p.x AS predicted_level
         FROM lv, (SELECT unnest([0, 1, 2, 3]) AS x) a, (SELECT unnest([0, 1, 2, 3]) AS x) p),
c AS (SELECT model, actual_level, predicted_level, count(*) AS n FROM lv GROUP BY 1, 2, 3),
s AS (SELECT model, actual_level, count(*) AS n FROM lv GROUP BY 1, 2)
SELECT g.model, g.actual_level, g.predicted_level, coalesce(c.n, 0) AS count,
  CASE WHEN s.n > 0 THEN coalesce(c.n, 0) / s.n END AS rate
FROM grid g
LEFT JOIN c ON g.model = c.model AND g.actual_level = c.actual_level AND g.predicted_level = c.predicted_level
LEFT JOIN s ON g.model = s.model AND g.actual_level = s.actual_level"""

CONFIDENCE_SUMMARY_SQL = f"""WITH {LEVEL_CTE},
c AS (SELECT model, actual_level = predicted_level AS ok, list_max(level_probs) AS conf FROM lv WHERE level_probs IS NOT NULL)
SELECT model, count(*) FILTER (WHERE ok) AS right_rows, count(*) FILTER (WHERE NOT ok) AS wrong_rows,
  avg(conf) FILTER (WHERE ok) AS mean_conf_right, avg(conf) FILTER (WHERE NOT ok) AS mean_conf_wrong,
  avg(conf) FILTER (WHERE ok) - avg(conf) FILTER (WHERE NOT ok) AS gap
FROM c GROUP BY model"""

PEAK_TROUGH_HOURS_SQL = f"""WITH {CLEAN_CTE.strip()},
h AS (SELECT CAST(hour(timestamp_hour) AS INTEGER) AS hour, avg(load_kwh_clean) AS m FROM profile GROUP BY 1)
SELECT (SELECT hour FROM h ORDER BY m DESC, hour LIMIT 1) AS peak_hour,
       (SELECT m FROM h ORDER BY m DESC, hour LIMIT 1) AS peak_mean,
       (SELECT hour FROM h ORDER BY m ASC, hour LIMIT 1) AS trough_hour,
       (SELECT m FROM h ORDER BY m ASC, hour LIMIT 1) AS trough_mean
WHERE (SELECT count(*) FROM h) > 0"""

LARGEST_OUTLIERS_SQL = f"""WITH {CLEAN_CTE.strip()},
o AS (
  SELECT *, row_number() OVER (ORDER BY load_kwh_clean DESC, customer_id, timestamp_hour) AS rank
  FROM flagged WHERE load_flag_outlier_zscore OR load_flag_outlier_iqr
)
SELECT CAST(rank AS INTEGER) AS rank, customer_id, timestamp_hour, load_kwh_clean, station_mean, station_std,
  load_flag_outlier_zscore, load_flag_outlier_iqr
FROM o WHERE rank <= 20"""

DR_VS_NORMAL_SQL = f"""WITH {CLEAN_CTE.strip()},
drs AS (SELECT DISTINCT customer_id FROM hourly_load WHERE is_dr_event),
d AS (SELECT CAST(hour(timestamp_hour) AS INTEGER) AS hour, avg(load_kwh_hourly) AS dr_mean, count(*) AS dr_rows
      FROM hourly_load WHERE is_dr_event AND load_kwh_hourly IS NOT NULL GROUP BY 1),
n AS (SELECT CAST(hour(timestamp_hour) AS INTEGER) AS hour, avg(load_kwh_clean) AS normal_mean, count(*) AS normal_rows
      FROM profile WHERE customer_id IN (SELECT customer_id FROM drs) GROUP BY 1)
SELECT coalesce(d.hour, n.hour) AS hour, d.dr_mean, n.normal_mean,
  coalesce(d.dr_rows, 0) AS dr_rows, coalesce(n.normal_rows, 0) AS normal_rows
FROM d FULL OUTER JOIN n ON d.hour = n.hour"""

REFERENCE_SQL.update({
    "residual_summary": RESIDUAL_SUMMARY_SQL,
    "error_by_hour_weekday": ERROR_BY_HOUR_WEEKDAY_SQL,
    "error_by_magnitude": ERROR_BY_MAGNITUDE_SQL,
    "worst_predictions": WORST_PREDICTIONS_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "confidence_summary": CONFIDENCE_SUMMARY_SQL,
    "peak_trough_hours": PEAK_TROUGH_HOURS_SQL,
    "largest_outliers": LARGEST_OUTLIERS_SQL,
    "dr_vs_normal": DR_VS_NORMAL_SQL,
})

MISCLASSIFICATION_PATTERNS_SQL = f"""WITH {LEVEL_CTE},
c AS (SELECT model, actual_level, predicted_level, count(*) AS n FROM lv GROUP BY 1, 2, 3),
top AS (
  SELECT model, actual_level, predicted_level AS top_destination FROM (
    SELECT *, row_number() OVER (PARTITION BY model, actual_level ORDER BY n DESC, predicted_level) AS k
    FROM c WHERE predicted_level <> actual_level) WHERE k = 1
)
SELECT c.model, c.actual_level, sum(n) AS support,
  coalesce(sum(n) FILTER (WHERE predicted_level <> c.actual_level), 0) AS wrong,
  coalesce(sum(n) FILTER (WHERE predicted_level <> c.actual_level), 0) / sum(n) AS wrong_share,
  coalesce(sum(n) FILTER (WHERE abs(predicted_level - c.actual_level) = 1), 0) AS adjacent_wrong,
  coalesce(sum(n) FILTER (WHERE abs(predicted_level - c.actual_level) >= 2), 0) AS distant_wrong,
  any_value(t.top_destination) AS top_destination
FROM c LEFT JOIN top t ON c.model = t.model AND c.actual_level = t.actual_level
GROUP BY c.model, c.actual_level"""

ACCURACY_BY_TIME_SQL = f"""WITH {LEVEL_CTE},
x AS (SELECT *, CASE WHEN actual_level = predicted_level THEN 1.0 ELSE 0.0 END AS ok FROM lv)
SELECT model, 'hour' AS dimension, CAST(hour(target_hour) AS INTEGER) AS value, -1 AS level,
  count(*) AS rows, avg(ok) AS accuracy FROM x GROUP BY 1, 2, 3, 4
UNION ALL
SELECT model, 'weekday', CAST((dayofweek(target_hour) + 6) % 7 AS INTEGER), -1, count(*), avg(ok) FROM x GROUP BY 1, 2, 3, 4
UNION ALL
SELECT model, 'hour_recall', CAST(hour(target_hour) AS INTEGER), actual_level, count(*), avg(ok) FROM x GROUP BY 1, 2, 3, 4"""

DESCRIBE_COLUMNS_SQL = f"""WITH {HOURLY_CTE.strip()},
h AS (SELECT l.*, m.contract_power_kw, m.total_quantity FROM hourly_load l JOIN meta m ON l.customer_id = m.customer_id),
long AS (
  SELECT 'load_kwh_hourly' AS column_name, load_kwh_hourly AS x FROM h
  UNION ALL SELECT 'observed_quarters', CAST(observed_quarters AS DOUBLE) FROM h
  UNION ALL SELECT 'missing_quarters', CAST(missing_quarters AS DOUBLE) FROM h
  UNION ALL SELECT 'dr_performance_kwh_hourly', dr_performance_kwh_hourly FROM h
  UNION ALL SELECT 'contract_power_kw', contract_power_kw FROM h
  UNION ALL SELECT 'total_quantity', CAST(total_quantity AS DOUBLE) FROM h
)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM long GROUP BY column_name"""

WEEKEND_HOLIDAY_RATIOS_SQL = f"""WITH {CLEAN_CTE.strip()},
hol AS (SELECT DISTINCT holiday_date FROM holidays),
prof_cal AS (
  SELECT load_kwh_clean AS x, (dayofweek(timestamp_hour) + 6) % 7 >= 5 AS we,
    CAST(timestamp_hour AS DATE) IN (SELECT holiday_date FROM hol) AS ho, year(timestamp_hour) AS y
  FROM profile
),
m AS (
  SELECT avg(x) FILTER (WHERE we) AS a, avg(x) FILTER (WHERE NOT we) AS b,
         avg(x) FILTER (WHERE ho) AS c, avg(x) FILTER (WHERE NOT ho) AS d,
         avg(x) FILTER (WHERE y = 2022) AS e, avg(x) FILTER (WHERE y = 2021) AS f
  FROM prof_cal
)
SELECT CASE WHEN b <> 0 THEN a / b END AS weekend_ratio, CASE WHEN d <> 0 THEN c / d END AS holiday_ratio,
  CASE WHEN f <> 0 THEN (e - f) / f * 100 END AS yoy_change_pct
FROM m"""

REFERENCE_SQL.update({
    "misclassification_patterns": MISCLASSIFICATION_PATTERNS_SQL,
    "accuracy_by_time": ACCURACY_BY_TIME_SQL,
    "describe_columns": DESCRIBE_COLUMNS_SQL,
    "weekend_holiday_ratios": WEEKEND_HOLIDAY_RATIOS_SQL,
})
