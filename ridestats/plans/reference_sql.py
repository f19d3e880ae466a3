"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each constant computes the same table as the job of the same name in
``ridestats.plans.jobs``, over views named after the input tables
(``trip_rows``, ``weather_landed``, ...). The tests run both and compare.
The SQL is written independently of the DataFrame code: it deduplicates
whole rows with DISTINCT and aggregates after the day join, where the jobs
aggregate each side first.
"""

from ridestats.functions.text import NUMBER_PATTERN, WHITE_SPACE

STATION = "KTQ01"

# The accepted shapes with the date fields as groups; whether the day exists
# is then checked with date arithmetic. Trip times: 1 month, 2 day, 3 year.
TRIP_TIME_PATTERN = (
    r"\A(1[0-2]|0?[1-9])/(3[01]|[12][0-9]|0?[1-9]| [1-9])/([0-9]{4})" + WHITE_SPACE + "+"
    r"(?:2[0-3]|[01]?[0-9]):(?:[0-5]?[0-9]):(?:[0-5]?[0-9])\z"
)
# Weather dates: 1 year, 2 month, 3 day.
WEATHER_DATE_PATTERN = r"\A([0-9]{4})-(1[0-2]|0?[1-9])-(3[01]|[12][0-9]|0?[1-9]| [1-9])\z"


def _part(text: str, pattern: str, group: int) -> str:
    return f"regexp_extract({text}, '{pattern}', {group})"


def _real_day(text: str, pattern: str, y: int, m: int, d: int) -> str:
    year = f"TRY_CAST({_part(text, pattern, y)} AS INTEGER)"
    month = f"TRY_CAST({_part(text, pattern, m)} AS INTEGER)"
    day = f"TRY_CAST(ltrim({_part(text, pattern, d)}) AS INTEGER)"
    return f"coalesce({year} > 0 AND {day} <= day(last_day(make_date({year}, {month}, 1))), false)"


def _iso(text: str, pattern: str, y: int, m: int, d: int) -> str:
    return (
        f"CASE WHEN {_real_day(text, pattern, y, m, d)} THEN {_part(text, pattern, y)} || '-' || "
        f"lpad({_part(text, pattern, m)}, 2, '0') || '-' || lpad(ltrim({_part(text, pattern, d)}), 2, '0') END"
    )


def trip_time_ok(text: str) -> str:
    return _real_day(text, TRIP_TIME_PATTERN, 3, 1, 2)


def date_ok(text: str) -> str:
    return _real_day(text, WEATHER_DATE_PATTERN, 1, 2, 3)


def start_day(text: str) -> str:
    return _iso(text, TRIP_TIME_PATTERN, 3, 1, 2)


def date_day(text: str) -> str:
    return _iso(text, WEATHER_DATE_PATTERN, 1, 2, 3)


def number(text: str) -> str:
    return f"TRY_CAST(regexp_extract({text}, '{NUMBER_PATTERN}', 1) AS DOUBLE)"


# Distinct valid trips with their day and numeric duration, and distinct valid
# readings of the station with numeric readings.
_BASE = f"""
WITH landed_trips AS (SELECT DISTINCT * FROM trip_rows),
prepared AS (
  SELECT *, {start_day('starttime')} AS weather_date, {number('tripduration')} AS duration
  FROM landed_trips
  WHERE {trip_time_ok('starttime')} AND {trip_time_ok('stoptime')}
),
landed_weather AS (SELECT DISTINCT * FROM weather_landed),
readings AS (
  SELECT *, {number('tavg')} AS tavg_num, {number('prcp')} AS prcp_num
  FROM landed_weather
  WHERE station = '{STATION}' AND {date_ok('date')}
),
pairs AS (
  SELECT t.*, r.source_file AS wx_source_file, r._c0 AS wx_c0, r.tavg_num, r.prcp_num
  FROM prepared t JOIN readings r ON t.weather_date = r.date
),
summary AS (
  SELECT weather_date,
         avg(duration) AS avg_trip_duration,
         avg(tavg_num) AS avg_temperature,
         count(DISTINCT (source_file, _c0)) AS ride_count
  FROM pairs GROUP BY weather_date
),
rides AS (SELECT weather_date, count(*) AS ride_count FROM prepared GROUP BY weather_date),
report AS (
  SELECT * FROM summary WHERE avg_temperature IS NOT NULL AND NOT isnan(avg_temperature)
)
"""

TIMESTAMP_VALIDITY_SQL = f"""
SELECT value, {trip_time_ok('value')} AS valid FROM (
  SELECT starttime AS value FROM trip_rows UNION SELECT stoptime FROM trip_rows
) WHERE value IS NOT NULL
"""

DATE_VALIDITY_SQL = f"""
SELECT DISTINCT date AS value, {date_ok('date')} AS valid FROM weather_landed WHERE date IS NOT NULL
"""

ISO_DAY_SQL = f"""
SELECT DISTINCT starttime AS value, {start_day('starttime')} AS iso_day
FROM trip_rows WHERE {trip_time_ok('starttime')}
"""

NUMERIC_TEXT_SQL = f"""
SELECT value, {number('value')} AS number FROM (
  SELECT tripduration AS value FROM trip_rows UNION SELECT tavg FROM weather_landed
) WHERE value IS NOT NULL
"""

CLEAN_TRIPS_SQL = f"""
SELECT * FROM trip_rows WHERE {trip_time_ok('starttime')} AND {trip_time_ok('stoptime')}
"""

CLEAN_WEATHER_SQL = f"""
SELECT * FROM weather_landed WHERE {date_ok('date')}
"""

TRIP_DAY_KEY_SQL = f"""
SELECT source_file, _c0, starttime, stoptime, tripduration, {start_day('starttime')} AS weather_date
FROM trip_rows WHERE {trip_time_ok('starttime')} AND {trip_time_ok('stoptime')}
"""

DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM trip_rows"

TRIP_QUARANTINE_SQL = f"""
SELECT DISTINCT source_file, _c0, starttime, stoptime,
  CASE WHEN NOT {trip_time_ok('starttime')} AND {trip_time_ok('stoptime')} THEN 'start'
       WHEN {trip_time_ok('starttime')} AND NOT {trip_time_ok('stoptime')} THEN 'stop'
       ELSE 'both' END AS reason
FROM trip_rows WHERE NOT ({trip_time_ok('starttime')} AND {trip_time_ok('stoptime')})
"""

WEATHER_QUARANTINE_SQL = f"""
SELECT DISTINCT source_file, _c0, station, date FROM weather_landed WHERE NOT {date_ok('date')}
"""

METRIC_COLUMNS_SQL = _BASE.replace(
    "pairs AS (\n  SELECT t.*,", "pairs AS (\n  SELECT t.*, r.tavg AS wx_tavg,"
) + """
SELECT source_file, _c0, weather_date, tripduration, wx_tavg AS tavg FROM pairs
"""

DAILY_SUMMARY_SQL = _BASE + "SELECT * FROM summary"

DAILY_DURATION_SQL = _BASE + "SELECT weather_date, avg_trip_duration FROM summary"

DAILY_TEMPERATURE_SQL = _BASE + "SELECT weather_date, avg_temperature FROM summary"

DAILY_RIDES_SQL = _BASE + "SELECT * FROM rides"

MEAN_DAILY_RIDES_SQL = _BASE + """
SELECT count(*) AS days, avg(ride_count) AS mean_daily_rides FROM rides
"""

TRIP_ONLY_DURATION_SQL = _BASE + """
SELECT weather_date, avg(duration) AS avg_trip_duration FROM prepared GROUP BY weather_date
"""

COMPLETE_DAYS_SQL = _BASE + "SELECT * FROM report"

DAYS_IN_ORDER_SQL = _BASE + "SELECT * FROM summary ORDER BY weather_date"

DAILY_REPORT_SQL = _BASE + "SELECT * FROM report ORDER BY weather_date"

SCATTER_POINTS_SQL = _BASE + "SELECT avg_trip_duration, avg_temperature FROM report"

DAILY_SERIES_SQL = _BASE + """
SELECT weather_date, avg_trip_duration, avg_temperature FROM report ORDER BY weather_date
"""

MONTHLY_SUMMARY_SQL = _BASE + """
, month_trips AS (
  SELECT substr(t.weather_date, 1, 7) AS month, avg(t.duration) AS avg_trip_duration
  FROM prepared t JOIN summary s ON t.weather_date = s.weather_date GROUP BY 1
)
SELECT substr(weather_date, 1, 7) AS month, count(*) AS days, sum(ride_count) AS ride_count,
       any_value(m.avg_trip_duration) AS avg_trip_duration, avg(avg_temperature) AS avg_temperature
FROM summary s JOIN month_trips m ON substr(s.weather_date, 1, 7) = m.month
GROUP BY 1
"""

TEMPERATURE_BAND_SUMMARY_SQL = _BASE + """
SELECT CAST(floor(avg_temperature / 5) * 5 AS DOUBLE) AS band_low, count(*) AS days,
       sum(ride_count) AS ride_count, avg(avg_trip_duration) AS avg_trip_duration
FROM report GROUP BY 1
"""

DURATION_TEMPERATURE_CORRELATION_SQL = _BASE + """
SELECT count(*) AS days,
       CASE WHEN count(*) >= 2 AND min(avg_trip_duration) < max(avg_trip_duration)
                 AND min(avg_temperature) < max(avg_temperature)
            THEN corr(avg_trip_duration, avg_temperature) END AS pearson_r
FROM report WHERE avg_trip_duration IS NOT NULL
"""

DURATION_TEMPERATURE_FIT_SQL = _BASE + """
SELECT count(*) AS days,
       CASE WHEN count(*) >= 2 AND min(avg_temperature) < max(avg_temperature)
            THEN regr_slope(avg_trip_duration, avg_temperature) END AS slope,
       CASE WHEN count(*) >= 2 AND min(avg_temperature) < max(avg_temperature)
            THEN regr_intercept(avg_trip_duration, avg_temperature) END AS intercept,
       CASE WHEN count(*) >= 2 AND min(avg_temperature) < max(avg_temperature)
                 AND min(avg_trip_duration) < max(avg_trip_duration)
            THEN regr_r2(avg_trip_duration, avg_temperature) END AS r2
FROM report WHERE avg_trip_duration IS NOT NULL
"""

STATION_WEATHER_DAILY_SUMMARY_SQL = _BASE.replace(f"station = '{STATION}' AND ", "") + """
, by_station AS (
  SELECT r.station, t.weather_date, avg(t.duration) AS avg_trip_duration,
         avg(r.tavg_num) AS avg_temperature, count(DISTINCT (t.source_file, t._c0)) AS ride_count
  FROM prepared t JOIN readings r ON t.weather_date = r.date
  GROUP BY r.station, t.weather_date
)
SELECT * FROM by_station
"""

DAILY_SUMMARY_BY_USER_TYPE_SQL = _BASE + """
, typed AS (
  SELECT *, nullif(lower(trim(usertype, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '')
         AS user_type
  FROM prepared
)
SELECT t.weather_date, t.user_type, count(*) AS ride_count, avg(t.duration) AS avg_trip_duration,
       any_value(s.avg_temperature) AS avg_temperature
FROM typed t JOIN summary s ON t.weather_date = s.weather_date
GROUP BY t.weather_date, t.user_type
"""

JOIN_AUDIT_SQL = _BASE + """
SELECT (SELECT count(*) FROM prepared) AS trips,
       (SELECT count(*) FROM readings) AS readings,
       (SELECT count(*) FROM pairs) AS joined_rows,
       (SELECT count(*) FROM prepared WHERE weather_date NOT IN (SELECT date FROM readings)) AS unjoined_trips,
       (SELECT count(*) FROM readings WHERE date NOT IN (SELECT weather_date FROM prepared)) AS unjoined_readings
"""

EMPTINESS_SQL = f"""
SELECT 'clean_trips' AS input, NOT EXISTS (
  SELECT 1 FROM trip_rows WHERE {trip_time_ok('starttime')} AND {trip_time_ok('stoptime')}) AS is_empty
UNION ALL
SELECT 'clean_weather', NOT EXISTS (SELECT 1 FROM weather_landed WHERE {date_ok('date')})
"""

PREVIEW_SQL = _BASE + """
SELECT source_file, _c0, tripduration, starttime, stoptime, weather_date
FROM prepared ORDER BY source_file, TRY_CAST(_c0 AS DECIMAL(38, 0)), _c0 LIMIT 2
"""

LANDING_AUDIT_SQL = f"""
SELECT 'trips' AS source, source_file, count(*) AS rows, count(DISTINCT _c0) AS distinct_rows,
       count(DISTINCT CASE WHEN {trip_time_ok('starttime')} AND {trip_time_ok('stoptime')} THEN _c0 END)
         AS valid_rows
FROM trip_rows GROUP BY source_file
UNION ALL
SELECT 'weather', source_file, count(*), count(DISTINCT _c0),
       count(DISTINCT CASE WHEN {date_ok('date')} THEN _c0 END)
FROM weather_landed GROUP BY source_file
"""

WEATHER_DAY_CONFLICTS_SQL = f"""
SELECT station, date, count(*) AS readings, min({number('tavg')}) AS min_tavg,
       max({number('tavg')}) AS max_tavg
FROM (SELECT DISTINCT * FROM weather_landed) WHERE {date_ok('date')}
GROUP BY station, date HAVING count(*) >= 2
"""

UNJOINED_TRIP_DAYS_SQL = _BASE + """
SELECT * FROM rides WHERE weather_date NOT IN (SELECT date FROM readings)
"""

UNMATCHED_WEATHER_DAYS_SQL = _BASE + """
SELECT date, count(*) AS readings FROM readings
WHERE date NOT IN (SELECT weather_date FROM rides) GROUP BY date
"""

WEATHER_GAPS_SQL = f"""
WITH stations AS (SELECT DISTINCT station FROM weather_landed),
days AS (
  SELECT strftime(d, '%Y-%m-%d') AS day
  FROM generate_series(DATE '2016-01-01', DATE '2017-06-30', INTERVAL 1 DAY) g(d)
),
covered AS (
  SELECT DISTINCT station, {date_day('date')} AS day FROM weather_landed WHERE {date_ok('date')}
)
SELECT s.station, d.day FROM stations s, days d
WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.station = s.station AND c.day = d.day)
"""

LATE_TRIP_ROWS_SQL = _BASE + """
SELECT source_file, _c0, weather_date, substr(source_file, 1, 6) AS file_month FROM prepared
WHERE substr(weather_date, 1, 4) || substr(weather_date, 6, 2) < substr(source_file, 1, 6)
"""

REFRESH_DAYS_SQL = _BASE + """
SELECT weather_date, count(*) AS trips FROM prepared WHERE starts_with(source_file, '201605')
GROUP BY weather_date
"""

START_STATION_DAILY_SQL = _BASE + """
SELECT weather_date, start_station_id, count(*) AS ride_count, avg(duration) AS avg_trip_duration
FROM prepared GROUP BY weather_date, start_station_id
"""

TOP_START_STATIONS_SQL = _BASE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, start_station_id) AS INTEGER) AS rank,
       start_station_id, count(*) AS ride_count
FROM prepared WHERE start_station_id IS NOT NULL GROUP BY start_station_id
ORDER BY rank LIMIT 10
"""

ROW_IDENTITY_KEYS_SQL = "SELECT DISTINCT source_file, _c0 FROM trip_rows"

LANDING_NAMES_SQL = """
SELECT request_id, kind,
  CASE WHEN kind = 'trips'
       THEN substr(period_start, 1, 4) || substr(period_start, 6, 2) || '-bikeshare-tripdata-'
            || lpad(CAST(shard AS VARCHAR), 4, '0') || '.csv'
       ELSE 'weather_' || station || '_' || period_start || '_' || period_end || '.csv' END
    AS landing_name
FROM fetch_requests
"""

PENDING_INPUTS_SQL = f"""
WITH names AS ({LANDING_NAMES_SQL}),
landed AS (SELECT source_file FROM trip_rows UNION SELECT source_file FROM weather_landed)
SELECT DISTINCT landing_name, kind FROM names WHERE landing_name NOT IN (SELECT source_file FROM landed)
"""

ROW_IDENTITY_SQL = """
SELECT DISTINCT source_file, _c0, sha256(to_json({'source_file': source_file, '_c0': _c0})) AS trip_id
FROM trip_rows
"""

_TRIP_ID = "sha256(to_json({'source_file': source_file, '_c0': _c0}))"

PREPARE_TRIPS_SQL = f"""
SELECT *, {start_day('starttime')} AS weather_date, {_TRIP_ID} AS trip_id
FROM (SELECT DISTINCT * FROM trip_rows)
WHERE {trip_time_ok('starttime')} AND {trip_time_ok('stoptime')}
"""

PREPARE_WEATHER_SQL = f"""
SELECT *, {_TRIP_ID} AS reading_id
FROM (SELECT DISTINCT * FROM weather_landed) WHERE {date_ok('date')}
"""

TRIPS_WITH_WEATHER_SQL = f"""
WITH t AS (
  SELECT *, {start_day('starttime')} AS weather_date FROM (SELECT DISTINCT * FROM trip_rows)
  WHERE {trip_time_ok('starttime')} AND {trip_time_ok('stoptime')}
), w AS (
  SELECT * FROM (SELECT DISTINCT * FROM weather_landed) WHERE station = '{STATION}' AND {date_ok('date')}
)
SELECT t.*, w.source_file AS wx_source_file, w._c0 AS wx_c0, w.station AS wx_station, w.date AS wx_date,
       w.tavg AS wx_tavg, w.tmin AS wx_tmin, w.tmax AS wx_tmax, w.prcp AS wx_prcp, w.snow AS wx_snow,
       w.wdir AS wx_wdir, w.wspd AS wx_wspd, w.wpgt AS wx_wpgt, w.pres AS wx_pres, w.tsun AS wx_tsun
FROM t JOIN w ON t.weather_date = w.date
"""

DAILY_REFRESH_SQL = _BASE + """
SELECT * FROM summary WHERE weather_date BETWEEN '2016-05-01' AND '2016-05-31'
"""

REPORT_EXPORT_SQL = DAILY_REPORT_SQL

CSV_LANDING_SQL = """
SELECT DISTINCT source_file, nullif(_c0, '') AS _c0, nullif(station, '') AS station, nullif(date, '') AS date,
  nullif(tavg, '') AS tavg, nullif(tmin, '') AS tmin, nullif(tmax, '') AS tmax, nullif(prcp, '') AS prcp,
  nullif(snow, '') AS snow, nullif(wdir, '') AS wdir, nullif(wspd, '') AS wspd, nullif(wpgt, '') AS wpgt,
  nullif(pres, '') AS pres, nullif(tsun, '') AS tsun
FROM weather_landed
"""

_RECORD_JSON_TYPE = (
    '[{"date":"VARCHAR","tavg":"DOUBLE","tmin":"DOUBLE","tmax":"DOUBLE","prcp":"DOUBLE","snow":"DOUBLE",'
    '"wdir":"DOUBLE","wspd":"DOUBLE","wpgt":"DOUBLE","pres":"DOUBLE","tsun":"DOUBLE"}]'
)

# Responses with their data array parsed, null when the body is not valid JSON
# or its data is not an array.
_PARSED = f"""
WITH parsed AS (
  SELECT *,
    CASE WHEN json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
         THEN from_json(json_extract(body, '$.data'), '{_RECORD_JSON_TYPE}') END AS recs
  FROM weather_responses
), elements AS (
  SELECT p.*, i - 1 AS position, recs[i] AS rec
  FROM parsed p, LATERAL (SELECT unnest(generate_series(1, len(p.recs))) AS i)
  WHERE p.recs IS NOT NULL
)
"""

_READINGS = "rec.tavg AS tavg, rec.tmin AS tmin, rec.tmax AS tmax, rec.prcp AS prcp, rec.snow AS snow, " \
    "rec.wdir AS wdir, rec.wspd AS wspd, rec.wpgt AS wpgt, rec.pres AS pres, rec.tsun AS tsun"

JSON_RECORDS_SQL = _PARSED + f"""
SELECT response_id, CAST(position AS INTEGER) AS position, rec.date AS date, {_READINGS} FROM elements
"""

RESPONSE_AUDIT_SQL = """
SELECT response_id,
  CASE WHEN status <> 200 THEN 'error_status'
       WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_body'
       WHEN coalesce(json_type(body, '$.data'), '') <> 'ARRAY' THEN 'no_data'
       ELSE 'usable' END AS outcome,
  CASE WHEN status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
       THEN CAST(json_array_length(body, '$.data') AS INTEGER) END AS records
FROM weather_responses
"""

OBSERVATION_INGEST_SQL = _PARSED + f"""
, latest AS (
  SELECT response_id FROM (
    SELECT response_id, row_number() OVER (
      PARTITION BY station, period_start, period_end ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM parsed WHERE status = 200 AND recs IS NOT NULL)
  WHERE rn = 1
)
SELECT station, period_start, period_end, CAST(position AS BIGINT) AS _c0, rec.date AS date, {_READINGS}
FROM elements WHERE response_id IN (SELECT response_id FROM latest)
"""

WEATHER_UPSERT_SQL = _PARSED + f"""
, landed AS (
  SELECT station, {date_day('date')} AS day, {number('tavg')} AS tavg, {number('tmin')} AS tmin,
         {number('tmax')} AS tmax, {number('prcp')} AS prcp, 'landed' AS origin,
         row_number() OVER (PARTITION BY station, {date_day('date')}
                            ORDER BY TRY_CAST(_c0 AS DECIMAL(38, 0)) DESC, source_file DESC) AS rn
  FROM (SELECT DISTINCT * FROM weather_landed) WHERE {date_ok('date')}
), fetched AS (
  SELECT station, {date_day('rec.date')} AS day, rec.tavg AS tavg, rec.tmin AS tmin, rec.tmax AS tmax,
         rec.prcp AS prcp, 'fetched' AS origin,
         row_number() OVER (PARTITION BY station, {date_day('rec.date')}
                            ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn
  FROM elements WHERE status = 200 AND {date_ok('rec.date')}
)
SELECT station, day, tavg, tmin, tmax, prcp, origin FROM fetched WHERE rn = 1
UNION ALL
SELECT l.station, l.day, l.tavg, l.tmin, l.tmax, l.prcp, l.origin FROM landed l
WHERE l.rn = 1 AND NOT EXISTS (
  SELECT 1 FROM fetched f WHERE f.rn = 1 AND f.station = l.station AND f.day = l.day)
"""

DAILY_RIDES_WEATHER_FIT_SQL = _BASE + """
, pts AS (
  SELECT CAST(s.ride_count AS DOUBLE) AS y, s.avg_temperature AS x1, d.prcp AS x2
  FROM summary s JOIN (SELECT date, avg(prcp_num) AS prcp FROM readings GROUP BY date) d
    ON s.weather_date = d.date
  WHERE s.avg_temperature IS NOT NULL AND d.prcp IS NOT NULL
), m AS (
  SELECT count(*) AS n, var_pop(x1) AS s11, var_pop(x2) AS s22, covar_pop(x1, x2) AS s12,
         covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2
  FROM pts
), b AS (
  SELECT *, s11 * s22 - s12 * s12 AS det FROM m
), c AS (
  SELECT n, det > 1e-12 * s11 * s22 AND n >= 3 AS ok,
         (s1y * s22 - s2y * s12) / nullif(det, 0) AS b1, (s2y * s11 - s1y * s12) / nullif(det, 0) AS b2,
         my, m1, m2
  FROM b
)
SELECT n AS days,
       CASE WHEN ok THEN my - b1 * m1 - b2 * m2 END AS intercept,
       CASE WHEN ok THEN b1 END AS coef_tavg,
       CASE WHEN ok THEN b2 END AS coef_prcp
FROM c
"""

HOURLY_RIDES_SQL = _BASE + """
SELECT weather_date,
       CAST(regexp_extract(starttime, '""" + WHITE_SPACE + """([0-9]{1,2}):[0-9]{1,2}:[0-9]{1,2}\\z', 1) AS INTEGER) AS start_hour,
       count(*) AS ride_count, avg(duration) AS avg_trip_duration
FROM prepared GROUP BY 1, 2
"""

# The clock of a trip time: hours, minutes and seconds as groups 1 to 3.
_CLOCK = r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def _seconds(text: str) -> str:
    day = (
        f"make_date(TRY_CAST({_part(text, TRIP_TIME_PATTERN, 3)} AS BIGINT), "
        f"TRY_CAST({_part(text, TRIP_TIME_PATTERN, 1)} AS BIGINT), "
        f"TRY_CAST(ltrim({_part(text, TRIP_TIME_PATTERN, 2)}) AS BIGINT))"
    )
    clock = [f"TRY_CAST({_part(text, _CLOCK, g)} AS BIGINT)" for g in (1, 2, 3)]
    return (
        f"(date_diff('day', DATE '1970-01-01', {day}) * 86400 + {clock[0]} * 3600 "
        f"+ {clock[1]} * 60 + {clock[2]})"
    )


DURATION_MISMATCH_SQL = _BASE + f"""
, judged AS (
  SELECT source_file, _c0, tripduration, starttime, stoptime,
         {_seconds('stoptime')} - {_seconds('starttime')} AS elapsed_seconds
  FROM prepared
)
SELECT *, {number('tripduration')} - elapsed_seconds AS difference FROM judged
WHERE abs({number('tripduration')} - elapsed_seconds) > 60
"""

BIKE_RELOCATIONS_SQL = _BASE + f"""
, bike_rides AS (
  SELECT source_file, _c0, bikeid, start_station_id, end_station_id,
         make_timestamp({_seconds('starttime')} * 1000000) AS starts, make_timestamp({_seconds('stoptime')} * 1000000) AS stops
  FROM prepared WHERE bikeid IS NOT NULL
), pairs_of_rides AS (
  SELECT *, lag(end_station_id) OVER w AS from_station, lag(stops) OVER w AS parked_at
  FROM bike_rides WINDOW w AS (PARTITION BY bikeid ORDER BY starts, stops, source_file, _c0)
)
SELECT source_file, _c0, bikeid, from_station, start_station_id AS to_station, parked_at, starts AS next_ride_at
FROM pairs_of_rides WHERE from_station <> start_station_id AND starts >= parked_at
"""

# Every month's trips added to those of the months before it.
MONTHLY_LOADS_SQL = _BASE + """
, days AS (
  SELECT substr(source_file, 1, 6) AS load_month, weather_date, count(*) AS n, sum(duration) AS total, count(duration) AS timed
  FROM prepared WHERE weather_date IN (SELECT date FROM readings) GROUP BY ALL
), so_far AS (
  SELECT load_month, weather_date, n, timed, total,
         sum(n) OVER w AS all_n, sum(total) OVER w AS all_total, sum(timed) OVER w AS all_timed
  FROM days WINDOW w AS (PARTITION BY weather_date ORDER BY load_month)
)
SELECT load_month, weather_date, CAST(all_n - n AS BIGINT) AS rides_before, CAST(all_n AS BIGINT) AS ride_count,
       CASE WHEN all_timed > timed THEN (all_total - coalesce(total, 0)) / (all_timed - timed) END AS duration_before,
       CASE WHEN all_timed > 0 THEN all_total / all_timed END AS avg_trip_duration
FROM so_far
"""

WEATHER_REVISIONS_SQL = _BASE + f"""
, history AS ({WEATHER_UPSERT_SQL}),
revised AS (
  SELECT weather_date, any_value(h.tavg) AS avg_temperature, count(*) AS ride_count, avg(duration) AS avg_trip_duration
  FROM prepared JOIN history h ON h.station = '{STATION}' AND h.day = weather_date GROUP BY weather_date
)
SELECT r.weather_date, CASE WHEN s.weather_date IS NULL THEN 'added' ELSE 'revised' END AS change,
       s.avg_temperature AS old_temperature, r.avg_temperature, r.ride_count, r.avg_trip_duration
FROM revised r LEFT JOIN summary s USING (weather_date)
WHERE s.weather_date IS NULL OR (s.avg_temperature IS NULL) <> (r.avg_temperature IS NULL)
   OR abs(s.avg_temperature - r.avg_temperature) > 1e-9
"""
