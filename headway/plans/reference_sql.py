"""Reference SQL (DuckDB dialect) stating what the named jobs return.

Each constant is named after the job it restates and reads the pipeline's
tables as views of the same names. The test suite runs them in DuckDB and
compares with the Spark jobs. They spell the rules out plainly (strict JSON
via ``json_valid``, exact percentiles via cumulative counts, watermarks via
running maxima) rather than the way the Spark jobs compute them.
"""

# Trip-update lines, their kind, and the typed records of the strict JSON objects among them.
_TRIP_LINES = r"""
trip_lines AS (
  SELECT landing_date, CAST(landing_date AS DATE) AS service_date, file_name, line_no, line, landed_at,
         CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
              WHEN NOT json_valid(line) THEN 'invalid_json'
              WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
              ELSE 'object' END AS kind
  FROM landing_lines
  WHERE regexp_full_match(file_name, 'trip_updates_[0-9]+\.json')
)"""


def _int(key: str, sql_type: str) -> str:
    return (f"CASE WHEN NOT json_valid(line) THEN NULL WHEN json_type(line, '$.{key}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(line, '$.{key}') AS {sql_type}) END AS {key}")


def _str(key: str) -> str:
    return (f"CASE WHEN NOT json_valid(line) THEN NULL WHEN json_type(line, '$.{key}') = 'VARCHAR' "
            f"THEN json_extract_string(line, '$.{key}') END AS {key}")


_RECORDS = _TRIP_LINES + """,
records AS (
  SELECT service_date, file_name, line_no, landing_date, landed_at,
         """ + ",\n         ".join([
    _int("feed_timestamp", "BIGINT"), _str("trip_id"), _str("route_id"), _int("direction_id", "INTEGER"),
    _str("vehicle_id"), _str("stop_id"), _int("stop_sequence", "INTEGER"), _int("arrival_delay", "INTEGER"),
    _int("departure_delay", "INTEGER")]) + """
  FROM trip_lines WHERE kind = 'object'
)"""

_SILVER = _RECORDS + """,
candidates AS (
  SELECT *, coalesce(arrival_delay, departure_delay) AS delay_sec FROM records
  WHERE trip_id IS NOT NULL AND route_id IS NOT NULL AND stop_id IS NOT NULL
    AND coalesce(arrival_delay, departure_delay) IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY service_date, trip_id, stop_id, feed_timestamp
    ORDER BY delay_sec DESC, route_id ASC NULLS LAST, stop_sequence ASC NULLS LAST,
             direction_id ASC NULLS LAST, vehicle_id ASC NULLS LAST) AS rn
  FROM candidates
),
silver AS (
  SELECT service_date, feed_timestamp, trip_id, route_id, direction_id, vehicle_id, stop_id, stop_sequence,
         delay_sec
  FROM ranked WHERE rn = 1
)"""


def _measures(keys: str) -> str:
    return f"""
measures AS (
  SELECT {keys}, avg(delay_sec) AS avg_delay_sec, max(delay_sec) AS max_delay_sec,
         avg(CASE WHEN delay_sec > 300 THEN 1.0 ELSE 0.0 END) AS pct_late,
         count(DISTINCT trip_id) AS n_trips, count(*) AS n_predictions
  FROM silver GROUP BY {keys}
),
cumulative AS (
  SELECT {keys}, delay_sec,
         count(*) OVER (PARTITION BY {keys} ORDER BY delay_sec
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_most,
         count(*) OVER (PARTITION BY {keys}) AS n
  FROM silver
),
p90 AS (
  SELECT {keys}, min(delay_sec) AS p90_delay_sec FROM cumulative WHERE at_most * 10 >= n * 9 GROUP BY {keys}
)"""


READ_LANDING = "WITH " + _RECORDS + """
SELECT service_date, file_name, line_no, feed_timestamp, trip_id, route_id, direction_id, vehicle_id, stop_id,
       stop_sequence, arrival_delay, departure_delay
FROM records"""

BRONZE_TO_SILVER = "WITH " + _SILVER + """
SELECT service_date, make_timestamp(feed_timestamp * 1000000) AS event_time, trip_id, route_id, direction_id,
       vehicle_id, stop_id, stop_sequence, delay_sec
FROM silver"""

ROUTE_DAILY_METRICS_EXACT = "WITH " + _SILVER + "," + _measures("service_date, route_id") + """
SELECT m.service_date, m.route_id, avg_delay_sec, max_delay_sec, p90_delay_sec, pct_late, n_trips, n_predictions
FROM measures m JOIN p90 p ON m.service_date = p.service_date AND m.route_id = p.route_id"""

# Gold's percentile is approximate; on groups smaller than the sketch's accuracy it equals the exact one.
SILVER_TO_GOLD = ROUTE_DAILY_METRICS_EXACT

ROUTE_METRICS_ALL_DAYS = "WITH " + _SILVER + "," + _measures("route_id") + """,
span AS (SELECT route_id, min(service_date) AS first_date, max(service_date) AS last_date FROM silver GROUP BY 1)
SELECT m.route_id, avg_delay_sec, max_delay_sec, p90_delay_sec, pct_late, n_trips, n_predictions, first_date,
       last_date
FROM measures m JOIN p90 p USING (route_id) JOIN span s USING (route_id)"""

_LIVE_ROWS = _RECORDS + """,
live AS (
  SELECT service_date, file_name, landing_date, feed_timestamp, route_id,
         coalesce(arrival_delay, departure_delay) AS delay_sec,
         feed_timestamp - (feed_timestamp % 300 + 300) % 300 AS window_epoch
  FROM records
  WHERE route_id IS NOT NULL AND feed_timestamp IS NOT NULL
    AND coalesce(arrival_delay, departure_delay) IS NOT NULL
)"""

ROUTE_WINDOW_DELAY = "WITH " + _LIVE_ROWS + """
SELECT make_timestamp(window_epoch * 1000000) AS window_start,
       make_timestamp((window_epoch + 300) * 1000000) AS window_end, route_id,
       avg(delay_sec) AS avg_delay_sec, count(*) AS n_predictions
FROM live GROUP BY window_epoch, route_id"""

# One file per micro-batch in arrival order; the watermark is the running maximum of earlier files, minus 120 s.
WATERMARKED = _LIVE_ROWS + r""",
trip_files AS (
  SELECT landing_date, file_name, landed_at FROM landing_files
  WHERE regexp_full_match(file_name, 'trip_updates_[0-9]+\.json')
),
file_max AS (
  SELECT f.landing_date, f.file_name, f.landed_at, max(l.feed_timestamp) AS max_ts
  FROM trip_files f LEFT JOIN live l ON l.landing_date = f.landing_date AND l.file_name = f.file_name
  GROUP BY ALL
),
file_wm AS (
  SELECT landing_date, file_name,
         max(max_ts) OVER (ORDER BY landed_at, landing_date, file_name
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120 AS watermark
  FROM file_max
),
judged AS (
  SELECT l.*, coalesce(l.window_epoch + 300 <= w.watermark, false) AS dropped
  FROM live l JOIN file_wm w ON l.landing_date = w.landing_date AND l.file_name = w.file_name
)"""

LIVE_ROUTE_DELAY = "WITH " + WATERMARKED + """
SELECT make_timestamp(window_epoch * 1000000) AS window_start,
       make_timestamp((window_epoch + 300) * 1000000) AS window_end, route_id,
       avg(delay_sec) AS avg_delay_sec, count(*) AS n_predictions
FROM judged WHERE NOT dropped GROUP BY window_epoch, route_id"""

LIVE_ROUTE_DELAY_RESTART = LIVE_ROUTE_DELAY

LATE_ROWS_DROPPED = "WITH " + WATERMARKED + """
SELECT make_timestamp(window_epoch * 1000000) AS window_start, route_id, count(*) AS n_dropped
FROM judged WHERE dropped GROUP BY window_epoch, route_id"""

CHECK_JSON_LINES = "WITH " + _TRIP_LINES + """
SELECT service_date, file_name, line_no, kind AS check_name
FROM trip_lines WHERE kind IN ('invalid_json', 'not_object')"""

_MISSING = _TRIP_LINES + """,
objects AS (
  SELECT service_date, file_name, line_no,
         list_filter(['feed_timestamp', 'route_id', 'stop_id', 'trip_id'],
                     lambda k: NOT coalesce(CASE WHEN json_valid(line) THEN json_exists(line, '$.' || k) END, true)) AS missing_keys
  FROM trip_lines WHERE kind = 'object'
)"""

CHECK_REQUIRED_KEYS = "WITH " + _MISSING + """
SELECT service_date, file_name, line_no, missing_keys FROM objects WHERE len(missing_keys) > 0"""

_FEED_FILES = r"""
feed_files AS (
  SELECT CAST(landing_date AS DATE) AS service_date, landing_date, file_name, size_bytes, landed_at,
         regexp_extract(file_name, '^(trip_updates|vehicle_positions)_([0-9]+)\.json$', 1) AS feed_type,
         CAST(regexp_extract(file_name, '^(trip_updates|vehicle_positions)_([0-9]+)\.json$', 2) AS BIGINT)
           AS feed_epoch
  FROM landing_files
  WHERE regexp_full_match(file_name, '(trip_updates|vehicle_positions)_[0-9]+\.json')
)"""

CHECK_VOLUME = "WITH " + _TRIP_LINES + r""",
days AS (
  SELECT CAST(landing_date AS DATE) AS service_date,
         count(*) FILTER (WHERE regexp_full_match(file_name, 'trip_updates_[0-9]+\.json')) AS n_files
  FROM landing_files GROUP BY 1
),
rows_ AS (SELECT service_date, count(*) AS n_rows FROM trip_lines WHERE kind = 'object' GROUP BY 1)
SELECT d.service_date, n_files, coalesce(n_rows, 0) AS n_rows, n_files < 1 AS too_few_files,
       coalesce(n_rows, 0) < 1 AS too_few_rows
FROM days d LEFT JOIN rows_ r USING (service_date)"""

_REQUESTED_PLUS_ONE = """
requested AS (
  SELECT CAST(unnest(generate_series(min(CAST(landing_date AS DATE)),
                                     max(CAST(landing_date AS DATE)) + 1, INTERVAL 1 DAY)) AS DATE) AS service_date
  FROM landing_files
)"""

CHECK_DAY_READY = "WITH " + _REQUESTED_PLUS_ONE + """
SELECT r.service_date,
       CASE WHEN NOT EXISTS (SELECT 1 FROM landing_files f WHERE CAST(f.landing_date AS DATE) = r.service_date)
              THEN 'day_missing' ELSE 'marker_missing' END AS check_name
FROM requested r
WHERE NOT EXISTS (SELECT 1 FROM landing_files f WHERE CAST(f.landing_date AS DATE) = r.service_date)
   OR NOT EXISTS (SELECT 1 FROM day_markers m WHERE CAST(m.landing_date AS DATE) = r.service_date)"""

VALIDATE_LANDING = "WITH " + _MISSING + "," + _REQUESTED_PLUS_ONE + r""",
present AS (SELECT DISTINCT CAST(landing_date AS DATE) AS service_date FROM landing_files),
marked AS (SELECT DISTINCT CAST(landing_date AS DATE) AS service_date FROM day_markers),
files_ AS (
  SELECT CAST(landing_date AS DATE) AS service_date,
         count(*) FILTER (WHERE regexp_full_match(file_name, 'trip_updates_[0-9]+\.json')) AS n_files
  FROM landing_files GROUP BY 1
),
objs AS (SELECT service_date, count(*) AS n_rows FROM trip_lines WHERE kind = 'object' GROUP BY 1),
problems AS (
  SELECT service_date, 'day_missing' AS check_name, NULL AS file_name, NULL::INTEGER AS line_no,
         NULL::VARCHAR[] AS missing_keys, NULL::BIGINT AS observed, NULL::BIGINT AS expected
  FROM requested WHERE service_date NOT IN (SELECT service_date FROM present)
  UNION ALL
  SELECT service_date, 'marker_missing', NULL, NULL, NULL, NULL, NULL
  FROM requested WHERE service_date IN (SELECT service_date FROM present)
                   AND service_date NOT IN (SELECT service_date FROM marked)
  UNION ALL
  SELECT r.service_date, 'too_few_files', NULL, NULL, NULL, coalesce(n_files, 0), 1
  FROM requested r JOIN present USING (service_date) LEFT JOIN files_ USING (service_date)
  WHERE coalesce(n_files, 0) < 1
  UNION ALL
  SELECT t.service_date, kind, file_name, line_no, NULL, NULL, NULL
  FROM trip_lines t JOIN requested USING (service_date) WHERE kind IN ('invalid_json', 'not_object')
  UNION ALL
  SELECT o.service_date, 'missing_keys', file_name, line_no, missing_keys, NULL, NULL
  FROM objects o JOIN requested USING (service_date) WHERE len(missing_keys) > 0
  UNION ALL
  SELECT r.service_date, 'too_few_rows', NULL, NULL, NULL, coalesce(n_rows, 0), 1
  FROM requested r JOIN present USING (service_date) LEFT JOIN objs USING (service_date)
  WHERE coalesce(n_rows, 0) < 1
)
SELECT * FROM problems"""

DAY_STATUS = "WITH " + _FEED_FILES + """
SELECT service_date, service_date < (SELECT max(service_date) FROM feed_files) AS is_complete,
       count(*) AS n_files
FROM feed_files GROUP BY service_date"""

DAY_STATUS_STREAM = DAY_STATUS

MARKER_GAPS = "WITH " + _FEED_FILES + """,
marks AS (SELECT CAST(landing_date AS DATE) AS service_date, min(marked_at) AS marked_at FROM day_markers
          GROUP BY 1),
days AS (SELECT service_date FROM feed_files UNION SELECT service_date FROM marks)
SELECT d.service_date,
       EXISTS (SELECT 1 FROM feed_files f WHERE f.service_date = d.service_date) AS has_files,
       CASE WHEN EXISTS (SELECT 1 FROM feed_files f WHERE f.service_date = d.service_date)
            THEN d.service_date < (SELECT max(service_date) FROM feed_files) END AS is_complete,
       m.marked_at IS NOT NULL AS has_marker,
       CASE WHEN m.marked_at IS NOT NULL THEN
         (SELECT count(*) FROM feed_files f WHERE f.service_date = d.service_date AND f.landed_at > m.marked_at)
       END AS files_after_marker
FROM days d LEFT JOIN marks m USING (service_date)"""

LANDING_INVENTORY = "WITH " + _FEED_FILES + """,
per_file AS (SELECT landing_date, file_name, count(*) AS n_lines FROM landing_lines GROUP BY 1, 2)
SELECT service_date, feed_type, count(*) AS n_files, count(*) FILTER (WHERE size_bytes = 0) AS n_empty_files,
       sum(size_bytes) AS n_bytes, coalesce(sum(n_lines), 0) AS n_lines,
       min(feed_epoch) AS first_feed_timestamp, max(feed_epoch) AS last_feed_timestamp
FROM feed_files f LEFT JOIN per_file p USING (landing_date, file_name)
GROUP BY service_date, feed_type"""

LATE_FILES_REPORT = "WITH " + _FEED_FILES + """,
lagged AS (SELECT *, CAST(floor((epoch_us(landed_at) - feed_epoch * 1000000) / 1000000.0) AS BIGINT) AS lag
           FROM feed_files)
SELECT service_date, feed_type, count(*) AS n_files, count(*) FILTER (WHERE lag > 120) AS n_late,
       max(lag) AS max_lag_sec
FROM lagged GROUP BY service_date, feed_type"""

CLEANING_AUDIT = "WITH " + _RECORDS + """,
lines_ AS (
  SELECT service_date, count(*) AS n_lines, count(*) FILTER (WHERE kind = 'blank') AS n_blank,
         count(*) FILTER (WHERE kind IN ('invalid_json', 'not_object')) AS n_unparsed,
         count(*) FILTER (WHERE kind = 'object') AS n_records
  FROM trip_lines GROUP BY 1
),
kept AS (
  SELECT * FROM records WHERE trip_id IS NOT NULL AND route_id IS NOT NULL AND stop_id IS NOT NULL
                          AND coalesce(arrival_delay, departure_delay) IS NOT NULL
),
kept_n AS (SELECT service_date, count(*) AS n_kept FROM kept GROUP BY 1),
silver_n AS (
  SELECT service_date, count(*) AS n_silver
  FROM (SELECT DISTINCT service_date, trip_id, stop_id, feed_timestamp FROM kept) GROUP BY 1
)
SELECT l.service_date, n_lines, n_blank, n_unparsed, n_records,
       n_records - coalesce(n_kept, 0) AS n_missing_required,
       coalesce(n_kept, 0) - coalesce(n_silver, 0) AS n_duplicates, coalesce(n_silver, 0) AS n_silver
FROM lines_ l LEFT JOIN kept_n USING (service_date) LEFT JOIN silver_n USING (service_date)"""

NULL_PROFILE = """
WITH requested AS (
  SELECT CAST(unnest(generate_series(min(CAST(landing_date AS DATE)), max(CAST(landing_date AS DATE)),
                                     INTERVAL 1 DAY)) AS DATE) AS service_date
  FROM landing_files
)
SELECT r.service_date, count(p.service_date) AS row_count,
       count(*) FILTER (WHERE p.service_date IS NOT NULL AND p.route_id IS NULL) AS null_route_id,
       count(*) FILTER (WHERE p.service_date IS NOT NULL AND p.avg_delay_sec IS NULL) AS null_avg_delay_sec,
       count(*) FILTER (WHERE p.service_date IS NOT NULL AND p.n_predictions IS NULL) AS null_n_predictions,
       0::BIGINT AS null_service_date
FROM requested r LEFT JOIN published_route_metrics p ON p.service_date = r.service_date
GROUP BY r.service_date"""

RECONCILE_LOAD = "WITH " + _SILVER + """,
requested AS (
  SELECT CAST(unnest(generate_series(min(CAST(landing_date AS DATE)), max(CAST(landing_date AS DATE)),
                                     INTERVAL 1 DAY)) AS DATE) AS service_date
  FROM landing_lines
),
gold_n AS (SELECT service_date, count(DISTINCT route_id) AS expected FROM silver GROUP BY 1),
pub AS (
  SELECT r.service_date, count(p.service_date) AS row_count,
         count(*) FILTER (WHERE p.service_date IS NOT NULL AND p.route_id IS NULL) AS route_id,
         count(*) FILTER (WHERE p.service_date IS NOT NULL AND p.avg_delay_sec IS NULL) AS avg_delay_sec,
         count(*) FILTER (WHERE p.service_date IS NOT NULL AND p.n_predictions IS NULL) AS n_predictions
  FROM requested r LEFT JOIN published_route_metrics p ON p.service_date = r.service_date GROUP BY 1
)
SELECT service_date, 'empty_load' AS check_name, NULL AS column_name, NULL::BIGINT AS observed,
       NULL::BIGINT AS expected
FROM pub WHERE row_count = 0
UNION ALL
SELECT p.service_date, 'count_mismatch', NULL, row_count, coalesce(g.expected, 0)
FROM pub p LEFT JOIN gold_n g USING (service_date) WHERE row_count > 0 AND row_count <> coalesce(g.expected, 0)
UNION ALL SELECT service_date, 'nulls', 'route_id', route_id, NULL FROM pub WHERE route_id > 0
UNION ALL SELECT service_date, 'nulls', 'avg_delay_sec', avg_delay_sec, NULL FROM pub WHERE avg_delay_sec > 0
UNION ALL SELECT service_date, 'nulls', 'n_predictions', n_predictions, NULL FROM pub WHERE n_predictions > 0"""

PUBLISH_DAYS = "WITH " + _SILVER + "," + _measures("service_date, route_id") + """,
gold AS (
  SELECT m.route_id, avg_delay_sec, max_delay_sec, p90_delay_sec, pct_late, n_trips, n_predictions, m.service_date
  FROM measures m JOIN p90 p ON m.service_date = p.service_date AND m.route_id = p.route_id
)
SELECT * FROM published_route_metrics WHERE service_date NOT IN (SELECT service_date FROM gold)
UNION ALL
SELECT * FROM gold"""

def _num(key: str) -> str:
    return (f"CASE WHEN NOT json_valid(line) THEN NULL WHEN json_type(line, '$.{key}') IN "
            f"('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(line, '$.{key}') AS DOUBLE) END AS {key}")


READ_VEHICLE_POSITIONS = r"""
WITH vehicle_lines AS (
  SELECT CAST(landing_date AS DATE) AS service_date, file_name, line_no, line
  FROM landing_lines
  WHERE regexp_full_match(file_name, 'vehicle_positions_[0-9]+\.json')
    AND NOT regexp_full_match(line, '\s*') AND json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT service_date, file_name, line_no, """ + ", ".join([
    _int("feed_timestamp", "BIGINT"), _str("vehicle_id"), _str("trip_id"), _str("route_id"), _num("latitude"),
    _num("longitude"), _int("current_status", "INTEGER"), _str("stop_id")]) + """
FROM vehicle_lines"""

STOP_DELAY_PROFILE = "WITH " + _SILVER + "," + _measures("service_date, route_id, stop_id") + """
SELECT m.service_date, m.route_id, m.stop_id, avg_delay_sec, max_delay_sec, p90_delay_sec, pct_late, n_trips,
       n_predictions
FROM measures m JOIN p90 p ON m.service_date = p.service_date AND m.route_id = p.route_id
                           AND m.stop_id = p.stop_id"""

# The same records, from the lines that were landed in unbroken polling rounds.
_OF_ROUNDS = "WITH landing_lines AS (SELECT * FROM round_lines), "

_NAMED = """,
named AS (
  SELECT *, max(feed_timestamp) OVER (PARTITION BY service_date) AS last_snapshot,
         max(feed_timestamp) OVER (PARTITION BY service_date, trip_id, stop_id) AS final_time
  FROM silver WHERE feed_timestamp IS NOT NULL AND trip_id <> '' AND stop_id <> ''
)"""

PREDICTION_ACCURACY = _OF_ROUNDS + _SILVER + _NAMED + """
SELECT p.service_date, p.route_id, (f.feed_timestamp - p.feed_timestamp) // 300 * 5 AS lead_minutes,
       count(*) AS n_predictions, avg(p.delay_sec - f.delay_sec) AS avg_error_sec,
       avg(abs(p.delay_sec - f.delay_sec)) AS avg_abs_error_sec
FROM named p JOIN named f ON f.service_date = p.service_date AND f.trip_id = p.trip_id AND f.stop_id = p.stop_id
                         AND f.feed_timestamp = p.final_time
WHERE p.feed_timestamp < p.final_time AND p.final_time < p.last_snapshot
GROUP BY 1, 2, 3"""

PREDICTION_STABILITY = _OF_ROUNDS + _SILVER + _NAMED + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY service_date, trip_id, stop_id ORDER BY feed_timestamp) AS n FROM named
)
SELECT b.service_date, b.route_id, count(*) AS n_changes, avg(abs(b.delay_sec - a.delay_sec)) AS avg_abs_change_sec,
       max(abs(b.delay_sec - a.delay_sec)) AS max_abs_change_sec,
       avg(CASE WHEN a.delay_sec = b.delay_sec THEN 1.0 ELSE 0.0 END) AS pct_unchanged
FROM numbered a JOIN numbered b ON a.service_date = b.service_date AND a.trip_id = b.trip_id
                               AND a.stop_id = b.stop_id AND b.n = a.n + 1
GROUP BY 1, 2"""

TRIP_DELAY_PROGRESSION = "WITH " + _SILVER + """,
ordered AS (
  SELECT service_date, trip_id, feed_timestamp, list(delay_sec ORDER BY stop_sequence, stop_id) AS delays
  FROM silver WHERE feed_timestamp IS NOT NULL AND stop_sequence IS NOT NULL AND trip_id <> '' GROUP BY ALL
),
stepped AS (
  SELECT *, [delays[i + 1] - delays[i] FOR i IN range(1, len(delays))] || [0] AS steps FROM ordered
)
SELECT service_date, trip_id, feed_timestamp, len(delays) AS n_stops, delays[1] AS first_delay_sec,
       delays[-1] AS last_delay_sec, list_max(steps) AS max_rise_sec, -list_min(steps) AS max_drop_sec
FROM stepped"""

VEHICLE_COVERAGE = _OF_ROUNDS + _RECORDS + f""",
vehicles AS ({READ_VEHICLE_POSITIONS}),
updates AS (
  SELECT DISTINCT service_date, route_id, trip_id, feed_timestamp FROM records
  WHERE route_id IS NOT NULL AND feed_timestamp IS NOT NULL AND trip_id <> ''
),
rounds AS (SELECT DISTINCT feed_timestamp AS round FROM updates),
seen AS (
  SELECT DISTINCT v.trip_id, r.round FROM vehicles v ASOF JOIN rounds r ON v.feed_timestamp >= r.round
  WHERE v.feed_timestamp - r.round < 30
)
SELECT service_date, route_id, count(*) AS n_trip_updates, count(s.round) AS n_covered,
       count(s.round) / count(*) AS coverage
FROM updates u LEFT JOIN seen s ON s.trip_id = u.trip_id AND s.round = u.feed_timestamp
GROUP BY 1, 2"""

VEHICLE_HEADWAYS = f"""WITH landing_lines AS (SELECT * FROM round_lines),
vehicles AS ({READ_VEHICLE_POSITIONS}),
passages AS (
  SELECT service_date, route_id, stop_id, trip_id, min(feed_timestamp) AS passed_at FROM vehicles
  WHERE current_status = 1 AND route_id IS NOT NULL AND trip_id <> '' AND stop_id <> '' AND feed_timestamp IS NOT NULL
  GROUP BY ALL
),
stops AS (
  SELECT service_date, route_id, stop_id, list_sort(list(passed_at)) AS times FROM passages GROUP BY ALL
),
gaps AS (SELECT *, [times[i + 1] - times[i] FOR i IN range(1, len(times))] AS gaps FROM stops WHERE len(times) > 1)
SELECT service_date, route_id, stop_id, len(gaps) AS n_headways, list_avg(gaps) AS avg_headway_sec,
       list_min(gaps) AS min_headway_sec, list_max(gaps) AS max_headway_sec
FROM gaps"""

_VEHICLES = f"""WITH landing_lines AS (SELECT * FROM round_lines),
vehicles AS ({READ_VEHICLE_POSITIONS})"""

POSITION_AT_PREDICTION = _OF_ROUNDS + _RECORDS + f""",
vehicles AS ({READ_VEHICLE_POSITIONS}),
updates AS (SELECT DISTINCT trip_id, feed_timestamp FROM records WHERE feed_timestamp IS NOT NULL AND trip_id <> ''),
numbered AS (
  SELECT *, row_number() OVER (
    PARTITION BY trip_id, feed_timestamp
    ORDER BY vehicle_id NULLS LAST, stop_id NULLS LAST, current_status NULLS LAST, latitude NULLS LAST,
             longitude NULLS LAST) AS n
  FROM vehicles WHERE feed_timestamp IS NOT NULL
)
SELECT u.trip_id, u.feed_timestamp, v.feed_timestamp AS position_timestamp,
       u.feed_timestamp - v.feed_timestamp AS age_sec, vehicle_id, latitude, longitude, current_status, stop_id
FROM updates u ASOF LEFT JOIN (SELECT * FROM numbered WHERE n = 1) v
  ON u.trip_id = v.trip_id AND u.feed_timestamp >= v.feed_timestamp"""

VEHICLE_RUNS = _VEHICLES + """,
reports AS (SELECT DISTINCT vehicle_id, feed_timestamp, trip_id FROM vehicles
            WHERE vehicle_id <> '' AND feed_timestamp IS NOT NULL),
times AS (SELECT DISTINCT vehicle_id, feed_timestamp FROM reports),
starts AS (
  SELECT vehicle_id, t.feed_timestamp AS start FROM times t
  WHERE NOT EXISTS (SELECT 1 FROM times b WHERE b.vehicle_id = t.vehicle_id AND b.feed_timestamp < t.feed_timestamp
                                            AND t.feed_timestamp - b.feed_timestamp < 120)
)
SELECT r.vehicle_id, make_timestamp(start * 1000000) AS run_start,
       make_timestamp(max(feed_timestamp) * 1000000) AS run_end, count(DISTINCT feed_timestamp) AS n_reports,
       count(DISTINCT trip_id) FILTER (WHERE trip_id <> '') AS n_trips
FROM reports r ASOF JOIN starts s ON r.vehicle_id = s.vehicle_id AND r.feed_timestamp >= s.start
GROUP BY r.vehicle_id, start"""

# Counts the vehicles at each stop at each second at which one arrives or leaves.
CROWDED_STOPS = _VEHICLES + """,
known AS (SELECT * FROM vehicles WHERE vehicle_id <> '' AND feed_timestamp IS NOT NULL),
times AS (SELECT DISTINCT vehicle_id, feed_timestamp FROM known),
next_ AS (SELECT *, lead(feed_timestamp) OVER (PARTITION BY vehicle_id ORDER BY feed_timestamp) AS later FROM times),
stays AS (
  SELECT DISTINCT k.vehicle_id, stop_id, feed_timestamp AS since,
         least(coalesce(later, feed_timestamp + 120), feed_timestamp + 120) AS until
  FROM known k JOIN next_ USING (vehicle_id, feed_timestamp) WHERE current_status = 1 AND stop_id <> ''
),
moments AS (SELECT stop_id, since AS moment FROM stays UNION SELECT stop_id, until FROM stays),
standing AS (
  SELECT m.stop_id, m.moment, count(DISTINCT vehicle_id) AS n
  FROM moments m LEFT JOIN stays s ON s.stop_id = m.stop_id AND since <= m.moment AND m.moment < until GROUP BY ALL
),
spells AS (
  SELECT *, lead(moment) OVER w AS until, count(*) FILTER (n < 2) OVER w AS spell
  FROM standing WINDOW w AS (PARTITION BY stop_id ORDER BY moment)
)
SELECT stop_id, make_timestamp(min(moment) * 1000000) AS crowded_from, make_timestamp(max(until) * 1000000) AS crowded_until,
       max(n) AS max_vehicles
FROM spells WHERE n >= 2 GROUP BY stop_id, spell"""


def _level(name: str, route: str, stop: str) -> str:
    return f"""
SELECT service_date, '{name}' AS level, {route} AS route_id, {stop} AS stop_id, avg(delay_sec) AS avg_delay_sec,
       max(delay_sec) AS max_delay_sec, avg(CASE WHEN delay_sec > 300 THEN 1.0 ELSE 0.0 END) AS pct_late,
       count(DISTINCT trip_id) AS n_trips, count(*) AS n_predictions
FROM silver GROUP BY ALL"""


DELAY_BY_LEVEL = "WITH " + _SILVER + " UNION ALL ".join([
    _level("network", "NULL", "NULL"), _level("route", "route_id", "NULL"), _level("stop", "NULL", "stop_id")])

ROLLING_PUNCTUALITY = _OF_ROUNDS + _SILVER + """,
snapshots AS (SELECT DISTINCT route_id, feed_timestamp AS now FROM silver WHERE feed_timestamp IS NOT NULL)
SELECT a.route_id, make_timestamp(now * 1000000) AS event_time, avg(delay_sec) AS hour_avg_delay_sec,
       avg(CASE WHEN delay_sec > 300 THEN 1.0 ELSE 0.0 END) AS hour_pct_late, count(*) AS hour_n_predictions,
       avg(delay_sec) FILTER (feed_timestamp > now - 300) AS recent_avg_delay_sec,
       count(*) FILTER (feed_timestamp > now - 300) AS recent_n_predictions
FROM snapshots a JOIN silver s ON s.route_id = a.route_id AND feed_timestamp <= now AND feed_timestamp > now - 3600
GROUP BY a.route_id, now"""

ROUTE_DISRUPTIONS = _OF_ROUNDS + _LIVE_ROWS + """,
windows AS (
  SELECT route_id, window_epoch AS start, avg(delay_sec) AS mean, sum(delay_sec) AS total, count(*) AS n
  FROM live GROUP BY ALL HAVING avg(delay_sec) > 300
),
numbered AS (SELECT *, start - 300 * row_number() OVER (PARTITION BY route_id ORDER BY start) AS spell FROM windows)
SELECT route_id, make_timestamp(min(start) * 1000000) AS spell_start, make_timestamp((max(start) + 300) * 1000000) AS spell_end,
       count(*) AS n_windows, sum(n) AS n_predictions, sum(total) / sum(n) AS avg_delay_sec, max(mean) AS peak_delay_sec
FROM numbered GROUP BY route_id, spell"""

OBSERVED_PUNCTUALITY = _OF_ROUNDS + _SILVER + _NAMED + f""",
vehicles AS ({READ_VEHICLE_POSITIONS}),
calls AS (
  SELECT n.*, EXISTS (SELECT 1 FROM vehicles v WHERE v.service_date = n.service_date AND v.trip_id = n.trip_id
                                                 AND v.stop_id = n.stop_id AND current_status = 1) AS seen
  FROM named n WHERE feed_timestamp = final_time AND final_time < last_snapshot
)
SELECT service_date, route_id, count(DISTINCT trip_id) AS n_trips, count(*) AS n_calls, avg(delay_sec) AS avg_delay_sec,
       avg(CASE WHEN delay_sec > 300 THEN 1.0 ELSE 0.0 END) AS pct_late,
       avg(CASE WHEN seen THEN 1.0 ELSE 0.0 END) AS pct_seen
FROM calls GROUP BY 1, 2"""

ROUTE_GRAPH = _OF_ROUNDS + _RECORDS + """,
trips AS (
  SELECT service_date, route_id, direction_id, trip_id,
         [p.stop_id FOR p IN list_sort(list(DISTINCT {'stop_sequence': stop_sequence, 'stop_id': stop_id}))] AS stops
  FROM records
  WHERE route_id IS NOT NULL AND stop_sequence IS NOT NULL AND trip_id <> '' AND stop_id <> '' GROUP BY ALL
),
patterns AS (SELECT route_id, direction_id, stops, count(*) AS n FROM trips GROUP BY ALL),
whole AS (
  SELECT * FROM patterns p
  WHERE NOT EXISTS (SELECT 1 FROM patterns q
                    WHERE q.route_id = p.route_id AND q.direction_id IS NOT DISTINCT FROM p.direction_id
                      AND len(q.stops) > len(p.stops) AND q.stops[len(q.stops) - len(p.stops) + 1:] = p.stops)
),
main AS (
  SELECT * FROM whole
  QUALIFY row_number() OVER (PARTITION BY route_id, direction_id ORDER BY n DESC, len(stops) DESC, stops) = 1
),
steps AS (
  SELECT route_id, direction_id, n, stops, unnest(list_distinct(
           [{'a': stops[i], 'b': stops[i + 1]} FOR i IN range(1, len(stops))])) AS step FROM patterns
),
edges AS (SELECT route_id, direction_id, step.a AS a, step.b AS b, sum(n) AS n_trips FROM steps GROUP BY ALL),
leaving AS (
  SELECT route_id, direction_id, a, sum(n) AS n_leaving
  FROM (SELECT DISTINCT route_id, direction_id, stops, n, step.a AS a FROM steps) GROUP BY ALL
)
SELECT e.route_id, e.direction_id, e.a AS from_stop_id, e.b AS to_stop_id, n_trips, n_trips / n_leaving AS share,
       list_contains([{'a': m.stops[i], 'b': m.stops[i + 1]} FOR i IN range(1, len(m.stops))], {'a': e.a, 'b': e.b})
         AS in_main_pattern
FROM edges e
JOIN leaving l ON l.route_id = e.route_id AND l.direction_id IS NOT DISTINCT FROM e.direction_id AND l.a = e.a
JOIN main m ON m.route_id = e.route_id AND m.direction_id IS NOT DISTINCT FROM e.direction_id"""


def _gold_of(lines: str) -> str:
    return f"(WITH landing_lines AS ({lines}), " + ROUTE_DAILY_METRICS_EXACT.removeprefix("WITH ") + ")"


GOLD_CHANGES = r"""
WITH feed AS (SELECT landing_date, landed_at FROM round_lines
              WHERE regexp_full_match(file_name, '(trip_updates|vehicle_positions)_[0-9]+\.json')),
finished AS (
  SELECT d.landing_date, min(f.landed_at) AS at_end
  FROM (SELECT DISTINCT landing_date FROM round_lines) d JOIN feed f ON f.landing_date > d.landing_date GROUP BY 1
),
before AS """ + _gold_of("SELECT l.* FROM round_lines l JOIN finished USING (landing_date) WHERE landed_at <= at_end") + """,
after_ AS """ + _gold_of("SELECT l.* FROM round_lines l JOIN finished USING (landing_date)") + """
SELECT coalesce(b.service_date, a.service_date) AS service_date, coalesce(b.route_id, a.route_id) AS route_id,
       CASE WHEN b.route_id IS NULL THEN 'added' WHEN a.route_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.avg_delay_sec AS old_avg_delay_sec, a.avg_delay_sec AS new_avg_delay_sec,
       b.p90_delay_sec AS old_p90_delay_sec, a.p90_delay_sec AS new_p90_delay_sec,
       b.n_predictions AS old_n_predictions, a.n_predictions AS new_n_predictions
FROM before b FULL JOIN after_ a ON b.service_date = a.service_date AND b.route_id = a.route_id
WHERE b IS DISTINCT FROM a"""
