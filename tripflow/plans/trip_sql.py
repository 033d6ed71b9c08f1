"""Reference SQL (DuckDB dialect) stating what the trip jobs return.

Each constant reads the input tables as views under their own names and is
used by the tests to check the Spark jobs on small data. ``VALID_TRIPS_CTE``
states the departure parsing rule once; the other statements build on it.
"""

# Valid trips: trimmed departure text in the accepted layout, zone dropped,
# calendar-checked by the cast; ``period`` is the month of the wall-clock time.
VALID_TRIPS_CTE = r"""
WITH _trimmed AS (
  SELECT *, regexp_replace(departure, '^\s+|\s+$', '', 'g') AS _t FROM bike_trips
), _parsed AS (
  SELECT *, CASE WHEN regexp_matches(_t, '^\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$')
                 THEN TRY_CAST(regexp_replace(_t, '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS _ts
  FROM _trimmed
), valid_trips AS (
  SELECT src_file, src_line, _ts AS departure, return_time, departure_id, departure_name, return_id, return_name,
         distance_m, duration_s, avg_speed_kmh, departure_lat, departure_lon, return_lat, return_lon, air_temp_c,
         loaded_at, strftime(_ts, '%Y-%m') AS period
  FROM _parsed WHERE _ts IS NOT NULL
)
"""

SPLIT_TRIPS_BY_MONTH_SQL = VALID_TRIPS_CTE + "SELECT * FROM valid_trips"

STATION_METRICS_SQL = VALID_TRIPS_CTE + """
, _named AS (
  SELECT period, CASE WHEN departure_name <> '' THEN departure_name END AS dep,
         CASE WHEN return_name <> '' THEN return_name END AS ret FROM valid_trips
)
SELECT coalesce(d.period, r.period) AS period, coalesce(d.name, r.name) AS station_name,
       CAST(coalesce(d.n, 0) AS BIGINT) AS departure_count, CAST(coalesce(r.n, 0) AS BIGINT) AS return_count
FROM (SELECT period, dep AS name, count(*) AS n FROM _named GROUP BY 1, 2) d
FULL JOIN (SELECT period, ret AS name, count(*) AS n FROM _named GROUP BY 1, 2) r
  ON d.period = r.period AND d.name = r.name
"""

TRIP_PERIODS_SQL = VALID_TRIPS_CTE + "SELECT period, count(*) AS trip_count FROM valid_trips GROUP BY 1"

SPLIT_ROW_COUNTS_SQL = VALID_TRIPS_CTE + """
SELECT (SELECT count(*) FROM bike_trips) AS rows_loaded,
       (SELECT count(*) FROM bike_trips) - (SELECT count(*) FROM valid_trips) AS rows_dropped,
       (SELECT count(*) FROM valid_trips) AS rows_kept,
       (SELECT count(DISTINCT period) FROM valid_trips) AS periods
"""

TRIPS_FOR_PERIOD_SQL = VALID_TRIPS_CTE + "SELECT * EXCLUDE (period) FROM valid_trips WHERE period = '2019-07'"

PARSE_DEPARTURE_TIMES_SQL = r"""
SELECT src_file, src_line, departure,
  CASE WHEN regexp_matches(regexp_replace(departure, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$')
       THEN TRY_CAST(regexp_replace(regexp_replace(departure, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS departure_ts,
  CASE WHEN regexp_matches(regexp_replace(return_time, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$')
       THEN TRY_CAST(regexp_replace(regexp_replace(return_time, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) END AS return_ts
FROM bike_trips
"""

OBJECT_KEYS_FOR_PERIODS_SQL = VALID_TRIPS_CTE + """
SELECT period, 'raw/' || period || '.csv' AS raw_key, 'metrics/metrics_' || period || '.csv' AS metrics_key
FROM (SELECT DISTINCT period FROM valid_trips)
"""

QUARANTINE_BAD_DEPARTURES_SQL = VALID_TRIPS_CTE + """
SELECT src_file, src_line, departure,
       CASE WHEN _t IS NULL OR _t = '' THEN 'missing' ELSE 'unparseable' END AS reason
FROM _parsed WHERE _ts IS NULL
"""

DAILY_METRICS_SQL = VALID_TRIPS_CTE + """
SELECT CAST(departure AS DATE) AS date, avg(distance_m) AS avg_distance, avg(duration_s) AS avg_duration,
       avg(avg_speed_kmh) AS avg_speed, avg(air_temp_c) AS avg_temperature
FROM valid_trips GROUP BY 1
"""

STATION_DAILY_METRICS_SQL = VALID_TRIPS_CTE + """
SELECT CAST(departure AS DATE) AS date, departure_name AS station_name, count(*) AS trips,
       avg(distance_m) AS avg_distance, avg(duration_s) AS avg_duration,
       avg(avg_speed_kmh) AS avg_speed, avg(air_temp_c) AS avg_temperature
FROM valid_trips WHERE departure_name <> '' GROUP BY 1, 2
"""

DISTINCT_STATIONS_PER_MONTH_SQL = VALID_TRIPS_CTE + """
SELECT period, count(DISTINCT CASE WHEN departure_name <> '' THEN departure_name END) AS stations
FROM valid_trips GROUP BY 1
"""

DURATION_TRIPS_PER_MONTH_SQL = VALID_TRIPS_CTE + """
SELECT period, count(*) AS trips FROM valid_trips WHERE duration_s IS NOT NULL GROUP BY 1
"""

DISTANCE_HISTOGRAM_SQL = VALID_TRIPS_CTE + """
SELECT period, bin, CASE WHEN bin >= 0 THEN bin * 500 END AS bin_start_m, count(*) AS trips
FROM (SELECT period, CAST(CASE WHEN distance_m < 0 THEN -1 WHEN distance_m >= 10000 THEN 20
                               ELSE floor(distance_m / 500) END AS INTEGER) AS bin
      FROM valid_trips WHERE distance_m IS NOT NULL)
GROUP BY 1, 2
"""

TRIPS_BY_TEMPERATURE_BAND_SQL = VALID_TRIPS_CTE + """
SELECT period, CAST(floor(air_temp_c / 5) * 5 AS INTEGER) AS band_c, count(*) AS trips,
       avg(duration_s) AS avg_duration_s
FROM valid_trips GROUP BY 1, 2
"""

LATE_TRIPS_BY_PERIOD_SQL = VALID_TRIPS_CTE + r"""
SELECT period, count(*) AS trips,
       count(*) FILTER (WHERE nullif(regexp_extract(src_file, '(^|/)(\d{4}-\d{2})(/|$)', 2), '') > period) AS late_trips,
       max(loaded_at) AS last_loaded_at
FROM valid_trips GROUP BY 1
"""

STATION_NET_FLOW_SQL = ("WITH _m AS (" + STATION_METRICS_SQL + """)
SELECT period, station_name, departure_count, return_count, departure_count - return_count AS net_flow
FROM _m WHERE station_name IS NOT NULL
""")

DAILY_STATION_NET_FLOW_SQL = VALID_TRIPS_CTE + """
, _sides AS (
  SELECT CAST(departure AS DATE) AS date, departure_name AS station_name, 1 AS d, 0 AS r FROM valid_trips
  WHERE departure_name <> ''
  UNION ALL
  SELECT CAST(departure AS DATE), return_name, 0, 1 FROM valid_trips WHERE return_name <> ''
)
SELECT date, station_name, CAST(sum(d) AS BIGINT) AS departure_count, CAST(sum(r) AS BIGINT) AS return_count,
       CAST(sum(d) - sum(r) AS BIGINT) AS net_flow
FROM _sides GROUP BY 1, 2
"""

TOP_STATIONS_PER_MONTH_SQL = ("WITH _m AS (" + STATION_METRICS_SQL + """)
SELECT period, rank, station_name, departure_count FROM (
  SELECT period, CAST(row_number() OVER (PARTITION BY period ORDER BY departure_count DESC, station_name) AS INTEGER) AS rank,
         station_name, departure_count
  FROM _m WHERE station_name IS NOT NULL) WHERE rank <= 10
""")

STATION_PAIR_COUNTS_SQL = VALID_TRIPS_CTE + """
SELECT period, departure_name, return_name, count(*) AS trip_count FROM valid_trips
WHERE departure_name <> '' AND return_name <> '' GROUP BY 1, 2, 3
"""

TOP_ROUTES_PER_MONTH_SQL = ("WITH _p AS (" + STATION_PAIR_COUNTS_SQL + """)
SELECT period, rank, departure_name, return_name, trip_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY trip_count DESC, departure_name, return_name) AS INTEGER) AS rank
  FROM _p) WHERE rank <= 10
""")

ROUND_TRIP_SHARE_SQL = VALID_TRIPS_CTE + """
SELECT departure_name AS station_name, count(*) AS trips,
       count(*) FILTER (WHERE return_name = departure_name) AS round_trips,
       count(*) FILTER (WHERE return_name = departure_name) / count(*) AS share
FROM valid_trips WHERE departure_name <> '' GROUP BY 1
"""

HOURLY_DEPARTURES_BY_STATION_SQL = VALID_TRIPS_CTE + """
SELECT departure_name AS station_name, CAST(hour(departure) AS INTEGER) AS hour, count(*) AS departures
FROM valid_trips WHERE departure_name <> '' GROUP BY 1, 2
"""

WEEKDAY_HOUR_PROFILE_SQL = VALID_TRIPS_CTE + """
SELECT CAST(isodow(departure) AS INTEGER) AS weekday, CAST(hour(departure) AS INTEGER) AS hour, count(*) AS trips,
       count(*) / (SELECT count(*) FROM valid_trips) AS share
FROM valid_trips GROUP BY 1, 2
"""

DAILY_TRIP_COUNTS_ROLLING_SQL = VALID_TRIPS_CTE + """
, _d AS (SELECT CAST(departure AS DATE) AS date, count(*) AS trip_count FROM valid_trips GROUP BY 1)
SELECT a.date, a.trip_count, sum(b.trip_count) / 7.0 AS avg_7d
FROM _d a JOIN _d b ON b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY a.date, a.trip_count
"""

STATION_MONTH_OVER_MONTH_SQL = ("WITH _m AS (" + STATION_METRICS_SQL + """), _c AS (
  SELECT * FROM _m WHERE station_name IS NOT NULL AND departure_count > 0)
SELECT c.period, c.station_name, c.departure_count, p.departure_count AS prev_departure_count,
       c.departure_count - p.departure_count AS change
FROM _c c LEFT JOIN _c p ON p.station_name = c.station_name
  AND p.period = strftime(CAST(c.period || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
""")

MONTHLY_KPIS_SQL = VALID_TRIPS_CTE + """
SELECT period, count(*) AS trips, count(DISTINCT CASE WHEN departure_name <> '' THEN departure_name END) AS stations,
       coalesce(sum(distance_m), 0) / 1000.0 AS total_distance_km, avg(duration_s) AS avg_duration_s,
       avg(avg_speed_kmh) AS avg_speed_kmh,
       count(*) FILTER (WHERE return_name <> '' AND return_name = departure_name) AS round_trips
FROM valid_trips GROUP BY 1
"""

ROUTE_DURATION_STATS_SQL = VALID_TRIPS_CTE + """
SELECT departure_name, return_name, count(*) AS trips, avg(duration_s) AS avg_duration_s,
       avg(distance_m) AS avg_distance_m
FROM valid_trips WHERE departure_name <> '' AND return_name <> '' GROUP BY 1, 2
"""

TRIP_FILE_AUDIT_SQL = VALID_TRIPS_CTE + """
SELECT src_file, count(*) AS rows, count(_ts) AS valid_rows, count(*) - count(_ts) AS dropped_rows,
       count(*) - count(DISTINCT src_line) AS repeated_rows, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM _parsed GROUP BY 1
"""

DEDUP_TRIPS_SQL = """
SELECT min_by(src_file, (loaded_at, src_file, src_line)) AS src_file,
       min_by(src_line, (loaded_at, src_file, src_line)) AS src_line,
       departure, return_time, departure_id, return_id, departure_name, return_name, distance_m, duration_s,
       min(loaded_at) AS loaded_at, count(*) AS copies
FROM bike_trips
GROUP BY departure, return_time, departure_id, return_id, departure_name, return_name, distance_m, duration_s
"""

STATION_DIRECTORY_SQL = """
WITH _s AS (
  SELECT departure_id AS id, departure_name AS name, departure_lat AS lat, departure_lon AS lon, 1 AS o, 0 AS i FROM bike_trips
  UNION ALL
  SELECT return_id, return_name, return_lat, return_lon, 0, 1 FROM bike_trips
), _ids AS (
  SELECT id, CAST(sum(o) AS BIGINT) AS trips_out, CAST(sum(i) AS BIGINT) AS trips_in FROM _s WHERE id IS NOT NULL GROUP BY 1
), _names AS (
  SELECT id, name, count(*) AS n FROM _s WHERE id IS NOT NULL AND name <> '' GROUP BY 1, 2
), _top_name AS (
  SELECT id, name FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY n DESC, name) AS rk FROM _names) WHERE rk = 1
), _coords AS (
  SELECT id, lat, lon, count(*) AS n FROM _s WHERE id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3
), _top_coord AS (
  SELECT id, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY n DESC, lat, lon) AS rk FROM _coords) WHERE rk = 1
)
SELECT i.id AS station_id, n.name, c.lat, c.lon, i.trips_out, i.trips_in
FROM _ids i LEFT JOIN _top_name n USING (id) LEFT JOIN _top_coord c USING (id)
"""

STATION_NAME_VARIANTS_SQL = r"""
WITH _p AS (
  SELECT departure_id, departure_name, count(*) AS n FROM bike_trips
  WHERE departure_id IS NOT NULL AND departure_name <> '' GROUP BY 1, 2
)
SELECT departure_id, count(*) AS variants,
       count(DISTINCT lower(regexp_replace(nfc_normalize(departure_name), '^\s+|\s+$', '', 'g'))) AS normalized_variants,
       arg_min(departure_name, (-n, departure_name)) AS top_name,
       max(n) AS top_name_rows
FROM _p GROUP BY 1
"""

# Months 2019-09 and 2019-10 re-split from all rows; other months from rows landed before 2020.
REWRITE_SELECTED_MONTHS_SQL = VALID_TRIPS_CTE + """
SELECT src_file, src_line, departure, departure_name, return_name, loaded_at, period FROM valid_trips
WHERE period IN ('2019-09', '2019-10') OR loaded_at < TIMESTAMP '2020-01-01 00:00:00'
"""

STATION_METRICS_FOR_PERIODS_SQL = ("SELECT * FROM (" + STATION_METRICS_SQL
                                   + ") WHERE period IN ('2019-09', '2019-10')")

FILL_MISSING_TEMPERATURES_SQL = VALID_TRIPS_CTE + """
, _readings AS (SELECT departure AS reading_at, min(air_temp_c) AS reading FROM valid_trips WHERE air_temp_c IS NOT NULL GROUP BY 1)
SELECT src_file, src_line, departure, coalesce(air_temp_c, reading) AS air_temp_c, reading_at
FROM valid_trips ASOF LEFT JOIN _readings ON departure >= reading_at
"""

STATION_BUSY_SPELLS_SQL = VALID_TRIPS_CTE + """
, _once AS (SELECT DISTINCT departure, return_time, departure_id, return_id, departure_name, return_name, distance_m, duration_s
            FROM bike_trips),
_timed AS (SELECT o.departure_name AS station_name, v.ts FROM _once o
           JOIN (SELECT DISTINCT departure AS text, _ts AS ts FROM _parsed WHERE _ts IS NOT NULL) v ON o.departure = v.text
           WHERE o.departure_name <> ''),
_gaps AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY station_name ORDER BY ts) >= INTERVAL 30 MINUTE, true) AS apart FROM _timed),
_spells AS (SELECT *, sum(CAST(apart AS INT)) OVER (PARTITION BY station_name ORDER BY ts ROWS UNBOUNDED PRECEDING) AS spell FROM _gaps)
SELECT station_name, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS departures
FROM _spells GROUP BY station_name, spell HAVING count(*) > 1
"""

STATION_METRICS_BY_ID_SQL = VALID_TRIPS_CTE + r"""
, _sides AS (
  SELECT period, departure_id AS id, departure_name AS name, 1 AS o, 0 AS i FROM valid_trips
  UNION ALL SELECT period, return_id, return_name, 0, 1 FROM valid_trips),
_folded AS (SELECT *, nullif(lower(regexp_replace(nfc_normalize(name), '^\s+|\s+$', '', 'g')), '') AS folded FROM _sides),
_owners AS (SELECT folded, min(id) AS owner FROM _folded WHERE id IS NOT NULL AND folded IS NOT NULL GROUP BY 1
            HAVING count(DISTINCT id) = 1),
_counts AS (SELECT period, coalesce(id, owner) AS station_id, CAST(sum(o) AS BIGINT) AS departure_count,
                   CAST(sum(i) AS BIGINT) AS return_count
            FROM _folded LEFT JOIN _owners USING (folded) GROUP BY 1, 2),
_directory AS (""" + STATION_DIRECTORY_SQL + """)
SELECT period, c.station_id, d.name AS station_name, departure_count, return_count
FROM _counts c LEFT JOIN _directory d ON c.station_id = d.station_id
"""
