"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names. The tests run them in DuckDB and compare with the
Spark jobs of the same name; they are specifications, not execution paths.
"""

NAN_FREE = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
MEASURES = ["pm_25", "pm_10", "no2", "co", "co2", "ch4", "temp", "rh"]
POLLUTANTS = MEASURES[:6]

# Clean readings: one per device and second, latest delivery wins, NaN as null.
CLEAN_READINGS_CTE = """
clean AS (
  SELECT city, node_id, ts, lat, lon, {measures}, id, received_at FROM (
    SELECT city, device_name AS node_id, data_created_time AS ts,
           {lat} AS lat, {lon} AS lon, {nanfree}, id, received_at,
           row_number() OVER (PARTITION BY city, device_name, data_created_time
                              ORDER BY received_at DESC, id DESC) AS rn
    FROM sensor_readings) WHERE rn = 1)
""".format(measures=", ".join(MEASURES), lat=NAN_FREE.format(c="lat"), lon=NAN_FREE.format(c="long"),
           nanfree=", ".join(f"{NAN_FREE.format(c=m)} AS {m}" for m in MEASURES))

INGEST_SENSOR_READINGS = f"WITH {CLEAN_READINGS_CTE} SELECT * FROM clean"

# Dense hourly sensor panel over listed nodes and period hours.
SENSOR_PANEL_CTE = CLEAN_READINGS_CTE + """,
site_nodes AS (SELECT DISTINCT city, sensor_id AS node_id FROM site_list),
panel_hours AS (
  SELECT n.city, n.node_id,
         unnest(range(p.period_start::TIMESTAMP, p.period_end::TIMESTAMP, INTERVAL 1 HOUR)) AS ts
  FROM site_nodes n JOIN city_periods p USING (city)),
hourly AS (
  SELECT city, node_id, date_trunc('hour', ts) AS ts, count(*) AS n_readings, {avgs}
  FROM clean GROUP BY city, node_id, date_trunc('hour', ts)),
sensor_panel AS (
  SELECT h.city, h.node_id, h.ts, CAST(h.ts AS DATE) AS date, CAST(hour(h.ts) AS INTEGER) AS hour,
         {filled}, {masks},
         CAST(r.n_readings IS NOT NULL AS INTEGER) AS m_sensor_reading
  FROM panel_hours h LEFT JOIN hourly r ON h.city = r.city AND h.node_id = r.node_id AND h.ts = r.ts)
""".format(avgs=", ".join(f"avg({m}) AS {m}" for m in MEASURES),
           filled=", ".join(f"coalesce(r.{m}, 0.0) AS {m}" for m in MEASURES),
           masks=", ".join(f"CAST(r.{p} IS NOT NULL AS INTEGER) AS m_{p}" for p in POLLUTANTS))

SENSOR_HOURLY_PANEL = f"WITH {SENSOR_PANEL_CTE} SELECT * FROM sensor_panel"

# Site-list parsing: repairs, then the node registry and its rejects.
SITES_CTE = r"""
site_parts AS (
  SELECT city, sensor_id, geo_coordinates AS raw_text,
         string_split(translate(trim(geo_coordinates), 'Oo', '00'), ',') AS parts
  FROM site_list),
site_nums AS (
  SELECT city, sensor_id, raw_text,
         CASE WHEN raw_text IS NULL OR trim(raw_text) = '' THEN 'empty' END AS empty_flag,
         CASE WHEN len(parts) = 2 THEN trim(parts[1]) END AS a,
         CASE WHEN len(parts) = 2 THEN trim(parts[2]) END AS b
  FROM site_parts),
site_parsed AS (
  SELECT city, sensor_id, raw_text, empty_flag,
         CASE WHEN strpos(a, '.') = 0 AND abs(TRY_CAST(a AS DOUBLE)) > 180
              THEN TRY_CAST(regexp_replace(a, '^([+-]?\d{2})(\d+)$', '\1.\2') AS DOUBLE)
              ELSE TRY_CAST(a AS DOUBLE) END AS lat,
         CASE WHEN strpos(b, '.') = 0 AND abs(TRY_CAST(b AS DOUBLE)) > 180
              THEN TRY_CAST(regexp_replace(b, '^([+-]?\d{2})(\d+)$', '\1.\2') AS DOUBLE)
              ELSE TRY_CAST(b AS DOUBLE) END AS lon
  FROM site_nums),
site_status AS (
  SELECT city, sensor_id, raw_text,
         CASE WHEN empty_flag IS NOT NULL THEN 'empty'
              WHEN lat IS NULL OR lon IS NULL THEN 'unparseable' ELSE 'ok' END AS status,
         lat, lon
  FROM site_parsed),
site_verdict AS (
  SELECT city, sensor_id,
         count(*) FILTER (WHERE status <> 'empty') AS n_filled,
         count(*) FILTER (WHERE status = 'ok') AS n_ok,
         count(DISTINCT CASE WHEN status = 'ok' THEN (lat, lon) END) AS n_positions,
         min(CASE WHEN status = 'ok' THEN lat END) AS lat,
         min(CASE WHEN status = 'ok' THEN lon END) AS lon,
         list_sort(list_distinct(list(raw_text) FILTER (WHERE raw_text IS NOT NULL))) AS raw_values
  FROM site_status GROUP BY city, sensor_id),
sensors AS (
  SELECT city, sensor_id AS node_id, lat, lon FROM site_verdict
  WHERE n_filled > 0 AND n_ok > 0 AND n_positions = 1),
centroids AS (
  SELECT city, count(*) AS n_sensors, avg(lat) AS centroid_lat, avg(lon) AS centroid_lon
  FROM sensors GROUP BY city),
ring AS (
  SELECT city, 'extra_node_' || CAST(n AS VARCHAR) AS node_id,
         round(centroid_lat + CASE WHEN n <= 9 THEN 1.0 WHEN n <= 18 THEN -1.0
                                   WHEN n <= 25 THEN -0.75 + 0.25 * (n - 19)
                                   ELSE -0.75 + 0.25 * (n - 26) END, 4) AS lat,
         round(centroid_lon + CASE WHEN n <= 9 THEN -1.0 + 0.25 * (n - 1)
                                   WHEN n <= 18 THEN -1.0 + 0.25 * (n - 10)
                                   WHEN n <= 25 THEN -1.0 ELSE 1.0 END, 4) AS lon
  FROM centroids, range(1, 33) AS r(n)),
registry AS (
  SELECT city, node_id, lat, lon, true AS is_sensor FROM sensors
  UNION ALL SELECT city, node_id, lat, lon, false AS is_sensor FROM ring)
"""

BUILD_NODE_REGISTRY = f"WITH {SITES_CTE} SELECT * FROM registry"
NETWORK_CENTROIDS = f"WITH {SITES_CTE} SELECT * FROM centroids"
BOUNDARY_RING_NODES = f"WITH {SITES_CTE} SELECT * FROM ring"
NODE_INDEX = f"""WITH {SITES_CTE}
SELECT city, node_id,
       CAST(row_number() OVER (PARTITION BY city ORDER BY CAST(node_id AS BLOB)) - 1 AS INTEGER) AS node_idx
FROM registry"""
SITE_LIST_REJECTS = f"""WITH {SITES_CTE}
SELECT city, sensor_id,
       CASE WHEN n_filled = 0 THEN 'empty' WHEN n_ok = 0 THEN 'unparseable' ELSE 'conflict' END AS reason,
       raw_values
FROM site_verdict WHERE NOT (n_filled > 0 AND n_ok > 0 AND n_positions = 1)"""

HAVERSINE = """(2 * 6371.0 * atan2(sqrt(least(greatest({h}, 0.0), 1.0)),
                                    sqrt(1 - least(greatest({h}, 0.0), 1.0))))"""
HAVERSINE_H = ("(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
               " * pow(sin(radians({lon2} - {lon1}) / 2), 2))")


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine distance in km as a DuckDB expression."""
    return HAVERSINE.format(h=HAVERSINE_H.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2))


RADIUS_GRAPH = f"""WITH {SITES_CTE}
SELECT * FROM (
  SELECT a.city, a.node_id AS src, b.node_id AS dst, {haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS dist_km
  FROM registry a JOIN registry b ON a.city = b.city AND a.node_id <> b.node_id)
WHERE dist_km <= 5.0"""

PROVIDER_POINT_OFFSETS = f"""WITH {SITES_CTE},
pts AS (SELECT DISTINCT city, node AS node_id, feed, om_lat, om_long AS om_lon FROM weather_packets)
SELECT p.city, p.node_id, p.feed, s.lat, s.lon, p.om_lat, p.om_lon,
       {haversine('s.lat', 's.lon', 'p.om_lat', 'p.om_lon')} AS dist_km
FROM pts p JOIN sensors s USING (city, node_id)"""

NEIGHBOR_MEAN = f"""WITH {SENSOR_PANEL_CTE}, {SITES_CTE},
edges AS (
  SELECT * FROM (
    SELECT a.city, a.node_id AS src, b.node_id AS dst,
           {haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS dist_km
    FROM registry a JOIN registry b ON a.city = b.city AND a.node_id <> b.node_id)
  WHERE dist_km <= 5.0),
nb AS (
  SELECT e.city, e.dst AS node_id, s.ts, count(*) AS nb_count,
         {", ".join(f"sum(CASE WHEN s.m_{p} = 1 THEN e.dist_km * s.{p} END) / nullif(sum(CASE WHEN s.m_{p} = 1 THEN e.dist_km END), 0) AS nb_{p}" for p in POLLUTANTS)}
  FROM edges e JOIN sensor_panel s ON s.city = e.city AND s.node_id = e.src
  GROUP BY e.city, e.dst, s.ts)
SELECT p.city, p.node_id, p.ts, CAST(coalesce(nb.nb_count, 0) AS INTEGER) AS nb_count,
       {", ".join(f"nb.nb_{p}" for p in POLLUTANTS)}
FROM sensor_panel p LEFT JOIN nb USING (city, node_id, ts)"""

WEATHER_VARIABLES = ["temperature", "wind_speed", "wind_direction", "humidity", "precipitation",
                     "soil_temperature", "soil_moisture", "pressure", "cloud_cover"]

EXPANDED_CTE = """
expanded AS (
  SELECT packet_id, feed, city, node AS node_id,
         make_timestamp((start_s + i * step_s) * 1000000) AS ts,
         {elems}, device_lat, device_long, om_lat, om_long, fetched_at
  FROM (SELECT *, unnest(range(0, CAST(ceil((end_s - start_s) / step_s) AS BIGINT))) AS i FROM weather_packets))
""".format(elems=", ".join(
    f"CASE WHEN isnan({v}[i + 1]) THEN NULL ELSE {v}[i + 1] END AS {v}" for v in WEATHER_VARIABLES))

EXPAND_WEATHER_PACKETS = f"""WITH {EXPANDED_CTE}
SELECT packet_id, feed, city, node_id, ts, {", ".join(WEATHER_VARIABLES)},
       device_lat, device_long, om_lat, om_long FROM expanded"""


def _weather_panel(feed: str, prefix: str) -> str:
    return f"""WITH {EXPANDED_CTE},
site_nodes AS (SELECT DISTINCT city, sensor_id AS node_id FROM site_list),
panel_hours AS (
  SELECT n.city, n.node_id,
         unnest(range(p.period_start::TIMESTAMP, p.period_end::TIMESTAMP, INTERVAL 1 HOUR)) AS ts
  FROM site_nodes n JOIN city_periods p USING (city)),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city, node_id, ts ORDER BY fetched_at DESC, packet_id DESC) AS rn
    FROM expanded WHERE feed = '{feed}') WHERE rn = 1)
SELECT h.city, h.node_id, h.ts, CAST(h.ts AS DATE) AS date, CAST(hour(h.ts) AS INTEGER) AS hour,
       {", ".join(f"l.{v} AS {prefix}{v}" for v in WEATHER_VARIABLES)}
FROM panel_hours h LEFT JOIN latest l ON h.city = l.city AND h.node_id = l.node_id AND h.ts = l.ts"""


WEATHER_ACTUAL_PANEL = _weather_panel("archive", "a_")
WEATHER_FORECAST_PANEL = _weather_panel("forecast", "f_")

WEATHER_COVERAGE_CHECK = f"""WITH {EXPANDED_CTE},
site_nodes AS (SELECT DISTINCT city, sensor_id AS node_id FROM site_list),
panel_hours AS (
  SELECT n.city, n.node_id,
         unnest(range(p.period_start::TIMESTAMP, p.period_end::TIMESTAMP, INTERVAL 1 HOUR)) AS ts
  FROM site_nodes n JOIN city_periods p USING (city)),
covered AS (SELECT DISTINCT city, node_id, ts FROM expanded WHERE feed = 'archive'),
counts AS (
  SELECT h.city, count(*) AS panel_hours, count(*) FILTER (WHERE c.ts IS NULL) AS uncovered_hours
  FROM panel_hours h LEFT JOIN covered c USING (city, node_id, ts) GROUP BY h.city)
SELECT p.city, coalesce(c.panel_hours, 0) AS panel_hours, coalesce(c.uncovered_hours, 0) AS uncovered_hours,
       CASE WHEN coalesce(c.uncovered_hours, 0) > 0 THEN 'error' ELSE 'ok' END AS status
FROM city_periods p LEFT JOIN counts c USING (city)"""

COMPONENTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]

FLAT_POLLUTION_CTE = """
entries AS (
  SELECT request_id, city, node AS node_id, lat, long AS lon, fetched_at,
         unnest(CAST(json_extract(body, '$.list') AS JSON[])) AS e
  FROM pollution_payloads WHERE json_valid(body)),
flat AS (
  SELECT city, node_id, make_timestamp(CAST(json_extract(e, '$.dt') AS BIGINT) * 1000000) AS ts,
         request_id, lat, lon, CAST(json_extract(e, '$.main.aqi') AS INTEGER) AS aqi, {comps}, fetched_at
  FROM entries),
flat_latest AS (
  SELECT * EXCLUDE (rn, fetched_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY city, node_id, ts ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM flat) WHERE rn = 1)
""".format(comps=", ".join(f"CAST(json_extract(e, '$.components.{c}') AS DOUBLE) AS {c}" for c in COMPONENTS))

FLATTEN_POLLUTION_PAYLOADS = f"WITH {FLAT_POLLUTION_CTE} SELECT * FROM flat_latest"

POLLUTION_PANEL = f"""WITH {FLAT_POLLUTION_CTE},
site_nodes AS (SELECT DISTINCT city, sensor_id AS node_id FROM site_list),
panel_hours AS (
  SELECT n.city, n.node_id,
         unnest(range(p.period_start::TIMESTAMP, p.period_end::TIMESTAMP, INTERVAL 1 HOUR)) AS ts
  FROM site_nodes n JOIN city_periods p USING (city))
SELECT h.city, h.node_id, h.ts, CAST(h.ts AS DATE) AS date, CAST(hour(h.ts) AS INTEGER) AS hour,
       f.aqi AS ow_aqi, {", ".join(f"f.{c} AS ow_{c}" for c in COMPONENTS)}
FROM panel_hours h LEFT JOIN flat_latest f ON h.city = f.city AND h.node_id = f.node_id AND h.ts = f.ts"""

RASTER_MOSAIC = """
SELECT layer, ix, iy, value, tile_rank FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.layer, c.ix, c.iy ORDER BY c.tile_rank) AS rn
  FROM raster_cells c JOIN raster_grids g USING (layer)
  WHERE c.value IS NOT NULL AND NOT isnan(c.value) AND c.value <> g.nodata) WHERE rn = 1"""

IMPUTATION_CUTOFF = """
SELECT city, period_start AS min_date, CAST(period_end - INTERVAL 1 DAY AS DATE) AS max_date,
       CAST(date_diff('day', period_start, period_end) - 1 AS INTEGER) AS span_days,
       CAST(period_start + CAST(floor((date_diff('day', period_start, period_end) - 1)
                                      * CAST(0.9 AS DECIMAL(12, 9))) AS INTEGER) AS DATE) AS cutoff_date
FROM city_periods"""

SAMPLE_SPLIT = """
WITH b AS (
  SELECT city, period_start::TIMESTAMP AS ps,
         CAST(date_diff('hour', period_start::TIMESTAMP, period_end::TIMESTAMP) AS INTEGER) - 31 AS n
  FROM city_periods),
c AS (SELECT *, CAST(floor(n * 0.05) AS INTEGER) AS n_test FROM b WHERE n > 0),
d AS (SELECT *, CAST(floor((n - n_test) * 0.05) AS INTEGER) AS n_val FROM c),
e AS (SELECT *, n - n_test AS test_start, n - n_test - n_val AS val_block FROM d)
SELECT city, CAST(i AS INTEGER) AS sample_idx, ps + to_hours(i + 23) AS origin_ts,
       CASE WHEN i >= test_start THEN 'test'
            WHEN i >= greatest(test_start - 24, val_block) THEN 'gap'
            WHEN i >= val_block THEN 'val'
            WHEN i >= greatest(val_block - 24, 0) THEN 'gap' ELSE 'train' END AS split
FROM e, range(0, n) AS r(i)"""

LABELS_CASE = ("CASE col WHEN 'pm_25' THEN 'PM2.5' WHEN 'pm_10' THEN 'PM10' WHEN 'no2' THEN 'NO2' "
               "WHEN 'co' THEN 'CO' WHEN 'co2' THEN 'CO2' WHEN 'ch4' THEN 'CH4' END")

FORECASTS_LONG_CTE = f"""
long AS (
  SELECT city, date, hour, horizon, node_id, {LABELS_CASE} AS pollutant, CAST(value AS DOUBLE) AS value
  FROM (SELECT city, date, hour, horizon, node_id, unnest(['pm_25', 'pm_10', 'no2', 'co', 'co2', 'ch4']) AS col,
               unnest([pm_25, pm_10, no2, co, co2, ch4]) AS value FROM forecast_wide))
"""

FORECASTS_LONG = f"WITH {FORECASTS_LONG_CTE} SELECT * FROM long"
EXPORT_FORECASTS_CSV = FORECASTS_LONG

BANDS_CTE = FORECASTS_LONG_CTE + """,
bounds(pollutant, b) AS (VALUES ('PM2.5', [0, 10, 20, 25, 50, 75]), ('PM10', [0, 20, 40, 50, 100, 150]),
  ('NO2', [0, 40, 90, 120, 230, 340]), ('CO', [0, 4, 9, 15, 30, 50]),
  ('CO2', [0, 500, 1000, 2000, 5000, 10000]), ('CH4', [0, 5, 10, 50, 100, 200])),
ranked AS (
  SELECT l.*, b.b,
         CASE WHEN value IS NULL THEN NULL
              ELSE 1 + (value >= b[2])::INT + (value >= b[3])::INT + (value >= b[4])::INT
                     + (value >= b[5])::INT + (value >= b[6])::INT END AS band_rank,
         max(value) OVER (PARTITION BY date, hour, horizon, l.pollutant) AS smax
  FROM long l JOIN bounds b USING (pollutant)),
bands AS (
  SELECT city, date, hour, horizon, node_id, pollutant, value,
         ['Good', 'Fair', 'Moderate', 'Poor', 'Very Poor', 'Extremely Poor'][band_rank] AS band,
         CAST(band_rank AS INTEGER) AS band_rank, CAST(b[band_rank] AS DOUBLE) AS band_lower,
         CASE WHEN band_rank = 6 THEN greatest(1.5 * b[6], smax) ELSE CAST(b[band_rank + 1] AS DOUBLE) END
           AS band_upper
  FROM ranked)
"""

FORECAST_RISK_BANDS = f"WITH {BANDS_CTE} SELECT * FROM bands"

FORECAST_VALUE_DOMAINS = f"""WITH {FORECASTS_LONG_CTE}
SELECT DISTINCT 'date' AS domain, strftime(date, '%Y-%m-%d') AS value FROM long WHERE date IS NOT NULL
UNION SELECT DISTINCT 'hour', CAST(hour AS VARCHAR) FROM long WHERE hour IS NOT NULL
UNION SELECT DISTINCT 'horizon', CAST(horizon AS VARCHAR) FROM long WHERE horizon IS NOT NULL
UNION SELECT DISTINCT 'pollutant', pollutant FROM long WHERE pollutant IS NOT NULL"""

FORECAST_SNAPSHOT = f"""WITH {BANDS_CTE}, {SITES_CTE},
latest AS (SELECT date, hour FROM long ORDER BY date DESC, hour DESC LIMIT 1),
sel AS (
  SELECT b.* FROM bands b JOIN latest USING (date, hour) WHERE horizon = 1 AND pollutant = 'PM2.5')
SELECT CAST(row_number() OVER (ORDER BY s.value DESC NULLS LAST, s.city, s.node_id) AS INTEGER) AS rank,
       s.city, s.node_id, r.lat, r.lon, s.value, s.band
FROM sel s JOIN registry r USING (city, node_id)
WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL"""

PUBLISHED_ERROR_CTE = SENSOR_PANEL_CTE + """,
errs AS (
  SELECT f.city, f.horizon, e.pollutant, e.err
  FROM forecast_wide f
  LEFT JOIN sensor_panel p ON p.city = f.city AND p.node_id = f.node_id
                          AND p.ts = f.date::TIMESTAMP + to_hours(f.hour),
  LATERAL (SELECT unnest(['pm_25', 'pm_10', 'no2', 'co', 'co2', 'ch4']) AS pollutant,
                  unnest([CASE WHEN p.m_pm_25 = 1 THEN abs(f.pm_25 - p.pm_25) END,
                          CASE WHEN p.m_pm_10 = 1 THEN abs(f.pm_10 - p.pm_10) END,
                          CASE WHEN p.m_no2 = 1 THEN abs(f.no2 - p.no2) END,
                          CASE WHEN p.m_co = 1 THEN abs(f.co - p.co) END,
                          CASE WHEN p.m_co2 = 1 THEN abs(f.co2 - p.co2) END,
                          CASE WHEN p.m_ch4 = 1 THEN abs(f.ch4 - p.ch4) END]) AS err) e),
published_error AS (
  SELECT city, horizon, pollutant, avg(err) AS mae, count(err) AS n FROM errs GROUP BY city, horizon, pollutant)
"""

PUBLISHED_FORECAST_ERROR = f"WITH {PUBLISHED_ERROR_CTE} SELECT * FROM published_error"

MAE_SUMMARY = f"""WITH {PUBLISHED_ERROR_CTE}
SELECT city, {", ".join(f"avg(mae) FILTER (WHERE pollutant = '{p}') AS {p}" for p in POLLUTANTS)}
FROM published_error GROUP BY city"""

DAILY_SENSOR_SUMMARY = f"""WITH {SENSOR_PANEL_CTE},
v AS (
  SELECT city, node_id, date, CASE WHEN m_pm_25 = 1 AND pm_25 <= 1000 THEN pm_25 END AS x FROM sensor_panel)
SELECT city, node_id, date, CAST(count(x) AS INTEGER) AS valid_hours, avg(x) AS mean_pm_25,
       ['Good', 'Fair', 'Moderate', 'Poor', 'Very Poor', 'Extremely Poor'][
         max(CASE WHEN x IS NULL THEN NULL ELSE 1 + (x >= 10)::INT + (x >= 20)::INT + (x >= 25)::INT
                                                 + (x >= 50)::INT + (x >= 75)::INT END)] AS worst_band
FROM v GROUP BY city, node_id, date"""

HOURLY_OUTLIER_COUNTS = f"""WITH {SENSOR_PANEL_CTE},
lim(pollutant, limit_value) AS (VALUES ('pm_25', 1000.0), ('pm_10', 2000.0), ('no2', 400.0), ('co', 10.0),
                                       ('co2', 2000.0), ('ch4', 5.0)),
long AS (
  SELECT city, unnest(['pm_25', 'pm_10', 'no2', 'co', 'co2', 'ch4']) AS pollutant,
         unnest([CASE WHEN m_pm_25 = 1 THEN pm_25 END, CASE WHEN m_pm_10 = 1 THEN pm_10 END,
                 CASE WHEN m_no2 = 1 THEN no2 END, CASE WHEN m_co = 1 THEN co END,
                 CASE WHEN m_co2 = 1 THEN co2 END, CASE WHEN m_ch4 = 1 THEN ch4 END]) AS v
  FROM sensor_panel),
agg AS (
  SELECT l.city, l.pollutant, count(v) AS observed, count(*) FILTER (WHERE v > limit_value) AS above,
         count(*) FILTER (WHERE v < 0) AS negative
  FROM long l JOIN lim USING (pollutant) GROUP BY l.city, l.pollutant)
SELECT p.city, lim.pollutant, coalesce(a.observed, 0) AS observed, coalesce(a.above, 0) AS above,
       coalesce(a.negative, 0) AS negative
FROM city_periods p CROSS JOIN lim LEFT JOIN agg a ON a.city = p.city AND a.pollutant = lim.pollutant"""

SENSOR_UPTIME_DAILY = f"""WITH {SENSOR_PANEL_CTE}
SELECT city, node_id, date, CAST(sum(m_sensor_reading) AS INTEGER) AS hours_reporting,
       sum(m_sensor_reading) / 24.0 AS uptime,
       {", ".join(f"CAST(sum(m_{p}) AS INTEGER) AS hours_{p}" for p in POLLUTANTS)}
FROM sensor_panel GROUP BY city, node_id, date"""

DEVICE_LOCATIONS = f"""WITH {CLEAN_READINGS_CTE}
SELECT city, node_id, count(lat) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS n_fixes,
       quantile_cont(lat, 0.5) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS median_lat,
       quantile_cont(lon, 0.5) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS median_lon,
       avg(lat) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS mean_lat,
       avg(lon) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS mean_lon
FROM clean GROUP BY city, node_id"""

LOCATION_DRIFT_TOP = f"""WITH {CLEAN_READINGS_CTE},
per AS (
  SELECT city, node_id, quantile_cont(lat, 0.5) AS median_lat, quantile_cont(lon, 0.5) AS median_lon,
         stddev_samp(lat) AS std_lat, stddev_samp(lon) AS std_lon
  FROM clean GROUP BY city, node_id)
SELECT CAST(row_number() OVER (ORDER BY std_lat DESC NULLS LAST, city, node_id) AS INTEGER) AS rank, *
FROM per ORDER BY std_lat DESC NULLS LAST, city, node_id LIMIT 5"""

COORDINATE_FREQUENCY = f"""WITH {CLEAN_READINGS_CTE},
f AS (SELECT * FROM clean WHERE lat IS NOT NULL AND lon IS NOT NULL),
c AS (SELECT city, node_id, CAST(round_even(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS lat_r,
             CAST(round_even(CAST(CAST(lon AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS lon_r, count(*) AS n
      FROM f GROUP BY ALL)
SELECT c.*, c.n / sum(c.n) OVER (PARTITION BY city, node_id) AS share FROM c"""

LOCATION_IDS = """
WITH f AS (
  SELECT lat, long AS lon, min((data_created_time, id)) AS first, count(*) AS n
  FROM sensor_readings WHERE lat IS NOT NULL AND long IS NOT NULL GROUP BY lat, long)
SELECT row_number() OVER (ORDER BY first.data_created_time, first.id) - 1 AS location_id,
       lat, lon, first.data_created_time AS first_ts, first.id AS first_id, n
FROM (SELECT lat, lon, n, struct_pack(data_created_time := first[1], id := first[2]) AS first FROM f)"""

EXTREME_FIXES = f"""WITH {CLEAN_READINGS_CTE},
f AS (SELECT * FROM clean WHERE lat IS NOT NULL)
SELECT city, node_id, 'low' AS side, CAST(r AS INTEGER) AS rank, id, ts, lat, lon FROM (
  SELECT *, row_number() OVER (PARTITION BY city, node_id ORDER BY lat, ts, id) AS r FROM f) WHERE r <= 3
UNION ALL
SELECT city, node_id, 'high', CAST(r AS INTEGER), id, ts, lat, lon FROM (
  SELECT *, row_number() OVER (PARTITION BY city, node_id ORDER BY lat DESC, ts, id) AS r FROM f) WHERE r <= 3"""

GAPS_CTE = CLEAN_READINGS_CTE + """,
gaps AS (
  SELECT city, node_id, ts, id,
         CAST(epoch(ts) - epoch(lag(ts) OVER (PARTITION BY city, node_id ORDER BY ts, id)) AS BIGINT) AS gap_s
  FROM clean)
"""

READING_GAPS = f"WITH {GAPS_CTE} SELECT *, gap_s / 60.0 AS gap_min FROM gaps"

GAP_ECDF = f"""WITH {GAPS_CTE},
c AS (SELECT gap_s, count(*) AS n FROM gaps WHERE gap_s IS NOT NULL GROUP BY gap_s)
SELECT gap_s, n, CAST(sum(n) OVER (ORDER BY gap_s) AS BIGINT) AS cum_n,
       sum(n) OVER (ORDER BY gap_s) / sum(n) OVER () AS cum_share FROM c"""

GAP_REGULARITY = f"""WITH {GAPS_CTE}
SELECT city, node_id, count(gap_s) AS n_gaps, count(DISTINCT gap_s) AS distinct_gaps,
       count(DISTINCT gap_s) FILTER (WHERE gap_s < 3600) AS distinct_gaps_below
FROM gaps GROUP BY city, node_id"""

READINGS_PER_TIMESTAMP = f"WITH {CLEAN_READINGS_CTE} SELECT ts, count(*) AS n FROM clean GROUP BY ts"

DISTINCT_DEVICES_LOCATIONS = """
SELECT city, count(*) AS rows, count(DISTINCT device_name) AS devices,
       count(DISTINCT (lat, long)) FILTER (WHERE lat IS NOT NULL AND long IS NOT NULL
                                          AND NOT isnan(lat) AND NOT isnan(long)) AS locations
FROM sensor_readings GROUP BY city"""

FIXES_OUTSIDE_CITY_BOX = f"""WITH {CLEAN_READINGS_CTE}, {SITES_CTE},
boxes AS (SELECT city, min(lat) - 0.1 AS lat_lo, max(lat) + 0.1 AS lat_hi, min(lon) - 0.1 AS lon_lo,
                 max(lon) + 0.1 AS lon_hi FROM sensors GROUP BY city)
SELECT c.city, c.node_id, c.ts, c.id, c.lat, c.lon FROM clean c JOIN boxes b USING (city)
WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL
  AND (c.lat < b.lat_lo OR c.lat > b.lat_hi OR c.lon < b.lon_lo OR c.lon > b.lon_hi)"""

DEVICES_OUTSIDE_CITY = f"""WITH {CLEAN_READINGS_CTE}, {SITES_CTE},
locs AS (
  SELECT city, node_id, quantile_cont(lat, 0.5) AS median_lat, quantile_cont(lon, 0.5) AS median_lon
  FROM clean WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY city, node_id),
d AS (SELECT l.*, {haversine('l.median_lat', 'l.median_lon', 'c.centroid_lat', 'c.centroid_lon')} AS dist_km
      FROM locs l JOIN centroids c USING (city))
SELECT * FROM d WHERE dist_km > 50"""

_RAW_COLUMNS = ["id", "device_name", "data_created_time", "lat", "long", *MEASURES, "city", "received_at"]
_DOUBLES = {"lat", "long", *MEASURES}

MISSING_VALUE_PROFILE = """
WITH m AS (SELECT count(*) AS rows, {counts} FROM sensor_readings),
l AS (SELECT rows, unnest([{names}]) AS column_name, unnest([{cols}]) AS missing FROM m)
SELECT column_name, missing, missing / rows AS share, floor(missing / rows * 1000 + 0.5) / 1000 AS share_3,
       CASE WHEN missing / rows > 1.0 THEN 'error' WHEN missing / rows > 0.0 THEN 'warn' ELSE 'ok' END AS status
FROM l""".format(
    counts=", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in _DOUBLES else ''}) AS m_{c}"
        for c in _RAW_COLUMNS),
    names=", ".join(f"'{c}'" for c in _RAW_COLUMNS), cols=", ".join(f"m_{c}" for c in _RAW_COLUMNS))

CORRECTION_AUDIT = """
WITH d AS (SELECT DISTINCT ON (id) * FROM sensor_readings),
w AS (
  SELECT *, first_value(id) OVER k AS winner_id, first_value(received_at) OVER k AS winner_received_at,
         first_value(CASE WHEN isnan(pm_25) THEN NULL ELSE pm_25 END) OVER k AS winner_pm
  FROM d WINDOW k AS (PARTITION BY city, device_name, data_created_time ORDER BY received_at DESC, id DESC))
SELECT city, device_name AS node_id, data_created_time AS ts, id, winner_id, received_at, winner_received_at,
       winner_pm - CASE WHEN isnan(pm_25) THEN NULL ELSE pm_25 END AS pm_25_delta
FROM w WHERE id <> winner_id"""

DUPLICATE_DELIVERY_REPORT = """
WITH r AS (SELECT city, id, received_at,
                  row_number() OVER (PARTITION BY id ORDER BY received_at) AS k FROM sensor_readings)
SELECT city, CAST(received_at AS DATE) AS date, count(*) AS rows, count(*) FILTER (WHERE k > 1) AS repeats,
       count(DISTINCT id) AS distinct_ids
FROM r GROUP BY city, CAST(received_at AS DATE)"""


STREAMING_HOURLY_MEANS = f"""WITH {CLEAN_READINGS_CTE}
SELECT city, node_id, date_trunc('hour', ts) AS ts, count(*) AS n_readings,
       {", ".join(f"avg({m}) AS {m}" for m in MEASURES)}
FROM clean GROUP BY city, node_id, date_trunc('hour', ts)"""

STREAMING_PM25_ALERTS = f"""WITH {CLEAN_READINGS_CTE},
h AS (SELECT city, node_id, date_trunc('hour', ts) AS ts, avg(pm_25) AS pm_25 FROM clean GROUP BY ALL)
SELECT city, node_id, ts, pm_25,
       CASE WHEN pm_25 >= 75 THEN 'Extremely Poor' WHEN pm_25 >= 50 THEN 'Very Poor' ELSE 'Poor' END AS band
FROM h WHERE pm_25 >= 25 AND pm_25 <= 1000"""

STREAMING_LATE_ARRIVAL_PROFILE = """
WITH d AS (SELECT DISTINCT ON (id) * FROM sensor_readings),
a AS (
  SELECT city, CAST(data_created_time AS DATE) AS date, count(*) AS n,
         count(*) FILTER (WHERE epoch(received_at) - epoch(data_created_time) > 3600) AS late_1h,
         count(*) FILTER (WHERE epoch(received_at) - epoch(data_created_time) > 86400) AS late_1d
  FROM d GROUP BY ALL)
SELECT *, late_1h / n AS late_share FROM a"""

READINGS_UPSERT_MERGE = INGEST_SENSOR_READINGS

CITY_DATASET_LOAD = f"""WITH {SENSOR_PANEL_CTE},
chosen AS (SELECT city FROM city_periods ORDER BY city LIMIT 2)
SELECT city, node_id, ts, pm_25, m_pm_25, m_sensor_reading FROM sensor_panel WHERE city IN (SELECT city FROM chosen)"""

APPROX_DISTINCT_FIXES_EXACT = """
SELECT city, device_name AS node_id, count(*) AS n_rows, count(DISTINCT (lat, long)) AS exact_locations
FROM sensor_readings WHERE lat IS NOT NULL AND long IS NOT NULL GROUP BY ALL"""

WEATHER_FEED_SUMMARY = f"""WITH {EXPANDED_CTE},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, city, node_id, ts ORDER BY fetched_at DESC, packet_id DESC) AS rn
    FROM expanded) WHERE rn = 1),
both_feeds AS (
  SELECT city, node_id, ts FROM latest GROUP BY ALL HAVING count(DISTINCT feed) = 2),
long AS (
  SELECT l.feed, unnest([{", ".join(f"'{v}'" for v in WEATHER_VARIABLES)}]) AS variable,
         unnest([{", ".join(f"l.{v}" for v in WEATHER_VARIABLES)}]) AS x
  FROM latest l JOIN both_feeds b USING (city, node_id, ts))
SELECT feed, variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75,
       max(x) AS max
FROM long GROUP BY feed, variable"""

BY_QUERY = {
    "ingest_sensor_readings": INGEST_SENSOR_READINGS,
    "sensor_hourly_panel": SENSOR_HOURLY_PANEL,
    "build_node_registry": BUILD_NODE_REGISTRY,
    "network_centroids": NETWORK_CENTROIDS,
    "boundary_ring_nodes": BOUNDARY_RING_NODES,
    "node_index": NODE_INDEX,
    "site_list_rejects": SITE_LIST_REJECTS,
    "radius_graph": RADIUS_GRAPH,
    "provider_point_offsets": PROVIDER_POINT_OFFSETS,
    "neighbor_mean": NEIGHBOR_MEAN,
    "expand_weather_packets": EXPAND_WEATHER_PACKETS,
    "weather_actual_panel": WEATHER_ACTUAL_PANEL,
    "weather_forecast_panel": WEATHER_FORECAST_PANEL,
    "weather_coverage_check": WEATHER_COVERAGE_CHECK,
    "flatten_pollution_payloads": FLATTEN_POLLUTION_PAYLOADS,
    "pollution_panel": POLLUTION_PANEL,
    "raster_mosaic": RASTER_MOSAIC,
    "imputation_cutoff": IMPUTATION_CUTOFF,
    "sample_split": SAMPLE_SPLIT,
    "forecasts_long": FORECASTS_LONG,
    "export_forecasts_csv": EXPORT_FORECASTS_CSV,
    "forecast_risk_bands": FORECAST_RISK_BANDS,
    "forecast_value_domains": FORECAST_VALUE_DOMAINS,
    "forecast_snapshot": FORECAST_SNAPSHOT,
    "published_forecast_error": PUBLISHED_FORECAST_ERROR,
    "mae_summary": MAE_SUMMARY,
    "daily_sensor_summary": DAILY_SENSOR_SUMMARY,
    "hourly_outlier_counts": HOURLY_OUTLIER_COUNTS,
    "sensor_uptime_daily": SENSOR_UPTIME_DAILY,
    "device_locations": DEVICE_LOCATIONS,
    "location_drift_top": LOCATION_DRIFT_TOP,
    "coordinate_frequency": COORDINATE_FREQUENCY,
    "location_ids": LOCATION_IDS,
    "extreme_fixes": EXTREME_FIXES,
    "reading_gaps": READING_GAPS,
    "gap_ecdf": GAP_ECDF,
    "gap_regularity": GAP_REGULARITY,
    "readings_per_timestamp": READINGS_PER_TIMESTAMP,
    "distinct_devices_locations": DISTINCT_DEVICES_LOCATIONS,
    "fixes_outside_city_box": FIXES_OUTSIDE_CITY_BOX,
    "devices_outside_city": DEVICES_OUTSIDE_CITY,
    "missing_value_profile": MISSING_VALUE_PROFILE,
    "correction_audit": CORRECTION_AUDIT,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT,
    "streaming_hourly_means": STREAMING_HOURLY_MEANS,
    "streaming_pm25_alerts": STREAMING_PM25_ALERTS,
    "streaming_late_arrival_profile": STREAMING_LATE_ARRIVAL_PROFILE,
    "city_dataset_load": CITY_DATASET_LOAD,
    "weather_feed_summary": WEATHER_FEED_SUMMARY,
}
