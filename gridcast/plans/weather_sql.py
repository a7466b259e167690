"""DuckDB SQL stating what the station weather jobs return, over the raw tables as views."""

from gridcast.plans.energy_sql import finite, nan_null, parse_utc_sql

CITY = "lower(regexp_extract(source_file, '([^/]+)/[^/]*$', 1))"

PREPARE_STATION_WEATHER_SQL = f"""
WITH p AS (
  SELECT {CITY} AS city, source_file, line_no, {parse_utc_sql('time')} AS ts,
         {nan_null('temp')} AS temp_c, {nan_null('prcp')} AS precip_mm, {nan_null('rhum')} AS humidity_pct,
         {nan_null('wspd')} AS wind_speed_kmh, {nan_null('pres')} AS pressure_hpa
  FROM weather_raw)
SELECT city, ts AS timestamp, temp_c, precip_mm, humidity_pct, wind_speed_kmh, pressure_hpa FROM (
  SELECT *, row_number() OVER (PARTITION BY city, ts ORDER BY source_file COLLATE "C", line_no) AS rn FROM p
  WHERE ts BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2019-12-31 23:00:00')
WHERE rn = 1
"""

AREA_STATIONS_SQL = """
SELECT DISTINCT area, lower(trim(s)) AS station FROM (SELECT area, unnest(stations) AS s FROM market_areas)
"""

REGIONAL_WEATHER_SQL = f"""
WITH panel AS ({PREPARE_STATION_WEATHER_SQL}), m AS ({AREA_STATIONS_SQL})
SELECT m.area, p.timestamp, avg(temp_c) AS temp_c, avg(precip_mm) AS precip_mm, avg(humidity_pct) AS humidity_pct,
       avg(wind_speed_kmh) AS wind_speed_kmh, avg(pressure_hpa) AS pressure_hpa
FROM panel p JOIN m ON p.city = m.station GROUP BY m.area, p.timestamp
"""

STATION_TEMPERATURES_SQL = f"""
WITH panel AS ({PREPARE_STATION_WEATHER_SQL}), m AS ({AREA_STATIONS_SQL})
SELECT m.area, p.timestamp, map_from_entries(list({{'k': p.city, 'v': p.temp_c}} ORDER BY p.city)) AS temp_c_by_station,
       avg(temp_c) AS temp_c_mean, stddev_pop(temp_c) AS temp_c_std
FROM panel p JOIN m ON p.city = m.station GROUP BY m.area, p.timestamp
"""

WEATHER_FILE_PARTS_SQL = f"""
WITH f AS (SELECT source_file, count(*) AS n_rows FROM weather_raw GROUP BY source_file),
s AS (SELECT *, {CITY} AS city,
        string_split(regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.csv$', ''), '_') AS parts FROM f)
SELECT source_file, city,
  CASE WHEN len(parts) >= 2 THEN TRY_CAST(parts[len(parts) - 1] AS INTEGER) END AS year,
  CASE WHEN len(parts) >= 2 THEN TRY_CAST(parts[len(parts)] AS INTEGER) END AS month, n_rows,
  coalesce(len(parts) >= 2 AND TRY_CAST(parts[len(parts) - 1] AS INTEGER) IS NOT NULL
    AND TRY_CAST(parts[len(parts)] AS INTEGER) BETWEEN 1 AND 12
    AND array_to_string(parts[1:len(parts) - 2], '_') = city, false) AS valid
FROM s
"""

WEATHER_FILE_INVENTORY_SQL = f"""
WITH m AS ({AREA_STATIONS_SQL}),
c AS (SELECT {CITY} AS station, count(DISTINCT source_file) AS n_files, count(*) AS n_rows FROM weather_raw GROUP BY 1)
SELECT m.area, m.station, coalesce(n_files, 0) AS n_files, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_files, 0) > 0 AS has_files
FROM m LEFT JOIN c USING (station)
"""

_MEASURES = ["temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun", "coco"]

WEATHER_MISSING_COUNTS_SQL = f"""
SELECT city, column_name, n_missing, n_rows FROM (
  SELECT {CITY} AS city, count(*) AS n_rows, count_if(time IS NULL) AS time,
  {", ".join(f"count_if({m} IS NULL OR isnan({m})) AS {m}" for m in _MEASURES)}
  FROM weather_raw GROUP BY 1)
UNPIVOT (n_missing FOR column_name IN (time, {", ".join(_MEASURES)}))
"""

WEATHER_INVALID_TIMES_SQL = f"""
SELECT source_file, line_no, time FROM weather_raw WHERE {parse_utc_sql('time')} IS NULL
"""

_RULES = {"temp": "(temp < -30 OR temp > 45)", "rhum": "(rhum < 0 OR rhum > 100)",
          "pres": "(pres < 850 OR pres > 1100)", "prcp": "(prcp < 0)", "wspd": "(wspd < 0)"}

WEATHER_OUT_OF_RANGE_SQL = " UNION ALL ".join(
    f"SELECT source_file, line_no, '{r}' AS rule, {r} AS value FROM weather_raw WHERE {c} AND NOT isnan({r})"
    for r, c in _RULES.items())

WEATHER_VIOLATION_COUNTS_SQL = f"""
SELECT city, rule, n_violations, n_rows FROM (
  SELECT {CITY} AS city, count(*) AS n_rows,
  {", ".join(f"count_if(coalesce({c} AND NOT isnan({r}), false)) AS {r}" for r, c in _RULES.items())}
  FROM weather_raw GROUP BY 1)
UNPIVOT (n_violations FOR rule IN ({", ".join(_RULES)}))
"""

WEATHER_DUPLICATE_COUNT_SQL = f"""
SELECT city, count(*) AS n_rows, count(DISTINCT coalesce(CAST(t AS VARCHAR), '<null>')) AS n_keys,
       count(*) - count(DISTINCT coalesce(CAST(t AS VARCHAR), '<null>')) AS n_duplicates
FROM (SELECT {CITY} AS city, {parse_utc_sql('time')} AS t FROM weather_raw) GROUP BY city
"""

STATION_TIME_COVERAGE_SQL = f"""
WITH t AS (SELECT {CITY} AS city, {parse_utc_sql('time')} AS t FROM weather_raw)
SELECT city, count(*) AS n_rows, count(t) AS n_valid_times, count(DISTINCT t) AS n_distinct_times,
       min(t) AS first_time, max(t) AS last_time, CAST(NULL AS BIGINT) AS n_cities FROM t GROUP BY city
UNION ALL
SELECT '*', count(*), count(t), count(DISTINCT t), min(t), max(t), count(DISTINCT city) FROM t
"""

_PROFILE = ["temp", "rhum", "prcp", "wspd", "pres"]


def _describe_sql(value: str) -> str:
    return (f"count({value}) AS n, avg({value}) AS mean, stddev_samp({value}) AS std, "
            f"min({value}) AS min, quantile_cont({value}, 0.25) AS q25, quantile_cont({value}, 0.5) AS q50, "
            f"quantile_cont({value}, 0.75) AS q75, max({value}) AS max")


WEATHER_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT {CITY} AS city, '{c}' AS column_name, {_describe_sql(finite(c))} FROM weather_raw GROUP BY 1"
    for c in _PROFILE)

WEATHER_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
        count(*) FILTER (WHERE isfinite({a}) AND isfinite({b})) AS n_pairs,
        CASE WHEN count(*) FILTER (WHERE isfinite({a}) AND isfinite({b})) >= 2
              AND var_pop({finite(a)}) FILTER (WHERE isfinite({b})) > 0
              AND var_pop({finite(b)}) FILTER (WHERE isfinite({a})) > 0
             THEN corr({finite(a)}, {finite(b)}) END AS corr
        FROM weather_raw"""
    for a in _PROFILE for b in _PROFILE)

STATION_MEAN_TEMPERATURE_SQL = f"""
SELECT city, n, mean_temp_c, CAST(row_number() OVER (ORDER BY mean_temp_c, city COLLATE "C") AS INTEGER) AS rank_asc
FROM (SELECT {CITY} AS city, count(*) AS n, avg(temp) AS mean_temp_c FROM weather_raw WHERE isfinite(temp) GROUP BY 1)
"""


def _long(source: str, scope: str, section: str, column_a: str, column_b: str, statistic: str, value: str) -> str:
    return (f"SELECT {scope} AS scope, '{section}' AS section, CAST({column_a} AS VARCHAR) AS column_a, "
            f"CAST({column_b} AS VARCHAR) AS column_b, {statistic} AS statistic, CAST({value} AS DOUBLE) AS value "
            f"FROM ({source})")


_STATS = "(n, mean, std, min, q25, q50, q75, max)"
_CITIES = f"SELECT DISTINCT {CITY} AS city FROM weather_raw"

PROFILE_WEATHER_SQL = " UNION ALL ".join([
    _long(WEATHER_MISSING_COUNTS_SQL, "city", "missing", "column_name", "NULL", "'n_missing'", "n_missing"),
    _long(f"SELECT c.city, count(i.source_file) AS n FROM ({_CITIES}) c LEFT JOIN "
          f"(SELECT {CITY} AS city, source_file FROM ({WEATHER_INVALID_TIMES_SQL})) i USING (city) GROUP BY c.city",
          "city", "invalid_time", "NULL", "NULL", "'n_rows'", "n"),
    _long(f"SELECT city, k, v FROM ({WEATHER_DUPLICATE_COUNT_SQL}) UNPIVOT (v FOR k IN (n_rows, n_keys, n_duplicates))",
          "city", "duplicates", "NULL", "NULL", "k", "v"),
    _long(WEATHER_VIOLATION_COUNTS_SQL, "city", "out_of_range", "rule", "NULL", "'n_violations'", "n_violations"),
    _long(f"SELECT city, column_name, k, v FROM (SELECT city, column_name, CAST(n AS DOUBLE) AS n, mean, std, "
          f"CAST(min AS DOUBLE) AS min, q25, q50, q75, CAST(max AS DOUBLE) AS max FROM ({WEATHER_DESCRIBE_SQL})) "
          f"UNPIVOT INCLUDE NULLS (v FOR k IN {_STATS})", "city", "describe", "column_name", "NULL", "k", "v"),
    _long(f"SELECT city, k, v FROM (SELECT city, mean_temp_c, CAST(rank_asc AS DOUBLE) AS rank_asc "
          f"FROM ({STATION_MEAN_TEMPERATURE_SQL})) UNPIVOT (v FOR k IN (mean_temp_c, rank_asc))",
          "city", "mean_temp", "NULL", "NULL", "k", "v"),
    _long(WEATHER_CORRELATION_MATRIX_SQL, "'*'", "correlation", "column_a", "column_b", "'corr'", "corr"),
    _long(f"SELECT count(*) AS n FROM ({_CITIES})", "'*'", "coverage", "NULL", "NULL", "'n_cities'", "n"),
])

STATION_HOUR_GAPS_SQL = f"""
WITH p AS ({PREPARE_STATION_WEATHER_SQL}),
cities AS (SELECT DISTINCT city FROM p WHERE minute(timestamp) = 0 AND second(timestamp) = 0),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2015-01-01 00:00:00', TIMESTAMP '2019-12-31 23:00:00', INTERVAL 1 HOUR)) AS h),
missing AS (SELECT c.city, h.h FROM cities c CROSS JOIN hours h
            WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.city = c.city AND p.timestamp = h.h)),
runs AS (SELECT city, h, epoch(h) / 3600 - row_number() OVER (PARTITION BY city ORDER BY h) AS grp FROM missing)
SELECT city, min(h) AS gap_start, count(*) AS gap_hours FROM runs GROUP BY city, grp
"""

_RESPONSE_ROWS = f"""
SELECT lower(city) AS city, 'response' AS source, chunk_start AS a, city AS b, place AS c, {parse_utc_sql('e.time')} AS ts,
       e.temp AS temp_c, e.prcp AS precip_mm, e.rhum AS humidity_pct, e.wspd AS wind_speed_kmh, e.pres AS pressure_hpa
FROM (SELECT city, chunk_start, unnest(d) AS e, generate_subscripts(d, 1) AS place FROM (
        SELECT city, chunk_start, TRY_CAST(json_extract(body, '$.data') AS
               STRUCT(time VARCHAR, temp DOUBLE, prcp DOUBLE, rhum DOUBLE, wspd DOUBLE, pres DOUBLE)[]) AS d
        FROM weather_payloads WHERE json_valid(body)))
"""

MERGE_WEATHER_SOURCES_SQL = f"""
WITH files AS ({PREPARE_STATION_WEATHER_SQL}), responses AS ({_RESPONSE_ROWS}),
first AS (SELECT *, row_number() OVER (PARTITION BY city, ts ORDER BY a COLLATE "C", b COLLATE "C", c) AS rn FROM responses
          WHERE ts BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2019-12-31 23:00:00')
SELECT *, 'file' AS source FROM files
UNION ALL
SELECT city, ts, temp_c, precip_mm, humidity_pct, wind_speed_kmh, pressure_hpa, source FROM first
WHERE rn = 1 AND (city, ts) NOT IN (SELECT (city, timestamp) FROM files)
"""
