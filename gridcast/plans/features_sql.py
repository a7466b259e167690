"""DuckDB SQL stating what the feature-table reports return, over the raw tables as views.

Daylight columns come from trigonometric sun positions and carry an allowed
error, so only reports that do not use them are stated here.
"""

from gridcast.plans.energy_sql import PREPARE_ENERGY_SQL
from gridcast.plans.holidays_sql import PREPARE_HOLIDAYS_SQL
from gridcast.plans.weather_sql import MERGE_WEATHER_SOURCES_SQL, REGIONAL_WEATHER_SQL

LOAD_WEATHER_CALENDAR_SQL = f"""
WITH e AS ({PREPARE_ENERGY_SQL}), r AS ({REGIONAL_WEATHER_SQL}),
h AS (SELECT DISTINCT country, date FROM ({PREPARE_HOLIDAYS_SQL}) WHERE date IS NOT NULL),
c AS (SELECT DISTINCT country FROM holiday_pages)
SELECT e.area, e.timestamp, e.load_mw, r.temp_c, r.humidity_pct, r.wind_speed_kmh,
       CASE WHEN c.country IS NOT NULL THEN CAST(isodow(e.timestamp) >= 6 AS INTEGER) END AS is_weekend,
       CASE WHEN c.country IS NOT NULL THEN CAST(h.date IS NOT NULL AS INTEGER) END AS is_holiday
FROM e LEFT JOIN r ON r.area = e.area AND r.timestamp = e.timestamp
LEFT JOIN market_areas m ON m.area = e.area
LEFT JOIN c ON c.country = m.country
LEFT JOIN h ON h.country = m.country AND h.date = CAST(e.timestamp AS DATE)
"""

_DAY_TYPE = ("CASE WHEN is_holiday = 1 THEN 'holiday' WHEN is_weekend = 1 THEN 'weekend' "
             "WHEN is_holiday IS NOT NULL AND is_weekend IS NOT NULL THEN 'working' END")

DASHBOARD_SERIES_SQL = f"""
SELECT area, timestamp, load_mw, temp_c, {_DAY_TYPE} AS day_type FROM ({LOAD_WEATHER_CALENDAR_SQL})
WHERE timestamp BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2019-12-31 23:00:00'
"""

LOAD_BY_DAY_TYPE_SQL = f"""
SELECT area, day_type, count(*) AS n_hours, avg(load_mw) AS mean_load_mw, max(load_mw) AS max_load_mw
FROM (SELECT *, {_DAY_TYPE} AS day_type FROM ({LOAD_WEATHER_CALENDAR_SQL}))
WHERE isfinite(load_mw) AND day_type IS NOT NULL GROUP BY area, day_type
"""

LOAD_WEATHER_CORRELATION_BY_AREA_SQL = " UNION ALL ".join(
    f"""SELECT e.area, '{m}' AS measure,
        count(*) FILTER (WHERE isfinite(e.load_mw) AND isfinite(r.{m})) AS n_pairs,
        CASE WHEN count(*) FILTER (WHERE isfinite(e.load_mw) AND isfinite(r.{m})) >= 2
              AND var_pop(CASE WHEN isfinite(e.load_mw) THEN e.load_mw END) FILTER (WHERE isfinite(r.{m})) > 0
              AND var_pop(CASE WHEN isfinite(r.{m}) THEN r.{m} END) FILTER (WHERE isfinite(e.load_mw)) > 0
             THEN corr(CASE WHEN isfinite(e.load_mw) THEN e.load_mw END, CASE WHEN isfinite(r.{m}) THEN r.{m} END) END AS corr
        FROM ({PREPARE_ENERGY_SQL}) e JOIN ({REGIONAL_WEATHER_SQL}) r ON r.area = e.area AND r.timestamp = e.timestamp
        GROUP BY e.area"""
    for m in ["temp_c", "humidity_pct", "wind_speed_kmh"])

WEATHER_CHUNK_PLAN_SQL = """
WITH s AS (SELECT DISTINCT lower(trim(x)) AS station FROM (SELECT unnest(stations) AS x FROM market_areas)),
m AS (SELECT station, unnest(generate_series(DATE '2015-01-01', DATE '2019-12-01', INTERVAL 1 MONTH))::DATE AS m FROM s),
p AS (SELECT station, m, unnest(generate_series(0, (day(last_day(m)) - 1) // 30)) AS i FROM m)
SELECT station, (m + INTERVAL (30 * i) DAY)::DATE AS chunk_start,
       least((m + INTERVAL (30 * i + 29) DAY)::DATE, last_day(m), DATE '2019-12-31') AS chunk_end
FROM p
"""

WEATHER_BACKFILL_PLAN_SQL = f"""
WITH plan AS ({WEATHER_CHUNK_PLAN_SQL}), panel AS ({MERGE_WEATHER_SOURCES_SQL}),
found AS (SELECT station, chunk_start, count(timestamp) AS n FROM plan LEFT JOIN panel ON city = station
            AND timestamp >= chunk_start AND timestamp < chunk_end + INTERVAL 1 DAY AND epoch_us(timestamp) % 3600000000 = 0
          GROUP BY station, chunk_start)
SELECT station, chunk_start, chunk_end, 24 * (chunk_end - chunk_start + 1) AS n_expected, 24 * (chunk_end - chunk_start + 1) - n AS n_missing
FROM plan JOIN found USING (station, chunk_start) WHERE n < 24 * (chunk_end - chunk_start + 1)
"""

FEATURE_TABLE_COVERAGE_SQL = f"""
SELECT area, count(*) AS n_rows, min(timestamp) AS first_time, max(timestamp) AS last_time,
       CAST((epoch(max(timestamp)) - epoch(min(timestamp))) / 3600 AS BIGINT) + 1 AS n_expected,
       CAST((epoch(max(timestamp)) - epoch(min(timestamp))) / 3600 AS BIGINT) + 1 - count(*) AS n_missing_hours,
       16 AS n_columns
FROM ({PREPARE_ENERGY_SQL}) GROUP BY area
"""

DAILY_LOAD_PROFILE_SQL = f"""
SELECT area, day_type, CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS n_hours, avg(load_mw) AS mean_load_mw,
       min(load_mw) AS min_load_mw, max(load_mw) AS max_load_mw
FROM (SELECT *, {_DAY_TYPE} AS day_type FROM ({LOAD_WEATHER_CALENDAR_SQL}))
WHERE isfinite(load_mw) AND day_type IS NOT NULL GROUP BY area, day_type, hour(timestamp)
"""
