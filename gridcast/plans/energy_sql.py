"""DuckDB SQL stating what the market-file jobs return, over the raw tables as views.

Used by the tests as an independent statement of each result.
"""


def parse_utc_sql(col: str) -> str:
    """DuckDB form of the accepted instant texts (ISO with Z or +HHMM, or naive UTC)."""
    return (f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(Z|[+-]\\d{{4}})') "
            f"THEN timezone('UTC', try_strptime(replace({col}, 'Z', '+0000'), '%Y-%m-%dT%H:%M:%S%z')) "
            f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)")


def nan_null(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def finite(col: str) -> str:
    return f"(CASE WHEN isfinite({col}) THEN {col} END)"


PREPARE_ENERGY_SQL = f"""
WITH p AS (
  SELECT area, line_no, {parse_utc_sql('utc_timestamp')} AS ts,
         {nan_null('load_actual_entsoe_transparency')} AS load_mw,
         {nan_null('solar_generation_actual')} AS solar_mw,
         {nan_null('wind_onshore_generation_actual')} AS wind_mw
  FROM energy_raw)
SELECT area, ts AS timestamp, load_mw, solar_mw, wind_mw FROM (
  SELECT *, row_number() OVER (PARTITION BY area, ts ORDER BY line_no) AS rn FROM p
  WHERE ts BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2019-12-31 23:00:00')
WHERE rn = 1
"""

ENERGY_MISSING_COUNTS_SQL = """
SELECT area, column_name, n_missing, n_rows FROM (
  SELECT area, count(*) AS n_rows,
    count_if(utc_timestamp IS NULL) AS utc_timestamp,
    count_if(cet_cest_timestamp IS NULL) AS cet_cest_timestamp,
    count_if(load_actual_entsoe_transparency IS NULL OR isnan(load_actual_entsoe_transparency)) AS load_actual_entsoe_transparency,
    count_if(load_forecast_entsoe_transparency IS NULL OR isnan(load_forecast_entsoe_transparency)) AS load_forecast_entsoe_transparency,
    count_if(price_day_ahead IS NULL OR isnan(price_day_ahead)) AS price_day_ahead,
    count_if(solar_generation_actual IS NULL OR isnan(solar_generation_actual)) AS solar_generation_actual,
    count_if(wind_onshore_generation_actual IS NULL OR isnan(wind_onshore_generation_actual)) AS wind_onshore_generation_actual
  FROM energy_raw GROUP BY area)
UNPIVOT (n_missing FOR column_name IN (utc_timestamp, cet_cest_timestamp, load_actual_entsoe_transparency,
  load_forecast_entsoe_transparency, price_day_ahead, solar_generation_actual, wind_onshore_generation_actual))
"""

ENERGY_INVALID_TIMESTAMPS_SQL = f"""
SELECT area, line_no, utc_timestamp FROM energy_raw WHERE {parse_utc_sql('utc_timestamp')} IS NULL
"""

ENERGY_OUT_OF_RANGE_SQL = """
SELECT area, line_no, 'load_actual_entsoe_transparency' AS rule, load_actual_entsoe_transparency AS value
FROM energy_raw WHERE load_actual_entsoe_transparency < 0 AND NOT isnan(load_actual_entsoe_transparency)
UNION ALL
SELECT area, line_no, 'solar_generation_actual', solar_generation_actual
FROM energy_raw WHERE solar_generation_actual < 0 AND NOT isnan(solar_generation_actual)
UNION ALL
SELECT area, line_no, 'wind_onshore_generation_actual', wind_onshore_generation_actual
FROM energy_raw WHERE wind_onshore_generation_actual < 0 AND NOT isnan(wind_onshore_generation_actual)
"""


def _describe_sql(value: str) -> str:
    return (f"count({value}) AS n, avg({value}) AS mean, stddev_samp({value}) AS std, "
            f"min({value}) AS min, quantile_cont({value}, 0.25) AS q25, quantile_cont({value}, 0.5) AS q50, "
            f"quantile_cont({value}, 0.75) AS q75, max({value}) AS max")


ENERGY_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT area, '{c}' AS column_name, {_describe_sql(finite(c))} FROM energy_raw GROUP BY area"
    for c in ["load_actual_entsoe_transparency", "load_forecast_entsoe_transparency", "price_day_ahead",
              "solar_generation_actual", "wind_onshore_generation_actual"])

LOAD_FORECAST_DEVIATION_STATS_SQL = f"""
SELECT area, {_describe_sql('d')} FROM (
  SELECT area, CASE WHEN isfinite(load_actual_entsoe_transparency) AND isfinite(load_forecast_entsoe_transparency)
                    THEN load_actual_entsoe_transparency - load_forecast_entsoe_transparency END AS d
  FROM energy_raw) GROUP BY area
"""

_ENERGY_COLS = ["load_actual_entsoe_transparency", "load_forecast_entsoe_transparency", "price_day_ahead",
                "solar_generation_actual", "wind_onshore_generation_actual"]

ENERGY_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT area, '{a}' AS column_a, '{b}' AS column_b,
        count(*) FILTER (WHERE isfinite({a}) AND isfinite({b})) AS n_pairs,
        CASE WHEN count(*) FILTER (WHERE isfinite({a}) AND isfinite({b})) >= 2
              AND var_pop({finite(a)}) FILTER (WHERE isfinite({b})) > 0
              AND var_pop({finite(b)}) FILTER (WHERE isfinite({a})) > 0
             THEN corr({finite(a)}, {finite(b)}) END AS corr
        FROM energy_raw GROUP BY area"""
    for a in _ENERGY_COLS for b in _ENERGY_COLS)

SCORE_PROVIDER_FORECAST_SQL = f"""
WITH p AS (
  SELECT area, line_no, {parse_utc_sql('utc_timestamp')} AS ts,
         load_actual_entsoe_transparency AS a, load_forecast_entsoe_transparency AS f FROM energy_raw),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY area, ts ORDER BY line_no) rn FROM p
      WHERE ts BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2019-12-31 23:00:00') WHERE rn = 1)
SELECT area, count(*) AS n, avg(abs(f - a)) AS mae, sqrt(avg((f - a) * (f - a))) AS rmse,
       CASE WHEN avg(a) <> 0 THEN avg(abs(f - a)) / avg(a) END AS rel_mae
FROM k WHERE ts >= TIMESTAMP '2019-01-01 00:00:00' AND ts < TIMESTAMP '2020-01-01 00:00:00'
  AND isfinite(a) AND isfinite(f)
GROUP BY area
"""

ENERGY_HOUR_GAPS_SQL = f"""
WITH e AS ({PREPARE_ENERGY_SQL}),
areas AS (SELECT DISTINCT area FROM e),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2015-01-01 00:00:00', TIMESTAMP '2019-12-31 23:00:00', INTERVAL 1 HOUR)) AS h),
missing AS (SELECT a.area, h.h FROM areas a CROSS JOIN hours h
            WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.area = a.area AND e.timestamp = h.h)),
runs AS (SELECT area, h, epoch(h) / 3600 - row_number() OVER (PARTITION BY area ORDER BY h) AS grp FROM missing)
SELECT area, min(h) AS gap_start, count(*) AS gap_hours FROM runs GROUP BY area, grp
"""

LOAD_LAGS_SQL = f"""
WITH e AS ({PREPARE_ENERGY_SQL})
SELECT e.area, e.timestamp, e.load_mw, l1.load_mw AS load_lag_1, l24.load_mw AS load_lag_24,
       l168.load_mw AS load_lag_168
FROM e
LEFT JOIN e l1 ON l1.area = e.area AND l1.timestamp = e.timestamp - INTERVAL 1 HOUR
LEFT JOIN e l24 ON l24.area = e.area AND l24.timestamp = e.timestamp - INTERVAL 24 HOUR
LEFT JOIN e l168 ON l168.area = e.area AND l168.timestamp = e.timestamp - INTERVAL 168 HOUR
"""

LOAD_LAGS_BY_ROWS_SQL = f"""
WITH e AS ({PREPARE_ENERGY_SQL})
SELECT area, timestamp, load_mw,
       lag(load_mw, 1) OVER w AS load_lag_1, lag(load_mw, 24) OVER w AS load_lag_24,
       lag(load_mw, 168) OVER w AS load_lag_168
FROM e WINDOW w AS (PARTITION BY area ORDER BY timestamp)
"""

NAIVE_FORECAST_ERRORS_SQL = f"""
WITH l AS ({LOAD_LAGS_SQL}),
t AS (SELECT area, load_mw, CAST(isodow(timestamp) >= 6 AS INTEGER) AS is_weekend, 24 AS lag_hours,
             load_lag_24 AS f FROM l WHERE timestamp >= TIMESTAMP '2019-01-01 00:00:00'
      UNION ALL
      SELECT area, load_mw, CAST(isodow(timestamp) >= 6 AS INTEGER), 168, load_lag_168 FROM l
      WHERE timestamp >= TIMESTAMP '2019-01-01 00:00:00')
SELECT area, lag_hours, is_weekend, count(*) AS n, avg(abs(f - load_mw)) AS mae,
       sqrt(avg((f - load_mw) * (f - load_mw))) AS rmse
FROM t WHERE isfinite(load_mw) AND isfinite(f) GROUP BY area, lag_hours, is_weekend
"""


def _long(source: str, section: str, column_a: str, column_b: str, statistic: str, value: str) -> str:
    return (f"SELECT area AS scope, '{section}' AS section, CAST({column_a} AS VARCHAR) AS column_a, "
            f"CAST({column_b} AS VARCHAR) AS column_b, {statistic} AS statistic, CAST({value} AS DOUBLE) AS value "
            f"FROM ({source})")


_STATS = "(n, mean, std, min, q25, q50, q75, max)"
_AREAS = "SELECT DISTINCT area FROM energy_raw"
_RULES = ("SELECT area, rule FROM (" + _AREAS + ") CROSS JOIN (VALUES ('load_actual_entsoe_transparency'), "
          "('solar_generation_actual'), ('wind_onshore_generation_actual')) v(rule)")

PROFILE_ENERGY_SQL = " UNION ALL ".join([
    _long(ENERGY_MISSING_COUNTS_SQL, "missing", "column_name", "NULL", "'n_missing'", "n_missing"),
    _long(f"SELECT a.area, count(i.area) AS n FROM ({_AREAS}) a LEFT JOIN ({ENERGY_INVALID_TIMESTAMPS_SQL}) i "
          "USING (area) GROUP BY a.area", "invalid_time", "NULL", "NULL", "'n_rows'", "n"),
    _long(f"SELECT r.area, r.rule, count(o.area) AS n FROM ({_RULES}) r LEFT JOIN ({ENERGY_OUT_OF_RANGE_SQL}) o "
          "ON o.area = r.area AND o.rule = r.rule GROUP BY r.area, r.rule", "out_of_range", "rule", "NULL",
          "'n_rows'", "n"),
    _long(f"SELECT area, column_name, k, v FROM (SELECT area, column_name, CAST(n AS DOUBLE) AS n, mean, std, "
          f"CAST(min AS DOUBLE) AS min, q25, q50, q75, CAST(max AS DOUBLE) AS max FROM ({ENERGY_DESCRIBE_SQL})) "
          f"UNPIVOT INCLUDE NULLS (v FOR k IN {_STATS})", "describe", "column_name", "NULL", "k", "v"),
    _long(f"SELECT area, k, v FROM (SELECT area, CAST(n AS DOUBLE) AS n, mean, std, CAST(min AS DOUBLE) AS min, "
          f"q25, q50, q75, CAST(max AS DOUBLE) AS max FROM ({LOAD_FORECAST_DEVIATION_STATS_SQL})) "
          f"UNPIVOT INCLUDE NULLS (v FOR k IN {_STATS})", "deviation", "'load_difference'", "NULL", "k", "v"),
    _long(ENERGY_CORRELATION_MATRIX_SQL, "correlation", "column_a", "column_b", "'corr'", "corr"),
])
