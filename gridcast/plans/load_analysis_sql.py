"""DuckDB SQL stating what the load analyses return, over the raw tables as views."""

from gridcast.plans.energy_sql import PREPARE_ENERGY_SQL, parse_utc_sql

UNUSUAL_LOAD_HOURS_SQL = f"""
WITH e AS ({PREPARE_ENERGY_SQL}),
g AS (SELECT area, timestamp, load_mw, month(timestamp) AS m, hour(timestamp) AS h, isodow(timestamp) >= 6 AS w
      FROM e WHERE isfinite(load_mw)),
q AS (SELECT area, m, h, w, quantile_cont(load_mw, 0.25) AS q1, quantile_cont(load_mw, 0.75) AS q3 FROM g GROUP BY ALL)
SELECT area, timestamp, load_mw, q1 - 3 * (q3 - q1) AS lower_mw, q3 + 3 * (q3 - q1) AS upper_mw
FROM g JOIN q USING (area, m, h, w)
WHERE load_mw < q1 - 3 * (q3 - q1) OR load_mw > q3 + 3 * (q3 - q1)
"""

MONTHLY_ENERGY_BALANCE_SQL = f"""
WITH e AS ({PREPARE_ENERGY_SQL}),
r AS (SELECT e.area, time_zone, timestamp, CAST(date_trunc('month', timezone(time_zone, timezone('UTC', timestamp))) AS DATE) AS month,
        CASE WHEN isfinite(load_mw) THEN load_mw END AS l, CASE WHEN isfinite(solar_mw) THEN solar_mw END AS s,
        CASE WHEN isfinite(wind_mw) THEN wind_mw END AS w
      FROM e JOIN market_areas USING (area) WHERE epoch_us(timestamp) % 3600000000 = 0)
SELECT area, month,
  CAST((epoch(timezone(time_zone, CAST(month + INTERVAL 1 MONTH AS TIMESTAMP))) - epoch(timezone(time_zone, CAST(month AS TIMESTAMP)))) / 3600
       AS BIGINT) AS hours_in_month,
  count(l) AS n_hours, sum(l) AS load_mwh, sum(s) AS solar_mwh, sum(w) AS wind_mwh,
  sum(s + w) FILTER (l IS NOT NULL AND s IS NOT NULL AND w IS NOT NULL)
    / nullif(sum(l) FILTER (s IS NOT NULL AND w IS NOT NULL), 0) AS renewable_share,
  max(l) AS peak_load_mw, first(timestamp ORDER BY l DESC, timestamp) FILTER (l IS NOT NULL) AS peak_time
FROM r GROUP BY area, time_zone, month
"""

_USABLE = "isfinite(l) AND l >= 0"
_LOCAL_TIME = "CASE WHEN substr(cet_cest_timestamp, 11, 1) = 'T' THEN " + parse_utc_sql("cet_cest_timestamp") + " END"

COMPLETE_LOAD_SERIES_SQL = f"""
WITH p AS (SELECT area, line_no, load_actual_entsoe_transparency AS l,
             coalesce({parse_utc_sql('utc_timestamp')}, {_LOCAL_TIME}) AS ts FROM energy_raw),
r AS (SELECT area, ts, first(l ORDER BY line_no) AS l FROM p WHERE {_USABLE} GROUP BY area, ts),
m AS (SELECT area, timestamp AS ts, load_mw AS l FROM ({PREPARE_ENERGY_SQL}) WHERE isfinite(load_mw) AND load_mw >= 0),
k AS (SELECT area, ts, coalesce(m.l, r.l) AS l, CASE WHEN m.l IS NULL THEN 'recovered' ELSE 'measured' END AS origin
      FROM r FULL JOIN m USING (area, ts) WHERE epoch_us(ts) % 3600000000 = 0
        AND ts BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2019-12-31 23:00:00'),
h AS (SELECT area, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM k GROUP BY area),
f AS (SELECT h.area, h.ts, k.l, k.origin,
        last_value(CASE WHEN k.l IS NOT NULL THEN {{'t': h.ts, 'l': k.l}} END IGNORE NULLS) OVER (PARTITION BY h.area ORDER BY h.ts) AS a,
        first_value(CASE WHEN k.l IS NOT NULL THEN {{'t': h.ts, 'l': k.l}} END IGNORE NULLS) OVER (
          PARTITION BY h.area ORDER BY h.ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
      FROM h LEFT JOIN k USING (area, ts))
SELECT area, ts AS timestamp, coalesce(l, a.l + (b.l - a.l) * epoch(ts - a.t) / epoch(b.t - a.t)) AS load_mw,
       coalesce(origin, 'estimated') AS origin,
       CASE WHEN l IS NULL THEN CAST(epoch(b.t - a.t) / 3600 - 1 AS INTEGER) ELSE 0 END AS gap_hours
FROM f
"""
