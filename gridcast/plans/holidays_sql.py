"""DuckDB SQL stating what the holiday jobs return, over the raw tables as views."""

_CELL = ("trim(regexp_replace(replace(replace(replace(replace(replace(replace(replace("
         "regexp_replace({x}, '<[^>]*>', '', 'g'), '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), "
         "'&quot;', '\"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'), '^\\s+|\\s+$', '', 'g'))")

PREPARE_HOLIDAYS_SQL = f"""
WITH t AS (
  SELECT country, year AS page_year,
    list_filter(regexp_extract_all(html, '(?is)<table\\b[^>]*>.*?</table>'),
                lambda x: list_contains(string_split_regex(trim(regexp_extract(x, '(?is)^<table\\b[^>]*?\\bclass\\s*=\\s*["'']([^"'']*)["'']', 1)), '\\s+'), 'table'))[1] AS tbl
  FROM holiday_pages),
r AS (SELECT country, page_year,
        unnest(regexp_extract_all(regexp_extract(tbl, '(?is)<tbody\\b[^>]*>(.*?)</tbody>', 1), '(?is)<tr\\b[^>]*>(.*?)</tr>', 1)) AS row_html
      FROM t),
c AS (SELECT country, page_year, regexp_extract_all(row_html, '(?is)<td\\b[^>]*>(.*?)</td>', 1) AS cells FROM r),
x AS (SELECT country, page_year, {_CELL.format(x='cells[1]')} AS name, {_CELL.format(x='cells[2]')} AS date_raw
      FROM c WHERE len(cells) = 4),
y AS (SELECT country, page_year, CASE WHEN name = '' THEN 'Unbekannt' ELSE name END AS holiday_name, date_raw,
             try_strptime(nullif(regexp_extract(date_raw, '(\\d{{2}}\\.\\d{{2}}\\.\\d{{4}})', 1), ''), '%d.%m.%Y')::DATE AS date,
             CASE WHEN regexp_matches(date_raw, '\\([^)]*\\)') THEN regexp_extract(date_raw, '\\(([^)]*)\\)', 1) END AS weekday
      FROM x WHERE date_raw <> '')
SELECT *, year(date) AS year, month(date) AS month, day(date) AS day FROM y
"""

HOLIDAYS_PER_YEAR_SQL = f"""
SELECT country, page_year, count(*) AS n_holidays FROM ({PREPARE_HOLIDAYS_SQL}) GROUP BY ALL
"""

HOLIDAY_NAME_COUNTS_SQL = f"""
SELECT country, rank, holiday_name, n FROM (
  SELECT country, holiday_name, count(*) AS n,
         CAST(row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, holiday_name COLLATE "C") AS INTEGER) AS rank
  FROM ({PREPARE_HOLIDAYS_SQL}) GROUP BY country, holiday_name) WHERE rank <= 10
"""

HOLIDAY_WEEKDAY_MISMATCHES_SQL = f"""
SELECT country, count(*) AS n_rows,
  count_if(NOT coalesce(weekday = ['Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag', 'Samstag', 'Sonntag'][isodow(date)], false)) AS n_mismatches,
  count_if(date IS NULL) AS n_null_dates
FROM ({PREPARE_HOLIDAYS_SQL}) GROUP BY country
"""

HOLIDAY_DATES_SQL = f"""
SELECT country, date, count(*) AS n_names, list_sort(list_distinct(list(holiday_name))) AS names
FROM ({PREPARE_HOLIDAYS_SQL}) WHERE date IS NOT NULL GROUP BY country, date
"""

HOLIDAYS_PER_YEAR_STATS_SQL = f"""
SELECT country, count(*) AS n_years, avg(n_holidays) AS mean, stddev_samp(n_holidays) AS std,
       min(n_holidays)::DOUBLE AS min, quantile_cont(n_holidays, 0.25) AS q25, quantile_cont(n_holidays, 0.5) AS q50,
       quantile_cont(n_holidays, 0.75) AS q75, max(n_holidays)::DOUBLE AS max
FROM ({HOLIDAYS_PER_YEAR_SQL}) GROUP BY country
"""

BUILD_CALENDAR_SQL = f"""
WITH h AS (SELECT DISTINCT country, date FROM ({PREPARE_HOLIDAYS_SQL}) WHERE date IS NOT NULL),
c AS (SELECT DISTINCT country FROM holiday_pages),
hrs AS (SELECT unnest(generate_series(TIMESTAMP '2015-01-01 00:00:00', TIMESTAMP '2019-12-31 23:00:00',
                                      INTERVAL 1 HOUR)) AS ts)
SELECT c.country, hrs.ts AS timestamp, CAST(isodow(hrs.ts) - 1 AS INTEGER) AS weekday,
       CAST(isodow(hrs.ts) >= 6 AS INTEGER) AS is_weekend, CAST(h.date IS NOT NULL AS INTEGER) AS is_holiday
FROM c CROSS JOIN hrs LEFT JOIN h ON h.country = c.country AND h.date = CAST(hrs.ts AS DATE)
"""


def _long(source: str, section: str, column_a: str, statistic: str, value: str) -> str:
    return (f"SELECT country AS scope, '{section}' AS section, CAST({column_a} AS VARCHAR) AS column_a, "
            f"CAST(NULL AS VARCHAR) AS column_b, {statistic} AS statistic, CAST({value} AS DOUBLE) AS value "
            f"FROM ({source})")


PROFILE_HOLIDAYS_SQL = " UNION ALL ".join([
    _long(f"SELECT country, k, v FROM (SELECT country, count_if(holiday_name IS NULL) AS holiday_name, "
          f"count_if(date_raw IS NULL) AS date_raw, count_if(date IS NULL) AS date, "
          f"count_if(weekday IS NULL) AS weekday FROM ({PREPARE_HOLIDAYS_SQL}) GROUP BY 1) "
          "UNPIVOT (v FOR k IN (holiday_name, date_raw, date, weekday))",
          "missing", "k", "'n_missing'", "v"),
    _long(f"SELECT country, k, v FROM ({HOLIDAY_WEEKDAY_MISMATCHES_SQL}) "
          "UNPIVOT (v FOR k IN (n_rows, n_mismatches, n_null_dates))", "weekday", "NULL", "k", "v"),
    _long(HOLIDAYS_PER_YEAR_SQL, "per_year", "page_year", "'n_holidays'", "n_holidays"),
    _long(f"SELECT country, k, v FROM (SELECT country, CAST(n_years AS DOUBLE) AS n_years, mean, std, min, q25, q50, "
          f"q75, max FROM ({HOLIDAYS_PER_YEAR_STATS_SQL})) UNPIVOT INCLUDE NULLS "
          "(v FOR k IN (n_years, mean, std, min, q25, q50, q75, max))", "per_year_stats", "NULL", "k", "v"),
    _long(HOLIDAY_NAME_COUNTS_SQL, "top_names", "holiday_name", "'n'", "n"),
])
