"""DuckDB SQL stating what the day-length jobs return, over the raw tables as views."""

DAY_LENGTH_MINUTES_SQL = """
SELECT country, month_index, month, day_length, minutes, minutes IS NOT NULL AS parsed,
       coalesce(minutes BETWEEN 0 AND 1440, false) AS plausible
FROM (SELECT *, CASE WHEN regexp_full_match(trim(day_length), '[0-9]+:[0-9]+')
                     THEN CAST(split_part(trim(day_length), ':', 1) AS INTEGER) * 60
                          + CAST(split_part(trim(day_length), ':', 2) AS INTEGER) END AS minutes
      FROM day_lengths)
"""

DAY_LENGTH_EXTREMES_SQL = f"""
WITH m AS ({DAY_LENGTH_MINUTES_SQL}), v AS (SELECT * FROM m WHERE minutes IS NOT NULL)
SELECT country, 'max' AS extreme, month_index, month, minutes FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY minutes DESC, month_index) AS rn FROM v) WHERE rn = 1
UNION ALL
SELECT country, 'min', month_index, month, minutes FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY minutes, month_index) AS rn FROM v) WHERE rn = 1
"""

DAY_LENGTH_TREND_SQL = f"""
WITH m AS ({DAY_LENGTH_MINUTES_SQL})
SELECT country, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(month_index) > 0 AND var_pop(minutes) > 0
            THEN corr(month_index, minutes) END AS corr
FROM m WHERE minutes IS NOT NULL GROUP BY country
"""


def _long(source: str, section: str, column_a: str, statistic: str, value: str) -> str:
    return (f"SELECT country AS scope, '{section}' AS section, CAST({column_a} AS VARCHAR) AS column_a, "
            f"CAST(NULL AS VARCHAR) AS column_b, {statistic} AS statistic, CAST({value} AS DOUBLE) AS value "
            f"FROM ({source})")


_M = DAY_LENGTH_MINUTES_SQL
_DESC = ("SELECT country, count(minutes) AS n, avg(minutes) AS mean, stddev_samp(minutes) AS std, "
         "min(minutes) AS min, quantile_cont(minutes, 0.25) AS q25, quantile_cont(minutes, 0.5) AS q50, "
         f"quantile_cont(minutes, 0.75) AS q75, max(minutes) AS max FROM ({_M}) GROUP BY country")

PROFILE_DAY_LENGTHS_SQL = " UNION ALL ".join([
    _long("SELECT country, 'day_length' AS c, count_if(day_length IS NULL) AS v FROM day_lengths GROUP BY 1 "
          "UNION ALL SELECT country, 'month', count_if(month IS NULL) FROM day_lengths GROUP BY 1",
          "missing", "c", "'n_missing'", "v"),
    _long("SELECT country, 'n_rows' AS k, count(*) AS v FROM day_lengths GROUP BY 1 UNION ALL "
          "SELECT country, 'n_distinct_months', count(DISTINCT month_index) FROM day_lengths GROUP BY 1",
          "rows", "NULL", "k", "v"),
    _long(f"SELECT country, 'n_unparsed' AS k, count_if(NOT parsed) AS v FROM ({_M}) GROUP BY 1 UNION ALL "
          f"SELECT country, 'n_implausible', count_if(NOT plausible) FROM ({_M}) GROUP BY 1",
          "invalid", "NULL", "k", "v"),
    _long(f"SELECT country, k, v FROM ({_DESC}) UNPIVOT INCLUDE NULLS (v FOR k IN (n, mean, std, min, q25, q50, q75, max))",
          "describe", "NULL", "k", "v"),
    _long(f"SELECT country, extreme, k, v FROM (SELECT country, extreme, CAST(month_index AS DOUBLE) AS month_index, "
          f"CAST(minutes AS DOUBLE) AS minutes FROM ({DAY_LENGTH_EXTREMES_SQL})) "
          "UNPIVOT (v FOR k IN (month_index, minutes))",
          "extremes", "extreme", "k", "v"),
    _long(DAY_LENGTH_TREND_SQL, "trend", "NULL", "'corr'", "corr"),
])
