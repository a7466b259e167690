"""Station weather jobs: clean hourly panel, per-area aggregates, file checks, quality profile.

Raw weather rows are lines of monthly station files (``<delivery>/<city>/<city>_YYYY_MM.csv``);
the station is the folder that holds the file. One station reports every few
minutes and is re-delivered in every delivery, so it can hold a large share
of all rows: every per-station aggregate here is a partial (map-side) aggregate
and no job gathers one station's rows into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.stats import describe_aggs, describe_columns
from gridcast.functions.times import parse_utc
from gridcast.functions.values import (file_stem, finite_or_null, folder_of, is_finite, is_missing,
                                       nan_to_null, station_key)
from gridcast.operators.clean import PERIOD_END, PERIOD_START, first_per_key, in_period
from gridcast.operators.reports import (broken_rules, correlation_entries, correlation_matrix_aggs,
                                       correlation_matrix_rows, describe_entries, report_row)
from gridcast.sources.tables import WEATHER_MEASURES, require_columns

# Raw measure to clean panel column.
PANEL_RENAMES = {"temp": "temp_c", "prcp": "precip_mm", "rhum": "humidity_pct",
                 "wspd": "wind_speed_kmh", "pres": "pressure_hpa"}
PANEL_MEASURES = list(PANEL_RENAMES.values())
WEATHER_REQUIRED = ["source_file", "line_no", "time"] + list(PANEL_RENAMES)
# Plausibility limits of raw weather values (limits themselves are valid; None = unbounded).
WEATHER_LIMITS = {"temp": (-30.0, 45.0), "rhum": (0.0, 100.0), "pres": (850.0, 1100.0),
                  "prcp": (0.0, None), "wspd": (0.0, None)}
# Measures described and correlated by the quality profile.
PROFILE_MEASURES = ["temp", "rhum", "prcp", "wspd", "pres"]


def with_city(raw: DataFrame) -> DataFrame:
    return raw.withColumn("city", folder_of("source_file"))


def prepare_station_weather(raw: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """One panel row per (city, UTC time): the values of the first line in file order.

    File order is the smallest source_file, then the smallest line_no. Readings
    off the full hour keep their own timestamps.
    """
    require_columns(raw, WEATHER_REQUIRED, "weather_raw")
    lines = (raw.select(folder_of("source_file").alias("city"), "source_file", "line_no",
                        parse_utc("time", colon_offsets=True).alias("timestamp"),
                        *[nan_to_null(src).alias(dst) for src, dst in PANEL_RENAMES.items()])
             .filter(F.col("timestamp").isNotNull() & in_period("timestamp", start, end)))
    return first_per_key(lines, ["city", "timestamp"], ["source_file", "line_no"], PANEL_MEASURES)


def merge_weather_sources(raw: DataFrame, elements: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """The panel of ``prepare_station_weather``, filled up with rows of stored weather-service responses.

    ``elements`` are those of ``payload_elements``. File lines come before responses; among responses the earliest
    window counts, then the city's name as written and the place in the response. All compete in one aggregate, which
    keeps a single row per station and time in each input partition. It sorts the rows there, so they are kept narrow:
    the window, which file lines lack, also tells the sources apart, as nulls come first.
    """
    require_columns(raw, WEATHER_REQUIRED, "weather_raw")
    measures = [nan_to_null(src).alias(dst) for src, dst in PANEL_RENAMES.items()]
    files = raw.select(folder_of("source_file").alias("city"), F.lit(None).cast("string").alias("window"),
                       F.col("source_file").alias("name"), F.col("line_no").cast("long").alias("place"), "time", *measures)
    window = F.coalesce(F.col("chunk_start").cast("string"), F.lit(""))
    responses = elements.select(F.lower("city").alias("city"), window.alias("window"), F.col("city").alias("name"),
                                F.col("place").cast("long").alias("place"), "time", *measures)
    rows = files.unionByName(responses).withColumn("timestamp", parse_utc("time", colon_offsets=True))
    rows = rows.filter(F.col("timestamp").isNotNull() & in_period("timestamp", start, end))
    kept = first_per_key(rows, ["city", "timestamp"], ["window", "name", "place"], [*PANEL_MEASURES, "window"])
    return kept.select("city", "timestamp", *PANEL_MEASURES, F.when(F.col("window").isNull(), "file").otherwise("response").alias("source"))


def area_stations(areas: DataFrame) -> DataFrame:
    """(area, station) membership from the market areas' station lists, keys trimmed and lower-cased."""
    return (areas.select("area", F.explode("stations").alias("station"))
            .select("area", station_key("station").alias("station")).distinct())


def regional_weather(panel: DataFrame, areas: DataFrame) -> DataFrame:
    """Unweighted mean per area and timestamp of each measure over the area's station rows.

    The membership table is small and grows only with the number of stations;
    adaptive execution broadcasts it when its measured size allows and falls
    back to a shuffle join otherwise.
    """
    members = area_stations(areas).withColumnRenamed("station", "city")
    joined = panel.join(members, "city")
    return joined.groupBy("area", "timestamp").agg(*[F.avg(m).alias(m) for m in PANEL_MEASURES])


def station_temperatures(panel: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area and timestamp: each station's temperature as a map, with mean and population std."""
    members = area_stations(areas).withColumnRenamed("station", "city")
    joined = panel.select("city", "timestamp", "temp_c").join(members, "city")
    entries = F.array_sort(F.collect_list(F.struct(F.col("city"), F.col("temp_c"))))
    return (joined.groupBy("area", "timestamp")
            .agg(F.map_from_entries(entries).alias("temp_c_by_station"),
                 F.avg("temp_c").alias("temp_c_mean"), F.stddev_pop("temp_c").alias("temp_c_std")))


def weather_file_parts(raw: DataFrame) -> DataFrame:
    """Every source file with the city, year and month its path encodes, row count and validity."""
    files = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    stem = file_stem("source_file")
    parts = F.split(stem, "_")
    n = F.size(parts)
    year = F.when(n >= 2, F.get(parts, n - 2).try_cast("int"))
    month = F.when(n >= 2, F.get(parts, n - 1).try_cast("int"))
    prefix = F.when(n >= 2, F.array_join(F.slice(parts, 1, n - 2), "_"))
    city = folder_of("source_file")
    out = files.select("source_file", city.alias("city"), year.alias("year"), month.alias("month"),
                       F.col("n_rows").cast("long"), prefix.alias("_prefix"))
    valid = (F.col("year").isNotNull() & F.col("month").between(1, 12)
             & (F.coalesce(F.col("_prefix") == F.col("city"), F.lit(False))))
    return out.select("source_file", "city", "year", "month", "n_rows",
                      F.coalesce(valid, F.lit(False)).alias("valid"))


def weather_file_inventory(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Files and rows per expected station of each area; stations without files get zeros."""
    per_city = (raw.groupBy(folder_of("source_file").alias("station"))
                .agg(F.count_distinct("source_file").alias("n_files"), F.count(F.lit(1)).alias("n_rows")))
    expected = area_stations(areas)
    inv = expected.join(per_city, "station", "left")
    return inv.select("area", "station", F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
                      F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                      (F.coalesce("n_files", F.lit(0)) > 0).alias("has_files"))


def check_station_files(inventory: DataFrame) -> DataFrame:
    """Strict mode: fail naming every expected station without files."""
    missing = inventory.filter(~F.col("has_files")).select("area", "station").collect()
    if missing:
        names = ", ".join(f"{r.area}/{r.station}" for r in missing)
        raise FileNotFoundError(f"expected stations without weather files: {names}")
    return inventory


def weather_missing_counts(raw: DataFrame) -> DataFrame:
    """Null (or NaN) counts per city and raw column, zero counts included."""
    cols = ["time"] + WEATHER_MEASURES
    aggs = [F.count_if(is_missing(c, c != "time")).alias(c) for c in cols]
    wide = with_city(raw).groupBy("city").agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    return (wide.unpivot(["city", "n_rows"], cols, "column_name", "n_missing")
            .select("city", "column_name", F.col("n_missing").cast("long"), F.col("n_rows").cast("long")))


def weather_invalid_times(raw: DataFrame) -> DataFrame:
    """Lines whose time is null or unparsable, with the raw text."""
    return raw.filter(parse_utc("time", colon_offsets=True).isNull()).select("source_file", "line_no", "time")


def _rule_checks() -> dict:
    checks = {}
    for col, (lo, hi) in WEATHER_LIMITS.items():
        v = nan_to_null(col)
        cond = v < lo
        if hi is not None:
            cond = cond | (v > hi)
        checks[col] = (cond, F.col(col))
    return checks


def weather_out_of_range(raw: DataFrame) -> DataFrame:
    """One row per (line, broken plausibility rule); null and NaN never break a rule."""
    return (raw.select("source_file", "line_no", F.inline(broken_rules(_rule_checks())))
            .select("source_file", "line_no", "rule", "value"))


def weather_violation_counts(raw: DataFrame) -> DataFrame:
    """Rows breaking each rule per city, zeros included, with the city's row count."""
    checks = _rule_checks()
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(rule) for rule, (cond, _) in checks.items()]
    wide = with_city(raw).groupBy("city").agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    return (wide.unpivot(["city", "n_rows"], list(checks), "rule", "n_violations")
            .select("city", "rule", F.col("n_violations").cast("long"), F.col("n_rows").cast("long")))


def weather_duplicate_count(raw: DataFrame) -> DataFrame:
    """Rows beyond the first per (city, parsed time); unparsable times count as one value."""
    keys = (with_city(raw).groupBy("city", parse_utc("time", colon_offsets=True).alias("t"))
            .agg(F.count(F.lit(1)).alias("n")))
    per_city = keys.groupBy("city").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"))
    return per_city.select("city", F.col("n_rows").cast("long"), F.col("n_keys").cast("long"),
                           (F.col("n_rows") - F.col("n_keys")).cast("long").alias("n_duplicates"))


def station_time_coverage(raw: DataFrame) -> DataFrame:
    """Rows, parsable times and time range per city, plus an all-stations row with city '*'."""
    times = with_city(raw).select("city", parse_utc("time", colon_offsets=True).alias("t"))
    per_key = times.groupBy("city", "t").agg(F.count(F.lit(1)).alias("n"))
    cities = per_key.groupBy("city").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("t").isNotNull(), F.col("n"))).alias("n_valid_times"),
        F.count("t").alias("n_distinct_times"), F.min("t").alias("first_time"), F.max("t").alias("last_time"))
    overall = per_key.agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("t").isNotNull(), F.col("n"))).alias("n_valid_times"),
        F.count_distinct("t").alias("n_distinct_times"), F.min("t").alias("first_time"),
        F.max("t").alias("last_time"), F.count_distinct("city").alias("n_cities"))
    star = overall.select(F.lit("*").alias("city"), "*")
    cols = ["city", "n_rows", "n_valid_times", "n_distinct_times", "first_time", "last_time", "n_cities"]
    typed = [F.col("city"), F.col("n_rows").cast("long"), F.coalesce(F.col("n_valid_times"), F.lit(0)).cast("long").alias("n_valid_times"),
             F.col("n_distinct_times").cast("long"), F.col("first_time"), F.col("last_time"),
             F.col("n_cities").cast("long")]
    return (cities.withColumn("n_cities", F.lit(None).cast("long")).select(*cols)
            .unionByName(star.select(*cols)).select(*typed))


def weather_describe(raw: DataFrame) -> DataFrame:
    """Exact statistics of the finite raw values per city and measure."""
    aggs = [a for i, c in enumerate(PROFILE_MEASURES) for a in describe_aggs(finite_or_null(c), f"c{i}_")]
    wide = with_city(raw).groupBy("city").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), *describe_columns(f"c{i}_"))
                     for i, c in enumerate(PROFILE_MEASURES)])
    return wide.select("city", F.inline(rows))


def weather_correlation_matrix(raw: DataFrame) -> DataFrame:
    """Pairwise Pearson correlations of the raw measures over all stations, each pair over its finite rows."""
    wide = raw.agg(*correlation_matrix_aggs(PROFILE_MEASURES))
    return wide.select(F.inline(correlation_matrix_rows(PROFILE_MEASURES)))


def station_mean_temperature(raw: DataFrame) -> DataFrame:
    """Mean finite raw temperature per city, ranked from coldest (ties by city)."""
    from pyspark.sql import Window
    means = (with_city(raw).filter(is_finite("temp")).groupBy("city")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("temp").alias("mean_temp_c")))
    rank = F.row_number().over(Window.orderBy("mean_temp_c", "city"))
    return means.select("city", F.col("n").cast("long"), "mean_temp_c", rank.cast("int").alias("rank_asc"))


def approx_weather_quantiles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of temperature and wind speed per city."""
    long = panel.select("city", F.inline(F.array(
        F.struct(F.lit("temp_c").alias("measure"), F.col("temp_c").alias("v")),
        F.struct(F.lit("wind_speed_kmh").alias("measure"), F.col("wind_speed_kmh").alias("v")))))
    grouped = (long.filter(is_finite("v")).groupBy("city", "measure")
               .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [0.01, 0.5, 0.99], accuracy).alias("_q")))
    return grouped.select("city", "measure", F.col("n").cast("long"), F.get("_q", 0).alias("p01"),
                          F.get("_q", 1).alias("p50"), F.get("_q", 2).alias("p99"))


def profile_weather(raw: DataFrame) -> DataFrame:
    """One long quality report per station (and an all-stations part with scope '*').

    The per-station sections come from one aggregation pass per city, the
    duplicate keys from one pass per (city, parsed time) (a distinct count
    inside the first pass would build statistics per key), and the
    all-stations correlation and station count from one global pass. Stations are ranked by their names and
    means alone; their wide report rows stay where they are.
    """
    t = parse_utc("time", colon_offsets=True)
    checks = _rule_checks()
    temp = finite_or_null("temp")
    aggs = ([F.count(F.lit(1)).alias("n_rows")]
            + [F.count_if(is_missing(c, c != "time")).alias(f"miss_{c}") for c in ["time"] + WEATHER_MEASURES]
            + [F.count_if(t.isNull()).alias("invalid_time")]
            + [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"rule_{r}") for r, (cond, _) in checks.items()]
            + [a for i, c in enumerate(PROFILE_MEASURES) for a in describe_aggs(finite_or_null(c), f"c{i}_")]
            + [F.count(temp).alias("_n_temp"), F.avg(temp).alias("mean_temp_c")])
    keys = weather_duplicate_count(raw).select("city", F.col("n_keys"))
    ranks = station_mean_temperature(raw).select("city", F.col("rank_asc").alias("_rank"))
    wide = with_city(raw).groupBy("city").agg(*aggs).join(keys, "city").join(ranks, "city", "left")
    n_keys = F.col("n_keys")
    entries = [report_row("missing", c, None, "n_missing", F.col(f"miss_{c}")) for c in ["time"] + WEATHER_MEASURES]
    entries.append(report_row("invalid_time", None, None, "n_rows", F.col("invalid_time")))
    entries += [report_row("duplicates", None, None, "n_rows", F.col("n_rows")),
                report_row("duplicates", None, None, "n_keys", n_keys),
                report_row("duplicates", None, None, "n_duplicates", F.col("n_rows") - n_keys)]
    entries += [report_row("out_of_range", r, None, "n_violations", F.col(f"rule_{r}")) for r in checks]
    for i, c in enumerate(PROFILE_MEASURES):
        entries += describe_entries("describe", c, f"c{i}_")
    entries += [F.when(F.col("_n_temp") > 0, report_row("mean_temp", None, None, "mean_temp_c", F.col("mean_temp_c"))),
                F.when(F.col("_n_temp") > 0, report_row("mean_temp", None, None, "rank_asc", F.col("_rank")))]
    per_city = wide.select(F.col("city").alias("scope"), F.explode(F.array(*entries)).alias("e")).filter(
        F.col("e").isNotNull())
    overall = with_city(raw).agg(*correlation_matrix_aggs(PROFILE_MEASURES),
                                 F.count_distinct("city").alias("n_cities"))
    star = overall.select(F.lit("*").alias("scope"), F.explode(F.array(
        *correlation_entries(PROFILE_MEASURES),
        report_row("coverage", None, None, "n_cities", F.col("n_cities")))).alias("e"))
    return (per_city.unionByName(star)
            .select("scope", "e.section", "e.column_a", "e.column_b", "e.statistic", "e.value"))


def station_hour_gaps(panel: DataFrame) -> DataFrame:
    """Runs of missing full UTC hours per station in the clean panel over the period."""
    from gridcast.plans.energy import hour_gaps
    return hour_gaps(panel, "city")
