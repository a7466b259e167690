"""Market-file jobs: clean hourly energy table, quality profile, provider-forecast score.

The raw market file has one row per line of an area's hourly file, with dirty
timestamps, NaN and infinite values, repeated hours and late re-deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.stats import describe_aggs, describe_columns
from gridcast.functions.times import parse_utc, utc_hour, utc_instant
from gridcast.functions.values import finite_or_null, is_finite, is_missing, nan_to_null
from gridcast.operators.clean import (PERIOD_END, PERIOD_START, TEST_START, first_per_key,
                                      in_period)
from gridcast.operators.reports import (broken_rules, correlation_entries, correlation_matrix_aggs,
                                       correlation_matrix_rows, describe_entries, report_row)
from gridcast.sources.tables import ENERGY_MEASURES, require_columns

ENERGY_REQUIRED = ["area", "line_no", "utc_timestamp", "load_actual_entsoe_transparency",
                   "solar_generation_actual", "wind_onshore_generation_actual"]
# Clean column names for the raw measures.
ENERGY_RENAMES = {"load_actual_entsoe_transparency": "load_mw",
                  "solar_generation_actual": "solar_mw",
                  "wind_onshore_generation_actual": "wind_mw"}
ENERGY_RAW_TEXT = ["utc_timestamp", "cet_cest_timestamp"]
# Plausibility rules of the market file: these measures must not be negative.
ENERGY_NON_NEGATIVE = ["load_actual_entsoe_transparency", "solar_generation_actual",
                       "wind_onshore_generation_actual"]


def parsed_energy_lines(raw: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END,
                        extra: tuple[str, ...] = ()) -> DataFrame:
    """Lines with a parsable instant inside the period; NaN measures become null."""
    require_columns(raw, ENERGY_REQUIRED + list(extra), "energy_raw")
    measures = list(ENERGY_RENAMES) + list(extra)
    return (raw.select("area", "line_no", parse_utc("utc_timestamp").alias("timestamp"),
                       *[nan_to_null(m).alias(m) for m in measures])
            .filter(F.col("timestamp").isNotNull() & in_period("timestamp", start, end)))


def prepare_energy(raw: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """One row per (area, UTC hour): the values of the area's first line for that hour.

    Idempotent: the output has one row per key, so running it again keeps it.
    """
    lines = parsed_energy_lines(raw, start, end)
    kept = first_per_key(lines, ["area", "timestamp"], ["line_no"], list(ENERGY_RENAMES))
    return kept.select("area", "timestamp",
                       *[F.col(src).alias(dst) for src, dst in ENERGY_RENAMES.items()])


def energy_missing_counts(raw: DataFrame) -> DataFrame:
    """Null (or NaN for doubles) counts per area and raw column, zero counts included."""
    cols = ENERGY_RAW_TEXT + ENERGY_MEASURES
    aggs = [F.count_if(is_missing(c, c in ENERGY_MEASURES)).alias(c) for c in cols]
    wide = raw.groupBy("area").agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    return (wide.unpivot(["area", "n_rows"], cols, "column_name", "n_missing")
            .select("area", "column_name", F.col("n_missing").cast("long"),
                    F.col("n_rows").cast("long")))


def energy_invalid_timestamps(raw: DataFrame) -> DataFrame:
    """Lines whose utc_timestamp is null or unparsable, with the raw text."""
    return (raw.filter(parse_utc("utc_timestamp").isNull())
            .select("area", "line_no", "utc_timestamp"))


def energy_out_of_range(raw: DataFrame) -> DataFrame:
    """One row per (line, broken rule): negative load, solar or wind; null and NaN never break."""
    checks = {c: (nan_to_null(c) < 0, F.col(c)) for c in ENERGY_NON_NEGATIVE}
    return (raw.select("area", "line_no", F.inline(broken_rules(checks)))
            .select("area", "line_no", "rule", "value"))


def energy_describe(raw: DataFrame) -> DataFrame:
    """Exact statistics of the finite values per area and raw measure."""
    aggs = [a for i, c in enumerate(ENERGY_MEASURES) for a in describe_aggs(finite_or_null(c), f"c{i}_")]
    wide = raw.groupBy("area").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), *describe_columns(f"c{i}_"))
                     for i, c in enumerate(ENERGY_MEASURES)])
    return wide.select("area", F.inline(rows))


def load_forecast_deviation_stats(raw: DataFrame) -> DataFrame:
    """Exact statistics per area of actual minus forecast load, where both are finite."""
    actual, forecast = "load_actual_entsoe_transparency", "load_forecast_entsoe_transparency"
    diff = F.when(is_finite(actual) & is_finite(forecast), F.col(actual) - F.col(forecast))
    wide = raw.groupBy("area").agg(*describe_aggs(diff, "d_"))
    return wide.select("area", *describe_columns("d_"))


def energy_correlation_matrix(raw: DataFrame) -> DataFrame:
    """Pairwise Pearson correlations per area of the raw measures, each pair over its finite rows."""
    wide = raw.groupBy("area").agg(*correlation_matrix_aggs(ENERGY_MEASURES))
    return wide.select("area", F.inline(correlation_matrix_rows(ENERGY_MEASURES)))


def with_provider_forecast(raw: DataFrame) -> DataFrame:
    """Load of each clean energy hour with the grid operator's forecast from the same line."""
    actual, forecast = "load_actual_entsoe_transparency", "load_forecast_entsoe_transparency"
    kept = first_per_key(parsed_energy_lines(raw, extra=(forecast,)), ["area", "timestamp"], ["line_no"], [actual, forecast])
    return kept.select("area", "timestamp", F.col(actual).alias("load_mw"), F.col(forecast).alias("provider_mw"))


def score_provider_forecast(raw: DataFrame, test_start: str = TEST_START,
                            test_end: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """MAE, RMSE and relative MAE of the grid operator's forecast in the test year, per area."""
    pairs = with_provider_forecast(raw).filter(
        (F.col("timestamp") >= utc_instant(test_start)) & (F.col("timestamp") < utc_instant(test_end))
        & is_finite("load_mw") & is_finite("provider_mw"))
    err = F.col("provider_mw") - F.col("load_mw")
    scored = pairs.groupBy("area").agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                                       F.sqrt(F.avg(err * err)).alias("rmse"), F.avg("load_mw").alias("_mean_actual"))
    return scored.select("area", F.col("n").cast("long"), "mae", "rmse",
                         F.when(F.col("_mean_actual") != 0,
                                F.col("mae") / F.col("_mean_actual")).alias("rel_mae"))


def approx_load_quantiles(energy: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate load percentiles per area and UTC hour of day (rank error within 1/accuracy)."""
    qs = F.percentile_approx("load_mw", [0.05, 0.25, 0.5, 0.75, 0.95], accuracy)
    grouped = (energy.filter(is_finite("load_mw"))
               .groupBy("area", utc_hour("timestamp").alias("hour"))
               .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q")))
    return grouped.select("area", F.col("hour").cast("int"), F.col("n").cast("long"),
                          *[F.get("_q", i).alias(n) for i, n in
                            enumerate(["p05", "p25", "p50", "p75", "p95"])])


def energy_hour_gaps(energy: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Runs of consecutive period hours with no clean row, per area."""
    return hour_gaps(energy, "area", start, end)


def hour_gaps(df: DataFrame, key: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Runs of consecutive full UTC hours of the period with no row, per ``key``.

    Works on the present hours only: a gap is the space between two
    consecutive present hours (plus the head and tail of the period), found
    with one ``lag`` over each key's hours. Nothing is generated per missing
    hour. Rows off the full hour do not fill an hour;
    a key without any full hour has one gap as long as the period.
    """
    from pyspark.sql import Window
    s, e = utc_instant(start), utc_instant(end)
    t = F.unix_seconds("timestamp")
    full = (F.pmod(t, F.lit(3600)) == 0) & in_period("timestamp", start, end)
    hours = df.filter(full).select(key, t.alias("t")).distinct()
    w = Window.partitionBy(key).orderBy("t")
    prev = F.lag("t").over(w)
    inner = hours.select(key, (prev + 3600).alias("gap_from"), (F.col("t") - 3600).alias("gap_to"))
    bounds = df.groupBy(key).agg(F.min(F.when(full, t)).alias("first"), F.max(F.when(full, t)).alias("last"))
    head = bounds.select(key, F.unix_seconds(s).alias("gap_from"),
                         F.coalesce(F.col("first") - 3600, F.unix_seconds(e)).alias("gap_to"))
    tail = bounds.select(key, (F.col("last") + 3600).alias("gap_from"), F.unix_seconds(e).alias("gap_to"))
    gaps = inner.unionByName(head).unionByName(tail).filter(F.col("gap_from") <= F.col("gap_to"))
    return gaps.select(key, F.timestamp_seconds("gap_from").alias("gap_start"),
                       ((F.col("gap_to") - F.col("gap_from")) / 3600 + 1).cast("long").alias("gap_hours"))


def profile_energy(raw: DataFrame) -> DataFrame:
    """One long quality report per area: missing values, bad timestamps, rule breaks,
    statistics, forecast deviation and correlations.

    Every section is an aggregate per area, so the whole report is one
    aggregation pass over the raw file (one scan, one shuffle of partial
    aggregates) whose single wide row per area is then unfolded into entries.
    """
    actual, forecast = "load_actual_entsoe_transparency", "load_forecast_entsoe_transparency"
    text_cols = ENERGY_RAW_TEXT + ENERGY_MEASURES
    diff = F.when(is_finite(actual) & is_finite(forecast), F.col(actual) - F.col(forecast))
    aggs = ([F.count_if(is_missing(c, c in ENERGY_MEASURES)).alias(f"miss_{c}") for c in text_cols]
            + [F.count_if(parse_utc("utc_timestamp").isNull()).alias("invalid_time")]
            + [F.count_if(F.coalesce(nan_to_null(c) < 0, F.lit(False))).alias(f"rule_{c}")
               for c in ENERGY_NON_NEGATIVE]
            + [a for i, c in enumerate(ENERGY_MEASURES) for a in describe_aggs(finite_or_null(c), f"c{i}_")]
            + describe_aggs(diff, "d_")
            + correlation_matrix_aggs(ENERGY_MEASURES))
    wide = raw.groupBy("area").agg(*aggs)
    entries = [report_row("missing", c, None, "n_missing", F.col(f"miss_{c}")) for c in text_cols]
    entries.append(report_row("invalid_time", None, None, "n_rows", F.col("invalid_time")))
    entries += [report_row("out_of_range", c, None, "n_rows", F.col(f"rule_{c}")) for c in ENERGY_NON_NEGATIVE]
    for i, c in enumerate(ENERGY_MEASURES):
        entries += describe_entries("describe", c, f"c{i}_")
    entries += describe_entries("deviation", "load_difference", "d_")
    entries += correlation_entries(ENERGY_MEASURES)
    return (wide.select("area", F.explode(F.array(*entries)).alias("e"))
            .select(F.col("area").alias("scope"), "e.section", "e.column_a", "e.column_b", "e.statistic", "e.value"))
