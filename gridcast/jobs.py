"""Named jobs over a folder of raw tables: each takes (spark, root) and returns a DataFrame.

``root`` holds one Parquet file per raw table (``market_areas``,
``energy_raw``, ``weather_raw``, ``weather_payloads``, ``place_docs``,
``holiday_pages``, ``day_lengths``). Every job is lazy: it returns the plan
and runs nothing, except the forecasting jobs, which must fit models, and the
local daylight table, which checks that filling left no gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.functions.boosted_trees import TreeParams
from gridcast.plans import (day_lengths, daylight, energy, features, forecast, holidays, load_analysis,
                            load_series, next_day, payloads, tuning, weather)
from gridcast.session import use_utc
from gridcast.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


# Market file ---------------------------------------------------------------------------------

def prepare_energy(spark, root) -> DataFrame:
    return energy.prepare_energy(_t(spark, root).energy_raw)


def energy_missing_counts(spark, root) -> DataFrame:
    return energy.energy_missing_counts(_t(spark, root).energy_raw)


def energy_invalid_timestamps(spark, root) -> DataFrame:
    return energy.energy_invalid_timestamps(_t(spark, root).energy_raw)


def energy_out_of_range(spark, root) -> DataFrame:
    return energy.energy_out_of_range(_t(spark, root).energy_raw)


def energy_describe(spark, root) -> DataFrame:
    return energy.energy_describe(_t(spark, root).energy_raw)


def load_forecast_deviation_stats(spark, root) -> DataFrame:
    return energy.load_forecast_deviation_stats(_t(spark, root).energy_raw)


def energy_correlation_matrix(spark, root) -> DataFrame:
    return energy.energy_correlation_matrix(_t(spark, root).energy_raw)


def profile_energy(spark, root) -> DataFrame:
    return energy.profile_energy(_t(spark, root).energy_raw)


def score_provider_forecast(spark, root) -> DataFrame:
    return energy.score_provider_forecast(_t(spark, root).energy_raw)


def approx_load_quantiles(spark, root) -> DataFrame:
    return energy.approx_load_quantiles(prepare_energy(spark, root))


def energy_hour_gaps(spark, root) -> DataFrame:
    return energy.energy_hour_gaps(prepare_energy(spark, root))


def load_lags(spark, root) -> DataFrame:
    return features.load_lags(prepare_energy(spark, root))


def load_lags_by_rows(spark, root) -> DataFrame:
    return features.load_lags_by_rows(prepare_energy(spark, root))


def naive_forecast_errors(spark, root) -> DataFrame:
    return features.naive_forecast_errors(load_lags(spark, root))


# Station weather -----------------------------------------------------------------------------

def prepare_station_weather(spark, root) -> DataFrame:
    return weather.prepare_station_weather(_t(spark, root).weather_raw)


def merge_weather_sources(spark, root) -> DataFrame:
    t = _t(spark, root)
    return weather.merge_weather_sources(t.weather_raw, payloads.payload_elements(t.weather_payloads))


def regional_weather(spark, root) -> DataFrame:
    return weather.regional_weather(prepare_station_weather(spark, root), _t(spark, root).market_areas)


def station_temperatures(spark, root) -> DataFrame:
    return weather.station_temperatures(prepare_station_weather(spark, root), _t(spark, root).market_areas)


def weather_file_parts(spark, root) -> DataFrame:
    return weather.weather_file_parts(_t(spark, root).weather_raw)


def weather_file_inventory(spark, root) -> DataFrame:
    t = _t(spark, root)
    return weather.weather_file_inventory(t.weather_raw, t.market_areas)


def weather_missing_counts(spark, root) -> DataFrame:
    return weather.weather_missing_counts(_t(spark, root).weather_raw)


def weather_invalid_times(spark, root) -> DataFrame:
    return weather.weather_invalid_times(_t(spark, root).weather_raw)


def weather_out_of_range(spark, root) -> DataFrame:
    return weather.weather_out_of_range(_t(spark, root).weather_raw)


def weather_violation_counts(spark, root) -> DataFrame:
    return weather.weather_violation_counts(_t(spark, root).weather_raw)


def weather_duplicate_count(spark, root) -> DataFrame:
    return weather.weather_duplicate_count(_t(spark, root).weather_raw)


def station_time_coverage(spark, root) -> DataFrame:
    return weather.station_time_coverage(_t(spark, root).weather_raw)


def weather_describe(spark, root) -> DataFrame:
    return weather.weather_describe(_t(spark, root).weather_raw)


def weather_correlation_matrix(spark, root) -> DataFrame:
    return weather.weather_correlation_matrix(_t(spark, root).weather_raw)


def station_mean_temperature(spark, root) -> DataFrame:
    return weather.station_mean_temperature(_t(spark, root).weather_raw)


def approx_weather_quantiles(spark, root) -> DataFrame:
    return weather.approx_weather_quantiles(prepare_station_weather(spark, root))


def profile_weather(spark, root) -> DataFrame:
    return weather.profile_weather(_t(spark, root).weather_raw)


def load_weather_correlation_by_area(spark, root) -> DataFrame:
    return features.load_weather_correlation_by_area(prepare_energy(spark, root), regional_weather(spark, root))


# Holidays and day lengths --------------------------------------------------------------------

def prepare_holidays(spark, root) -> DataFrame:
    return holidays.prepare_holidays(_t(spark, root).holiday_pages)


def holidays_per_year(spark, root) -> DataFrame:
    return holidays.holidays_per_year(prepare_holidays(spark, root))


def holidays_per_year_stats(spark, root) -> DataFrame:
    return holidays.holidays_per_year_stats(prepare_holidays(spark, root))


def holiday_name_counts(spark, root) -> DataFrame:
    return holidays.holiday_name_counts(prepare_holidays(spark, root))


def holiday_weekday_mismatches(spark, root) -> DataFrame:
    return holidays.holiday_weekday_mismatches(prepare_holidays(spark, root))


def profile_holidays(spark, root) -> DataFrame:
    return holidays.profile_holidays(prepare_holidays(spark, root))


def holiday_dates(spark, root) -> DataFrame:
    return holidays.holiday_dates(prepare_holidays(spark, root))


def build_calendar(spark, root) -> DataFrame:
    t = _t(spark, root)
    return holidays.build_calendar(t.holiday_pages, prepare_holidays(spark, root))


def day_length_minutes(spark, root) -> DataFrame:
    return day_lengths.day_length_minutes(_t(spark, root).day_lengths)


def day_length_extremes(spark, root) -> DataFrame:
    return day_lengths.day_length_extremes(_t(spark, root).day_lengths)


def day_length_trend(spark, root) -> DataFrame:
    return day_lengths.day_length_trend(_t(spark, root).day_lengths)


def profile_day_lengths(spark, root) -> DataFrame:
    return day_lengths.profile_day_lengths(_t(spark, root).day_lengths)


# Places, sun and daylight --------------------------------------------------------------------

def publish_places(spark, root) -> DataFrame:
    return daylight.publish_places(_t(spark, root).place_docs)


def station_sun_times(spark, root) -> DataFrame:
    return daylight.station_sun_times(publish_places(spark, root))


def build_sun_table(spark, root) -> DataFrame:
    return daylight.build_sun_table(station_sun_times(spark, root), _t(spark, root).market_areas)


def build_daylight(spark, root) -> DataFrame:
    return daylight.build_daylight(build_sun_table(spark, root))


def build_daylight_local(spark, root) -> DataFrame:
    return daylight.build_daylight_local(build_sun_table(spark, root), _t(spark, root).market_areas)


# Feature tables and points -------------------------------------------------------------------

def build_feature_table(spark, root) -> DataFrame:
    t = _t(spark, root)
    return features.build_feature_table(prepare_energy(spark, root), regional_weather(spark, root),
                                        build_sun_table(spark, root), t.market_areas, t.holiday_pages,
                                        prepare_holidays(spark, root))


def build_station_feature_table(spark, root) -> DataFrame:
    t = _t(spark, root)
    return features.build_station_feature_table(prepare_energy(spark, root), station_temperatures(spark, root),
                                                build_sun_table(spark, root), t.market_areas,
                                                t.holiday_pages, prepare_holidays(spark, root))


def publish_points(spark, root) -> DataFrame:
    return features.publish_points(build_feature_table(spark, root))


def read_points_window(spark, root) -> DataFrame:
    return features.read_points_window(publish_points(spark, root))


def dashboard_series(spark, root) -> DataFrame:
    return features.dashboard_series(build_feature_table(spark, root))


def load_by_day_type(spark, root) -> DataFrame:
    return features.load_by_day_type(build_feature_table(spark, root))


def top_missing_feature_columns(spark, root) -> DataFrame:
    return features.top_missing_feature_columns(build_station_feature_table(spark, root),
                                                _t(spark, root).market_areas)


def feature_table_coverage(spark, root) -> DataFrame:
    return features.table_coverage(build_station_feature_table(spark, root))


def load_driver_effects(spark, root) -> DataFrame:
    return load_analysis.load_driver_effects(build_feature_table(spark, root))


def unusual_load_hours(spark, root) -> DataFrame:
    return load_analysis.unusual_load_hours(prepare_energy(spark, root))


def monthly_energy_balance(spark, root) -> DataFrame:
    return load_analysis.monthly_energy_balance(prepare_energy(spark, root), _t(spark, root).market_areas)


def complete_load_series(spark, root) -> DataFrame:
    return load_series.complete_load_series(_t(spark, root).energy_raw)


def typical_load_days(spark, root) -> DataFrame:
    return load_series.typical_load_days(complete_load_series(spark, root), _t(spark, root).market_areas).drop("centre")


# Payloads and request planning ---------------------------------------------------------------

def ingest_weather_payloads(spark, root) -> DataFrame:
    return payloads.flatten_payloads(_t(spark, root).weather_payloads)


def weather_chunk_plan(spark, root) -> DataFrame:
    return payloads.weather_chunk_plan(_t(spark, root).market_areas)


def weather_backfill_plan(spark, root) -> DataFrame:
    return payloads.weather_backfill_plan(weather_chunk_plan(spark, root), merge_weather_sources(spark, root))


# Forecasting ---------------------------------------------------------------------------------

def _model_rows(spark, root) -> DataFrame:
    return forecast.forecast_rows(build_feature_table(spark, root))


def fitted_forecasters(spark, root, feature_sets=("all_lags",), params: TreeParams = TreeParams()) -> DataFrame:
    """Forecasters of the named feature sets per area, all fitted on rows complete in every feature of every set."""
    sets = {name: forecast.FEATURE_SETS[name] for name in feature_sets}
    rows = forecast.clean_model_rows(_model_rows(spark, root), forecast.FEATURE_SETS["all_lags"] + [forecast.LABEL])
    return forecast.fit_forecasters(rows, sets, params=params)


def fitted_station_forecasters(spark, root, params: TreeParams = TreeParams()) -> DataFrame:
    """Forecasters per area on the temperatures of its stations."""
    rows = forecast.station_feature_rows(build_station_feature_table(spark, root))
    rows = forecast.clean_station_rows(rows, _t(spark, root).market_areas)
    features = forecast.STATION_BASE_FEATURES + ["temp_c_mean", "temp_c_std"]
    return forecast.fit_forecasters(rows, {"stations": features}, params=params)


def compare_with_provider(spark, root) -> DataFrame:
    """The three compared models per area with the grid operator's forecast score listed next to them.

    The models see the target hour's measured weather and generation, which
    a real day-ahead forecast does not; the provider row is the fair yardstick.
    """
    from pyspark.sql import functions as F
    provider = score_provider_forecast(spark, root).select(
        "area", F.lit("provider_forecast").alias("feature_set"), F.lit(None).cast("int").alias("n_features"),
        F.lit(None).cast("long").alias("n_train"), F.col("n").alias("n_test"), "rmse", "mae")
    return compare_feature_sets(spark, root).unionByName(provider)


def forecast_load(spark, root) -> DataFrame:
    return forecast.metrics(fitted_forecasters(spark, root)).drop("feature_set", "n_features")


def feature_importances(spark, root) -> DataFrame:
    return forecast.ranked_importances(fitted_forecasters(spark, root))


def forecast_residuals(spark, root) -> DataFrame:
    return forecast.forecasts(fitted_forecasters(spark, root)).drop("feature_set")


def actual_vs_predicted(spark, root) -> DataFrame:
    return forecast.actual_vs_predicted(forecast_residuals(spark, root))


def compare_feature_sets(spark, root) -> DataFrame:
    return forecast.metrics(fitted_forecasters(spark, root, tuple(forecast.FEATURE_SETS)))


def cleaning_audit(spark, root) -> DataFrame:
    cols = forecast.FEATURE_SETS["all_lags"] + [forecast.LABEL]
    return forecast.cleaning_audit(_model_rows(spark, root), cols)


def tune_load_forecaster(spark, root) -> DataFrame:
    features = forecast.FEATURE_SETS["all_lags"]
    rows = forecast.clean_model_rows(_model_rows(spark, root), features + [forecast.LABEL])
    return tuning.tune_forecasters(rows, features)


def _known_in_advance(spark, root, hours: DataFrame) -> DataFrame:
    """Next-day features of the given hours, which may lie up to a day after the period."""
    t = _t(spark, root)
    sun = daylight.build_sun_table(daylight.station_sun_times(publish_places(spark, root), end="2020-01-01"), t.market_areas)
    return next_day.known_in_advance(hours, sun, t.market_areas, t.holiday_pages, prepare_holidays(spark, root))


def forecast_next_day(spark, root) -> DataFrame:
    hours = next_day.with_next_day(prepare_energy(spark, root))
    return next_day.forecast_next_day(_known_in_advance(spark, root, hours))


def backtest_next_day_forecast(spark, root) -> DataFrame:
    hours = energy.with_provider_forecast(_t(spark, root).energy_raw)
    return next_day.backtest_next_day(_known_in_advance(spark, root, hours))


def forecast_load_per_station(spark, root) -> DataFrame:
    return forecast.metrics(fitted_station_forecasters(spark, root)).drop("feature_set")


def forecast_refresh_incremental(spark, root) -> DataFrame:
    """Stream the market lines into the energy table, then refresh features and forecasts of changed hours.

    Static inputs (regional weather, sun table, holidays) are built once and
    stored; the all-lags forecasters come from ``fitted_forecasters``. Returns
    the newest forecast of every refreshed test hour.
    """
    from gridcast.session import scratch_dir
    from gridcast.streaming import refresh, upsert
    t = _t(spark, root)
    base = scratch_dir(spark, "forecast-refresh")
    energy_table = f"{base}/energy"
    upsert.stream_energy_upsert(spark, upsert.table_source(root, "energy_raw"), energy_table, f"{base}/energy-checkpoint")
    stored = {}
    for name, df in [("regional", regional_weather(spark, root)), ("sun", build_sun_table(spark, root)),
                     ("holidays", prepare_holidays(spark, root))]:
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        stored[name] = spark.read.parquet(f"{base}/{name}")
    inputs = refresh.RefreshInputs(energy_table=energy_table, regional=stored["regional"], sun=stored["sun"],
                                   areas=t.market_areas, pages=t.holiday_pages, holidays=stored["holidays"],
                                   fitted=fitted_forecasters(spark, root), features=forecast.FEATURE_SETS["all_lags"],
                                   output=f"{base}/out")
    refresh.start_refresh(spark, inputs, f"{base}/refresh-checkpoint").awaitTermination()
    return refresh.current_forecasts(spark, f"{base}/out")


def daily_load_profile(spark, root) -> DataFrame:
    return features.daily_load_profile(build_feature_table(spark, root))


def station_hour_gaps(spark, root) -> DataFrame:
    return weather.station_hour_gaps(prepare_station_weather(spark, root))


def forecast_error_by_hour(spark, root) -> DataFrame:
    return forecast.forecast_error_by_hour(forecast_residuals(spark, root), load_lags(spark, root))
