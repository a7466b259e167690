"""Forecasts made a day ahead, from nothing but what is known by then.

The features are daylight, calendar and the loads of the day and the week
before. Weather and generation of the target hour are not among them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.boosted_trees import TreeParams, fit_trees
from gridcast.functions.times import utc_instant
from gridcast.functions.values import is_finite
from gridcast.operators.clean import TEST_START, any_not_finite
from gridcast.plans.daylight import add_daylight_by_utc_date
from gridcast.plans.features import add_lags, hour_and_month, matched_on_full_hours, with_country
from gridcast.plans.forecast import LABEL, grouped_for_fits
from gridcast.plans.holidays import calendar_flags

NEXT_DAY_FEATURES = ["daylight_hours", "daylight_seconds", "weekday", "is_weekend", "is_holiday", "hour", "month",
                     "load_lag_24", "load_lag_168"]
FORECAST = "area string, timestamp timestamp, load_lag_24 double, load_lag_168 double, forecast_mw double"
BACKTEST = ("area string, month date, n_train long, n_test long, mae double, rmse double, provider_mae double, "
            "provider_rmse double")


def known_in_advance(hours: DataFrame, sun: DataFrame, areas: DataFrame, pages: DataFrame, holidays: DataFrame) -> DataFrame:
    """Rows (area, timestamp, load_mw and others) with the features of ``NEXT_DAY_FEATURES``."""
    df = add_daylight_by_utc_date(add_lags(hours, hours=(24, 168)), sun)
    df = calendar_flags(with_country(df, areas), "_country", pages, holidays).drop("_country")
    hourly = ["daylight_hours", "daylight_seconds", "weekday", "is_weekend", "is_holiday"]
    return hour_and_month(matched_on_full_hours(df, [c for c in df.columns if c not in hourly] + hourly))


def with_next_day(energy: DataFrame, hours: int = 24) -> DataFrame:
    """Each area's hours up to its last full one with a known load, and the ``hours`` after it without a load."""
    full = F.unix_micros("timestamp") % 3_600_000_000 == 0
    last = energy.filter(full & is_finite(LABEL)).groupBy("area").agg(F.max("timestamp").alias("last_known"))
    known = energy.join(last, "area").filter(F.col("timestamp") <= F.col("last_known"))
    hour = F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("h")
    coming = last.select("area", "last_known", hour).select(
        "area", F.timestamp_seconds(F.unix_seconds("last_known") + 3600 * F.col("h")).alias("timestamp"),
        F.lit(None).cast("double").alias(LABEL), F.lit(True).alias("is_next"))
    return known.select("area", "timestamp", LABEL, F.lit(False).alias("is_next")).unionByName(coming)


def _inputs() -> Column:
    return F.array(*[F.col(c).cast("double") for c in NEXT_DAY_FEATURES]).alias("inputs")


def forecast_next_day(rows: DataFrame, params: TreeParams = TreeParams()) -> DataFrame:
    """Forecast the rows marked ``is_next`` by each area's other rows; null where a feature is missing or not finite.

    One task takes the series of one area. Areas without a complete row have no forecaster and give no rows.
    """
    rows = rows.select("area", "timestamp", "is_next", F.col(LABEL).alias("load"), "load_lag_24", "load_lag_168", _inputs())
    rows = rows.withColumn("complete", ~F.exists("inputs", lambda v: ~is_finite(v)) & (F.col("is_next") | is_finite("load")))
    names = [c.split()[0] for c in FORECAST.split(", ")]

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("timestamp")
        known, coming = frame[~frame["is_next"] & frame["complete"]], frame[frame["is_next"]]
        if known.empty:
            return pd.DataFrame(columns=names)
        trees, _ = fit_trees(np.stack(known["inputs"]), known["load"].to_numpy(), params)
        forecast, complete = np.full(len(coming), None, dtype=object), coming["complete"].to_numpy(dtype=bool)
        if complete.any():
            forecast[complete] = trees.predict(np.stack(coming["inputs"][complete]))
        return coming.assign(forecast_mw=forecast)[names]

    return grouped_for_fits(rows.filter("is_next or complete"), "area").applyInPandas(fit, FORECAST)


def backtest_next_day(rows: DataFrame, start: str = TEST_START, months: int = 12, params: TreeParams = TreeParams()) -> DataFrame:
    """Errors of next-day forecasters trained anew for each month, next to ``provider_mw`` on the same hours.

    Every complete row goes to the months that it trains and to the one that it tests, so each area and month is a task
    of its own.
    """
    first = utc_instant(start)
    rows = rows.filter(~any_not_finite([*NEXT_DAY_FEATURES, LABEL])).select(
        "area", F.unix_seconds("timestamp").alias("at"), "timestamp", F.col(LABEL).alias("load"), "provider_mw", _inputs())
    own = F.floor(F.months_between(F.trunc("timestamp", "MM"), F.to_date(first))).cast("int")
    last = F.lit(months - 1)
    used = rows.withColumn("own", own).filter(F.col("own") <= last).withColumn(
        "m", F.explode(F.sequence(F.greatest("own", F.lit(0)), last))).withColumn("is_test", F.col("m") == F.col("own"))
    used = used.filter(~F.col("is_test") | is_finite("provider_mw")).withColumn("month", F.add_months(F.to_date(first), F.col("m")))
    names = [c.split()[0] for c in BACKTEST.split(", ")]

    def errors(e: np.ndarray) -> list[float]:
        return [np.abs(e).mean(), np.sqrt((e * e).mean())]

    def fit(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("at")
        train, test = frame[~frame["is_test"]], frame[frame["is_test"]]
        if train.empty or test.empty:
            return pd.DataFrame(columns=names)
        trees, _ = fit_trees(np.stack(train["inputs"]), train["load"].to_numpy(), params)
        load = test["load"].to_numpy()
        return pd.DataFrame([[*key, len(train), len(test), *errors(trees.predict(np.stack(test["inputs"])) - load),
                              *errors(test["provider_mw"].to_numpy() - load)]], columns=names)

    used = used.select("area", "month", "at", "load", "provider_mw", "inputs", "is_test")
    return grouped_for_fits(used, "area", "month").applyInPandas(fit, BACKTEST)
