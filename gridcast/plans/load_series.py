"""Load series without gaps, and the typical days in them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.times import local_wall_clock, parse_utc
from gridcast.functions.values import is_finite
from gridcast.operators.clean import PERIOD_END, PERIOD_START, in_period

HOURS_PER_DAY = 24
TYPICAL_DAYS = "area string, date date, cluster int, distance double, centre array<double>"


def complete_load_series(raw: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Every full hour of an area from its first to its last known load, each with a value and where that comes from.

    'measured' loads are those of the clean energy table. Where they are missing, negative or infinite, an hour is
    'recovered' from the first of its other lines that has a usable load, lines with a time only in the local column
    included. The rest is 'estimated' on the straight line between the neighbouring known hours. Each known hour makes
    the estimates up to the next one, so nothing is joined or filled row by row.
    """
    load = F.col("load_actual_entsoe_transparency")
    local = F.when(F.substring("cet_cest_timestamp", 11, 1) == "T", parse_utc("cet_cest_timestamp"))
    lines = raw.select("area", "line_no", parse_utc("utc_timestamp").alias("utc"), local.alias("local"), load.alias("load"))
    lines = lines.withColumn("at", F.coalesce("utc", "local")).filter(
        in_period("at", start, end) & (F.unix_micros("at") % 3_600_000_000 == 0))

    def usable(value: Column) -> Column:
        return is_finite(value) & (value >= 0)

    hours = lines.groupBy("area", F.unix_seconds("at").alias("at")).agg(
        F.min_by("load", F.when(F.col("utc").isNotNull(), F.col("line_no"))).alias("kept"),
        F.min_by("load", F.when(usable(F.col("load")), F.col("line_no"))).alias("other"))
    measured = usable(F.col("kept"))
    known = hours.select("area", "at", F.when(measured, F.col("kept")).otherwise(F.col("other")).alias("load"),
                         F.when(measured, "measured").otherwise("recovered").alias("origin")).filter("load is not null")
    later = Window.partitionBy("area").orderBy("at")
    spans = known.select("*", F.lead("load").over(later).alias("next_load"),
                         F.coalesce((F.lead("at").over(later) - F.col("at")) / 3600, F.lit(1)).cast("int").alias("span"))
    rows = spans.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
    estimated = F.col("i") > 0
    return rows.select(
        "area", F.timestamp_seconds(F.col("at") + 3600 * F.col("i")).alias("timestamp"),
        F.when(estimated, F.col("load") + (F.col("next_load") - F.col("load")) * F.col("i") / F.col("span")).otherwise(F.col("load")).alias("load_mw"),
        F.when(estimated, "estimated").otherwise(F.col("origin")).alias("origin"),
        F.when(estimated, F.col("span") - 1).otherwise(0).alias("gap_hours"))


def grouped_shapes(shapes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Cluster of each row and the clusters' means, such that every row is nearest to the mean of its own cluster.

    Starts from rows far from each other. A cluster that loses all its rows gets the one that fits its own worst.
    """
    k = min(k, len(np.unique(shapes, axis=0)))
    centres = shapes[:1]
    while len(centres) < k:
        gaps = ((shapes[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        centres = np.vstack([centres, shapes[gaps.argmax()]])
    groups = np.full(len(shapes), -1)
    while True:
        gaps = ((shapes[:, None] - centres) ** 2).sum(axis=2)
        nearest = gaps.argmin(axis=1)
        # Rows change only for a real gain, so each change lowers the sum of squares and the search ends.
        stay = (groups >= 0) & (gaps[np.arange(len(shapes)), groups] <= gaps.min(axis=1) + 1e-12)
        moved = np.where(stay, groups, nearest)
        for empty in np.setdiff1d(np.arange(k), moved):
            own = np.where(np.bincount(moved, minlength=k)[moved] > 1, gaps[np.arange(len(shapes)), moved], -1)
            moved[own.argmax()] = empty
        if (moved == groups).all():
            return groups, centres
        groups = moved
        centres = np.stack([shapes[groups == c].mean(axis=0) for c in range(k)])


def typical_load_days(series: DataFrame, areas: DataFrame, k: int = 4) -> DataFrame:
    """Which of its area's ``k`` typical load shapes each day follows, with that shape.

    A shape is a local day's 24 loads relative to their mean. Days of other lengths, days wholly estimated and days
    without load are left out. Clusters are numbered by falling size. One task groups the days of one area.
    """
    local = local_wall_clock("timestamp", F.col("time_zone"))
    hours = series.join(areas.select("area", "time_zone"), "area").withColumn("date", F.to_date(local))
    days = hours.groupBy("area", "date").agg(
        F.sort_array(F.collect_list(F.struct("timestamp", "load_mw"))).alias("hours"), F.avg("load_mw").alias("mean"),
        F.count_if(F.col("origin") != "estimated").alias("known"))
    days = days.filter((F.size("hours") == HOURS_PER_DAY) & (F.col("known") > 0) & (F.col("mean") > 0))
    shapes = days.select("area", "date", F.transform("hours", lambda h: h["load_mw"] / F.col("mean")).alias("shape"))

    def group(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("date", ignore_index=True)
        shapes = np.stack(frame["shape"])
        groups, centres = grouped_shapes(shapes, k)
        order = sorted(range(len(centres)), key=lambda c: (-(groups == c).sum(), (groups == c).argmax()))
        return pd.DataFrame({"area": frame["area"], "date": frame["date"], "cluster": np.argsort(order)[groups] + 1,
                             "distance": np.sqrt(((shapes - centres[groups]) ** 2).sum(axis=1)), "centre": list(centres[groups])})

    return shapes.groupBy("area").applyInPandas(group, TYPICAL_DAYS)


def typical_shapes(days: DataFrame) -> DataFrame:
    """The shape of each area's clusters, an hour a row."""
    centres = days.groupBy("area", "cluster").agg(F.first("centre").alias("centre"))
    return centres.select("area", "cluster", F.posexplode("centre").alias("hour", "relative_load"))
