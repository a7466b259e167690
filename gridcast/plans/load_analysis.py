"""Questions to the load series: what drives it, which hours are out of line, what a month adds up to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.times import local_wall_clock, utc_hour, utc_month, utc_weekday
from gridcast.functions.values import finite_or_null, is_finite

# What the load is explained by, next to the season and the hour of day.
LOAD_FACTORS = ["temp_c", "is_weekend", "is_holiday"]
# Correlation matrices with a smaller determinant have no unique solution: rounding leaves about 1e-15 of a zero.
LEAST_DETERMINANT = 1e-10


def load_driver_effects(table: DataFrame) -> DataFrame:
    """MW that each factor adds to an area's load per unit, at equal month and hour of day.

    Least squares with a free constant for every month and hour. Such constants drop out when all values are taken
    relative to their group's mean, so the solution needs only the groups' centred sums, and three numbers per area
    remain to be solved for. A factor that never varies within a group has a null effect; if the others have no unique
    solution (two factors that always go together), all are null.
    """
    rows = (table.filter(is_finite("load_mw") & is_finite("temp_c") & F.col("is_weekend").isNotNull() & F.col("is_holiday").isNotNull())
            .select("area", utc_month("timestamp").alias("month"), utc_hour("timestamp").alias("hour"), "load_mw",
                    *[F.col(f).cast("double").alias(f) for f in LOAD_FACTORS]))
    values = [*LOAD_FACTORS, "load_mw"]
    pairs = [(a, b) for i, a in enumerate(values) for b in values[i:]]
    n = F.count(F.lit(1))
    groups = rows.groupBy("area", "month", "hour").agg(
        n.alias("n"), *[(F.covar_pop(a, b) * n).alias(f"{a}*{b}") for a, b in pairs],
        *[(F.max(f) > F.min(f)).alias(f"{f} varies") for f in LOAD_FACTORS])
    areas = groups.groupBy("area").agg(F.sum("n").alias("n_hours"), *[F.sum(f"{a}*{b}").alias(f"{a}*{b}") for a, b in pairs],
                                       *[F.max(f"{f} varies").alias(f"{f} varies") for f in LOAD_FACTORS])

    def scaled(a: str, b: str) -> Column:
        """The centred sum of a product by the factors' own spread; 0 for factors that don't vary."""
        spread = F.sqrt(F.col(f"`{a}*{a}`")) * (F.lit(1.0) if b == "load_mw" else F.sqrt(F.col(f"`{b}*{b}`")))
        varies = F.col(f"`{a} varies`") & (F.lit(True) if b == "load_mw" else F.col(f"`{b} varies`"))
        return F.when(varies, F.col(f"`{a}*{b}`") / spread).otherwise(0.0)

    t, w, h = LOAD_FACTORS
    solved = areas.select("*", scaled(t, w).alias("tw"), scaled(t, h).alias("th"), scaled(w, h).alias("wh"),
                          *[scaled(f, "load_mw").alias(f"{f} load") for f in LOAD_FACTORS])
    tw, th, wh = map(F.col, ("tw", "th", "wh"))
    t_load, w_load, h_load = (F.col(f"`{f} load`") for f in LOAD_FACTORS)
    determinant = 1 + 2 * tw * th * wh - tw * tw - th * th - wh * wh
    effects = {t: t_load * (1 - wh * wh) + w_load * (th * wh - tw) + h_load * (tw * wh - th),
               w: t_load * (th * wh - tw) + w_load * (1 - th * th) + h_load * (tw * th - wh),
               h: t_load * (tw * wh - th) + w_load * (tw * th - wh) + h_load * (1 - tw * tw)}
    known = determinant > LEAST_DETERMINANT
    return solved.select("area", F.inline(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col("n_hours").cast("long").alias("n_hours"),
                 F.when(known & F.col(f"`{f} varies`"), effect / determinant / F.sqrt(F.col(f"`{f}*{f}`"))).alias("effect_mw"))
        for f, effect in effects.items()])))


def unusual_load_hours(energy: DataFrame, spread: float = 3.0) -> DataFrame:
    """Hours whose load lies more than ``spread`` interquartile ranges outside the quartiles of its group.

    A group is an area's hours of one month of the year, hour of day and part of the week (working days or weekend),
    about a hundred rows of five years.
    """
    group = Window.partitionBy("area", utc_month("timestamp"), utc_hour("timestamp"), utc_weekday("timestamp") >= 5)
    rows = energy.filter(is_finite("load_mw")).select(
        "area", "timestamp", "load_mw", F.percentile("load_mw", F.array(F.lit(0.25), F.lit(0.75))).over(group).alias("_q"))
    low, high = F.get("_q", F.lit(0)), F.get("_q", F.lit(1))
    limits = rows.select("area", "timestamp", "load_mw", (low - spread * (high - low)).alias("lower_mw"),
                         (high + spread * (high - low)).alias("upper_mw"))
    return limits.filter((F.col("load_mw") < F.col("lower_mw")) | (F.col("load_mw") > F.col("upper_mw")))


def monthly_energy_balance(energy: DataFrame, areas: DataFrame) -> DataFrame:
    """Consumption, generation, renewable share and peak load per area and month of its local calendar.

    A value is the mean power of an hour, so it counts as that many MWh. Months have the hours that start in them by the
    local clock, one less in spring and one more in autumn where clocks change.
    """
    full_hours = energy.filter(F.unix_micros("timestamp") % 3_600_000_000 == 0)
    rows = full_hours.join(areas.select("area", "time_zone"), "area")
    rows = rows.withColumn("month", F.trunc(local_wall_clock("timestamp", F.col("time_zone")), "MM"))
    load, solar, wind = (finite_or_null(c) for c in ("load_mw", "solar_mw", "wind_mw"))
    all_known = load.isNotNull() & solar.isNotNull() & wind.isNotNull()
    sums = rows.groupBy("area", "time_zone", "month").agg(
        F.count(load).alias("n_hours"), F.sum(load).alias("load_mwh"), F.sum(solar).alias("solar_mwh"), F.sum(wind).alias("wind_mwh"),
        F.sum(F.when(all_known, solar + wind)).alias("_renewable"), F.sum(F.when(all_known, load)).alias("_load"),
        F.max(load).alias("peak_load_mw"),
        F.min_by("timestamp", F.when(load.isNotNull(), F.struct(-load, "timestamp"))).alias("peak_time"))

    def first_hour(month: Column) -> Column:
        """Number of the first full UTC hour that starts in a local month."""
        return F.ceil(F.unix_seconds(F.to_utc_timestamp(month.cast("timestamp"), F.col("time_zone"))) / 3600)

    hours = first_hour(F.add_months("month", 1)) - first_hour(F.col("month"))
    return sums.select("area", "month", hours.cast("long").alias("hours_in_month"), F.col("n_hours").cast("long"), "load_mwh",
                       "solar_mwh", "wind_mwh", (F.col("_renewable") / F.nullif("_load", F.lit(0.0))).alias("renewable_share"),
                       "peak_load_mw", "peak_time")
