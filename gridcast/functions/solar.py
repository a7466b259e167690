"""Sunrise and sunset as built-in Spark expressions.

Uses the low-precision solar position formulas of the Astronomical Almanac
(Michalsky, Solar Energy 40(3), 1988): accurate to about a minute for
latitudes outside the polar circles, which is well within what daily
day-length features need. Angles are in degrees, longitude is positive east.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard altitude of the sun's centre at sunrise and sunset: refraction plus
# the solar radius put it 0.833 degrees below the horizon.
SUN_ALTITUDE_DEG = -0.833


def _sin(deg: Column) -> Column:
    return F.sin(F.radians(deg))


def _cos(deg: Column) -> Column:
    return F.cos(F.radians(deg))


def _events_at(df: DataFrame, lat: Column, lon: Column, sides: dict[str, int]) -> DataFrame:
    """Move each side's estimate ``_<side>`` to where the event would be if the sun kept its position of that time.

    ``sides`` names the directions: -1 for sunrise, 1 for sunset. The sun's coordinates get columns of their own, as
    each is used several times by the next ones.
    """
    def staged(df: DataFrame, columns) -> DataFrame:
        return df.withColumns({f"_{name}_{side}": c for side in sides for name, c in columns(side).items()})

    def longitude(side: str) -> dict[str, Column]:
        n = F.col("_days") - 0.5 + F.col(f"_{side}") / 1440.0
        anomaly = 357.528 + 0.9856003 * n
        mean = 280.460 + 0.9856474 * n
        return {"mean": mean, "ecliptic": mean + 1.915 * _sin(anomaly) + 0.020 * _sin(2 * anomaly),
                "obliquity": 23.439 - 0.0000004 * n}

    def position(side: str) -> dict[str, Column]:
        mean, ecliptic, obliquity = (F.col(f"_{c}_{side}") for c in ("mean", "ecliptic", "obliquity"))
        right_ascension = F.degrees(F.atan2(_cos(obliquity) * _sin(ecliptic), _cos(ecliptic)))
        return {"declination": F.asin(_sin(obliquity) * _sin(ecliptic)),
                "clock": 4.0 * (F.pmod(mean - right_ascension + 180.0, F.lit(360.0)) - 180.0)}

    def hour_angle(side: str) -> dict[str, Column]:
        declination = F.col(f"_declination_{side}")
        return {"cos": (_sin(F.lit(SUN_ALTITUDE_DEG)) - _sin(lat) * F.sin(declination)) / (_cos(lat) * F.cos(declination))}

    for columns in (longitude, position, hour_angle):
        df = staged(df, columns)
    angles = {side: F.degrees(F.acos(F.greatest(F.least(F.col(f"_cos_{side}"), F.lit(1.0)), F.lit(-1.0)))) for side in sides}
    return df.withColumns({f"_{side}": 720.0 - 4.0 * (lon - direction * angles[side]) - F.col(f"_clock_{side}")
                           for side, direction in sides.items()})


def with_sun_events(df: DataFrame, date: str, lat: str, lon: str, steps: int = 2) -> DataFrame:
    """Add ``sunrise_utc`` and ``sunset_utc`` of a calendar date and place.

    The first estimate uses the sun's position at local noon; each further one uses the position at the estimate before
    it. Two steps come within ten seconds up to the polar circles. Both are null when the sun does not reach the standard altitude that day.
    """
    names, sides = df.columns, {"sunrise": -1, "sunset": 1}
    days = F.datediff(date, F.lit("2000-01-01").cast("date")).cast("double")
    noon = 720.0 - 4.0 * F.col(lon)
    df = df.withColumns({"_days": days, **{f"_{side}": noon for side in sides}})
    for _ in range(steps):
        df = _events_at(df, F.col(lat), F.col(lon), sides)
    return df.select(*names, *[minutes_to_instant(date, F.when(F.abs(f"_cos_{side}") <= 1.0, F.col(f"_{side}"))).alias(f"{side}_utc")
                               for side in sides])


def minutes_to_instant(date_col, minutes: Column) -> Column:
    """The instant ``minutes`` after 00:00 UTC of a date (second precision)."""
    date_col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * 86400 + F.round(minutes * 60.0).cast("long"))
