import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from gridcast.plans import next_day


@pytest.fixture(scope="module")
def series():
    # A made-up hourly load with a daily and a weekly cycle around the start of the test year.
    rng = np.random.default_rng(7)
    hours = pd.date_range("2018-11-20", "2019-02-10 23:00", freq="h")
    load = 1000 + 200 * np.sin(hours.hour / 24 * 2 * np.pi) - 150 * (hours.weekday >= 5) + rng.normal(0, 10, len(hours))
    return pd.DataFrame({"area": "A", "timestamp": hours, "load_mw": load})


def features(spark, frame, **columns):
    """Next-day features without daylight tables and calendars, which these tests don't need."""
    df = spark.createDataFrame(frame)
    df = next_day.add_lags(next_day.hour_and_month(df), hours=(24, 168))
    return df.withColumns({"daylight_hours": F.lit(8.0), "daylight_seconds": F.lit(28800), "weekday": F.weekday("timestamp"),
                           "is_weekend": (F.weekday("timestamp") >= 5).cast("int"), "is_holiday": F.lit(0), **columns})


def test_next_day_follows_the_last_known_load(spark):
    hours = [dt.datetime(2019, 12, 31, h) for h in range(24)]
    rows = [("A", h, 1.0 if h.hour < 20 else None if h.hour < 22 else float("inf")) for h in hours]
    rows += [("A", dt.datetime(2019, 12, 31, 19, 30), 5.0), ("A", dt.datetime(2019, 12, 31, 21, 30), 5.0), ("B", hours[0], None)]
    df = next_day.with_next_day(spark.createDataFrame(rows, "area string, timestamp timestamp, load_mw double"))
    coming = sorted(r.timestamp for r in df.filter("is_next").collect())
    assert coming == [dt.datetime(2019, 12, 31, 20) + dt.timedelta(hours=i) for i in range(24)]
    assert df.filter("not is_next").count() == 20  # the later half hour and what follows are out
