import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast import jobs
from gridcast.plans import load_analysis, load_analysis_sql
from tests.compare import assert_same_rows, duckdb_result, rows_of


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("name,sql,keys", [
    ("unusual_load_hours", load_analysis_sql.UNUSUAL_LOAD_HOURS_SQL, ["area", "timestamp"]),
    ("monthly_energy_balance", load_analysis_sql.MONTHLY_ENERGY_BALANCE_SQL, ["area", "month"])])
def test_job_matches_sql(spark, request, folder, name, sql, keys):
    root = request.getfixturevalue(folder)
    assert_same_rows(rows_of(getattr(jobs, name)(spark, root)), duckdb_result(sql, root), keys)


def energy(spark, rows):
    return spark.createDataFrame(rows, "area string, timestamp timestamp, load_mw double, solar_mw double, wind_mw double")


def dense_effects(frame, factors):
    """Least squares with a column per month and hour."""
    groups = pd.get_dummies(frame.timestamp.dt.month * 100 + frame.timestamp.dt.hour).to_numpy(dtype=float)
    x = np.column_stack([frame[factors].to_numpy(dtype=float), groups])
    return np.linalg.lstsq(x, frame.load_mw.to_numpy(), rcond=None)[0][:len(factors)]


def test_driver_effects_equal_a_dense_solution(spark):
    # A made-up series whose load follows temperature, weekends and holidays.
    rng = np.random.default_rng(4)
    hours = pd.Series(pd.date_range("2018-01-01", "2018-03-20 23:00", freq="h"))
    frame = pd.DataFrame({"timestamp": hours, "temp_c": rng.normal(5, 8, len(hours)), "is_weekend": (hours.dt.weekday >= 5).astype(int),
                          "is_holiday": (hours.dt.day % 9 == 0).astype(int)})
    frame["load_mw"] = (5000 + 300 * hours.dt.month + 40 * hours.dt.hour - 20 * frame.temp_c - 500 * frame.is_weekend
                        - 300 * frame.is_holiday + rng.normal(0, 30, len(hours)))
    no_holidays, alike = frame.assign(is_holiday=0), frame.assign(is_holiday=frame.is_weekend)
    # A temperature that depends on the month and hour alone says nothing beyond them.
    constant = frame.assign(temp_c=hours.dt.month * 0.1 + hours.dt.hour)
    odd = pd.DataFrame({"timestamp": hours[:4], "temp_c": [1.0, np.inf, 2.0, 3.0], "load_mw": [1.0, 2.0, np.nan, np.inf],
                        "is_weekend": 0, "is_holiday": 0})
    tables = {"full": frame, "no holidays": no_holidays, "alike": alike, "constant": constant, "odd": odd,
              "shifted": frame.assign(load_mw=frame.load_mw * 2 + 10_000)}
    df = spark.createDataFrame(pd.concat([t.assign(area=a) for a, t in tables.items()]))
    rows = load_analysis.load_driver_effects(df).collect()
    got = {(r.area, r.factor): r.effect_mw for r in rows}
    factors = load_analysis.LOAD_FACTORS
    assert len(rows) == 3 * len(tables) and {r.n_hours for r in rows if r.area != "odd"} == {len(hours)}
    assert [got["full", f] for f in factors] == pytest.approx(dense_effects(frame, factors), rel=1e-8)
    assert [got["shifted", f] for f in factors] == pytest.approx([2 * got["full", f] for f in factors], rel=1e-8)
    assert [got["no holidays", f] for f in factors[:2]] == pytest.approx(dense_effects(frame, factors[:2]), rel=1e-8)
    assert [got["constant", f] for f in factors[1:]] == pytest.approx(dense_effects(frame, factors[1:]), rel=1e-8)
    missing = {key for key, effect in got.items() if effect is None}
    assert missing == {("no holidays", "is_holiday"), ("constant", "temp_c"), *[(a, f) for a in ("alike", "odd") for f in factors]}
    assert {r.n_hours for r in rows if r.area == "odd"} == {1}


def test_effects_of_the_given_tables(spark, sf):
    table = jobs.build_feature_table(spark, sf)
    frame = table.filter("area = 'Q00Z'").toPandas()
    frame = frame[np.isfinite(frame.load_mw) & np.isfinite(frame.temp_c) & frame.is_weekend.notna() & frame.is_holiday.notna()]
    got = {r.factor: r for r in load_analysis.load_driver_effects(table).filter("area = 'Q00Z'").collect()}
    assert got["temp_c"].n_hours == len(frame)
    varying = [f for f in load_analysis.LOAD_FACTORS if got[f].effect_mw is not None]
    assert varying and [got[f].effect_mw for f in varying] == pytest.approx(dense_effects(frame, varying), rel=1e-6)


def test_unusual_hours_keep_limits_and_shifts(spark):
    days = [dt.datetime(2018, 1, d, 5) for d in (1, 2, 3, 4, 5, 8, 9, 10, 11)]
    loads = [10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 16.0, 17.0, 100.0]  # quartiles 12 and 16: limits 0 and 28
    rows = [("A", d, x, None, None) for d, x in zip(days, loads)]
    rows += [("A", dt.datetime(2018, 1, 6, 5), 1e6, None, None)]  # alone on a weekend
    got = load_analysis.unusual_load_hours(energy(spark, rows)).collect()
    assert [(r.timestamp, r.lower_mw, r.upper_mw) for r in got] == [(days[-1], 0.0, 28.0)]
    rows[8] = ("A", days[8], 28.0, None, None)
    assert load_analysis.unusual_load_hours(energy(spark, rows)).count() == 0
    df = energy(spark, rows[:8] + [("A", days[8], 29.0, None, None)])
    assert load_analysis.unusual_load_hours(df.withColumn("load_mw", F.col("load_mw") + 512)).count() == 1


def test_months_follow_the_local_clock(spark):
    areas = spark.createDataFrame([("A", "Europe/Vienna"), ("I", "Asia/Kolkata"), ("none", "UTC")], "area string, time_zone string")
    inf = float("inf")
    rows = [("A", dt.datetime(2019, 2, 28, 23), 5.0, 1.0, 1.0), ("A", dt.datetime(2019, 3, 1, 0), 5.0, inf, 2.0),
            ("A", dt.datetime(2019, 3, 1, 0, 30), 9.0, 1.0, 1.0), ("A", dt.datetime(2019, 10, 5), None, -1.0, None),
            ("A", dt.datetime(2018, 12, 31, 23), 0.0, 1.0, 1.0), ("I", dt.datetime(2019, 2, 28, 19), 1.0, 0.0, 0.5),
            ("other", dt.datetime(2019, 1, 1), 1.0, 1.0, 1.0)]
    got = {(r.area, str(r.month)): r for r in load_analysis.monthly_energy_balance(energy(spark, rows), areas).collect()}
    assert set(got) == {("A", "2019-03-01"), ("A", "2019-10-01"), ("A", "2019-01-01"), ("I", "2019-03-01")}
    march, october = got["A", "2019-03-01"], got["A", "2019-10-01"]
    assert (march.hours_in_month, october.hours_in_month, got["I", "2019-03-01"].hours_in_month) == (743, 745, 744)
    assert (march.n_hours, march.load_mwh, march.solar_mwh, march.wind_mwh, march.renewable_share) == (2, 10.0, 1.0, 3.0, 0.4)
    assert march.peak_time == dt.datetime(2019, 2, 28, 23)
    assert (october.n_hours, october.load_mwh, october.solar_mwh, october.renewable_share, october.peak_time) == (0, None, -1.0, None, None)
    assert got["A", "2019-01-01"].renewable_share is None
