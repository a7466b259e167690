import datetime as dt
import os

import numpy as np
import pytest

from gridcast import jobs
from gridcast.__main__ import main
from gridcast.plans import load_analysis_sql, load_series
from tests.compare import assert_same_rows, duckdb_result, rows_of


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_series_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = rows_of(jobs.complete_load_series(spark, root))
    assert {r["origin"] for r in got} == {"measured", "recovered", "estimated"}
    assert_same_rows(got, duckdb_result(load_analysis_sql.COMPLETE_LOAD_SERIES_SQL, root), ["area", "timestamp"])


def test_origins(spark):
    # Made-up lines: a revised hour, a time only in the local column, a naive local time, and a gap of two hours.
    lines = [(1, "2019-01-01T00:00:00Z", None, -5.0), (2, "2019-01-01T00:00:00Z", None, 10.0), (3, "x", "2019-01-01T02:00:00+0100", 16.0),
             (4, "x", "2019-01-01 03:00:00", 99.0), (5, "2019-01-01 04:00:00", None, 40.0), (6, "2019-01-01T04:00:00Z", None, 41.0),
             (7, "2019-01-01T05:00:00Z", None, float("nan")), (8, "2019-01-01T01:30:00Z", None, 7.0)]
    raw = spark.createDataFrame([("A", *line) for line in lines],
                                "area string, line_no long, utc_timestamp string, cet_cest_timestamp string, load_actual_entsoe_transparency double")
    got = sorted((r.timestamp.hour, r.load_mw, r.origin, r.gap_hours) for r in load_series.complete_load_series(raw).collect())
    assert got == [(0, 10.0, "recovered", 0), (1, 16.0, "recovered", 0), (2, 24.0, "estimated", 2), (3, 32.0, "estimated", 2),
                   (4, 40.0, "measured", 0)]


def test_every_day_is_nearest_to_its_own_cluster():
    rng = np.random.default_rng(6)
    for n, distinct in ((200, 200), (50, 3), (1, 1), (9, 4)):
        shapes = rng.random((distinct, 24))[np.arange(n) % distinct]
        groups, centres = load_series.grouped_shapes(shapes, 4)
        assert set(groups) == set(range(min(4, distinct))) and len(centres) == min(4, distinct)
        assert np.allclose(centres, [shapes[groups == c].mean(axis=0) for c in range(len(centres))])
        gaps = np.sqrt(((shapes[:, None] - centres) ** 2).sum(axis=2))
        assert (gaps[np.arange(n), groups] <= gaps.min(axis=1) + 1e-6).all()


def test_typical_days_of_the_given_tables(spark, sf, tmp_path):
    main(["run", "typical_load_days", "--input", sf, "--output", str(tmp_path)])
    days, shapes = (spark.read.parquet(os.path.join(tmp_path, name)).toPandas() for name in ("days", "shapes"))
    sizes = days.groupby(["area", "cluster"]).size().unstack()
    assert (sizes.fillna(0).diff(axis=1).iloc[:, 1:] <= 0).all().all() and sizes[1].notna().all()
    assert (shapes.groupby(["area", "cluster"]).size() == 24).all()
    assert shapes.groupby(["area", "cluster"]).relative_load.mean().to_numpy() == pytest.approx(1)
    assert len(days) == jobs.typical_load_days(spark, sf).count() and dt.date(2019, 1, 2) in set(days.date)
