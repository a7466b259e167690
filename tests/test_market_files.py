import datetime as dt
import math
import re

import pytest

from gridcast.sources import market_files
from gridcast.sources.tables import MissingColumnsError

LOAD, SOLAR, WIND = market_files.AREA_COLUMNS


def test_areas_come_from_the_header(spark, tmp_path):
    # A made-up file: areas with '_', a comma, and names that differ only in case; columns in no order.
    header = [f"q1{SOLAR}", "other", f"Q1{LOAD}", "utc_timestamp", f'"a,b_c{LOAD}"', f"q1{WIND}", f"Q1{SOLAR}", f"q1{LOAD}",
              f'"a,b_c{SOLAR}"', f'"a,b_c{WIND}"', f"Q1{WIND}", "Q1_load_forecast_entsoe_transparency"]
    lines = ["1,x,10,2019-01-01T00:00:00Z,,2,-11,3,,,Infinity,9", ",,,2019-01-01T01:00:00Z,7.25,,,,n/a,,,9", "1,,1,bad,1,1,1,1,1,1,1,1"]
    (tmp_path / "market.csv").write_text("\n".join([",".join(header), *lines]))
    got = {(r.area, r.timestamp): tuple(r[2:]) for r in market_files.read_market_file(spark, str(tmp_path / "market.csv")).collect()}
    first, second = dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 1, 1)
    assert got == {("q1", first): (3, 1, 2), ("Q1", first): (10, -11, math.inf), ("a,b_c", second): (7.25, None, None)}


def test_every_missing_column_is_named(spark, tmp_path):
    (tmp_path / "market.csv").write_text(f"A{LOAD},B{WIND},B{SOLAR}\n1,2,3\n")
    with pytest.raises(MissingColumnsError) as error:
        market_files.read_market_file(spark, str(tmp_path / "market.csv"))
    assert all(name in str(error.value) for name in ("utc_timestamp", f"A{SOLAR}", f"A{WIND}", f"B{LOAD}"))
    assert f"B{WIND}" not in str(error.value)
    with pytest.raises(MissingColumnsError, match="no area"):
        market_files.area_positions(["utc_timestamp", "x"])


def test_rows_of_an_area_do_not_carry_the_whole_line(spark, tmp_path):
    """Work grows with the cells of the file, not with areas times cells."""
    areas = [f"A{i}" for i in range(300)]
    (tmp_path / "market.csv").write_text("\n".join([
        ",".join(["utc_timestamp", *(a + end for a in areas for end in market_files.AREA_COLUMNS)]),
        ",".join(["2019-01-01T00:00:00Z", *map(str, range(900))])]))
    got = market_files.read_market_file(spark, str(tmp_path / "market.csv"))
    assert {r.area: tuple(r[2:]) for r in got.collect()} == {a: (3 * i, 3 * i + 1, 3 * i + 2) for i, a in enumerate(areas)}
    carried = re.findall(r"Generate .*?\), \[([^\[\]]*)\], (?:true|false), \[", got._jdf.queryExecution().executedPlan().toString())
    assert [re.sub(r"#\d+", "", names) for names in carried] == ["_0"]  # the line's time
