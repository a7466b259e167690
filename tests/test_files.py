import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridcast.session import qualified
from gridcast.sources import files, sinks


def test_file_inventory_lists_only_paths(spark, tmp_path):
    for city, n in [("graz", 2), ("st_poelten", 1)]:
        folder = tmp_path / "d0" / city
        folder.mkdir(parents=True)
        for i in range(n):
            (folder / f"{city}_2019_{i + 1:02d}.csv").write_text("time\n")
    expected = spark.createDataFrame([("Graz",), ("st_poelten",), ("linz",)], "station string")
    got = {r.station: r.n_files for r in files.station_file_inventory(
        spark, f"{tmp_path}/*/*/*.csv", expected).collect()}
    assert got == {"graz": 2, "st_poelten": 1, "linz": 0}
    with pytest.raises(FileNotFoundError, match="linz"):
        files.station_file_inventory(spark, f"{tmp_path}/*/*/*.csv", expected, strict=True)


def test_series_times_are_cut_to_microseconds(spark, tmp_path):
    instants = [-1, 0, 1546300800000000, 1546304400000001, 4102444800000000]
    stored = {"ns": pa.array([1000 * t + 999 for t in instants], pa.timestamp("ns")), "utc": pa.array([1000 * t + 999 for t in instants], pa.timestamp("ns", "UTC")),
              "number": pa.array([1000 * t + 999 for t in instants]), "us": pa.array(instants, pa.timestamp("us", "UTC"))}
    for name, times in stored.items():
        pq.write_table(pa.table({"area": list("abcde"), "_time": times, "load_mw": [1.0, None, 2.0, 3.0, 4.0]}), tmp_path / name)
        df = files.read_parquet_series(spark, str(tmp_path / name), required=("load_mw",))
        assert df.columns == ["area", "timestamp", "load_mw"]
        assert [r.t for r in df.orderBy("area").selectExpr("unix_micros(timestamp) t").collect()] == instants


def test_series_columns(spark, tmp_path):
    time = pa.array([0], pa.timestamp("us", "UTC"))
    pq.write_table(pa.table({"_time": [5], "timestamp": time, "temp": [1.0]}), tmp_path / "both")
    assert files.read_parquet_series(spark, str(tmp_path / "both")).columns == ["_time", "timestamp", "temp"]
    with pytest.raises(ValueError, match="load_mw"):
        files.read_parquet_series(spark, str(tmp_path / "both"), required=("load_mw",))
    pq.write_table(pa.table({"time": time, "temp": [1.0]}), tmp_path / "none")
    with pytest.raises(ValueError, match="only time, temp"):
        files.read_parquet_series(spark, str(tmp_path / "none"))


def test_places_round_trip(spark, tmp_path):
    # A made-up geocoding result file.
    doc = {"wien": {"latitude": 48.2082, "longitude": 16.3738}, "st_pölten": {"latitude": 48.2, "longitude": 15.6}}
    (tmp_path / "places.json").write_text(json.dumps(doc, indent=2, ensure_ascii=True))
    places = files.read_places(spark, str(tmp_path / "places.json"))
    sinks.write_json(places, str(tmp_path / "out"))
    back = files.read_places(spark, str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, places.collect()))
    assert {r.station for r in back.collect()} == {"wien", "st_pölten"}


def test_paths_without_a_scheme_follow_the_default_file_system(spark, tmp_path):
    assert qualified(spark, str(tmp_path)) == f"file://{tmp_path}"
    assert qualified(spark, f"file:{tmp_path}") == f"file://{tmp_path}"
    before = spark.conf.get("fs.defaultFS", None)
    spark.conf.set("fs.defaultFS", "viewfs://shared/")
    try:
        with pytest.raises(Exception, match="(?i)viewfs|mount"):  # it goes to the default file system, which isn't there
            qualified(spark, "/data")
    finally:
        spark.conf.unset("fs.defaultFS") if before is None else spark.conf.set("fs.defaultFS", before)
