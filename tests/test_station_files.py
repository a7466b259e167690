import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast.sources.station_files import read_station_files
from gridcast.sources.tables import WEATHER_MEASURES, MissingColumnsError


def test_round_trip_binds_by_name(spark, data_root, tmp_path):
    raw = pd.read_parquet(f"{data_root}/sf0.001/weather_raw.parquet")
    files = sorted(raw.source_file.unique())[:6]
    for i, f in enumerate(files):
        part = raw[raw.source_file == f].sort_values("line_no")
        cols = ["time"] + WEATHER_MEASURES
        if i == 0:
            cols = list(reversed(cols))  # a file with its columns in another order
        path = tmp_path / f
        path.parent.mkdir(parents=True, exist_ok=True)
        part[cols].to_csv(path, index=False)
    got = read_station_files(spark, f"{tmp_path}/raw/weather/*/*/*.csv")
    got = got.withColumn("source_file", F.regexp_extract("source_file", r"(raw/weather/.*)$", 1))
    expected = spark.createDataFrame(raw[raw.source_file.isin(files)]).select(got.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_missing_column_is_named(spark, tmp_path):
    folder = tmp_path / "d" / "x"
    folder.mkdir(parents=True)
    (folder / "x_2019_01.csv").write_text("time,temp\n2019-01-01 00:00:00,1.0\n")
    with pytest.raises(MissingColumnsError, match="x_2019_01.csv.*rhum"):
        read_station_files(spark, f"{tmp_path}/d/*/*.csv")


def test_no_file_is_left_out(spark, tmp_path):
    folder = tmp_path / "d" / "x"
    folder.mkdir(parents=True)
    header = "time,temp,rhum,prcp,wspd,pres"
    quoted = ",".join(f'"{c}"' for c in header.split(","))
    (folder / "x_2019_01.csv").write_text(f"{quoted}\n2019-01-01 00:00:00,1.0,,,,\n")
    assert [(r.line_no, r.time, r.temp) for r in read_station_files(spark, f"{tmp_path}/d/*/*.csv").collect()] == [
        (1, "2019-01-01 00:00:00", 1.0)]
    (folder / "x_2019_02.csv").write_text(header.replace("time", "datum") + "\n2019-02-01 00:00:00,1.0,,,,\n")
    with pytest.raises(MissingColumnsError, match="x_2019_02.csv.*time"):
        read_station_files(spark, f"{tmp_path}/d/*/*.csv")
