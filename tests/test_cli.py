import glob
import os

import pandas as pd

from gridcast.__main__ import job_names, main


def test_job_list_has_the_jobs():
    names = job_names()
    assert "prepare_energy" in names and "forecast_load" in names and "profile_weather" in names


def test_prepare_energy_writes_parquet_and_iso_csv(spark, data_root, tmp_path):
    out = str(tmp_path / "energy")
    assert main(["run", "prepare_energy", "--input", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    parquet = spark.read.parquet(f"{out}/parquet")
    csv_files = glob.glob(f"{out}/csv/*.csv")
    text = pd.concat(pd.read_csv(f) for f in csv_files)
    assert len(text) == parquet.count()
    assert text.timestamp.str.match(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$").all()


def test_payloads_write_monthly_station_files(data_root, tmp_path):
    out = str(tmp_path / "weather")
    main(["run", "ingest_weather_payloads", "--input", os.path.join(data_root, "sf0.001"), "--output", out])
    files = glob.glob(f"{out}/*/*.csv")
    assert files
    for f in files:
        city = os.path.basename(os.path.dirname(f))
        assert os.path.basename(f).startswith(city + "_") and len(pd.read_csv(f)) > 0


def test_places_written_as_utf8_json(spark, data_root, tmp_path):
    out = str(tmp_path / "places")
    main(["run", "publish_places", "--input", os.path.join(data_root, "sf0.001"), "--output", out])
    back = spark.read.json(out)
    assert set(back.columns) == {"area", "station", "latitude", "longitude"} and back.count() > 0


def test_strict_inventory_names_missing_stations(data_root, tmp_path):
    import pytest
    with pytest.raises(FileNotFoundError, match="expected stations without weather files"):
        main(["run", "weather_file_inventory", "--strict", "--input", os.path.join(data_root, "sf0.01"),
              "--output", str(tmp_path / "inv")])
