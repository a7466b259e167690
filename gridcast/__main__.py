"""Command line: run a named job over a folder of raw tables and write its outputs.

    python -m gridcast run prepare_energy --input /data/raw --output /data/out/energy
    python -m gridcast list

Each job writes the formats its consumers need (see ``OUTPUTS``); other jobs
write Parquet. Forecasting jobs also keep the fitted trees per area.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from gridcast import jobs
from gridcast.session import get_session
from gridcast.sources import sinks

# Outputs per job: (format, partition columns). The default is Parquet.
OUTPUTS = {
    "prepare_energy": [("parquet", None), ("csv", None)],
    "prepare_station_weather": [("parquet", ["city"])],
    "merge_weather_sources": [("parquet", ["city"])],
    "regional_weather": [("csv", None)],
    "build_calendar": [("csv", None)],
    "prepare_holidays": [("csv", None)],
    "build_sun_table": [("csv", None)],
    "build_feature_table": [("csv", None), ("parquet", None)],
    "build_station_feature_table": [("csv", None), ("parquet", None)],
    "publish_places": [("json", None)],
    "publish_points": [("points", None)],
}


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and list(inspect.signature(f).parameters)[:2] == ["spark", "root"])


def run(name: str, root: str, output: str, strict: bool = False, station_files: str | None = None) -> None:
    from gridcast.plans import features, forecast, load_series, payloads, weather
    spark = get_session(f"gridcast-{name}")
    if name == "prepare_station_weather" and station_files:
        from gridcast.sources.station_files import read_station_files
        panel = weather.prepare_station_weather(read_station_files(spark, station_files))
        sinks.write_parquet(panel, output, ["city"])
        return
    if name == "weather_file_inventory" and strict:
        weather.check_station_files(jobs.weather_file_inventory(spark, root))
    if name == "ingest_weather_payloads":
        rows = jobs.ingest_weather_payloads(spark, root)
        payloads.write_monthly_station_csv(rows, output).write.format("noop").mode("overwrite").save()
    if name in ("ingest_weather_payloads", "merge_weather_sources"):
        bad = payloads.unusable_payloads(jobs._t(spark, root).weather_payloads).first()
        print(f"unusable payload bodies: {bad.n_unusable}")
    if name == "ingest_weather_payloads":
        return
    if name == "compare_feature_sets":
        sinks.write_parquet(jobs.compare_with_provider(spark, root), output)
        return
    if name == "typical_load_days":
        days = load_series.typical_load_days(jobs.complete_load_series(spark, root), jobs._t(spark, root).market_areas)
        sinks.write_parquet(days, f"{output}/days")
        sinks.write_parquet(load_series.typical_shapes(spark.read.parquet(f"{output}/days")), f"{output}/shapes")
        return
    if name in ("forecast_load", "forecast_load_per_station"):
        stations = name == "forecast_load_per_station"
        fitted = (jobs.fitted_station_forecasters if stations else jobs.fitted_forecasters)(spark, root)
        sinks.write_parquet(fitted, f"{output}/models")
        sinks.write_parquet(forecast.metrics(fitted), f"{output}/metrics")
        sinks.write_parquet(forecast.forecasts(fitted), f"{output}/predictions", ["area"])
        sinks.write_parquet(forecast.ranked_importances(fitted, 30 if stations else None), f"{output}/importances")
        return
    df = getattr(jobs, name)(spark, root)
    outputs = OUTPUTS.get(name, [("parquet", None)])
    if len(outputs) > 1:  # compute the table once; its other forms are made from the stored one
        sinks.write_parquet(df, f"{output}/parquet", dict(outputs)["parquet"])
        df = spark.read.parquet(f"{output}/parquet")
        outputs = [o for o in outputs if o[0] != "parquet"]
    for fmt, by in outputs:
        target = output if len(OUTPUTS.get(name, [])) < 2 else f"{output}/{fmt}"
        if fmt == "parquet":
            sinks.write_parquet(df, target, by)
        elif fmt == "csv":
            sinks.write_csv(df, target, by)
        elif fmt == "json":
            sinks.write_json(df, target)
        elif fmt == "points":
            features.write_points(df, target)
    if name in ("build_feature_table", "build_station_feature_table"):
        sinks.write_parquet(features.table_coverage(df), f"{output}/coverage")
    if name == "build_station_feature_table":
        gaps = features.top_missing_feature_columns(df, jobs._t(spark, root).market_areas)
        sinks.write_parquet(gaps, f"{output}/missing")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gridcast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    r = sub.add_parser("run")
    r.add_argument("job")
    r.add_argument("--input", required=True)
    r.add_argument("--output", required=True)
    r.add_argument("--strict", action="store_true", help="fail on expected stations without files")
    r.add_argument("--station-files", help="glob of monthly station CSV files to read instead of weather_raw")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    run(args.job, args.input, args.output, strict=args.strict, station_files=args.station_files)
    return 0


if __name__ == "__main__":
    sys.exit(main())
