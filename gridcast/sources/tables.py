"""Raw input tables: declared schemas, loading and column checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw inputs (Spark DDL). Every value column may be null.
MARKET_AREAS_SCHEMA = ("area string, country string, time_zone string, name string, "
                       "stations array<string>")
ENERGY_RAW_SCHEMA = ("area string, line_no bigint, utc_timestamp string, cet_cest_timestamp string, "
                     "load_actual_entsoe_transparency double, load_forecast_entsoe_transparency double, "
                     "price_day_ahead double, solar_generation_actual double, "
                     "wind_onshore_generation_actual double")
WEATHER_MEASURES = ["temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun", "coco"]
WEATHER_RAW_SCHEMA = ("source_file string, line_no bigint, time string, "
                      + ", ".join(f"{m} double" for m in WEATHER_MEASURES))
WEATHER_PAYLOADS_SCHEMA = ("city string, chunk_start string, chunk_end string, fetched_at timestamp, "
                           "body string")
PLACE_DOCS_SCHEMA = "area string, body string"
HOLIDAY_PAGES_SCHEMA = "page_url string, country string, year int, html string"
DAY_LENGTHS_SCHEMA = "country string, month_index int, month string, day_length string"

ENERGY_MEASURES = ["load_actual_entsoe_transparency", "load_forecast_entsoe_transparency",
                   "price_day_ahead", "solar_generation_actual", "wind_onshore_generation_actual"]

TABLE_NAMES = ["market_areas", "energy_raw", "weather_raw", "weather_payloads", "place_docs",
               "holiday_pages", "day_lengths"]


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; the message names all of them."""


def require_columns(df: DataFrame, names, what: str = "input") -> DataFrame:
    """Fail naming every missing column; runs no Spark job."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """Parquet folders partitioned by key values (``area=Q00A/``), keeping the values as text.

    Partition type inference would turn codes such as ``0012`` into numbers;
    it is switched off while the folder is listed (the partition schema is
    fixed when the DataFrame is created).
    """
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    old = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        return spark.read.parquet(path)
    finally:
        spark.conf.set(key, old)
