"""Wide market files: one line per hour, a group of columns per area."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.times import parse_utc
from gridcast.sources.tables import MissingColumnsError

TIME_COLUMN = "utc_timestamp"
# Endings of an area's columns, and what they become.
AREA_COLUMNS = {"_load_actual_entsoe_transparency": "load_mw", "_solar_generation_actual": "solar_mw",
                "_wind_onshore_generation_actual": "wind_mw"}


def area_positions(header: list[str]) -> dict[str, list[int]]:
    """Positions of each area's load, solar and wind column; an area is what comes before one of the endings.

    Fails naming every column that is missing: the time, and any of the three for an area that has another of them.
    """
    at = {name: i for i, name in reversed(list(enumerate(header)))}
    areas = dict.fromkeys(name.removesuffix(end) for name in header for end in AREA_COLUMNS if name.endswith(end))
    wanted = [TIME_COLUMN, *(area + end for area in areas for end in AREA_COLUMNS)]
    if missing := [name for name in wanted if name not in at]:
        raise MissingColumnsError(f"the market file is missing columns: {', '.join(missing)}")
    if not areas:
        raise MissingColumnsError(f"the market file has no area: no column ends in {' or '.join(AREA_COLUMNS)}")
    return {area: [at[area + end] for end in AREA_COLUMNS] for area in areas}


def read_market_file(spark: SparkSession, path: str) -> DataFrame:
    """The long load table of all areas in a wide CSV file, or in a folder of files with one header.

    Columns are read by position, as names that differ only in case are different areas but the same column to Spark.
    Lines become one array of cells, from which each area takes its three, so the plan doesn't grow with the areas,
    and only those three go on in the area's row.
    Empty and unreadable cells are null; an area has no row where all three are.
    """
    header = [name or "" for name in spark.read.csv(path).first() or []]
    positions = area_positions(header)
    lines = spark.read.csv(path, header=True, schema=", ".join(f"_{i} string" for i in range(len(header))))
    areas = json.dumps([{"area": area, "at": at} for area, at in positions.items()])
    layout = F.from_json(F.lit(areas), "array<struct<area: string, at: array<int>>>")

    def by_area(cells: Column) -> Column:
        return F.transform(layout, lambda area: F.struct(area["area"].alias("area"), *(
            F.get(cells, F.get(area["at"], F.lit(i))).try_cast("double").alias(name) for i, name in enumerate(AREA_COLUMNS.values()))))

    # As the one element of an outer array, a line's cells are put together once and not again for each area.
    found = lines.select(parse_utc(f"_{header.index(TIME_COLUMN)}").alias("timestamp"),
                         F.inline(F.get(F.transform(F.array(F.array(*lines.columns)), by_area), F.lit(0))))
    long = found.filter(F.col("timestamp").isNotNull()).select("area", "timestamp", *AREA_COLUMNS.values())
    return long.dropna("all", subset=list(AREA_COLUMNS.values()))
