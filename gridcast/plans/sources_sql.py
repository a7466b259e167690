"""DuckDB SQL stating what the geocoding and weather-payload jobs return, over the raw tables as views."""

_MEASURES = ["temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun", "coco"]

PUBLISH_PLACES_SQL = """
SELECT area, e.key AS station, round_even(e.value.latitude, 6) AS latitude,
       round_even(e.value.longitude, 6) AS longitude
FROM (SELECT area, unnest(map_entries(TRY_CAST(CAST(body AS JSON)
        AS MAP(VARCHAR, STRUCT(latitude DOUBLE, longitude DOUBLE))))) AS e
      FROM place_docs WHERE json_valid(body) AND json_type(body) = 'OBJECT')
"""

_NAIVE = ("CASE WHEN regexp_full_match(e.time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
          "THEN try_strptime(e.time, '%Y-%m-%d %H:%M:%S') END")

INGEST_WEATHER_PAYLOADS_SQL = f"""
SELECT city, e.time AS time, CAST(year({_NAIVE}) AS INTEGER) AS year, CAST(month({_NAIVE}) AS INTEGER) AS month,
       {", ".join(f"e.{m} AS {m}" for m in _MEASURES)}
FROM (SELECT city, unnest(TRY_CAST(json_extract(body, '$.data') AS
        STRUCT(time VARCHAR, {", ".join(f"{m} DOUBLE" for m in _MEASURES)})[])) AS e
      FROM weather_payloads WHERE json_valid(body))
"""
