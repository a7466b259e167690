"""Holiday jobs: extract holidays from stored pages, hourly calendar flags, holiday profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.stats import DESCRIBE_STATS, describe_aggs, describe_columns
from gridcast.functions.times import german_weekday_name, utc_date, utc_weekday
from gridcast.sources.html_tables import cell_text, first_table_with_class, row_cells, tbody_rows
from gridcast.sources.tables import require_columns

# Name given to a holiday row whose name cell is empty.
UNKNOWN_NAME = "Unbekannt"
HOLIDAY_COLUMNS = ["country", "page_year", "holiday_name", "date_raw", "date", "weekday", "year", "month", "day"]


def prepare_holidays(pages: DataFrame, css_class: str = "table") -> DataFrame:
    """One row per holiday table row with exactly four cells and a non-empty date cell.

    Fails (when the job runs) naming any page without a table of that class.
    """
    require_columns(pages, ["country", "year", "html"], "holiday_pages")
    url = F.col("page_url") if "page_url" in pages.columns else F.lit("?")
    table = first_table_with_class("html", css_class)
    found = pages.select("country", F.col("year").alias("page_year"), url.alias("_url"), table.alias("_table"))
    checked = found.filter(F.when(F.col("_table").isNull(), F.raise_error(
        F.concat(F.lit(f"holiday page has no table with class '{css_class}': "), F.col("_url"))))
        .otherwise(F.lit(True)))
    rows = checked.select("country", "page_year", F.explode(tbody_rows("_table")).alias("_row"))
    cells = rows.select("country", "page_year", row_cells("_row").alias("_cells")).filter(F.size("_cells") == 4)
    texts = cells.select("country", "page_year", cell_text(F.get("_cells", 0)).alias("_name"),
                         cell_text(F.get("_cells", 1)).alias("date_raw")).filter(F.col("date_raw") != "")
    date_text = F.regexp_extract("date_raw", r"(\d{2}\.\d{2}\.\d{4})", 1)
    date = F.try_to_date(F.nullif(date_text, F.lit("")), "dd.MM.yyyy")
    has_parens = F.col("date_raw").rlike(r"\([^)]*\)")
    out = texts.select(
        "country", F.col("page_year").cast("int"),
        F.when(F.col("_name") == "", F.lit(UNKNOWN_NAME)).otherwise(F.col("_name")).alias("holiday_name"),
        "date_raw", date.alias("date"),
        F.when(has_parens, F.regexp_extract("date_raw", r"\(([^)]*)\)", 1)).alias("weekday"))
    return out.select(*HOLIDAY_COLUMNS[:6], F.year("date").alias("year"), F.month("date").alias("month"),
                      F.dayofmonth("date").alias("day"))


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates per country with the count and sorted distinct names listed on each."""
    return (holidays.filter(F.col("date").isNotNull()).groupBy("country", "date")
            .agg(F.count(F.lit(1)).alias("n_names"),
                 F.array_sort(F.collect_set("holiday_name")).alias("names")))


def build_calendar(pages: DataFrame, holidays: DataFrame, start_date: str = "2015-01-01",
                   end_date: str = "2019-12-31") -> DataFrame:
    """Hourly weekday, weekend and holiday flags per country over the period.

    Built per day (join with the small holiday-date set) and only then
    expanded to 24 hours, so the join touches 24 times fewer rows.
    """
    countries = pages.select("country").distinct()
    days = countries.select("country", F.explode(F.sequence(F.lit(start_date).cast("date"),
                                                            F.lit(end_date).cast("date"))).alias("date"))
    hol = holidays.filter(F.col("date").isNotNull()).select("country", "date", F.lit(1).alias("_h")).distinct()
    flagged = days.join(hol, ["country", "date"], "left")
    hours = flagged.select("country", "date", F.coalesce("_h", F.lit(0)).alias("is_holiday"),
                           F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_hour"))
    ts = F.timestamp_seconds(F.unix_date("date").cast("long") * 86400 + F.col("_hour") * 3600)
    wd = F.weekday("date")
    return hours.select("country", ts.alias("timestamp"), wd.cast("int").alias("weekday"),
                        wd.isin(5, 6).cast("int").alias("is_weekend"), F.col("is_holiday").cast("int"))


def calendar_flags(df: DataFrame, country_col: str, pages: DataFrame, holidays: DataFrame,
                   start: str | None = None, end: str | None = None) -> DataFrame:
    """Add weekday, is_weekend, is_holiday to hourly rows, equal to a left join with the calendar.

    Rows whose country has no holiday pages get nulls, as a missing calendar
    row would. Only the small per-country holiday-date set is joined; the
    weekday flags are computed from the timestamp itself. ``start``/``end``
    bound the calendar's period when rows may lie outside it.
    """
    from gridcast.operators.clean import in_period
    countries = pages.select(F.col("country").alias(country_col)).distinct().withColumn("_cal", F.lit(True))
    hol = (holidays.filter(F.col("date").isNotNull())
           .select(F.col("country").alias(country_col), F.col("date").alias("_date"), F.lit(1).alias("_h"))
           .distinct())
    with_date = df.withColumn("_date", utc_date("timestamp"))
    joined = with_date.join(countries, country_col, "left").join(hol, [country_col, "_date"], "left")
    covered = F.col("_cal").isNotNull()
    if start and end:
        covered = covered & in_period("timestamp", start, end)
    wd = utc_weekday("timestamp")
    return (joined.withColumn("weekday", F.when(covered, wd.cast("int")))
            .withColumn("is_weekend", F.when(covered, wd.isin(5, 6).cast("int")))
            .withColumn("is_holiday", F.when(covered, F.coalesce("_h", F.lit(0)).cast("int")))
            .drop("_date", "_cal", "_h"))


def holidays_per_year(holidays: DataFrame) -> DataFrame:
    """Holiday rows per country and page year (null dates and repeats included)."""
    return (holidays.groupBy("country", "page_year").agg(F.count(F.lit(1)).alias("n_holidays"))
            .select("country", "page_year", F.col("n_holidays").cast("long")))


def holidays_per_year_stats(holidays: DataFrame) -> DataFrame:
    """Statistics per country of the yearly holiday counts."""
    per_year = holidays_per_year(holidays)
    wide = per_year.groupBy("country").agg(*describe_aggs(F.col("n_holidays").cast("double"), "s_"))
    cols = describe_columns("s_")
    return wide.select("country", cols[0].alias("n_years"), *cols[1:])


def holiday_name_counts(holidays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest names per country; ties by name in binary order."""
    counts = holidays.groupBy("country", "holiday_name").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("country").orderBy(F.desc("n"), "holiday_name"))
    return (counts.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("country", F.col("rank").cast("int"), "holiday_name", F.col("n").cast("long")))


def holiday_weekday_mismatches(holidays: DataFrame) -> DataFrame:
    """Rows whose stated weekday is not the German weekday of the date (a null side mismatches)."""
    computed = german_weekday_name("date")
    same = F.coalesce(F.col("weekday") == computed, F.lit(False))
    return (holidays.groupBy("country")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(~same).alias("n_mismatches"),
                 F.count_if(F.col("date").isNull()).alias("n_null_dates"))
            .select("country", *[F.col(c).cast("long") for c in ["n_rows", "n_mismatches", "n_null_dates"]]))


def profile_holidays(holidays: DataFrame) -> DataFrame:
    """One long quality and distribution report per country on the extracted holidays."""
    null = F.lit(None).cast("string")

    def long(df, section, column_a, statistic, value):
        return df.select(F.col("country").alias("scope"), F.lit(section).alias("section"),
                         column_a.cast("string").alias("column_a"), null.alias("column_b"),
                         (F.lit(statistic) if isinstance(statistic, str) else statistic).alias("statistic"),
                         value.cast("double").alias("value"))

    def kv(names):
        return F.explode(F.array(*[F.struct(F.lit(s).alias("k"), F.col(s).cast("double").alias("v"))
                                   for s in names])).alias("kv")

    miss_cols = ["holiday_name", "date_raw", "date", "weekday"]
    missing = (holidays.groupBy("country").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in miss_cols])
               .unpivot(["country"], miss_cols, "column_name", "n"))
    parts = [long(missing, "missing", F.col("column_name"), "n_missing", F.col("n"))]
    mm = holiday_weekday_mismatches(holidays).select("country", kv(["n_rows", "n_mismatches", "n_null_dates"]))
    parts.append(long(mm, "weekday", null, F.col("kv.k"), F.col("kv.v")))
    parts.append(long(holidays_per_year(holidays), "per_year", F.col("page_year"), "n_holidays",
                      F.col("n_holidays")))
    stats = holidays_per_year_stats(holidays)
    parts.append(long(stats.select("country", kv(["n_years"] + DESCRIBE_STATS[1:])), "per_year_stats", null, F.col("kv.k"),
                      F.col("kv.v")))
    parts.append(long(holiday_name_counts(holidays), "top_names", F.col("holiday_name"), "n", F.col("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
