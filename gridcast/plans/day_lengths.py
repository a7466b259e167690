"""Monthly day-length table jobs: parse 'H:MM' text, extremes, seasonality, profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.stats import DESCRIBE_STATS, describe_aggs, describe_columns
from gridcast.functions.times import parse_duration_minutes

# A day has at most 1440 minutes.
MAX_DAY_MINUTES = 1440


def day_length_minutes(day_lengths: DataFrame) -> DataFrame:
    """Each row with its day length in minutes and parse and plausibility flags."""
    minutes = parse_duration_minutes("day_length").cast("int")
    return (day_lengths.select("country", "month_index", "month", "day_length", minutes.alias("minutes"))
            .withColumn("parsed", F.col("minutes").isNotNull())
            .withColumn("plausible", F.coalesce(F.col("minutes").between(0, MAX_DAY_MINUTES), F.lit(False))))


def day_length_extremes(day_lengths: DataFrame) -> DataFrame:
    """Per country the month with the longest and the shortest day; ties go to the earlier month."""
    parsed = day_length_minutes(day_lengths).filter(F.col("minutes").isNotNull())
    row = F.struct("month_index", "month", "minutes")
    agg = parsed.groupBy("country").agg(
        F.min_by(row, F.struct(-F.col("minutes"), F.col("month_index"))).alias("max"),
        F.min_by(row, F.struct(F.col("minutes"), F.col("month_index"))).alias("min"))
    long = agg.select("country", F.inline(F.array(
        F.struct(F.lit("max").alias("extreme"), F.col("max").alias("r")),
        F.struct(F.lit("min").alias("extreme"), F.col("min").alias("r")))))
    return long.select("country", "extreme", F.col("r.month_index").alias("month_index"),
                       F.col("r.month").alias("month"), F.col("r.minutes").alias("minutes"))


def day_length_trend(day_lengths: DataFrame) -> DataFrame:
    """Pearson correlation per country between month order and day length."""
    parsed = day_length_minutes(day_lengths).filter(F.col("minutes").isNotNull())
    x, y = F.col("month_index").cast("double"), F.col("minutes").cast("double")
    agg = parsed.groupBy("country").agg(F.count(F.lit(1)).alias("n"), F.regr_sxy(y, x).alias("sxy"),
                                        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"))
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    return agg.select("country", F.col("n").cast("long"),
                      F.when(defined, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("corr"))


def profile_day_lengths(day_lengths: DataFrame) -> DataFrame:
    """One long quality and seasonality report per country."""
    null = F.lit(None).cast("string")

    def long(df, section, column_a, statistic, value):
        return df.select(F.col("country").alias("scope"), F.lit(section).alias("section"),
                         column_a.cast("string").alias("column_a"), null.alias("column_b"),
                         (F.lit(statistic) if isinstance(statistic, str) else statistic).alias("statistic"),
                         value.cast("double").alias("value"))

    def kv(names):
        return F.explode(F.array(*[F.struct(F.lit(s).alias("k"), F.col(s).cast("double").alias("v"))
                                   for s in names])).alias("kv")

    minutes = day_length_minutes(day_lengths)
    missing = (day_lengths.groupBy("country")
               .agg(F.count_if(F.col("day_length").isNull()).alias("day_length"),
                    F.count_if(F.col("month").isNull()).alias("month"))
               .unpivot(["country"], ["day_length", "month"], "column_name", "n"))
    parts = [long(missing, "missing", F.col("column_name"), "n_missing", F.col("n"))]
    rows = day_lengths.groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"),
                                              F.count_distinct("month_index").alias("n_distinct_months"))
    parts.append(long(rows.select("country", kv(["n_rows", "n_distinct_months"])), "rows", null,
                      F.col("kv.k"), F.col("kv.v")))
    invalid = minutes.groupBy("country").agg(F.count_if(~F.col("parsed")).alias("n_unparsed"),
                                             F.count_if(~F.col("plausible")).alias("n_implausible"))
    parts.append(long(invalid.select("country", kv(["n_unparsed", "n_implausible"])), "invalid", null,
                      F.col("kv.k"), F.col("kv.v")))
    desc = minutes.groupBy("country").agg(*describe_aggs(F.col("minutes").cast("double"), "m_"))
    desc = desc.select("country", *describe_columns("m_"))
    parts.append(long(desc.select("country", kv(DESCRIBE_STATS)), "describe", null, F.col("kv.k"), F.col("kv.v")))
    ext = day_length_extremes(day_lengths).select("country", "extreme", kv(["month_index", "minutes"]))
    parts.append(long(ext, "extremes", F.col("extreme"), F.col("kv.k"), F.col("kv.v")))
    parts.append(long(day_length_trend(day_lengths), "trend", null, "corr", F.col("corr")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
