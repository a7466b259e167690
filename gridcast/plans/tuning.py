"""Choice of the forecaster's settings per area, by hours that come after those it was fitted on."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.boosted_trees import TreeParams, fit_trees
from gridcast.functions.times import utc_instant
from gridcast.operators.clean import TEST_START
from gridcast.plans.forecast import LABEL, grouped_for_fits
from gridcast.session import scratch_dir

DEPTHS = (4, 6, 8)
ITERATIONS = (100, 200)
# One row in this many, the latest ones, is kept for validation.
VALIDATION_SHARE = 5

CANDIDATES = ("area string, max_depth int, iterations int, n_fit long, n_valid long, valid_rmse double, valid_mae double")
SCORES = "area string, test_rmse double, test_mae double"


def _errors(e: np.ndarray) -> list[float | None]:
    return [np.sqrt((e * e).mean()), np.abs(e).mean()] if len(e) else [None, None]


def tune_forecasters(rows: DataFrame, features: list[str], depths: tuple[int, ...] = DEPTHS,
                     iterations: tuple[int, ...] = ITERATIONS, test_start: str = TEST_START) -> DataFrame:
    """Score every depth and number of iterations per area, mark the best, and score that one on the test hours.

    ``rows`` must be clean. Each depth is fitted once, in a task of its own, as the model after fewer rounds is the
    beginning of the longer one. The test hours take no part before the choice is stored.
    """
    spark, path = rows.sparkSession, scratch_dir(rows.sparkSession, "tuning")
    rows.select("area", F.unix_seconds("timestamp").alias("at"), (F.col("timestamp") < utc_instant(test_start)).alias("is_train"),
                F.col(LABEL).cast("double").alias("load"), F.array(*[F.col(c).cast("double") for c in features]).alias("inputs")
                ).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    candidate_names, score_names = ([c.split()[0] for c in s.split(", ")] for s in (CANDIDATES, SCORES))

    def search(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        area, depth = key
        frame, n_valid = frame.sort_values("at"), len(frame) // VALIDATION_SHARE
        if not n_valid:
            return pd.DataFrame(columns=candidate_names)
        x, y, n = np.stack(frame["inputs"]), frame["load"].to_numpy(), len(frame) - n_valid
        trees, _ = fit_trees(x[:n], y[:n], TreeParams(max_iter=max(iterations), max_depth=int(depth)))
        return pd.DataFrame([[area, depth, rounds, n, n_valid, *_errors(trees.first(rounds).predict(x[n:]) - y[n:])]
                             for rounds in iterations], columns=candidate_names)

    def score(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("at")
        train, settings = frame["is_train"].to_numpy(dtype=bool), frame.iloc[0]
        x, y = np.stack(frame["inputs"]), frame["load"].to_numpy()
        params = TreeParams(max_iter=int(settings["iterations"]), max_depth=int(settings["max_depth"]))
        errors = [None, None] if train.all() else _errors(fit_trees(x[train], y[train], params)[0].predict(x[~train]) - y[~train])
        return pd.DataFrame([[*key, *errors]], columns=score_names)

    by_depth = rows.filter("is_train").withColumn("max_depth", F.explode(F.array(*map(F.lit, depths))))
    grouped_for_fits(by_depth, "area", "max_depth").applyInPandas(search, CANDIDATES).write.parquet(f"{path}/candidates")
    order = Window.partitionBy("area").orderBy("valid_rmse", "max_depth", "iterations")
    candidates = spark.read.parquet(f"{path}/candidates").withColumn("chosen", F.row_number().over(order) == 1)
    best = candidates.filter("chosen").select("area", "max_depth", "iterations")
    grouped_for_fits(rows.join(best, "area"), "area").applyInPandas(score, SCORES).write.parquet(f"{path}/scores")
    scores = spark.read.parquet(f"{path}/scores").withColumn("chosen", F.lit(True))
    return candidates.join(scores, ["area", "chosen"], "left").select(*candidate_names, "chosen", "test_rmse", "test_mae")
