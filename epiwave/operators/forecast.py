"""Forecast fitting and holdout scoring.

Single-feature regressions are fitted for every series at once with grouped
SQL aggregates (``regr_slope`` / ``regr_intercept``); multi-feature least
squares and the lasso use ``pyspark.ml.regression.LinearRegression``. Training
and test ranges are inclusive epiweek ranges, never random splits.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiwave.operators.rows import global_rank

log = logging.getLogger(__name__)


def split_counts(weeks: DataFrame, train: tuple[int, int], test: tuple[int, int], column: str = "epiweek") -> DataFrame:
    """Training, test and shared week counts of a split and its truncated percentages."""
    tr = F.col(column).between(*train)
    te = F.col(column).between(*test)
    agg = weeks.agg(F.count_if(tr).alias("train_weeks"), F.count_if(te).alias("test_weeks"),
                    F.count_if(tr & te).alias("shared_weeks"))
    total = F.col("train_weeks") + F.col("test_weeks")
    pct = F.when(total > 0, F.floor(F.col("train_weeks") * 100 / total).cast("int"))
    return agg.select("train_weeks", "test_weeks", "shared_weeks",
                      pct.alias("train_pct"), (F.lit(100) - pct).cast("int").alias("test_pct"))


def _range_pred(rng, week: str):
    if isinstance(rng, Column):
        return rng
    return F.col(week).between(*rng)


def per_series_fits(rows: DataFrame, keys: Sequence[str], train, test,
                    x: str = "feature", y: str = "target", week: str = "epiweek") -> DataFrame:
    """One least-squares line per key, fitted on the training weeks and scored on the test weeks.

    Rows need both feature and target. A constant training feature gets slope 0
    and the training mean. mse is the mean squared test error; r2 is
    ``1 - SSE/SST`` around the test mean, NULL when SST is 0. Keys without a
    training week are dropped. The coefficients are window aggregates over the
    same key partitioning that the scoring aggregation then reuses. ``train``
    and ``test`` are inclusive ``(first, last)`` week ranges or predicates.
    """
    usable = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *keys, week, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    in_train = _range_pred(train, week)
    in_test = _range_pred(test, week)
    w = Window.partitionBy(*keys)
    ty, tx = F.when(in_train, F.col("_y")), F.when(in_train, F.col("_x"))
    fitted = usable.select(
        "*",
        F.coalesce(F.regr_slope(ty, tx).over(w), F.when(F.count(ty).over(w) > 0, F.lit(0.0))).alias("_slope"),
        F.coalesce(F.regr_intercept(ty, tx).over(w), F.avg(ty).over(w)).alias("_intercept"),
    )
    err2 = F.pow(F.col("_y") - (F.col("_intercept") + F.col("_slope") * F.col("_x")), 2)
    test_y = F.when(in_test, F.col("_y"))
    agg = fitted.groupBy(*keys).agg(
        F.first("_slope").alias("slope"), F.first("_intercept").alias("intercept"),
        F.avg(F.when(in_test, err2)).alias("mse"),
        F.sum(F.when(in_test, err2)).alias("_sse"),
        (F.var_pop(test_y) * F.count(test_y)).alias("_sst"),
        F.count_if(in_train).alias("train_weeks"), F.count_if(in_test).alias("test_weeks"))
    return (agg.where(F.col("train_weeks") > 0)
            .select(*keys, "slope", "intercept", "mse",
                    (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
                    "train_weeks", "test_weeks"))


def rank_by(df: DataFrame, score: str, name: str, groups: Sequence[str] = (), out: str = "rank") -> DataFrame:
    """Position by score descending (NULL last), ties by name, numbered 1.. within each group.

    Uses a distributed sort rather than a window, so the number of ranked series
    is not limited by one task.
    """
    return global_rank(df, [F.col(score).desc_nulls_last(), F.col(name).asc()], tuple(groups), out)


def fit_linear(wide: DataFrame, features: Sequence[str], train: tuple[int, int], test: tuple[int, int],
               alpha: float = 0.0, target: str = "target", week: str = "epiweek") -> tuple[DataFrame, dict]:
    """One multi-feature linear model with intercept, fitted on Spark ML.

    ``alpha = 0`` is ordinary least squares (normal equations); ``alpha > 0`` is
    the lasso ``(1/2n) * SSE + alpha * |w|_1`` on unstandardized features with an
    unpenalized intercept. Returns test-week predictions (epiweek, actual,
    predicted) and a summary with the coefficients and week counts.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    complete = wide
    for f in (*features, target):
        complete = complete.where(F.col(f).isNotNull())
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        complete.select(week, F.col(target).cast("double").alias("_label"),
                        *[F.col(f).cast("double").alias(f) for f in features]))
    train_rows = assembled.where(F.col(week).between(*train))
    test_rows = assembled.where(F.col(week).between(*test))
    if alpha > 0:
        lr = LinearRegression(featuresCol="_features", labelCol="_label", regParam=alpha, elasticNetParam=1.0,
                              standardization=False, fitIntercept=True, maxIter=10000, tol=1e-12)
    else:
        lr = LinearRegression(featuresCol="_features", labelCol="_label", regParam=0.0,
                              solver="normal", fitIntercept=True, standardization=False)
    model = lr.fit(train_rows)
    coefficients = dict(zip(features, (float(c) for c in model.coefficients)))
    summary = {"intercept": float(model.intercept), "coefficients": coefficients,
               "nonzero": sorted(k for k, v in coefficients.items() if v != 0.0)}
    preds = model.transform(test_rows).select(
        week, F.col("_label").alias("actual"), F.col("prediction").alias("predicted"))
    return preds, summary


def holdout_scores(preds: DataFrame) -> DataFrame:
    """mse and r2 (around the test mean, NULL when the test target is constant) of predictions."""
    err2 = F.pow(F.col("actual") - F.col("predicted"), 2)
    return preds.agg(F.avg(err2).alias("mse"),
                     (F.lit(1.0) - F.try_divide(F.sum(err2), F.var_pop("actual") * F.count("actual"))).alias("r2"))
