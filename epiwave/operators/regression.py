"""Multi-feature regressions of many groups at once.

Each group's observations are reduced to the covariances of its features and target, in one aggregation
for all groups. What is left of a group is a matrix as wide as its features, however many observations it
has, and every model of the group is solved from it: least squares, or the lasso for any
number of penalties, without reading the data again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiwave.session import reach_workers


def least_squares(within: np.ndarray, across: np.ndarray) -> np.ndarray:
    """Slopes from the covariances among features and with the target; of equally good ones those with the smallest sum of squares."""
    size, w = np.sqrt(np.diag(within)), np.zeros(len(across))
    used = size > 0
    if not used.any():
        return w
    scale = size[used]  # features may differ in size by any factor, so dependence is judged on their correlations
    values, axes = np.linalg.eigh(within[np.ix_(used, used)] / np.outer(scale, scale))
    real = values > 1e-11 * len(scale)
    slopes = axes[:, real] @ (axes[:, real].T @ (across[used] / scale) / values[real]) / scale
    free, _ = np.linalg.qr(axes[:, ~real] / scale[:, None])
    w[used] = slopes - free @ (free.T @ slopes)
    return w


def lasso(within: np.ndarray, across: np.ndarray, penalty: float, start: np.ndarray | None = None) -> np.ndarray:
    """Slopes that minimise half the mean squared error plus ``penalty`` times the sum of their sizes.

    Coordinate descent finds which slopes are zero and the others' signs; these then follow exactly from a linear system.
    """
    w = np.zeros(len(across)) if start is None else start.copy()
    for _ in range(100_000):
        before = w.copy()
        for j in np.flatnonzero(np.diag(within) > 0):
            pull = across[j] - within[j] @ w + within[j, j] * w[j]
            w[j] = np.sign(pull) * max(abs(pull) - penalty, 0) / within[j, j]
        if np.abs(w - before).max(initial=0) <= 1e-13 * (1 + np.abs(w).max(initial=0)):
            break
    used = np.flatnonzero(w)
    exact = least_squares(within[np.ix_(used, used)], across[used] - penalty * np.sign(w[used]))
    if (np.sign(exact) == np.sign(w[used])).all():
        w[used] = exact
    return w + 0.0  # no negative zeros


def covariances(rows: DataFrame, keys: Sequence[str], features: str = "features", target: str = "target") -> DataFrame:
    """Per group: observations, and the means and covariances of its features followed by the target.

    All observations of a group need the same number of features, without nulls. Products are summed up around the means.
    """
    values = F.concat(F.col(features), F.array(F.col(target).cast("double")))
    last = F.size("_z") - 1
    pairs = F.flatten(F.transform(F.sequence(F.lit(0), last), lambda i: F.transform(F.sequence(i, last), lambda j: F.struct(
        i.alias("i"), j.alias("j"), F.get("_z", i).alias("x"), F.get("_z", j).alias("y")))))
    products = (rows.select(*keys, values.alias("_z")).select(*keys, F.inline(pairs)).groupBy(*keys, "i", "j")
                .agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.covar_pop("x", "y").alias("covariance")))
    cells = F.array_sort(F.collect_list(F.struct("i", "j", "mean", "covariance")))
    return products.groupBy(*keys).agg(F.max("n").alias("n"), cells.alias("_cells")).select(
        *keys, "n", F.transform(F.filter("_cells", lambda c: c.i == c.j), lambda c: c.mean).alias("means"),
        F.col("_cells.covariance").alias("covariances"))


def fit_groups(rows: DataFrame, keys: Sequence[str], penalties: Sequence[float] = (0.0,), features: str = "features",
               target: str = "target") -> DataFrame:
    """One linear model per group and penalty: ``penalty``, ``intercept`` and ``weights`` in the order of the features.

    A penalty of 0 is least squares. The intercept isn't penalised, and a feature that is constant in its group gets weight 0.
    """
    reach_workers(rows.sparkSession)
    summed = covariances(rows, keys, features, target)
    schema = T.StructType([summed.schema[k] for k in keys] + list(T.StructType.fromDDL("penalty double, intercept double, weights array<double>")))
    order = sorted(map(float, penalties), reverse=True)

    def solve(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            at, models = [], []
            for i, (means, upper) in enumerate(zip(frame.column("means").to_pylist(), frame.column("covariances").to_pylist(), strict=True)):
                size, means = len(means), np.array(means)
                full = np.zeros((size, size))
                full[np.triu_indices(size)] = upper
                full = np.triu(full) + np.triu(full, 1).T
                within, across, w = full[:-1, :-1], full[:-1, -1], None
                for penalty in order:
                    w = lasso(within, across, penalty, w) if penalty else least_squares(within, across)
                    at.append(i)
                    models.append((penalty, float(means[-1] - means[:-1] @ w), w.tolist()))
            columns = [frame.column(k).take(pa.array(at, pa.int32())) for k in keys]
            solved = [pa.array([m[k] for m in models], t) for k, t in enumerate((pa.float64(), pa.float64(), pa.list_(pa.float64())))]
            yield pa.RecordBatch.from_arrays(columns + solved, names=schema.names)

    return summed.mapInArrow(solve, schema)


def holdout_scores_by_group(rows: DataFrame, fits: DataFrame, keys: Sequence[str], features: str = "features", target: str = "target") -> DataFrame:
    """Mean squared error and R² (around the mean; null for a constant target) of every model on its group's observations."""
    predicted = F.col("intercept") + F.aggregate(F.zip_with(features, "weights", lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    error = F.pow(F.col(target) - predicted, 2)
    return rows.join(fits, list(keys)).groupBy(*keys, "penalty").agg(
        F.avg(error).alias("mse"), (F.lit(1.0) - F.try_divide(F.sum(error), F.var_pop(target) * F.count(target))).alias("r2"))
