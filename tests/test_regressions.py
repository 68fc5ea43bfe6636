"""Grouped regressions against NumPy fits of each group on its own."""

import numpy as np
import pandas as pd
import pytest

from epiwave.functions.selectors import outside_ranges
from epiwave.operators.panel import DEFAULT_EXCLUSIONS
from epiwave.operators.regression import fit_groups, holdout_scores_by_group, lasso, least_squares
from epiwave.plans import panels, regressions, surveillance

rng = np.random.default_rng(4)


def moments(x, y):
    z = np.c_[x, y] - np.c_[x, y].mean(0)
    full = z.T @ z / len(z)
    return full[:-1, :-1], full[:-1, -1]


def smallest_fit(x, y):
    """Least squares with intercept; of equally good slopes the shortest."""
    w = np.linalg.pinv(x - x.mean(0), rcond=1e-9) @ (y - y.mean())
    return w, y.mean() - x.mean(0) @ w


@pytest.mark.parametrize("x", [rng.standard_normal((50, 4)), rng.standard_normal((50, 3)) * [1e6, 1, 1e-4], np.repeat(rng.standard_normal((50, 2)), 2, 1),
                               np.c_[np.ones(50), rng.standard_normal(50), 2 * np.ones(50)], rng.standard_normal((3, 5)), np.ones((4, 2))])
def test_least_squares(x):
    y = x.sum(1) / np.abs(x).max() + rng.standard_normal(len(x))
    scaled = np.abs(x).max(0)  # NumPy's fit is compared by what it predicts, its slopes where no feature dwarfs another
    slopes = least_squares(*moments(x, y))
    reference = smallest_fit(x / scaled, y)[0] / scaled if scaled.max() > 1e4 else smallest_fit(x, y)[0]
    assert np.allclose((x - x.mean(0)) @ slopes, (x - x.mean(0)) @ reference, atol=1e-6)
    assert np.allclose(slopes * scaled, reference * scaled, atol=1e-6)


@pytest.mark.parametrize("penalty", [1e-4, 0.01, 0.1, 1.0, 100.0])
def test_lasso_is_at_the_minimum(penalty):
    x = rng.standard_normal((80, 8)) @ rng.standard_normal((8, 8))
    within, across = moments(x, x[:, 0] - 2 * x[:, 3] + rng.standard_normal(80))
    w = lasso(within, across, penalty)
    slope = across - within @ w
    assert np.allclose(slope[w != 0], penalty * np.sign(w[w != 0]), atol=1e-9)
    assert (np.abs(slope[w == 0]) <= penalty + 1e-9).all()


def test_groups_are_fitted_apart(spark):
    rows, expected = [], {}
    for g, width in (("a", 1), ("b", 3), (None, 2)):
        x = rng.standard_normal((30, width))
        y = x.sum(1) + rng.standard_normal(30)
        expected[g] = smallest_fit(x, y)
        rows += [(g, v.tolist(), float(t)) for v, t in zip(x, y, strict=True)]
    df = spark.createDataFrame(rows, "g string, features array<double>, target double").repartition(5)
    fits = fit_groups(df, ["g"], penalties=(0.0, 10.0))
    for r in fits.collect():
        slopes, intercept = expected[r.g] if r.penalty == 0 else (np.zeros(len(r.weights)), np.mean([t for g, _, t in rows if g == r.g]))
        assert np.allclose(r.weights, slopes) and np.isclose(r.intercept, intercept)
    flat = [r.r2 for r in holdout_scores_by_group(df, fits, ["g"]).where("penalty = 10").collect()]
    assert np.allclose(flat, 0)
    assert fit_groups(df.limit(0), ["g"]).collect() == []


def wide_panels(spark, data_dir):
    api, raw = panels.minmax_normalize(spark, data_dir).toPandas(), panels.hourly_epiweek_panel(spark, data_dir).toPandas()
    api, raw = api.pivot(index="epiweek", columns="article", values="value"), raw.pivot(index="epiweek", columns="series", values="views")
    relative = panels.relative_weekly_panel(spark, data_dir).toPandas().pivot(index="epiweek", columns="series", values="share")
    out = {"api": api, "raw": (raw - raw.min()) / (raw.max() - raw.min()), "relative": relative}
    return {k: v.astype(float)[[not any(a <= w <= b for a, b in DEFAULT_EXCLUSIONS) for w in v.index]] for k, v in out.items()}


def weekly_target(spark, data_dir):
    t = surveillance.ili_target_series(spark, data_dir, first_epiweek=200750).where(outside_ranges("epiweek", DEFAULT_EXCLUSIONS)).toPandas()
    return t.set_index("epiweek")["target"].astype(float).dropna().sort_index()


def best_series(panel, target, k):
    r = {c: panel[c].corr(target) for c in panel if panel[c].corr(target) == panel[c].corr(target)}
    return sorted(r, key=lambda c: (-r[c], c))[:k]


def test_setting_grid_equals_single_fits(spark, sf001):
    wide, target, expected = wide_panels(spark, sf001), weekly_target(spark, sf001), {}
    for name, panel in wide.items():
        for split, (train, test) in regressions.SPLITS.items():
            names = best_series(panel.loc[train[0]:train[1]], target.loc[train[0]:train[1]], 5)
            for offset in (0, 1):
                rows = pd.concat([panel[names].shift(offset), target.rename("_y")], axis=1, join="inner").dropna()
                a, b = rows.loc[train[0]:train[1]], rows.loc[test[0]:test[1]]
                w, c = smallest_fit(a[names].to_numpy(), a["_y"].to_numpy())
                error = ((b["_y"] - b[names] @ w - c) ** 2).mean()
                expected[name, split, offset] = len(names), len(a), len(b), error, 1 - error / b["_y"].var(ddof=0)
    got = {(r.panel, r.split, r.offset): tuple(r)[3:] for r in regressions.regression_setting_grid(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for key, row in got.items():
        assert np.allclose(row, expected[key], rtol=1e-6), key


def test_penalty_path(spark, sf001):
    panel, target = wide_panels(spark, sf001)["api"], weekly_target(spark, sf001)
    rows = regressions.lasso_penalty_path(spark, sf001, k=6, penalties=(0.0, 0.01, 50.0)).toPandas()
    names = best_series(panel.loc[200801:201226], target.loc[200801:201226], 6)
    train = pd.concat([panel[names], target.rename("_y")], axis=1, join="inner").dropna().loc[200801:201226]
    w, c = smallest_fit(train[names].to_numpy(), train["_y"].to_numpy())
    by = {a: g.set_index("article") for a, g in rows.groupby("alpha")}
    assert np.allclose(by[0.0].loc[names, "weight"], w) and np.allclose(by[0.0]["intercept"], c)
    assert (by[50.0]["weight"] == 0).all() and np.allclose(by[50.0]["intercept"], train["_y"].mean())
    shrunk = by[0.01].loc[names, "weight"].to_numpy()
    slope = moments(train[names].to_numpy(), train["_y"].to_numpy())
    slope = slope[1] - slope[0] @ shrunk
    assert np.allclose(slope[shrunk != 0], 0.01 * np.sign(shrunk[shrunk != 0])) and (np.abs(slope) <= 0.01 + 1e-9).all()


def test_nothing_to_fit(spark, sf001, tmp_path):
    for name in ("wiki_responses", "fluview_responses", "hourly_counts", "project_hours"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert regressions.regression_setting_grid(spark, str(tmp_path)).collect() == []
    assert regressions.lasso_penalty_path(spark, str(tmp_path)).collect() == []
