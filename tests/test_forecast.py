"""Correlation and regression against closed forms and NumPy restatements."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiwave.operators import correlation as C
from epiwave.operators import forecast as M

TARGET = [3, 5, 7, 9, 11, 13, 15, 17]
SERIES = {"exact": [1, 2, 3, 4, 5, 6, 7, 8], "noisy": [1, 3, 2, 4, 6, 5, 8, 7], "flat": [5] * 8}


@pytest.fixture()
def rows(spark):
    data = [(s, 201001 + i, float(v), float(TARGET[i])) for s, vals in SERIES.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(data, "series string, epiweek int, feature double, target double")


def test_pearson(rows):
    got = {r["series"]: r["r"] for r in C.pearson(rows, ["series"], x="feature").collect()}
    assert got["exact"] == pytest.approx(1.0)
    assert got["noisy"] == pytest.approx(0.928571, abs=1e-6)
    assert got["flat"] is None


def test_per_series_fits(rows):
    fits = {r["series"]: r for r in M.per_series_fits(rows, ["series"], (201001, 201004), (201005, 201008)).collect()}
    e, n, f = fits["exact"], fits["noisy"], fits["flat"]
    assert (e["slope"], e["intercept"], e["mse"], e["r2"]) == pytest.approx((2, 1, 0, 1))
    assert (n["slope"], n["intercept"], n["mse"], n["r2"]) == pytest.approx((1.6, 2, 5.96, -0.192))
    assert (f["slope"], f["intercept"], f["mse"], f["r2"]) == pytest.approx((0, 6, 69, -12.8))
    assert (e["train_weeks"], e["test_weeks"]) == (4, 4)


def test_top_k_skips_null_and_breaks_ties_by_name(spark):
    scores = spark.createDataFrame([("b", 0.5), ("a", 0.5), ("c", None), ("d", 0.9)], "article string, r double")
    got = [(r["rank"], r["article"]) for r in C.top_k(scores, 3, name="article").orderBy("rank").collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b")]


def _wide(spark, n=60, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 1, size=(n, 3))
    y = 1.5 + x @ np.array([2.0, -1.0, 0.05]) + rng.normal(0, 0.1, n)
    rows = [(200801 + i, float(y[i]), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "epiweek int, target double, f0 double, f1 double, f2 double"), x, y


def test_ols_matches_numpy(spark):
    wide, x, y = _wide(spark)
    preds, summary = M.fit_linear(wide, ["f0", "f1", "f2"], (200801, 200840), (200841, 200860))
    a = np.column_stack([np.ones(40), x[:40]])
    beta = np.linalg.lstsq(a, y[:40], rcond=None)[0]
    assert summary["intercept"] == pytest.approx(beta[0], abs=1e-6)
    assert [summary["coefficients"][c] for c in ("f0", "f1", "f2")] == pytest.approx(beta[1:], abs=1e-6)
    assert preds.count() == 20


def _lasso_cd(x, y, alpha, iters=20000):
    n, p = x.shape
    w, b = np.zeros(p), y.mean()
    for _ in range(iters):
        for j in range(p):
            r = y - b - x @ w + x[:, j] * w[j]
            rho = x[:, j] @ r / n
            z = x[:, j] @ x[:, j] / n
            w[j] = np.sign(rho) * max(abs(rho) - alpha, 0) / z
        b = (y - x @ w).mean()
    return b, w


def test_lasso_matches_objective_minimiser(spark):
    wide, x, y = _wide(spark)
    preds, summary = M.fit_linear(wide, ["f0", "f1", "f2"], (200801, 200840), (200841, 200860), alpha=0.1)
    b, w = _lasso_cd(x[:40], y[:40], 0.1)
    got_w = np.array([summary["coefficients"][c] for c in ("f0", "f1", "f2")])
    assert np.allclose(got_w, w, atol=1e-4)
    assert summary["intercept"] == pytest.approx(b, abs=1e-4)
    expected = b + x[40:] @ w
    got = np.array([r["predicted"] for r in preds.orderBy("epiweek").collect()])
    assert np.allclose(got, expected, atol=1e-4)
    assert "f2" not in summary["nonzero"]


def test_split_counts(spark):
    weeks = spark.createDataFrame([(w,) for w in (201224, 201225, 201226, 201301, 201302)], "epiweek int")
    r = M.split_counts(weeks, (201224, 201226), (201226, 201302)).first()
    assert (r["train_weeks"], r["test_weeks"], r["shared_weeks"], r["train_pct"], r["test_pct"]) == (3, 3, 1, 50, 50)
    empty = M.split_counts(weeks.where(F.lit(False)), (1, 2), (3, 4)).first()
    assert empty["train_pct"] is None and empty["test_pct"] is None


def test_global_rank_matches_window(spark):
    from pyspark.sql import Window

    from epiwave.operators.rows import global_rank
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 3).cast("string").alias("g"), (F.col("id") * 7919 % 1000).alias("score"),
        F.col("id").alias("name"))
    order = [F.col("score").desc(), F.col("name").asc()]
    got = global_rank(df, order, ("g",))
    want = df.select("*", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("rank"))
    assert sorted(got.collect()) == sorted(want.collect())
    flat = global_rank(df, order)
    assert sorted(r["rank"] for r in flat.collect()) == list(range(1, 5001))


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_global_rank_of_many_rows(spark, adaptive):
    from epiwave.operators.rows import global_rank
    n = 300_000
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    try:
        df = spark.range(n).select((F.col("id") * 7919 % n).alias("x"), (F.col("id") * 7919 % n % 3).alias("g"))
        flat = global_rank(df, [F.col("x")])
        assert flat.agg(F.count("*"), F.count_if(F.col("rank") != F.col("x") + 1)).first()[:] == (n, 0)
        grouped = global_rank(df, [F.col("x")], ("g",))
        assert grouped.agg(F.count("*"), F.count_if(F.col("rank") != F.floor(F.col("x") / 3) + 1)).first()[:] == (n, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
