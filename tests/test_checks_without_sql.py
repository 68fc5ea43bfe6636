"""Jobs without a SQL restatement, checked by round trips, brute force and NumPy refits."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epiwave.functions import weeks as W
from epiwave.operators import panel as P
from epiwave.plans import forecasting, logs, panels
from epiwave.plans import inputs as I


def test_pivot_round_trip(spark, sf001):
    wide = panels.pivot_panel(spark, sf001)
    names = [c for c in wide.columns if c != "epiweek"]
    long = wide.unpivot(["epiweek"], [F.col(f"`{n}`") for n in names], "article", "count").where("count IS NOT NULL")
    latest = P.latest_counts(I.wiki_records(spark, sf001)).select("epiweek", "article", "count")
    assert sorted(long.collect()) == sorted(latest.collect())


def test_approx_median_fill_is_an_observed_value_near_the_median_rank(spark, sf001):
    filled = panels.approx_median_impute(spark, sf001)
    exact = panels.impute_median(spark, sf001)
    assert filled.count() == exact.count()
    observed = {}
    for r in P.latest_counts(I.wiki_records(spark, sf001)).collect():
        observed.setdefault(r["article"], []).append(r["count"])
    fills = {r["article"]: r["views"] for r in filled.where("imputed").collect()}
    for article, value in fills.items():
        values = sorted(observed[article])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == value]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= np.ceil(0.01 * n) + 1


def test_title_epiweek_series_sums_daily_totals(spark, sf001):
    daily = logs.daily_title_totals_frame(logs._lines(spark, sf001)).toPandas()
    names = {str(r["line"]).strip(" \t\r\n").lower() for r in pq.read_table(f"{sf001}/watchlist.parquet").to_pylist()}
    daily = daily[daily["title"].isin(names - {""})]
    daily["epiweek"] = [W.epiweek_of(d) for d in daily["date"]]
    want = daily.groupby(["title", "epiweek"])[["num_requests", "num_entries"]].sum()
    got = {(r["title"], r["epiweek"]): (r["requests"], r["entries"]) for r in logs.title_epiweek_series(spark, sf001).collect()}
    assert got == {k: (int(v["num_requests"]), int(v["num_entries"])) for k, v in want.iterrows()}


def test_export_rows_are_the_daily_totals(spark, sf001):
    rows = {(r["date"], r["title"]): (r["num_entries"], r["num_requests"])
            for r in logs.daily_totals_database_export(spark, sf001).collect()}
    daily = {(str(r["date"]), r["title"]): (r["num_entries"], r["num_requests"])
             for r in logs.daily_title_totals_frame(logs._lines(spark, sf001)).collect()}
    assert rows == daily


def _features_and_target(spark, data_dir, names, train, test):
    scaled = I.scaled_api_panel(spark, data_dir).where(F.col("article").isin(names))
    wide = P.exclude_weeks(scaled).groupBy("epiweek").pivot("article", names).agg(F.first("value"))
    target = P.exclude_weeks(I.ili_target(spark, data_dir))
    pdf = wide.join(target, "epiweek").toPandas().dropna(subset=[*names, "target"]).sort_values("epiweek")
    tr = pdf[(pdf.epiweek >= train[0]) & (pdf.epiweek <= train[1])]
    te = pdf[(pdf.epiweek >= test[0]) & (pdf.epiweek <= test[1])]
    return tr[names].to_numpy(), tr.target.to_numpy(), te[names].to_numpy(), te.target.to_numpy(), te.epiweek.to_list()


def _lasso(x, y, alpha, iters=5000):
    n, p = x.shape
    w, b = np.zeros(p), y.mean()
    for _ in range(iters):
        for j in range(p):
            r = y - b - x @ w + x[:, j] * w[j]
            w[j] = np.sign(x[:, j] @ r / n) * max(abs(x[:, j] @ r / n) - alpha, 0) / (x[:, j] @ x[:, j] / n)
        b = (y - x @ w).mean()
    return b, w


@pytest.mark.parametrize("alpha", [0.0, 0.1])
def test_selected_article_forecasts_match_numpy(spark, data_root, alpha):
    data_dir = f"{data_root}/sf0.1"
    train, test = (200801, 201226), (201226, 201401)
    result, summary = forecasting.selected_article_forecast(spark, data_dir, alpha=alpha)
    names = summary["selected"]
    xtr, ytr, xte, yte, weeks = _features_and_target(spark, data_dir, names, train, test)
    if alpha == 0:
        beta = np.linalg.lstsq(np.column_stack([np.ones(len(ytr)), xtr]), ytr, rcond=None)[0]
        pred = beta[0] + xte @ beta[1:]
    else:
        b, w = _lasso(xtr, ytr, alpha)
        pred = b + xte @ w
    got = {r["epiweek"]: r for r in result.collect()}
    assert sorted(got) == weeks
    assert np.allclose([got[w]["predicted"] for w in weeks], pred, atol=1e-4)
    mse = float(np.mean((yte - pred) ** 2))
    r2 = 1 - np.sum((yte - pred) ** 2) / np.sum((yte - yte.mean()) ** 2)
    assert got[weeks[0]]["mse"] == pytest.approx(mse, rel=1e-4)
    assert got[weeks[0]]["r2"] == pytest.approx(r2, rel=1e-4, abs=1e-6)
