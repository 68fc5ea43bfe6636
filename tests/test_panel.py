"""Panel completion, imputation, week 53, scaling and lags on small invented panels."""

import datetime as dt

from pyspark.sql import functions as F

from epiwave.operators import panel as P


def _records(spark, cells):
    rows = [(a, w, c, dt.datetime(2017, 1, 1), 1) for a, w, c in cells]
    return spark.createDataFrame(rows, "article string, epiweek int, count bigint, requested_at timestamp_ntz, response_id bigint")


def test_two_level_imputation(spark):
    weeks = [200851, 200852, 200853, 200901, 200902, 201001]
    cells = [("a", 200851, 1), ("a", 200852, 2), ("a", 200901, 10), ("a", 200902, 20), ("a", 201001, 30),
             ("b", 200851, 2), ("b", 200853, 4), ("b", 200901, 100), ("b", 200902, 200)]
    rec = _records(spark, cells)
    articles = spark.createDataFrame([("a",), ("b",), ("never",)], "article string")
    panel = P.impute_two_level(P.complete_cells(rec, articles, F.array(*[F.lit(w) for w in weeks])))
    got = {(r["article"], r["epiweek"]): (r["views"], r["imputed"]) for r in panel.collect()}
    assert got[("a", 200853)] == (1, True)
    assert got[("b", 200852)] == (3, True)
    assert got[("b", 201001)] == (4, True)
    assert got[("never", 200851)] == (None, True)
    assert got[("a", 201001)] == (30, False)
    assert len(got) == 18


def test_latest_fetch_wins_and_null_counts_are_absent(spark):
    rows = [("a", 201001, 5, dt.datetime(2017, 1, 1), 1), ("a", 201001, 7, dt.datetime(2017, 1, 2), 2),
            ("a", 201001, None, dt.datetime(2017, 1, 3), 3), ("a", 201002, 9, dt.datetime(2017, 1, 2), 4),
            ("a", 201002, 8, dt.datetime(2017, 1, 2), 5)]
    rec = spark.createDataFrame(rows, "article string, epiweek int, count bigint, requested_at timestamp_ntz, response_id bigint")
    got = {(r["epiweek"]): r["count"] for r in P.latest_counts(rec).collect()}
    assert got == {201001: 7, 201002: 8}


def test_fill_week_53(spark):
    obs = spark.createDataFrame([("a", 200850, 1), ("a", 200851, 2), ("a", 200852, 6), ("a", 201401, 100),
                                 ("b", 200853, 5), ("c", 200901, 3)], "article string, epiweek int, count bigint")
    out = P.fill_week_53(obs, F.array(F.lit(2008), F.lit(2014)))
    added = {(r["article"], r["epiweek"]): r["views"] for r in out.where("filled").collect()}
    # a: median of 1, 2, 6 for 2008; 2014 counts only observed weeks (1, 2, 6, 100), not the added cell.
    assert added == {("a", 200853): 2.0, ("a", 201453): 4.0, ("b", 201453): 5.0, ("c", 201453): 3.0}
    assert out.where(~F.col("filled")).count() == 6


def test_minmax_and_mean_normalize(spark):
    df = spark.createDataFrame([("a", 1, 2), ("a", 2, 4), ("a", 3, 6), ("b", 1, 5), ("b", 2, 5)],
                               "article string, epiweek int, views bigint")
    mm = {(r["article"], r["epiweek"]): r["value"] for r in P.minmax_scale(df).collect()}
    assert mm == {("a", 1): 0.0, ("a", 2): 0.5, ("a", 3): 1.0, ("b", 1): None, ("b", 2): None}
    mn = {(r["article"], r["epiweek"]): r["value"] for r in P.mean_normalize(df, key="article").collect()}
    assert mn[("a", 1)] == -0.5 and mn[("a", 3)] == 0.5 and mn[("b", 1)] is None


def test_lag_after_exclusion_uses_the_week_before(spark):
    df = spark.createDataFrame([("a", w, w % 100) for w in (200912, 200913, 200914, 200939, 200940, 200941)],
                               "article string, epiweek int, views bigint")
    lagged = P.lag_rows(P.exclude_weeks(df), 1)
    got = {r["epiweek"]: r["lagged"] for r in lagged.collect()}
    assert got == {200913: 12, 200940: 13, 200941: 40}
    assert P.lag_rows(df, 0).count() == 6


def test_calendar_lag_does_not_skip_removed_weeks(spark):
    df = spark.createDataFrame([("a", w, w % 100) for w in (200852, 200853, 200901, 200914, 200940, 200941)],
                               "article string, epiweek int, views bigint")
    got = {r["epiweek"]: r["lagged"] for r in P.lag_weeks(P.exclude_weeks(df), 1).collect()}
    assert got == {200853: 52, 200901: 53, 200941: 40}


def test_union_batches_and_distinct_weeks(spark):
    from epiwave.operators.rows import union_batches
    a = spark.createDataFrame([("x", 201001)], "article string, epiweek int")
    b = spark.createDataFrame([(201001, 5), (201002, 6)], "epiweek int, views bigint")
    stacked = union_batches([a, b])
    assert stacked.count() == 3 and set(stacked.columns) == {"article", "epiweek", "views"}
    assert sorted(r["epiweek"] for r in P.distinct_weeks([a, b]).collect()) == [201001, 201002]
