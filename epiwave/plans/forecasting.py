"""Jobs that rank weekly article series against the surveillance target and forecast it.

Every job follows the same order: build the panel, scale it, remove anomalous
weeks from panel and target, lag features within each series' remaining weeks,
pair with the target by week, then fit on a training range and score on a later
test range. The target holds one row per week, bounded by the calendar, so it is
broadcast to the panel.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiwave.functions import weeks as W
from epiwave.functions.selectors import outside_ranges
from epiwave.operators import correlation as C
from epiwave.operators import forecast as M
from epiwave.operators import pagelogs as L
from epiwave.operators import panel as P
from epiwave.operators import resample as R
from epiwave.operators.rows import compute_once
from epiwave.plans import inputs as I
from epiwave.plans.panels import hourly_epiweek_panel, relative_panel
from epiwave.session import keyed_path, work_dir
from epiwave.sources import pagelogs as S
from epiwave.sources.tables import table_path

log = logging.getLogger(__name__)

PREDICTIONS = "epiweek int, week_start date, actual double, predicted double, mse double, r2 double"
PANDEMIC = ((200914, 200939),)
PRESEASON = ((200914, 200939), (201250, 201310))


def _paired(panel: DataFrame, target: DataFrame, value: str) -> DataFrame:
    return panel.join(F.broadcast(target.select("epiweek", "target")), "epiweek").select(
        "*", F.col(value).alias("_v"))


def top_correlated_articles(spark: SparkSession, data_dir: str, s: int = 200801, e: int = 201401,
                            k: int = 5) -> DataFrame:
    """The k articles whose scaled weekly views correlate best with the target over weeks s..e."""
    panel = P.exclude_weeks(I.scaled_api_panel(spark, data_dir)).where(F.col("epiweek").between(s, e))
    target = P.exclude_weeks(I.ili_target(spark, data_dir))
    scores = C.pearson(_paired(panel, target, "value"), ["article"], x="_v")
    top = C.top_k(scores, k, name="article")
    return top.select(F.col("rank").cast("int"), "article", "r", "paired_weeks")


def _stage_rows(panel: DataFrame, dataset: str, value: str, name: str) -> DataFrame:
    """Copy each row into every exclusion stage that keeps its week, with the stage's range."""
    wk = F.col("epiweek")
    stages = F.filter(F.array(
        F.struct(F.lit("none").alias("stage"), F.lit(True).alias("keep")),
        F.struct(F.lit("pandemic").alias("stage"), outside_ranges(wk, PANDEMIC).alias("keep")),
        F.struct(F.lit("preseason").alias("stage"), outside_ranges(wk, PRESEASON).alias("keep"))),
        lambda st: st["keep"])
    rows = panel.select(F.lit(dataset).alias("dataset"), F.col(name).alias("series"), "epiweek",
                        F.col(value).cast("double").alias("_v"), F.explode(stages).alias("_st"))
    rows = rows.select("dataset", "series", "epiweek", "_v", F.col("_st.stage").alias("stage"))
    none_range = (200801, 201652) if dataset == "api" else (200750, 201401)
    in_range = F.when(F.col("stage") == "none", wk.between(*none_range)).otherwise(wk.between(200801, 201401))
    return rows.where(in_range)


def correlation_scenarios(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top-k correlation ranking for three panels and three exclusion stages, as one plan."""
    rows = (_stage_rows(I.api_panel(spark, data_dir), "api", "views", "article")
            .unionByName(_stage_rows(relative_panel(spark, data_dir), "relative", "share", "series"))
            .unionByName(_stage_rows(R.epiweek_panel(I.hourly_counts(spark, data_dir)), "raw", "views", "series")))
    target = P.exclude_weeks(I.ili_target(spark, data_dir), ())
    paired = rows.join(F.broadcast(target.select("epiweek", "target")), "epiweek")
    scores = C.pearson(paired, ["dataset", "stage", "series"], x="_v")
    top = C.top_k(scores, k, name="series", groups=("dataset", "stage"))
    return top.select("dataset", "stage", F.col("rank").cast("int"), "series", "r")


def _features(panel: DataFrame, offsets: Sequence[int], key: str = "article", value: str = "value") -> DataFrame:
    """Rows with the value ``k`` rows earlier in the series for each offset k (NULL when there is none)."""
    w = Window.partitionBy(key).orderBy("epiweek")
    cols = [F.when(F.row_number().over(w) > k, F.lag(value, k).over(w) if k else F.col(value)).alias(f"_lag{k}")
            for k in offsets]
    has = [(F.row_number().over(w) > k).alias(f"_has{k}") for k in offsets]
    return panel.select(key, "epiweek", *cols, *has)


def _fit_rows(spark: SparkSession, data_dir: str, panel: DataFrame, offset: int, key: str = "article",
              value: str = "value") -> DataFrame:
    feats = _features(P.exclude_weeks(panel), [offset], key, value)
    feats = feats.where(F.col(f"_has{offset}")).select(key, "epiweek", F.col(f"_lag{offset}").alias("feature"))
    target = P.exclude_weeks(I.ili_target(spark, data_dir))
    return feats.join(F.broadcast(target.select("epiweek", "target")), "epiweek")


def per_article_forecast(spark: SparkSession, data_dir: str, offset: int = 1, train=(200801, 201401),
                         test=(201401, 201652)) -> DataFrame:
    """One single-article regression per article, ranked by holdout R-squared."""
    rows = _fit_rows(spark, data_dir, I.scaled_api_panel(spark, data_dir), offset)
    fits = M.per_series_fits(rows, ["article"], tuple(train), tuple(test))
    return M.rank_by(fits, "r2", "article").select(
        "article", "slope", "intercept", "mse", "r2", "train_weeks", "test_weeks", F.col("rank").cast("int"))


def forecast_split_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-article regressions for three panel, split and offset settings, ranked within each."""
    wk = F.col("epiweek")
    scaled = _features(P.exclude_weeks(I.scaled_api_panel(spark, data_dir)), [0, 1])
    rel = _features(P.exclude_weeks(relative_panel(spark, data_dir)), [0], key="series", value="share")
    rows = (scaled.where(F.col("_has1")).select(F.lit("a").alias("scenario"), F.col("article").alias("series"),
                                                "epiweek", F.col("_lag1").alias("feature"))
            .unionByName(scaled.select(F.lit("b").alias("scenario"), F.col("article").alias("series"),
                                       "epiweek", F.col("_lag0").alias("feature")))
            .unionByName(rel.select(F.lit("c").alias("scenario"), "series", "epiweek",
                                    F.col("_lag0").alias("feature"))))
    target = P.exclude_weeks(I.ili_target(spark, data_dir))
    rows = rows.join(F.broadcast(target.select("epiweek", "target")), "epiweek")
    is_a = F.col("scenario") == "a"
    train = F.when(is_a, wk.between(200801, 201401)).otherwise(wk.between(200751, 201152))
    test = F.when(is_a, wk.between(201401, 201652)).otherwise(wk.between(201201, 201408))
    fits = M.per_series_fits(rows, ["scenario", "series"], train, test)
    return M.rank_by(fits, "r2", "series", groups=("scenario",)).select(
        "scenario", "series", "mse", "r2", F.col("rank").cast("int"))


def lag_offset_search(spark: SparkSession, data_dir: str, offsets: Sequence[int] = (0, 1, 2, 3, 4),
                      train=(200801, 201401), test=(201401, 201652)) -> DataFrame:
    """Per article and forecast offset: holdout fit, and which offset fits best."""
    feats = _features(P.exclude_weeks(I.scaled_api_panel(spark, data_dir)), list(offsets))
    per_offset = F.explode(F.array(*[
        F.struct(F.lit(k).alias("offset"), F.col(f"_lag{k}").alias("feature"), F.col(f"_has{k}").alias("has"))
        for k in offsets]))
    rows = feats.select("article", "epiweek", per_offset.alias("_o")).where(F.col("_o.has")).select(
        "article", "epiweek", F.col("_o.offset").alias("offset"), F.col("_o.feature").alias("feature"))
    target = P.exclude_weeks(I.ili_target(spark, data_dir))
    rows = rows.join(F.broadcast(target.select("epiweek", "target")), "epiweek")
    fits = M.per_series_fits(rows, ["article", "offset"], tuple(train), tuple(test))
    w = Window.partitionBy("article").orderBy(F.col("r2").desc_nulls_last(), F.col("offset").asc())
    return fits.select("article", F.col("offset").cast("int"), "mse", "r2",
                       ((F.row_number().over(w) == 1) & F.col("r2").isNotNull()).alias("best"))


def _selection_panel(spark: SparkSession, data_dir: str, panel: str) -> DataFrame:
    """A weekly panel as (series, epiweek, share): 'relative' shares, 'raw' hourly sums or 'api' views."""
    if panel == "relative":
        return relative_panel(spark, data_dir)
    if panel == "raw":
        return R.epiweek_panel(I.hourly_counts(spark, data_dir)).select(
            "series", "epiweek", F.col("views").cast("double").alias("share"))
    if panel == "api":
        return I.api_panel(spark, data_dir).select(
            F.col("article").alias("series"), "epiweek", F.col("views").cast("double").alias("share"))
    raise ValueError("panel must be 'relative', 'raw' or 'api'")


def select_top_articles(spark: SparkSession, data_dir: str, k: int = 5, train=(200801, 201226),
                        panel: str = "relative") -> list[str]:
    """Names of the k series of a panel most correlated with the target over the training weeks.

    Only names that are also articles of the API panel compete. Only the k
    names reach the driver.
    """
    rel = P.exclude_weeks(_selection_panel(spark, data_dir, panel)).where(F.col("epiweek").between(*train))
    # The API panel's articles are the names requested in any response.
    articles = I.wiki_responses(spark, data_dir).select(F.explode("articles").alias("series")).distinct()
    rel = rel.join(articles, "series", "left_semi")
    target = P.exclude_weeks(I.ili_target(spark, data_dir))
    scores = C.pearson(_paired(rel, target, "share"), ["series"], x="_v")
    return [r["series"] for r in C.top_k(scores, k, name="series").orderBy("rank").collect()]


def selected_article_forecast(spark: SparkSession, data_dir: str, k: int = 5, train=(200801, 201226),
                              test=(201226, 201401), offset: int = 0, alpha: float = 0.0,
                              selection_panel: str = "relative") -> tuple[DataFrame, dict]:
    """Fit one model on the selected articles' scaled, lagged views; predictions and a report.

    The articles are chosen on ``selection_panel`` and the model is fitted on
    the scaled API panel, as in the original analysis; both choices and ``k``
    are arguments. Without a correlated article there are no predictions.
    """
    names = select_top_articles(spark, data_dir, k, tuple(train), selection_panel)
    if not names:
        return spark.createDataFrame([], PREDICTIONS), {"selected": []}
    panel = I.scaled_api_panel(spark, data_dir).where(F.col("article").isin(names))
    feats = _features(P.exclude_weeks(panel), [offset]).where(F.col(f"_has{offset}"))
    cols = [f"f{i}" for i in range(len(names))]
    wide = (feats.groupBy("epiweek").pivot("article", names).agg(F.first(f"_lag{offset}"))
            .toDF("epiweek", *cols))
    target = P.exclude_weeks(I.ili_target(spark, data_dir))
    report = keyed_path(spark, "forecast_report", data_dir, k, train, test, offset, alpha, selection_panel)
    return _fit_selected(spark, wide, target, names, train, test, alpha, report)


def _fit_selected(spark: SparkSession, wide: DataFrame, target: DataFrame, names: list[str], train, test, alpha: float,
                  report: str) -> tuple[DataFrame, dict]:
    """One model on the columns f0, f1, ... of ``names``; its report is also saved as JSON at ``report``."""
    cols = [f"f{i}" for i in range(len(names))]
    wide = wide.join(F.broadcast(target.select("epiweek", "target")), "epiweek")
    # The model reads the feature table several times (fit, split report, scoring); it has one
    # row per week, so it is materialized once in the shared checkpoint folder.
    work_dir(spark)
    wide = wide.checkpoint()
    preds, summary = M.fit_linear(wide, cols, tuple(train), tuple(test), alpha=alpha)
    summary["coefficients"] = {names[int(c[1:])]: v for c, v in summary["coefficients"].items()}
    summary["nonzero"] = sorted(names[int(c[1:])] for c in summary["nonzero"])
    summary["selected"] = names
    complete = wide
    for c in (*cols, "target"):
        complete = complete.where(F.col(c).isNotNull())
    summary["split"] = M.split_counts(complete, tuple(train), tuple(test)).first().asDict()
    spark.createDataFrame([(json.dumps(summary, default=str),)], "report string").write.mode("overwrite").text(report)
    log.warning("articles %s, training and test weeks %s; report saved in %s", names, summary["split"], report)
    scores = M.holdout_scores(preds)
    mse_r2 = scores.first()
    result = preds.select("epiweek", W.epiweek_start("epiweek").alias("week_start"), "actual", "predicted",
                          F.lit(mse_r2["mse"]).cast("double").alias("mse"), F.lit(mse_r2["r2"]).cast("double").alias("r2"))
    return result, summary


def log_panel_regression(spark: SparkSession, data_dir: str, k: int = 5, selection=(200750, 201152), train=(201101, 201320),
                         test=(201321, 201409), exclusions=P.DEFAULT_EXCLUSIONS) -> DataFrame:
    """Regression selected and fitted on the panel of hourly logs, with a selection range of its own.

    Articles are chosen on all weeks of the selection range; anomalous weeks are
    removed for the fit only. Returns the test weeks with predictions, mse and r2.
    """
    panel = P.minmax_scale(hourly_epiweek_panel(spark, data_dir), key="series")
    target = I.ili_target(spark, data_dir, first_epiweek=200750)
    scores = C.pearson(_paired(panel.where(F.col("epiweek").between(*selection)), target, "value"), ["series"], x="_v")
    names = [r["series"] for r in C.top_k(scores, k, name="series").orderBy("rank").collect()]
    if not names:
        return spark.createDataFrame([], PREDICTIONS)
    chosen = P.exclude_weeks(panel, exclusions).where(F.col("series").isin(names))
    wide = (chosen.groupBy("epiweek").pivot("series", names).agg(F.first("value"))
            .toDF("epiweek", *[f"f{i}" for i in range(len(names))]))
    report = keyed_path(spark, "log_panel_regression_report", data_dir, k, selection, train, test, exclusions)
    return _fit_selected(spark, wide, P.exclude_weeks(target, exclusions), names, train, test, 0.0, report)[0]


def log_title_correlation(spark: SparkSession, data_dir: str, weeks=(200801, 201401)) -> DataFrame:
    """Correlation of every English title's weekly share of requests with the surveillance target.

    A week without the title has share 0. Such weeks add nothing to a title's sums, so only
    the weeks where it occurs are aggregated, and the sums over all weeks complete the formula.
    """
    lines = S.scan_log_table(spark, table_path(data_dir, "page_log_lines"))
    parsed = S.parse_fields(lines).where("ok and project = 'en'")
    # The week is computed once a day: a join on it would otherwise be checked on every line, with the day parsed each time.
    daily = parsed.groupBy(S.file_day_key("file_name").alias("_day")).agg(F.sum("views").alias("views"))
    week = W.to_epiweek(S.day_of_key("_day"))
    totals = compute_once(daily, ["views"], epiweek=week).groupBy("epiweek").agg(F.sum("views").alias("all_views")).where("all_views > 0")
    target = P.exclude_weeks(I.ili_target(spark, data_dir)).where(F.col("epiweek").between(*weeks) & F.col("target").isNotNull())
    used = totals.join(target.select("epiweek", F.col("target").cast("double").alias("y")), "epiweek")
    work_dir(spark)
    used = used.select("*", F.avg("y").over(Window.partitionBy()).alias("_mean")).checkpoint()  # a row a week
    n, syy = used.agg(F.count(F.lit(1)), F.sum(F.pow(F.col("y") - F.col("_mean"), 2))).first()
    day = L.surviving_lines(lines).groupBy("title", S.file_day_key("file_name").alias("_day")).agg(F.sum("views").alias("views"))
    weekly = compute_once(day, ["title", "views"], epiweek=week).groupBy("title", "epiweek").agg(F.sum("views").alias("views"))
    share = F.col("views") / F.col("all_views")
    sums = weekly.join(F.broadcast(used), "epiweek").groupBy("title").agg(
        F.count(F.lit(1)).alias("weeks"), F.sum("views").alias("requests"), F.sum(share * (F.col("y") - F.col("_mean"))).alias("_sxy"),
        F.sum(share).alias("_sx"), F.var_pop(share).alias("_var"), F.min(share).alias("_low"), F.max(share).alias("_high"))
    # Spread around the mean over all weeks: that within the title's weeks and that against its empty weeks.
    sxx = F.col("weeks") * F.col("_var") + F.col("_sx") * F.col("_sx") * (1 / F.col("weeks") - 1 / F.lit(float(n or 1)))
    varies = (F.col("_low") < F.col("_high")) | (F.col("weeks") < n) & (F.col("_high") > 0)
    r = F.when(F.lit(n >= 2 and (syy or 0) > 0) & varies, F.try_divide(F.col("_sxy"), F.sqrt(sxx * F.lit(float(syy or 0)))))
    return sums.select("title", "weeks", "requests", r.alias("r"))


def nowcast_backtest(spark: SparkSession, data_dir: str, first: int = 200801, test=(201401, 201652)) -> DataFrame:
    """Each article's regression refitted for every test week on the target values published by then.

    The known values of all test weeks are one small table, with a row for each pair of test week
    and earlier week; panels meet it by week, so every article is fitted in one aggregation.
    """
    records = I.fluview_records(spark, data_dir).where("region = 'nat'")
    panel = P.exclude_weeks(I.api_panel(spark, data_dir)).where(F.col("views").isNotNull()).select("article", "epiweek", F.col("views").cast("double").alias("x"))
    tests = panel.where(F.col("epiweek").between(*test))
    nows = tests.agg(F.array_sort(F.collect_set("epiweek"))).scalar()
    earlier = P.exclude_weeks(records).where(F.col("epiweek") >= first).select("epiweek", "issue", "ili", F.explode(nows).alias("now"))
    known = (earlier.where("epiweek < now and issue <= now").groupBy("epiweek", "now")
             .agg(F.max_by("ili", F.struct("issue", "ili")).alias("y")).where("y is not null"))
    fits = panel.join(F.broadcast(known), "epiweek").groupBy("article", "now").agg(
        F.count(F.lit(1)).alias("train_weeks"), F.regr_slope("y", "x").alias("_slope"), F.avg("x").alias("_x"), F.avg("y").alias("_y"),
        (F.min("x") == F.max("x")).alias("_flat"))
    final = records.groupBy("epiweek").agg(F.max_by("ili", F.struct("issue", "ili")).alias("actual"))
    slope = F.when(F.col("_flat"), 0.0).otherwise(F.col("_slope"))
    return (tests.join(fits.withColumnRenamed("now", "epiweek"), ["article", "epiweek"]).join(F.broadcast(final), "epiweek", "left")
            .select("article", "epiweek", "train_weeks", (F.col("_y") + slope * (F.col("x") - F.col("_x"))).alias("predicted"), "actual"))


def top_article_regression(spark: SparkSession, data_dir: str, k: int = 5, train=(200801, 201226),
                           test=(201226, 201401)) -> DataFrame:
    """Multiple regression on the k most correlated articles: holdout predictions with mse and r2."""
    return selected_article_forecast(spark, data_dir, k, train, test, alpha=0.0)[0]


def lasso_forecast(spark: SparkSession, data_dir: str, k: int = 5, train=(200801, 201226),
                   test=(201226, 201401), alpha: float = 0.1) -> DataFrame:
    """The same forecast with an L1 penalty; nonzero coefficients per article are logged."""
    return selected_article_forecast(spark, data_dir, k, train, test, alpha=alpha)[0]


# --- SQL restatements (DuckDB dialect, tables registered as views under their names) ----------

TOP_CORRELATED_ARTICLES_SQL = "WITH " + I.API_PANEL_SQL + "," + I.ILI_TARGET_SQL + """,
pairs AS (
  SELECT p.article, p.value AS x, t.target AS y
  FROM scaled_api p JOIN ili_target t ON t.epiweek = p.epiweek
  WHERE p.epiweek BETWEEN 200801 AND 201401
    AND p.epiweek NOT BETWEEN 200914 AND 200939 AND p.epiweek NOT BETWEEN 201250 AND 201310
),
r AS (
  SELECT article, regr_count(y, x) AS paired_weeks,
         CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) * regr_syy(y, x) > 0
              THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
  FROM pairs GROUP BY article
)
SELECT CAST(row_number() OVER (ORDER BY r DESC, article) AS INTEGER) AS rank, article, r, paired_weeks
FROM r WHERE r IS NOT NULL ORDER BY r DESC, article LIMIT 5"""

PER_ARTICLE_FORECAST_SQL = "WITH " + I.API_PANEL_SQL + "," + I.ILI_TARGET_SQL + """,
kept AS (SELECT * FROM scaled_api
         WHERE epiweek NOT BETWEEN 200914 AND 200939 AND epiweek NOT BETWEEN 201250 AND 201310),
feat AS (
  SELECT article, epiweek, lag(value, 1) OVER (PARTITION BY article ORDER BY epiweek) AS x,
         row_number() OVER (PARTITION BY article ORDER BY epiweek) AS rn
  FROM kept
),
rows AS (
  SELECT f.article, f.epiweek, f.x, t.target AS y FROM feat f JOIN ili_target t ON t.epiweek = f.epiweek
  WHERE f.rn > 1 AND f.x IS NOT NULL AND t.target IS NOT NULL
    AND f.epiweek NOT BETWEEN 200914 AND 200939 AND f.epiweek NOT BETWEEN 201250 AND 201310
),
fit AS (
  SELECT article,
         coalesce(regr_slope(y, x) FILTER (WHERE epiweek BETWEEN 200801 AND 201401), 0) AS slope,
         coalesce(regr_intercept(y, x) FILTER (WHERE epiweek BETWEEN 200801 AND 201401),
                  avg(y) FILTER (WHERE epiweek BETWEEN 200801 AND 201401)) AS intercept,
         count(*) FILTER (WHERE epiweek BETWEEN 200801 AND 201401) AS train_weeks
  FROM rows GROUP BY article
),
scored AS (
  SELECT f.article, f.slope, f.intercept, f.train_weeks,
         avg(power(r.y - (f.intercept + f.slope * r.x), 2)) FILTER (WHERE r.epiweek BETWEEN 201401 AND 201652) AS mse,
         sum(power(r.y - (f.intercept + f.slope * r.x), 2)) FILTER (WHERE r.epiweek BETWEEN 201401 AND 201652) AS sse,
         var_pop(r.y) FILTER (WHERE r.epiweek BETWEEN 201401 AND 201652)
           * count(*) FILTER (WHERE r.epiweek BETWEEN 201401 AND 201652) AS sst,
         count(*) FILTER (WHERE r.epiweek BETWEEN 201401 AND 201652) AS test_weeks
  FROM fit f JOIN rows r ON r.article = f.article GROUP BY ALL
)
SELECT article, slope, intercept, mse, CASE WHEN sst > 0 THEN 1 - sse / sst END AS r2, train_weeks, test_weeks,
       CAST(row_number() OVER (ORDER BY CASE WHEN sst > 0 THEN 1 - sse / sst END DESC NULLS LAST, article) AS INTEGER)
         AS rank
FROM scored WHERE train_weeks > 0"""

# Fits of single-feature lines per (key, setting) over a ``rows(g, series, epiweek, x, y, tr, te)`` CTE.
_FIT_SQL = """
fit AS (
  SELECT g, series,
         coalesce(regr_slope(y, x) FILTER (WHERE tr), 0) AS slope,
         coalesce(regr_intercept(y, x) FILTER (WHERE tr), avg(y) FILTER (WHERE tr)) AS intercept,
         count(*) FILTER (WHERE tr) AS train_weeks
  FROM rows GROUP BY g, series
),
scored AS (
  SELECT f.g, f.series, f.train_weeks,
         avg(power(r.y - (f.intercept + f.slope * r.x), 2)) FILTER (WHERE r.te) AS mse,
         sum(power(r.y - (f.intercept + f.slope * r.x), 2)) FILTER (WHERE r.te) AS sse,
         var_pop(r.y) FILTER (WHERE r.te) * count(*) FILTER (WHERE r.te) AS sst
  FROM fit f JOIN rows r ON r.g = f.g AND r.series = f.series GROUP BY ALL
),
metrics AS (SELECT g, series, mse, CASE WHEN sst > 0 THEN 1 - sse / sst END AS r2 FROM scored WHERE train_weeks > 0)"""

_EXCLUDED = "NOT BETWEEN 200914 AND 200939 AND {c} NOT BETWEEN 201250 AND 201310"

LAG_OFFSET_SEARCH_SQL = "WITH " + I.API_PANEL_SQL + "," + I.ILI_TARGET_SQL + """,
kept AS (SELECT * FROM scaled_api WHERE epiweek """ + _EXCLUDED.format(c="epiweek") + """),
numbered AS (SELECT *, row_number() OVER (PARTITION BY article ORDER BY epiweek) AS rn FROM kept),
feat AS (
  SELECT n.article, n.epiweek, k.k AS g, p.value AS x
  FROM numbered n CROSS JOIN (SELECT unnest([0, 1, 2, 3, 4]) AS k) k
  JOIN numbered p ON p.article = n.article AND p.rn = n.rn - k.k
),
rows AS (
  SELECT f.g, f.article AS series, f.epiweek, f.x, t.target AS y,
         f.epiweek BETWEEN 200801 AND 201401 AS tr, f.epiweek BETWEEN 201401 AND 201652 AS te
  FROM feat f JOIN ili_target t ON t.epiweek = f.epiweek
  WHERE f.x IS NOT NULL AND t.target IS NOT NULL AND f.epiweek """ + _EXCLUDED.format(c="f.epiweek") + """
),""" + _FIT_SQL + """
SELECT series AS article, CAST(g AS INTEGER) AS "offset", mse, r2,
       (row_number() OVER (PARTITION BY series ORDER BY r2 DESC NULLS LAST, g) = 1 AND r2 IS NOT NULL) AS best
FROM metrics"""

FORECAST_SPLIT_GRID_SQL = "WITH " + I.API_PANEL_SQL + "," + I.ILI_TARGET_SQL + "," + I.HOURLY_PANEL_SQL + """,
en AS (
  SELECT year(d + CAST(3 - dayofweek(d) AS INTEGER)) * 100
           + (dayofyear(d + CAST(3 - dayofweek(d) AS INTEGER)) - 1) // 7 + 1 AS epiweek, sum(views) AS total
  FROM (SELECT CAST(ts AS DATE) AS d, views FROM project_hours WHERE project = 'en') GROUP BY 1
),
rel AS (
  SELECT series, p.epiweek, CASE WHEN en.total IS NULL OR en.total = 0 THEN NULL ELSE p.views::DOUBLE / en.total END AS value
  FROM hourly_panel p LEFT JOIN en ON en.epiweek = p.epiweek
),
api_kept AS (SELECT article AS series, epiweek, value FROM scaled_api WHERE epiweek """ + _EXCLUDED.format(c="epiweek") + """),
rel_kept AS (SELECT series, epiweek, value FROM rel WHERE epiweek """ + _EXCLUDED.format(c="epiweek") + """),
feat AS (
  SELECT 'a' AS g, series, epiweek, lag(value, 1) OVER (PARTITION BY series ORDER BY epiweek) AS x,
         row_number() OVER (PARTITION BY series ORDER BY epiweek) > 1 AS has FROM api_kept
  UNION ALL SELECT 'b', series, epiweek, value, true FROM api_kept
  UNION ALL SELECT 'c', series, epiweek, value, true FROM rel_kept
),
rows AS (
  SELECT f.g, f.series, f.epiweek, f.x, t.target AS y,
         CASE WHEN f.g = 'a' THEN f.epiweek BETWEEN 200801 AND 201401 ELSE f.epiweek BETWEEN 200751 AND 201152 END AS tr,
         CASE WHEN f.g = 'a' THEN f.epiweek BETWEEN 201401 AND 201652 ELSE f.epiweek BETWEEN 201201 AND 201408 END AS te
  FROM feat f JOIN ili_target t ON t.epiweek = f.epiweek
  WHERE f.has AND f.x IS NOT NULL AND t.target IS NOT NULL AND f.epiweek """ + _EXCLUDED.format(c="f.epiweek") + """
),""" + _FIT_SQL + """
SELECT g AS scenario, series, mse, r2,
       CAST(row_number() OVER (PARTITION BY g ORDER BY r2 DESC NULLS LAST, series) AS INTEGER) AS rank
FROM metrics"""

CORRELATION_SCENARIOS_SQL = "WITH " + I.API_PANEL_SQL + "," + I.ILI_TARGET_SQL + "," + I.HOURLY_PANEL_SQL + """,
en AS (
  SELECT year(d + CAST(3 - dayofweek(d) AS INTEGER)) * 100
           + (dayofyear(d + CAST(3 - dayofweek(d) AS INTEGER)) - 1) // 7 + 1 AS epiweek, sum(views) AS total
  FROM (SELECT CAST(ts AS DATE) AS d, views FROM project_hours WHERE project = 'en') GROUP BY 1
),
panels AS (
  SELECT 'api' AS dataset, article AS series, epiweek, views::DOUBLE AS v FROM api_panel
  UNION ALL SELECT 'raw', series, epiweek, views::DOUBLE FROM hourly_panel
  UNION ALL SELECT 'relative', series, p.epiweek,
         CASE WHEN en.total IS NULL OR en.total = 0 THEN NULL ELSE p.views::DOUBLE / en.total END
  FROM hourly_panel p LEFT JOIN en ON en.epiweek = p.epiweek
),
stages AS (SELECT unnest(['none', 'pandemic', 'preseason']) AS stage),
pairs AS (
  SELECT p.dataset, s.stage, p.series, p.v AS x, t.target AS y
  FROM panels p CROSS JOIN stages s JOIN ili_target t ON t.epiweek = p.epiweek
  WHERE (s.stage = 'none' OR p.epiweek NOT BETWEEN 200914 AND 200939)
    AND (s.stage <> 'preseason' OR p.epiweek NOT BETWEEN 201250 AND 201310)
    AND CASE WHEN s.stage = 'none' AND p.dataset = 'api' THEN p.epiweek BETWEEN 200801 AND 201652
             WHEN s.stage = 'none' THEN p.epiweek BETWEEN 200750 AND 201401
             ELSE p.epiweek BETWEEN 200801 AND 201401 END
),
r AS (
  SELECT dataset, stage, series,
         CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) * regr_syy(y, x) > 0
              THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
  FROM pairs GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, stage ORDER BY r DESC, series) AS rank FROM r WHERE r IS NOT NULL
)
SELECT dataset, stage, CAST(rank AS INTEGER) AS rank, series, r FROM ranked WHERE rank <= 5"""
