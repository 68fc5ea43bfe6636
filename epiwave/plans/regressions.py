"""Jobs that fit many multi-feature regressions of the surveillance target in one plan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiwave.operators import correlation as C
from epiwave.operators import panel as P
from epiwave.operators import regression as G
from epiwave.plans import comments, panels
from epiwave.plans import inputs as I
from epiwave.session import keyed_path, work_dir
from epiwave.sources import sinks

Weeks = tuple[int, int]

#: Training and test weeks, both inclusive, under the names used in the results.
SPLITS: dict[str, tuple[Weeks, Weeks]] = {
    "a": ((200801, 201401), (201401, 201652)),
    "b": ((200751, 201152), (201201, 201408)),
    "c": ((200801, 201226), (201226, 201401)),
    "d": ((201101, 201320), (201321, 201409)),
}


def _weekly_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three weekly panels under one another: panel, series, epiweek, value."""
    raw = P.minmax_scale(panels.hourly_epiweek_panel(spark, data_dir), key="series")
    return (I.scaled_api_panel(spark, data_dir).select(F.lit("api").alias("panel"), F.col("article").alias("series"), "epiweek", "value")
            .unionByName(raw.select(F.lit("raw").alias("panel"), "series", "epiweek", "value"))
            .unionByName(panels.relative_panel(spark, data_dir).select(F.lit("relative").alias("panel"), "series", "epiweek", F.col("share").alias("value"))))


def _in_splits(splits: Mapping[str, tuple[Weeks, Weeks]]) -> Column:
    """The splits that use a week, with whether they train or test on it."""
    week = F.col("epiweek")
    named = F.array(*[F.struct(F.lit(name).alias("split"), week.between(*train).alias("in_train"), week.between(*test).alias("in_test"))
                      for name, (train, test) in splits.items()])
    return F.filter(named, lambda s: s.in_train | s.in_test)


def _fit_and_score(rows: DataFrame, keys: Sequence[str], penalties: Sequence[float] = (0.0,)) -> tuple[DataFrame, DataFrame]:
    """Models of the training rows, and their scores on the test rows."""
    fits = G.fit_groups(rows.where("in_train"), keys, penalties)
    return fits, G.holdout_scores_by_group(rows.where("in_test"), fits, keys)


def regression_setting_grid(spark: SparkSession, data_dir: str, k: int = 5, splits: Mapping[str, tuple[Weeks, Weeks]] = SPLITS,
                            offsets: Sequence[int] = (0, 1)) -> DataFrame:
    """The multiple regression for every panel, split and forecast offset, with its holdout error.

    For each panel and split, the ``k`` series that follow the target best in the training weeks are chosen; a table in
    the work folder lists them. The target is then fitted on their values ``offset`` rows earlier.
    """
    work_dir(spark)
    target = P.exclude_weeks(I.ili_target(spark, data_dir, first_epiweek=200750)).where("target is not null").select(
        "epiweek", F.col("target").cast("double").alias("target"))
    series = Window.partitionBy("panel", "series").orderBy("epiweek")
    lagged = F.array(*[F.struct(F.lit(o).alias("offset"), (F.lag("value", o).over(series) if o else F.col("value")).alias("value")) for o in offsets])
    weekly = P.exclude_weeks(_weekly_panels(spark, data_dir)).select("panel", "series", "epiweek", "value", lagged.alias("lagged"))
    # One row a week, so it is broadcast.
    rows = weekly.join(F.broadcast(target), "epiweek").select("*", F.inline(_in_splits(splits))).checkpoint()
    scores = C.pearson(rows.where("in_train"), ["panel", "split", "series"])
    path = keyed_path(spark, "regression_setting_grid_series", data_dir, k, sorted(splits.items()))
    C.top_k(scores, k, name="series", groups=("panel", "split")).select("panel", "split", "rank", "series", "r").write.mode("overwrite").parquet(path)
    chosen = spark.read.parquet(path)
    used = chosen.groupBy("panel", "split").agg(F.count(F.lit(1)).cast("int").alias("series_used"))
    setting = ["panel", "split", "offset"]
    own = rows.join(F.broadcast(chosen), ["panel", "split", "series"])  # k rows for each panel and split
    weeks = (own.select("panel", "split", "rank", "epiweek", "target", "in_train", "in_test", F.inline("lagged"))
             .groupBy(*setting, "epiweek", "target", "in_train", "in_test")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "value"))).alias("_values")))
    complete = (weeks.join(F.broadcast(used), ["panel", "split"]).where(F.size("_values") == F.col("series_used"))
                .where(F.forall("_values", lambda v: v.value.isNotNull())).withColumn("features", F.col("_values.value")).drop("_values").checkpoint())
    _, scored = _fit_and_score(complete, setting)
    counts = complete.groupBy(*setting).agg(F.count_if("in_train").alias("train_weeks"), F.count_if("in_test").alias("test_weeks"))
    settings = used.select("panel", "split", F.explode(F.array(*map(F.lit, offsets))).alias("offset"), "series_used")
    return settings.join(counts, setting, "left").join(scored, setting, "left").select(
        *setting, "series_used", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("train_weeks", "test_weeks")], "mse", "r2")


def lasso_penalty_path(spark: SparkSession, data_dir: str, k: int = 10, penalties: Sequence[float] = (0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 1.0),
                       train: Weeks = (200801, 201226), test: Weeks = (201226, 201401)) -> DataFrame:
    """Weights and holdout error of the article regression for a range of lasso penalties.

    The ``k`` articles that follow the target best in the training weeks compete; one row per penalty and article.
    """
    work_dir(spark)
    target = P.exclude_weeks(I.ili_target(spark, data_dir)).where("target is not null").select("epiweek", F.col("target").cast("double").alias("target"))
    panel = P.exclude_weeks(I.scaled_api_panel(spark, data_dir))
    rows = panel.join(F.broadcast(target), "epiweek").select("*", F.inline(_in_splits({"": (train, test)}))).checkpoint()
    chosen = C.top_k(C.pearson(rows.where("in_train"), ["article"]), k, name="article").select("article", "rank").checkpoint()
    weeks = (rows.join(F.broadcast(chosen), "article").where("value is not null").groupBy("epiweek", "target", "in_train", "in_test")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "value"))).alias("_values")))
    complete = weeks.where(F.size("_values") == chosen.agg(F.count(F.lit(1))).scalar()).select(
        F.lit(0).alias("model"), "target", "in_train", "in_test", F.col("_values.value").alias("features")).checkpoint()
    fits, scored = _fit_and_score(complete, ["model"], penalties)
    weights = fits.select("penalty", "intercept", F.posexplode("weights").alias("at", "weight"))
    return (weights.join(F.broadcast(chosen), F.col("at") == F.col("rank") - 1).join(scored, "penalty", "left")
            .select(F.col("penalty").alias("alpha"), "article", "weight", "intercept", "mse", "r2"))


def signal_source_comparison(spark: SparkSession, data_dir: str, train: Weeks = (201201, 201401), test: Weeks = (201401, 201652),
                             excluded: Sequence[Weeks] = ((201250, 201310),)) -> DataFrame:
    """How well article views, tweets and comments predict the same week's target, alone and in every combination.

    All models use the weeks for which every signal and the target are known, so their errors compare.
    """
    work_dir(spark)
    views = I.api_panel(spark, data_dir).groupBy("epiweek").agg(F.sum("views").cast("double").alias("views"))
    tweets = panels.twitter_signal_rollup(spark, data_dir).groupBy(F.col("period").alias("epiweek")).agg(F.sum("tweets").cast("double").alias("tweets"))
    shares = comments.epiweek_shares(I.comment_events(spark, data_dir)).select("epiweek", F.col("share").alias("comments"))
    target = I.ili_target(spark, data_dir).where("target is not null").select("epiweek", F.col("target").cast("double").alias("target"))
    weeks = target.join(views, "epiweek").join(shares, "epiweek").join(tweets, "epiweek", "left").fillna(0.0, ["tweets"])
    names = ("comments", "tweets", "views")
    models = F.array(*[F.struct(F.lit("+".join(some)).alias("signals"), F.array(*some).alias("features"))
                       for n in range(1, len(names) + 1) for some in combinations(names, n)])
    known = P.exclude_weeks(weeks, excluded).where("views is not null and comments is not null")
    rows = known.select("*", F.inline(_in_splits({"": (train, test)}))).select("target", "in_train", "in_test", F.inline(models)).checkpoint()
    _, scored = _fit_and_score(rows, ["signals"])
    counts = rows.groupBy("signals").agg(F.count_if("in_train").alias("train_weeks"), F.count_if("in_test").alias("test_weeks"))
    return counts.join(scored, "signals", "left").select("signals", "train_weeks", "test_weeks", "mse", "r2")
