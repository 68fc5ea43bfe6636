"""Questions about any range of days, answered from one small stored summary a day instead of the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwave.functions import weeks as W
from epiwave.operators.correlation import top_k
from epiwave.plans import logs
from epiwave.session import keyed_path
from epiwave.sources import sinks

SUMMARY = "date date, version bigint, requests bigint, titles binary, top array<struct<title: string, requests: bigint>>"
TITLES_SIZE = 12  # powers of two of hashes kept a day: a relative standard error of 1.6%


def summarize_days(totals: DataFrame, share: float = 0.001) -> DataFrame:
    """One row a day: all requests, a sketch of its distinct titles, and the exact requests of its most requested titles.

    ``top`` holds the titles with more than ``share`` of the day's requests, at most 1 / share of them. Over any range of
    days, a title's sum of these is too low by ``share`` of the range's requests at most.
    """
    title = F.concat(F.lit("="), "title")  # sketches pass over empty text
    per_day = totals.groupBy("date").agg(F.sum("num_requests").alias("requests"), F.theta_sketch_agg(title, TITLES_SIZE).alias("titles"))
    day = F.broadcast(totals.groupBy("date").agg(F.sum("num_requests").alias("_all")))  # a row a day
    heavy = (totals.join(day, "date").where(F.col("num_requests") > F.col("_all") * share).groupBy("date")
             .agg(F.collect_list(F.struct("title", F.col("num_requests").alias("requests"))).alias("top")))
    return per_day.join(heavy, "date", "left").select("date", "requests", "titles", F.coalesce("top", F.array().cast("array<struct<title: string, requests: bigint>>")).alias("top"))


def day_summaries(spark: SparkSession, data_dir: str, start=None, end=None, output: str | None = None) -> DataFrame:
    """The stored summaries of days in [start, end).

    They are made from the daily title totals, which follow the dump files; only days whose totals were computed again are summarized anew.
    """
    out = output or keyed_path(spark, "day_summaries", data_dir)
    totals = logs.daily_title_totals(spark, data_dir, start, end)
    versions = logs.day_versions(spark, logs.daily_totals_path(spark, data_dir)).join(totals.select("date").distinct(), "date", "left_semi").checkpoint()
    stored = sinks.read_or_empty(spark, out, SUMMARY)
    outdated = versions.join(stored.select("date", "version"), ["date", "version"], "left_anti").checkpoint()
    if outdated.take(1):
        new = summarize_days(totals.join(F.broadcast(outdated.select("date")), "date", "left_semi"))
        logs.replace_days(spark, out, new.join(F.broadcast(outdated), "date"), outdated.select("date"), SUMMARY)
    return sinks.read_or_empty(spark, out, SUMMARY).join(F.broadcast(versions.select("date")), "date", "left_semi")


def _by_period(summaries: DataFrame) -> DataFrame:
    """Each day once for its epiweek, its calendar month and its year."""
    periods = F.array(*[F.struct(F.lit(kind).alias("period_type"), label.cast("int").alias("period")) for kind, label in (
        ("epiweek", W.to_epiweek("date")), ("month", F.date_format("date", "yyyyMM")), ("year", F.year("date")))])
    return summaries.select("*", F.inline(periods))


def top_titles(days: DataFrame, periods: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most requested titles of each group of day summaries, ties by title."""
    sums = days.select(*periods, F.inline("top").alias("title", "_n")).groupBy(*periods, "title").agg(F.sum("_n").alias("requests"))
    return top_k(sums, k, name="title", score="requests", groups=periods).select(*periods, F.col("rank").cast("int"), "title", "requests")


def top_titles_by_period(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Most requested English titles of every week, month and year, within 0.1% of the period's requests."""
    return top_titles(_by_period(day_summaries(spark, data_dir)), ["period_type", "period"], k)


def distinct_titles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct English titles of every week, month and year, within 5% (95% of cases), with exact requests and days."""
    days = _by_period(day_summaries(spark, data_dir))
    return days.groupBy("period_type", "period").agg(
        F.theta_sketch_estimate(F.theta_union_agg("titles", TITLES_SIZE)).alias("titles"), F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("days"))
