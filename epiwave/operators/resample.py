"""Time bucketing: hours to days and weeks, events to years and weeks, with zero-filled gaps.

Buckets are computed as column expressions (never a range join against a
calendar), then aggregated with map-side partial aggregation. Gaps inside a
series' span are filled by exploding a generated sequence of buckets per
series, which is bounded by the span's length.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiwave.functions import weeks as W
from epiwave.functions.titles import series_article_name


def epiweek_panel(hourly: DataFrame, first_epiweek: int = 200750, last_epiweek: int = 201409,
                  normalize_names: bool = True) -> DataFrame:
    """Complete series-by-epiweek panel of weekly sums of hourly views; 0 for empty weeks.

    Every series in the input gets every week of the inclusive range. Series
    names lose their project prefix and are lowercased (equal names are summed).
    """
    name = series_article_name("series") if normalize_names else F.col("series")
    lo = W.epiweek_start_of(first_epiweek)
    hi = W.epiweek_start_of(last_epiweek)
    ts = F.col("ts")
    in_range = (ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.date_add(F.lit(hi), 7).cast("timestamp_ntz"))
    # One pass: rows outside the range keep their series (for the grid) with no week.
    weekly = (hourly.select(name.alias("series"),
                            F.when(in_range, W.to_epiweek(ts)).alias("epiweek"), "views")
              .groupBy("series", "epiweek").agg(F.sum("views").alias("views")))
    in_weeks = weekly.where(F.col("epiweek").isNotNull())
    grid = (weekly.select("series").distinct()
            .select("series", F.explode(W.epiweeks_between(F.lit(first_epiweek), F.lit(last_epiweek))).alias("epiweek")))
    return (grid.join(in_weeks, ["series", "epiweek"], "left")
            .select("series", "epiweek", F.coalesce("views", F.lit(0)).cast("bigint").alias("views")))


def outage_periods(hourly: DataFrame) -> DataFrame:
    """Runs of hours without any row of a series, between its first and last: series, from_epiweek, to_epiweek.

    Series are named and merged as in ``epiweek_panel``. An hour with a null count is no outage.
    """
    hours = hourly.select(series_article_name("series").alias("series"), "ts").distinct()
    next_hour = F.lead("ts").over(Window.partitionBy("series").orderBy("ts"))
    gaps = hours.select("series", F.expr("ts + INTERVAL 1 HOUR").alias("_first"), (next_hour - F.expr("INTERVAL 1 HOUR")).alias("_last")).where("_first <= _last")
    return gaps.select("series", W.to_epiweek("_first").alias("from_epiweek"), W.to_epiweek("_last").alias("to_epiweek"))


def project_epiweek_totals(project_hours: DataFrame, project: str = "en",
                           first_epiweek: int | None = None, last_epiweek: int | None = None) -> DataFrame:
    """Weekly totals of one project's hourly views: epiweek, total."""
    rows = project_hours.where(F.col("project") == F.lit(project))
    if first_epiweek is not None:
        rows = rows.where(F.col("ts") >= F.lit(W.epiweek_start_of(first_epiweek)).cast("timestamp_ntz"))
    if last_epiweek is not None:
        end = F.date_add(F.lit(W.epiweek_start_of(last_epiweek)), 7).cast("timestamp_ntz")
        rows = rows.where(F.col("ts") < end)
    return rows.groupBy(W.to_epiweek("ts").alias("epiweek")).agg(F.sum("views").alias("total"))


def hourly_to_daily(hourly: DataFrame) -> DataFrame:
    """Per exact series and calendar date: summed non-NULL views and rows; 0 for empty days."""
    daily = (hourly.groupBy("series", F.to_date("ts").alias("date"))
             .agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("hours")))
    span = daily.groupBy("series").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    grid = span.select("series", F.explode(W.days_between("_lo", "_hi")).alias("date"))
    return (grid.join(daily, ["series", "date"], "left")
            .select("series", "date",
                    F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
                    F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours")))


def saturday_weeks(hourly: DataFrame) -> DataFrame:
    """Per exact series: sums over Sunday-Saturday weeks labelled by the Saturday, gaps as 0."""
    weekly = (hourly.groupBy("series", W.week_end_saturday("ts").alias("week_end"))
              .agg(F.sum("views").alias("views")))
    span = weekly.groupBy("series").agg(F.min("week_end").alias("_lo"), F.max("week_end").alias("_hi"))
    grid = span.select("series", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    return (grid.join(weekly, ["series", "week_end"], "left")
            .select("series", "week_end", F.coalesce("views", F.lit(0)).cast("bigint").alias("views")))


def yearly_counts(events: DataFrame, time_col: str = "created") -> DataFrame:
    """Events per calendar year, 0 for empty years between the first and the last."""
    per_year = events.groupBy(F.year(time_col).alias("year")).agg(F.count(F.lit(1)).alias("comments"))
    span = per_year.agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    grid = span.select(F.explode(F.sequence("_lo", "_hi")).alias("year"))
    return (grid.join(per_year, "year", "left")
            .select(F.col("year").cast("int"), F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments")))


def monday_weeks(events: DataFrame, time_col: str = "created") -> DataFrame:
    """Events per Monday-to-Sunday week labelled by its Sunday, 0 for empty weeks in the span."""
    per_week = events.groupBy(W.week_end_sunday(time_col).alias("week_end")).agg(F.count(F.lit(1)).alias("comments"))
    span = per_week.agg(F.min("week_end").alias("_lo"), F.max("week_end").alias("_hi"))
    grid = span.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    return (grid.join(per_week, "week_end", "left")
            .select("week_end", F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments")))


def epiweek_counts(events: DataFrame, first_year: int, last_year: int, time_col: str = "created") -> DataFrame:
    """Events per MMWR week for every week of the epi-years, 0 included."""
    per_week = events.groupBy(W.to_epiweek(time_col).alias("epiweek")).agg(F.count(F.lit(1)).alias("comments"))
    last_label = W.epiweek_of(W.epiweek_start_of((last_year + 1) * 100 + 1) - _dt.timedelta(days=1))
    grid = events.sparkSession.range(1).select(
        F.explode(W.epiweeks_between(F.lit(first_year * 100 + 1), F.lit(last_label))).alias("epiweek"))
    return (grid.join(per_week, "epiweek", "left")
            .select("epiweek", F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments")))
