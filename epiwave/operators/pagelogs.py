"""Cleaning and rolling up hourly page-count dump lines.

All steps are column expressions and hash aggregations, so a day range of dumps
is one plan with one shuffle per rollup. Partial (map-side) aggregation keeps a
title that dominates the logs from concentrating raw lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwave.functions import titles as T
from epiwave.operators.rows import compute_once
from epiwave.sources.pagelogs import day_of_key, file_day_key, file_hour, file_hour_key, hour_of_key, parse_fields


def classify_lines(lines: DataFrame, project: str = "en", loose_file_rule: bool = False,
                   decode_twice: bool = True) -> DataFrame:
    """Parsed lines of one project with their cleaned title, drop reason and canonical title.

    Columns: file_name, raw_title, views, cleaned, reason (NULL when kept), title.
    Unparseable lines and other projects are removed.
    """
    parsed = parse_fields(lines).where(F.col("ok") & (F.col("project") == F.lit(project)))
    cleaned = compute_once(parsed, ["file_name", "raw_title", "views"], cleaned=T.clean_title("raw_title"))
    return cleaned.select(
        "file_name", "raw_title", "views", "cleaned",
        T.drop_reason("cleaned", loose_file_rule).alias("reason"),
    ).select(
        "*", F.when(F.col("reason").isNull(), T.canonical_title("cleaned", decode_twice)).alias("title"),
    )


def surviving_lines(lines: DataFrame, project: str = "en", loose_file_rule: bool = False,
                    decode_twice: bool = True) -> DataFrame:
    """Lines that survive cleaning: file_name, raw_title, views, title."""
    return (classify_lines(lines, project, loose_file_rule, decode_twice)
            .where(F.col("reason").isNull())
            .select("file_name", "raw_title", "views", "title"))


def daily_totals(survivors: DataFrame) -> DataFrame:
    """Per (date, title): surviving lines (repeats counted) and summed requests."""
    return (survivors
            .groupBy(file_day_key("file_name").alias("_day"), "title")
            .agg(F.count(F.lit(1)).alias("num_entries"), F.sum("views").alias("num_requests"))
            .select(day_of_key("_day").alias("date"), "title", "num_entries", "num_requests"))


def hourly_title_series(survivors: DataFrame, titles_df: DataFrame | None = None) -> DataFrame:
    """Per (title, hour) of the chosen titles: summed views and surviving lines."""
    rows = survivors
    if titles_df is not None:
        rows = rows.join(titles_df.select(F.col("title")).distinct(), "title", "left_semi")
    return (rows.groupBy("title", file_hour_key("file_name").alias("_hour"))
            .agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("lines"))
            .select("title", hour_of_key("_hour").alias("hour"), "views", "lines"))


def filter_audit(lines: DataFrame, project: str = "en", loose_file_rule: bool = False) -> DataFrame:
    """Per (date, reason): lines and requests, where reason is a drop rule, 'kept' or 'malformed'."""
    parsed = parse_fields(lines).where(~F.col("ok") | (F.col("project") == F.lit(project)))
    parsed = compute_once(parsed, ["file_name", "ok", "views"], _cleaned=T.clean_title("raw_title"))
    reason = F.when(~F.col("ok"), F.lit("malformed")).otherwise(
        F.coalesce(T.drop_reason("_cleaned", loose_file_rule), F.lit("kept")))
    return (parsed
            .select(file_day_key("file_name").alias("_day"), reason.alias("reason"),
                    F.coalesce(F.col("views"), F.lit(0)).alias("views"))
            .groupBy("_day", "reason")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("views").cast("bigint").alias("requests"))
            .select(day_of_key("_day").alias("date"), "reason", "lines", "requests"))


def canonical_title_map(lines: DataFrame, project: str = "en") -> DataFrame:
    """Per distinct raw title spelling that survives: its canonical title, lines and requests.

    The aggregation runs on the raw spelling first, so the title is decoded once
    per distinct spelling rather than once per line.
    """
    parsed = parse_fields(lines).where(F.col("ok") & (F.col("project") == F.lit(project)))
    per_raw = parsed.groupBy("raw_title").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("views").alias("requests"))
    cleaned = compute_once(per_raw, ["raw_title", "lines", "requests"], _cleaned=T.clean_title("raw_title"))
    return (cleaned.where(T.is_kept_title("_cleaned"))
            .select("raw_title", T.canonical_title("_cleaned").alias("title"), "lines", "requests"))


def day_scan(lines: DataFrame) -> DataFrame:
    """Per day: files, hours, all lines and unparseable lines."""
    parsed = parse_fields(lines)
    return (parsed
            .groupBy(file_day_key("file_name").alias("_day"))
            .agg(F.countDistinct("file_name").alias("files"),
                 F.countDistinct(file_hour_key("file_name")).alias("hours"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if(~F.col("ok")).alias("bad_lines"))
            .select(day_of_key("_day").alias("date"), "files", "hours", "lines", "bad_lines"))


def file_inventory(lines: DataFrame) -> DataFrame:
    """Per file: its hour, lines, distinct lines, repeats and how many names share its hour."""
    # Distinct lines per file: de-duplicate (file, line) with a partial aggregate
    # first, so a large file is spread over tasks by line hash.
    per_line = lines.groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_line.groupBy("file_name").agg(
        F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
    per_file = per_file.select(
        "file_name", file_hour("file_name").alias("hour"), "lines", "distinct_lines",
        (F.col("lines") - F.col("distinct_lines")).alias("repeated"))
    names = per_file.groupBy("hour").agg(F.count(F.lit(1)).alias("names_for_hour"))
    return per_file.join(names, "hour").select(
        "file_name", "hour", "lines", "distinct_lines", "repeated", "names_for_hour")
