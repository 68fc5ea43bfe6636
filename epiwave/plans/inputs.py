"""Standard inputs of the jobs, read from a data folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwave.functions import weeks as W
from epiwave.functions.titles import strip_line
from epiwave.operators import panel as P
from epiwave.operators.revisions import target_series
from epiwave.sources import envelopes as E
from epiwave.sources.tables import read_table


def wiki_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wiki_responses")


def wiki_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.wiki_records(wiki_responses(spark, data_dir))


def fluview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.fluview_records(read_table(spark, data_dir, "fluview_responses"))


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_counts").select("ts", "series", "views")


def project_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "project_hours").select("ts", "project", "views")


def watchlist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist names: stripped, blanks dropped, repeats kept once; with the first line giving each."""
    lines = read_table(spark, data_dir, "watchlist")
    return (lines.select(strip_line("line").alias("name"), "line_no")
            .where(F.col("name") != "")
            .groupBy("name").agg(F.min("line_no").cast("int").alias("first_line")))


def api_panel(spark: SparkSession, data_dir: str, names: DataFrame | None = None) -> DataFrame:
    """The complete article-by-epiweek panel with two-level median fills (article, epiweek, views, imputed).

    With ``names`` (article) only those are completed, still over the weeks of all records.
    """
    responses = wiki_responses(spark, data_dir)
    records = E.wiki_records(responses)
    articles = responses.select(F.explode("articles").alias("article")).distinct()
    weeks = P.week_set(records)
    if names is not None:
        articles = articles.join(names, "article", "left_semi")
        records = records.join(names, "article", "left_semi")
    cells = P.complete_cells(records, articles, weeks)
    return P.impute_two_level(cells)


def scaled_api_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """API panel with each article min-max scaled over all its weeks: article, epiweek, value."""
    return P.minmax_scale(api_panel(spark, data_dir)).select("article", "epiweek", "value")


def ili_target(spark: SparkSession, data_dir: str, region: str = "nat", measure: str = "ili",
               first_epiweek: int = 200801, last_epiweek: int = 201652) -> DataFrame:
    """The weekly surveillance target at its latest issue: epiweek, target, issue."""
    return target_series(fluview_records(spark, data_dir), region, measure, first_epiweek, last_epiweek)


def comment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct comments (re-ingested copies removed): comment_id, created_utc, created, subreddit."""
    raw = read_table(spark, data_dir, "forum_comments").select("comment_id", "created_utc", "subreddit")
    first = raw.groupBy("comment_id").agg(F.min("created_utc").alias("created_utc"),
                                          F.min("subreddit").alias("subreddit"))
    return first.select("comment_id", "created_utc", "subreddit",
                        W.epoch_seconds_to_timestamp("created_utc").alias("created"))


# --- SQL restatements of the inputs (DuckDB dialect), shared by the jobs' restatements ----------

# Records of successful article-view responses, one row per record.
WIKI_RECORDS_SQL = """
wiki_rec AS (
  SELECT response_id, requested_at, e.article AS article, e.epiweek AS epiweek, e."count" AS c,
         e.total AS total, e.hour AS hour
  FROM (SELECT response_id, requested_at, unnest(epidata) AS e FROM wiki_responses WHERE result = 1)
),
wiki_obs AS (
  SELECT article, epiweek, first(c ORDER BY requested_at DESC, response_id DESC) AS c,
         first(total ORDER BY requested_at DESC, response_id DESC) AS total
  FROM wiki_rec WHERE c IS NOT NULL GROUP BY article, epiweek
)"""

# The two-level median panel of all named articles over all record weeks.
API_PANEL_SQL = WIKI_RECORDS_SQL + """,
panel_grid AS (
  SELECT a.article, w.epiweek, o.c
  FROM (SELECT DISTINCT unnest(articles) AS article FROM wiki_responses) a
  CROSS JOIN (SELECT DISTINCT epiweek FROM wiki_rec) w
  LEFT JOIN wiki_obs o ON o.article = a.article AND o.epiweek = w.epiweek
),
panel_l1 AS (SELECT *, coalesce(c, median(c) OVER (PARTITION BY article, epiweek // 100)) AS v1 FROM panel_grid),
panel_l2 AS (SELECT *, coalesce(v1, median(v1) OVER (PARTITION BY article)) AS v2 FROM panel_l1),
api_panel AS (
  SELECT article, CAST(epiweek AS INTEGER) AS epiweek,
         CASE WHEN c IS NOT NULL THEN CAST(c AS BIGINT) ELSE CAST(trunc(v2) AS BIGINT) END AS views,
         c IS NULL AS imputed
  FROM panel_l2
),
scaled_api AS (
  SELECT article, epiweek,
         CASE WHEN max(views) OVER (PARTITION BY article) = min(views) OVER (PARTITION BY article) THEN NULL
              ELSE (views - min(views) OVER (PARTITION BY article))::DOUBLE
                   / (max(views) OVER (PARTITION BY article) - min(views) OVER (PARTITION BY article)) END AS value
  FROM api_panel
)"""

# Deduplicated surveillance records and the national ILI target at the latest issue, 200801-201652.
ILI_TARGET_SQL = """
flu_rec AS (
  SELECT DISTINCT e.release_date AS release_date, e.region AS region, e.issue AS issue, e.epiweek AS epiweek,
         e.lag AS lag, e.num_ili AS num_ili, e.num_patients AS num_patients, e.num_providers AS num_providers,
         e.wili AS wili, e.ili AS ili
  FROM (SELECT unnest(epidata) AS e FROM fluview_responses WHERE result = 1)
),
ili_target AS (
  SELECT epiweek, first(ili ORDER BY issue DESC, ili DESC NULLS LAST) AS target, max(issue) AS issue
  FROM flu_rec WHERE region = 'nat' AND epiweek BETWEEN 200801 AND 201652 GROUP BY epiweek
)"""

# Weekly sums of hourly article counts, series x epiweek 200750-201409, zero-filled.
HOURLY_PANEL_SQL = """
hourly_named AS (
  SELECT CASE WHEN length(series) >= 3 THEN lower(substr(series, 4)) ELSE series END AS s,
         CAST(ts AS DATE) AS d, views FROM hourly_counts
),
hourly_weeks AS (
  SELECT CAST(year(ws + 3) * 100 + (dayofyear(ws + 3) - 1) // 7 + 1 AS INTEGER) AS epiweek
  FROM (SELECT CAST(unnest(generate_series(DATE '2007-12-09', DATE '2014-02-23', INTERVAL 7 DAY)) AS DATE) AS ws)
),
hourly_agg AS (
  SELECT s, year(d + CAST(3 - dayofweek(d) AS INTEGER)) * 100 + (dayofyear(d + CAST(3 - dayofweek(d) AS INTEGER)) - 1) // 7 + 1 AS epiweek,
         sum(views) AS v
  FROM hourly_named GROUP BY ALL
),
hourly_panel AS (
  SELECT n.s AS series, w.epiweek, CAST(coalesce(a.v, 0) AS BIGINT) AS views
  FROM (SELECT DISTINCT s FROM hourly_named) n CROSS JOIN hourly_weeks w
  LEFT JOIN hourly_agg a ON a.s = n.s AND a.epiweek = w.epiweek
)"""
