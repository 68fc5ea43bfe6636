"""Jobs that build, audit, complete and reshape weekly article panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwave.functions import weeks as W
from epiwave.functions.selectors import matches
from epiwave.functions.titles import series_article_name
from epiwave.operators import panel as P
from epiwave.operators import resample as R
from epiwave.plans import inputs as I
from epiwave.session import keyed_path
from epiwave.sources import envelopes as E
from epiwave.sources import sinks
from epiwave.sources.files import scan_dated_target_csv, scan_wide_hourly_csv
from epiwave.sources.tables import read_table, table_path

def envelope_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per record of every successful stored article-view response."""
    return I.wiki_records(spark, data_dir)


def envelope_errors(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every stored API response (both endpoints) that did not succeed; strict mode fails instead."""
    wiki = read_table(spark, data_dir, "wiki_responses")
    flu = read_table(spark, data_dir, "fluview_responses")
    return E.envelope_errors(wiki, strict).unionByName(E.envelope_errors(flu, strict))


def json_response_records(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per record of every successful response in a folder of raw JSON lines.

    Broken documents, with their text, and responses that did not succeed are listed in tables of the work folder.
    """
    responses = E.scan_json_responses(spark, folder)
    whole = responses.where("broken is null")
    sinks.report(responses.where("broken is not null").select("file", "broken"), keyed_path(spark, "broken_responses", folder), "responses are broken")
    sinks.report(E.envelope_errors(whole), keyed_path(spark, "failed_json_responses", folder), "failed responses were skipped")
    return E.wiki_records(whole)


def wiki_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article-weeks whose stored counts disagree across fetches."""
    rec = I.wiki_records(spark, data_dir).where(F.col("count").isNotNull())
    agg = rec.groupBy("article", "epiweek").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.countDistinct("count").alias("distinct_counts"),
        F.min("count").alias("min_count"), F.max("count").alias("max_count"),
        F.max_by("count", F.struct("requested_at", "response_id")).alias("latest_count"))
    return agg.where(F.col("distinct_counts") >= 2)


def wiki_weekly_panel(spark: SparkSession, data_dir: str, output: str | None = None,
                      reuse: bool = True) -> DataFrame:
    """The panel job: complete article-by-epiweek panel with two-level median fills, as a snapshot.

    Failed responses are skipped and listed in a table beside the result. The
    raw records and the panel are written as Parquet snapshots; a rerun on
    unchanged input reads them, and new or changed response files lead to new ones.
    """
    version = sinks.input_version(spark, table_path(data_dir, "wiki_responses"))
    base = f"{output}/{version}" if output else keyed_path(spark, "wiki_weekly_panel", data_dir, version)
    responses = I.wiki_responses(spark, data_dir)
    if not (reuse and sinks.path_exists(spark, f"{base}/panel")):
        sinks.report(E.envelope_errors(responses), f"{base}/failed_responses", "failed responses were skipped")
    records = sinks.snapshot(spark, f"{base}/records", lambda: E.wiki_records(responses), reuse)

    def build():
        articles = responses.select(F.explode("articles").alias("article")).distinct()
        return P.impute_two_level(P.complete_cells(records, articles, P.week_set(records)))

    return sinks.snapshot(spark, f"{base}/panel", build, reuse).select("article", "epiweek", "views", "imputed")


def pivot_panel(spark: SparkSession, data_dir: str, articles: Sequence[str] | None = None) -> DataFrame:
    """Wide epiweek-by-article table of the latest non-NULL counts; absent cells NULL."""
    latest = P.latest_counts(I.wiki_records(spark, data_dir))
    return P.pivot_wide(latest, articles)


def _observed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    records = I.wiki_records(spark, data_dir)
    return records, P.latest_counts(records)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel over all seen weeks with gaps filled by each article's exact median (not truncated)."""
    records, observed = _observed(spark, data_dir)
    articles = observed.select("article").distinct()
    return P.impute_median(P.complete_cells(records, articles, P.week_set(records)))


def approx_median_impute(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """As impute_median, with an approximate median (rank error at most n / accuracy)."""
    records, observed = _observed(spark, data_dir)
    articles = observed.select("article").distinct()
    return P.impute_median(P.complete_cells(records, articles, P.week_set(records)), approximate=True,
                           accuracy=accuracy)


def fill_week_53(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed cells plus week 53 of 53-week years where an article lacks it."""
    records, observed = _observed(spark, data_dir)
    years = records.select(W.epiweek_year("epiweek").alias("y")).distinct().where(W.weeks_in_epiyear("y") == 53)
    return P.fill_week_53(observed, P.week_set(years, "y"))


def watchlist_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """API panel rows of the articles named in the watchlist (exact names)."""
    names = I.watchlist_names(spark, data_dir).select(F.col("name").alias("article"))
    return I.api_panel(spark, data_dir, names)


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watchlist name: weeks with API data and rows in the hourly series."""
    names = I.watchlist_names(spark, data_dir)
    api = (I.wiki_records(spark, data_dir).where(F.col("count").isNotNull())
           .groupBy(F.col("article").alias("name")).agg(F.countDistinct("epiweek").alias("api_weeks")))
    hourly = (I.hourly_counts(spark, data_dir)
              .groupBy(series_article_name("series").alias("name")).agg(F.count(F.lit(1)).alias("hourly_rows")))
    return (names.join(api, "name", "left").join(hourly, "name", "left")
            .select("name", "first_line",
                    F.coalesce("api_weeks", F.lit(0)).cast("bigint").alias("api_weeks"),
                    F.coalesce("hourly_rows", F.lit(0)).cast("bigint").alias("hourly_rows")))


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """API panel with each article scaled to [0, 1]; NULL for constant articles."""
    return I.scaled_api_panel(spark, data_dir)


def exclude_periods(spark: SparkSession, data_dir: str, ranges=P.DEFAULT_EXCLUSIONS) -> DataFrame:
    """API panel without the anomalous week ranges."""
    return P.exclude_weeks(I.api_panel(spark, data_dir), ranges)


def lag_series(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Each article's views shifted k rows later within its remaining (non-excluded) weeks."""
    panel = P.exclude_weeks(I.api_panel(spark, data_dir))
    return P.lag_rows(panel, k).select("article", "epiweek", "lagged")


def epiweek_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record epiweek with its MMWR Sunday and the Monday-based variant."""
    weeks = I.wiki_records(spark, data_dir).select("epiweek").distinct()
    return weeks.select("epiweek", W.epiweek_start("epiweek").alias("mmwr_start"),
                        W.monday_week_start("epiweek").alias("monday_variant"))


def wiki_share_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest article views per week as a share of that week's project total."""
    latest = P.latest_counts(I.wiki_records(spark, data_dir), extra=("total",))
    return latest.select("article", "epiweek", F.col("count").alias("views"), "total",
                         F.try_divide(F.col("count").cast("double"), F.col("total").cast("double")).alias("share"))


def hourly_epiweek_panel(spark: SparkSession, data_dir: str, first_epiweek: int = 200750,
                         last_epiweek: int = 201409) -> DataFrame:
    """The hourly rollup job: complete series-by-epiweek panel of weekly sums, 0 for empty weeks."""
    return R.epiweek_panel(I.hourly_counts(spark, data_dir), first_epiweek, last_epiweek)


def outage_free_panel(spark: SparkSession, data_dir: str, periods: DataFrame | None = None) -> DataFrame:
    """The hourly-log panel without the weeks of a table of exclusion periods (series, from_epiweek, to_epiweek).

    A period without a series holds for all. By default these are the two anomalous
    periods and each series' own outages. The periods used are written to a table of the work folder.
    """
    hourly = I.hourly_counts(spark, data_dir)
    if periods is None:
        always = spark.createDataFrame([(None, *r) for r in P.DEFAULT_EXCLUSIONS], P.PERIODS)
        periods = always.unionByName(R.outage_periods(hourly))
    path = keyed_path(spark, "exclusion_periods", data_dir)
    periods.write.mode("overwrite").parquet(path)
    return P.drop_periods(R.epiweek_panel(hourly), spark.read.schema(P.PERIODS).parquet(path), "series")


def relative_panel(spark: SparkSession, data_dir: str, first_epiweek: int = 200750,
                   last_epiweek: int = 201409) -> DataFrame:
    panel = R.epiweek_panel(I.hourly_counts(spark, data_dir), first_epiweek, last_epiweek)
    totals = R.project_epiweek_totals(I.project_hours(spark, data_dir), "en", first_epiweek, last_epiweek)
    return P.share(panel, totals).select("series", "epiweek", "share")


def relative_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly article views as a share of the English project's weekly views."""
    return relative_panel(spark, data_dir)


def mean_normalize(spark: SparkSession, data_dir: str, first_epiweek: int | None = None,
                   last_epiweek: int | None = None) -> DataFrame:
    """Hourly epiweek panel centred on each series' mean and divided by its range."""
    panel = R.epiweek_panel(I.hourly_counts(spark, data_dir))
    panel = panel.where(matches("epiweek", None if first_epiweek is None and last_epiweek is None
                                else [(first_epiweek or 0, last_epiweek or 999999)]))
    return P.mean_normalize(panel).select("series", "epiweek", "value")


def hourly_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sums and row counts per exact series, 0 for empty days inside each series' span."""
    return R.hourly_to_daily(I.hourly_counts(spark, data_dir))


def hourly_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: span, expected and present hours, missing hours, repeated rows, NULL views."""
    hourly = I.hourly_counts(spark, data_dir)
    agg = hourly.groupBy("series").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.countDistinct("ts").alias("present_hours"), F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("views").isNull()).alias("null_views"))
    expected = (F.floor((F.unix_micros(F.col("last_ts").cast("timestamp"))
                         - F.unix_micros(F.col("first_ts").cast("timestamp"))) / 3_600_000_000) + 1)
    return agg.select("series", "first_ts", "last_ts", expected.cast("bigint").alias("expected_hours"),
                      "present_hours", (expected - F.col("present_hours")).cast("bigint").alias("missing_hours"),
                      (F.col("_rows") - F.col("present_hours")).alias("repeated_rows"), "null_views")


def hourly_target_comparison(spark: SparkSession, data_dir: str, window_start: str = "2011-01-01",
                             window_end: str = "2014-01-04") -> DataFrame:
    """Saturday-ending weekly sums per series, mean-normalized, beside the daily target on that Saturday."""
    weekly = R.saturday_weeks(I.hourly_counts(spark, data_dir))
    weekly = weekly.where(F.col("week_end").between(F.lit(window_start).cast("date"), F.lit(window_end).cast("date")))
    return _beside_daily_target(weekly, read_table(spark, data_dir, "daily_wili"))


def _beside_daily_target(weekly: DataFrame, daily: DataFrame) -> DataFrame:
    """Weekly views, mean-normalized over the given weeks, beside the daily target of each week's Saturday."""
    normalized = P.mean_normalize(weekly, key="series", value="views", out="normalized")
    # One row per calendar day at most (a few repeated dates), so the target is bounded and broadcast.
    target = daily.groupBy(F.col("obs_date").alias("week_end")).agg(F.avg("wili").alias("target"))
    return (normalized.join(F.broadcast(target), "week_end", "left")
            .select("series", "week_end", "views", "normalized", "target"))


def hourly_file_comparison(spark: SparkSession, hourly: str, target: str) -> DataFrame:
    """Weekly views per series beside the daily target, from a folder of wide hourly CSV files and a headerless target CSV.

    The files' columns may differ; equal names are one series. The hourly values are also written as one long table
    (series, ts, views) in the work folder.
    """
    path = keyed_path(spark, "hourly_values", hourly)
    scan_wide_hourly_csv(spark, hourly).where("views is not null").select("series", "ts", "views").write.mode("overwrite").parquet(path)
    weekly = R.saturday_weeks(spark.read.schema("series string, ts timestamp_ntz, views bigint").parquet(path))
    return _beside_daily_target(weekly, scan_dated_target_csv(spark, target))


ALL_WEEKS = "all"


def signal_rollup(spark: SparkSession, data_dir: str, series: Sequence[str] | None = None,
                  dates=None, epiweeks=ALL_WEEKS, hours: Sequence[int] | None = None) -> DataFrame:
    """Summed hourly views per series and day (``YYYYMMDD``) or epiweek, optionally for chosen hours.

    Exactly one of ``dates`` or ``epiweeks`` is used: by default every epiweek;
    giving dates switches to days. Giving both, or setting ``epiweeks=None``
    without dates, is rejected.
    """
    if dates is not None and epiweeks is not ALL_WEEKS and epiweeks is not None:
        raise ValueError("give either dates or epiweeks, not both")
    if dates is None and epiweeks is None:
        raise ValueError("give one of dates or epiweeks")
    rows = I.hourly_counts(spark, data_dir)
    if series is not None:
        rows = rows.where(F.col("series").isin(list(series)))
    if hours is not None:
        rows = rows.where(F.hour("ts").isin(list(hours)))
    if dates is not None:
        period = F.date_format("ts", "yyyyMMdd").cast("int")
        sel = dates
    else:
        period = W.to_epiweek("ts")
        sel = None if epiweeks is ALL_WEEKS else epiweeks
    rows = rows.select("series", period.alias("period"), "views").where(matches("period", sel, text_ranges=True))
    return (rows.where(F.col("views").isNotNull()).groupBy("series", "period")
            .agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("rows")))


def twitter_signal_rollup(spark: SparkSession, data_dir: str, locations: Sequence[str] | None = None,
                          dates=None, epiweeks=ALL_WEEKS) -> DataFrame:
    """Summed tweet counts per location and day (``YYYYMMDD``) or epiweek; a batch delivered again counts once.

    By default every epiweek; giving dates switches to days. Giving both, or
    ``epiweeks=None`` without dates, is rejected.
    """
    if dates is not None and epiweeks not in (ALL_WEEKS, None) or dates is None and epiweeks is None:
        raise ValueError("give exactly one of dates and epiweeks")
    batches = read_table(spark, data_dir, "tweet_counts").dropDuplicates(["batch_id"])
    period = F.date_format("ts", "yyyyMMdd").cast("int") if dates is not None else W.to_epiweek("ts")
    chosen = dates if dates is not None else None if epiweeks is ALL_WEEKS else epiweeks
    rows = batches.where(F.col("location").isNotNull() & F.col("tweets").isNotNull() & matches("location", locations))
    return (rows.select("location", period.alias("period"), "tweets").where(matches("period", chosen, text_ranges=True))
            .groupBy("location", "period").agg(F.sum("tweets").alias("tweets")))


TWITTER_SIGNAL_ROLLUP_SQL = """
WITH b AS (SELECT DISTINCT batch_id, location, tweets, CAST(ts AS DATE) AS d FROM tweet_counts)
SELECT location, CAST(year(d + CAST(3 - dayofweek(d) AS INTEGER)) * 100
       + (dayofyear(d + CAST(3 - dayofweek(d) AS INTEGER)) - 1) // 7 + 1 AS INTEGER) AS period, CAST(sum(tweets) AS BIGINT) AS tweets
FROM b WHERE location IS NOT NULL AND tweets IS NOT NULL GROUP BY ALL"""


def raw_vs_api_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly-log weekly views minus API weekly views on shared articles and weeks."""
    raw = R.epiweek_panel(I.hourly_counts(spark, data_dir)).select(
        F.col("series").alias("article"), "epiweek", F.col("views").alias("raw_views"))
    api = I.api_panel(spark, data_dir).where(F.col("views").isNotNull()).select(
        "article", "epiweek", F.col("views").alias("api_views"))
    return raw.join(api, ["article", "epiweek"]).select(
        "article", "epiweek", "raw_views", "api_views", (F.col("raw_views") - F.col("api_views")).alias("diff"))


def shared_panel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks and articles present in both the hourly-log panel and the API panel."""
    raw = R.epiweek_panel(I.hourly_counts(spark, data_dir))
    # Imputation fills every seen week of an article with an observed count, and leaves the others empty.
    records = I.wiki_records(spark, data_dir)
    observed = records.where(F.col("count").isNotNull())
    seen = records.select("epiweek") if observed.take(1) else observed.select("epiweek")
    weeks = raw.select("epiweek").distinct().intersect(seen.distinct())
    requested = I.wiki_responses(spark, data_dir).select(F.explode("articles").alias("article")).distinct()
    named = observed.select("article").distinct().join(requested, "article", "left_semi")
    names = raw.select(F.col("series").alias("n")).distinct().intersect(named.select(F.col("article").alias("n")))
    return (weeks.select(F.lit("epiweek").alias("kind"), F.col("epiweek").cast("string").alias("value"))
            .unionByName(names.select(F.lit("article").alias("kind"), F.col("n").alias("value"))))


# --- SQL restatements (DuckDB dialect, tables registered as views under their names) ----------

ENVELOPE_RECORDS_SQL = "WITH " + I.WIKI_RECORDS_SQL + """
SELECT response_id, requested_at, article, epiweek, c AS "count", total, hour FROM wiki_rec"""

ENVELOPE_ERRORS_SQL = """
SELECT endpoint, response_id, CAST(result AS INTEGER) AS result, message, epiweeks,
       CAST(coalesce(len(epidata), 0) AS INTEGER) AS records
FROM wiki_responses WHERE result IS DISTINCT FROM 1
UNION ALL
SELECT endpoint, response_id, CAST(result AS INTEGER), message, epiweeks, CAST(coalesce(len(epidata), 0) AS INTEGER)
FROM fluview_responses WHERE result IS DISTINCT FROM 1"""

WIKI_RECORD_CONFLICTS_SQL = "WITH " + I.WIKI_RECORDS_SQL + """
SELECT article, epiweek, count(*) AS fetches, count(DISTINCT c) AS distinct_counts, min(c) AS min_count,
       max(c) AS max_count, first(c ORDER BY requested_at DESC, response_id DESC) AS latest_count
FROM wiki_rec WHERE c IS NOT NULL GROUP BY article, epiweek HAVING count(DISTINCT c) >= 2"""

WIKI_WEEKLY_PANEL_SQL = "WITH " + I.API_PANEL_SQL + """
SELECT article, epiweek, views, imputed FROM api_panel"""

IMPUTE_MEDIAN_SQL = "WITH " + I.WIKI_RECORDS_SQL + """,
g AS (
  SELECT a.article, w.epiweek, o.c
  FROM (SELECT DISTINCT article FROM wiki_obs) a CROSS JOIN (SELECT DISTINCT epiweek FROM wiki_rec) w
  LEFT JOIN wiki_obs o ON o.article = a.article AND o.epiweek = w.epiweek
)
SELECT article, CAST(epiweek AS INTEGER) AS epiweek,
       CAST(coalesce(CAST(c AS DOUBLE), median(c) OVER (PARTITION BY article)) AS DOUBLE) AS views,
       c IS NULL AS imputed
FROM g"""

MINMAX_NORMALIZE_SQL = "WITH " + I.API_PANEL_SQL + """
SELECT article, epiweek, value FROM scaled_api"""

EXCLUDE_PERIODS_SQL = "WITH " + I.API_PANEL_SQL + """
SELECT article, epiweek, views, imputed FROM api_panel
WHERE epiweek NOT BETWEEN 200914 AND 200939 AND epiweek NOT BETWEEN 201250 AND 201310"""

LAG_SERIES_SQL = "WITH " + I.API_PANEL_SQL + """,
kept AS (SELECT * FROM api_panel
         WHERE epiweek NOT BETWEEN 200914 AND 200939 AND epiweek NOT BETWEEN 201250 AND 201310),
lagged AS (SELECT article, epiweek, lag(views, 1) OVER (PARTITION BY article ORDER BY epiweek) AS lagged,
                  row_number() OVER (PARTITION BY article ORDER BY epiweek) AS rn FROM kept)
SELECT article, epiweek, lagged FROM lagged WHERE rn > 1"""

EPIWEEK_START_DATES_SQL = "WITH " + I.WIKI_RECORDS_SQL + """,
w AS (SELECT DISTINCT epiweek, epiweek // 100 AS y, epiweek % 100 AS n FROM wiki_rec)
SELECT CAST(epiweek AS INTEGER) AS epiweek,
       CAST(make_date(y, 1, 4) - CAST(dayofweek(make_date(y, 1, 4)) AS INTEGER) + 7 * (n - 1) AS DATE) AS mmwr_start,
       CAST(make_date(y, 1, 1) + CAST((8 - isodow(make_date(y, 1, 1))) % 7 AS INTEGER) + 7 * (n - 1) - 1 AS DATE)
         AS monday_variant
FROM w"""

WIKI_SHARE_PANEL_SQL = "WITH " + I.WIKI_RECORDS_SQL + """
SELECT article, epiweek, c AS views, total,
       CASE WHEN total IS NULL OR total = 0 THEN NULL ELSE c::DOUBLE / total END AS share
FROM wiki_obs"""

WATCHLIST_PANEL_SQL = "WITH " + I.API_PANEL_SQL + """,
names AS (SELECT DISTINCT regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS name FROM watchlist)
SELECT article, epiweek, views, imputed FROM api_panel WHERE article IN (SELECT name FROM names WHERE name <> '')"""

WATCHLIST_COVERAGE_SQL = "WITH " + I.WIKI_RECORDS_SQL + """,
names AS (
  SELECT name, CAST(min(line_no) AS INTEGER) AS first_line
  FROM (SELECT regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS name, line_no FROM watchlist)
  WHERE name <> '' GROUP BY name
),
api AS (SELECT article, count(DISTINCT epiweek) AS n FROM wiki_rec WHERE c IS NOT NULL GROUP BY article),
hourly AS (
  SELECT CASE WHEN length(series) >= 3 THEN lower(substr(series, 4)) ELSE series END AS s, count(*) AS n
  FROM hourly_counts GROUP BY 1
)
SELECT name, first_line, CAST(coalesce(api.n, 0) AS BIGINT) AS api_weeks, CAST(coalesce(hourly.n, 0) AS BIGINT) AS hourly_rows
FROM names LEFT JOIN api ON api.article = names.name LEFT JOIN hourly ON hourly.s = names.name"""

HOURLY_EPIWEEK_PANEL_SQL = "WITH " + I.HOURLY_PANEL_SQL + """
SELECT series, epiweek, views FROM hourly_panel"""

RELATIVE_WEEKLY_PANEL_SQL = "WITH " + I.HOURLY_PANEL_SQL + """,
en AS (
  SELECT year(d + CAST(3 - dayofweek(d) AS INTEGER)) * 100 + (dayofyear(d + CAST(3 - dayofweek(d) AS INTEGER)) - 1) // 7 + 1 AS epiweek,
         sum(views) AS total
  FROM (SELECT CAST(ts AS DATE) AS d, views FROM project_hours WHERE project = 'en') GROUP BY 1
)
SELECT series, p.epiweek, CASE WHEN en.total IS NULL OR en.total = 0 THEN NULL ELSE p.views::DOUBLE / en.total END AS share
FROM hourly_panel p LEFT JOIN en ON en.epiweek = p.epiweek"""

MEAN_NORMALIZE_SQL = "WITH " + I.HOURLY_PANEL_SQL + """
SELECT series, epiweek,
       CASE WHEN max(views) OVER w = min(views) OVER w THEN NULL
            ELSE (views - avg(views) OVER w) / (max(views) OVER w - min(views) OVER w) END AS value
FROM hourly_panel WINDOW w AS (PARTITION BY series)"""

HOURLY_TO_DAILY_SQL = """
WITH d AS (SELECT series, CAST(ts AS DATE) AS date, sum(views) AS views, count(*) AS hours
           FROM hourly_counts GROUP BY 1, 2),
span AS (SELECT series, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
         FROM d GROUP BY series)
SELECT span.series, span.date, CAST(coalesce(d.views, 0) AS BIGINT) AS views, CAST(coalesce(d.hours, 0) AS BIGINT) AS hours
FROM span LEFT JOIN d ON d.series = span.series AND d.date = span.date"""

HOURLY_GAP_REPORT_SQL = """
SELECT series, min(ts) AS first_ts, max(ts) AS last_ts,
       date_diff('hour', min(ts), max(ts)) + 1 AS expected_hours,
       count(DISTINCT ts) AS present_hours,
       date_diff('hour', min(ts), max(ts)) + 1 - count(DISTINCT ts) AS missing_hours,
       count(*) - count(DISTINCT ts) AS repeated_rows,
       count(*) FILTER (WHERE views IS NULL) AS null_views
FROM hourly_counts GROUP BY series"""

SIGNAL_ROLLUP_SQL = """
SELECT series, CAST(year(d + CAST(3 - dayofweek(d) AS INTEGER)) * 100 + (dayofyear(d + CAST(3 - dayofweek(d) AS INTEGER)) - 1) // 7 + 1 AS INTEGER)
         AS period,
       CAST(sum(views) AS BIGINT) AS views, count(*) AS "rows"
FROM (SELECT series, CAST(ts AS DATE) AS d, views FROM hourly_counts WHERE views IS NOT NULL)
GROUP BY 1, 2"""

RAW_VS_API_DIFFERENCE_SQL = "WITH " + I.API_PANEL_SQL + "," + I.HOURLY_PANEL_SQL + """
SELECT a.article, a.epiweek, h.views AS raw_views, a.views AS api_views, h.views - a.views AS diff
FROM hourly_panel h JOIN api_panel a ON a.article = h.series AND a.epiweek = h.epiweek
WHERE a.views IS NOT NULL"""

HOURLY_TARGET_COMPARISON_SQL = """
WITH wk AS (
  SELECT series, CAST(ts AS DATE) + CAST((6 - dayofweek(CAST(ts AS DATE))) AS INTEGER) AS week_end, views
  FROM hourly_counts
),
agg AS (SELECT series, week_end, sum(views) AS v FROM wk GROUP BY 1, 2),
span AS (SELECT series, CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
         FROM agg GROUP BY series),
filled AS (
  SELECT span.series, span.week_end, CAST(coalesce(agg.v, 0) AS BIGINT) AS views
  FROM span LEFT JOIN agg ON agg.series = span.series AND agg.week_end = span.week_end
  WHERE span.week_end BETWEEN DATE '2011-01-01' AND DATE '2014-01-04'
),
target AS (SELECT obs_date, avg(wili) AS target FROM daily_wili GROUP BY obs_date)
SELECT series, week_end, views,
       CASE WHEN max(views) OVER w = min(views) OVER w THEN NULL
            ELSE (views - avg(views) OVER w) / (max(views) OVER w - min(views) OVER w) END AS normalized,
       target.target
FROM filled LEFT JOIN target ON target.obs_date = filled.week_end
WINDOW w AS (PARTITION BY series)"""


def epiweek_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The MMWR week dimension spanning the stored article-view records.

    One row per week from the earliest to the latest record week: its Sunday and
    Saturday, its epi-year, and that year's first and last week labels (week 53
    exists in some years). The span comes from the data; the weeks are generated
    from the calendar rule, so weeks without records are present too.
    """
    span = I.wiki_records(spark, data_dir).agg(F.min("epiweek").alias("_lo"), F.max("epiweek").alias("_hi"))
    weeks = span.select(F.explode(W.epiweeks_between("_lo", "_hi")).alias("epiweek"))
    year = W.epiweek_year("epiweek")
    return weeks.select(
        "epiweek", W.epiweek_start("epiweek").alias("week_start"), W.epiweek_end("epiweek").alias("week_end"),
        year.alias("year"), (year * 100 + 1).alias("year_first_week"),
        (year * 100 + W.weeks_in_epiyear(year)).cast("int").alias("year_last_week"))


EPIWEEK_CALENDAR_SQL = "WITH " + I.WIKI_RECORDS_SQL + """,
days AS (
  SELECT CAST(unnest(generate_series(
           (SELECT make_date(min(epiweek) // 100, 1, 4) - CAST(dayofweek(make_date(min(epiweek) // 100, 1, 4)) AS INTEGER)
                   + 7 * (min(epiweek) % 100 - 1) FROM wiki_rec),
           (SELECT make_date(max(epiweek) // 100, 1, 4) - CAST(dayofweek(make_date(max(epiweek) // 100, 1, 4)) AS INTEGER)
                   + 7 * (max(epiweek) % 100 - 1) FROM wiki_rec),
           INTERVAL 7 DAY)) AS DATE) AS ws
),
w AS (SELECT ws, CAST(year(ws + 3) * 100 + (dayofyear(ws + 3) - 1) // 7 + 1 AS INTEGER) AS epiweek FROM days),
y AS (SELECT *, epiweek // 100 AS yr,
             make_date(epiweek // 100 + 1, 1, 4) - CAST(dayofweek(make_date(epiweek // 100 + 1, 1, 4)) AS INTEGER) - 4
               AS last_wed FROM w)
SELECT epiweek, ws AS week_start, CAST(ws + 6 AS DATE) AS week_end, CAST(yr AS INTEGER) AS year,
       CAST(yr * 100 + 1 AS INTEGER) AS year_first_week,
       CAST(yr * 100 + (dayofyear(last_wed) - 1) // 7 + 1 AS INTEGER) AS year_last_week
FROM y"""

FILL_WEEK_53_SQL = "WITH " + I.WIKI_RECORDS_SQL + """,
years AS (
  SELECT DISTINCT epiweek // 100 AS y FROM wiki_rec
  WHERE (make_date(epiweek // 100 + 1, 1, 4) - CAST(dayofweek(make_date(epiweek // 100 + 1, 1, 4)) AS INTEGER))
        - (make_date(epiweek // 100, 1, 4) - CAST(dayofweek(make_date(epiweek // 100, 1, 4)) AS INTEGER)) = 371
),
added AS (
  SELECT o.article, CAST(y.y * 100 + 53 AS INTEGER) AS epiweek, median(o.c) AS views
  FROM wiki_obs o JOIN years y ON o.epiweek < y.y * 100 + 53
  GROUP BY o.article, y.y
)
SELECT article, epiweek, CAST(c AS DOUBLE) AS views, false AS filled FROM wiki_obs
UNION ALL
SELECT a.article, a.epiweek, CAST(a.views AS DOUBLE), true FROM added a
WHERE NOT EXISTS (SELECT 1 FROM wiki_obs o WHERE o.article = a.article AND o.epiweek = a.epiweek)"""

SHARED_PANEL_KEYS_SQL = "WITH " + I.API_PANEL_SQL + "," + I.HOURLY_PANEL_SQL + """
SELECT 'epiweek' AS kind, CAST(epiweek AS VARCHAR) AS value FROM (
  SELECT DISTINCT epiweek FROM hourly_panel INTERSECT SELECT DISTINCT epiweek FROM api_panel WHERE views IS NOT NULL)
UNION ALL
SELECT 'article', n FROM (
  SELECT DISTINCT series AS n FROM hourly_panel INTERSECT SELECT DISTINCT article FROM api_panel WHERE views IS NOT NULL)"""

OUTAGE_FREE_PANEL_SQL = "WITH " + I.HOURLY_PANEL_SQL + """,
hours AS (SELECT DISTINCT CASE WHEN length(series) >= 3 THEN lower(substr(series, 4)) ELSE series END AS s, ts FROM hourly_counts),
gaps AS (SELECT s, ts + INTERVAL 1 HOUR AS first_hour, lead(ts) OVER (PARTITION BY s ORDER BY ts) - INTERVAL 1 HOUR AS last_hour FROM hours),
ends AS (SELECT s, CAST(first_hour AS DATE) AS a, CAST(last_hour AS DATE) AS b FROM gaps WHERE first_hour <= last_hour),
periods AS (
  SELECT s, year(a + 3 - dayofweek(a)::INT) * 100 + (dayofyear(a + 3 - dayofweek(a)::INT) - 1) // 7 + 1 AS first_week,
         year(b + 3 - dayofweek(b)::INT) * 100 + (dayofyear(b + 3 - dayofweek(b)::INT) - 1) // 7 + 1 AS last_week
  FROM ends
)
SELECT series, epiweek, views FROM hourly_panel h
WHERE epiweek NOT BETWEEN 200914 AND 200939 AND epiweek NOT BETWEEN 201250 AND 201310
  AND NOT EXISTS (SELECT 1 FROM periods WHERE s = h.series AND h.epiweek BETWEEN first_week AND last_week)"""
