"""The incremental jobs: daily title totals, epiweekly comment counts and two keyed upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwave.functions import weeks as W
from epiwave.operators import revisions as V
from epiwave.plans.logs import APPLIED, TOTALS, applied_path, daily_title_totals_frame, held_days
from epiwave.session import keyed_path
from epiwave.sources import envelopes as E
from epiwave.sources import sinks
from epiwave.sources.pagelogs import file_day_key
from epiwave.streaming.tables import append_batch, merge_partitions, read_stream_table, run_until_caught_up, stored_table

LOG_LINE_SCHEMA = "file_name string, line string"
COMMENT_SCHEMA = ("comment_id string, created_utc bigint, retrieved_utc bigint, subreddit string, "
                  "link_id string, author string, body string, score int")
WIKI_RESPONSE_SCHEMA = (
    "response_id bigint, requested_at timestamp_ntz, endpoint string, articles array<string>, epiweeks string, "
    "result int, message string, "
    "epidata array<struct<article:string, epiweek:int, count:bigint, total:bigint, hour:int>>")
FLUVIEW_RESPONSE_SCHEMA = (
    "response_id bigint, requested_at timestamp_ntz, endpoint string, regions array<string>, epiweeks string, "
    "issues string, lag int, result int, message string, "
    "epidata array<struct<release_date:string, region:string, issue:int, epiweek:int, lag:int, num_ili:bigint, "
    "num_patients:bigint, num_providers:bigint, wili:double, ili:double>>")


def _month(col="date"):
    return F.date_format(col, "yyyy-MM")


# --- daily title totals -------------------------------------------------------------------

def stream_daily_title_totals(spark: SparkSession, source: str, table: str, checkpoint: str,
                              name_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Keep a daily title totals table current as dump-line files arrive.

    The table has the batch job's layout, so either can maintain what the other
    wrote. Each batch adds its partial totals to the months it touches; a file
    arriving after its day was written updates that day. Both jobs note which
    input files a day holds, so a file that the batch job has counted isn't
    counted again. Merged months are staged in the checkpoint folder first: a batch
    replayed after a failure applies them again and adds nothing twice.
    """
    stream = read_stream_table(spark, source, LOG_LINE_SCHEMA, name_glob, files_per_batch)
    staged: list[str] = []
    merge = daily_totals_merger(spark, table, f"{checkpoint.rstrip('/')}/staged", staged)
    run_until_caught_up(stream.select("*", F.col("_metadata.file_path").alias("source"), sinks.file_version().alias("version")), merge, checkpoint)
    for done in staged:  # all batches are committed
        sinks.remove_own_folder(spark, done)
    return sinks.read_or_empty(spark, table, TOTALS)


def daily_totals_merger(spark: SparkSession, table: str, staging: str, staged: list[str] | None = None):
    """The per-batch merge of the daily totals stream, as ``handle(batch, batch_id)``.

    Applying the same batch id a second time (a replay after a failure) leaves
    the table as the first application left it. ``staged`` collects the folders
    that this run has made and not removed yet.
    """
    staged = [] if staged is None else staged
    ledger = applied_path(table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stage = f"{staging}/batch_id={batch_id}"
        if not sinks.path_exists(spark, f"{stage}/totals"):
            staged.append(stage)
            before = sinks.read_or_empty(spark, ledger, f"{APPLIED}, month string")
            if "source" in batch.columns:
                known = before.where("done and source <> ''").select(F.date_format("date", "yyyyMMdd").alias("_day"), "source")
                batch = batch.withColumn("_day", file_day_key("file_name")).join(known, ["_day", "source"], "left_anti")
            # The months come from the file names alone, so titles are cleaned once.
            held_days(batch).select("*", F.lit(True).alias("done")).write.mode("overwrite").parquet(f"{stage}/new")
            new = spark.read.schema(APPLIED).parquet(f"{stage}/new")
            months = F.broadcast(new.select(_month().alias("month")).distinct())
            others = before.join(months, "month", "left_semi").drop("month").join(new, ["date", "source", "version"], "left_anti")
            others.unionByName(new).write.mode("overwrite").parquet(f"{stage}/applied")
            current = sinks.read_or_empty(spark, table, f"{TOTALS}, month string").join(months, "month", "left_semi").drop("month")
            merged = current.unionByName(daily_title_totals_frame(batch)).groupBy("date", "title").agg(
                F.sum("num_entries").alias("num_entries"), F.sum("num_requests").alias("num_requests"))
            merged.write.mode("overwrite").parquet(f"{stage}/totals")
        for part, to, schema in (("totals", table, TOTALS), ("applied", ledger, APPLIED)):
            rows = spark.read.schema(schema).parquet(f"{stage}/{part}")
            sinks.write_partitions(rows.select("*", _month().alias("month")), to, "month", spread=("date",))
        # The previous batch is committed once this one runs.
        for old in [p for p in staged if p != stage]:
            sinks.remove_own_folder(spark, old)
            staged.remove(old)

    return handle


def daily_title_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily title totals computed incrementally from the stored dump lines."""
    base = keyed_path(spark, "stream_daily_title_totals", data_dir)
    return stream_daily_title_totals(spark, table=f"{base}/table", checkpoint=f"{base}/checkpoint", **stored_table(spark, data_dir, "page_log_lines"))


# --- epiweekly comment counts ---------------------------------------------------------------

def stream_comment_epiweek_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                                  name_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Keep distinct comment counts per MMWR week current as comments arrive, late ones included.

    Copies of a comment share its creation time and so its week. Each batch
    looks for its comments among the stored ids of the same years, stores the new ones,
    and adds its own count per week under its batch id; a replay writes the
    same rows again. Earlier weeks are never recounted.
    """
    seen = f"{table.rstrip('/')}_seen"
    ids = "epiweek int, comment_id string, year int, batch_id bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        week = W.to_epiweek(W.epoch_seconds_to_timestamp("created_utc"))
        pairs = batch.select(week.alias("epiweek"), "comment_id").distinct().select(
            "*", W.epiweek_year("epiweek").alias("year"))
        years = [r.year for r in pairs.select("year").distinct().collect()]  # a few calendar years
        before = sinks.read_or_empty(spark, seen, ids).where(F.col("year").isin(years) & (F.col("batch_id") != batch_id))
        fresh = pairs.join(before.select("year", "comment_id"), ["year", "comment_id"], "left_anti").select("epiweek", "comment_id", "year")
        append_batch(fresh, seen, batch_id, "year", spread="comment_id")
        own = sinks.read_or_empty(spark, seen, ids).where(F.col("batch_id") == batch_id)
        counts = own.groupBy("epiweek").agg(F.count(F.lit(1)).alias("comments"))
        counts.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    stream = read_stream_table(spark, source, COMMENT_SCHEMA, name_glob, files_per_batch)
    run_until_caught_up(stream, handle, checkpoint)
    counts = sinks.read_or_empty(spark, table, "epiweek int, comments bigint, batch_id bigint")
    return counts.groupBy("epiweek").agg(F.sum("comments").alias("comments"))


def comment_epiweek_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epiweekly distinct comment counts kept current from the stored comment stream."""
    base = keyed_path(spark, "stream_comment_epiweek_counts", data_dir)
    return stream_comment_epiweek_counts(spark, table=f"{base}/table", checkpoint=f"{base}/checkpoint", **stored_table(spark, data_dir, "forum_comments"))


# --- keyed upserts ----------------------------------------------------------------------------

def _latest_fetch(rows: DataFrame) -> DataFrame:
    best = F.max_by(F.struct("views", "fetched_at", "response_id"), F.struct("fetched_at", "response_id"))
    return (rows.groupBy("year", "article", "epiweek").agg(best.alias("_b"))
            .select("article", "epiweek", "_b.views", "_b.fetched_at", "_b.response_id", "year"))


def stream_wiki_panel_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                             name_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Merge article-view responses into a table keyed by (article, epiweek), latest fetch winning.

    A record replaces the stored row only when fetched later (ties to the larger
    response id), and a NULL count never replaces a value, so replaying old
    responses changes nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = E.wiki_records(batch).where(F.col("count").isNotNull()).select(
            "article", "epiweek", F.col("count").alias("views"), F.col("requested_at").alias("fetched_at"),
            "response_id", W.epiweek_year("epiweek").alias("year"))
        merge_partitions(spark, table, _latest_fetch(recs), "year", _latest_fetch, batch_id, spread=("article",))

    stream = read_stream_table(spark, source, WIKI_RESPONSE_SCHEMA, name_glob, files_per_batch)
    run_until_caught_up(stream, handle, checkpoint)
    return sinks.read_or_empty(spark, table, "article string, epiweek int, views bigint, fetched_at timestamp_ntz, response_id bigint")


def wiki_panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weekly article views kept current from the stored responses."""
    base = keyed_path(spark, "stream_wiki_panel_upsert", data_dir)
    return stream_wiki_panel_upsert(spark, table=f"{base}/table", checkpoint=f"{base}/checkpoint", **stored_table(spark, data_dir, "wiki_responses"))


def _greatest_issue(rows: DataFrame) -> DataFrame:
    return V.latest_issue(rows.drop("year")).select("*", W.epiweek_year("epiweek").alias("year"))


def stream_ili_revision_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                               name_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Merge surveillance responses into a table keyed by (region, epiweek), greatest issue winning."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = E.fluview_records(batch).select("*", W.epiweek_year("epiweek").alias("year"))
        merge_partitions(spark, table, _greatest_issue(recs), "year", _greatest_issue, batch_id, spread=("region",))

    stream = read_stream_table(spark, source, FLUVIEW_RESPONSE_SCHEMA, name_glob, files_per_batch)
    run_until_caught_up(stream, handle, checkpoint)
    return sinks.read_or_empty(spark, table, "region string, epiweek int, issue int, lag int, num_ili bigint, num_patients bigint, "
                                             "wili double, ili double")


def ili_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current surveillance table (greatest issue per region and week) from the stored responses."""
    base = keyed_path(spark, "stream_ili_revision_upsert", data_dir)
    return stream_ili_revision_upsert(spark, table=f"{base}/table", checkpoint=f"{base}/checkpoint", **stored_table(spark, data_dir, "fluview_responses"))


# --- medians ----------------------------------------------------------------------------------

MEDIANS = "article string, year int, sketch binary, batch_id bigint"


def stream_article_medians(spark: SparkSession, source: str, table: str, checkpoint: str, name_glob: str = "*.parquet",
                           files_per_batch: int | None = None, size: int = 1000) -> DataFrame:
    """Keep each article's median weekly views current, per year and over all years, as responses arrive.

    What is stored is one mergeable quantile sketch per article and year. A batch's observations are
    sketched and merged with the state before it into a new state under the batch's id, so earlier
    responses are never read again and a replayed batch writes the same state. A sketch of ``size`` keeps ranks within about 0.3%.
    Returns article, year, observations, median_views, all_observations and all_median_views.
    """
    made: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = E.wiki_records(batch).where("article is not null and epiweek is not null and count is not null")
        new = seen.groupBy("article", W.epiweek_year("epiweek").alias("year")).agg(F.kll_sketch_agg_bigint("count", F.lit(size)).alias("sketch"))
        states = sinks.read_or_empty(spark, table, MEDIANS).where(F.col("batch_id") < batch_id)
        last = states.agg(F.max("batch_id")).first()[0]
        before = states.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
        path = f"{table.rstrip('/')}/batch_id={batch_id}"
        before.unionByName(new).groupBy("article", "year").agg(F.kll_merge_agg_bigint("sketch", F.lit(size)).alias("sketch")).write.mode("overwrite").parquet(path)
        made.append(path)
        for old in made[:-2]:  # the state before this one is needed if this batch is replayed
            sinks.remove_own_folder(spark, old)
            made.remove(old)

    stream = read_stream_table(spark, source, WIKI_RESPONSE_SCHEMA, name_glob, files_per_batch)
    run_until_caught_up(stream, handle, checkpoint)
    states = sinks.read_or_empty(spark, table, MEDIANS)
    now = states.where(F.col("batch_id") == F.lit(states.agg(F.max("batch_id")).first()[0]))
    overall = now.groupBy("article").agg(F.kll_merge_agg_bigint("sketch", F.lit(size)).alias("sketch"))

    def summary(prefix: str) -> list:
        return [F.kll_sketch_get_n_bigint("sketch").alias(f"{prefix}observations"),
                F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5)).cast("double").alias(f"{prefix}median_views")]

    return now.select("article", "year", *summary("")).join(overall.select("article", *summary("all_")), "article")


def article_medians_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median weekly views of each article, per year and overall, kept current from the stored responses."""
    base = keyed_path(spark, "stream_article_medians", data_dir)
    return stream_article_medians(spark, table=f"{base}/table", checkpoint=f"{base}/checkpoint", **stored_table(spark, data_dir, "wiki_responses"))


# --- SQL restatements of the final results (DuckDB dialect, tables registered as views) -----

COMMENT_EPIWEEK_COUNTS_STREAM_SQL = """
WITH c AS (SELECT DISTINCT comment_id, CAST(make_timestamp(created_utc * 1000000) AS DATE) AS d FROM forum_comments)
SELECT CAST(year(d + CAST(3 - dayofweek(d) AS INTEGER)) * 100
            + (dayofyear(d + CAST(3 - dayofweek(d) AS INTEGER)) - 1) // 7 + 1 AS INTEGER) AS epiweek,
       count(DISTINCT comment_id) AS comments
FROM c GROUP BY 1"""

WIKI_PANEL_UPSERT_SQL = """
WITH rec AS (
  SELECT response_id, requested_at, e.article AS article, e.epiweek AS epiweek, e."count" AS c
  FROM (SELECT response_id, requested_at, unnest(epidata) AS e FROM wiki_responses WHERE result = 1)
  WHERE e."count" IS NOT NULL
)
SELECT article, epiweek, first(c ORDER BY requested_at DESC, response_id DESC) AS views,
       max(requested_at) AS fetched_at, first(response_id ORDER BY requested_at DESC, response_id DESC) AS response_id
FROM rec GROUP BY article, epiweek"""

ILI_REVISION_UPSERT_SQL = """
WITH rec AS (
  SELECT DISTINCT e.release_date AS release_date, e.region AS region, e.issue AS issue, e.epiweek AS epiweek,
         e.lag AS lag, e.num_ili AS num_ili, e.num_patients AS num_patients, e.num_providers AS num_providers,
         e.wili AS wili, e.ili AS ili
  FROM (SELECT unnest(epidata) AS e FROM fluview_responses WHERE result = 1)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY region, epiweek
    ORDER BY issue DESC, release_date DESC NULLS LAST, lag DESC NULLS LAST, num_ili DESC NULLS LAST,
             num_patients DESC NULLS LAST, num_providers DESC NULLS LAST, wili DESC NULLS LAST,
             ili DESC NULLS LAST) AS rn
  FROM rec
)
SELECT region, epiweek, issue, lag, num_ili, num_patients, wili, ili FROM ranked WHERE rn = 1"""
