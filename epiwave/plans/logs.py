"""Jobs over the hourly page-count dumps."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwave.functions import titles as T
from epiwave.functions import weeks as W
from epiwave.operators import pagelogs as L
from epiwave.operators.correlation import top_k
from epiwave.plans import inputs as I
from epiwave.session import keyed_path, work_dir
from epiwave.sources import pagelogs as S
from epiwave.sources import sinks
from epiwave.sources.tables import table_path


def _lines(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return S.scan_log_table(spark, table_path(data_dir, "page_log_lines"), start, end)


def daily_title_totals_frame(lines: DataFrame, project: str = "en", loose_file_rule: bool = False,
                             decode_twice: bool = True) -> DataFrame:
    """Cleaned daily totals per canonical title of a frame of ``(file_name, line)`` rows.

    ``loose_file_rule`` applies the historical file-name pattern (which also
    drops titles such as ``Mexico``); ``decode_twice=False`` skips the second
    decoding, so double-encoded spellings stay apart.
    """
    return L.daily_totals(L.surviving_lines(lines, project, loose_file_rule, decode_twice))


def _month(date_col="date"):
    return F.date_format(date_col, "yyyy-MM")


TOTALS = "date date, title string, num_entries bigint, num_requests bigint"
APPLIED = "date date, source string, version string, done boolean"


def applied_path(table: str) -> str:
    """Beside a daily totals table: the days that each input file holds, and whether the table has them."""
    return f"{table.rstrip('/')}_applied"


def _read_applied(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_or_empty(spark, applied_path(table), f"{APPLIED}, month string").drop("month")


def held_days(lines: DataFrame) -> DataFrame:
    """(date, source, version) of dump lines; lines without a source are one input whose version is made from them."""
    if "source" in lines.columns:
        names = lines.select(S.file_day_key("file_name").alias("_day"), "source", "version").distinct()
    else:
        names = lines.groupBy(S.file_day_key("file_name").alias("_day"), F.lit("").alias("source")).agg(
            F.concat_ws("-", F.count(F.lit(1)).cast("string"), F.sum(F.hash("file_name", "line").cast("long")).cast("string")).alias("version"))
    return names.select(S.day_of_key("_day").alias("date"), "source", "version").where("date is not null")


def replace_days(spark: SparkSession, table: str, new: DataFrame, days: DataFrame, schema: str) -> None:
    """Put ``new`` in place of the table's rows of ``days``; other days stay as they are.

    The table is partitioned by month (a folder per day would cost one file per
    day), so the months that the days touch are written anew.
    """
    if not sinks.path_exists(spark, table, marker=False):
        return sinks.write_partitions(new.select("*", _month().alias("month")), table, "month", spread=("date",))
    old = sinks.read_or_empty(spark, table, f"{schema}, month string")
    months = days.select(_month().alias("month")).distinct()
    kept = old.join(months, "month", "left_semi").join(days, "date", "left_anti").drop("month")
    staging = f"{table.rstrip('/')}_staging_{uuid.uuid4().hex}"
    new.unionByName(kept).write.parquet(staging)
    merged = spark.read.schema(schema).parquet(staging)
    sinks.write_partitions(merged.select("*", _month().alias("month")), table, "month", spread=("date",))
    sinks.remove_own_folder(spark, staging)


def run_daily_title_totals(spark: SparkSession, lines: DataFrame, output: str, resume: bool = True, files: DataFrame | None = None,
                           start=None, end=None, **cleaning) -> DataFrame:
    """Write daily title totals to a table keyed by (date, title) and return the table.

    Days are replaced as a whole. With ``resume`` a day is left alone if the table already holds it from the same
    files; a day with a new, rewritten or missing file is computed again, so late files and corrections count.
    ``files`` lists the files (source, version) that ``lines`` come from: those seen before are not opened to find
    their days, and those without a day to compute aren't read. ``cleaning`` options go to ``daily_title_totals_frame``.
    """
    work_dir(spark)
    before, key = _read_applied(spark, output), ["source", "version"]
    if files is None:
        found = held_days(lines)
        before = before.join(found.select("date").distinct(), "date", "left_semi")
        same, gone = before.join(found, ["date", *key], "left_semi"), before.join(found, ["date", *key], "left_anti")
        found = found.join(before, ["date", *key], "left_anti")
    else:
        same, gone = before.join(files, key, "left_semi"), before.join(files, key, "left_anti")
        fresh = files.join(before.select(*key).distinct(), key, "left_anti").checkpoint()
        # Names of dump files tell their day; of other files the lines' own file names are read.
        found = fresh if "date" in files.columns else held_days(S.only_sources(lines, fresh).join(F.broadcast(fresh), "source"))
    now = same.unionByName(found.select("date", *key, F.lit(False).alias("done"))).checkpoint()
    gone = gone.select("date").distinct().checkpoint()
    todo = _range((now.where("not done") if resume else now).select("date").union(gone), start, end).distinct().checkpoint()
    # One row per day: bounded by the calendar.
    wanted = F.broadcast(todo.select(F.date_format("date", "yyyyMMdd").alias("_wanted")))
    if todo.take(1):
        known = files is not None and bool(now.join(F.broadcast(todo), "date", "left_anti").take(1))  # otherwise every file is needed
        own = S.only_sources(lines, now.join(F.broadcast(todo), "date", "left_semi")) if known else lines
        own = own.where(S.day_range_filter(start, end)).join(wanted, S.file_day_key("file_name") == F.col("_wanted"), "left_semi")
        replace_days(spark, output, daily_title_totals_frame(own, **cleaning), todo, TOTALS)
    touched = todo.union(gone).union(now.where("not done").select("date")).distinct()
    if touched.take(1):
        days = todo.select("date", F.lit(True).alias("_new"))
        rows = now.join(F.broadcast(touched), "date", "left_semi").join(F.broadcast(days), "date", "left")
        replace_days(spark, applied_path(output), rows.select("date", *key, F.coalesce("_new", "done").alias("done")), touched, APPLIED)
    return sinks.read_or_empty(spark, output, TOTALS)


def day_versions(spark: SparkSession, table: str) -> DataFrame:
    """(date, version) of the days in a daily totals table; the version changes when a day is made from other files."""
    return _read_applied(spark, table).where("done").groupBy("date").agg(F.bit_xor(F.xxhash64("source", "version")).alias("version"))


def _range(totals: DataFrame, start=None, end=None) -> DataFrame:
    if start is not None:
        totals = totals.where(F.col("date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        totals = totals.where(F.col("date") < F.lit(str(end)).cast("date"))
    return totals


def daily_totals_path(spark: SparkSession, data_dir: str, loose_file_rule: bool = False, decode_twice: bool = True) -> str:
    """Where ``daily_title_totals`` keeps its table unless told otherwise."""
    return keyed_path(spark, "daily_title_totals", data_dir, loose_file_rule, decode_twice)


def daily_title_totals(spark: SparkSession, data_dir: str, start=None, end=None, output: str | None = None,
                       resume: bool = True, loose_file_rule: bool = False, decode_twice: bool = True) -> DataFrame:
    """The log job: dump lines of days in ``[start, end)`` to daily totals per canonical English title.

    The table is written to ``output`` (or a folder of the shared work area). Its
    days within the range are returned; days written by earlier calls stay in it.
    """
    out, path = output or daily_totals_path(spark, data_dir, loose_file_rule, decode_twice), table_path(data_dir, "page_log_lines")
    table = run_daily_title_totals(spark, S.scan_log_table(spark, path, source=True), out, resume, sinks.list_files(spark, path), start, end,
                                   loose_file_rule=loose_file_rule, decode_twice=decode_twice)
    return _range(table, start, end)


def dump_folder_daily_totals(spark: SparkSession, root: str, start=None, end=None, output: str | None = None,
                             resume: bool = True, **cleaning) -> DataFrame:
    """The log job on a folder tree of gzip dump files: only new or changed files of days in ``[start, end)`` are read."""
    out = output or keyed_path(spark, "dump_folder_daily_totals", root, *sorted(cleaning.items()))
    lines = S.scan_log_files(spark, root, start, end, source=True)
    return _range(run_daily_title_totals(spark, lines, out, resume, S.list_log_files(spark, root), start, end, **cleaning), start, end)


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every dump line with its hour; unparseable lines kept with ok = false."""
    return S.parse_fields(_lines(spark, data_dir))


def title_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and requests per day and drop reason of the English title rules."""
    return L.filter_audit(_lines(spark, data_dir))


def canonical_title_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each surviving raw English title spelling with its canonical title, lines and requests."""
    return L.canonical_title_map(_lines(spark, data_dir))


def log_day_scan(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Files, hours, lines and unparseable lines per day of ``[start, end)``."""
    return L.day_scan(_lines(spark, data_dir, start, end))


def log_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: hour, lines, distinct lines, repeats and names sharing the hour."""
    return L.file_inventory(_lines(spark, data_dir))


def _hour_bounds(start, end):
    lo = dt.datetime.strptime(str(start), "%Y%m%d%H") if start is not None else None
    hi = dt.datetime.strptime(str(end), "%Y%m%d%H") if end is not None else None
    return lo, hi


def article_daily_views(spark: SparkSession, data_dir: str, language: str = "en",
                        articles: Sequence[str] | None = None, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """Daily views of chosen articles of one language between two inclusive ``YYYYMMDDHH`` hours.

    Requested names are canonicalized like the log titles, so case and encoding
    do not matter.
    """
    lo, hi = _hour_bounds(start, end)
    lines = _lines(spark, data_dir, lo.date() if lo else None,
                   (hi.date() + dt.timedelta(days=1)) if hi else None)
    rows = L.surviving_lines(lines, project=language)
    hour = S.file_hour_key("file_name")
    if lo is not None:
        rows = rows.where(hour >= F.lit(f"{lo:%Y%m%d%H}"))
    if hi is not None:
        rows = rows.where(hour <= F.lit(f"{hi:%Y%m%d%H}"))
    if articles is not None:
        wanted = spark.createDataFrame([(a,) for a in articles], "name string").select(
            T.canonical_title(T.clean_title("name")).alias("title")).distinct()
        rows = rows.join(wanted, "title", "left_semi")
    return (rows.groupBy("title", S.file_day_key("file_name").alias("_day"))
            .agg(F.sum("views").alias("views"))
            .select("title", S.day_of_key("_day").alias("date"), "views"))


def article_requests(spark: SparkSession, data_dir: str, title: Column) -> DataFrame:
    """Requests per day of one canonical English title: date, num_requests."""
    rows = L.surviving_lines(_lines(spark, data_dir)).where(F.col("title") == title)
    return L.daily_totals(rows).select("date", "num_requests")


def approx_distinct_titles_daily(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct canonical titles per day (HyperLogLog++) and exact requests.

    With a relative standard deviation of 2% the error stays under 4% with 95%
    confidence; the sketch per day is a few kilobytes whatever the day's size.
    """
    rows = L.surviving_lines(_lines(spark, data_dir))
    return (rows.groupBy(S.file_day_key("file_name").alias("_day"))
            .agg(F.approx_count_distinct("title", rsd).alias("titles"), F.sum("views").alias("requests"))
            .select(S.day_of_key("_day").alias("date"), "titles", "requests"))


def approx_top_titles_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k titles with the most requests per day, ranked, ties by title.

    Daily totals per title are exact (a partial hash aggregation), and the per
    day limit is a window that keeps only k rows per day partition, so the
    result is the exact answer at the cost of one aggregation.
    """
    totals = daily_title_totals_frame(_lines(spark, data_dir))
    top = top_k(totals.select("date", "title", F.col("num_requests").alias("requests")), k, name="title",
                score="requests", groups=("date",))
    return top.select("date", F.col("rank").cast("int"), "title", "requests")


def title_hourly_series(spark: SparkSession, data_dir: str, titles: Sequence[str] | None = None) -> DataFrame:
    """Hourly views and lines of the watchlist titles (or given titles), from the raw dumps."""
    if titles is None:
        wanted = I.watchlist_names(spark, data_dir).select(F.lower("name").alias("title"))
    else:
        wanted = spark.createDataFrame([(t.strip().lower(),) for t in titles if t.strip()], "title string")
    return L.hourly_title_series(L.surviving_lines(_lines(spark, data_dir)), wanted)


def title_epiweek_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly requests and entries of watchlist titles, as sums of their daily title totals.

    Summing the days of a week equals summing its surviving lines, so the lines
    of watchlist titles are kept first and aggregated once per (title, week).
    """
    survivors = L.surviving_lines(_lines(spark, data_dir))
    wanted = I.watchlist_names(spark, data_dir).select(F.lower("name").alias("title")).distinct()
    daily = (survivors.join(wanted, "title", "left_semi")
             .groupBy("title", S.file_day_key("file_name").alias("_day"))
             .agg(F.sum("views").alias("requests"), F.count(F.lit(1)).alias("entries")))
    return (daily.groupBy("title", W.to_epiweek(S.day_of_key("_day")).alias("epiweek"))
            .agg(F.sum("requests").alias("requests"), F.sum("entries").alias("entries")))


def daily_totals_export_rows(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Rows of the database export: daily title totals with the date as ``YYYY-MM-DD`` text."""
    totals = daily_title_totals_frame(_lines(spark, data_dir, start, end))
    return totals.select(F.date_format("date", "yyyy-MM-dd").alias("date"), "title", "num_entries", "num_requests")


def daily_totals_database_export(spark: SparkSession, data_dir: str, url: str | None = None,
                                 table: str = "daily_title_totals", properties: dict | None = None,
                                 start=None, end=None, title_length: int = 255) -> DataFrame:
    """Append daily title totals to a relational table keyed by (date, title), in batches.

    With ``url`` the rows are appended over JDBC and those written are returned:
    existing keys are skipped, and over-long titles are listed in a table of the work
    folder. Without ``url`` nothing is written and the rows to export are returned.
    """
    rows = daily_totals_export_rows(spark, data_dir, start, end)
    if url is None:
        return rows
    work_dir(spark)
    written, too_long = sinks.jdbc_append(rows.checkpoint(), url, table, properties, title_length=title_length)
    sinks.report(too_long, keyed_path(spark, "titles_too_long", data_dir, table),
                 f"titles are longer than {title_length} characters and were not written")
    return written


# --- SQL restatements (DuckDB dialect, tables registered as views under their names) ----------

_PARSED_LINES = """
parsed AS (
  SELECT file_name, line, string_split(line, ' ') AS f,
         strptime(regexp_extract(file_name, 'pagecounts-([0-9]{8})-([0-9]{2})', 1)
                  || regexp_extract(file_name, 'pagecounts-([0-9]{8})-([0-9]{2})', 2), '%Y%m%d%H') AS hour
  FROM page_log_lines
),
typed AS (
  SELECT *, len(f) >= 4 AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AS ok
  FROM parsed
)"""

PARSE_LOG_LINES_SQL = "WITH " + _PARSED_LINES + """
SELECT file_name, hour, ok,
       CASE WHEN ok THEN f[1] END AS project, CASE WHEN ok THEN f[2] END AS raw_title,
       CASE WHEN ok THEN TRY_CAST(f[3] AS BIGINT) END AS views,
       CASE WHEN ok AND regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS bytes,
       line
FROM typed"""

LOG_DAY_SCAN_SQL = "WITH " + _PARSED_LINES + """
SELECT CAST(hour AS DATE) AS date, count(DISTINCT file_name) AS files, count(DISTINCT hour) AS hours,
       count(*) AS lines, count(*) FILTER (WHERE NOT ok) AS bad_lines
FROM typed GROUP BY 1"""

LOG_FILE_INVENTORY_SQL = "WITH " + _PARSED_LINES + """,
per_file AS (SELECT file_name, min(hour) AS hour, count(*) AS lines, count(DISTINCT line) AS distinct_lines
             FROM typed GROUP BY file_name)
SELECT file_name, hour, lines, distinct_lines, lines - distinct_lines AS repeated,
       count(*) OVER (PARTITION BY hour) AS names_for_hour
FROM per_file"""


def project_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total requests per project and hour over all parseable dump lines.

    This is the project-total column of an hourly panel (every title counts, no
    title rules apply), and the denominator a relative panel needs when only the
    dumps are at hand. Repeated lines count each time.
    """
    parsed = S.parse_fields(_lines(spark, data_dir)).where("ok")
    return (parsed.groupBy("project", S.file_hour_key("file_name").alias("_hour"))
            .agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("lines"))
            .select("project", S.hour_of_key("_hour").alias("hour"), "views", "lines"))


PROJECT_HOURLY_TOTALS_SQL = "WITH " + _PARSED_LINES + """
SELECT f[1] AS project, hour, CAST(sum(TRY_CAST(f[3] AS BIGINT)) AS BIGINT) AS views, count(*) AS lines
FROM typed WHERE ok GROUP BY 1, 2"""
