"""Hourly page-count dumps: reading the lines and parsing them into typed fields.

A dump file is named ``YYYY/YYYY-MM/pagecounts-YYYYMMDD-HHMMSS.gz``; its day and
hour exist only in that name. Each line is ``project title views bytes``,
single-space separated, with the title percent-encoded.

Lines can come from a stored table of ``(file_name, line)`` rows or straight
from the gzip files, where the file name comes from Spark's ``_metadata``
column. Both give the same ``(file_name, line)`` frame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from epiwave.operators.rows import compute_once
from epiwave.sources.sinks import list_files, path_exists

_UNSIGNED_INT = r"^[0-9]+\z"  # "$" would also match before a final line break


def _day_key(day: _dt.date) -> str:
    return f"{day:%Y}/{day:%Y-%m}/pagecounts-{day:%Y%m%d}"


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value).strip()
    fmt = "%Y%m%d" if text.isdigit() else "%Y-%m-%d"
    return _dt.datetime.strptime(text, fmt).date()


def _stamp(file_name) -> Column:
    """``YYYYMMDD-HHMMSS.gz`` part of a dump name (string operations, no regex per line)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "pagecounts-", -1)


def _part(stamp: Column, pos: int, length: int) -> Column:
    return F.substring(stamp, pos, length).try_cast("int")


def file_day_key(file_name="file_name") -> Column:
    """``YYYYMMDD`` text of a dump file's day (NULL for a malformed name).

    Rollups group by this text and turn it into a date after aggregating, so
    the date is parsed once per group instead of once per line.
    """
    stamp = _stamp(file_name)
    return F.when(F.substring(stamp, 9, 1) == "-", F.substring(stamp, 1, 8))


def file_hour_key(file_name="file_name") -> Column:
    """``YYYYMMDDHH`` text of a dump file's hour (NULL for a malformed name); sorts like the hour."""
    stamp = _stamp(file_name)
    return F.when(F.substring(stamp, 9, 1) == "-", F.concat(F.substring(stamp, 1, 8), F.substring(stamp, 10, 2)))


def day_of_key(key) -> Column:
    """Date of a ``YYYYMMDD`` key (NULL when it is not a date)."""
    return F.try_to_date(F.col(key) if isinstance(key, str) else key, "yyyyMMdd")


def hour_of_key(key) -> Column:
    """Zone-less timestamp of a ``YYYYMMDDHH`` key (NULL when it is not an hour)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.try_make_timestamp_ntz(_part(k, 1, 4), _part(k, 5, 2), _part(k, 7, 2), _part(k, 9, 2),
                                    F.lit(0), F.lit(0))


def file_hour(file_name="file_name") -> Column:
    """Hour of a dump file, from ``YYYYMMDD`` and ``HH`` in its name (minutes and seconds ignored).

    A malformed name gives NULL rather than failing the job.
    """
    stamp = _stamp(file_name)
    hour = F.try_make_timestamp_ntz(_part(stamp, 1, 4), _part(stamp, 5, 2), _part(stamp, 7, 2),
                                    _part(stamp, 10, 2), F.lit(0), F.lit(0))
    return F.when(F.substring(stamp, 9, 1) == "-", hour)


def day_range_filter(start=None, end=None, file_name: str = "file_name") -> Column:
    """Files of days in the half-open range ``[start, end)``.

    Names sort by time, so the range is first stated on the raw name, which
    Parquet row-group statistics can prune; the exact day test follows.
    """
    pred = F.lit(True)
    day = file_day_key(file_name)
    if start is not None:
        s = _as_date(start)
        pred = pred & (F.col(file_name) >= F.lit(_day_key(s))) & (day >= F.lit(f"{s:%Y%m%d}"))
    if end is not None:
        e = _as_date(end)
        pred = pred & (F.col(file_name) < F.lit(_day_key(e))) & (day < F.lit(f"{e:%Y%m%d}"))
    return pred


def scan_log_table(spark: SparkSession, path: str, start=None, end=None, source: bool = False) -> DataFrame:
    """Lines of a stored ``(file_name, line)`` table, restricted to days in ``[start, end)``.

    With ``source`` each line also names the stored file that it was read from.
    """
    columns = ["file_name", "line", *([F.col("_metadata.file_path").alias("source")] if source else [])]
    lines = spark.read.parquet(path).select(*columns)
    if start is None and end is None:
        return lines
    return lines.where(day_range_filter(start, end))


def scan_log_files(spark: SparkSession, root: str, start=None, end=None, source: bool = False) -> DataFrame:
    """Lines of the gzip dumps under ``root`` for days in ``[start, end)``, one read for all days.

    Without both bounds all files are listed; a missing root folder is an error.

    Gzip is not splittable, so each hourly file is one task. ``file_name`` is the
    path relative to ``root`` (``YYYY/YYYY-MM/pagecounts-...``).
    """
    if not path_exists(spark, root, marker=False):
        raise FileNotFoundError(f"no dump folder at {root}")
    schema = "file_name string, line string" + ", source string" * source
    pattern = f"{root.rstrip('/')}/*/*/pagecounts-*.gz"
    if start is not None and end is not None:
        s, e = _as_date(start), _as_date(end)
        days = [s + _dt.timedelta(days=i) for i in range((e - s).days)]
        if not days:
            return spark.createDataFrame([], schema)
        # One glob with alternation: days without files simply match nothing.
        pattern = f"{root.rstrip('/')}/*/*/pagecounts-{{{','.join(f'{d:%Y%m%d}' for d in days)}}}-*.gz"
    try:
        raw = spark.read.text(pattern)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    rel = F.regexp_extract(F.col("_metadata.file_path"), r"(\d{4}/\d{4}-\d{2}/pagecounts-[^/]+)$", 1)
    origin = [F.col("_metadata.file_path").alias("source")] if source else []
    return raw.select(rel.alias("file_name"), F.col("value").alias("line"), *origin).where(day_range_filter(start, end))


def list_log_files(spark: SparkSession, root: str) -> DataFrame:
    """(source, version, date) of the gzip dumps under ``root``, from their names alone."""
    try:
        files = list_files(spark, f"{root.rstrip('/')}/*/*/pagecounts-*.gz")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "source string, version string, date date")
    return files.select("*", day_of_key(file_day_key("source")).alias("date")).where("date is not null")


def only_sources(lines: DataFrame, files: DataFrame, most: int = 5000) -> DataFrame:
    """Lines of the named files only, which spares Spark the others; all lines if there are more than ``most`` names."""
    names = [r.source for r in files.select("source").distinct().limit(most + 1).collect()]
    return lines if len(names) > most else lines.where(F.col("source").isin(names))


def parse_fields(lines: DataFrame) -> DataFrame:
    """Typed fields of each line, one row per input row, repeats kept.

    A line splits on single spaces (empty fields count). It is ``ok`` when it has
    at least 4 fields and the third is an unsigned base-10 integer that fits in
    64 bits. For other lines project, raw_title, views and bytes are NULL; the
    line text and file name are kept for quarantine.
    """
    parts = compute_once(lines, ["file_name", "line"], _parts=F.split(F.col("line"), " ", -1))
    with_parts = parts.select(
        "file_name", "line",
        F.size("_parts").alias("_n"),
        F.get("_parts", 0).alias("_project"),
        F.get("_parts", 1).alias("_title"),
        F.get("_parts", 2).alias("_views"),
        F.get("_parts", 3).alias("_bytes"),
    )
    v = F.when(F.col("_views").rlike(_UNSIGNED_INT), F.col("_views").try_cast("bigint"))
    okc = (F.col("_n") >= 4) & v.isNotNull()
    return with_parts.select(
        "file_name",
        file_hour("file_name").alias("hour"),
        okc.alias("ok"),
        F.when(okc, F.col("_project")).alias("project"),
        F.when(okc, F.col("_title")).alias("raw_title"),
        F.when(okc, v).alias("views"),
        F.when(okc & F.col("_bytes").rlike(_UNSIGNED_INT), F.col("_bytes").try_cast("bigint")).alias("bytes"),
        "line",
    )
