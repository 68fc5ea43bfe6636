"""Readers for inputs that arrive as plain files rather than stored tables.

* wide hourly CSVs (a ``timestamp`` column and one count column per series),
  unpivoted to the long ``(ts, series, views)`` form the rollups use;
* headerless ``date, value`` target CSVs;
* watchlist text files, one article name per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwave.functions.titles import strip_line


def scan_wide_hourly_csv(spark: SparkSession, path: str, time_column: str = "timestamp") -> DataFrame:
    """Hourly counts from wide CSV files: one row per (ts, series), blank cells as NULL views.

    The files may have different columns in any order; a line's cells are named by the header of its own file. All
    are read in one scan, after one for the header lines. Names keep every character, commas and quotes included.
    """
    lines = spark.read.text(path).where(F.col("value").contains(time_column))
    most = lines.agg(F.max(F.size(F.split("value", ",")))).first()[0]  # a quoted name with commas only makes it larger
    if not most:
        return spark.createDataFrame([], "ts timestamp_ntz, series string, views bigint")
    schema = ", ".join(f"_c{i} string" for i in range(most))
    raw = spark.read.schema(schema).option("header", False).option("escape", '"').csv(path).select(
        F.col("_metadata.file_path").alias("_file"), F.array(*[f"_c{i}" for i in range(most)]).alias("_cells"))
    at = F.array_position("_cells", F.lit(time_column))
    headers = raw.where(at > 0).select("_file", F.col("_cells").alias("_names"), at.cast("int").alias("_at")).distinct()
    cells = raw.join(F.broadcast(headers), "_file").where(F.element_at("_cells", F.col("_at")) != time_column)  # a header a file
    named = cells.select(F.element_at("_cells", F.col("_at")).try_cast("timestamp_ntz").alias("ts"), "_at", F.posexplode(F.arrays_zip("_names", "_cells")).alias("_i", "_cell"))
    return named.where("_cell._names is not null and _i <> _at - 1").select("ts", F.col("_cell._names").alias("series"),
                                                                            F.col("_cell._cells").try_cast("bigint").alias("views"))


def scan_dated_target_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headerless ``date, value`` CSV as ``obs_date date, wili double``."""
    return spark.read.schema("obs_date date, wili double").option("header", False).csv(path)


def scan_watchlist_file(spark: SparkSession, path: str) -> DataFrame:
    """Article names of a watchlist text file: stripped, blanks dropped, each name once with its first line."""
    lines = spark.read.text(path).select(F.col("value").alias("line"),
                                         F.monotonically_increasing_id().alias("_pos"))
    names = lines.select(strip_line("line").alias("name"), "_pos").where(F.col("name") != "")
    return names.groupBy("name").agg(F.min("_pos").alias("_first")).orderBy("_first").select("name")
