"""Writers: reusable snapshots, day-partitioned rerunnable tables and JDBC export."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str, marker: bool = True) -> bool:
    """Whether a Spark output exists at ``path``; with ``marker``, only a completed one (``_SUCCESS``).

    Uses the Hadoop file system of the path, so it works for any storage Spark reads.
    """
    fs, p = _fs_path(spark, f"{path.rstrip('/')}/_SUCCESS" if marker else path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any storage Spark reads."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created itself in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; no rows if it isn't there or nothing has been written to it yet."""
    if not path_exists(spark, path, marker=False):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(StructType.fromDDL(schema).names)  # no further partition columns


def file_version() -> Column:
    """Of the file a row was read from: changes when the file is rewritten."""
    meta = F.col("_metadata")
    return F.concat_ws("-", meta.file_size.cast("string"), F.unix_micros(meta.file_modification_time).cast("string"))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """(source, version) of every file under a path or pattern; the version changes when the file is rewritten. No file is opened."""
    return spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("source"), file_version().alias("version"))


def input_version(spark: SparkSession, *paths: str) -> str:
    """Changes whenever a file of the inputs is added, removed or rewritten."""
    versions = []
    for path in paths:
        n, total = list_files(spark, path).agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("source", "version"))).first()
        versions.append(f"{n}-{total}")
    return "/".join(versions)


def report(df: DataFrame, path: str, what: str) -> None:
    """Write every row worth reporting to a table, and log how many there are and where."""
    df.write.mode("overwrite").parquet(path)
    n = df.sparkSession.read.schema(df.schema).parquet(path).count()
    if n:
        log.warning("%d %s, listed in %s", n, what, path)


def snapshot(spark: SparkSession, path: str, build: Callable[[], DataFrame], reuse: bool = True) -> DataFrame:
    """Write ``build()`` as Parquet at ``path`` and read it back; reuse a completed one on rerun."""
    if reuse and path_exists(spark, path):
        log.info("reusing snapshot %s", path)
        return spark.read.parquet(path)
    build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_partitions(df: DataFrame, path: str, partition: str = "date", spread: tuple[str, ...] = ()) -> None:
    """Write a table partitioned by ``partition``, replacing only the partitions present in ``df``.

    Partitions not present in ``df`` stay as they are. With ``spread`` columns
    the rows are range-partitioned by (partition, *spread): each task writes a
    contiguous run (a few files per partition in all), and one large partition
    (a month of daily totals) is split by size over several tasks instead of
    landing in one.
    """
    shuffled = df.repartitionByRange(partition, *spread) if spread else df.repartition(partition)
    (shuffled.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def written_values(spark: SparkSession, path: str, column: str = "date", dtype: str = "date") -> DataFrame:
    """Distinct values of a column already written (empty when the table does not exist)."""
    if not path_exists(spark, path, marker=False):
        return spark.createDataFrame([], f"{column} {dtype}")
    return spark.read.parquet(path).select(column).distinct()


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                key: tuple[str, ...] = ("date", "title"), batch_size: int = 10000,
                title_length: int = 255, column_types: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Append rows to a keyed database table in batches, skipping keys already present.

    Existing keys are read back over JDBC and removed with an anti join, so a
    rerun never violates or duplicates the key. Titles longer than the declared
    column are reported (returned) rather than cut; pass a wider
    ``title_length`` to keep them. Write errors propagate as job failures.
    Returns the rows written and the over-long rows that were not.
    """
    props = dict(properties or {})
    spark = df.sparkSession
    try:
        # Only keys in the date range being written are read back, so the check
        # grows with the export, not with the whole target table.
        lo, hi = df.agg(F.min(key[0]), F.max(key[0])).first()
        query = (f"(SELECT {', '.join(key)} FROM {table} "
                 f"WHERE {key[0]} BETWEEN '{lo}' AND '{hi}') existing_keys")
        existing = spark.read.jdbc(url, query, properties=props)
        df = df.join(existing, list(key), "left_anti")
    except Exception as exc:
        # Only a missing table may be written in full: it is created below. SQLSTATE class 42 (or S0) says so.
        if not re.search(r"does ?n.t exist|does not exist|not found|no such table|unknown table|\b42(P01|S02|S04|704)\b", str(exc), re.IGNORECASE):
            raise
        log.info("target table %s doesn't exist yet; writing all rows", table)
    df = df.checkpoint()  # the keys found before writing, not those found afterwards
    too_long = df.where(F.length("title") > title_length)
    fits = df.where(F.length("title") <= title_length)
    types = column_types or f"date VARCHAR(10), title VARCHAR({title_length}), num_entries BIGINT, num_requests BIGINT"
    (fits.write.mode("append").option("batchsize", batch_size)
     .option("createTableColumnTypes", types)
     .jdbc(url, table, properties=props))
    return fits, too_long
