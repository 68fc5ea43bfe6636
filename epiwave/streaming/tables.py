"""Keyed Parquet tables updated one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epiwave.sources import sinks
from epiwave.sources.tables import table_path


def stored_table(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Source folder and file pattern under which a stored table can be read as a stream, be it one file or a folder of them."""
    path = table_path(data_dir, name)
    if sinks.is_folder(spark, path):
        return {"source": path, "name_glob": "*.parquet"}
    return {"source": data_dir, "name_glob": f"{name}.parquet"}


def read_stream_table(spark: SparkSession, folder: str, schema: str, name_glob: str = "*.parquet",
                      files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of a folder as a stream, oldest first, optionally a few files per batch."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_until_caught_up(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop; progress is in ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(handle_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def merge_partitions(spark: SparkSession, table: str, updates: DataFrame, partition: str,
                     combine: Callable[[DataFrame], DataFrame], batch_id: int, spread: tuple[str, ...] = ()) -> None:
    """Merge ``updates`` into the partitions of ``table`` they touch.

    The touched partitions are read, combined with the updates by ``combine``
    (which must reduce to one row per key, idempotently), staged, and written
    back with dynamic partition overwrite; other partitions are untouched. Rows
    of one partition are dealt to several tasks by the ``spread`` columns.
    """
    if sinks.path_exists(spark, table, marker=False):
        touched = updates.select(partition).distinct()
        current = spark.read.schema(updates.schema).parquet(table).join(touched, partition, "left_semi")
        merged = combine(current.unionByName(updates, allowMissingColumns=True))
        staging = f"{table.rstrip('/')}_staging/batch_id={batch_id}"
        merged.write.mode("overwrite").parquet(staging)
        sinks.write_partitions(spark.read.schema(merged.schema).parquet(staging), table, partition, spread)
        sinks.remove_own_folder(spark, staging)
    else:
        sinks.write_partitions(combine(updates), table, partition, spread)


def append_batch(batch: DataFrame, folder: str, batch_id: int, partition: str, spread: str) -> None:
    """Store one batch's contribution under its batch id; a replay overwrites it with the same rows."""
    (batch.repartitionByRange(partition, spread).write.mode("overwrite").partitionBy(partition)
     .parquet(f"{folder.rstrip('/')}/batch_id={batch_id}"))
