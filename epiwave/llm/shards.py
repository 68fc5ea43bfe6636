"""Shuffled training shards: a two-pass shuffle of texts that are too many for one machine's memory.

The first pass scatters the rows over buckets by seeded hashes: first to a shard, then to one
of as many buckets as keep a bucket within a task's memory. The second pass puts each bucket
in random order by a Fisher-Yates shuffle and writes it. Within a shard the buckets follow each other, so
its order is as random as if it had been shuffled as a whole.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiwave.llm.batches import reach_workers

ROW_BYTES = 8  # what a row takes besides its text


def row_bytes(text_col: str = "text") -> Column:
    """UTF-8 bytes of the text (none if null) and a fixed amount for the row."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + ROW_BYTES


def shard_of(id_col: str, shards: int, seed: int = 0) -> Column:
    """The shard, 0 to ``shards`` - 1, that draws the highest number for the id.

    The draws of the other shards don't change when one is added, so rows move into the new shard only.
    """
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                        lambda k: F.struct(F.xxhash64(F.col(f"`{id_col}`"), k, F.lit(seed)).alias("draw"), k.alias("shard")))
    return F.array_max(draws)["shard"]


def write_shards(docs: DataFrame, path: str, *, shards: int = 24, seed: int = 0, bucket_bytes: int = 1 << 25,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all rows to ``path`` in shuffled shards, and return them with ``shard`` and ``slot``.

    The id and the number of shards decide on the shard; ``slot`` numbers its rows from 0 without gaps.
    The folder has one subfolder a shard; ``bucket`` and ``place`` give the order of its rows. The same seed gives the same order
    again. Null ids are one id like any other, null texts stay null, and repeated rows
    are all kept; rows equal in id and text share a bucket. Columns named like the added ones
    give way to them. ``path`` must not exist yet.
    """
    spark = docs.sparkSession
    reach_workers(spark)
    total = docs.agg(F.sum(row_bytes(text_col))).first()[0] or 0
    each = max(1, ceil(total / shards / bucket_bytes))
    added = T.StructType.fromDDL("shard int, bucket int, place long")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (*added.names, "slot")]
    draw = F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"), F.lit(seed))
    scattered = docs.select(F.struct(*kept).alias("row"), shard_of(id_col, shards, seed).alias("shard"), draw.alias("draw"))
    schema = T.StructType([scattered.schema["row"], *added])

    def shuffle(key: tuple, rows: pa.Table) -> pa.Table:
        shard, bucket = (k.as_py() for k in key)
        # Rows arrive in any order; sorted by their draws they always start from the same one.
        rows = rows.take(pc.sort_indices(rows.column("draw")))
        order = np.random.default_rng([seed, shard, bucket]).permutation(len(rows))  # by Fisher and Yates' method
        number = lambda n: pa.array(np.full(len(rows), n), pa.int32())
        return pa.table({"row": rows.column("row").take(pa.array(order)), "shard": number(shard), "bucket": number(bucket),
                         "place": np.arange(len(rows))})

    shuffled = scattered.groupBy("shard", F.pmod("draw", F.lit(each)).cast("int").alias("bucket")).applyInArrow(shuffle, schema)
    written = shuffled.select("row.*", *added.names)
    written.sortWithinPartitions(*added.names).write.partitionBy("shard").parquet(path)
    stored = spark.read.schema(written.schema).parquet(path)
    sizes = stored.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row for every ``bucket_bytes`` of input, so it is broadcast.
    first = F.broadcast(sizes.select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")))
    return stored.join(first, ["shard", "bucket"]).select(*kept, "shard", (F.col("first") + F.col("place")).alias("slot"))
