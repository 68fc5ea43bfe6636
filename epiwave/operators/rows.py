"""Row-level helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compute_once(df: DataFrame, keep, **named: Column) -> DataFrame:
    """Project ``keep`` plus the named expressions, each evaluated exactly once per row.

    Catalyst substitutes a projected expression into every later filter that
    reads it, so an expensive expression (URL decoding, splitting a line) read
    by several predicates would run once per predicate. Producing the values
    through a one-element generator (``inline`` of a one-struct array) keeps the
    predicates above it: still one row out per row in, and still whole-stage
    code generated.
    """
    struct = F.struct(*[expr.alias(name) for name, expr in named.items()])
    return df.select(*keep, F.inline(F.array(struct)))


def global_rank(df: DataFrame, order: list[Column], groups: tuple[str, ...] = (), out: str = "rank",
                materialize: bool = True) -> DataFrame:
    """Row number of each row in a total order (within each group), without a single-partition sort.

    The rows are range-partitioned and sorted by (groups, order) in one
    distributed sort. Within a sorted partition, ``monotonically_increasing_id``
    counts rows in order, so a row's position is its id minus the first id of
    its group in that partition, plus the rows of its group in all earlier
    partitions. Only one summary row per (partition, group) is aggregated to get
    those offsets, so no task ever holds more than its own partition. ``order``
    must be a total order (break ties with a unique column).

    The sorted rows are written once to the shared checkpoint folder with their
    partition and row numbers, and both the rows and the summary are read from
    there. Numbers taken from two runs of the sort would not match: adaptive
    execution may cut its partitions differently each time. With ``materialize``
    the input is written as well, as the sort reads it twice.
    """
    from epiwave.session import work_dir

    work_dir(df.sparkSession)
    if materialize:
        df = df.checkpoint()
    keys = [F.col(g) for g in groups]
    rows = df.orderBy(*keys, *order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_row")).checkpoint()
    summary = rows.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(F.col("_pid").alias("_p"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "_first",
                             F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # Without groups the summary has one row per partition, a proven bound, so it is broadcast.
    offsets = F.broadcast(offsets) if not groups else offsets
    matches = [F.col("_pid") == F.col("_p"), *[F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]]
    ranked = rows.join(offsets, matches)
    position = F.col("_offset") + (F.col("_row") - F.col("_first")) + 1
    return ranked.select(*df.columns, position.cast("int").alias(out))


def union_batches(frames) -> DataFrame:
    """Stack batches by column name, keeping duplicates; columns a batch lacks are NULL."""
    frames = list(frames)
    if not frames:
        raise ValueError("no batches to stack")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def edge_rows(df: DataFrame, order: list[str], first_n: int, last_n: int, columns: list[str]) -> DataFrame:
    """The first ``first_n`` and last ``last_n`` rows in ascending order of ``order``, with edge and position.

    ``order`` names columns that together order the rows totally. Positions of
    the last rows count from the latest. Each side is a distributed top-k (a
    per-partition top-k, then a merge of at most k rows per partition); only
    those k rows are numbered.
    """
    asc = [F.col(c).asc() for c in order]
    desc = [F.col(c).desc() for c in order]
    first = df.orderBy(*asc).limit(first_n)
    last = df.orderBy(*desc).limit(last_n)
    return (first.select(F.lit("first").alias("edge"), F.row_number().over(Window.orderBy(*asc)).alias("position"),
                         *columns)
            .unionByName(last.select(F.lit("last").alias("edge"),
                                     F.row_number().over(Window.orderBy(*desc)).alias("position"), *columns)))
