"""Whitening of embeddings: uncorrelated components of unit variance, by falling share of the variance.

Entries are rounded to a fixed point first, so sums over any number of vectors are exact in any order. Every
task reduces its centred vectors to a small triangular matrix by blockwise QR, and such matrices are stacked
and reduced again until one is left: its singular values and right vectors are those of all the
centred vectors, without a covariance matrix that would square the errors. They are found in ``bidiagonal``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiwave.llm.batches import reach_workers
from epiwave.llm.bidiagonal import right_singular_vectors

LIMIT = 2.0 ** 52  # larger entries count as this
State = tuple[int, np.ndarray]


def fixed_point(column: pa.ListArray, scale: float, width: int | None = None) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Usable vectors by their length, as (row numbers, whole numbers floor(scale * entry)).

    Vectors that are null, empty, or hold a null or an entry that is not finite are left out, and those of another length than ``width``.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    entries = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    found = {}
    for n in np.unique(sizes[sizes > 0]).tolist():
        if width in (None, n):
            rows = np.flatnonzero(sizes == n)
            block = entries.reshape(-1, n) if len(rows) * n == len(entries) else entries[starts[rows][:, None] + np.arange(n)]
            whole = np.isfinite(block).all(1)
            with np.errstate(over="ignore"):
                found[n] = rows[whole], np.clip(np.floor(scale * block[whole]), -LIMIT, LIMIT).astype(np.int64)
    return found


def _gather(vectors: DataFrame, start: Callable[[Iterable[np.ndarray]], State], merge: Callable[[State, State], State],
            scale: float, width: int) -> State | None:
    """``start`` sums up the vectors of each task, ``merge`` joins two results: in a few tasks first, so few reach the caller."""
    schema = "part int, n long, state binary"

    def packed(n: int, state: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "n": [n],
                                           "state": pa.array([state.tobytes()], pa.binary())})

    def joined(parts: Iterable[tuple[int, bytes]]) -> State | None:
        total = None
        for n, raw in parts:
            state = n, np.frombuffer(raw).reshape(-1, width)
            total = state if total is None else merge(total, state)
        return total

    def first(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (fixed_point(f.column(0), scale, width).get(width) for f in frames)
        n, state = start(b[1] for b in blocks if b and len(b[1]))
        if n:
            yield packed(n, state)

    def again(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = joined((n.as_py(), s.as_py()) for f in frames for n, s in zip(f.column(1), f.column(2), strict=True))
        if total:
            yield packed(*total)

    few = vectors.mapInArrow(first, schema).repartition(16, "part").sortWithinPartitions("part").mapInArrow(again, schema)
    return joined((r.n, r.state) for r in sorted(few.collect(), key=lambda r: r.part))


def _sums(vectors: DataFrame, scale: float) -> tuple[int, int, np.ndarray]:
    """The length that most usable vectors have, their number, and the exact sum of each entry."""
    def add(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for width, (rows, block) in fixed_point(frame.column(0), scale).items():
                low = block & 0xFFFFFFFF  # in halves, as a sum of large entries could overflow
                yield pa.RecordBatch.from_pydict({"width": pa.array([width] * width, pa.int32()), "entry": pa.array(range(width), pa.int32()),
                                                  "n": [len(rows)] * width, "low": low.sum(0), "high": (block >> 32).sum(0)})

    halves = vectors.mapInArrow(add, "width int, entry int, n long, low long, high long")
    total = F.sum(F.col("low").cast("decimal(38,0)")) + F.sum(F.col("high").cast("decimal(38,0)")) * F.lit(2 ** 32)
    by_width = halves.groupBy("width", "entry").agg(F.sum("n").alias("n"), total.cast("string").alias("total")).groupBy("width").agg(
        F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("entry", "total"))).alias("totals"))
    best = by_width.orderBy(F.desc("n"), F.desc("width")).first()
    return (0, 0, np.zeros(0, object)) if best is None else (best.width, best.n, np.array([int(t.total) for t in best.totals], object))


def whiten(rows: DataFrame, *, vector_col: str = "embedding", carry=("vec_id",), components: int = 32, scale: float = 64.0,
           block: int = 4096) -> DataFrame:
    """Every usable vector on the largest principal components, divided by their standard deviations.

    Adds ``whitened`` (one double a component), ``explained`` (each component's share of the
    variance), ``n`` (vectors fitted: all usable ones), ``deviation`` (the exact square of n times the distance from the mean, in
    fixed-point steps; null if it exceeds a long) and ``identity_error`` (how far the covariance of all whitened rows is
    from the identity, measured on them). Rows are left out if their vector is null, empty, of another length than most, or
    has an entry that is null or not finite. Components without variance are left out, so there
    are fewer than asked for if the vectors span fewer dimensions. Repeated rows count each time.
    """
    spark = rows.sparkSession
    reach_workers(spark)
    vectors = rows.select(F.col(f"`{vector_col}`"))
    width, n, totals = _sums(vectors, scale)
    mean = np.array([t / n for t in totals], float) if n else np.zeros(0)

    def triangle(blocks: Iterable[np.ndarray]) -> State:
        count, r, waiting = 0, np.zeros((0, width)), []
        for x in blocks:
            for i in range(0, len(x), block):
                waiting.append(x[i:i + block] - mean)
                count += len(waiting[-1])
                if sum(map(len, waiting)) >= block:
                    r, waiting = np.linalg.qr(np.vstack([r, *waiting]), mode="r"), []
        return count, np.linalg.qr(np.vstack([r, *waiting]), mode="r")

    stacked = _gather(vectors, triangle, lambda a, b: (a[0] + b[0], np.linalg.qr(np.vstack([a[1], b[1]]), mode="r")), scale, width) if n else None
    squares, basis = np.zeros(0), np.zeros((width, 0))
    shares = np.zeros(0)
    if stacked:
        r = np.zeros((width, width))
        r[:len(stacked[1])] = stacked[1]
        squares, basis = right_singular_vectors(r, components)
        real = squares > 1e-20 * max(squares.max(initial=0), 1e-300) * width
        squares, basis = squares[real], basis[:, real]
        shares = squares / np.square(r).sum() if len(squares) else shares
    project = basis / np.sqrt(squares / max(n, 1))

    def spread(blocks: Iterable[np.ndarray]) -> State:
        total = 0, np.zeros((len(squares) + 1, len(squares)))
        for x in blocks:
            z = (x - mean) @ project
            centre = z.mean(0)
            total = together(total, (len(z), np.vstack([centre, (z - centre).T @ (z - centre)])))
        return total[0], np.pad(total[1], ((0, 0), (0, width - len(squares))))

    def together(a: State, b: State) -> State:
        """The mean and the products of centred rows of two sets as one; each set stays centred on its own mean."""
        count = a[0] + b[0]
        apart = b[1][0] - a[1][0]
        products = a[1][1:] + b[1][1:]
        products[:, :] += np.outer(apart[:len(products)], apart) * (a[0] * b[0] / max(count, 1))
        return count, np.vstack([a[1][0] + apart * (b[0] / max(count, 1)), products])

    measured = _gather(vectors, spread, together, scale, width) if len(squares) else None
    error = float(np.abs(measured[1][1:, :len(squares)] / n - np.eye(len(squares))).max()) if measured else 0.0
    added = T.StructType.fromDDL("whitened array<double>, deviation long")
    outputs = [*added.names, "explained", "n", "identity_error"]
    kept = [c for c in carry if c not in outputs]
    schema = T.StructType([rows.schema[c] for c in kept] + list(added))

    def apply(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array([int(t) % 2 ** 64 for t in totals], np.uint64).view(np.int64)
        for frame in frames:
            at, x = fixed_point(frame.column(len(kept)), scale, width).get(width, (np.zeros(0, np.int64), np.zeros((0, width), np.int64)))
            centred = x - mean
            z = centred @ project
            # Whole numbers wrap around at 64 bits, which leaves every result right that fits in them.
            exact = np.square(np.int64(n) * x - sums).sum(1)
            fits = np.square(centred * n).sum(1) < 2.0 ** 63 * (1 - 1e-9)
            offsets = pa.array(np.arange(len(z) + 1) * z.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([frame.column(i).take(pa.array(at)) for i in range(len(kept))] + [
                pa.ListArray.from_arrays(offsets, pa.array(z.ravel())), pa.array(exact, mask=~fits)], names=schema.names)

    out = rows.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{vector_col}`").alias("__vector")).mapInArrow(apply, schema)
    return out.select("*", F.array(*map(F.lit, shares.tolist())).cast("array<double>").alias("explained"),
                      F.lit(n).cast("long").alias("n"), F.lit(error).alias("identity_error"))
