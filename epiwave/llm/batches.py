"""Texts through Arrow batches: the plumbing that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiwave.session import reach_workers

ASCII_SPACE = " \t\n\x0b\x0c\r"


def map_texts(df: DataFrame, start: Callable[[], Callable[[list], Sequence[Sequence]]], outputs: str, *,
              text_col: str = "text", carry: Sequence[str] = (), max_chars: int = 1 << 23) -> DataFrame:
    """Add columns computed from each text, in one pass without a shuffle.

    ``start`` runs once per task and returns a function from a list of texts
    (None for null) to one sequence per column of ``outputs`` (a DDL string).
    Only ``text_col`` and the ``carry`` columns are read; carried columns come
    first and unchanged, and one named like an output gives way to it. The text may be
    carried too; it is sent once all the same. A list holds at most ``max_chars``
    bytes of text, or a single longer text.
    """
    reach_workers(df.sparkSession)
    added = T.StructType.fromDDL(outputs)
    kept = [c for c in carry if c not in added.names]
    schema = T.StructType([df.schema[c] for c in kept] + list(added))
    sent = [F.col(f"`{c}`") for c in kept]
    if text_col in kept:
        at = kept.index(text_col)
    else:
        at = len(kept)
        sent.append(F.col(f"`{text_col}`").alias("__text"))

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        compute, arrow = start(), to_arrow_schema(schema)
        for frame in frames:
            texts = frame.column(at)
            for begin, end in runs_of(texts, max_chars):
                part = texts.slice(begin, end - begin).to_pylist()
                columns = [frame.column(i).slice(begin, end - begin) for i in range(len(kept))]
                columns += [x if isinstance(x, pa.Array) else pa.array(x, arrow.field(n).type)
                            for n, x in zip(added.names, compute(part), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.select(*sent).mapInArrow(run, schema)


def runs_of(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive runs of rows of at most ``most`` bytes of text, one row at least."""
    begin = size = 0
    for i, n in enumerate(pc.binary_length(texts).to_pylist()):
        if i > begin and size + (n or 0) > most:
            yield begin, i
            begin, size = i, 0
        size += n or 0
    if len(texts) > begin:
        yield begin, len(texts)


def fold_of(id_col: str, folds: int) -> Column:
    """The row's fold, 0 to folds - 1: CRC-32 of the id as text (a null id counts as empty text)."""
    return F.crc32(F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))) % folds


def bounded_sample(df: DataFrame, id_col: str, most: int, seed: int = 7) -> DataFrame:
    """About ``most`` rows, never over 1.2 times as many, chosen by a hash of the id.

    The same rows come back on every run, and every row is as likely as any other.
    """
    share = min(1.0, most / max(1, df.count()))
    chosen = F.pmod(F.xxhash64(F.col(f"`{id_col}`"), F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000) + 1
    return df.filter(chosen).limit(int(1.2 * most))
