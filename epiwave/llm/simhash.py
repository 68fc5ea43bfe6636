"""Near-duplicate texts by SimHash: fingerprints, links within a bit distance, and groups.

Two fingerprints that differ in at most d of 64 bits agree wholly on one of d + 1 slices at
least. Fingerprints are therefore gathered by slice value, cut into tiles in the order of
their number of one bits, and tiles of one slice value are compared exactly, all
pairs at once, unless their bit counts alone are further apart than d.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwave.llm.batches import map_texts
from epiwave.llm.components import connected_components
from epiwave.session import work_dir


def fingerprint(text: str | None, width: int = 4, seed: int = 42) -> int:
    """The signed 64-bit SimHash over runs of ``width`` words, repeats included; 0 without words."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n, digest = max(1, len(words) - width + 1), xxhash.xxh64_intdigest
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    ends = ends[width - 1:].tolist() or [len(joined)]
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, ends, strict=True)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, *, width: int = 4, text_col: str = "text", carry=("doc_id",)) -> DataFrame:
    """The fingerprint of every whole text as a long; null texts and those without words have 0."""
    return map_texts(docs, lambda: lambda texts: [[fingerprint(t, width) for t in texts]], "fingerprint long",
                     text_col=text_col, carry=carry)


def _slices(bits: int) -> list[tuple[int, int]]:
    """(shift, mask) of bits + 1 slices that make up the 64 bits."""
    cuts = [64 * i // (bits + 1) for i in range(bits + 2)]
    return [(a, (1 << b - a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]


def _forest(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all that lies within ``bits`` of each other across two tiles, few enough to be a forest."""
    # Unsigned, as the bits of a negative number's absolute value would be counted otherwise.
    i, j = np.nonzero(np.bitwise_count((left[:, None] ^ right[None, :]).view(np.uint64)) <= bits)
    nodes, ends = np.unique(np.concatenate([left[i], right[j]]), return_inverse=True)
    a, b = ends[:len(i)], ends[len(i):]
    low = np.arange(len(nodes))
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            break
        low = new
    tied = np.flatnonzero(low != np.arange(len(nodes)))
    return nodes[tied], nodes[low[tied]]


def link_fingerprints(distinct: DataFrame, *, bits: int = 4, tile: int = 1024, together: int = 64) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``bits`` bits; ``distinct`` has one row for each.

    Not all pairs are returned, but enough that what they connect is the same. A
    slice value with more than ``together`` tiles deals them to parts of about that size, and each two
    parts meet in a task of their own.
    """
    keyed = distinct.select("fingerprint", F.posexplode(F.array(
        *[F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit(mask)) for a, mask in _slices(bits)])).alias("slice", "value"))
    keyed = keyed.select("slice", "value", F.bit_count("fingerprint").alias("ones"), "fingerprint")
    order = ["slice", "value", "ones", "fingerprint"]

    def cut(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            columns = [np.asarray(c) for c in frame.columns]
            s, v, ones, prints = columns
            change = np.flatnonzero((np.diff(s) != 0) | (np.diff(v) != 0)) + 1
            groups = np.concatenate([[0], change, [len(s)]]).tolist()
            rows = [(i, min(i + tile, b)) for a, b in zip(groups, groups[1:], strict=False) for i in range(a, b, tile)]
            yield pa.RecordBatch.from_pydict({
                "slice": s[[a for a, _ in rows]], "value": v[[a for a, _ in rows]], "low": ones[[a for a, _ in rows]],
                "high": ones[[b - 1 for _, b in rows]], "first": prints[[a for a, _ in rows]],
                "prints": pa.array([prints[a:b].tobytes() for a, b in rows], pa.binary())})

    def compare(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            links = [_forest(np.frombuffer(x, np.int64), np.frombuffer(y, np.int64), bits)
                     for x, y in zip(frame.column(0).to_pylist(), frame.column(1).to_pylist(), strict=True)]
            a, b = (np.concatenate([x[k] for x in links] or [np.array([], np.int64)]) for k in (0, 1))
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    tiles = (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(cut, "slice int, value long, low int, high int, first long, prints binary").checkpoint())
    parts = tiles.groupBy("slice", "value").agg(F.ceil(F.count(F.lit(1)) / together).cast("int").alias("parts"))
    dealt = tiles.join(parts, ["slice", "value"]).withColumn("part", F.pmod(F.xxhash64("first"), "parts").cast("int"))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    meeting = ["slice", "value", "one", "two"]
    dealt = dealt.select("slice", "value", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("two"), "part", "low", "high", "first", "prints")
    other = dealt.select(*meeting, *[F.col(c).alias(f"{c}_") for c in ("part", "low", "high", "first", "prints")])
    near = (F.col("low_") - F.col("high") <= bits) & (F.col("low") - F.col("high_") <= bits) & (F.col("first") <= F.col("first_"))
    # Tiles of one part see each other at every meeting of theirs, and are compared at one.
    here = (F.least("part", "part_") == F.col("one")) & (F.greatest("part", "part_") == F.col("two"))
    return dealt.join(other, meeting).filter(near & here).select("prints", "prints_").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, *, width: int = 4, bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for every row; the component is the smallest id reachable over links.

    Texts with equal fingerprints are linked, those without words among them. A
    null id is no candidate for the smallest unless its group has no other.
    Repeated rows come back as often as they are there.
    """
    work_dir(docs.sparkSession)
    prints = fingerprints(docs, width=width, text_col=text_col, carry=[id_col]).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("smallest")).checkpoint()
    linked = connected_components(link_fingerprints(distinct.select("fingerprint"), bits=bits))
    groups = distinct.join(linked, distinct.fingerprint == linked.id, "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "smallest")
    lowest = groups.groupBy("component").agg(F.min("smallest").alias("component_id"))
    of_print = groups.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(id_col, "fingerprint", "component_id")
