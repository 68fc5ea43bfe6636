"""Per-series Pearson correlation with a target, and top-k ranking.

Correlation is one grouped aggregation of co-moments (``regr_*`` ignore pairs
with a NULL on either side), so it scales with the number of series and never
raises on a constant series: zero variance gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pearson(rows: DataFrame, keys: Sequence[str], x: str = "value", y: str = "target") -> DataFrame:
    """Per key: r over pairs where both values are non-NULL, and the pair count.

    r is NULL with fewer than two pairs or zero variance on either side.
    """
    yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
    agg = rows.groupBy(*keys).agg(
        F.regr_count(yy, xx).alias("paired_weeks"),
        F.regr_sxy(yy, xx).alias("_sxy"), F.regr_sxx(yy, xx).alias("_sxx"), F.regr_syy(yy, xx).alias("_syy"))
    r = F.when(F.col("paired_weeks") >= 2, F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy"))))
    return agg.select(*keys, r.alias("r"), F.col("paired_weeks").cast("bigint"))


def top_k(scores: DataFrame, k: int, name: str, score: str = "r", groups: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest non-NULL score (per group), ties by name; adds ``rank``.

    Per group this is a window limited to k rows per partition; without groups
    it is a distributed top-k whose k rows are then numbered.
    """
    ranked = scores.where(F.col(score).isNotNull() & ~F.isnan(score))
    order = [F.col(score).desc(), F.col(name).asc()]
    if groups:
        w = Window.partitionBy(*groups).orderBy(*order)
        return ranked.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
    top = ranked.orderBy(*order).limit(k)
    return top.select("*", F.row_number().over(Window.orderBy(*order)).alias("rank"))
