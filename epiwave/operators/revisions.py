"""Surveillance records with revisions: latest issue, issue/lag selection, backfill.

Each (region, epiweek) is published in one or more issues. Selecting the latest
issue is a grouped ``max`` over a struct led by the issue, which aggregates
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiwave.functions import weeks as W
from epiwave.functions.selectors import matches
from epiwave.sources.envelopes import FLUVIEW_RECORD_FIELDS

_VALUE_FIELDS = [f for f in FLUVIEW_RECORD_FIELDS if f not in ("region", "epiweek", "issue")]


def latest_issue(records: DataFrame) -> DataFrame:
    """One record per (region, epiweek): the one with the greatest issue."""
    best = F.max(F.struct("issue", *_VALUE_FIELDS)).alias("_best")
    return (records.groupBy("region", "epiweek").agg(best)
            .select("region", "epiweek", "_best.*")
            .select(*FLUVIEW_RECORD_FIELDS))


def target_series(records: DataFrame, region: str = "nat", measure: str = "ili",
                  first_epiweek: int | None = 200801, last_epiweek: int | None = 201652) -> DataFrame:
    """Weekly target of one region at its latest issue: epiweek, target, issue."""
    if measure not in ("ili", "wili"):
        raise ValueError("measure must be 'ili' or 'wili'")
    rows = records.where(F.col("region") == F.lit(region))
    if first_epiweek is not None:
        rows = rows.where(F.col("epiweek") >= first_epiweek)
    if last_epiweek is not None:
        rows = rows.where(F.col("epiweek") <= last_epiweek)
    return (rows.groupBy("epiweek").agg(F.max(F.struct("issue", measure)).alias("_b"))
            .select("epiweek", F.col(f"_b.{measure}").cast("double").alias("target"), F.col("_b.issue").alias("issue")))


def select_signals(records: DataFrame, regions=None, epiweeks=None) -> DataFrame:
    """Latest issue of every record matching the region and epiweek selectors."""
    rows = records.where(matches("region", regions) & matches("epiweek", epiweeks, text_ranges=True))
    return latest_issue(rows).select("region", "epiweek", "issue", "lag", "release_date",
                                     "num_ili", "num_patients", "num_providers", "wili", "ili")


def reporting_lag(epiweek="epiweek", issue="issue") -> Column:
    """Whole weeks from the epiweek's Sunday to the issue week's Sunday."""
    return (F.datediff(W.epiweek_start(issue), W.epiweek_start(epiweek)) / 7).cast("int")


def select_revision(records: DataFrame, regions=None, epiweeks=None, issues=None, lag: int | None = None) -> DataFrame:
    """Records as published at chosen issues or at a fixed reporting lag; at the greatest issue without either."""
    if issues is not None and lag is not None:
        raise ValueError("give either issues or lag, not both")
    rows = records.where(matches("region", regions) & matches("epiweek", epiweeks, text_ranges=True))
    if issues is not None:
        rows = rows.where(matches("issue", issues, text_ranges=True))
    else:
        rows = latest_issue(rows) if lag is None else rows.where(reporting_lag() == F.lit(lag))
    return rows.select("region", "epiweek", "issue", "lag", "num_ili", "num_patients", "wili", "ili")


def backfill_profile(records: DataFrame) -> DataFrame:
    """Per (region, lag): how far earlier issues sit from the final value, relatively."""
    w = Window.partitionBy("region", "epiweek")
    ranked = records.select(
        "region", "epiweek", "issue", "lag", "ili",
        F.max_by("ili", F.struct("issue", "ili")).over(w).alias("_final_ili"),
        F.row_number().over(w.orderBy(F.col("issue").desc(), F.col("ili").desc_nulls_last())).alias("_rn"))
    rel = F.col("_rel")
    return (ranked.where((F.col("_rn") > 1) & F.col("ili").isNotNull() & (F.col("_final_ili") > 0))
            .select("region", "lag", ((F.col("ili") - F.col("_final_ili")) / F.col("_final_ili")).alias("_rel"))
            .groupBy("region", "lag")
            .agg(F.count(F.lit(1)).alias("weeks"), F.avg(rel).alias("mean_rel_change"),
                 F.avg(F.abs(rel)).alias("mean_abs_rel_change"), F.max(F.abs(rel)).alias("max_abs_rel_change")))
