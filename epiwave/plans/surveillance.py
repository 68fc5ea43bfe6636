"""Jobs over stored surveillance (influenza-like illness) responses with revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiwave.operators import revisions as V
from epiwave.operators.forecast import split_counts
from epiwave.operators.panel import DEFAULT_EXCLUSIONS, exclude_weeks
from epiwave.plans import inputs as I
from epiwave.session import keyed_path
from epiwave.sources import envelopes as E
from epiwave.sources import sinks
from epiwave.sources.tables import read_table, table_path


def ili_target_series(spark: SparkSession, data_dir: str, region: str = "nat", measure: str = "ili",
                      first_epiweek: int = 200801, last_epiweek: int = 201652, output: str | None = None,
                      reuse: bool = False) -> DataFrame:
    """The target job: one region's weekly measure at its latest issue, saved as a snapshot.

    Failed responses are skipped and listed in a table beside the result.
    """
    responses = read_table(spark, data_dir, "fluview_responses")
    path = output or keyed_path(spark, "ili_target_series", data_dir, region, measure, first_epiweek, last_epiweek,
                                sinks.input_version(spark, table_path(data_dir, "fluview_responses")))
    sinks.report(E.envelope_errors(responses), f"{path}_failed_responses", "failed responses were skipped")

    def build():
        return V.target_series(E.fluview_records(responses), region, measure, first_epiweek, last_epiweek)

    return sinks.snapshot(spark, path, build, reuse).select("epiweek", "target", "issue")


def select_signals(spark: SparkSession, data_dir: str, regions=None, epiweeks=None) -> DataFrame:
    """Latest-issue records of the chosen regions and epiweeks (values and inclusive ranges)."""
    return V.select_signals(I.fluview_records(spark, data_dir), regions, epiweeks)


def select_revision(spark: SparkSession, data_dir: str, regions=None, epiweeks=None, issues=None,
                    lag: int | str | None = "first release") -> DataFrame:
    """Records as published at chosen issues or at a fixed reporting lag.

    Unless issues are given, the default is the first release (lag 1). Giving
    both is an error; with ``lag=None`` and no issues it is the greatest issue.
    """
    if lag == "first release":
        lag = 1 if issues is None else None
    return V.select_revision(I.fluview_records(spark, data_dir), regions, epiweeks, issues, lag)


def revision_backfill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative revision of early values against the final issue, per region and lag."""
    return V.backfill_profile(I.fluview_records(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str, train=(200801, 201226), test=(201226, 201401)) -> DataFrame:
    """Training, test and shared weeks of a split of the target weeks and the percentage split."""
    weeks = exclude_weeks(I.ili_target(spark, data_dir), DEFAULT_EXCLUSIONS)
    return split_counts(weeks, tuple(train), tuple(test))


# --- SQL restatements (DuckDB dialect, tables registered as views under their names) ----------

ILI_TARGET_SERIES_SQL = "WITH " + I.ILI_TARGET_SQL + """
SELECT epiweek, target, issue FROM ili_target"""

SELECT_SIGNALS_SQL = "WITH " + I.ILI_TARGET_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY region, epiweek
    ORDER BY issue DESC, release_date DESC NULLS LAST, lag DESC NULLS LAST, num_ili DESC NULLS LAST,
             num_patients DESC NULLS LAST, num_providers DESC NULLS LAST, wili DESC NULLS LAST,
             ili DESC NULLS LAST) AS rn
  FROM flu_rec
)
SELECT region, epiweek, issue, lag, release_date, num_ili, num_patients, num_providers, wili, ili
FROM ranked WHERE rn = 1"""

SELECT_REVISION_SQL = "WITH " + I.ILI_TARGET_SQL + """,
starts AS (
  SELECT *,
         make_date(epiweek // 100, 1, 4) - CAST(dayofweek(make_date(epiweek // 100, 1, 4)) AS INTEGER)
           + 7 * (epiweek % 100 - 1) AS e_start,
         make_date(issue // 100, 1, 4) - CAST(dayofweek(make_date(issue // 100, 1, 4)) AS INTEGER)
           + 7 * (issue % 100 - 1) AS i_start
  FROM flu_rec
)
SELECT region, epiweek, issue, lag, num_ili, num_patients, wili, ili FROM starts
WHERE date_diff('day', e_start, i_start) // 7 = 1"""

REVISION_BACKFILL_PROFILE_SQL = "WITH " + I.ILI_TARGET_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region, epiweek ORDER BY issue DESC, ili DESC NULLS LAST) AS rn,
         first(ili ORDER BY issue DESC, ili DESC NULLS LAST) OVER (PARTITION BY region, epiweek) AS final_ili
  FROM flu_rec
),
rel AS (SELECT region, lag, (ili - final_ili) / final_ili AS r FROM ranked
        WHERE rn > 1 AND ili IS NOT NULL AND final_ili > 0)
SELECT region, lag, count(*) AS weeks, avg(r) AS mean_rel_change, avg(abs(r)) AS mean_abs_rel_change,
       max(abs(r)) AS max_abs_rel_change
FROM rel GROUP BY region, lag"""

SPLIT_SUMMARY_SQL = "WITH " + I.ILI_TARGET_SQL + """,
w AS (SELECT epiweek FROM ili_target
      WHERE epiweek NOT BETWEEN 200914 AND 200939 AND epiweek NOT BETWEEN 201250 AND 201310),
c AS (SELECT count(*) FILTER (WHERE epiweek BETWEEN 200801 AND 201226) AS train_weeks,
             count(*) FILTER (WHERE epiweek BETWEEN 201226 AND 201401) AS test_weeks,
             count(*) FILTER (WHERE epiweek BETWEEN 200801 AND 201226 AND epiweek BETWEEN 201226 AND 201401)
               AS shared_weeks FROM w)
SELECT train_weeks, test_weeks, shared_weeks,
       CASE WHEN train_weeks + test_weeks > 0 THEN CAST(floor(100 * train_weeks / (train_weeks + test_weeks)) AS INTEGER) END
         AS train_pct,
       CASE WHEN train_weeks + test_weeks > 0
            THEN 100 - CAST(floor(100 * train_weeks / (train_weeks + test_weeks)) AS INTEGER) END AS test_pct
FROM c"""
