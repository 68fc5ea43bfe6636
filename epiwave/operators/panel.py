"""Weekly article panels in long form: (article, epiweek, value).

Panels stay long so that one ``groupBy`` or window partitioned by the article
serves any number of series. A panel holds at most one row per article and
calendar week, so per-article work is bounded by the calendar, not by the data.

Completing a panel needs the set of weeks; it is a column of MMWR labels whose
size is bounded by the calendar (at most 53 per year), so it travels as one
array value (a scalar subquery) and is exploded per article, instead of a join
that pairs every article with every week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiwave.functions import weeks as W
from epiwave.functions.selectors import outside_ranges

# Anomalous periods removed before fitting: the 2009 pandemic and the 2013 preseason.
DEFAULT_EXCLUSIONS = ((200914, 200939), (201250, 201310))

# A table of exclusion periods: both ends inclusive, a null series stands for all.
PERIODS = "series string, from_epiweek int, to_epiweek int"


def _latest_order() -> Column:
    return F.struct("requested_at", "response_id")


def latest_counts(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One record per (article, epiweek): the latest fetch with a non-NULL count.

    Latest is by ``requested_at``, ties to the larger ``response_id``. Columns:
    article, epiweek, count, requested_at, response_id and any ``extra`` fields.
    """
    fields = ["count", "requested_at", "response_id", *extra]
    return (records.where(F.col("count").isNotNull())
            .groupBy("article", "epiweek")
            .agg(F.max_by(F.struct(*fields), _latest_order()).alias("_w"))
            .select("article", "epiweek", *[F.col(f"_w.{f}").alias(f) for f in fields]))


def week_set(frame: DataFrame, column: str = "epiweek") -> Column:
    """The distinct labels of a column as one sorted array: at most 53 for each calendar year."""
    return frame.agg(F.array_sort(F.collect_set(column)).alias("w")).scalar()


def _grid_rows(articles: DataFrame, weeks: Column) -> DataFrame:
    return articles.select("article", F.explode(weeks).alias("epiweek"),
                           F.lit(None).cast("bigint").alias("count"),
                           F.lit(None).cast("timestamp_ntz").alias("requested_at"),
                           F.lit(None).cast("bigint").alias("response_id"),
                           F.lit(True).alias("_grid"))


def complete_cells(records: DataFrame, articles: DataFrame, weeks: Column) -> DataFrame:
    """Every (article, epiweek) of the grid with its winning observed count or NULL.

    Records and grid rows are reduced to one row per cell with a map-side
    partial aggregation first, so repeated fetches of one article-week never
    reach a single task as raw rows. The cells (at most one per article and
    calendar week) are then hash-partitioned by article once, which every later
    per-article window reuses.
    """
    rec = records.select("article", "epiweek", "count", "requested_at", "response_id",
                         F.lit(False).alias("_grid"))
    rows = rec.unionByName(_grid_rows(articles, weeks))
    order = F.when(F.col("count").isNotNull(), _latest_order())
    cells = (rows.groupBy("article", "epiweek")
             .agg(F.max_by("count", order).alias("count"), F.max("_grid").alias("_in_grid"))
             .where(F.col("_in_grid")).drop("_in_grid"))
    return cells.repartition("article")


def impute_two_level(cells: DataFrame) -> DataFrame:
    """Fill NULL cells with the article's median in that epi-year, then its overall median.

    The second median counts the first pass's fills. The result is truncated
    toward zero to an integer; an article never observed stays NULL.
    """
    year = W.epiweek_year("epiweek")
    by_year = Window.partitionBy("article", year)
    by_article = Window.partitionBy("article")
    first = cells.select("*", F.coalesce("count", F.median("count").over(by_year)).alias("_v1"))
    filled = first.select(
        "article", "epiweek", "count",
        F.coalesce("_v1", F.median("_v1").over(by_article)).alias("_v2"))
    return filled.select(
        "article", "epiweek",
        F.when(F.col("count").isNotNull(), F.col("count"))
        .otherwise(F.col("_v2").cast("bigint")).alias("views"),
        F.col("count").isNull().alias("imputed"))


def impute_median(cells: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Fill NULL cells with the article's median over all its observed weeks, as a double.

    With ``approximate`` the fill is ``percentile_approx`` (an observed value
    whose rank is within ``n / accuracy`` of the median rank).
    """
    by_article = Window.partitionBy("article")
    med = (F.percentile_approx("count", 0.5, accuracy) if approximate else F.median("count")).over(by_article)
    return cells.select(
        "article", "epiweek",
        F.coalesce(F.col("count").cast("double"), med.cast("double")).alias("views"),
        F.col("count").isNull().alias("imputed"))


def fill_week_53(observed: DataFrame, years_with_53: Column) -> DataFrame:
    """Observed cells plus a week-53 cell where an article lacks one.

    ``years_with_53`` is an array of epi-years that have a week 53. The added
    cell holds the exact median of the article's observed counts in all earlier
    weeks; each observed row is copied once per later 53-week year, which the
    calendar bounds.
    """
    obs = observed.select("article", "epiweek", F.col("count").cast("double").alias("views"))
    later = F.filter(F.col("_years"), lambda y: F.col("epiweek") < y * 100 + 53)
    medians = (obs.select("*", years_with_53.alias("_years"))
               .select("article", "views", F.explode(later).alias("_year"))
               .groupBy("article", (F.col("_year") * 100 + 53).cast("int").alias("epiweek"))
               .agg(F.median("views").alias("views")))
    added = medians.join(obs.select("article", "epiweek"), ["article", "epiweek"], "left_anti")
    return (obs.select("*", F.lit(False).alias("filled"))
            .unionByName(added.select("article", "epiweek", "views", F.lit(True).alias("filled"))))


def pivot_wide(cells: DataFrame, names: Sequence[str] | None = None,
               key: str = "epiweek", column: str = "article", value: str = "count") -> DataFrame:
    """Wide key-by-name table; absent cells are NULL. Pivot only at the edge of a job.

    Without ``names`` Spark finds the distinct names first (one extra job) and
    refuses more than ``spark.sql.pivotMaxValues`` of them; a wide table is for
    display and export, the long panel is what the jobs compute on.
    """
    grouped = cells.groupBy(key)
    pivoted = grouped.pivot(column, list(names)) if names is not None else grouped.pivot(column)
    return pivoted.agg(F.first(value)).orderBy(key)


def minmax_scale(panel: DataFrame, key: str = "article", value: str = "views",
                 out: str = "value", fit_filter: Column | None = None) -> DataFrame:
    """``(v - min) / (max - min)`` per series; NULL for a constant series.

    ``fit_filter`` optionally limits the rows that define min and max.
    """
    w = Window.partitionBy(key)
    v = F.col(value).cast("double")
    src = F.when(fit_filter, v) if fit_filter is not None else v
    lo, hi = F.min(src).over(w), F.max(src).over(w)
    return panel.select("*", F.try_divide(v - lo, hi - lo).alias(out))


def mean_normalize(panel: DataFrame, key: str = "series", value: str = "views", out: str = "value") -> DataFrame:
    """``(v - mean) / (max - min)`` per series; NULL for a constant series. Not a z-score."""
    w = Window.partitionBy(key)
    v = F.col(value).cast("double")
    return panel.select("*", F.try_divide(v - F.avg(v).over(w), F.max(v).over(w) - F.min(v).over(w)).alias(out))


def distinct_weeks(frames, column: str = "epiweek") -> DataFrame:
    """Weeks seen in any of the frames, once each."""
    frames = list(frames)
    out = frames[0].select(column)
    for frame in frames[1:]:
        out = out.unionByName(frame.select(column))
    return out.distinct()


def exclude_weeks(panel: DataFrame, ranges=DEFAULT_EXCLUSIONS, column: str = "epiweek") -> DataFrame:
    """Rows whose week lies in none of the inclusive ranges."""
    return panel.where(outside_ranges(column, ranges))


def drop_periods(panel: DataFrame, periods: DataFrame, key: str = "article") -> DataFrame:
    """Rows whose week lies in no period of their series and in none for all series.

    Periods may overlap, touch or repeat: each becomes the panel's weeks within it, so rows are
    removed by equal keys and no row is compared with ranges.
    """
    within = F.filter("_weeks", lambda w: w.between(F.col("from_epiweek"), F.col("to_epiweek")))
    weeks = (periods.select("*", week_set(panel).alias("_weeks")).select(F.col("series").alias(key), F.explode(within).alias("epiweek")).distinct())
    everywhere = F.broadcast(weeks.where(F.col(key).isNull()).select("epiweek"))  # bounded by the calendar
    return panel.join(everywhere, "epiweek", "left_anti").join(weeks.where(F.col(key).isNotNull()), [key, "epiweek"], "left_anti").select(panel.columns)


def lag_rows(panel: DataFrame, k: int, key: str = "article", value: str = "views",
             out: str = "lagged", order: str = "epiweek") -> DataFrame:
    """Value of the row ``k`` positions earlier in the series; rows without one are dropped."""
    if k < 0:
        raise ValueError("lag must be >= 0")
    w = Window.partitionBy(key).orderBy(order)
    if k == 0:
        return panel.select("*", F.col(value).alias(out))
    return (panel.select("*", F.lag(value, k).over(w).alias(out), F.row_number().over(w).alias("_rn"))
            .where(F.col("_rn") > k).drop("_rn"))


def lag_weeks(panel: DataFrame, k: int, key: str = "article", value: str = "views",
              out: str = "lagged") -> DataFrame:
    """Calendar lag: the value of the same series exactly ``k`` weeks earlier.

    Unlike ``lag_rows``, removed or missing weeks are not skipped over: a row
    whose week ``k`` weeks back has no row is dropped. Weeks are shifted through
    their Sunday, never by arithmetic on the label.
    """
    if k < 0:
        raise ValueError("lag must be >= 0")
    later = W.to_epiweek(F.date_add(W.epiweek_start("epiweek"), 7 * k))
    earlier = panel.select(key, later.alias("epiweek"), F.col(value).alias(out))
    return panel.join(earlier, [key, "epiweek"])


def share(numerator: DataFrame, denominator: DataFrame, key: str = "epiweek",
          value: str = "views", total: str = "total", out: str = "share") -> DataFrame:
    """Divide each row by the per-key total; NULL where the total is 0 or absent.

    The denominator has one row per week, so it is bounded by the calendar and
    broadcast.
    """
    return (numerator.join(F.broadcast(denominator.select(key, total)), key, "left")
            .select("*", F.try_divide(F.col(value).cast("double"), F.col(total).cast("double")).alias(out)))
