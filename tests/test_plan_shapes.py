"""Physical plans keep the shapes the jobs rely on at scale."""

from epiwave.plans import inputs as I
from epiwave.plans import logs


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_totals_shuffle_once_and_decode_once(spark, sf001):
    plan = _plan(logs.daily_title_totals_frame(logs._lines(spark, sf001)))
    assert plan.count("Exchange hashpartitioning") == 1
    # The first decoding feeds the drop rules through one generated value; the second makes the title.
    assert plan.count("UrlCodec.decode") == 2


def test_daily_top_titles_limit_before_the_shuffle(spark, sf001):
    plan = _plan(logs.approx_top_titles_daily(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_panel_windows_share_one_partitioning(spark, sf001):
    plan = _plan(I.api_panel(spark, sf001))
    # Distinct article names, cells by (article, week) after map-side combining, then one
    # partitioning by article that both median windows reuse (no exchange between them).
    assert plan.count("Exchange hashpartitioning(article") == 3
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_day_range_reaches_the_parquet_scan(spark, sf001):
    from epiwave.sources.pagelogs import scan_log_table
    from epiwave.sources.tables import table_path
    lines = scan_log_table(spark, table_path(sf001, "page_log_lines"), "2008-01-04", "2008-01-06")
    plan = lines._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    # Both ends of the range are stated on the sortable file name, so row-group statistics prune.
    assert "GreaterThanOrEqual(file_name,2008/2008-01/pagecounts-20080104)" in pushed
    assert "LessThan(f" in pushed
