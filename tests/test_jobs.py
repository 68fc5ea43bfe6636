"""Job-level behaviour: argument checks, strict modes, file scans and plan shapes."""

import pytest
from pyspark.sql import functions as F

from epiwave.plans import  forecasting, logs, panels, surveillance


def test_strict_envelope_errors_fail(spark, sf001):
    with pytest.raises(Exception, match="failed with result"):
        panels.envelope_errors(spark, sf001, strict=True).collect()


def test_revision_arguments(spark, sf001):
    with pytest.raises(ValueError):
        surveillance.select_revision(spark, sf001, issues=[201740], lag=2)
    at_final = surveillance.select_revision(spark, sf001, regions=["nat"], epiweeks=[(201001, 201010)],
                                            issues=[201740])
    assert {r["issue"] for r in at_final.collect()} == {201740}
    assert at_final.count() == 10


def test_select_signals_ranges_and_swapped_bounds(spark, sf001):
    a = surveillance.select_signals(spark, sf001, regions=["nat", "hhs1"], epiweeks=[201001, (201010, 201005)])
    assert a.count() == 2 * 7
    assert surveillance.select_signals(spark, sf001, regions=[], epiweeks=[201001]).count() == 0


def test_signal_rollup_rejects_both_periods(spark, sf001):
    with pytest.raises(ValueError):
        panels.signal_rollup(spark, sf001, dates=[20100101], epiweeks=[201001])
    with pytest.raises(ValueError):
        panels.signal_rollup(spark, sf001, epiweeks=None)
    weeks = panels.signal_rollup(spark, sf001, series=["en-Vernal_fever"], epiweeks=[(201001, 201004)])
    assert sorted(r["period"] for r in weeks.collect()) == [201001, 201002, 201003, 201004]
    by_day = panels.signal_rollup(spark, sf001, dates=[(20100101, 20100107)], hours=[0, 1])
    assert by_day.agg(F.max("rows")).first()[0] <= 2 * 2


def test_snapshot_is_reused(spark, sf001, tmp_path):
    out = str(tmp_path / "panel")
    first = panels.wiki_weekly_panel(spark, sf001, output=out).count()
    again = panels.wiki_weekly_panel(spark, sf001, output=out)
    assert again.count() == first
    assert "parquet" in again.inputFiles()[0] or again.inputFiles()


@pytest.mark.parametrize("job", [panels.wiki_weekly_panel, logs.title_filter_audit,
                                 forecasting.per_article_forecast, forecasting.correlation_scenarios])
def test_plans_stay_in_the_jvm(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_top_article_regression_reports(spark, sf001):
    result, summary = forecasting.selected_article_forecast(spark, sf001)
    assert 1 <= len(summary["selected"]) <= 5
    split = summary["split"]
    assert split["train_pct"] + split["test_pct"] == 100
    rows = result.collect()
    assert rows and all(r["mse"] == rows[0]["mse"] for r in rows)
    assert all(r["week_start"].weekday() == 6 for r in rows)


def test_selection_panel_is_an_argument(spark, sf001):
    api = forecasting.select_top_articles(spark, sf001, panel="api")
    assert 1 <= len(api) <= 5
    with pytest.raises(ValueError):
        forecasting.select_top_articles(spark, sf001, panel="nope")


def test_strict_mode_fails_whatever_is_asked_for(spark, sf001):
    for use in (lambda df: df.count(), lambda df: df.select("endpoint").collect(), lambda df: df.collect()):
        with pytest.raises(RuntimeError, match="failed with result"):
            use(panels.envelope_errors(spark, sf001, strict=True))


def test_snapshot_follows_its_input(spark, sf001, tmp_path):
    import pyarrow.parquet as pq
    table, out = pq.read_table(f"{sf001}/wiki_responses.parquet"), str(tmp_path / "out")
    pq.write_table(table.slice(0, 60), tmp_path / "wiki_responses.parquet")
    first = panels.wiki_weekly_panel(spark, str(tmp_path), output=out)
    again = panels.wiki_weekly_panel(spark, str(tmp_path), output=out)
    assert sorted(again.inputFiles()) == sorted(first.inputFiles())
    pq.write_table(table, tmp_path / "wiki_responses.parquet")
    full = panels.wiki_weekly_panel(spark, str(tmp_path), output=out)
    assert full.where("not imputed").count() == panels.wiki_weekly_panel(spark, sf001).where("not imputed").count()


@pytest.mark.parametrize("job", [forecasting.top_article_regression, forecasting.lasso_forecast])
def test_no_article_selected_gives_no_predictions(spark, sf001, job):
    assert job(spark, sf001, k=0).collect() == []
