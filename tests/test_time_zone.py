"""Results do not depend on the session time zone: all times are zone-less UTC."""

import pytest

from epiwave.plans import logs, panels


@pytest.mark.parametrize("job", [panels.hourly_epiweek_panel, panels.hourly_to_daily, panels.signal_rollup,
                                  logs.log_file_inventory,
                                 logs.article_daily_views, panels.hourly_target_comparison])
def test_same_rows_in_any_session_zone(spark, sf001, job):
    base = sorted(job(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = sorted(job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == base
