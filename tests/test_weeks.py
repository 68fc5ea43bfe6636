"""Epiweek conversions: round trips over five decades and the hand-worked labels."""

import datetime as dt

from pyspark.sql import functions as F

from epiwave.functions import weeks as W


def test_round_trip_every_day(spark):
    days = spark.range(1).select(F.explode(F.sequence(F.lit(dt.date(1990, 1, 1)), F.lit(dt.date(2040, 12, 31)))).alias("d"))
    checked = days.select(
        "d", W.to_epiweek("d").alias("e")).select(
        "d", "e", W.epiweek_start("e").alias("s"))
    bad = checked.where((F.col("d") < F.col("s")) | (F.col("d") > F.date_add("s", 6)) | (F.dayofweek("s") != 1))
    assert bad.count() == 0
    sample = checked.where(F.dayofmonth("d") == 1).collect()
    for r in sample:
        assert r["e"] == W.epiweek_of(r["d"])
        assert r["s"] == W.epiweek_start_of(r["e"])


def test_labels_and_variants(spark):
    expected = {200750: ("2007-12-09", "2007-12-09"), 200801: ("2007-12-30", "2008-01-06"),
                200853: ("2008-12-28", "2009-01-04"), 200901: ("2009-01-04", "2009-01-04"),
                201301: ("2012-12-30", "2013-01-06"), 201453: ("2014-12-28", "2015-01-04"),
                201601: ("2016-01-03", "2016-01-03")}
    df = spark.createDataFrame([(k,) for k in expected], "e int").select(
        "e", W.epiweek_start("e").alias("m"), W.monday_week_start("e").alias("v"))
    got = {r["e"]: (str(r["m"]), str(r["v"])) for r in df.collect()}
    assert got == expected


def test_53_week_years(spark):
    years = spark.range(1990, 2031).select(F.col("id").cast("int").alias("y")).where(W.weeks_in_epiyear("y") == 53)
    assert sorted(r["y"] for r in years.collect()) == [1992, 1997, 2003, 2008, 2014, 2020, 2025]


def test_week_labels(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 3),), (dt.date(2016, 1, 4),), (dt.date(2016, 1, 9),)], "d date")
    rows = df.select(W.week_end_sunday("d").alias("sun"), W.week_end_saturday("d").alias("sat")).collect()
    assert [(str(r["sun"]), str(r["sat"])) for r in rows] == [
        ("2016-01-03", "2016-01-09"), ("2016-01-10", "2016-01-09"), ("2016-01-10", "2016-01-09")]


def test_epoch_seconds_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = spark.range(1).select(W.epoch_seconds_to_timestamp(F.lit(86400 * 3 + 3600)).alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r["t"] == dt.datetime(1970, 1, 4, 1, 0)


def test_last_second_of_saturday_stays_in_its_week(spark):
    # 2016-01-09 is a Saturday; 23:59:59 UTC belongs to the week that began on 2016-01-03.
    seconds = int((dt.datetime(2016, 1, 9, 23, 59, 59) - dt.datetime(1970, 1, 1)).total_seconds())
    r = spark.range(1).select(W.to_epiweek(W.epoch_seconds_to_timestamp(F.lit(seconds))).alias("e")).first()
    assert r["e"] == 201601
    nxt = spark.range(1).select(W.to_epiweek(W.epoch_seconds_to_timestamp(F.lit(seconds + 1))).alias("e")).first()
    assert nxt["e"] == 201602
