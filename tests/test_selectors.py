"""API-style selectors: values and inclusive ranges, OR-ed within a column."""

import datetime as dt

import pytest

from epiwave.functions.selectors import matches, outside_ranges

WEEKS = [201001, 201005, 201010, 201020, 201052]


@pytest.mark.parametrize("items, expected", [
    (None, WEEKS),
    ([], []),
    ([201005], [201005]),
    ([(201001, 201010)], [201001, 201005, 201010]),
    ([(201010, 201001)], [201001, 201005, 201010]),
    ([201052, (201015, 201030)], [201020, 201052]),
    (["201001-201005"], [201001, 201005]),
    ([{"from": 201020, "to": 201052}], [201020, 201052]),
])
def test_matches(spark, items, expected):
    df = spark.createDataFrame([(w,) for w in WEEKS], "epiweek int")
    assert sorted(r["epiweek"] for r in df.where(matches("epiweek", items, text_ranges=True)).collect()) == expected


@pytest.mark.parametrize("items, expected", [
    (["2016-03-02"], [2]), ("2016-03-02", [2]), ([("2016-03-02", "2016-03-04")], [2, 3, 4]), ([dt.date(2016, 3, 4), "2016-03-01"], [1, 4]),
    ([{"from": dt.date(2016, 3, 5), "to": dt.date(2016, 3, 4)}], [4, 5]),
])
def test_dates(spark, items, expected):
    df = spark.createDataFrame([(dt.date(2016, 3, d),) for d in range(1, 6)], "day date")
    assert sorted(r.day.day for r in df.where(matches("day", items)).collect()) == expected


def test_names_with_digits_and_dashes_are_names(spark):
    df = spark.createDataFrame([("12-34",), ("20",), ("2016-03-02",)], "place string")
    assert [r.place for r in df.where(matches("place", ["12-34"])).collect()] == ["12-34"]
    assert df.where(matches("place", "200801-200805")).count() == 0


def test_outside_ranges(spark):
    df = spark.createDataFrame([(w,) for w in WEEKS], "epiweek int")
    got = sorted(r["epiweek"] for r in df.where(outside_ranges("epiweek", [(201005, 201010), (201052, 201050)])).collect())
    assert got == [201001, 201020]
