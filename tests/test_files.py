"""Readers of file inputs: wide hourly CSVs, headerless targets, watchlist text files."""

import datetime as dt

from epiwave.functions.selectors import date_slice, split_flags
from epiwave.operators.panel import PERIODS, drop_periods
from epiwave.operators.resample import epiweek_panel
from epiwave.plans import panels
from epiwave.sources.envelopes import scan_json_responses
from epiwave.sources.files import scan_dated_target_csv, scan_watchlist_file, scan_wide_hourly_csv


def test_wide_hourly_csv_unpivots(spark, tmp_path):
    # Hourly counts made up for the test, including a series name with a dot and a blank cell.
    path = tmp_path / "hourly.csv"
    path.write_text("timestamp,en-Influenza,en-St._Louis_encephalitis,en\n"
                    "2008-01-06 00:00:00,3,,100\n2008-01-06 01:00:00,4,2,120\n")
    long = scan_wide_hourly_csv(spark, str(path))
    rows = {(r["series"], r["ts"].hour): r["views"] for r in long.collect()}
    assert rows[("en-St._Louis_encephalitis", 0)] is None and rows[("en", 1)] == 120
    weekly = {r["series"]: r["views"] for r in epiweek_panel(long, 200801, 200802).where("epiweek = 200802").collect()}
    assert weekly == {"influenza": 7, "st._louis_encephalitis": 2, "en": 220}


def test_dated_target_and_watchlist(spark, tmp_path):
    # A target file and a watchlist made up for the test.
    (tmp_path / "target.csv").write_text("2008-01-05,1.5\n2008-01-12,\n")
    target = scan_dated_target_csv(spark, str(tmp_path / "target.csv")).collect()
    assert [(r["obs_date"], r["wili"]) for r in target] == [(dt.date(2008, 1, 5), 1.5), (dt.date(2008, 1, 12), None)]
    (tmp_path / "names.txt").write_text("influenza \n\t\ncommon_cold\r\ninfluenza\n")
    assert [r["name"] for r in scan_watchlist_file(spark, str(tmp_path / "names.txt")).collect()] == ["influenza", "common_cold"]


def test_date_slice_and_split_flags(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, d),) for d in (1, 2, 3)], "d date")
    assert df.where(date_slice("d", dt.date(2016, 1, 1), dt.date(2016, 1, 3), closed="right")).count() == 2
    assert df.where(date_slice("d", dt.date(2016, 1, 1), dt.date(2016, 1, 3))).count() == 3
    flags = spark.createDataFrame([(201226,), (201301,)], "epiweek int").select(
        "epiweek", *split_flags("epiweek", (200801, 201226), (201226, 201401))).collect()
    assert [(r["in_train"], r["in_test"]) for r in flags] == [(True, True), (False, True)]


def test_wide_files_with_different_columns(spark, tmp_path):
    # Hourly counts made up for the test; one name holds a comma and quotes, and one file has its time column last.
    (tmp_path / "a.csv").write_text('timestamp,en-Flu,"en-A,""b"""\n2008-01-06 00:00:00,3,\n2008-01-06 00:00:00,5,1\n')
    (tmp_path / "b.csv").write_text("de,en-Flu,fr,timestamp\n10,20,30,2009-01-06 01:00:00\n")
    (tmp_path / "c.csv").write_text("timestamp,it\n")
    rows = sorted((str(r.ts), r.series, r.views) for r in scan_wide_hourly_csv(spark, str(tmp_path)).where("views is not null").collect())
    assert rows == [("2008-01-06 00:00:00", 'en-A,"b"', 1), ("2008-01-06 00:00:00", "en-Flu", 3), ("2008-01-06 00:00:00", "en-Flu", 5),
                    ("2009-01-06 01:00:00", "de", 10), ("2009-01-06 01:00:00", "en-Flu", 20), ("2009-01-06 01:00:00", "fr", 30)]


def test_raw_json_responses(spark, tmp_path):
    # Responses made up for the test: fields in any order, spaces, an unknown field, a failed request and broken documents.
    good = '{"response_id": 1, "requested_at": "2016-01-02T03:04:05.000006", "result": 1, "epidata": [{"article": "a\\nb", "epiweek": 201601, "count": 5}]}'
    other = '{ "epidata" : [ {"count":7,"new":{"x":[1]},"epiweek":201602 , "article":"c", "total":9,"hour":-1} ],"result":1, "extra":"}", "response_id":2}'
    lines = [good, other, '{"response_id": 3, "result": -2, "message": "no results"}', good[:100], "", "nonsense", '{"response_id": 4, "result": 1, "epidata": []}']
    (tmp_path / "r.json").write_text("\n".join(lines))
    got = sorted(tuple(r) for r in panels.json_response_records(spark, str(tmp_path)).collect())
    assert got == [(1, dt.datetime(2016, 1, 2, 3, 4, 5, 6), "a\nb", 201601, 5, None, None), (2, None, "c", 201602, 7, 9, -1)]
    responses = scan_json_responses(spark, str(tmp_path))
    assert sorted(r.broken for r in responses.where("broken is not null").collect()) == sorted([good[:100], "nonsense"])


def test_exclusion_periods(spark):
    panel = spark.createDataFrame([(s, 200800 + w, w) for s in "ab" for w in range(1, 11)], "series string, epiweek int, views int")

    def left(*periods):
        return sorted((r.series, r.epiweek % 100) for r in drop_periods(panel, spark.createDataFrame(list(periods), PERIODS), "series").collect())

    every = [(s, w) for s in "ab" for w in range(1, 11)]
    assert left() == every
    assert left((None, 200803, 200805)) == left((None, 200803, 200804), (None, 200804, 200805), (None, 200803, 200805)) == [x for x in every if x[1] not in (3, 4, 5)]
    assert left(("a", 200700, 200809), ("c", 200801, 200810)) == [x for x in every if x != ("a", 10) and x[0] == "b" or x == ("a", 10)]
