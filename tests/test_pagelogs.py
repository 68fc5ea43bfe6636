"""Page-log cleaning against a plain-Python restatement and hand-worked cases."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from urllib.parse import unquote_plus

import pandas as pd
import pyarrow.parquet as pq
import pytest

from epiwave.functions.titles import BLOCKED_TITLES, FILE_EXTENSIONS, NAMESPACES
from epiwave.operators import pagelogs as L
from epiwave.plans import logs, periods

NS = re.compile("^(?:" + "|".join(NAMESPACES) + "):")
FILE = re.compile(r"\.(?:" + "|".join(FILE_EXTENSIONS) + r")\Z")
DIGITS = re.compile(r"^[0-9]+$")


def py_reason(cleaned):
    if NS.match(cleaned):
        return "namespace"
    if re.match("^[a-z]", cleaned):
        return "lowercase"
    if FILE.search(cleaned):
        return "file"
    if " " in cleaned:
        return "space"
    if cleaned in BLOCKED_TITLES:
        return "blocked"
    return None


def py_parse(line):
    f = line.split(" ")
    if len(f) < 4 or not DIGITS.match(f[2]) or int(f[2]) >= 2 ** 63:
        return None
    return f[0], f[1], int(f[2])


def py_day(file_name):
    m = re.search(r"pagecounts-(\d{8})", file_name)
    return dt.datetime.strptime(m.group(1), "%Y%m%d").date()


def py_daily_totals(rows):
    out = defaultdict(lambda: [0, 0])
    for file_name, line in rows:
        p = py_parse(line)
        if p is None or p[0] != "en":
            continue
        cleaned = unquote_plus(p[1], errors="replace").split("#", 1)[0]
        if py_reason(cleaned) is not None:
            continue
        title = unquote_plus(cleaned, errors="replace").lower()
        cell = out[(py_day(file_name), title)]
        cell[0] += 1
        cell[1] += p[2]
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_totals_match_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    table = pq.read_table(f"{data_dir}/page_log_lines.parquet").to_pylist()
    expected = py_daily_totals([(r["file_name"], r["line"]) for r in table])
    got = {(r["date"], r["title"]): (r["num_entries"], r["num_requests"])
           for r in logs.daily_title_totals(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filter_audit_matches_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    table = pq.read_table(f"{data_dir}/page_log_lines.parquet").to_pylist()
    expected = Counter()
    requests = Counter()
    for r in table:
        p = py_parse(r["line"])
        day = py_day(r["file_name"])
        if p is None:
            expected[(day, "malformed")] += 1
            requests[(day, "malformed")] += 0
            continue
        if p[0] != "en":
            continue
        reason = py_reason(unquote_plus(p[1], errors="replace").split("#", 1)[0]) or "kept"
        expected[(day, reason)] += 1
        requests[(day, reason)] += p[2]
    got = {(r["date"], r["reason"]): (r["lines"], r["requests"]) for r in logs.title_filter_audit(spark, data_dir).collect()}
    assert got == {k: (v, requests[k]) for k, v in expected.items()}


def test_canonical_map_sums_to_daily_entries(spark, sf001):
    mapped = logs.canonical_title_map(spark, sf001)
    totals = logs.daily_title_totals_frame(logs._lines(spark, sf001))
    by_title = {r["title"]: r["n"] for r in mapped.groupBy("title").agg({"lines": "sum"}).withColumnRenamed("sum(lines)", "n").collect()}
    by_daily = {r["title"]: r["n"] for r in totals.groupBy("title").agg({"num_entries": "sum"}).withColumnRenamed("sum(num_entries)", "n").collect()}
    assert by_title == by_daily


# Lines invented for the test, one per cleaning outcome.
CASE_LINES = [
    ("en Influenza 10 100", "influenza"),
    ("en Influenza 5 50", "influenza"),
    ("en INFLUENZA 1 10", "influenza"),
    ("en Influenza#Symptoms 2 20", "influenza"),
    ("en Common%5Fcold 4 40", "common_cold"),
    ("en Flu%2520shot 3 30", "flu shot"),
    ("en C%2B%2B 1 10", "c  "),
    ("en 100% 1 10", "100%"),
    ("en #top 2 20", ""),
    ("en %C3%A9clair 1 10", "éclair"),
    ("en Mexico 7 70", "mexico"),
    ("en Virus.png 1 10", None),
    ("en Flu+season 9 90", None),
    ("en Talk:Influenza 5 50", None),
    ("en influenza 6 60", None),
    ("en Main_Page 99 990", None),
    ("de Influenza 8 80", None),
    ("en Fever 3", None),
    ("en Fever x 3", None),
    ("en Fever -1 3", None),
    ("", None),
]


def test_title_cases(spark):
    rows = [("2008/2008-01/pagecounts-20080104-120000.gz", line) for line, _ in CASE_LINES]
    lines = spark.createDataFrame(rows, "file_name string, line string")
    got = {(r["title"], r["num_entries"], r["num_requests"]) for r in logs.daily_title_totals_frame(lines).collect()}
    assert ("influenza", 4, 18) in got
    expected_titles = {t for _, t in CASE_LINES if t is not None}
    assert {t for t, _, _ in got} == expected_titles


def test_loose_file_rule_drops_mexico(spark):
    lines = spark.createDataFrame([("2008/2008-01/pagecounts-20080104-120000.gz", "en Mexico 7 70")],
                                  "file_name string, line string")
    assert L.surviving_lines(lines, loose_file_rule=True).count() == 0
    assert L.surviving_lines(lines).count() == 1


def test_day_range_is_half_open_and_rerun_replaces(spark, tmp_path):
    rows = [(f"2008/2008-01/pagecounts-200801{d:02d}-{h:02d}0000.gz", f"en Influenza {d} 1")
            for d in (3, 4, 5, 6) for h in (0, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line string")
    from epiwave.sources.pagelogs import day_range_filter
    out = str(tmp_path / "daily")
    first = logs.run_daily_title_totals(spark, lines.where(day_range_filter("2008-01-04", "2008-01-06")), out)
    assert sorted(r["date"].day for r in first.collect()) == [4, 5]
    # A second run resumes: only the days not yet written are added.
    again = logs.run_daily_title_totals(spark, lines, out)
    assert sorted((r["date"].day, r["num_requests"]) for r in again.collect()) == [(3, 6), (4, 8), (5, 10), (6, 12)]
    # Rerunning a day without resume replaces that day and keeps the others.
    changed = spark.createDataFrame([("2008/2008-01/pagecounts-20080104-000000.gz", "en Influenza 100 1")],
                                    "file_name string, line string")
    final = logs.run_daily_title_totals(spark, changed, out, resume=False)
    assert sorted((r["date"].day, r["num_requests"]) for r in final.collect()) == [(3, 6), (4, 100), (5, 10), (6, 12)]


def test_gzip_files_read_by_day(spark, tmp_path):
    import gzip
    root = tmp_path / "dumps"
    for day in (4, 5, 6):
        folder = root / "2008" / "2008-01"
        folder.mkdir(parents=True, exist_ok=True)
        with gzip.open(folder / f"pagecounts-200801{day:02d}-010000.gz", "wt") as fh:
            fh.write(f"en Influenza {day} 10\nen Talk:Flu 1 1\n")
    from epiwave.sources.pagelogs import scan_log_files
    lines = scan_log_files(spark, str(root), "2008-01-04", "2008-01-06")
    got = sorted((r["date"].day, r["num_requests"]) for r in logs.daily_title_totals_frame(lines).collect())
    assert got == [(4, 4), (5, 5)]


def _py_survivors(data_dir, project="en"):
    table = pq.read_table(f"{data_dir}/page_log_lines.parquet").to_pylist()
    for r in table:
        p = py_parse(r["line"])
        if p is None or p[0] != project:
            continue
        cleaned = unquote_plus(p[1], errors="replace").split("#", 1)[0]
        if py_reason(cleaned) is not None:
            continue
        m = re.search(r"pagecounts-(\d{8})-(\d{2})", r["file_name"])
        hour = dt.datetime.strptime(m.group(1) + m.group(2), "%Y%m%d%H")
        yield r["file_name"], p[1], p[2], unquote_plus(cleaned, errors="replace").lower(), hour


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_title_series_and_maps_match_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = list(_py_survivors(data_dir))
    names = {str(r["line"]).strip(" \t\r\n").lower() for r in pq.read_table(f"{data_dir}/watchlist.parquet").to_pylist()} - {""}

    hourly = Counter()
    lines = Counter()
    raw = defaultdict(lambda: [None, 0, 0])
    daily_titles = defaultdict(set)
    for file_name, raw_title, views, title, hour in rows:
        if title in names:
            hourly[(title, hour)] += views
            lines[(title, hour)] += 1
        cell = raw[raw_title]
        cell[0], cell[1], cell[2] = title, cell[1] + 1, cell[2] + views
        daily_titles[hour.date()].add(title)
    got = {(r["title"], r["hour"]): (r["views"], r["lines"]) for r in logs.title_hourly_series(spark, data_dir).collect()}
    assert got == {k: (hourly[k], lines[k]) for k in hourly}
    got_map = {r["raw_title"]: (r["title"], r["lines"], r["requests"]) for r in logs.canonical_title_map(spark, data_dir).collect()}
    assert got_map == {k: tuple(v) for k, v in raw.items()}
    distinct = {r["date"]: r["titles"] for r in logs.approx_distinct_titles_daily(spark, data_dir).collect()}
    for day, titles in daily_titles.items():
        assert abs(distinct[day] - len(titles)) <= max(1, 0.05 * len(titles))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_titles_and_article_views_match_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    totals = Counter()
    for file_name, _, views, title, hour in _py_survivors(data_dir):
        totals[(hour.date(), title)] += views
    by_day = defaultdict(list)
    for (day, title), v in totals.items():
        by_day[day].append((-v, title))
    expected = {(day, i + 1): (t, -v) for day, items in by_day.items() for i, (v, t) in enumerate(sorted(items)[:10])}
    got = {(r["date"], r["rank"]): (r["title"], r["requests"]) for r in logs.approx_top_titles_daily(spark, data_dir).collect()}
    assert got == expected
    views = {(r["title"], r["date"]): r["views"] for r in logs.article_daily_views(
        spark, data_dir, articles=["VERNAL_FEVER", "Kacorra_%28disease%29"], start="2008010100", end="2009123123").collect()}
    want = {(t, d): v for (d, t), v in totals.items()
            if t in ("vernal_fever", "kacorra_(disease)") and dt.date(2008, 1, 1) <= d <= dt.date(2009, 12, 31)}
    assert views == want


def test_single_decoding_keeps_double_encoded_titles_apart(spark):
    rows = [("2008/2008-01/pagecounts-20080104-120000.gz", "en Flu%2520shot 3 30")]
    lines = spark.createDataFrame(rows, "file_name string, line string")
    assert [r["title"] for r in logs.daily_title_totals_frame(lines).collect()] == ["flu shot"]
    assert [r["title"] for r in logs.daily_title_totals_frame(lines, decode_twice=False).collect()] == ["flu%20shot"]


def test_rerun_with_every_day_written_changes_nothing(spark, tmp_path):
    # Dump lines invented for the test.
    rows = [("2008/2008-01/pagecounts-20080104-000000.gz", "en Influenza 3 1"),
            ("2008/2008-02/pagecounts-20080201-000000.gz", "en Influenza 5 1")]
    lines = spark.createDataFrame(rows, "file_name string, line string")
    out = str(tmp_path / "daily")
    first = sorted(tuple(r) for r in logs.run_daily_title_totals(spark, lines, out).collect())
    again = sorted(tuple(r) for r in logs.run_daily_title_totals(spark, lines, out).collect())
    assert first == again and len(first) == 2


def test_gzip_range_without_files_is_empty(spark, tmp_path):
    from epiwave.sources.pagelogs import scan_log_files
    (tmp_path / "dumps").mkdir()
    lines = scan_log_files(spark, str(tmp_path / "dumps"), "2009-01-01", "2009-01-03")
    assert lines.columns == ["file_name", "line"] and lines.count() == 0
    assert scan_log_files(spark, str(tmp_path / "dumps"), "2009-01-03", "2009-01-03").count() == 0


def test_late_file_and_ranges_of_the_daily_job(spark, tmp_path):
    # Dump lines invented for the test.
    def stored(rows):
        spark.createDataFrame(rows, "file_name string, line string").toPandas().to_parquet(tmp_path / "page_log_lines.parquet")

    rows = [(f"2008/2008-01/pagecounts-200801{d:02d}-000000.gz", f"en Influenza {d} 1") for d in (3, 4, 5)]
    stored(rows)
    out = str(tmp_path / "daily")
    day = lambda df: sorted((r["date"].day, r["num_requests"]) for r in df.collect())
    assert day(logs.daily_title_totals(spark, str(tmp_path), output=out)) == [(3, 3), (4, 4), (5, 5)]
    assert day(logs.daily_title_totals(spark, str(tmp_path), "2008-01-04", "2008-01-05", output=out)) == [(4, 4)]
    assert day(logs.daily_title_totals(spark, str(tmp_path), "2009-01-04", "2009-01-05", output=out)) == []
    assert day(logs.daily_title_totals(spark, str(tmp_path), "2009-01-04", "2009-01-05", output=out + "_new")) == []
    stored([*rows, ("2008/2008-01/pagecounts-20080104-230000.gz", "en Influenza 100 1")])
    assert day(logs.daily_title_totals(spark, str(tmp_path), output=out)) == [(3, 3), (4, 104), (5, 5)]


def test_missing_dump_folder_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        logs.dump_folder_daily_totals(spark, str(tmp_path / "nowhere"))


def test_corrected_and_unchanged_files(spark, tmp_path):
    # Dump lines invented for the test, in a table of two files.
    folder, out = tmp_path / "page_log_lines.parquet", str(tmp_path / "daily")
    folder.mkdir()

    def stored(name, day, views):
        spark.createDataFrame([(f"2008/2008-01/pagecounts-200801{day:02d}-000000.gz", f"en Influenza {views} 1")],
                              "file_name string, line string").toPandas().to_parquet(folder / name)

    def totals():
        return sorted((r.date.day, r.num_requests) for r in logs.daily_title_totals(spark, str(tmp_path), output=out).collect())

    stored("a.parquet", 4, 5)
    stored("b.parquet", 5, 1)
    assert totals() == [(4, 5), (5, 1)]
    stored("a.parquet", 4, 7)  # as many lines as before
    unchanged = (folder / "b.parquet").stat()
    (folder / "b.parquet").write_bytes(b"\0" * unchanged.st_size)  # unreadable, but of the same size and time
    os.utime(folder / "b.parquet", ns=(unchanged.st_atime_ns, unchanged.st_mtime_ns))
    (folder / ".b.parquet.crc").unlink(missing_ok=True)
    assert totals() == [(4, 7), (5, 1)]
    (folder / "b.parquet").unlink()
    assert totals() == [(4, 7)]


def test_corrected_gzip_dump(spark, tmp_path):
    import gzip
    month = tmp_path / "dumps" / "2008" / "2008-01"
    month.mkdir(parents=True)

    def stored(day, views):
        with gzip.open(month / f"pagecounts-200801{day:02d}-010000.gz", "wt") as fh:
            fh.write(f"en Influenza {views} 10\n")

    def totals(*days):
        found = logs.dump_folder_daily_totals(spark, str(tmp_path / "dumps"), *days, output=str(tmp_path / "out"))
        return sorted((r.date.day, r.num_requests) for r in found.collect())

    stored(4, 5)
    stored(5, 6)
    assert totals("2008-01-04", "2008-01-05") == [(4, 5)]
    assert totals() == [(4, 5), (5, 6)]
    stored(4, 777)
    assert totals() == [(4, 777), (5, 6)]


def test_a_line_break_after_the_views_is_no_number(spark):
    lines = spark.createDataFrame([("2008/2008-01/pagecounts-20080104-000000.gz", f"en Flu {v} 1") for v in ("12", "12\n")], "file_name string, line string")
    from epiwave.sources.pagelogs import parse_fields
    assert sorted((r.ok, r.views) for r in parse_fields(lines).collect()) == [(False, None), (True, 12)]


def test_answers_from_day_summaries(spark, sf001):
    daily = logs.daily_title_totals(spark, sf001).toPandas()
    day = pd.to_datetime(daily["date"])
    middle = day - pd.to_timedelta((day.dt.dayofweek + 1) % 7 - 3, unit="D")
    daily["epiweek"], daily["month"], daily["year"] = middle.dt.year * 100 + (middle.dt.dayofyear - 1) // 7 + 1, day.dt.year * 100 + day.dt.month, day.dt.year
    top = periods.top_titles_by_period(spark, sf001, k=3).toPandas()
    distinct = {(r.period_type, r.period): r for r in periods.distinct_titles_by_period(spark, sf001).collect()}
    seen = 0
    for kind in ("epiweek", "month", "year"):
        for period, rows in daily.groupby(kind):
            seen += 1
            exact = rows.groupby("title")["num_requests"].sum().sort_values(ascending=False)
            allowed = exact.sum() / 1000
            got = top[(top.period_type == kind) & (top.period == period)].sort_values("rank")
            assert (abs(got["requests"].to_numpy() - exact[got["title"]].to_numpy()) <= allowed).all()
            assert set(exact[exact > (exact.iloc[2] if len(exact) > 2 else 0) + 2 * allowed].index) <= set(got["title"])
            row = distinct[kind, period]
            assert (row.requests, row.days) == (exact.sum(), rows["date"].nunique()) and abs(row.titles - len(exact)) <= 0.05 * len(exact)
    assert len(distinct) == seen


def test_summaries_follow_their_days(spark, tmp_path):
    def stored(views):
        spark.createDataFrame([("2008/2008-01/pagecounts-20080104-000000.gz", f"en Influenza {v} 1") for v in views],
                              "file_name string, line string").toPandas().to_parquet(tmp_path / "page_log_lines.parquet")

    stored([5])
    top = lambda: {(r.period_type, r.requests) for r in periods.top_titles_by_period(spark, str(tmp_path)).collect()}
    assert top() == {("epiweek", 5), ("month", 5), ("year", 5)}
    stored([7])
    assert top() == {("epiweek", 7), ("month", 7), ("year", 7)}
