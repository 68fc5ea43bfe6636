"""Incremental jobs: stopping and restarting over arriving files gives the batch result."""

import pyarrow.parquet as pq
import pytest

from epiwave.plans import inputs as I
from epiwave.plans import logs
from epiwave.streaming import jobs


def _arrive(table, folder, chunks, start, stop):
    """Write chunks [start, stop) of an Arrow table as files that arrive in a source folder."""
    size = -(-table.num_rows // chunks)
    for i in range(start, stop):
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{i:03d}.parquet")


def _collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_totals_stream_restarts_without_double_counting(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/page_log_lines.parquet")
    src, out, ckpt = tmp_path / "src", str(tmp_path / "table"), str(tmp_path / "ckpt")
    src.mkdir()
    # Late delivery: files arrive newest first, so earlier days are updated after being written.
    order = table.sort_by([("file_name", "descending")])
    _arrive(order, src, 6, 0, 3)
    jobs.stream_daily_title_totals(spark, str(src), out, ckpt, files_per_batch=1)
    jobs.stream_daily_title_totals(spark, str(src), out, ckpt, files_per_batch=1)
    _arrive(order, src, 6, 3, 6)
    result = jobs.stream_daily_title_totals(spark, str(src), out, ckpt, files_per_batch=2)
    expected = logs.daily_title_totals_frame(logs._lines(spark, sf001))
    assert _collect(result) == _collect(expected.select("date", "title", "num_entries", "num_requests"))


@pytest.mark.parametrize("name", ["wiki", "fluview"])
def test_upserts_match_batch_latest(spark, sf001, tmp_path, name):
    table = pq.read_table(f"{sf001}/{name}_responses.parquet").sort_by("requested_at")
    src = tmp_path / "src"
    src.mkdir()
    _arrive(table, src, 3, 0, 3)
    # Old responses arrive again at the end; replays must change nothing.
    pq.write_table(table.slice(0, max(1, table.num_rows // 3)), f"{src}/zz-replay.parquet")
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    if name == "wiki":
        result = jobs.stream_wiki_panel_upsert(spark, str(src), out, ckpt, files_per_batch=1)
        from epiwave.operators.panel import latest_counts
        latest = latest_counts(I.wiki_records(spark, sf001))
        expected = latest.selectExpr("article", "epiweek", "count AS views", "requested_at AS fetched_at", "response_id")
    else:
        result = jobs.stream_ili_revision_upsert(spark, str(src), out, ckpt, files_per_batch=1)
        from epiwave.operators.revisions import latest_issue
        expected = latest_issue(I.fluview_records(spark, sf001)).select(*result.columns)
    assert _collect(result) == _collect(expected)


def test_daily_stream_updates_the_batch_table_and_survives_replay(spark, tmp_path):
    # Dump lines invented for the test: the batch job writes two days, then a late file arrives.
    rows = [("2008/2008-01/pagecounts-20080104-000000.gz", "en Influenza 3 1"),
            ("2008/2008-01/pagecounts-20080105-000000.gz", "en Influenza 5 1")]
    table = str(tmp_path / "daily")
    logs.run_daily_title_totals(spark, spark.createDataFrame(rows, "file_name string, line string"), table)
    src = tmp_path / "src"
    src.mkdir()
    late = spark.createDataFrame([("2008/2008-01/pagecounts-20080104-230000.gz", "en Influenza 10 1")],
                                 "file_name string, line string")
    late.toPandas().to_parquet(src / "late.parquet")
    ckpt = str(tmp_path / "ckpt")
    jobs.stream_daily_title_totals(spark, str(src), table, ckpt)
    again = jobs.stream_daily_title_totals(spark, str(src), table, ckpt)
    assert sorted((r["date"].day, r["num_entries"], r["num_requests"]) for r in again.collect()) == [(4, 2, 13), (5, 1, 5)]


def test_replayed_batch_is_not_added_twice(spark, tmp_path):
    # Dump lines invented for the test.
    table = str(tmp_path / "daily")
    handle = jobs.daily_totals_merger(spark, table, str(tmp_path / "staged"))
    first = spark.createDataFrame([("2008/2008-01/pagecounts-20080104-000000.gz", "en Influenza 3 1")],
                                  "file_name string, line string")
    second = spark.createDataFrame([("2008/2008-01/pagecounts-20080104-010000.gz", "en Influenza 4 1")],
                                   "file_name string, line string")
    handle(first, 0)
    handle(second, 1)
    handle(second, 1)  # the same batch delivered again after a failure before its commit
    rows = spark.read.parquet(table).collect()
    assert [(r["num_entries"], r["num_requests"]) for r in rows] == [(2, 7)]


# The dump lines, responses and comments below are invented for the tests.

DUMP = "file_name string, line string"


def test_new_checkpoint_counts_new_files_only(spark, tmp_path):
    src, table = tmp_path / "src", str(tmp_path / "table")
    src.mkdir()

    def arrive(name, hour, views):
        spark.createDataFrame([(f"2008/2008-01/pagecounts-20080104-{hour}0000.gz", f"en Influenza {views} 1")], DUMP).toPandas().to_parquet(src / name)

    arrive("a.parquet", "00", 3)
    assert _collect(jobs.stream_daily_title_totals(spark, str(src), table, str(tmp_path / "one")))[0][3] == 3
    arrive("b.parquet", "01", 100)
    assert _collect(jobs.stream_daily_title_totals(spark, str(src), table, str(tmp_path / "two")))[0][3] == 103


def test_stream_on_the_batch_table_with_the_same_file(spark, tmp_path):
    lines = spark.createDataFrame([("2008/2008-01/pagecounts-20080104-000000.gz", "en Influenza 3 1")], DUMP)
    src = tmp_path / "src"
    src.mkdir()
    lines.toPandas().to_parquet(src / "page_log_lines.parquet")
    table = str(tmp_path / "table")
    logs.daily_title_totals(spark, str(src), output=table)
    got = jobs.stream_daily_title_totals(spark, str(src), table, str(tmp_path / "ckpt"), name_glob="page_log_lines.parquet")
    assert [r["num_requests"] for r in got.collect()] == [3]


def test_first_batches_without_rows(spark, tmp_path):
    src = tmp_path / "dumps"
    src.mkdir()
    spark.createDataFrame([("2008/2008-01/pagecounts-20080104-000000.gz", "de Grippe 3 1")], DUMP).toPandas().to_parquet(src / "a.parquet")
    args = (spark, str(src), str(tmp_path / "t"), str(tmp_path / "c"))
    assert jobs.stream_daily_title_totals(*args).count() == 0
    spark.createDataFrame([("2008/2008-01/pagecounts-20080104-010000.gz", "en Influenza 4 1")], DUMP).toPandas().to_parquet(src / "b.parquet")
    assert [r["num_requests"] for r in jobs.stream_daily_title_totals(*args).collect()] == [4]


def test_upsert_after_a_batch_of_failed_responses(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/wiki_responses.parquet")
    failed = table.slice(0, 3).to_pandas().assign(result=-2)
    src = tmp_path / "src"
    src.mkdir()
    args = (spark, str(src), str(tmp_path / "t"), str(tmp_path / "c"))
    import pyarrow as pa
    pq.write_table(pa.Table.from_pandas(failed, table.schema, preserve_index=False), src / "a.parquet")
    assert jobs.stream_wiki_panel_upsert(*args).count() == 0
    pq.write_table(table.slice(0, 50), src / "b.parquet")
    assert jobs.stream_wiki_panel_upsert(*args).count() > 0


STREAMS = [("page_log_lines", jobs.daily_title_totals_stream), ("forum_comments", jobs.comment_epiweek_counts_stream), ("wiki_responses", jobs.wiki_panel_upsert),
           ("fluview_responses", jobs.ili_revision_upsert), ("wiki_responses", jobs.article_medians_stream)]


@pytest.mark.parametrize("name, job", STREAMS)
def test_a_table_may_be_a_file_or_a_folder(spark, data_root, tmp_path, name, job):
    source = f"{data_root}/sf0.001"
    table = pq.read_table(f"{source}/{name}.parquet")
    folder = tmp_path / f"{name}.parquet"
    folder.mkdir()
    _arrive(table, folder, 3, 0, 2)
    job(spark, str(tmp_path))
    _arrive(table, folder, 3, 2, 3)
    got = _collect(job(spark, str(tmp_path)))
    assert got and len(got) == job(spark, source).count()
    if job is not jobs.article_medians_stream:  # a median may differ by the allowed error
        assert got == _collect(job(spark, source))


def test_medians_stay_within_their_error(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/wiki_responses.parquet")
    src = tmp_path / "src"
    src.mkdir()
    args = (spark, str(src), str(tmp_path / "t"), str(tmp_path / "c"))
    _arrive(table, src, 5, 3, 5)
    jobs.stream_article_medians(*args, files_per_batch=1, size=200)
    _arrive(table, src, 5, 0, 3)
    got = jobs.stream_article_medians(*args, files_per_batch=1, size=200).collect()
    seen = I.wiki_records(spark, sf001).where("count is not null").toPandas()
    by_year = {k: v["count"].to_numpy() for k, v in seen.groupby([seen["article"], seen["epiweek"] // 100])}
    by_article = {k: v["count"].to_numpy() for k, v in seen.groupby("article")}
    assert {(r.article, r.year) for r in got} == set(by_year)
    for r in got:
        for values, n, median in ((by_year[r.article, r.year], r.observations, r.median_views), (by_article[r.article], r.all_observations, r.all_median_views)):
            assert n == len(values) and max((values < median).mean(), (values > median).mean()) <= 0.51
