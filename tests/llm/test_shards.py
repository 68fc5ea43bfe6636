from collections import Counter, defaultdict

from pyspark.sql import functions as F

from epiwave.llm.shards import shard_of, write_shards


def slots(rows):
    by = defaultdict(list)
    for r in rows:
        by[r.shard].append(r.slot)
    return {k: sorted(v) for k, v in by.items()}


def test_every_row_is_in_one_place(spark, tmp_path):
    rows = [(i, f"text {i} " * (i % 7), "mine") for i in range(3000)] + [(None, None, "a"), (None, "", "b"), (7, "same", "c"), (7, "same", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string").repartition(5)
    got = write_shards(docs, str(tmp_path / "a"), shards=5, bucket_bytes=4000).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((i, t) for i, t, _ in rows)
    assert slots(got) == {k: list(range(len(v))) for k, v in slots(got).items()} and len(slots(got)) == 5
    order = lambda rs: [(r.doc_id, r.text) for r in sorted(rs, key=lambda r: (r.shard, r.slot))]
    again = write_shards(docs.repartition(3), str(tmp_path / "b"), shards=5, bucket_bytes=4000).collect()
    other = write_shards(docs, str(tmp_path / "c"), shards=5, bucket_bytes=4000, seed=1).collect()
    assert order(got) == order(again) != order(other)


def test_order_is_random_within_a_shard(spark, tmp_path):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    got = write_shards(docs, str(tmp_path / "s"), shards=1, bucket_bytes=20000)
    assert abs(got.stat.corr("doc_id", "slot")) < 0.03  # four standard deviations
    firsts = got.filter("slot < 10000").agg(F.count_if(F.col("doc_id") < 10000)).first()[0]
    assert abs(firsts - 5000) < 200


def test_one_more_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(5000).select(shard_of("id", 8).alias("old"), shard_of("id", 9).alias("new"))
    assert ids.filter("old <> new and new <> 8").count() == 0
    assert 400 < ids.filter("new = 8").count() < 720


def test_no_rows(spark, tmp_path):
    assert write_shards(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none")).collect() == []
