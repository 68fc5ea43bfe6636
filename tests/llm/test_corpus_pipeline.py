"""The pipeline's stages decide what they say, on rows made up for the test."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, one_of_each_group, run


def test_stages_on_odd_rows(spark, tmp_path):
    rng = random.Random(1)
    words = {"en": "the of and that house", "de": "der die und nicht schön"}
    text = lambda lang: " ".join(rng.choice(words[lang].split()) + rng.choice(["", "s", "er", "en"]) for _ in range(80))
    rows = [(i, text(lang), lang, "s", i) for i, lang in enumerate(["en", "de"] * 40)]
    leaked = " ".join(f"item{i}" for i in range(20))
    rows += [(200, rows[0][1], "en", "s", 1), (300, None, None, None, None), (301, "123", "en", "s", 3), rows[1],
             (400, "the of and " + leaked, "en", "s", 1), (401, "the of and that password=abcdef12 house and of", "en", "s", 1), (None, text("en"), "en", "s", 2)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in out]
    assert sorted(i for i in ids if i is not None) == [*range(80), 401] and ids.count(None) == 1
    assert all(r.decodes_exactly for r in out) and len(STAGES) == 5


def test_columns_named_like_helpers_survive(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "f g h i j")], "doc_id long, text string")
    docs = docs.select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in ("key", "__key", "document", "component_id", "count")])
    kept = one_of_each_group(spark, docs, "").orderBy("doc_id").collect()
    assert kept == docs.where("doc_id <> 2").orderBy("doc_id").collect()
