"""The text operators applied to a folder of tables, with digests in place of long results."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwave.llm import bpe, decontaminate, html_text, language, neural_lm, quality, repeats, secrets, shards, simhash, toxicity, whitening
from epiwave.llm.batches import fold_of
from epiwave.session import work_dir

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document passes the quality rules, with the counts behind the verdict."""
    return quality.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is made of benchmark passages, and of how many items."""
    found = decontaminate.find_test_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontaminate.contaminated().alias("contaminated"), "spans")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learnt from four fifths of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity_model(docs, labels.filter(fold_of("doc_id", 5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, data_dir, "pages")
    return html_text.extract_main_text(pages, html_text.fit_page_model(pages)).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_language_model(language.split_for_training(docs, 4, 2))
    return language.identify_languages(docs, model).select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of each document under a language model learnt from six sevenths of them."""
    scored = neural_lm.score_texts(_table(spark, data_dir, "documents"), fold_of("doc_id", 7) != 2)
    return scored.select("doc_id", (fold_of("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, and how many of each known form."""
    found = secrets.scan_secrets(_table(spark, data_dir, "documents"))
    known = F.filter("secrets", lambda s: s.kind != "entropy")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, secrets.KINDS[:3]),
                        F.sha2(joined(known), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as digests."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    decoded = bpe.encode_texts(_table(spark, data_dir, "documents"), ranks, decoded="decoded")
    return decoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on the 32 largest whitened components, one row a component."""
    rows = whitening.whiten(_table(spark, data_dir, "embeddings"))
    by_component = rows.select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "n", "deviation", "explained", "identity_error")
    return by_component.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", "at").alias("explained"),
                               "identity_error")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs each text has, the longest one, and digests of all runs and of the text without repeats."""
    found = repeats.find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period, r.alias("run"))))["run"]
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(lines, 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "longest.*", F.expr("1000 * longest.length div longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def shuffled_shards(spark: SparkSession, data_dir: str, number: int = 24) -> DataFrame:
    """Documents in shuffled shards, written to the work folder, and where each would be with one shard more."""
    stored = shards.write_shards(_table(spark, data_dir, "documents"), f"{work_dir(spark)}/shards/{uuid4().hex}", shards=number)
    return stored.select("doc_id", shards.row_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"),
                         "shard", "slot", shards.shard_of("doc_id", number + 1).alias("grown_shard"))
