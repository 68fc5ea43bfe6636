"""From raw documents to token ids: language, near-duplicates, test passages, secrets, encoding."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwave.llm import bpe, decontaminate, language, secrets, simhash
from epiwave.session import work_dir
from epiwave.sources.sinks import remove_own_folder


def _packed(docs: DataFrame) -> DataFrame:
    """The text, and all other columns in one, so that none is lost to a name an operator uses."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"), F.col("text"))


def _unpacked(judged: DataFrame, columns: list[str]) -> DataFrame:
    return judged.select(*[F.col("text") if c == "text" else F.col(f"document.`{c}`") for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays in doubt (under even odds)."""
    model = language.fit_language_model(docs)
    judged = language.identify_languages(_packed(docs), model, carry=["document", "text"])
    return _unpacked(judged.filter("lang_pred <> 'und' and score >= 0.5"), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one row where rows repeat."""
    # Ids may be null or repeat, so a row is known by its id and a hash of its text.
    key = F.struct(F.coalesce(F.col("document.doc_id"), F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("hash"))
    keyed = _packed(docs).withColumn("key", key)
    rows = simhash.near_duplicate_groups(keyed, id_col="key").groupBy("key", "component_id").count().filter("key = component_id").checkpoint()
    once = keyed.join(rows.filter("count = 1").select("key"), "key", "left_semi")
    repeated = keyed.join(rows.filter("count > 1").select("key"), "key", "left_semi").dropDuplicates(["key"])
    return _unpacked(once.unionByName(repeated), docs.columns)


def without_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more consists of benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.find_test_passages(_packed(docs), benchmark, carry=["document", "text"])
    return _unpacked(found.filter(~decontaminate.contaminated()), docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts; all documents stay, and n_chars follows the text."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text and decode it again: ids, their number, and whether the text came back unchanged."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    digested = docs.select("doc_id", "lang", "source", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    decoded = bpe.encode_texts(digested, ranks, carry=["doc_id", "lang", "source", "text_sha256"], decoded="decoded")
    return decoded.select("doc_id", "lang", "source", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                          (F.sha2("decoded", 256) == F.col("text_sha256")).alias("decodes_exactly"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("test_passages", without_test_passages),
    ("secrets", without_secrets),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is a table in the work folder until the next is done."""
    out, docs = f"{work_dir(spark)}/corpus/{uuid4().hex}", spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = None
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
        if before:
            remove_own_folder(spark, before)
        before = f"{out}/{name}"
    return docs
