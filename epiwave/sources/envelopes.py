"""Stored API responses: flatten successful envelopes into records, report the rest.

Each stored response row carries ``result`` (1 success, 2 truncated, -2 no
results, NULL unreadable), a ``message`` and an ``epidata`` array of records.
Only rows with ``result = 1`` contribute records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwave.operators.rows import compute_once

WIKI_RECORD_FIELDS = ("article", "epiweek", "count", "total", "hour")
FLUVIEW_RECORD_FIELDS = (
    "release_date", "region", "issue", "epiweek", "lag",
    "num_ili", "num_patients", "num_providers", "wili", "ili",
)


def succeeded() -> Column:
    """Rows whose response succeeded (NULL result is not success)."""
    return F.col("result").eqNullSafe(1)


def flatten_records(responses: DataFrame, keep=("response_id", "requested_at")) -> DataFrame:
    """One row per element of ``epidata`` of every successful response.

    ``inline`` expands the record structs in place; rows with NULL or empty
    ``epidata`` give no rows. The response columns in ``keep`` ride along.
    """
    return responses.where(succeeded()).select(*keep, F.inline("epidata"))


def wiki_records(responses: DataFrame) -> DataFrame:
    """Article-view records: response_id, requested_at, article, epiweek, count, total, hour."""
    return flatten_records(responses).select("response_id", "requested_at", *WIKI_RECORD_FIELDS)


def fluview_records(responses: DataFrame) -> DataFrame:
    """Surveillance records with identical repeats (the same record in two responses) kept once."""
    return flatten_records(responses, keep=()).select(*FLUVIEW_RECORD_FIELDS).dropDuplicates()


WIKI_RESPONSE_JSON = ("response_id bigint, requested_at string, endpoint string, epiweeks string, result int, message string, "
                      "epidata array<struct<article: string, epiweek: int, count: bigint, total: bigint, hour: int>>")


def scan_json_responses(spark: SparkSession, path: str, schema: str = WIKI_RESPONSE_JSON) -> DataFrame:
    """Raw API responses, one JSON object a line, in the columns of ``schema``; absent fields are null and unknown ones ignored.

    ``file`` names the file of each line. A line that isn't a whole JSON object has its text in ``broken``;
    its other fields mean nothing, as its beginning may have been read.
    """
    lines = spark.read.text(path).where(F.trim("value") != "").select("value", F.col("_metadata.file_path").alias("file"))
    parsed = F.from_json("value", f"{schema}, broken string", {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"})
    fields = compute_once(lines, ["file"], response=parsed).select("response.*", "file")
    return fields.withColumn("requested_at", F.col("requested_at").try_cast("timestamp_ntz"))


def envelope_errors(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Every response that did not succeed, with its code, message and record count.

    With ``strict`` the call fails if there is such a response, before anything is returned.
    """
    failed = responses.where(~succeeded())
    out = failed.select(
        "endpoint",
        "response_id",
        F.col("result").cast("int").alias("result"),
        "message",
        "epiweeks",
        F.when(F.col("epidata").isNull(), F.lit(0)).otherwise(F.size("epidata")).cast("int").alias("records")
        if "epidata" in responses.columns else F.lit(0).alias("records"),
    )
    if strict:
        first = out.select("response_id", "endpoint", "result", "message").head(1)
        if first:
            row = first[0]
            raise RuntimeError(f"API response {row.response_id} of endpoint {row.endpoint} failed with result {row.result}: {row.message or ''}")
    return out
