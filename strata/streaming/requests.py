"""Scoring requests as they arrive in a folder of files.

The same validation and scoring plan as the batch job runs on a file stream:

* the source reads new files with a declared schema (request_id, sent_at,
  body); nothing is inferred from the data;
* one stream judges and scores each request, and ``dropDuplicates`` keeps one
  outcome per request id across all micro-batches. It keeps no watermark on
  purpose: a retry may arrive any time later and a late row (old ``sent_at``)
  must still be scored. Its state, one key per request id, is the only one;
* the catalog is read once when the stream starts and broadcast into the join;
* two more streams take the outcomes to a table of responses and one of
  rejected requests. File sinks commit each micro-batch atomically through their
  metadata log, so a stop and restart at any point loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.scoring import (
    judge_requests,
    outcomes_by_any_model,
    probability_columns,
    saved_forests,
)
from strata.sources.catalog import read_catalog

REQUEST_SCHEMA = "request_id bigint, sent_at timestamp, body string"
REJECTED_COLUMNS = ["request_id", "sent_at", "model", "status", "reason", "missing"]


def request_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (
        spark.readStream.schema(REQUEST_SCHEMA)
        .format(fmt)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


def run_until_caught_up(
    spark: SparkSession, source_dir: str, catalog_path: str, out_dir: str, fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer the requests to linear models in the files present now; returns all responses so far.

    Accepted requests to other models stay in ``<out_dir>/outcomes`` without an answer.
    """
    responses, _ = answer_until_caught_up(spark, source_dir, catalog_path, None, out_dir, fmt, max_files_per_trigger)
    return responses.drop("status")


def answer_until_caught_up(
    spark: SparkSession, source_dir: str, catalog_path: str, trees: DataFrame | None, out_dir: str, fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Answer every request in the files present now, by any saved model, and return all responses and rejections so far.

    A first stream judges, scores and keeps one outcome per request id; this is the only place where ids are remembered.
    Two more streams read the outcomes and append each to ``<out_dir>/responses`` or ``<out_dir>/rejected``. Each has a
    checkpoint, so after a stop at any point the next call goes on where they were. ``trees`` has one row per tree for
    the models without coefficients; every model is loaded once. Without ``trees`` only linear models answer.
    """
    base = out_dir.rstrip("/")
    catalog = read_catalog(spark, catalog_path)

    def append(rows: DataFrame, sink: str) -> DataFrame:
        writer = rows.writeStream.format("parquet").outputMode("append").trigger(availableNow=True)
        writer.option("checkpointLocation", f"{base}/checkpoints/{sink}").start(f"{base}/{sink}").awaitTermination()
        return spark.read.schema(rows.schema).parquet(f"{base}/{sink}")

    judged = judge_requests(request_stream(spark, source_dir, fmt, max_files_per_trigger), catalog)
    outcomes = outcomes_by_any_model(judged, saved_forests(catalog, trees) if trees is not None else {}).dropDuplicates(["request_id"])
    append(outcomes, "outcomes")
    decided = spark.readStream.schema(outcomes.schema).parquet(f"{base}/outcomes")
    answered = decided.where("p IS NOT NULL").selectExpr("request_id", "model", "status", *probability_columns("p"))
    return append(answered, "responses"), append(decided.where("status != 200").select(*REJECTED_COLUMNS), "rejected")
