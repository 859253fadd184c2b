"""Releasing a fitted model: publish it under a name that requests may use, and answer the requests that waited for it."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.scoring import earliest, judge_requests, outcomes_by_any_model, probability_columns, saved_forests
from strata.session import fresh_name, materialize
from strata.sources.catalog import CATALOG_SCHEMA, update_catalog
from strata.sources.manifest import write_manifest

OUTCOME = "request_id bigint, model string, status int, reason string"
ANSWER = f"{OUTCOME}, prediction int, label string, probability_disease double, probability_healthy double"


def publish_boosted_model(
    spark: SparkSession, trees: DataFrame, candidate: str, name: str, manifest: list[str], run_dir: str
) -> DataFrame:
    """Save the trees of a boosted candidate as the model ``name`` and switch the catalog in ``run_dir`` to it.

    The trees and the manifest go to a folder of their own before the catalog names it. Returns the new catalog.
    """
    path = f"{run_dir}/models/{name}/{fresh_name('saved')}"
    trees.where(F.col("model") == candidate).withColumn("model", F.lit(name)).write.parquet(f"{path}/trees")
    if not spark.read.parquet(f"{path}/trees").head(1):
        raise ValueError(f"the candidate {candidate!r} has no trees")
    write_manifest(spark, manifest, f"{path}/manifest")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = (name, "boosted", path, now, manifest, None, None, json.dumps({"candidate": candidate}))
    return update_catalog(spark, spark.createDataFrame([row], CATALOG_SCHEMA), f"{run_dir}/catalog")


def read_outcomes(spark: SparkSession, run_dir: str) -> DataFrame:
    """Everything that was answered or rejected so far, a row for each request."""
    parts = []
    for sink, schema in (("answers", ANSWER), ("rejected", OUTCOME)):
        try:
            parts.append(spark.read.schema(schema).parquet(f"{run_dir}/{sink}"))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            parts.append(spark.createDataFrame([], schema))
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def answer_waiting_requests(
    spark: SparkSession, requests: DataFrame, before: DataFrame, now: DataFrame, trees: DataFrame, run_dir: str
) -> DataFrame:
    """Judge the requests again that found their model missing, and answer those that the new catalog can answer.

    ``before`` and ``now`` are the catalogs; ``trees`` holds the trees of the models without coefficients. Answers and
    remaining rejections are appended to ``<run_dir>/answers`` and ``<run_dir>/rejected``. Requests that stand there
    already are left out, so another run, or one after a stop, answers nothing twice. Returns all of them.
    """
    refused = judge_requests(requests, before).where("status = 503").select("request_id").distinct()
    waiting = materialize(refused.join(read_outcomes(spark, run_dir), "request_id", "left_anti"), "waiting")
    judged = judge_requests(requests.join(waiting, "request_id", "left_semi"), now)
    outcomes = materialize(earliest(outcomes_by_any_model(judged, saved_forests(now, trees))), "outcomes")
    columns = ["request_id", "model", "status", "reason"]
    outcomes.where("status = 200").selectExpr(*columns, *probability_columns("p")).write.mode("append").parquet(f"{run_dir}/answers")
    outcomes.where("status != 200").select(*columns).write.mode("append").parquet(f"{run_dir}/rejected")
    return read_outcomes(spark, run_dir)
