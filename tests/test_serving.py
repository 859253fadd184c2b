"""Serving a training run: accepted requests are scored by the saved model they name."""

import os

from pyspark.sql import functions as F

from strata.plans import training
from strata.session import fresh_dir


def test_serve_run_scores_every_accepted_request_once(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    run = fresh_dir(spark, "serve-test")
    training.training_run(spark, f"{tables}/recordings.parquet", run, which="random_forest", trees=5)
    responses = training.serve_run(spark, f"{tables}/requests.parquet", run)
    rejected = spark.read.parquet(f"{run}/serving/rejected")
    n_requests = spark.read.parquet(f"{tables}/requests.parquet").select("request_id").distinct().count()
    assert responses.count() + rejected.count() == n_requests
    assert responses.select("request_id").distinct().count() == responses.count()
    assert {r["model"] for r in responses.select("model").distinct().collect()} <= {"random_forest"}
    unavailable = rejected.where(F.col("model") == "logistic_regression").select("status", "reason").distinct().collect()
    assert all(r["status"] in (422, 503) for r in unavailable)
    assert responses.where(
        F.abs(F.col("probability_disease") + F.col("probability_healthy") - 1.0) > 1e-3
    ).count() == 0
