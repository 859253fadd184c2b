"""The streaming scorer equals the batch scorer, also across a stop and restart."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from strata.operators.scoring import score_linear_requests, validate_requests
from strata.streaming import requests as streaming
from strata.streaming.requests import run_until_caught_up
from tests.test_scoring import BODIES, catalog


def test_stream_with_restart_equals_batch(spark, tmp_path):
    t = dt.datetime(2026, 5, 10)
    rows = [(i, t + dt.timedelta(minutes=i), b) for i, b in enumerate(BODIES)]
    # A retry arriving in the second wave, and a late row with an old send time.
    rows += [(0, t + dt.timedelta(days=1), BODIES[0]), (100, t - dt.timedelta(hours=72), BODIES[1])]
    schema = "request_id bigint, sent_at timestamp, body string"
    requests = spark.createDataFrame(rows, schema)
    cat_path = str(tmp_path / "catalog")
    catalog(spark).write.parquet(cat_path)
    src = str(tmp_path / "incoming")
    out = str(tmp_path / "scoring")
    first, second = rows[: len(rows) // 2], rows[len(rows) // 2:]
    spark.createDataFrame(first, schema).repartition(3).write.parquet(f"{src}/wave0")
    run_until_caught_up(spark, src, cat_path, out, max_files_per_trigger=1)
    spark.createDataFrame(second, schema).repartition(3).write.parquet(f"{src}/wave1")
    streamed = run_until_caught_up(spark, src, cat_path, out, max_files_per_trigger=1)
    batch = score_linear_requests(validate_requests(requests, spark.read.parquet(cat_path)))
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert streamed.count() == streamed.select("request_id").distinct().count()
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.count() == rejected.select("request_id").distinct().count()


def test_each_request_is_answered_or_rejected_once_by_any_model(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.01")
    catalog, out, source = f"{tables}/model_catalog.parquet", str(tmp_path / "out"), str(tmp_path / "incoming")
    trees = spark.read.parquet(f"{tables}/model_trees.parquet")
    requests = spark.read.parquet(f"{tables}/requests.parquet")
    for wave in (0, 1):
        requests.where(F.pmod(F.hash("sent_at"), F.lit(2)) == wave).repartition(3).write.parquet(f"{source}/{wave}")
        if wave == 0:  # a stop after the outcomes are written and before they are passed on
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(streaming, "REJECTED_COLUMNS", ["no_such_column"])
                with pytest.raises(AnalysisException):
                    streaming.answer_until_caught_up(spark, source, catalog, trees, out, max_files_per_trigger=1)
    responses, rejected = streaming.answer_until_caught_up(spark, source, catalog, trees, out, max_files_per_trigger=1)
    judged = validate_requests(requests, spark.read.parquet(catalog))
    ids = [r[0] for r in responses.select("request_id").union(rejected.select("request_id")).collect()]
    assert sorted(ids) == sorted(r[0] for r in judged.select("request_id").collect())
    assert responses.count() == judged.where("status = 200").count()
    assert responses.where("model = 'random_forest' AND probability_disease BETWEEN 0 AND 1").count() > 0
    linear = responses.where("model != 'random_forest'").drop("status")
    assert sorted(linear.collect()) == sorted(score_linear_requests(judged).collect())
