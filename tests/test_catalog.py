"""The catalog keeps its versions: a save that stops halfway changes nothing that a reader sees."""

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from strata.operators import scoring
from strata.plans import queries, release
from strata.sources.catalog import CATALOG_SCHEMA, read_catalog, update_catalog


def entry(spark, *rows):
    now = dt.datetime(2026, 5, 1)
    return spark.createDataFrame([(name, "logistic", path, now, ["a"], [1.0], 0.0, "{}") for name, path in rows], CATALOG_SCHEMA)


def paths(catalog):
    return {r["model"]: r["path"] for r in catalog.collect()}


def test_a_save_that_stops_halfway_leaves_the_old_catalog(spark, tmp_path):
    path = str(tmp_path / "catalog")
    assert read_catalog(spark, path, missing_ok=True).count() == 0
    first = update_catalog(spark, entry(spark, ("a", "1"), ("b", "1")), path)
    broken = entry(spark, ("a", "2")).withColumn("params", F.expr("raise_error('stopped')"))
    with pytest.raises(Exception, match="stopped"):
        update_catalog(spark, broken, path)
    os.makedirs(f"{path}/version=99990101T000000.000000-killed/_temporary/0")  # what a killed process leaves
    assert paths(read_catalog(spark, path)) == {"a": "1", "b": "1"}
    update_catalog(spark, entry(spark, ("b", "2"), ("c", "2")), path)
    assert paths(read_catalog(spark, path)) == {"a": "1", "b": "2", "c": "2"}
    assert paths(first) == {"a": "1", "b": "1"}
    assert read_catalog(spark, path).schema.names == CATALOG_SCHEMA.names


def test_a_released_model_answers_what_waited_for_it_once(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    outcomes = queries.release_boosted_model(spark, tables)
    got = {r["request_id"]: r for r in outcomes.collect()}
    catalog = spark.read.parquet(f"{tables}/model_catalog.parquet")
    requests = spark.read.parquet(f"{tables}/requests.parquet")
    waited = scoring.validate_requests(requests, catalog).where("status = 503")
    assert outcomes.count() == len(got) == waited.count() > 0
    assert {r["request_id"] for r in waited.select("request_id").collect()} == set(got)
    trees = spark.read.parquet(f"{tables}/model_trees.parquet").where("model = 'boosted_candidate'").collect()
    answered = 0
    for row in waited.collect():
        outcome = got[row["request_id"]]
        if outcome["status"] != 200:
            assert outcome["probability_disease"] is None and outcome["reason"] in ("missing_features", "model_unavailable")
            continue
        margin = 0.0
        for tree in trees:
            at = tree["nodes"][0]
            while at["feature"] is not None:
                at = tree["nodes"][at["left"] if float(row["features"][at["feature"]]) <= at["threshold"] else at["right"]]
            margin += at["value"]
        p = 1 / (1 + math.exp(-margin))
        assert outcome["probability_disease"] == pytest.approx(p, abs=5.1e-5) and outcome["prediction"] == int(p > 0.5)
        answered += 1
    assert answered > 0


def test_a_second_run_answers_nothing_again(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    catalog, requests, trees = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("model_catalog", "requests", "model_trees"))
    old = catalog.where("model != 'random_forest'")
    runs = [release.answer_waiting_requests(spark, requests, old, catalog, trees, str(tmp_path)).collect() for _ in range(2)]
    assert sorted(runs[0], key=str) == sorted(runs[1], key=str) and runs[0]
