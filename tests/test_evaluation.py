"""Evaluating a saved model and cross-validating, against plain Python over the same tables."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans import evaluation, queries
from strata.plans.preprocess import clean_subjects
from strata.sources.recordings import layout_of, read_recordings


def leaf_value(nodes, row):
    at = nodes[0]
    while at["feature"] is not None:
        at = nodes[at["left"] if row[at["feature"]] <= at["threshold"] else at["right"]]
    return at["value"]


def auc(rows):
    pos, neg = ([s for y, s in rows if y == c] for c in (1, 0))
    return sum((p > n) + (p == n) / 2 for p in pos for n in neg) / (len(pos) * len(neg)) if pos and neg else None


def test_saved_forest_equals_walking_its_trees(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    got = queries.evaluate_saved_model(spark, tables).first()
    rec = read_recordings(spark, f"{tables}/recordings.parquet")
    clean, _ = clean_subjects(rec, layout_of(rec))
    subjects = sorted(clean.collect(), key=lambda r: hashlib.md5(f"10:{r['id']}".encode()).hexdigest())
    trees = spark.read.parquet(f"{tables}/model_trees.parquet").where("model = 'random_forest'").collect()
    scored = [
        (r["class"], round(float(np.mean([leaf_value(t["nodes"], r) for t in trees])), 12))
        for r in subjects[:-(-len(subjects) // 5)]
    ]
    assert got["n"] == len(scored)
    assert got["tp"] == sum(y == 1 and p > 0.5 for y, p in scored)
    assert got["fp"] == sum(y == 0 and p > 0.5 for y, p in scored)
    assert got["tn"] + got["fp"] + got["fn"] + got["tp"] == got["n"]
    assert got["roc_auc"] == pytest.approx(auc(scored), abs=1e-4)


def test_an_unknown_model_is_an_error(spark, data_dir):
    with pytest.raises(ValueError, match="no saved model"):
        queries.evaluate_saved_model(spark, os.path.join(data_dir, "sf0.001"), "xgboost")


def test_folds_deal_out_each_class_in_digest_order(spark, data_dir):
    rec = read_recordings(spark, os.path.join(data_dir, "sf0.01", "recordings.parquet"))
    lay = layout_of(rec)
    clean, _ = clean_subjects(rec, lay)
    got = {r["id"]: r["fold"] for r in evaluation.assign_folds(clean, lay).collect()}
    for label in (0, 1):
        ids = [r["id"] for r in clean.where(F.col("class") == label).select("id").collect()]
        ids.sort(key=lambda i: hashlib.md5(f"10:{i}".encode()).hexdigest())
        assert [got[i] for i in ids] == [n % 5 for n in range(len(ids))]


def test_saved_logistic_model_is_evaluated_from_its_coefficients(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    got = queries.evaluate_saved_model(spark, tables, "logistic_regression").first()
    want = queries.linear_model_metrics(spark, tables).where("model = 'logistic_regression'").first()
    assert [got[c] for c in ("n", "accuracy", "f1", "roc_auc")] == [want[c] for c in ("n", "accuracy", "f1", "roc_auc")]
