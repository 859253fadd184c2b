"""Comparing models and watching their input, against separate pandas computations."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from strata.operators.monitoring import auc_difference_test, feature_drift
from strata.plans import training
from strata.sources.schema import parse_columns


def test_auc_difference_equals_pairwise_counts(spark):
    rng = np.random.default_rng(4)
    rows = [(m, i, int(i % 3 == 0), round(float(rng.random() + 0.3 * (i % 3 == 0) * k), 1)) for k, m in enumerate("xyz") for i in range(60)]
    found = {(r.model_a, r.model_b): r for r in auc_difference_test(spark.createDataFrame(rows, "model string, id long, label int, score double")).collect()}
    score = pd.DataFrame(rows, columns=["model", "id", "label", "score"]).pivot(index="id", columns="model", values="score")
    pos, neg = score[score.index % 3 == 0], score[score.index % 3 != 0]
    right = {m: (pos[m].to_numpy()[:, None] > neg[m].to_numpy()) + 0.5 * (pos[m].to_numpy()[:, None] == neg[m].to_numpy()) for m in "xyz"}
    assert set(found) == {("x", "y"), ("x", "z"), ("y", "z")}
    for (a, b), row in found.items():
        gap = right[a] - right[b]
        error = math.sqrt(gap.mean(axis=1).var(ddof=1) / len(pos) + gap.mean(axis=0).var(ddof=1) / len(neg))
        assert (row.auc_a, row.auc_b, row.std_error) == pytest.approx((right[a].mean(), right[b].mean(), error))
        assert row.p_value == pytest.approx(math.erfc(abs(gap.mean()) / error / math.sqrt(2)), abs=1e-6)


def test_drift_equals_counts_by_hand(spark):
    rng = np.random.default_rng(6)
    reference, received = rng.normal(size=57).round(1), rng.normal(0.5, 2, size=40).round(1)
    found = feature_drift(spark.createDataFrame([(i, float(v)) for i, v in enumerate(reference)], "id long, f double"),
                          spark.createDataFrame([("m", "f", float(v)) for v in received], "model string, feature string, value double")).collect()
    cuts = np.sort(reference)[[-(-k * 57 // 10) - 1 for k in range(1, 10)]]
    r, q = (np.bincount([(cuts < v).sum() for v in own], minlength=10) for own in (reference, received))
    r, q = (r + 0.5) / 62, (q + 0.5) / 45
    outside = int(((received < reference.min()) | (received > reference.max())).sum())
    assert [(row.n_requests, row.n_outside) for row in found] == [(40, outside)]
    assert found[0].psi == pytest.approx(((q - r) * np.log(q / r)).sum())


def test_training_from_csv_without_validation_labels(spark, tmp_path):
    """A CSV trains like the Parquet file, and a wrong type is refused."""
    rng = np.random.default_rng(8)
    rows = pd.DataFrame(rng.normal(size=(120, 6)), columns=list("uvwxyz"))
    rows.insert(0, "id", np.repeat(np.arange(60), 2))
    rows["class"] = (rows["id"] % 3 > 0).astype("int32")
    rows["u"] += rows["class"]
    os.mkdir(tmp_path / "t")
    rows.to_csv(tmp_path / "t" / "r.csv", index=False)
    rows.to_parquet(tmp_path / "t" / "r.parquet")
    schema = parse_columns("id bigint, u, v, w, x, y, z, class int")
    run = lambda name: training.training_run(spark, str(tmp_path / "t" / name), str(tmp_path / f"run-{name}"), "logistic_regression",
                                             k=3, fit_on="train", schema=schema).collect()
    csv, parquet = run("r.csv"), run("r.parquet")
    assert csv == parquet and csv[0].n_features == 3 and 0 <= csv[0].roc_auc <= 1
    rows.assign(v="text").to_parquet(tmp_path / "t" / "wrong.parquet")
    with pytest.raises(ValueError, match="wrong_type 'v'"):
        run("wrong.parquet")


def test_evaluation_of_a_training_run_writes_all_its_tables(spark, tmp_path):
    """On made-up rows, the evaluation holds metrics, importances and attributions of each saved model."""
    rng = np.random.default_rng(9)
    rows = pd.DataFrame(rng.normal(size=(90, 4)), columns=list("wxyz"))
    rows.insert(0, "id", np.arange(90))
    rows["class"] = (rows["w"] + 0.3 * rng.normal(size=90) > 0).astype("int32")
    rows.to_parquet(tmp_path / "r.parquet")
    schema, run = parse_columns("id bigint, w, x, y, z, class int"), str(tmp_path / "run")
    saved = training.training_run(spark, str(tmp_path / "r.parquet"), run, k=3, rounds=3, trees=4, schema=schema).collect()
    assert {r["model"] for r in saved} == {"logistic_regression", "random_forest", "xgboost"}
    result = training.evaluation_run(spark, str(tmp_path / "r.parquet"), run, explain_rows=6, n_samples=10, schema=schema)
    assert {r["model"]: 0.5 < r["accuracy"] <= 1 for r in result.collect()} == dict.fromkeys({r["model"] for r in saved}, True)
    read = lambda name: spark.read.parquet(f"{run}/evaluation/{name}").toPandas()
    assert read("importance").groupby("model").size().to_dict() == dict.fromkeys({r["model"] for r in saved}, 3)
    attributions = read("attributions")
    assert attributions.groupby("model").id.nunique().to_dict() == {"logistic_regression": 6, "random_forest": 18, "xgboost": 6}
    whole = attributions.groupby(["model", "id"]).agg({"phi": "sum", "base_value": "first"}).sum(axis=1)
    assert whole.between(-1e-9, 1 + 1e-9).all()
    assert len(read("leaderboard")) == 3 and len(read("best")) == 1 and set(read("summary")["rank"]) == {1, 2, 3}
    assert read("confusion").groupby("model")["n"].sum().eq(18).all()
