"""Exact metrics on small hand-worked cases."""

import pytest

from strata.operators import metrics


def scored(spark, rows):
    return spark.createDataFrame(rows, "model string, id bigint, label int, score double, prediction int")


def test_positive_class_f1_not_weighted(spark):
    y = [1, 1, 1, 0, 0, 1]
    p = [1, 1, 0, 0, 1, 1]
    df = scored(spark, [("m", i, a, 0.5, b) for i, (a, b) in enumerate(zip(y, p))])
    row = metrics.compare_models(df).first()
    assert row["f1"] == 0.75
    assert row["accuracy"] == round(4 / 6, 4)


def test_auc_counts_ties_half(spark):
    df = scored(spark, [("m", 1, 0, 0.1, 0), ("m", 2, 0, 0.5, 1), ("m", 3, 1, 0.5, 1), ("m", 4, 1, 0.9, 1)])
    assert metrics.roc_auc(df).first()["roc_auc"] == pytest.approx(0.875)


def test_auc_bucketed_path_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = [("m", i, rnd.randint(0, 1), round(rnd.random(), 2), 0) for i in range(400)]
    df = scored(spark, rows)
    pos = [r[3] for r in rows if r[2] == 1]
    neg = [r[3] for r in rows if r[2] == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    from strata.functions.ranking import rows_before
    from pyspark.sql import functions as F

    per_score = df.groupBy("model", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    ranked = rows_before(per_score, F.col("score"), [F.col("score")], by=["model"], weight=F.col("neg"),
                         name="neg_below", n_buckets=7)
    got = ranked.agg(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0))).first()[0]
    assert got / (len(pos) * len(neg)) == pytest.approx(want)
    assert metrics.roc_auc(df).first()["roc_auc"] == pytest.approx(want)


def test_one_class_has_no_auc(spark):
    df = scored(spark, [("m", 1, 1, 0.2, 0), ("m", 2, 1, 0.7, 1)])
    assert metrics.roc_auc(df).first()["roc_auc"] is None


def test_confusion_matrix_is_zero_filled(spark):
    df = scored(spark, [("m", 1, 1, 0.9, 1), ("m", 2, 1, 0.8, 1)])
    cells = {(r["actual"], r["predicted"]): r["n"] for r in metrics.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 2}


def test_classification_report_rows(spark):
    y = [1, 1, 1, 0, 0, 1]
    p = [1, 1, 0, 0, 1, 1]
    df = scored(spark, [("m", i, a, 0.5, b) for i, (a, b) in enumerate(zip(y, p))])
    rows = {r["class_name"]: r for r in metrics.classification_report(df).collect()}
    assert rows["Disease"]["precision"] == pytest.approx(3 / 4)
    assert rows["Disease"]["recall"] == pytest.approx(3 / 4)
    assert rows["Healthy"]["precision"] == pytest.approx(1 / 2)
    assert rows["Healthy"]["support"] == 2
    assert rows["accuracy"]["precision"] is None and rows["accuracy"]["support"] == 6
    assert rows["macro avg"]["f1"] == pytest.approx((0.75 + 0.5) / 2)
    assert rows["weighted avg"]["f1"] == pytest.approx((0.75 * 4 + 0.5 * 2) / 6)


def test_leaderboard_ties_by_name_and_null_last(spark):
    m = spark.createDataFrame(
        [("xgboost", 0.5, 0.5, 0.8), ("random_forest", 0.5, 0.5, 0.8), ("logistic_regression", 0.5, 0.5, None)],
        "model string, accuracy double, f1 double, roc_auc double",
    )
    board = {r["model"]: r for r in metrics.leaderboard(m).collect()}
    assert board["random_forest"]["rank"] == 1 and board["random_forest"]["is_best"]
    assert board["random_forest"]["display_name"] == "Random Forest"
    assert board["xgboost"]["display_name"] == "Xgboost"
    assert board["logistic_regression"]["rank"] == 3
    assert [r["model"] for r in metrics.best_model(m).collect()] == ["random_forest"]


def test_repeated_rows_count_once(spark):
    df = spark.createDataFrame(
        [("m", 1, "validation", 1, 0.9, 1), ("m", 1, "validation", 1, 0.9, 1), ("m", 2, "validation", 0, None, None)],
        "model string, id bigint, split string, label int, score double, prediction int",
    )
    assert metrics.clean_scores(df).count() == 1


def test_calibration_counts_scores_outside_the_range_in_the_outer_bins(spark):
    rows = [("m", i, 1, score) for i, score in enumerate([-0.2, 0.05, 0.55, 1.0, 1.7])]
    table = metrics.calibration_table(spark.createDataFrame(rows, "model string, id long, label int, score double"))
    assert {r["bin"]: r["n"] for r in table.collect()} == {0: 2, 5: 1, 9: 2}
