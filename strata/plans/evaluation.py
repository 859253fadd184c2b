"""Judging the training process by cross-validation, and one saved model on held-out subjects."""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import sql
from strata.functions.ranking import hex_prefix_number, md5_key, rows_before
from strata.operators import metrics, models, sampling, scoring, shapley
from strata.operators.trees import forest_importances, forest_scores, stored_nodes
from strata.plans.preprocess import select_features
from strata.plans.training import fitting_rows
from strata.session import materialize
from strata.sources.catalog import require_manifest_columns
from strata.sources.recordings import Layout

LOGISTIC = "logistic_regression"


def assign_folds(clean: DataFrame, layout: Layout, folds: int = 5, seed: int = 10) -> DataFrame:
    """id, label and ``fold`` of each subject: within each class, the subjects in md5 order are dealt out in turn."""
    idc = F.col(sql.quote(layout.id_col))
    digest = md5_key(f"{seed}:", idc)
    keys = clean.select(idc, sql.quote(layout.label_col))
    placed = rows_before(keys, hex_prefix_number(digest), [digest, idc], by=[layout.label_col], name="_place")
    return placed.withColumn("fold", (F.col("_place") % folds).cast("int")).drop("_place")


def cross_validate(clean: DataFrame, layout: Layout, folds: int = 5, k: int = 30) -> DataFrame:
    """Metrics of the logistic model for each fold of subjects, selected and fitted on the other folds alone.

    A fold has no metrics if the others lack a class. The prediction of every held-out subject is written to a table of
    its own (fold, id, label, score, prediction), where the score is the margin.
    """
    keys = materialize(assign_folds(clean, layout, folds), "folds")
    rows = materialize(clean.join(keys.drop(layout.label_col), layout.id_col), "subjects-by-fold")
    sizes = {}
    for r in keys.groupBy("fold", layout.label_col).count().collect():
        sizes.setdefault(r[0], {})[r[1]] = r[2]
    total = sum(n for by_class in sizes.values() for n in by_class.values())
    counts = [(fold, total - sum(own.values()), sum(own.values())) for fold, own in sizes.items()]
    per_fold = clean.sparkSession.createDataFrame(counts, "fold int, n_train bigint, n_validation bigint")

    def score(fold: int) -> DataFrame:
        held_out, others = F.col("fold") == fold, F.col("fold") != fold
        train = rows.where(others).drop("fold")
        _, _, manifest = select_features(train, layout, k)
        fit = materialize(fitting_rows(train, keys.where(others).drop("fold"), layout, manifest), "fold-fit")
        coefficients, intercept, _ = models.newton_logistic(fit, manifest)
        model = {"model": LOGISTIC, "features": manifest, "coefficients": coefficients.tolist(), "intercept": intercept}
        margins = scoring.linear_margins(rows.where(held_out), [model], layout.id_col)
        return margins.join(keys.where(held_out).withColumnRenamed(layout.id_col, "id"), "id").selectExpr(
            "fold", "id", f"{sql.quote(layout.label_col)} AS label", "margin AS score", "int(margin > 0) AS prediction")

    fitted = [f for f in sizes if len({label for other in sizes if other != f for label in sizes[other]}) > 1]
    with ThreadPoolExecutor(folds) as pool:  # the folds' jobs share the cluster
        scored = list(pool.map(score, fitted))
    if not scored:
        return per_fold.selectExpr("*", *[f"CAST(NULL AS DOUBLE) AS {m}" for m in ("accuracy", "f1", "roc_auc")])
    predictions = materialize(functools.reduce(DataFrame.unionByName, scored), "held-out-predictions")
    return per_fold.join(metrics.compare_models(predictions, by=["fold"]).drop("n"), "fold", "left")


def evaluate_saved_model(
    held_out: DataFrame, layout: Layout, catalog: DataFrame, trees: DataFrame, name: str, out_dir: str
) -> DataFrame:
    """Metrics and confusion counts of one saved model, as it is, on held-out subjects (a written table).

    Only the chosen model is loaded: from its coefficients, or from ``trees``, which has one row per tree. Predictions, the
    confusion matrix, feature importances, attributions and their summary are written under ``out_dir``. An unknown name
    is an error, and so is a manifest feature that the subjects lack.
    """
    entry = catalog.where(F.col("model") == name)
    saved = entry.first()
    if saved is None:
        raise ValueError(f"no saved model is called {name!r}")
    require_manifest_columns(entry, held_out.columns)
    manifest = list(saved["features"])
    label = f"CAST({sql.quote(layout.label_col)} AS INT) AS label"
    rows = held_out.selectExpr(
        f"{sql.quote(layout.id_col)} AS id", label, f"{sql.array_of(sql.as_double(f) for f in manifest)} AS values"
    )
    if saved["coefficients"] is not None:
        linear = scoring.linear_models(entry)
        importances = [abs(c) for c in linear[0]["coefficients"]]
        scores = scoring.score_entities(held_out, linear, layout.id_col).selectExpr("id", "round(probability, 12) AS score")
        sample = materialize(sampling.explain_sample(held_out, layout), "explained").selectExpr(
            f"{sql.quote(layout.id_col)} AS id", f"{sql.array_of(sql.as_double(f) for f in manifest)} AS values")
        background = [r["values"] for r in sample.collect()]
        attributions = shapley.exact_linear_shapley(sample, background, linear[0])
    else:
        nodes = materialize(stored_nodes(trees, name, manifest), "nodes")
        by_feature = dict(forest_importances(nodes, manifest).collect())
        importances = [by_feature[f] for f in manifest]
        scores = forest_scores(rows, nodes)
        attributions = shapley.tree_shapley(rows, nodes, manifest, name)
    scored = rows.select("id", "label").join(scores, "id").select(
        F.lit(name).alias("model"), "id", "label", "score", F.expr("int(score > 0.5)").alias("prediction"))
    scored.write.parquet(f"{out_dir}/predictions")
    attributions.write.parquet(f"{out_dir}/attributions")
    spark = held_out.sparkSession
    scored, attributions = (spark.read.parquet(f"{out_dir}/{part}") for part in ("predictions", "attributions"))
    shapley.shapley_summary(attributions).write.parquet(f"{out_dir}/summary")
    metrics.confusion_matrix(scored).write.parquet(f"{out_dir}/confusion")
    spark.createDataFrame(
        [(name, f, float(v)) for f, v in zip(manifest, importances)], "model string, feature string, importance double"
    ).write.parquet(f"{out_dir}/importance")
    cells = metrics.confusion_counts(scored).select("model", "n", "tn", "fp", "fn", "tp")
    return cells.join(metrics.compare_models(scored).drop("n"), "model")
