"""The training and evaluation jobs.

Training: preprocess (quarantine, manifest), profile the raw recordings, save
the split, oversample the training subjects, fit the requested models on the
same cached rows, save each model under its name with its manifest, and write
the catalog. Evaluation reads only what training saved (manifests, split,
models); nothing is refitted.

Layout of a run folder::

    preprocess/{quarantine,manifest,selected}   profile/   split/
    models/<name>/<save>/ (the PipelineModel, plus manifest/)   catalog/version=<time>/
    evaluation/{metrics,confusion,importance,attributions,summary,leaderboard,best}
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions import sql
from strata.operators import metrics, models, profile, sampling, shapley
from strata.operators.entities import entity_means, split_clean
from strata.operators.scoring import score_linear_requests, score_requests_with_model, validate_requests
from strata.operators.trees import saved_nodes
from strata.plans.preprocess import Preprocessed, preprocess, split_of
from strata.session import fresh_name, materialize, small_batches
from strata.sources.catalog import CATALOG_SCHEMA, read_catalog, require_manifest_columns, update_catalog
from strata.sources.manifest import read_manifest, write_manifest
from strata.sources.recordings import Layout, layout_of, read_recordings


@dataclass
class TrainingData:
    pre: Preprocessed
    split: DataFrame  # id, class, split
    train: DataFrame  # oversampled training rows: manifest features, _label, _weight
    validation: DataFrame  # id, manifest features, class for validation subjects
    n_train_rows: int
    n_validation_rows: int


def fitting_rows(
    clean: DataFrame, keys: DataFrame, layout: Layout, manifest: list[str], oversample: bool = True
) -> DataFrame:
    """The rows that models are fitted on: the subjects in ``keys``, by default balanced by redrawing the rarer class."""
    rows = sampling.oversample(keys, layout) if oversample else keys
    features = clean.select(sql.quote(layout.id_col), *[sql.quote(f) for f in manifest])
    joined = rows.select(layout.id_col, layout.label_col).join(features, layout.id_col)
    return models.training_frame(joined, manifest, layout.label_col)


def training_data(
    spark: SparkSession,
    recordings_path: str,
    out_dir: str | None = None,
    k: int = 30,
    test_size: float = 0.2,
    oversample: bool = True,
    fit_on: str = "all",
    schema: StructType | None = None,
) -> TrainingData:
    """Preprocessed subjects, the split, and the rows models are fitted on.

    With ``fit_on="train"`` the features are selected on training subjects only.
    """
    pre = preprocess(
        spark, recordings_path, out_dir=f"{out_dir}/preprocess" if out_dir else None, k=k, fit_on=fit_on,
        test_size=test_size, schema=schema,
    )
    lay = pre.layout
    split = pre.split if pre.split is not None else materialize(split_of(pre.clean, lay, test_size=test_size))
    keys = split.where(F.col("split") == "train").select(lay.id_col, lay.label_col)
    train = fitting_rows(pre.clean, keys, lay, pre.manifest, oversample).persist(StorageLevel.MEMORY_AND_DISK)
    validation = pre.clean.join(
        split.where(F.col("split") == "validation").select(lay.id_col), lay.id_col, "left_semi"
    ).select(sql.quote(lay.id_col), *[sql.quote(f) for f in pre.manifest], sql.quote(lay.label_col))
    n_train = train.count()
    n_val = split.where(F.col("split") == "validation").count()
    return TrainingData(pre, split, train, validation, n_train, n_val)


def save_run_models(
    spark: SparkSession,
    fitted: dict,
    manifest: list[str],
    out_dir: str,
    params: dict[str, dict],
) -> DataFrame:
    """Save each model under its name with its manifest, then switch the catalog to them; returns the catalog.

    Each save has a folder of its own, so the models of the catalog before stay whole until the switch, and after it.
    """
    rows = []
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for name, model in fitted.items():
        path = models.save_model(model, f"{out_dir}/models/{name}", fresh_name("saved"))
        write_manifest(spark, manifest, f"{path}/manifest")
        rows.append(models.catalog_row(name, model, path, manifest, params[name], now))
    return update_catalog(spark, spark.createDataFrame(rows, CATALOG_SCHEMA), f"{out_dir}/catalog")


def training_run(
    spark: SparkSession,
    recordings_path: str,
    out_dir: str,
    which: str = "all",
    k: int = 30,
    test_size: float = 0.2,
    seed: int = 42,
    rounds: int = 100,
    trees: int = 100,
    fit_on: str = "all",
    schema: StructType | None = None,
) -> DataFrame:
    """Run the whole training job; one row per saved model with the row counts.

    With ``fit_on="train"`` validation subjects have no part in selecting the
    features, and the rows also hold accuracy, f1 and roc_auc on them.
    """
    data = training_data(spark, recordings_path, out_dir, k=k, test_size=test_size, fit_on=fit_on, schema=schema)
    profile.profile_table(
        read_recordings(spark, recordings_path, schema=schema)
    ).write.mode("overwrite").parquet(f"{out_dir}/profile")
    data.split.write.mode("overwrite").parquet(f"{out_dir}/split")
    fitted = models.fit_models(data.train, data.pre.manifest, which, seed=seed, rounds=rounds, trees=trees)
    params = {n: models.hyper_parameters(n, seed, rounds, trees) for n in fitted}
    catalog = save_run_models(spark, fitted, data.pre.manifest, out_dir, params)
    names = list(fitted)
    saved = catalog.where(F.col("model").isin(names)).select(
        "model",
        "kind",
        F.size("features").cast("int").alias("n_features"),
        F.lit(data.n_train_rows).cast("long").alias("n_train_rows"),
        F.lit(data.n_validation_rows).cast("long").alias("n_validation_rows"),
    )
    data.train.unpersist()
    if fit_on != "train":
        return saved
    lay = data.pre.layout
    labels = data.validation.select(
        F.col(f"`{lay.id_col}`").alias("id"), F.col(f"`{lay.label_col}`").cast("int").alias("label")
    )
    parts = [models.predict(model, data.validation, lay.id_col, name) for name, model in fitted.items()]
    scored = functools.reduce(DataFrame.unionByName, parts).join(labels, "id").select(
        "model", "id", "label", F.col("probability_1").alias("score"), "prediction"
    )
    return saved.join(metrics.compare_models(materialize(scored)).drop("n"), "model")


def _values(df: DataFrame, id_col: str, features: list[str]) -> DataFrame:
    return df.selectExpr(
        f"{sql.quote(id_col)} AS id", f"{sql.array_of(sql.as_double(f) for f in features)} AS values"
    )


def evaluation_run(
    spark: SparkSession,
    recordings_path: str,
    run_dir: str,
    explain_rows: int = 50,
    n_samples: int = 100,
    schema: StructType | None = None,
) -> DataFrame:
    """Evaluate every saved model of a training run on its saved validation split.

    Writes confusion matrices, importances, attributions and their summary, the
    leaderboard and the best model under ``<run_dir>/evaluation``; returns one
    metrics row per model (accuracy, f1, roc_auc).
    """
    out = f"{run_dir}/evaluation"
    catalog = read_catalog(spark, f"{run_dir}/catalog")
    entries = catalog.select("model", "kind", "path").collect()
    if not entries:
        raise ValueError(f"no saved models in {run_dir}/catalog")
    recordings = read_recordings(spark, recordings_path, schema=schema)
    require_manifest_columns(catalog, recordings.columns)
    lay = layout_of(recordings)
    clean, _ = split_clean(entity_means(recordings, lay), lay)
    split = spark.read.parquet(f"{run_dir}/split")
    held_out = split.where(F.col("split") == "validation").select(lay.id_col)
    with small_batches(spark):
        validation = materialize(clean.join(held_out, lay.id_col, "left_semi"))
    scored_parts, importance_rows, attributions = [], [], []
    for entry in entries:
        name, path = entry["model"], entry["path"]
        manifest = read_manifest(spark, f"{path}/manifest")
        missing = [f for f in manifest if f not in recordings.columns]
        if missing:
            raise ValueError(f"model {name}: manifest features missing from recordings: {missing}")
        model = models.load_model(spark, path)
        pred = models.predict(model, validation, lay.id_col, name)
        scored_parts.append(
            pred.join(validation.select(F.col(lay.id_col).alias("id"), F.col(lay.label_col).cast("int").alias("label")), "id")
            .select("model", "id", "label", F.col("probability_1").alias("score"), "prediction")
        )
        imp = models.importances(model, manifest)
        if imp is not None:
            importance_rows += [(name, f, v) for f, v in imp]
        rows = _values(validation, lay.id_col, manifest)
        sample = sampling.explain_sample(validation, lay, n=explain_rows)
        sample_rows = _values(sample, lay.id_col, manifest)
        background = [r["values"] for r in sample_rows.collect()]
        if entry["kind"] == "random_forest":
            clf = models.classifier(model)
            forest_dir = f"{out}/forests/{name}"
            clf.write().overwrite().save(forest_dir)
            attributions.append(shapley.tree_shapley(rows, saved_nodes(spark, forest_dir), manifest, name))
        elif len(background) > 0 and len(manifest) >= 2:
            attributions.append(
                shapley.kernel_shapley(model, name, sample_rows, background, manifest, n_samples)
            )
    scored = scored_parts[0]
    for p in scored_parts[1:]:
        scored = scored.unionByName(p)
    scored = materialize(scored)
    result = metrics.compare_models(scored)
    metrics.confusion_matrix(scored).write.mode("overwrite").parquet(f"{out}/confusion")
    spark.createDataFrame(importance_rows, "model string, feature string, importance double").write.mode(
        "overwrite"
    ).parquet(f"{out}/importance")
    if attributions:
        attr = attributions[0]
        for a in attributions[1:]:
            attr = attr.unionByName(a)
        attr.write.mode("overwrite").parquet(f"{out}/attributions")
        shapley.shapley_summary(spark.read.parquet(f"{out}/attributions")).write.mode("overwrite").parquet(
            f"{out}/summary"
        )
    result = materialize(result)
    result.write.mode("overwrite").parquet(f"{out}/metrics")
    metrics.leaderboard(result).write.mode("overwrite").parquet(f"{out}/leaderboard")
    metrics.best_model(result).write.mode("overwrite").parquet(f"{out}/best")
    return result.select("model", "accuracy", "f1", "roc_auc")


def serve_run(spark: SparkSession, requests_path: str, run_dir: str) -> DataFrame:
    """Validate and score a table of requests with every model a training run saved.

    Logistic models score from their stored coefficients; the others are loaded
    once from their saved path and score through ``transform``. Rejected
    requests go to ``<run_dir>/serving/rejected`` and responses to
    ``<run_dir>/serving/responses``.
    """
    catalog = read_catalog(spark, f"{run_dir}/catalog")
    validated = materialize(validate_requests(spark.read.parquet(requests_path), catalog), "validated")
    out = f"{run_dir}/serving"
    validated.where(F.col("status") != 200).select(
        "request_id", "sent_at", "model", "status", "reason", "missing"
    ).write.mode("overwrite").parquet(f"{out}/rejected")
    responses = score_linear_requests(validated)
    for entry in catalog.where(F.col("coefficients").isNull()).select("model", "path").collect():
        model = models.load_model(spark, entry["path"])
        manifest = read_manifest(spark, f"{entry['path']}/manifest")
        responses = responses.unionByName(
            score_requests_with_model(validated, entry["model"], model, manifest)
        )
    responses.write.mode("overwrite").parquet(f"{out}/responses")
    return spark.read.parquet(f"{out}/responses")
