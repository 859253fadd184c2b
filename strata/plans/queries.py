"""Table-level jobs: each takes a session and the folder holding the tables.

Tables are Parquet files named ``<table>.parquet`` in that folder:
``recordings`` (id, features, class), ``model_scores`` (model, id, split,
label, score, prediction), ``model_catalog`` (saved models) and ``requests``
(request_id, sent_at, body). Every job returns a DataFrame; jobs that must
leave files behind write them to a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import sql
from strata.operators import calibration, metrics, monitoring, sampling, scoring
from strata.operators.correlation import correlated_pairs as _correlated
from strata.operators.correlation import pairwise_correlation as _pairwise
from strata.operators.correlation import symmetric_matrix
from strata.operators.entities import (
    entity_mean_long,
    entity_means,
    conflicting_ids,
    count_problems,
    recording_problems,
    split_by_reason,
    usable_recordings,
)
from strata.operators.selection import chi2_scores as _chi2
from strata.operators.selection import minmax_scale as _minmax
from strata.operators.selection import prune_correlated as _prune
from strata.plans import evaluation, release
from strata.plans.preprocess import clean_subjects, judged_subjects, select_features, selected_long, split_of
from strata.plans import training as _training
from strata.plans.preprocess import preprocess as _preprocess
from strata.session import fresh_dir, materialize
from strata.sources.catalog import check_manifest_columns as _check_manifest
from strata.sources.catalog import list_features as _list_features
from strata.sources.catalog import list_models as _list_models
from strata.sources.catalog import read_catalog, require_manifest_columns, update_catalog
from strata.sources.manifest import read_manifest_frame, write_manifest as _write_manifest
from strata.sources.recordings import (
    layout_of,
    read_recordings as _read_recordings,
    read_table,
    recordings_as_map,
    table_path,
)


def _recordings(spark: SparkSession, tables_dir: str):
    rec = _read_recordings(spark, table_path(tables_dir, "recordings"))
    return rec, layout_of(rec)


def _clean(spark: SparkSession, tables_dir: str):
    rec, lay = _recordings(spark, tables_dir)
    clean, quarantined = clean_subjects(rec, lay)
    return clean, quarantined, lay


def _scores(spark: SparkSession, tables_dir: str, split: str | None = "validation") -> DataFrame:
    return metrics.clean_scores(read_table(spark, tables_dir, "model_scores"), split)


def _catalog(spark: SparkSession, tables_dir: str, missing_ok: bool = False) -> DataFrame:
    return read_catalog(spark, table_path(tables_dir, "model_catalog"), missing_ok=missing_ok)


# Reading and checking recordings ---------------------------------------------------------


def read_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recording as id, a map of all feature names to doubles (NaN as NULL), class."""
    rec, lay = _recordings(spark, tables_dir)
    return recordings_as_map(rec, lay)


def validate_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problem rows per (id, reason); the flagged rows go to a quarantine table.

    Reasons: null_id, missing_value (a NULL or NaN feature) and label_conflict.
    The quarantine table holds every flagged row with its reason; the rows with
    no problem are passed on unchanged, as the view ``usable_recordings``.
    """
    rec, lay = _recordings(spark, tables_dir)
    conflicts = materialize(conflicting_ids(rec, lay), "label-conflicts")
    flagged = materialize(recording_problems(rec, lay, conflicts), "quarantine")
    usable_recordings(rec, lay, conflicts).createOrReplaceTempView("usable_recordings")
    return count_problems(flagged, lay)


# Profiling -------------------------------------------------------------------------------


def correlation_matrix(spark: SparkSession, tables_dir: str, n_columns: int = 20) -> DataFrame:
    """Pearson r of the first 20 numeric columns of the raw rows (id included), all 400 pairs."""
    rec, _ = _recordings(spark, tables_dir)
    numeric = [
        f.name for f in rec.schema.fields if f.dataType.typeName() in ("long", "integer", "double", "float", "short")
    ][:n_columns]
    pairs = _pairwise(rec, numeric, include_diagonal=True)
    return symmetric_matrix(pairs).select("feature_a", "feature_b", "r")


# Subject table and selection -------------------------------------------------------------


def entity_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of every feature and the label per subject, in long form."""
    rec, lay = _recordings(spark, tables_dir)
    return entity_mean_long(entity_means(rec, lay), lay)


def pairwise_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """r of every feature pair over subjects where both are present (all subjects)."""
    rec, lay = _recordings(spark, tables_dir)
    entities = materialize(entity_means(rec, lay))
    return _pairwise(entities, list(lay.features)).select("feature_a", "feature_b", "r")


def correlated_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    clean, _, lay = _clean(spark, tables_dir)
    pairs = _pairwise(clean, list(lay.features))
    return _correlated(pairs, threshold).select("feature_a", "feature_b", "r")


def prune_correlated(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    clean, _, lay = _clean(spark, tables_dir)
    return _prune(clean, lay, threshold=threshold).to_frame(spark)


def prune_correlated_absolute(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    clean, _, lay = _clean(spark, tables_dir)
    return _prune(clean, lay, threshold=threshold, absolute=True).to_frame(spark)


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature of the clean subjects scaled to [0, 1], in long form."""
    clean, _, lay = _clean(spark, tables_dir)
    scaled = _minmax(clean, lay)
    names = sql.names_array(lay.features)
    values = sql.array_of(sql.quote(c) for c in lay.features)
    return scaled.selectExpr(
        f"{sql.quote(lay.id_col)} AS id",
        f"inline(arrays_zip({names}, {values})) AS (feature, scaled)",
    )


def chi2_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, _, lay = _clean(spark, tables_dir)
    return _chi2(clean, lay).select("feature", F.col("pos").cast("int").alias("table_pos"), "score")


def select_k_best(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    pre = _preprocess(spark, table_path(tables_dir, "recordings"), k=k)
    return pre.selection.select("feature", "pos", "score")


def preprocess(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The whole preprocessing job; returns the selected subject table in long form."""
    out = fresh_dir(spark, "preprocess")
    pre = _preprocess(spark, table_path(tables_dir, "recordings"), out_dir=out, k=k)
    return selected_long(pre)


def preprocess_fit_on_train(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The manifest when pruning and selection are fitted on training subjects only."""
    out = fresh_dir(spark, "preprocess-train")
    _preprocess(spark, table_path(tables_dir, "recordings"), out_dir=out, k=k, fit_on="train")
    return read_manifest_frame(spark, f"{out}/manifest")


def write_manifest(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """Write the selected feature names as the manifest and read them back."""
    out = fresh_dir(spark, "manifest")
    pre = _preprocess(spark, table_path(tables_dir, "recordings"), k=k)
    _write_manifest(spark, pre.manifest, f"{out}/manifest")
    _write_manifest(spark, pre.manifest, f"{out}/manifest")
    return read_manifest_frame(spark, f"{out}/manifest")


# Splits and sampling ---------------------------------------------------------------------


def train_val_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seeded 80/20 holdout of the clean subjects; the split is saved for evaluation."""
    clean, _, lay = _clean(spark, tables_dir)
    out = fresh_dir(spark, "split")
    split_of(clean, lay).write.parquet(f"{out}/split")
    return spark.read.parquet(f"{out}/split").select(
        F.col(lay.id_col).alias("id"), "split", F.col(lay.label_col).cast("int").alias("class")
    )


def train_val_split_stratified(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, _, lay = _clean(spark, tables_dir)
    return split_of(clean, lay, stratify=True).select(
        F.col(lay.id_col).alias("id"), "split", F.col(lay.label_col).cast("int").alias("class")
    )


def _train_subjects(spark: SparkSession, tables_dir: str):
    clean, _, lay = _clean(spark, tables_dir)
    split = materialize(split_of(clean, lay))
    return split, lay


def oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    split, lay = _train_subjects(spark, tables_dir)
    train = split.where(F.col("split") == "train").select(lay.id_col, lay.label_col)
    return sampling.oversample(train, lay).select(
        F.col(lay.id_col).alias("id"), F.col(lay.label_col).cast("int").alias("class"), "draw"
    )


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    split, lay = _train_subjects(spark, tables_dir)
    train = split.where(F.col("split") == "train").select(lay.id_col, lay.label_col)
    return sampling.balanced_weights(train, lay).select(
        F.col(lay.id_col).alias("id"), F.col(lay.label_col).cast("int").alias("class"), "weight"
    )


def explain_sample(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    split, lay = _train_subjects(spark, tables_dir)
    validation = split.where(F.col("split") == "validation").select(lay.id_col, lay.label_col)
    return sampling.explain_sample(validation, lay, n=n).select(
        F.col(lay.id_col).alias("id"), F.col(lay.label_col).cast("int").alias("class")
    )


def stage_funnel(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """Rows, features and class balance after each preprocessing and sampling stage."""
    rec, lay = _recordings(spark, tables_dir)
    label = F.col(lay.label_col)
    entities = judged_subjects(rec, lay)
    clean, _ = split_by_reason(entities, lay)
    pruned, _, manifest = select_features(clean, lay, k=k)
    n_pruned, n_selected = len(pruned.features), len(manifest)
    split = materialize(split_of(clean, lay))
    train = split.where(F.col("split") == "train").select(lay.id_col, lay.label_col)
    oversampled = sampling.oversample(train, lay)

    def stage(name: str, df: DataFrame, n_features: int) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(label == 1).alias("n_positive"),
            F.count_if(label == 0).alias("n_negative"),
        ).select(
            F.lit(name).alias("stage"),
            F.col("n_rows").cast("long"),
            F.lit(n_features).cast("int").alias("n_features"),
            F.col("n_positive").cast("long"),
            F.col("n_negative").cast("long"),
        )

    d = len(lay.features)
    parts = [
        stage("raw", rec, d),
        stage("entities", entities, d),
        stage("clean", clean, d),
        stage("pruned", clean, n_pruned),
        stage("selected", clean, n_selected),
        stage("train", split.where(F.col("split") == "train"), n_selected),
        stage("validation", split.where(F.col("split") == "validation"), n_selected),
        stage("train_oversampled", oversampled, n_selected),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assemble_features(spark: SparkSession, tables_dir: str, model: str = "random_forest") -> DataFrame:
    """Each subject's means of a model's manifest features, in manifest order, as one array."""
    rec, lay = _recordings(spark, tables_dir)
    catalog = _catalog(spark, tables_dir)
    rows = catalog.where(F.col("model") == model).select("features").collect()
    if not rows:
        raise ValueError(f"model {model!r} is not in the catalog")
    manifest = list(rows[0]["features"])
    missing = [f for f in manifest if f not in rec.columns]
    if missing:
        raise ValueError(f"manifest features missing from recordings: {missing}")
    entities = entity_means(rec, lay)
    return entities.selectExpr(
        f"{sql.quote(lay.id_col)} AS id", f"{sql.array_of(sql.as_double(f) for f in manifest)} AS values"
    )


# Evaluation over fixed scores ------------------------------------------------------------


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_scores(spark, tables_dir))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.accuracy(_scores(spark, tables_dir))


def f1_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.f1_score(_scores(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_auc(_scores(spark, tables_dir)).select("model", metrics.round4(F.col("roc_auc")).alias("roc_auc"))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.classification_report(_scores(spark, tables_dir))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.compare_models(_scores(spark, tables_dir))


def train_validation_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.compare_models(_scores(spark, tables_dir, split=None), by=["model", "split"])


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.leaderboard(metrics.compare_models(_scores(spark, tables_dir)))


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.best_model(metrics.compare_models(_scores(spark, tables_dir)))


# Catalog ---------------------------------------------------------------------------------


def list_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _list_models(_catalog(spark, tables_dir, missing_ok=True))


def list_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _list_features(_catalog(spark, tables_dir))


def check_manifest_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec, _ = _recordings(spark, tables_dir)
    return _check_manifest(_catalog(spark, tables_dir), rec.columns)


def linear_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.linear_importance(_catalog(spark, tables_dir))


def _ranked_importance(imp: DataFrame, ascending: bool, k: int) -> DataFrame:
    order = F.col("importance").asc() if ascending else F.col("importance").desc()
    w = Window.partitionBy("model").orderBy(order, F.col("feature").asc())
    return imp.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_features(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return _ranked_importance(linear_feature_importance(spark, tables_dir), False, k)


def least_important_features(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return _ranked_importance(linear_feature_importance(spark, tables_dir), True, k)


# Scoring ---------------------------------------------------------------------------------


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "requests")
    return scoring.judge_requests(requests, _catalog(spark, tables_dir))


def _write_rejected(outcomes: DataFrame, out: str) -> None:
    outcomes.where(F.col("status") != 200).select(
        "request_id", "sent_at", "model", "status", "reason", "missing"
    ).write.parquet(f"{out}/rejected")


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and reason per distinct request; rejected requests go to a side table."""
    outcomes = materialize(scoring.request_outcomes(_validated(spark, tables_dir)))
    _write_rejected(outcomes, fresh_dir(spark, "requests-check"))
    return scoring.validation_outcomes(outcomes)


def request_rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.rejection_summary(scoring.request_outcomes(_validated(spark, tables_dir)))


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, route to the saved linear model, and return class, label and probabilities.

    Rejected requests and responses are written to tables in a fresh folder.
    """
    outcomes = materialize(scoring.request_outcomes(_validated(spark, tables_dir)))
    out = fresh_dir(spark, "scoring")
    _write_rejected(outcomes, out)
    scoring.responses(outcomes).write.parquet(f"{out}/responses")
    return spark.read.parquet(f"{out}/responses")


def release_boosted_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the boosted candidate as ``xgboost`` and answer the requests that were rejected for want of it."""
    run = fresh_dir(spark, "release")
    catalog, trees = _catalog(spark, tables_dir), read_table(spark, tables_dir, "model_trees")
    before = update_catalog(spark, catalog, f"{run}/catalog")
    manifest = before.where("model = 'random_forest'").select("features").first()[0]
    now = release.publish_boosted_model(spark, trees, "boosted_candidate", "xgboost", manifest, run)
    saved = trees.where("model = 'random_forest'").unionByName(
        spark.read.parquet(now.where("model = 'xgboost'").first()["path"] + "/trees"))
    return release.answer_waiting_requests(spark, read_table(spark, tables_dir, "requests"), before, now, saved, run)


def score_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec, lay = _recordings(spark, tables_dir)
    models = scoring.linear_models(_catalog(spark, tables_dir))
    return scoring.score_entities(entity_means(rec, lay), models, lay.id_col)


def predict_from_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    rec, lay = _recordings(spark, tables_dir)
    models = scoring.linear_models(_catalog(spark, tables_dir))
    margins = scoring.linear_margins(entity_means(rec, lay), models, lay.id_col)
    return scoring.predict_from_margin(margins)


def linear_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation metrics of each saved linear model on the held-out subjects."""
    clean, _, lay = _clean(spark, tables_dir)
    split = split_of(clean, lay).where(F.col("split") == "validation").select(lay.id_col, lay.label_col)
    models = scoring.linear_models(_catalog(spark, tables_dir))
    validation = clean.join(split.select(lay.id_col), lay.id_col, "left_semi")
    scored = scoring.score_entities(validation, models, lay.id_col).join(
        split.select(F.col(lay.id_col).alias("id"), F.col(lay.label_col).cast("int").alias("label")), "id"
    )
    rows = scored.select("model", "id", "label", F.col("probability").alias("score"), "prediction")
    return metrics.compare_models(rows)


# Training, prediction and explanation ------------------------------------------------------


def _validation_values(data) -> DataFrame:
    lay = data.pre.layout
    return data.validation.selectExpr(
        f"{sql.quote(lay.id_col)} AS id",
        f"{sql.array_of(sql.as_double(f) for f in data.pre.manifest)} AS values",
    )


def training_run(spark: SparkSession, tables_dir: str, which: str = "all") -> DataFrame:
    out = fresh_dir(spark, "training-run")
    return _training.training_run(spark, table_path(tables_dir, "recordings"), out, which)


def leak_free_training_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training job with features selected on training subjects only, and each model's validation metrics."""
    out = fresh_dir(spark, "training-run")
    return _training.training_run(spark, table_path(tables_dir, "recordings"), out, fit_on="train")


def evaluation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train all three models, then evaluate them from what the training run saved."""
    out = fresh_dir(spark, "evaluation-run")
    recordings = table_path(tables_dir, "recordings")
    _training.training_run(spark, recordings, out, "all")
    return _training.evaluation_run(spark, recordings, out)


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the training process generalises: selection and logistic fit repeated over five folds of subjects."""
    clean, _, lay = _clean(spark, tables_dir)
    return evaluation.cross_validate(clean, lay)


def evaluate_saved_model(spark: SparkSession, tables_dir: str, name: str = "random_forest") -> DataFrame:
    """Metrics, confusion counts, importances and attributions of one saved model on the held-out subjects."""
    clean, _, lay = _clean(spark, tables_dir)
    held_out = clean.join(split_of(clean, lay).where("split = 'validation'").select(lay.id_col), lay.id_col, "left_semi")
    return evaluation.evaluate_saved_model(
        materialize(held_out, "held-out"), lay, _catalog(spark, tables_dir), read_table(spark, tables_dir, "model_trees"),
        name, fresh_dir(spark, "evaluation"),
    )


def auc_difference_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the validation ROC-AUC of each two models differs by more than chance."""
    return monitoring.auc_difference_test(_scores(spark, tables_dir))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the values in accepted requests have moved from the training subjects', by model and feature."""
    values = scoring.request_values(_validated(spark, tables_dir))
    clean, _, lay = _clean(spark, tables_dir)
    train = split_of(clean, lay).where(F.col("split") == "train").select(lay.id_col)
    catalog = _catalog(spark, tables_dir)
    require_manifest_columns(catalog, list(lay.features))
    named = {f for row in catalog.select("features").collect() for f in row[0]}
    wanted = [f for f in lay.features if f in named]
    reference = clean.join(train, lay.id_col, "left_semi").select(lay.id_col, *[F.col(f"`{f}`").cast("double") for f in wanted])
    return monitoring.feature_drift(materialize(reference, "reference"), materialize(values, "values"), lay.id_col)


def calibration_table(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """How well each model's validation probabilities match the observed positive rate, per bin."""
    return metrics.calibration_table(_scores(spark, tables_dir), bins)


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each model's validation scores stand for, by mappings that are saved for scoring."""
    counts = materialize(calibration.count_scores(_scores(spark, tables_dir)), "score-counts")
    out = fresh_dir(spark, "calibrations")
    found = counts.withColumn("calibrated", F.lit(None).cast("double")).limit(0)
    for name in calibration.save_calibrations(counts, out):
        found = found.unionByName(calibration.calibrate(counts, out, name))
    return found
