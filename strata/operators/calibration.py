"""Turning the scores of a model into probabilities that match the observed rate of class 1."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_scores(scored: DataFrame) -> DataFrame:
    """Per model and distinct score: its rows (``n``) and those of class 1 (``n_positive``)."""
    return scored.groupBy("model", "score").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_positive")
    )


def mapping_path(out: str, model: str) -> str:
    return f"{out.rstrip('/')}/{quote(model, safe='')}"


def save_calibrations(counts: DataFrame, out: str) -> list[str]:
    """Fit the non-decreasing mapping closest to the labels for each model and save it under ``out``.

    Closest is by squared distance over all rows. The fit pools neighbouring scores in
    ranges, each in a task of its own, before it joins the pools; a mapping holds two
    points per pool. Returns the names of the models.
    """
    names = [row[0] for row in counts.select("model").distinct().orderBy("model").collect()]
    points = counts.withColumn("rate", F.col("n_positive") / F.col("n")).withColumn("weight", F.col("n").cast("double"))
    fit = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight")
    for name in names:
        fit.fit(points.where(F.col("model") == name)).save(mapping_path(out, name))
    return names


def calibrate(scores: DataFrame, out: str, model: str) -> DataFrame:
    """The rows of one model with ``calibrated``, the probability of class 1 by its saved mapping.

    Scores between two that the mapping was learned from get a value between theirs, and
    those beyond its ends that of the nearest end.
    """
    mapping = IsotonicRegressionModel.load(mapping_path(out, model))
    return mapping.setFeaturesCol("score").setPredictionCol("calibrated").transform(scores.where(F.col("model") == model))
