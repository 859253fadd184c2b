"""Exact evaluation metrics over scored rows.

Input: one row per (model, subject) with the true ``label`` (0/1), a ``score``
(probability or margin of class 1) and a ``prediction`` (0/1). Metrics are
conditional sums of one grouped aggregate; ROC-AUC is exact (Mann-Whitney,
ties count half) and orders the scores with range-bucketed running totals, so
no model's scores are ever sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.ranking import rows_before

DEFAULT_CLASS_NAMES = {0: "Healthy", 1: "Disease"}


def clean_scores(model_scores: DataFrame, split: str | None = "validation") -> DataFrame:
    """Rows equal in (model, id) count once; unscored rows are left out.

    Rows equal in (model, id) are copies, so the filters run first and reach
    the scan; the deduplication then shuffles only the rows that are kept.
    """
    df = model_scores.where(F.col("score").isNotNull() & F.col("prediction").isNotNull())
    if split is not None:
        df = df.where(F.col("split") == split)
    return df.dropDuplicates(["model", "id"])


def round4(c):
    """Round to 4 places, halves away from zero."""
    return F.round(c, 4)


def confusion_counts(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group: its rows (``n``), and those in each cell of the confusion matrix."""
    by = list(by or ["model"])
    y, p = F.col("label"), F.col("prediction")
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def confusion_matrix(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Counts of (actual, predicted) for each group, zero-filled to all four cells."""
    by = list(by or ["model"])
    cells = F.array(
        *[F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted")) for a in (0, 1) for b in (0, 1)]
    )
    grid = scored.select(*by).distinct().select(*by, F.inline(cells))
    counts = scored.groupBy(*by, F.col("label").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return grid.join(counts, by + ["actual", "predicted"], "left").select(
        *by,
        F.col("actual").cast("int"),
        F.col("predicted").cast("int"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def accuracy_expr():
    return F.try_divide(F.col("tp") + F.col("tn"), F.col("n"))


def f1_expr():
    return F.coalesce(
        F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0)
    )


def roc_auc(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve per group; NULL unless both classes occur.

    AUC = sum over distinct scores s of pos(s) * (neg below s + neg(s) / 2), over
    P * N. Scores are first collapsed to distinct values, so a score shared by
    many rows becomes one row.
    """
    by = list(by or ["model"])
    per_score = scored.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    sizes = per_score.groupBy(*by).agg(F.count(F.lit(1)).alias("m"))
    largest = sizes.agg(F.max("m")).first()[0] or 0
    ranked = rows_before(
        per_score,
        bucket_key=F.col("score"),
        order=[F.col("score")],
        by=by,
        weight=F.col("neg"),
        name="neg_below",
        max_group_rows=largest,
    )
    return ranked.groupBy(*by).agg(
        F.when(
            (F.sum("pos") > 0) & (F.sum("neg") > 0),
            F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0))
            / (F.sum("pos").cast("double") * F.sum("neg").cast("double")),
        ).alias("roc_auc")
    )


def compare_models(scored: DataFrame, by: list[str] | None = None, rounded: bool = True) -> DataFrame:
    """One row per group: n, accuracy, positive-class F1 and ROC-AUC (4 places)."""
    by = list(by or ["model"])
    r = round4 if rounded else (lambda c: c)
    counts = confusion_counts(scored, by)
    metrics = counts.select(
        *by,
        F.col("n").cast("long"),
        r(accuracy_expr()).alias("accuracy"),
        r(f1_expr()).alias("f1"),
    )
    auc = roc_auc(scored, by).select(*by, r(F.col("roc_auc")).alias("roc_auc"))
    return metrics.join(auc, by, "left")


def accuracy(scored: DataFrame) -> DataFrame:
    return confusion_counts(scored, ["model"]).select("model", round4(accuracy_expr()).alias("accuracy"))


def f1_score(scored: DataFrame) -> DataFrame:
    return confusion_counts(scored, ["model"]).select("model", round4(f1_expr()).alias("f1"))


def classification_report(scored: DataFrame, class_names: dict[int, str] | None = None) -> DataFrame:
    """Per model: precision, recall, F1 and support per class, accuracy, macro and weighted rows."""
    names = class_names or DEFAULT_CLASS_NAMES
    c = confusion_counts(scored, ["model"])
    tp, tn, fp, fn, n = (F.col(k) for k in ("tp", "tn", "fp", "fn", "n"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(p, rc):
        return F.coalesce(F.try_divide(2 * p * rc, p + rc), F.lit(0.0))

    per = c.select(
        "model",
        "n",
        ratio(tn, tn + fn).alias("p0"),
        ratio(tn, tn + fp).alias("r0"),
        (tn + fp).alias("s0"),
        ratio(tp, tp + fp).alias("p1"),
        ratio(tp, tp + fn).alias("r1"),
        (tp + fn).alias("s1"),
        ratio(tp + tn, n).alias("acc"),
    ).withColumn("f0", f1(F.col("p0"), F.col("r0"))).withColumn("f1", f1(F.col("p1"), F.col("r1")))
    rows = F.array(
        F.struct(F.lit(names[0]).alias("class_name"), F.col("p0").alias("precision"), F.col("r0").alias("recall"), F.col("f0").alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit(names[1]).alias("class_name"), F.col("p1").alias("precision"), F.col("r1").alias("recall"), F.col("f1").alias("f1"), F.col("s1").alias("support")),
        F.struct(
            F.lit("accuracy").alias("class_name"),
            F.lit(None).cast("double").alias("precision"),
            F.lit(None).cast("double").alias("recall"),
            F.col("acc").alias("f1"),
            F.col("n").alias("support"),
        ),
        F.struct(
            F.lit("macro avg").alias("class_name"),
            ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
            ((F.col("r0") + F.col("r1")) / 2).alias("recall"),
            ((F.col("f0") + F.col("f1")) / 2).alias("f1"),
            F.col("n").alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("class_name"),
            ratio(F.col("p0") * F.col("s0") + F.col("p1") * F.col("s1"), F.col("n")).alias("precision"),
            ratio(F.col("r0") * F.col("s0") + F.col("r1") * F.col("s1"), F.col("n")).alias("recall"),
            ratio(F.col("f0") * F.col("s0") + F.col("f1") * F.col("s1"), F.col("n")).alias("f1"),
            F.col("n").alias("support"),
        ),
    )
    return per.select("model", F.inline(rows)).select(
        "model", "class_name", "precision", "recall", "f1", F.col("support").cast("long")
    )


def display_name(model):
    """``random_forest`` -> ``Random Forest``."""
    return F.initcap(F.regexp_replace(model, "_", " "))


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Rank models by rounded ROC-AUC (ties by name, NULL last), with display names.

    The metrics table has one row per model, so this window is over a few rows.
    """
    order = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model").asc())
    ranked = metrics.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select(
        "model",
        display_name(F.col("model")).alias("display_name"),
        "rank",
        "accuracy",
        "f1",
        "roc_auc",
        (F.col("rank") == 1).alias("is_best"),
    )


def best_model(metrics: DataFrame) -> DataFrame:
    """The model ranked first by rounded ROC-AUC; no row if no model has one."""
    board = leaderboard(metrics)
    return board.where((F.col("rank") == 1) & F.col("roc_auc").isNotNull()).select(
        "model", "accuracy", "f1", "roc_auc"
    )


def calibration_table(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Per model and probability bin: rows, mean predicted probability, observed positive rate.

    Scores are class-1 probabilities; bin b holds scores in [b / bins, (b + 1) / bins),
    the last bin including 1. A score outside 0 to 1 counts in the bin nearest to it.
    """
    b = F.greatest(F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)), F.lit(0)).cast("int")
    return scored.groupBy("model", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("positive_rate"),
    ).select(
        "model",
        "bin",
        (F.col("bin") / bins).alias("lower"),
        ((F.col("bin") + 1) / bins).alias("upper"),
        "n",
        "mean_score",
        "positive_rate",
    )
