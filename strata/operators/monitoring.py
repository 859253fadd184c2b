"""Judging models after they are fitted: are they really different, and is their input still the same?"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.ranking import rows_before
from strata.session import materialize


def auc_difference_test(scored: DataFrame) -> DataFrame:
    """Whether two models' areas under the ROC curve differ by more than chance, for each pair.

    ``scored`` has model, id, label and score, one row per model and id. A pair
    is compared on the subjects that both scored under the same label. Each
    subject's share of the other class that the model orders rightly (ties
    count half) gives the area as a mean, and the variance of their differences
    its standard error. Columns: model_a, model_b, n_positive, n_negative,
    auc_a, auc_b, difference, std_error, p_value (two-sided, normal).
    """
    a, b = scored.alias("a"), scored.alias("b")
    both = a.join(b, ["id", "label"]).where("a.model < b.model").select(
        F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"), "id", "label",
        F.array("a.score", "b.score").alias("scores"),
    )
    pair = ["model_a", "model_b"]
    sides = materialize(both.select(*pair, "id", "label", F.posexplode("scores").alias("side", "score")), "pairs")
    per_score = sides.groupBy(*pair, "side", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    ranked = per_score
    for name in ("pos", "neg"):
        ranked = materialize(
            rows_before(ranked, F.col("score"), [F.col("score")], by=[*pair, "side"], weight=F.col(name), name=f"{name}_below"),
            "ranked",
        )
    sizes = ranked.where("side = 0").groupBy(*pair).agg(F.sum("pos").alias("n_positive"), F.sum("neg").alias("n_negative"))
    placed = sides.join(ranked, [*pair, "side", "score"]).join(F.broadcast(sizes), pair).withColumn(
        "share",
        F.when(F.col("label") == 1, F.try_divide(F.col("neg_below") + F.col("neg") / 2, "n_negative"))
        .otherwise(F.try_divide(F.col("n_positive") - F.col("pos_below") - F.col("pos") / 2, "n_positive")),
    )
    subjects = placed.groupBy(*pair, "n_positive", "n_negative", "id", "label").agg(
        *[F.max(F.when(F.col("side") == i, F.col("share"))).alias(f"share_{name}") for i, name in enumerate("ab")]
    )
    positive, gap = F.col("label") == 1, F.col("share_a") - F.col("share_b")
    result = subjects.groupBy(*pair, "n_positive", "n_negative").agg(
        F.avg(F.when(positive, F.col("share_a"))).alias("auc_a"),
        F.avg(F.when(positive, F.col("share_b"))).alias("auc_b"),
        F.sqrt(
            F.try_divide(F.var_samp(F.when(positive, gap)), "n_positive")
            + F.try_divide(F.var_samp(F.when(~positive, gap)), "n_negative")
        ).alias("std_error"),
    ).withColumn("difference", F.col("auc_a") - F.col("auc_b"))
    few = F.least("n_positive", "n_negative") < 2
    z = F.abs(F.try_divide("difference", "std_error"))
    return result.withColumn("std_error", F.when(~few, F.col("std_error"))).select(
        *pair, "n_positive", "n_negative", "auc_a", "auc_b", "difference", "std_error",
        F.round(_two_sided(z), 6).alias("p_value"),
    )


@F.pandas_udf(T.DoubleType())
def _two_sided(z: pd.Series) -> pd.Series:
    return z.map(lambda x: None if pd.isna(x) else math.erfc(x / math.sqrt(2))).astype("Float64")


def feature_drift(reference: DataFrame, values: DataFrame, id_col: str = "id", bins: int = 10) -> DataFrame:
    """How far the values that models receive have moved from those they were trained on.

    ``reference`` has an id and the features as columns, none missing;
    ``values`` has model, feature and value, one row per request and feature.
    The reference is cut into ``bins`` parts of equal size. psi, the population
    stability index, compares the shares of both that fall into each part, half
    a row being added to every count. Columns: model, feature, n_requests,
    n_outside (values beyond the reference's range) and psi.
    """
    features = [c for c in reference.columns if c != id_col]
    n = reference.count()
    long = materialize(reference.unpivot([id_col], features, "feature", "value"), "reference")
    ordered = rows_before(long, F.col("value"), [F.col("value"), F.col(id_col)], by=["feature"], name="before", max_group_rows=n)
    places = [-(-k * n // bins) for k in range(1, bins)]
    at = F.sum(F.array_size(F.filter(F.array(*map(F.lit, places)), lambda p: p == F.col("before") + 1)))
    cuts = ordered.groupBy("feature", "value").agg(at.alias("times")).groupBy("feature").agg(
        F.min("value").alias("low"), F.max("value").alias("high"),
        F.flatten(F.collect_list(F.when(F.col("times") > 0, F.array_repeat("value", F.col("times").cast("int"))))).alias("cuts"),
    )
    # a row for each feature
    cuts = F.broadcast(materialize(cuts, "cuts"))
    place = F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("bin")
    part = long.join(cuts, "feature").groupBy("feature", place).agg(F.count("*").alias("r"))
    got = values.join(cuts, "feature").groupBy("model", "feature", place).agg(
        F.count("*").alias("q"), F.count_if((F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))).alias("outside")
    )
    got = materialize(got, "received")
    totals = got.groupBy("model", "feature").agg(F.sum("q").alias("n_requests"), F.sum("outside").alias("n_outside"))
    grid = totals.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    counts = grid.join(got.select("model", "feature", "bin", "q"), ["model", "feature", "bin"], "left").join(
        part, ["feature", "bin"], "left"
    )
    expected = (F.coalesce("r", F.lit(0)) + 0.5) / (n + bins / 2)
    received = (F.coalesce("q", F.lit(0)) + 0.5) / (F.col("n_requests") + bins / 2)
    return counts.groupBy("model", "feature", "n_requests", "n_outside").agg(
        F.sum((received - expected) * F.ln(received / expected)).alias("psi")
    )
