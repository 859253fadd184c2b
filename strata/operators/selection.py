"""Feature selection: correlation pruning, min-max scaling, chi-squared scores, top k.

Per-feature statistics are computed in one aggregate over the subject table;
only results sized by the feature count (d statistics, at most d^2 / 2
correlated pairs) ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import sql
from strata.operators.correlation import correlated_pairs, pairwise_correlation
from strata.session import small_batches
from strata.sources.recordings import Layout


@dataclass(frozen=True)
class Pruned:
    """Surviving features in output order (reverse table order), with table positions."""

    features: tuple[str, ...]
    table_pos: tuple[int, ...]

    def to_frame(self, spark) -> DataFrame:
        rows = [(f, p, i) for i, (f, p) in enumerate(zip(self.features, self.table_pos))]
        return spark.createDataFrame(rows, "feature string, table_pos int, out_pos int")


def greedy_keep(d: int, edges: list[tuple[int, int]]) -> list[int]:
    """Walk positions 0..d-1 in order; keep one unless an earlier kept one shares an edge.

    A dropped position drops nothing. ``edges`` are (a, b) pairs with a < b.
    """
    earlier: dict[int, list[int]] = {}
    for a, b in edges:
        earlier.setdefault(b, []).append(a)
    kept: set[int] = set()
    order: list[int] = []
    for j in range(d):
        if not any(a in kept for a in earlier.get(j, ())):
            kept.add(j)
            order.append(j)
    return order


def prune_correlated(
    entities: DataFrame,
    layout: Layout,
    threshold: float = 0.7,
    absolute: bool = False,
    features: list[str] | None = None,
) -> Pruned:
    """Drop every feature whose r with an earlier kept feature is above the threshold.

    The comparison is signed and strict by default (r = -1 keeps both); with
    ``absolute`` it is on |r|. Undefined r never counts. Survivors are returned
    in reverse table order, the order the manifest keeps.
    """
    features = list(features or layout.features)
    pairs = pairwise_correlation(entities, features)
    with small_batches(entities.sparkSession):
        found = correlated_pairs(pairs, threshold, absolute).select("a", "b").collect()
    edges = [(int(r["a"]), int(r["b"])) for r in found]
    kept = greedy_keep(len(features), edges)[::-1]
    return Pruned(tuple(features[i] for i in kept), tuple(kept))


def _class_stats(entities: DataFrame, label_col: str, features: list[str]) -> DataFrame:
    """Per (feature, class): count, sum, min and max, from one grouped aggregate."""
    long = sql.melt(entities, features, keep=[label_col])
    return sql.group_by(
        long,
        [f"{sql.quote(label_col)} AS _label", "pos", "feature"],
        ["count(value) AS _n", "sum(value) AS s", "min(value) AS lo", "max(value) AS hi"],
    )


def chi2_scores(entities: DataFrame, layout: Layout, features: list[str] | None = None) -> DataFrame:
    """Chi-squared score of each feature against the label, on min-max scaled values.

    With s = (x - min) / (max - min), O_c the sum of s in class c and
    E_c = (n_c / n) * sum of s, score = sum over c of (O_c - E_c)^2 / E_c. A
    constant feature scores NULL. Columns: feature, pos (position in
    ``features``), score.
    """
    features = list(features or layout.features)
    stats = _class_stats(entities, layout.label_col, features)
    per_feature = Window.partitionBy("pos")
    span = F.col("hi_all") - F.col("lo_all")
    scored = (
        stats.withColumn("n_all", F.sum("_n").over(per_feature))
        .withColumn("s_all", F.sum("s").over(per_feature))
        .withColumn("lo_all", F.min("lo").over(per_feature))
        .withColumn("hi_all", F.max("hi").over(per_feature))
        .withColumn("observed", F.try_divide(F.col("s") - F.col("_n") * F.col("lo_all"), span))
        .withColumn(
            "expected",
            F.try_divide(
                F.col("_n") / F.col("n_all") * (F.col("s_all") - F.col("n_all") * F.col("lo_all")),
                span,
            ),
        )
    )
    return scored.groupBy("pos", "feature").agg(
        F.when(
            F.max(span) > 0,
            F.sum(F.try_divide((F.col("observed") - F.col("expected")) ** 2, F.col("expected"))),
        ).alias("score")
    )


def feature_min_max(entities: DataFrame, features: list[str]) -> list[tuple[float, float]]:
    """(min, max) of each feature, in order (d pairs reach the driver)."""
    long = sql.melt(entities, features)
    rows = sql.group_by(long, ["pos"], ["min(value) AS lo", "max(value) AS hi"]).collect()
    by_pos = {int(r["pos"]): (r["lo"], r["hi"]) for r in rows}
    return [by_pos.get(i, (None, None)) for i in range(len(features))]


def minmax_scale(entities: DataFrame, layout: Layout, features: list[str] | None = None) -> DataFrame:
    """Each feature scaled to [0, 1] by its min and max; a constant feature scales to 0.

    Returns the wide table: id, the scaled features, label.
    """
    features = list(features or layout.features)
    ranges = feature_min_max(entities, features)
    cols = []
    for c, (lo, hi) in zip(features, ranges):
        x = sql.as_double(c)
        if lo is None or hi is None or hi == lo:
            cols.append(f"CASE WHEN {x} IS NOT NULL THEN 0.0D END AS {sql.quote(c)}")
        else:
            cols.append(f"({x} - CAST({lo!r} AS DOUBLE)) / CAST({hi - lo!r} AS DOUBLE) AS {sql.quote(c)}")
    return entities.selectExpr(sql.quote(layout.id_col), *cols, sql.quote(layout.label_col))


def select_k_best(
    entities: DataFrame, layout: Layout, candidates: list[str], k: int = 30
) -> DataFrame:
    """The k candidates with the highest chi-squared score, kept in candidate order.

    Scores equal to 12 significant digits tie, and a tie favours the candidate
    later in the list; NULL scores rank last; all are kept if there are fewer
    than k. Columns: feature, pos (0-based position among the kept, in
    candidate order), score, candidate_pos.
    """
    scores = chi2_scores(entities, layout, candidates)
    tie_key = F.when(
        F.col("score").isNotNull(), F.format_string("%.11e", F.col("score")).cast("double")
    )
    best = (
        scores.withColumn("_tie", tie_key)
        .orderBy(F.col("_tie").desc_nulls_last(), F.col("pos").desc())
        .limit(k)
        .withColumnRenamed("pos", "candidate_pos")
    )
    in_order = Window.orderBy("candidate_pos")
    return best.select(
        "feature",
        (F.row_number().over(in_order) - 1).cast("int").alias("pos"),
        "score",
        "candidate_pos",
    )
