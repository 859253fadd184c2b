"""Reproducible holdout splits, oversampling, class weights and the explanation sample.

Membership is decided by md5 digests of the seed and the id, so a split is the
same in any engine and for any partitioning. The split finds the digest at which
it cuts by counting, and oversampling numbers its pool with the running counts
in ``strata.functions.ranking``; no step sorts a whole table in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.ranking import hex_prefix_number, md5_key, rows_before, smallest_digests_end
from strata.sources.recordings import Layout


def _class_counts(df: DataFrame, label_col: str) -> dict[int, int]:
    return {int(r[0]): int(r[1]) for r in df.groupBy(label_col).count().collect()}


def train_val_split(
    entities: DataFrame,
    layout: Layout,
    test_size: float = 0.2,
    seed: int = 10,
    stratify: bool = False,
) -> DataFrame:
    """Mark each subject ``train`` or ``validation``.

    Validation holds the ceil(test_size * n) subjects with the smallest md5 hex
    digest of ``'<seed>:<id>'``, ties by id; with ``stratify`` the same cut is
    made within each class. Adds the column ``split`` to every input row.
    """
    idc = F.col(f"`{layout.id_col}`")
    digest, size = md5_key(f"{seed}:", idc), Decimal(str(test_size))
    if stratify:
        label = F.col(f"`{layout.label_col}`")
        groups = {c: (label == c, n) for c, n in _class_counts(entities, layout.label_col).items()}
    else:
        groups = {None: (F.lit(True), entities.count())}
    held_out = F.lit(False)
    for own, n in groups.values():
        k = int((n * size).to_integral_value(rounding="ROUND_CEILING"))
        last = smallest_digests_end(entities.where(own), digest, idc, k)
        if last is not None:
            within = (digest < last[0]) | ((digest == last[0]) & (idc <= last[1]))
            held_out = held_out | (own & within)
    return entities.withColumn(
        "split", F.when(held_out, F.lit("validation")).otherwise(F.lit("train"))
    )


def oversample(train: DataFrame, layout: Layout, seed: int = 0, ratio: float = 1.0) -> DataFrame:
    """Redraw minority subjects with replacement until the classes are balanced.

    The m minority subjects are indexed 0..m-1 by ascending id; draw j takes
    the subject at index (first 15 hex digits of md5('<seed>:<j>')) mod m. The
    result holds every input row once with ``draw`` NULL, plus one row per draw
    with ``draw = j``. Balanced input comes out unchanged; one class is an error.
    """
    counts = _class_counts(train, layout.label_col)
    if len(counts) < 2:
        raise ValueError(f"oversampling needs two classes, found {sorted(counts)}")
    (minority, m), (_, majority) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    deficit = int(majority * ratio) - m
    originals = train.withColumn("draw", F.lit(None).cast("int"))
    if deficit <= 0:
        return originals
    idc = F.col(f"`{layout.id_col}`")
    pool = rows_before(
        train.where(F.col(layout.label_col) == minority),
        bucket_key=idc,
        order=[idc],
        name="_pool_index",
        max_group_rows=m,
    )
    spark = train.sparkSession
    draws = spark.range(deficit).select(
        F.col("id").cast("int").alias("draw"),
        F.pmod(hex_prefix_number(md5_key(f"{seed}:", F.col("id"))), F.lit(m)).alias("_pool_index"),
    )
    drawn = pool.join(draws, "_pool_index").drop("_pool_index")
    return originals.unionByName(drawn)


def balanced_weights(train: DataFrame, layout: Layout, weight_col: str = "weight") -> DataFrame:
    """Row weight n / (2 n_c) for each subject, so each class weighs n / 2 in total."""
    counts = _class_counts(train, layout.label_col)
    if len(counts) < 2:
        raise ValueError(f"class weights need two classes, found {sorted(counts)}")
    n = sum(counts.values())
    k = len(counts)
    w = F.lit(None).cast("double")
    for c, n_c in counts.items():
        w = F.when(F.col(layout.label_col) == c, F.lit(n / (k * n_c))).otherwise(w)
    return train.withColumn(weight_col, w)


def explain_sample(validation: DataFrame, layout: Layout, n: int = 50, seed: int = 0) -> DataFrame:
    """Up to ``n`` subjects with the smallest md5 of ``'<seed>:<id>'``, ties by id.

    A top-n: each task keeps its n best and only those are merged.
    """
    idc = F.col(f"`{layout.id_col}`")
    return (
        validation.withColumn("_sample_digest", md5_key(f"{seed}:", idc))
        .orderBy("_sample_digest", idc)
        .limit(n)
        .drop("_sample_digest")
    )
