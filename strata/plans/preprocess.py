"""The preprocessing job: recordings in, a clean subject table and a manifest out.

Steps: read the recordings with a declared schema; average them per subject;
quarantine subjects with conflicting labels or features still NULL after
averaging; write the subject table once to the shared checkpoint folder;
prune correlated features; keep the k best by chi-squared score; write the
ordered manifest and the selected subject table.

With ``fit_on="train"`` pruning and selection see only the training subjects
of the saved split, so no validation label reaches the manifest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions import sql
from strata.operators.entities import entity_means, split_by_reason, with_reason
from strata.operators.sampling import train_val_split
from strata.operators.selection import Pruned, prune_correlated, select_k_best
from strata.session import materialize, small_batches
from strata.sources.manifest import write_manifest
from strata.sources.recordings import Layout, layout_of, read_recordings


@dataclass
class Preprocessed:
    layout: Layout
    clean: DataFrame  # wide clean subject table, read from a written one
    quarantined: DataFrame
    pruned: Pruned
    selection: DataFrame  # feature, pos, score, candidate_pos
    manifest: list[str]
    split: DataFrame | None = None  # id, class, split when fitted on train


def judged_subjects(recordings: DataFrame, layout: Layout) -> DataFrame:
    """Every subject's means and why it is unusable (``_reason``), written once, as averaging is the longest step."""
    with small_batches(recordings.sparkSession):
        return materialize(with_reason(entity_means(recordings, layout), layout))


def clean_subjects(recordings: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """The clean and the quarantined subjects, both read from one written table."""
    return split_by_reason(judged_subjects(recordings, layout), layout)


def split_of(clean: DataFrame, layout: Layout, test_size: float = 0.2, seed: int = 10,
             stratify: bool = False) -> DataFrame:
    """id, class and split of each clean subject."""
    keys = clean.select(sql.quote(layout.id_col), sql.quote(layout.label_col))
    return train_val_split(keys, layout, test_size=test_size, seed=seed, stratify=stratify)


def select_features(
    clean: DataFrame, layout: Layout, k: int = 30, threshold: float = 0.7, absolute: bool = False
) -> tuple[Pruned, DataFrame, list[str]]:
    pruned = prune_correlated(clean, layout, threshold=threshold, absolute=absolute)
    selection = select_k_best(clean, layout, list(pruned.features), k=k)
    manifest = [r["feature"] for r in selection.orderBy("pos").select("feature").collect()]
    return pruned, selection, manifest


def preprocess(
    spark: SparkSession,
    recordings_path: str,
    out_dir: str | None = None,
    k: int = 30,
    threshold: float = 0.7,
    absolute: bool = False,
    fit_on: str = "all",
    test_size: float = 0.2,
    split_seed: int = 10,
    schema: StructType | None = None,
) -> Preprocessed:
    """Run the preprocessing job; with ``out_dir`` its outputs are written there.

    ``schema`` is what the file must match, by default the stored schema of the recordings.

    Written: ``quarantine`` (subjects and reasons), ``manifest`` (ordered
    feature names), ``selected`` (id, manifest features, label) and, when
    fitted on train, ``split``.
    """
    if fit_on not in ("all", "train"):
        raise ValueError("fit_on must be 'all' or 'train'")
    recordings = read_recordings(spark, recordings_path, schema=schema)
    layout = layout_of(recordings)
    clean, quarantined = clean_subjects(recordings, layout)
    split = None
    fit_rows = clean
    if fit_on == "train":
        split = materialize(split_of(clean, layout, test_size, split_seed))
        train_ids = split.where(F.col("split") == "train").select(sql.quote(layout.id_col))
        fit_rows = materialize(clean.join(train_ids, layout.id_col, "left_semi"))
    pruned, selection, manifest = select_features(fit_rows, layout, k, threshold, absolute)
    if out_dir is not None:
        base = out_dir.rstrip("/")
        quarantined.select(sql.quote(layout.id_col), "reason").write.mode("overwrite").parquet(
            f"{base}/quarantine"
        )
        write_manifest(spark, manifest, f"{base}/manifest")
        clean.selectExpr(
            sql.quote(layout.id_col), *[sql.quote(f) for f in manifest], sql.quote(layout.label_col)
        ).write.mode("overwrite").parquet(f"{base}/selected")
        if split is not None:
            split.write.mode("overwrite").parquet(f"{base}/split")
    return Preprocessed(layout, clean, quarantined, pruned, selection, manifest, split)


def selected_long(pre: Preprocessed) -> DataFrame:
    """One row per (clean subject, manifest feature): id, feature, pos, value, class."""
    lay = pre.layout
    names = sql.names_array(pre.manifest)
    values = sql.array_of(sql.as_double(f) for f in pre.manifest)
    positions = sql.array_of(str(i) for i in range(len(pre.manifest)))
    return pre.clean.selectExpr(
        sql.quote(lay.id_col),
        f"CAST({sql.quote(lay.label_col)} AS INT) AS _label",
        f"inline(arrays_zip({names}, {positions}, {values})) AS (feature, pos, value)",
    ).selectExpr(
        f"{sql.quote(lay.id_col)} AS id", "feature", "CAST(pos AS INT) AS pos", "value", "_label AS class"
    )
