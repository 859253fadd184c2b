"""Subject-level tables: averaging repeated recordings, and finding unusable subjects.

Means are sums over hundreds of columns, which numpy adds up by Arrow batch. A
subject holding a large share of all rows adds one partial row per batch to the
shuffle, not its rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import sql
from strata.session import ship_package
from strata.sources.recordings import Layout

#: Recordings, or partial sums of subjects, that are added up at once.
MERGED_ROWS = 500


def q(name: str) -> Column:
    """A column by its exact name, quoted so that dots or spaces are safe."""
    return F.col(sql.quote(name))


def _totals(ids: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up the rows of equal ids, which stand together, one after the other as SQL engines do."""
    first = np.r_[True, ids[1:] != ids[:-1]]
    group, totals = np.cumsum(first) - 1, []
    for rows in (sums, counts):
        total = np.zeros((group[-1] + 1, rows.shape[1]), rows.dtype)
        np.add.at(total, group, rows)
        totals.append(total)
    return ids[first], *totals


def _partial_sums(batches):
    """Sums and counts of the present values by id, for each Arrow batch of recordings.

    A batch is added up a few rows at a time: hundreds of columns make its copies large.
    """

    def summed(ids, sums, counts):
        offsets = np.arange(len(ids) + 1, dtype=np.int32) * sums.shape[1]
        lists = [pa.ListArray.from_arrays(offsets, pa.array(part.ravel())) for part in (sums, counts.astype(np.int32))]
        return pa.RecordBatch.from_arrays([pa.array(ids), *lists], names=["id", "sums", "counts"])

    for batch in batches:
        ids, held = batch.column(0).to_numpy(), None  # the last id, which may go on in the next rows
        order = np.argsort(ids, kind="stable")
        for start in range(0, batch.num_rows, MERGED_ROWS):
            rows = order[start:start + MERGED_ROWS]
            x = np.empty((len(rows), batch.num_columns - 1))
            for i, column in enumerate(batch.columns[1:]):
                x[:, i] = column.to_numpy(zero_copy_only=False)[rows]
            present = ~np.isnan(x)
            new = ids[rows], np.where(present, x, 0.0), present.astype(np.int64)
            own, sums, counts = _totals(*(new if held is None else map(np.concatenate, zip(held, new))))
            held = own[-1:].copy(), sums[-1:].copy(), counts[-1:].copy()
            if len(own) > 1:
                yield summed(own[:-1], sums[:-1], counts[:-1])
        if held is not None:
            yield summed(*held)


def _means(names: list[str]):
    """The means by id from partial sums that come in the order of the ids."""

    def finished(ids, sums, counts):
        means = np.divide(sums, counts, out=np.full(sums.shape, np.nan), where=counts > 0)
        columns = [pa.array(column, from_pandas=True) for column in np.ascontiguousarray(means.T)]
        return pa.RecordBatch.from_arrays([pa.array(ids), *columns], names=names)

    def run(batches):
        held = None  # the last id, which may go on in the next batch
        for batch in batches:
            for start in range(0, batch.num_rows, MERGED_ROWS):
                part = batch.slice(start, MERGED_ROWS)
                sums, counts = (part[name].flatten().to_numpy().reshape(part.num_rows, -1) for name in ("sums", "counts"))
                new = part["id"].to_numpy(), sums, counts.astype(np.int64)
                ids, sums, counts = _totals(*(new if held is None else map(np.concatenate, zip(held, new))))
                held = ids[-1:].copy(), sums[-1:].copy(), counts[-1:].copy()
                if len(ids) > 1:
                    yield finished(ids[:-1], sums[:-1], counts[:-1])
        if held is not None:
            yield finished(*held)

    return run


def entity_means(recordings: DataFrame, layout: Layout) -> DataFrame:
    """One row per non-null id: the mean of each feature and of the label.

    NaN counts as missing. Each mean is over the subject's non-null values and
    is NULL when there are none; repeated rows count each time. A subject whose
    recordings disagree on the label gets a fractional label mean.

    Tasks add up the recordings of a subject before the shuffle, and again as the
    partial sums arrive in the order of the ids, so no subject is held as a whole.
    """
    ship_package(recordings.sparkSession)
    key, cols = sql.quote(layout.id_col), [*layout.features, layout.label_col]
    rows = recordings.where(f"{key} IS NOT NULL").selectExpr(f"CAST({key} AS BIGINT) AS id", *map(sql.quote, cols))
    partial = rows.mapInArrow(_partial_sums, "id bigint, sums array<double>, counts array<int>")
    schema = T.StructType([T.StructField(layout.id_col, T.LongType()), *[T.StructField(c, T.DoubleType()) for c in cols]])
    return partial.repartition("id").sortWithinPartitions("id").mapInArrow(_means(schema.names), schema)


def has_null_feature_sql(layout: Layout) -> str:
    return sql.any_null(layout.features, value=sql.quote)


def quarantine_reason_sql(layout: Layout) -> str:
    label = sql.quote(layout.label_col)
    return (
        f"CASE WHEN NOT ({label} IN (0.0, 1.0)) THEN 'label_conflict' "
        f"WHEN {has_null_feature_sql(layout)} THEN 'missing_value' END"
    )


def with_reason(entities: DataFrame, layout: Layout) -> DataFrame:
    """The entity table with why each subject is unusable (``_reason``), NULL for clean ones."""
    return entities.selectExpr("*", f"{quarantine_reason_sql(layout)} AS _reason")


def split_by_reason(marked: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """Split a table of ``with_reason`` into clean subjects (label cast to int) and quarantined ones."""
    clean = marked.where("_reason IS NULL").drop("_reason")
    clean = clean.withColumn(layout.label_col, q(layout.label_col).cast("int"))
    quarantined = marked.where("_reason IS NOT NULL").withColumnRenamed("_reason", "reason")
    return clean, quarantined


def split_clean(entities: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """Split the entity table into clean subjects (label cast to int) and quarantined ones.

    Clean: the label mean is exactly 0 or 1 and no feature is NULL.
    """
    return split_by_reason(with_reason(entities, layout), layout)


def entity_mean_long(entities: DataFrame, layout: Layout) -> DataFrame:
    """The entity table in long form: one row per (id, column) for features and label."""
    cols = list(layout.features) + [layout.label_col]
    zipped = (
        f"inline(arrays_zip({sql.names_array(cols)}, "
        f"{sql.array_of(sql.as_double(c) for c in cols)})) AS (feature, value)"
    )
    return entities.selectExpr(sql.quote(layout.id_col), zipped)


def conflicting_ids(recordings: DataFrame, layout: Layout) -> DataFrame:
    """Ids whose rows carry more than one label value (``_conflict_id``)."""
    key, label = sql.quote(layout.id_col), sql.quote(layout.label_col)
    return sql.group_by(
        recordings,
        [f"{key} AS _conflict_id"],
        [f"min({label}) <> max({label}) AS _conflict"],
        where=f"{key} IS NOT NULL",
    ).where("_conflict").select("_conflict_id")


def recording_problems(recordings: DataFrame, layout: Layout, conflicts: DataFrame) -> DataFrame:
    """Rows the preprocessing cannot use, one row per (recording, reason).

    Reasons: ``null_id`` (the key is missing), ``missing_value`` (a feature is
    NULL or NaN) and ``label_conflict`` (the subject's rows carry both labels).
    A row can appear under several reasons. Columns: every recording column and
    ``reason``. ``conflicts`` is the written result of ``conflicting_ids``: as
    its size is known, Spark sends it to the recordings while it is small.
    """
    key = sql.quote(layout.id_col)
    tagged = recordings.join(conflicts, q(layout.id_col) == F.col("_conflict_id"), "left")
    reasons = (
        "filter(array("
        f"CASE WHEN {key} IS NULL THEN 'null_id' END, "
        f"CASE WHEN {key} IS NOT NULL AND {sql.any_null(layout.features)} THEN 'missing_value' END, "
        "CASE WHEN _conflict_id IS NOT NULL THEN 'label_conflict' END"
        "), r -> r IS NOT NULL)"
    )
    cols = [sql.quote(c) for c in recordings.columns]
    return tagged.selectExpr(*cols, f"explode({reasons}) AS reason")


def count_problems(problems: DataFrame, layout: Layout) -> DataFrame:
    """Per (id, reason) in a table of ``recording_problems``: the number of rows."""
    return (
        problems
        .groupBy(q(layout.id_col).alias(layout.id_col), "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def usable_recordings(recordings: DataFrame, layout: Layout, conflicts: DataFrame) -> DataFrame:
    """Rows with no problem at all, passed on unchanged."""
    key = sql.quote(layout.id_col)
    ok = recordings.where(f"{key} IS NOT NULL AND NOT {sql.any_null(layout.features)}")
    return ok.join(conflicts, q(layout.id_col) == F.col("_conflict_id"), "left_anti")
