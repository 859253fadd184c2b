"""Pearson correlation of many feature pairs, over rows where both values are present.

One pass over the rows: each task accumulates, for every pair (a, b), the
count of rows where both are present and the sums of x_a, x_b, x_a^2, x_b^2 and
x_a * x_b over those rows, as a handful of matrix products per Arrow batch.
Each task shifts values by its first rows' column means (or the exact value of
a column constant there), so that features with large offsets keep their
precision. The per-task partial matrices (d x d, sized by the feature count,
never by the rows) are moved to a common shift and summed per matrix row, then
turned into r. The rows are read once.

A feature that is constant on the rows of a pair gives an undefined r, returned
as NULL, as is a pair with fewer than two complete rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import sql
from strata.session import ship_package

# A pair's variance counts as zero when it is this small relative to the sum
# of squares of its shifted values: rounding noise of a constant column.
RELATIVE_VARIANCE_FLOOR = 1e-10

# Rows that are multiplied at once: with hundreds of columns, the copies of a whole Arrow batch take much memory.
BATCH_ROWS = 1_000

_PARTIAL_SCHEMA = (
    "a int, s array<double>, n array<double>, sa array<double>, sb array<double>, "
    "saa array<double>, sbb array<double>, sab array<double>"
)
_PAIR_SCHEMA = "a int, b int, feature_a string, feature_b string, n bigint, r double"


def _batch_shifts(x: np.ndarray) -> np.ndarray:
    """Shift per column from a batch: its mean, or its exact value if constant there."""
    present = ~np.isnan(x)
    with np.errstate(invalid="ignore"):
        lo = np.where(present.any(axis=0), np.nanmin(np.where(present, x, np.inf), axis=0), 0.0)
        hi = np.where(present.any(axis=0), np.nanmax(np.where(present, x, -np.inf), axis=0), 0.0)
        mean = np.where(present.any(axis=0), np.nansum(np.where(present, x, 0.0), axis=0) / np.maximum(present.sum(axis=0), 1), 0.0)
    return np.where(lo == hi, lo, mean)


def _partial_sums(d: int):
    def run(batches):
        n = np.zeros((d, d))
        sx = np.zeros((d, d))
        sxx = np.zeros((d, d))
        sxy = np.zeros((d, d))
        shifts = None
        for batch in (part.slice(start, BATCH_ROWS) for part in batches for start in range(0, part.num_rows, BATCH_ROWS)):
            x = np.column_stack(
                [
                    batch.column(i).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
                    for i in range(d)
                ]
            )
            if shifts is None:
                shifts = _batch_shifts(x)
            present = ~np.isnan(x)
            x0 = np.where(present, x - shifts, 0.0)
            if present.all():
                n += x0.shape[0]
                sx += x0.sum(axis=0)[:, None]
                sxx += (x0 * x0).sum(axis=0)[:, None]
            else:
                m = present.astype(np.float64)
                n += m.T @ m
                sx += x0.T @ m
                sxx += (x0 * x0).T @ m
            sxy += x0.T @ x0
        if shifts is None:
            return
        lists = pa.list_(pa.float64())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(d, dtype=np.int32)),
                pa.array([shifts[a:] for a in range(d)], type=lists),
                pa.array([n[a, a:] for a in range(d)], type=lists),
                pa.array([sx[a, a:] for a in range(d)], type=lists),
                pa.array([sx[a:, a] for a in range(d)], type=lists),
                pa.array([sxx[a, a:] for a in range(d)], type=lists),
                pa.array([sxx[a:, a] for a in range(d)], type=lists),
                pa.array([sxy[a, a:] for a in range(d)], type=lists),
            ],
            names=["a", "s", "n", "sa", "sb", "saa", "sbb", "sab"],
        )

    return run


def _add(total: dict[str, np.ndarray] | None, part: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Add a partial sum of one matrix row to the total so far, which keeps the shift ``c`` of its first part.

    A part computed with shift s is moved to c by expanding (x - c) = (x - s) + (s - c).
    """
    if total is None:
        return part
    db = part["s"] - total["s"]  # shift difference of each b
    da = db[0]  # the row's own feature is the first entry
    n, sa, sb = part["n"], part["sa"], part["sb"]
    return {
        "s": total["s"],
        "n": total["n"] + n,
        "sa": total["sa"] + sa + n * da,
        "sb": total["sb"] + sb + n * db,
        "saa": total["saa"] + part["saa"] + 2 * da * sa + n * da * da,
        "sbb": total["sbb"] + part["sbb"] + 2 * db * sb + n * db * db,
        "sab": total["sab"] + part["sab"] + da * sb + db * sa + n * da * db,
    }


def _finish(names: list[str]):
    """Adds up the partial sums of the matrix rows that a task gets, as they come, and turns them into r."""
    name_array = np.asarray(names, dtype=object)

    def run(batches):
        totals: dict[int, dict[str, np.ndarray]] = {}
        for batch in batches:
            columns = [(name, batch[name]) for name in ("s", "n", "sa", "sb", "saa", "sbb", "sab")]
            for i, a in enumerate(batch["a"].to_pylist()):
                part = {name: column[i].values.to_numpy() for name, column in columns}
                totals[a] = _add(totals.get(a), part)
        for a, tot in totals.items():
            n = tot["n"]
            with np.errstate(divide="ignore", invalid="ignore"):
                cov = tot["sab"] - tot["sa"] * tot["sb"] / n
                va = tot["saa"] - tot["sa"] ** 2 / n
                vb = tot["sbb"] - tot["sb"] ** 2 / n
                r = cov / np.sqrt(va * vb)
            undefined = (
                (n < 2)
                | (va <= RELATIVE_VARIANCE_FLOOR * tot["saa"])
                | (vb <= RELATIVE_VARIANCE_FLOOR * tot["sbb"])
                | ~np.isfinite(r)
            )
            b = np.arange(a, a + len(n), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(n), a, dtype=np.int32)),
                    pa.array(b),
                    pa.array([names[a]] * len(n), pa.string()),
                    pa.array(name_array[b], pa.string()),
                    pa.array(n.astype(np.int64)),
                    pa.array(np.clip(r, -1.0, 1.0), mask=undefined),
                ],
                names=["a", "b", "feature_a", "feature_b", "n", "r"],
            )

    return run


def pairwise_correlation(
    df: DataFrame,
    cols: list[str],
    include_diagonal: bool = False,
) -> DataFrame:
    """Pearson r for every pair of ``cols`` with a before b in the given order.

    Columns: a, b (0-based positions in ``cols``), feature_a, feature_b, n (rows
    where both are present) and r (NULL when undefined). NaN counts as missing.
    Each task that reads rows gives one partial d x d matrix. Their rows are dealt
    out by ``a``; a task adds them up as they arrive and holds only its totals.
    """
    spark = df.sparkSession
    ship_package(spark)
    d = len(cols)
    partials = df.selectExpr(*map(sql.quote, cols)).mapInArrow(_partial_sums(d), _PARTIAL_SCHEMA)
    pairs = partials.repartition("a").mapInArrow(_finish(list(cols)), _PAIR_SCHEMA)
    if not include_diagonal:
        pairs = pairs.where(F.col("b") > F.col("a"))
    return pairs


def symmetric_matrix(pairs: DataFrame) -> DataFrame:
    """All ordered pairs (a, b) and (b, a) from pairs with a <= b, diagonal kept once."""
    mirrored = pairs.where(F.col("a") != F.col("b")).select(
        F.col("b").alias("a"),
        F.col("a").alias("b"),
        F.col("feature_b").alias("feature_a"),
        F.col("feature_a").alias("feature_b"),
        "n",
        "r",
    )
    return pairs.unionByName(mirrored)


def correlated_pairs(pairs: DataFrame, threshold: float = 0.7, absolute: bool = False) -> DataFrame:
    """Pairs whose r is strictly above the threshold (|r| when ``absolute``); NULL never is."""
    r = F.abs(F.col("r")) if absolute else F.col("r")
    return pairs.where(F.col("r").isNotNull() & (r > F.lit(threshold)))
