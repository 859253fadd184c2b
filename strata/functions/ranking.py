"""Running totals in a global order without sending a group to one task.

``rows_before`` gives each row the weighted count of rows that precede it in a
strict total order within its group. A global window would put each group in
a single task; instead the order key is cut into value ranges at approximate
quantiles, the small table of per-range totals is turned into offsets, and
rows are ordered only within their range. The result is exact, and does not
depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows that one task orders at once; a larger group is cut into value ranges
# of about this many rows.
SINGLE_TASK_ROWS = 200_000

# Leading characters of a digest by which rows are counted in one step.
DIGEST_STEP = 3

_GROUP = "_rank_group"


def md5_key(prefix: str, value: Column) -> Column:
    """The md5 hex digest of ``prefix`` and the decimal text of ``value``."""
    return F.md5(F.concat(F.lit(prefix), value.cast("string")))


def hex_prefix_number(digest: Column, digits: int = 15) -> Column:
    """The integer value of the first ``digits`` hex digits of a digest (at most 15)."""
    return F.conv(F.substring(digest, 1, digits), 16, 10).cast("bigint")


def smallest_digests_end(df: DataFrame, digest: Column, tie: Column, k: int) -> tuple[str, int] | None:
    """The digest and tie value of the k-th row in their order; None if there is no such row.

    Rows are counted by the first characters of their digest, and then only
    those whose digest begins like the one sought; the few that are left are
    ordered. ``digest`` is hexadecimal text, ``tie`` a number.
    """
    keyed = df.select(digest.alias("digest"), tie.alias("tie"))
    start = ""
    while k > 0:
        key = F.substring("digest", len(start) + 1, DIGEST_STEP)
        counts = keyed.where(F.col("digest").startswith(start)).groupBy(key).count().collect()
        for part, n in sorted(map(tuple, counts)):
            if k <= n:
                start += part
                break
            k -= n
        else:
            return None
        if n <= SINGLE_TASK_ROWS or not part:
            rest = keyed.where(F.col("digest").startswith(start)).orderBy("digest", "tie")
            return tuple(rest.offset(k - 1).limit(1).first())
    return None


def rows_before(
    df: DataFrame,
    bucket_key: Column,
    order: list[Column],
    by: list[str] | None = None,
    weight: Column | None = None,
    name: str = "rows_before",
    n_buckets: int | None = None,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` (1 by default) over rows of the same
    ``by`` group that come strictly before this row in ``order``.

    ``order`` must be a strict total order within each group, and
    ``bucket_key`` a numeric key that never decreases along it. ``by`` should
    have few distinct values: one row of range bounds per group is collected
    and broadcast. Groups are cut into as many ranges as keep each near
    ``SINGLE_TASK_ROWS`` rows (one, if they are small), from the size of the
    largest group: ``max_group_rows`` if the caller knows it, else counted.
    """
    by = list(by or [])
    w = (weight if weight is not None else F.lit(1)).cast("long")
    if n_buckets is None:
        if max_group_rows is None:
            max_group_rows = df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
        n_buckets = max(1, -(-max_group_rows // SINGLE_TASK_ROWS))
    if n_buckets == 1:
        earlier_rows = Window.partitionBy(*by).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return df.withColumn("_rank_w", w).withColumn(
            name, F.coalesce(F.sum("_rank_w").over(earlier_rows), F.lit(0))
        ).drop("_rank_w")
    keys = by or [_GROUP]
    x = df.withColumn("_rank_key", bucket_key.cast("double")).withColumn("_rank_w", w)
    if not by:
        x = x.withColumn(_GROUP, F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    # Approximate quantiles depend on the order partial summaries are merged,
    # so the bounds are computed once and reused by every branch of the plan.
    bound_rows = x.groupBy(*keys).agg(
        F.percentile_approx("_rank_key", probs, 10 * n_buckets).alias("_rank_bounds")
    ).collect()
    bound_schema = T.StructType(
        [x.schema[k] for k in keys] + [T.StructField("_rank_bounds", T.ArrayType(T.DoubleType()))]
    )
    bounds = df.sparkSession.createDataFrame(bound_rows, bound_schema)
    # how many bounds lie below the key, by binary search: steps of falling powers of two
    steps = F.array(*[F.lit(1 << i) for i in range(n_buckets.bit_length() - 1, -1, -1)])
    x = x.join(F.broadcast(bounds), keys).withColumn(
        "_rank_bucket",
        F.aggregate(
            steps,
            F.lit(0),
            lambda low, step: F.when(
                F.get("_rank_bounds", low + step - 1) < F.col("_rank_key"), low + step
            ).otherwise(low),
        ),
    ).drop("_rank_bounds")
    totals = x.groupBy(*keys, "_rank_bucket").agg(F.sum("_rank_w").alias("_rank_bw"))
    earlier = Window.partitionBy(*keys).orderBy("_rank_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *keys,
        "_rank_bucket",
        F.coalesce(F.sum("_rank_bw").over(earlier), F.lit(0)).alias("_rank_offset"),
    )
    x = x.join(F.broadcast(offsets), keys + ["_rank_bucket"])
    within = Window.partitionBy(*keys, "_rank_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    x = x.withColumn(
        name, F.col("_rank_offset") + F.coalesce(F.sum("_rank_w").over(within), F.lit(0))
    )
    drop = ["_rank_key", "_rank_w", "_rank_bucket", "_rank_offset"] + ([] if by else [_GROUP])
    return x.drop(*drop)
