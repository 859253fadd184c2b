"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from strata.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the long columns ``a`` and ``b``, in either direction, repeats allowed. Returns ``node`` and
    ``component`` for every node that has a link; links with NULL or to itself count for nothing.

    Each round gives a node the smallest label among its neighbours and that of its own label, so labels
    travel twice as far each time. Rounds are written to the shared folder. Minima are combined before the
    shuffle, and the label table has one row for each node, so a node with very many links can be split.
    """
    links = links.where("a != b")
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
                         "labels")
    total = None
    while True:
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        step = labels.select(F.col("node").alias("b"), F.col("component").alias("label"))
        heard = both.join(step, "b").select(F.col("a").alias("node"), "label")
        jumped = labels.join(step, labels["component"] == step["b"]).select("node", "label")
        labels = materialize(heard.union(jumped).groupBy("node").agg(F.min("label").alias("component")), "labels")
