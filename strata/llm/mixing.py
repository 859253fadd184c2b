"""Mixing documents so that domains reach target shares, each document belonging partly to several domains."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from strata.llm.language import SCORED_BYTES, ContextTrees, posteriors
from strata.llm.words import WordValues, hash_share, map_texts, split_words, sum_by_text, text_blocks
from strata.session import materialize


def domain_membership(docs: DataFrame, trees: ContextTrees, id_column: str = "doc_id") -> DataFrame:
    """Words of every text, and how likely it belongs to each domain that the classifier ``trees`` knows."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches):
        values = WordValues(shared.value.word_bits)
        for block, texts in text_blocks(batches, size=SCORED_BYTES):
            words = [split_words(text) for text in texts]
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            chance = posteriors(sum_by_text(values([word for own in words for word in own]), lengths))
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(lengths), pa.array(list(chance))],
                                             names=[id_column, "n_words", "membership"])

    return map_texts(docs, run, "n_words long, membership array<double>", id_column)


def rates_after(steps: np.ndarray, membership: np.ndarray) -> np.ndarray:
    """The rate of each document after the given gradient steps; it begins at 1 and never falls below 0."""
    rate = np.ones(len(membership))
    for step in steps:
        rate = np.maximum(0, rate - membership @ step)
    return rate


def measure_mixture(members: DataFrame, steps: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Expected words of each domain at the present rates, and how they respond to the rates that can still move."""
    def run(batches):
        total, response = np.zeros(size), np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                share = np.stack(batch.column(1).to_numpy(zero_copy_only=False))
                words = batch.column(0).to_numpy(zero_copy_only=False).astype(float)
                rate = rates_after(steps, share)
                total += share.T @ (words * rate)
                response += share.T @ (share * (words * (rate > 0))[:, None])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size), pa.int32()), pa.array(total), pa.array(list(response))], names=["domain", "words", "response"])

    parts = members.select("n_words", "membership").mapInArrow(run, "domain int, words double, response array<double>")
    sums = parts.groupBy("domain").agg(F.sum("words"), *[F.sum(F.get("response", F.lit(i))) for i in range(size)])
    rows = np.array(sorted(map(tuple, sums.collect())), float).reshape(-1, size + 2)
    return (rows[:, 1], rows[:, 2:]) if len(rows) else (np.zeros(size), np.zeros((size, size)))


def mix_domains(docs: DataFrame, trees: ContextTrees | None, shares: dict[str, float], id_column: str = "doc_id",
                passes: int = 40) -> DataFrame:
    """How often to use each document so that the expected words of each domain match the target ``shares``.

    ``trees`` is a classifier learned from a labelled table (``learn_trees``); domains missing from ``shares`` have target 0.
    Rates are nonnegative and minimise the squared distance from the targets, by projected gradient steps scaled by the
    response of the domains. A step is a vector with a number for each domain, so a pass over the narrow membership
    table computes every rate anew and no rates are stored between passes. A step that does not bring the totals nearer
    is halved. The mixture is as large as needed for no domain to shrink.

    Returns the id column, ``n_words``, ``membership`` (by domain name), ``rate`` and ``copies`` (the rate rounded up or
    down by a hash of the id, so that it holds on average), a row for each row of ``docs``. NULL and empty texts have no
    words and the rate of an even mixture; an empty table gives an empty result. Without a classifier (None) or a target
    every document is used once.
    """
    if trees is None or not shares:
        return docs.select(id_column, F.lit(0).cast("long").alias("n_words"), F.create_map().cast("map<string,double>").alias("membership"),
                           F.lit(1.0).alias("rate"), F.lit(1.0).alias("copies"))
    names = trees.classes
    if unknown := set(shares) - set(names):
        raise ValueError(f"no labelled text for the domains {sorted(unknown)}")
    members = materialize(domain_membership(docs, trees, id_column), "membership")
    share = np.array([shares.get(name, 0.0) for name in names]) / sum(shares.values())
    steps = np.zeros((0, len(names)))
    total, response = measure_mixture(members, steps, len(names))
    target = share * max([now / want for now, want in zip(total, share) if want > 0])
    error = np.linalg.norm(total - target)
    step = np.linalg.pinv(response, rcond=1e-9) @ (total - target)
    for _ in range(passes):
        if error <= 1e-6 * max(1.0, target.sum()) or np.abs(step).max() < 1e-9:
            break
        trial = np.vstack([steps, step])
        now, moved = measure_mixture(members, trial, len(names))
        if np.linalg.norm(now - target) < error:
            steps, error = trial, np.linalg.norm(now - target)
            step = np.linalg.pinv(moved, rcond=1e-9) @ (now - target)
        else:
            step = step / 2

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                rate = rates_after(steps, np.stack(batch.column("membership").to_numpy(zero_copy_only=False)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rate)], names=[*batch.schema.names, "rate"])

    rated = members.mapInArrow(run, T.StructType([*members.schema, T.StructField("rate", T.DoubleType())]))
    named = F.map_from_arrays(F.array(*map(F.lit, names)), "membership")
    near = F.round("rate", 5)
    extra = (hash_share(id_column, 8) < near - F.floor(near)).cast("int")
    return rated.select(id_column, "n_words", named.alias("membership"), "rate", (F.floor(near) + F.coalesce(extra, F.lit(0))).alias("copies"))
