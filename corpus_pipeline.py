"""Turning crawled documents into a training corpus, stage by stage.

Each stage takes a session, the documents that the stage before it kept, and the folder of tables with the labels and
benchmark items it needs. All but the last return rows of the documents as they are; the last adds how often to use each.
Rows without an id cannot be judged and stay. Rows that share an id share its fate. A NULL or empty text has no language
and goes in the first stage; the later ones would keep it. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm import benchmark_overlap, language, mixing, quality, shingle_join
from strata.llm.queries import known_shares, read_table
from strata.llm.words import join_narrow
from strata.session import materialize


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones."""
    return join_narrow(docs, materialize(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose language stays in doubt; without any labelled text, drop none."""
    trees = language.learn_trees(docs)
    if trees is None:
        return docs
    found = language.identify_language(docs, trees)
    return without(docs, found.where((F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < 0.5)))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier does not take for good text."""
    model = quality.learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return without(docs, quality.score_quality(docs, model).where("predicted = 0"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents that share 80 % of their five-word shingles, keep the one with the smallest id."""
    return without(docs, shingle_join.join_similar(docs, width=5, percent=80).where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain half of a benchmark item or more."""
    return without(docs, benchmark_overlap.find_overlaps(docs, read_table(spark, sf_dir, "benchmark")))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``rate`` and how often to use each document (``copies``) for the languages to reach their target shares.

    Columns of these names that the documents had before are replaced. Documents that are not used go.
    """
    trees = language.learn_trees(docs)
    copies = materialize(mixing.mix_domains(docs, trees, known_shares(trees)).groupBy("doc_id").agg(
        F.max("rate").alias("rate"), F.max("copies").alias("copies")), "copies")
    return join_narrow(docs.drop("rate", "copies"), copies, "doc_id", "left").where("copies > 0 OR copies IS NULL")


STAGES = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_text),
    ("near copies", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("language mixture", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing what each one keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
