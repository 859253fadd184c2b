"""Jobs over a folder of tables (``documents``, ``pages``, ``embeddings``, ``labels``, ``benchmark``).

Each takes a session and the folder. Where a job learns, it leaves out a fixed share of the documents, drawn by the
CRC-32 of their id, so that its result can be judged on documents it has not seen (``held_out``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.llm import (benchmark_overlap, language, mixing, near_vectors, packing, quality, recurrent, shingle_join, term_search,
                        token_counts, warc)
from strata.llm.collocations import find_collocations
from strata.session import fresh_dir

#: Target shares of the mixture by language.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """The part, of ``parts``, to which a document belongs."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def known_shares(trees: language.ContextTrees | None) -> dict[str, float]:
    """The target shares of those languages that have labelled texts."""
    return {name: share for name, share in LANGUAGE_SHARES.items() if trees and name in trees.classes}


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and report what the archives hold for each."""
    out = fresh_dir(spark, "warc")
    records = warc.read_archives(warc.write_archives(read_table(spark, folder, "pages"), out), out)
    return records.drop("payload", "url")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.93."""
    return near_vectors.link_vectors(read_table(spark, folder, "embeddings"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    trees = language.learn_trees(docs.where(fold(5) != 0))
    found = language.identify_language(docs, trees)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return shingle_join.join_similar(read_table(spark, folder, "documents"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log-likelihood of every document under a language model learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    scored = recurrent.score_documents(docs, docs.where(fold(7) != 2))
    return scored.withColumn("held_out", fold(7) == 2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.learn_quality(docs.where(fold(4) != 2), labels.where(fold(4) != 2))
    return quality.score_quality(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document for the words of the languages to reach their target shares."""
    docs = read_table(spark, folder, "documents")
    trees = language.learn_trees(docs)
    return mixing.mix_domains(docs, trees, known_shares(trees))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain at least half of a benchmark item."""
    return benchmark_overlap.find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document under the vocabulary ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"),
                                     os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def search_results(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return term_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of up to 4096 tokens, with a checksum of its tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return find_collocations(read_table(spark, folder, "documents"))
