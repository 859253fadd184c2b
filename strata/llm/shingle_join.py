"""Exact similarity join of documents on word n-grams, by prefix filtering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from strata.llm.components import connected_components
from strata.llm.words import WordValues, join_narrow, map_texts, split_words, text_blocks
from strata.session import materialize, ship_package

#: Cells in which all shingles are counted, by the first bits of their hash, to tell common from rare ones.
CELL_BITS = 19
PARTS = 32
#: Parts of the hash range, as bits, in which the suffix filter compares two sets.
SPREAD_BITS = 8
#: About how many pairs of one document a task verifies.
HUB_PAIRS = 1000
#: About how many members of one shingle's list a task compares with those who look for partners.
LIST_ROWS = 1000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ values >> np.uint64(32)) * MULTIPLIER
    return (values ^ values >> np.uint64(29)) * MULTIPLIER


def shingle_sets(texts: list[bytes], values: WordValues, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer than ``width`` words make one shingle."""
    words = [split_words(text) for text in texts]
    hashes = values([word for own in words for word in own])
    rolling = hashes.copy()
    for i in range(1, width):
        rolling[:-i] = rolling[:-i] * MULTIPLIER + hashes[i:]
    rolling, end = mix(rolling), 0
    for own in words:
        start, end = end, end + len(own)
        if len(own) >= width:
            yield np.unique(rolling[start:end - width + 1])
        elif own:
            yield np.array([xxhash.xxh3_64_intdigest(b" ".join(own))], np.uint64)
        else:
            yield np.empty(0, np.uint64)


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """Size and digest of each document's shingle set, and in further rows the counts of shingles by cell."""
    def run(batches):
        values, cells = WordValues(hash_words), np.zeros(1 << CELL_BITS, np.uint32)
        for block, texts in text_blocks(batches):
            sets = list(shingle_sets(texts, values, width))
            cells += np.bincount(np.concatenate(sets) >> np.uint64(64 - CELL_BITS), minlength=len(cells)).astype(np.uint32)
            digests = [np.array([own.sum(), mix(own).sum()], np.uint64).astype(np.int64) for own in sets]
            first, second = np.array(digests).T
            empty = pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array([len(own) for own in sets], pa.int64()), pa.array(first), pa.array(second),
                 empty.cast(pa.int32()), empty.cast(pa.binary())],
                names=["doc_id", "n_shingles", "digest_a", "digest_b", "part", "counts"])
        for part, counts in enumerate(np.split(cells, PARTS)):
            none = pa.nulls(1, pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array([part], pa.int32()), pa.array([counts.tobytes()])],
                                             names=["doc_id", "n_shingles", "digest_a", "digest_b", "part", "counts"])

    return map_texts(docs, run, "n_shingles long, digest_a long, digest_b long, part int, counts binary")


def add_cells(described: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall into each cell."""
    def add(key, table):
        counts = sum(np.frombuffer(part, np.uint32).astype(np.int64) for part in table["counts"].to_pylist())
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "counts": [counts.tobytes()]})

    parts = described.where("part IS NOT NULL").groupBy("part").applyInArrow(add, "part int, counts binary")
    return np.frombuffer(b"".join(row[1] for row in sorted(map(tuple, parts.collect()))), np.int64)


def rare_prefixes(docs: DataFrame, cells: np.ndarray, width: int, percent: int) -> DataFrame:
    """The rarest shingles of each document, as many as a similar one must share one of, rarest first.

    ``spread`` counts all its shingles by equal parts of the hash range.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(cells, 2**32 - 1).astype(np.uint32))

    def run(batches):
        values, common = WordValues(hash_words), shared.value
        for block, texts in text_blocks(batches):
            sizes, spreads, prefixes = [], [], []
            for own in shingle_sets(texts, values, width):
                sizes.append(len(own))
                spreads.append(np.bincount(own >> np.uint64(64 - SPREAD_BITS), minlength=1 << SPREAD_BITS))
                order = np.argsort(common[own >> np.uint64(64 - CELL_BITS)], kind="stable")
                prefixes.append(own[order[:len(own) - -(-percent * len(own) // 100) + 1]].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(sizes, pa.int32()), pa.array(spreads, pa.list_(pa.int32())), pa.array(prefixes, pa.list_(pa.int64()))],
                names=["doc_id", "size", "spread", "prefix"])

    return map_texts(docs, run, "size int, spread array<int>, prefix array<long>")


def can_be_similar(size_a: Column, place_a: Column, size_b: Column, place_b: Column, percent: int) -> Column:
    """Length and positional filter for two documents that share the shingles at these places.

    Similar sets share ``least`` shingles at least. All that they share stands at or behind the first shared place, so as
    many must be left from there on in both.
    """
    least = F.ceil((size_a + size_b) * percent / (100 + percent))
    return (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent) & (
        F.least(size_a - place_a, size_b - place_b) >= least)


def may_overlap(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Suffix filter: drop pairs ``a``, ``b`` whose sets have too few shingles in the same parts of the hash range."""
    side = lambda name: prefixes.select(F.col("doc_id").alias(name), F.col("size").alias(f"size_{name}"),
                                        F.col("spread").alias(f"spread_{name}"))
    most = F.aggregate(F.zip_with("spread_a", "spread_b", lambda m, n: F.least(m, n)), F.lit(0), lambda total, n: total + n)
    seconds = join_narrow(side("b"), materialize(pairs.select("b").distinct(), "ids"), "b", "left_semi")
    return join_narrow(side("a"), pairs, "a", "inner").join(seconds, "b").withColumn(
        "sizes", F.col("size_a") + F.col("size_b")).where(most * (100 + percent) >= F.col("sizes") * percent).select("a", "b", "sizes")


def around_hubs(pairs: DataFrame) -> DataFrame:
    """Each pair as ``doc_id`` and ``hub``, the one in more pairs, dealt to as many slots of the hub as its pairs need."""
    degrees = materialize(pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count(), "degrees")
    side = lambda name: degrees.select(F.col("node").alias(name), F.col("count").alias(f"count_{name}"))
    first = F.col("count_a") >= F.col("count_b")
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        F.when(first, F.col("b")).otherwise(F.col("a")).alias("doc_id"), F.when(first, F.col("a")).otherwise(F.col("b")).alias("hub"),
        "sizes", F.greatest("count_a", "count_b").alias("pairs")).withColumn(
        "slot", F.pmod(F.xxhash64("doc_id"), F.floor(F.col("pairs") / HUB_PAIRS) + 1)).drop("pairs")


def verify_pairs(pairs: DataFrame, docs: DataFrame, prefixes: DataFrame, width: int, percent: int) -> DataFrame:
    """Of the pairs ``a``, ``b``, those whose whole shingle sets are similar.

    The set of the document in more pairs waits, and those of its partners are sent to it.
    """
    near = materialize(around_hubs(materialize(may_overlap(pairs, prefixes, percent), "near")), "near")
    ids = near.select("doc_id").union(near.select("hub")).distinct()

    def run(batches):
        values = WordValues(hash_words)
        for block, texts in text_blocks(batches):
            sets = [own.astype(np.int64) for own in shingle_sets(texts, values, width)]
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    sets = materialize(map_texts(join_narrow(docs, materialize(ids, "ids"), "doc_id", "left_semi"), run, "shingles array<long>"), "sets")
    slots = materialize(near.select("hub", "slot").distinct(), "slots")
    hubs = join_narrow(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_shingles")), slots, "hub", "inner")
    shared = F.size(F.array_intersect("shingles", "hub_shingles"))
    return join_narrow(sets, near, "doc_id", "inner").join(hubs, ["hub", "slot"]).where(
        shared * (100 + percent) >= F.col("sizes") * percent).select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))


def deal_lists(apart: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Those who look for partners in each shingle's list, and all its members, to be joined by ``shingle`` and ``slot``.

    Members of a list's largest component (``main``) do not look: the others find them. So a large group is not compared
    with itself. The members of a long list are dealt to slots, and those who look go to each.
    """
    members = apart.groupBy("shingle", "component").count()
    lists = materialize(members.groupBy("shingle").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"),
        (F.floor(F.sum("count") / LIST_ROWS) + 1).alias("slots")), "lists")
    dealt = apart.join(lists, "shingle")
    return (dealt.where("component != main").withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1))),
            dealt.withColumn("slot", F.pmod(F.xxhash64("doc_id"), "slots")))


def pair_groups(apart: DataFrame) -> DataFrame:
    """Pairs ``x``, ``y`` of documents of different components in the same list, each once for each list."""
    looking, members = deal_lists(apart)
    return looking.alias("x").join(members.alias("y"), ["shingle", "slot"]).where(
        "x.component != y.component AND (y.component = y.main OR x.doc_id < y.doc_id)")


def join_similar(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` (long) and ``text``. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable through similar documents, a row for each row of ``docs``. Texts that are NULL or without words link with
    nothing, and so do rows without id, whose component is NULL. Rows that share an id count as one document.

    The join is exact. Documents with equal sets are one from the start. All others list their shingles from rare to
    common, and two similar ones share a shingle in the first part of their lists. Where many share one, they are first
    compared with the document that lists it earliest; only documents that this leaves in different groups are then paired
    with each other. Pairs pass length, positional and suffix filters and are verified once, on their whole sets.
    """
    ship_package(docs.sparkSession)
    described = materialize(describe_sets(docs, width), "sets")
    digest = ["n_shingles", "digest_a", "digest_b"]
    owners = described.where("part IS NULL")
    copies = materialize(owners.where("n_shingles > 0").groupBy(*digest).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"), "copies").drop("copies")
    same = materialize(owners.join(copies, digest, "left").select("doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")).alias("first")), "same")
    others = same.where("doc_id != first").select("doc_id").distinct()

    distinct = join_narrow(docs.select("doc_id", "text"), others, "doc_id", "left_anti").where("doc_id IS NOT NULL")
    prefixes = materialize(rare_prefixes(distinct, add_cells(described), width, percent), "prefixes")
    listed = prefixes.select("doc_id", "size", F.posexplode("prefix").alias("place", "shingle"))
    lists = materialize(listed.groupBy("shingle").count().where("count > 1").select("shingle"), "lists")
    shared = materialize(listed.join(lists, "shingle"), "shared")
    leads = materialize(shared.groupBy("shingle").agg(F.min(F.struct("place", "doc_id", "size")).alias("lead")), "leads")

    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    first = materialize(shared.join(leads, "shingle").where(F.col("doc_id") != F.col("lead.doc_id")).where(
        can_be_similar(F.col("size"), F.col("place"), F.col("lead.size"), F.col("lead.place"), percent)
    ).select(*pair("doc_id", "lead.doc_id")).distinct(), "pairs")
    links = materialize(verify_pairs(first, distinct, prefixes, width, percent), "links")

    groups = connected_components(links)
    grouped = join_narrow(shared, groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    open_lists = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    apart = materialize(grouped.join(materialize(open_lists.select("shingle"), "open"), "shingle"), "apart")
    rest = pair_groups(apart).where(can_be_similar(
        F.col("x.size"), F.col("x.place"), F.col("y.size"), F.col("y.place"), percent)).select(
        *pair("x.doc_id", "y.doc_id")).distinct().join(first, ["a", "b"], "left_anti")
    more = materialize(verify_pairs(materialize(rest, "pairs"), distinct, prefixes, width, percent), "links")

    groups = connected_components(links.union(more))
    return same.join(groups, same["first"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
