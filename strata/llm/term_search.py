"""Ranked search for many items at once, straight from the texts, without an index of the documents."""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.benchmark_overlap import PLAIN
from strata.llm.words import first_rows, map_texts, text_blocks

#: Item terms that are sent to the tasks at once; more items take several passes.
ITEM_TERMS = 1_000_000
#: Scores (documents x items) and their summands that a task works on at once.
CELLS = 1 << 20
#: Numbers under which a task reports how many documents have a term at all, and how many terms there are.
DOCUMENTS, LENGTH = -1, -2


def terms_of(text: bytes) -> set[bytes]:
    """The distinct terms of a text: runs of letters, digits and bytes beyond ASCII, with A-Z in lower case."""
    return set(text.translate(PLAIN).split())


class Items:
    """The terms of all items as one automaton, and the items that each term belongs to.

    A term stands in the automaton between two spaces, so that it is found as a whole word only.
    """

    def __init__(self, items: list[tuple[int | None, set[bytes]]]) -> None:
        self.ids = [item for item, _ in items]
        numbers: dict[bytes, int] = {}
        pairs = [(numbers.setdefault(term, len(numbers)), i) for i, (_, terms) in enumerate(items) for term in terms]
        term, item = np.array(pairs, np.int64).reshape(-1, 2).T
        self.count = np.bincount(term, minlength=len(numbers))
        self.first = np.cumsum(self.count) - self.count
        self.item = item[np.argsort(term, kind="stable")]
        self.automaton = ahocorasick.Automaton()
        for word, number in numbers.items():
            self.automaton.add_word(f" {word.decode('latin-1')} ", number)
        self.automaton.make_automaton()

    def scan(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """How many terms each text has, and for each text and item term in it: text, term and occurrences."""
        lengths, found = np.zeros(len(texts), np.int64), [np.empty(0, np.int64)]
        for i, text in enumerate(texts):
            guarded = b" " + text.translate(PLAIN) + b" "
            space = np.frombuffer(guarded, np.uint8) == 32
            lengths[i] = np.count_nonzero(space[:-1] & ~space[1:])
            hits = map(itemgetter(1), self.automaton.iter(guarded.decode("latin-1")))
            found.append(np.fromiter(hits, np.int64) + i * len(self.count))
        hits, times = np.unique(np.concatenate(found), return_counts=True)
        return lengths, *np.divmod(hits, len(self.count)), times

    def add_up(self, texts: int, text: np.ndarray, term: np.ndarray, value: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Sum the values of each text's terms by item; gives blocks of texts, as the first one and texts x items."""
        size = max(1, CELLS // len(self.ids))
        for start in range(0, texts, size):
            scores = np.zeros((min(size, texts - start), len(self.ids)), np.int64)
            low, high = np.searchsorted(text, [start, start + size])
            ends = np.r_[0, np.cumsum(self.count[term[low:high]])]
            at = 0
            while at < high - low:
                stop = max(at + 1, np.searchsorted(ends, ends[at] + CELLS, "right") - 1)
                part = slice(low + at, low + stop)
                count = self.count[term[part]]
                places = np.repeat(self.first[term[part]] - np.cumsum(count) + count, count) + np.arange(count.sum())
                np.add.at(scores, (np.repeat(text[part] - start, count), self.item[places]), np.repeat(value[part], count))
                at = stop
            yield start, scores


class Best:
    """The highest-scoring documents of each item so far; of equal scores those with the smallest ids."""

    def __init__(self, items: int, top: int) -> None:
        self.top, self.least = top, np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        item, doc = np.r_[self.item, item], np.r_[self.doc, docs[row]]
        score = np.r_[self.score, scores[row, item[len(self.item):]]]
        order = np.lexsort((doc, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = place < self.top
        self.item, self.doc, self.score = item[kept], doc[order][kept], score[order][kept]
        last = place[kept] == self.top - 1
        self.least[self.item[last]] = self.score[last]


def search_documents(docs: DataFrame, items: DataFrame, top: int = 50, id_column: str = "doc_id") -> DataFrame:
    """The ``top`` documents that match each item best.

    ``docs`` has an integer id and ``text``; ``items`` has ``item_id`` and ``text``. An item's terms are looked for in
    the texts themselves, by one automaton for all items. A first pass counts in how many documents each term occurs; a
    second one scores, and each task keeps only its best documents of each item. A rare term weighs more, each further
    occurrence counts less, and a long document needs more of them.

    Returns ``item_id``, ``rank`` (from 1), the document's id and ``score``, for scores above 0; of equal scores the
    smaller id comes first. Rows of ``items`` with the same id (or none) are one item. An item without terms finds
    nothing. NULL and empty texts match nothing and count for nothing. Each row of ``docs`` is a document of its own;
    one without an id counts, but is not returned.

    Items are read in parts of about ``ITEM_TERMS`` terms, with two passes over the documents for each.
    """
    found, part, size = [], {}, 0
    for item, text in items.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).orderBy("item_id").toLocalIterator():
        if size > ITEM_TERMS and item not in part:
            found.append(_search(docs, Items(list(part.items())), top, id_column))
            part, size = {}, 0
        terms = part.setdefault(item, set())
        size -= len(terms)
        terms |= terms_of(bytes(text or b""))
        size += len(terms)
    if size:
        found.append(_search(docs, Items(list(part.items())), top, id_column))
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id long, rank int, {id_column} long, score long")
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _search(docs: DataFrame, items: Items, top: int, id_column: str) -> DataFrame:
    """``search_documents`` for one part of the items."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(items)

    def count(batches):
        held = np.zeros(len(shared.value.count), np.int64)
        documents = length = 0
        for _, texts in text_blocks(batches):
            lengths, _, term, _ = shared.value.scan(texts)
            documents, length = documents + np.count_nonzero(lengths), length + lengths.sum()
            held += np.bincount(term, minlength=len(held))
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(terms) + 2, pa.int64()), pa.array(np.r_[terms, DOCUMENTS, LENGTH]), pa.array(np.r_[held[terms], documents, length])],
            names=[id_column, "term", "n"])

    totals = map_texts(docs.withColumn(id_column, F.col(id_column).cast("long")), count, "term long, n long", id_column)
    held = {term: n for term, n in totals.groupBy("term").agg(F.sum("n")).collect()}
    documents, length = held.pop(DOCUMENTS, 0), max(1, held.pop(LENGTH, 0))
    weights = np.zeros(len(items.count), np.int64)
    for term, n in held.items():
        weights[term] = np.floor(1000 * np.log((2 * documents + 2) / (2 * n + 1)))

    def score(batches):
        best = Best(len(shared.value.ids), top)
        for block, texts in text_blocks(batches):
            lengths, text, term, times = shared.value.scan(texts)
            ids, known = block.column(0).fill_null(0).to_numpy(), block.column(0).is_valid().to_numpy(zero_copy_only=False)
            norm = 50 + 50 * lengths * documents // length
            value = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * norm[text]))
            for start, scores in shared.value.add_up(len(texts), text, term, value):
                part = slice(start, start + len(scores))
                best.add(ids[part][known[part]], scores[known[part]])
        item_ids = pa.array(shared.value.ids, pa.int64()).take(pa.array(best.item))
        yield pa.RecordBatch.from_arrays([pa.array(best.doc), item_ids, pa.array(best.score)], names=[id_column, "item_id", "score"])

    scored = map_texts(docs.withColumn(id_column, F.col(id_column).cast("long")), score, "item_id long, score long", id_column)
    return first_rows(scored, ["item_id"], [F.desc("score"), F.col(id_column)], top).select("item_id", "rank", id_column, "score")
