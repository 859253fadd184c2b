"""Finding documents that contain passages of benchmark items, whole or in another order."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.words import map_texts, text_blocks

#: Words of benchmark text that are sent to the tasks at once; a larger benchmark takes several passes.
BENCHMARK_WORDS = 2_000_000
#: ASCII letters in lower case, digits and all bytes beyond ASCII as they are; everything else is white space.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
BASE = np.uint64(0x9E3779B97F4A7C15)
OVERLAP = "item_id long, item_words int, matched_words int, coverage double, " \
          "tiles array<struct<item_start:int,doc_start:int,words:int>>"


def plain_words(text: bytes) -> list[bytes]:
    """The words of a text without case and punctuation."""
    if not text.isascii():
        text = text.decode("utf-8", "replace").lower().encode()
    return text.translate(PLAIN).split()


def window_hashes(numbers: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``width`` words."""
    count = len(numbers) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    hashes = np.zeros(count, np.uint64)
    for i in range(width):
        hashes = hashes * BASE + numbers[i:i + count].astype(np.uint64)
    return hashes


def tile(item: np.ndarray, text: np.ndarray, at_item: np.ndarray, at_text: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: cover an item with its longest matches in a text, none overlapping another.

    ``at_item`` and ``at_text`` are the places where windows of ``width`` words agree. Neighbouring windows form
    maximal matches. The longest is marked first, on both sides; what is left of the others, if still ``width`` words
    long, competes again.
    """
    order = np.lexsort((at_item, at_text - at_item))
    i, j = at_item[order], at_text[order]
    starts = np.flatnonzero(np.r_[True, (np.diff(i) != 1) | (np.diff(j) != 1)])
    lengths = np.diff(np.r_[starts, len(i)]) + width - 1
    heap = [(-int(n), int(i[s]), int(j[s])) for s, n in zip(starts, lengths)]
    heapq.heapify(heap)
    free_item, free_text, tiles = np.ones(len(item), bool), {}, []
    while heap:
        n, a, b = heapq.heappop(heap)
        n = -n
        free = free_item[a:a + n] & np.fromiter((b + k not in free_text for k in range(n)), bool, n)
        if free.all():
            free_item[a:a + n] = False
            free_text.update(dict.fromkeys(range(b, b + n)))
            tiles.append((a, b, n))
            continue
        edges = np.flatnonzero(np.diff(np.r_[False, free, False]))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= width:
                heapq.heappush(heap, (start - end, a + start, b + start))
    return sorted(tiles)


class Benchmark:
    """Benchmark items, with an index of their windows."""

    def __init__(self, items: list[tuple[int | None, list[bytes]]], width: int) -> None:
        self.width, self.numbers = width, {}
        for _, words in items:
            for word in words:
                self.numbers.setdefault(word, len(self.numbers) + 1)
        self.ids = [item for item, _ in items]
        self.words = [self.number(words) for _, words in items]
        hashes = [window_hashes(words, width) for words in self.words]
        sizes = [len(h) for h in hashes]
        all_hashes = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        order = np.argsort(all_hashes, kind="stable")
        self.hashes = all_hashes[order]
        self.item = np.repeat(np.arange(len(items)), sizes)[order]
        self.place = np.concatenate([np.arange(n) for n in sizes] or [np.empty(0, int)])[order]

    def number(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))

    def overlaps(self, text: bytes, least: float) -> Iterator[tuple]:
        """The items that a text covers by at least ``least``, with their tiles."""
        numbers = self.number(plain_words(text))
        unknown = np.concatenate([[0], np.cumsum(numbers == 0)])
        places = np.flatnonzero(unknown[self.width:] == unknown[:-self.width]) if len(numbers) >= self.width else []
        if not len(places) or not len(self.hashes):
            return
        windows = numbers[places[:, None] + np.arange(self.width)]
        hashes = np.zeros(len(places), np.uint64)
        for i in range(self.width):
            hashes = hashes * BASE + windows[:, i].astype(np.uint64)
        low, high = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        count = high - low
        if not count.any():
            return
        seeds = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        at_text = np.repeat(places, count)
        for item in np.unique(self.item[seeds]).tolist():
            own = self.item[seeds] == item
            words, a, b = self.words[item], self.place[seeds[own]], at_text[own]
            same = (words[a[:, None] + np.arange(self.width)] == numbers[b[:, None] + np.arange(self.width)]).all(axis=1)
            tiles = tile(words, numbers, a[same], b[same], self.width) if same.any() else []
            matched = sum(n for _, _, n in tiles)
            if tiles and matched >= least * len(words):
                yield self.ids[item], len(words), matched, matched / len(words), tiles


def find_overlaps(docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.5,
                  id_column: str = "doc_id") -> DataFrame:
    """Documents that hold at least the share ``least`` of a benchmark item's words.

    ``docs`` has an id and ``text``; ``benchmark`` has ``item_id`` and ``text``. Case and punctuation are ignored.
    Windows of ``width`` words that a text shares with an item are seeds; the item is then tiled with the longest
    matches, so a passage counts in whatever order its parts stand. Returns a row for each document and item: the id,
    ``item_id``, ``item_words``, ``matched_words``, ``coverage`` and ``tiles`` (positions in words). NULL or empty texts
    and items of fewer than ``width`` words match nothing; repeated rows are reported for each.

    The benchmark is read in parts of at most ``BENCHMARK_WORDS`` words, with a pass over the documents for each.
    """
    found, part, size = None, [], 0

    def search(items):
        index = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches):
            items = Benchmark(index.value, width)
            for block, texts in text_blocks(batches):
                rows = [(i, *row) for i, text in enumerate(texts) for row in items.overlaps(text, least)]
                columns = list(zip(*rows)) or [()] * 6
                tiles = pa.array([[dict(zip(("item_start", "doc_start", "words"), t)) for t in ts] for ts in columns[5]],
                                 pa.list_(pa.struct([(n, pa.int32()) for n in ("item_start", "doc_start", "words")])))
                yield pa.RecordBatch.from_arrays(
                    [block.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int32()),
                     pa.array(columns[4], pa.float64()), tiles],
                    names=[id_column, "item_id", "item_words", "matched_words", "coverage", "tiles"])

        return map_texts(docs, run, OVERLAP, id_column)

    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).toLocalIterator():
        words = plain_words(bytes(row[1] or b""))
        if part and size + len(words) > BENCHMARK_WORDS:
            found = search(part) if found is None else found.union(search(part))
            part, size = [], 0
        part.append((row[0], words))
        size += len(words)
    last = search(part)
    return last if found is None else found.union(last)
