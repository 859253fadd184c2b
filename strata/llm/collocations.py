"""Mining phrases whose words belong together."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F

from strata.llm.words import first_rows, text_blocks
from strata.session import materialize, ship_package

#: Bytes of text whose windows a task counts at once.
COUNTED_BYTES = 12 << 20
#: Bits of the map of phrases to count, which goes to all tasks (8 MB). It saves work as long as it is not full.
MAP_BITS = 1 << 26
#: Scores down to which phrases are counted, one after the other, until a language has as many as are asked for.
FLOORS = (100_000, 1_000, 0)
#: A-Z in lower case, a tab as a space, and each character that ends a phrase as a line feed.
PLAIN = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in bytes(range(256)).lower())


class Words:
    """The words of some phrases as numbers, with two zeros after each phrase.

    So the window of three words that a word leads never reaches into the next phrase.
    """

    def __init__(self, lang: str, phrases: list[bytes]) -> None:
        split = pc.ascii_split_whitespace(pa.array(phrases, pa.large_binary()).view(pa.large_string()))
        words = split.flatten()
        phrase = np.repeat(np.arange(len(split)), np.diff(split.offsets.to_numpy()))
        real = pc.binary_length(words).to_numpy() > 0
        coded = words.filter(pa.array(real)).dictionary_encode()
        self.lang, self.words = lang, pa.concat_arrays([pa.array([""], pa.large_string()), coded.dictionary])
        self.numbers = np.zeros(np.count_nonzero(real) + 2 * len(split), np.int32)
        self.numbers[np.arange(np.count_nonzero(real)) + 2 * phrase[real]] = coded.indices.to_numpy() + 1
        distinct = self.words.view(pa.large_binary()).to_numpy(zero_copy_only=False)
        self.own_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))

    def windows(self, width: int) -> list[np.ndarray]:
        """Each word and those behind it, ``width`` in all: the first of each window, the second of each, and so on."""
        return [self.numbers[i:max(0, len(self.numbers) - width + 1) + i] for i in range(width)]

    def hashes(self, *phrase: np.ndarray) -> np.ndarray:
        """A hash of each phrase, given its first words, its second words and so on. It is equal in all tasks."""
        mixed = np.full(len(phrase[0]), xxhash.xxh3_64_intdigest(self.lang), np.uint64)
        for word in phrase:
            mixed = (mixed ^ self.own_hashes[word]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return mixed.view(np.int64)

    def within(self, known: np.ndarray, *phrase: np.ndarray) -> np.ndarray:
        """Which phrases are in a map."""
        place = self.hashes(*phrase) & 8 * len(known) - 1
        return known[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0

    def count(self, *phrase: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct phrases (a row for each place in them) and how often each is given."""
        size = len(self.words)
        if size ** len(phrase) >= 1 << 63:
            return np.unique(np.stack(phrase), axis=1, return_counts=True)
        key = np.zeros(len(phrase[0]), np.int64)
        for word in phrase:
            key = key * size + word
        key, times = np.unique(key, return_counts=True)
        return np.stack([key // size ** i % size for i in reversed(range(len(phrase)))]), times


def map_words(docs: DataFrame, report: Callable[[Words], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``report`` on the words of all texts, for about ``COUNTED_BYTES`` of text and one language at a time."""
    ship_package(docs.sparkSession)

    def counted(waiting: dict[str, list[bytes]]):
        while waiting:
            yield from report(Words(*waiting.popitem()))  # the texts are let go before their words are counted

    def run(batches):
        waiting, size = defaultdict(list), 0
        for block, texts in text_blocks(batches):
            for lang, text in zip(block.column(1).to_pylist(), texts):
                waiting[lang] += text.translate(PLAIN).split(b"\n")
                size += len(text)
                if size >= COUNTED_BYTES:
                    yield from counted(waiting)
                    size = 0
        yield from counted(waiting)

    return docs.select(docs["text"].cast("binary").alias("text"), "lang").mapInArrow(run, schema)


def mark_phrases(docs: DataFrame, report: Callable[[Words, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]],
                 least: int, known: np.ndarray) -> np.ndarray:
    """Add phrases to a map with a bit for each hash: those whose numbers in ``report`` add up to ``least`` or more.

    ``report`` gets some words and the map so far. A few other phrases fall on the same bits.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def reported(words: Words):
        for phrase, times in report(words, shared.value):
            yield pa.RecordBatch.from_arrays([pa.array(phrase), pa.array(times)], names=["phrase", "n"])

    # Each task has added up its own phrases, so nothing is gained by doing so again before the shuffle. Phrases of the same
    # part of the map go to one task, which so makes that part by itself.
    place = F.pmod("phrase", F.lit(MAP_BITS)) + 1
    phrases = map_words(docs, reported, "phrase long, n long").withColumn("part", F.bitmap_bucket_number(place)).repartition("part")
    bits = phrases.groupBy("part", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least).groupBy("part").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = known.reshape(-1, 4096).copy()
    for part, own in bits.collect():
        found[part - 1] |= np.frombuffer(own, np.uint8)
    shared.destroy()
    return found.ravel()


def frequent_phrases(docs: DataFrame, least: int) -> np.ndarray:
    """A map of the phrases of two and three words that occur ``least`` times or more, and of their words."""
    def pairs(words: Words, known: np.ndarray):
        first, second = words.windows(2)
        whole = (first > 0) & (second > 0)
        phrase, times = words.count(first[whole], second[whole])
        yield words.hashes(*phrase), times

    likely = mark_phrases(docs, pairs, least, np.zeros(MAP_BITS // 8, np.uint8))

    def triples(words: Words, known: np.ndarray):
        first, second = words.windows(2)
        pair = (first > 0) & (second > 0) & words.within(known, first, second)
        inside = np.unique(np.concatenate([first[pair], second[pair]]))
        yield words.hashes(inside), np.full(len(inside), least)
        whole = pair[:-1] & pair[1:]  # a phrase is no more frequent than both of its pairs
        phrase, times = words.count(*[word[whole] for word in words.windows(3)])
        yield words.hashes(*phrase), times

    return mark_phrases(docs, triples, least, likely)


def promising_phrases(docs: DataFrame, least: int, floor: int, absorbed: int) -> np.ndarray:
    """A map of the phrases that may score ``floor`` or more, and of all that is to be counted to tell.

    The texts are looked at in blocks, which report a phrase only where it occurs at least half as often as that score takes
    by the counts of the block: a >= sqrt(share * l * r) / 2. By the Cauchy-Schwarz inequality these bounds add up to no more
    than half of that of all texts. So of a phrase that scores ``floor``, at least half of the occurrences are reported, and
    one with fewer than ``least`` / 2 is left out. The same holds for the geometric mean of the two cuts of three words, and
    for longer phrases that may hold ``absorbed`` percent of a pair.
    """
    share = floor / 1e6 * (1 - 1e-9)  # no phrase is lost by rounding
    half = (least + 1) // 2

    def pairs(words: Words, known: np.ndarray):
        first, second = words.windows(2)
        whole = (first > 0) & (second > 0)
        (first, second), times = words.count(first[whole], second[whole])
        own = np.bincount(words.numbers).astype(float)
        good = 2 * times >= np.sqrt(share * own[first] * own[second])
        yield words.hashes(first[good], second[good]), times[good]

    likely_pairs = mark_phrases(docs, pairs, half, np.zeros(MAP_BITS // 8, np.uint8))

    def triples(words: Words, known: np.ndarray):
        first, second = words.windows(2)
        whole = (first > 0) & (second > 0)
        pair, times = words.count(first[whole], second[whole])
        wanted = words.within(known, *pair)
        key = pair[0] * len(words.words) + pair[1]
        own = np.bincount(words.numbers).astype(float)
        whole = whole[:-1] & whole[1:]
        triple, inside = words.count(*[word[whole] for word in words.windows(3)])
        left, right = (np.searchsorted(key, triple[i] * len(words.words) + triple[i + 1]) for i in (0, 1))
        good = 2 * inside >= np.sqrt(share * np.sqrt(own[triple[0]] * times[right] * times[left] * own[triple[2]]))
        for part in (left, right):
            good |= wanted[part] & (200 * inside >= absorbed * times[part])
        yield words.hashes(*triple[:, good]), inside[good]

    likely = mark_phrases(docs, triples, half, likely_pairs)

    def parts(words: Words, known: np.ndarray):
        first, second, third = words.windows(3)
        triple = (first > 0) & (second > 0) & (third > 0) & words.within(known, first, second, third)
        first, second = words.windows(2)
        pair = (first > 0) & (second > 0) & words.within(known, first, second)
        pair[:-1] |= triple
        pair[1:] |= triple
        first, second = first[pair], second[pair]
        for phrase in (words.count(first, second)[0], np.unique(np.concatenate([first, second]))[None]):
            yield words.hashes(*phrase), np.ones(phrase.shape[1], np.int64)

    return mark_phrases(docs, parts, 1, likely)


def count_phrases(docs: DataFrame, known: np.ndarray, least: int = 10) -> DataFrame:
    """How often each phrase of up to three words in a map occurs, by language, if ``least`` times or more.

    Only windows of three words are counted. ROLLUP adds up those that begin alike, which gives the shorter phrases. A
    window ends early where it would go on with a phrase that is not in the map: most of the many distinct windows so
    fall together before they are shuffled.

    Returns ``lang``, ``w1``, ``w2``, ``w3`` (NULL beyond the phrase; all are NULL for the sum of all words) and ``n``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def report(words: Words):
        first, second, third = words.windows(3)
        leads = first > 0
        first, second, third = first[leads], second[leads], third[leads]
        pair = (second > 0) & words.within(shared.value, first, second)
        triple = pair & (third > 0) & words.within(shared.value, first, second, third)
        windows, times = words.count(
            np.where(words.within(shared.value, first), first, 0), np.where(pair, second, 0), np.where(triple, third, 0))
        for start in range(0, len(times), 100_000):
            part = slice(start, start + 100_000)
            led = [words.words.take(pa.array(own[part])).cast(pa.string()) for own in windows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(repeat(words.lang, len(led[0])), pa.string()), *led, pa.array(times[part])],
                names=["lang", "w1", "w2", "w3", "n"])

    windows = map_words(docs, report, "lang string, w1 string, w2 string, w3 string, n long")
    counted = materialize(docs.sparkSession.sql(
        "SELECT lang, w1, w2, w3, sum(n) AS n FROM {windows} GROUP BY lang, ROLLUP (w1, w2, w3) "
        "HAVING n >= {least} AND NOT (w1 <=> '' OR w2 <=> '' OR w3 <=> '')", windows=windows, least=least), "phrases")
    shared.destroy()
    return counted


def score_phrases(counted: DataFrame, absorbed: int) -> DataFrame:
    """Score counted phrases by their lowest cut, and leave out those that mostly stand inside a longer one.

    A phrase that is in the map only by chance may have parts that were not counted. It has no score.
    """
    count = counted.selectExpr("lang", "concat_ws(' ', w1, w2, w3) AS part", "n")
    phrases = counted.where("w2 IS NOT NULL").selectExpr("lang", "w1", "w2", "w3", "concat_ws(' ', w1, w2, w3) AS phrase", "n AS a")
    cuts = phrases.selectExpr("lang", "phrase", "a", "IF(w3 IS NULL, 1, 2) AS cuts",
                              "inline(filter(array(struct(1 AS cut, w1 AS first, concat_ws(' ', w2, w3) AS rest), "
                              "struct(2 AS cut, concat_ws(' ', w1, w2) AS first, w3 AS rest)), c -> c.rest IS NOT NULL))")
    left, right = (count.selectExpr("lang", f"part AS {part}", f"n AS {n}") for part, n in (("first", "l"), ("rest", "r")))
    exact = "CAST(1000000 AS DECIMAL(38, 0)) * a * a DIV (CAST(l AS DECIMAL(38, 0)) * r)"
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).groupBy("lang", "phrase", "a", "cuts").agg(
        F.expr(f"min(struct({exact} AS score, cut, l, r)) AS lowest"), F.count("*").alias("known")).where("known = cuts")
    longer = phrases.where("w3 IS NOT NULL").selectExpr(
        "lang", "a AS inside", "explode(array(concat_ws(' ', w1, w2), concat_ws(' ', w2, w3))) AS phrase"
    ).groupBy("lang", "phrase").agg(F.max("inside").alias("inside"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(f"inside IS NULL OR 100 * inside < {absorbed} * a")
    total = count.where("part = ''").selectExpr("lang", "n")
    return kept.selectExpr("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score").join(total, "lang")


def find_collocations(docs: DataFrame, least: int = 10, top: int = 2000, absorbed: int = 50) -> DataFrame:
    """The phrases of two and three words that occur together far more often than their words would by chance.

    ``docs`` has ``text`` and ``lang``. Words are parted by spaces and tabs, phrases end at punctuation and line ends, and
    A-Z count as lower case. A phrase occurs ``a`` times, at least ``least``. Cut in two, its parts occur ``l`` and ``r``
    times; its score is a million times a * a / (l * r), by the cut that scores lowest (of equal ones the first).
    A phrase of which ``absorbed`` percent stand inside one longer phrase is left out.

    Returns the first ``top`` of each language: ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``; of equal scores the more frequent phrase comes first. Texts without a language
    count as ``und``. NULL and empty texts have no phrases, and every row counts, repeated ones too.

    Only phrases that may score high enough are counted. A language with fewer than ``top`` of them is gone through again
    with a lower bound, and in the end without one, so the result is that of counting all phrases.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    found = []
    for floor in FLOORS:
        known = promising_phrases(docs, least, floor, absorbed) if floor else frequent_phrases(docs, least)
        rows = score_phrases(count_phrases(docs, known, least), absorbed).where(F.col("score") >= floor)
        first = materialize(first_rows(rows, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], top), "collocations")
        full = [row.lang for row in first.where(F.col("rank") == top).select("lang").collect()]
        found.append(first.where(F.col("lang").isin(full)) if floor else first)
        docs = docs.where(~F.col("lang").isin(full))
        if docs.isEmpty():
            break
    return reduce(DataFrame.union, found).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
