"""Language identification by prediction by partial matching."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F

from strata.llm.words import WordValues, hash_share, map_texts, split_words, sum_by_text, text_blocks

UNDETERMINED = "und"
#: Bytes of text that a task scores at once.
SCORED_BYTES = 1 << 20


def gram_keys(words: list[bytes], longest: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The byte n-grams of words, each word between two spaces and read on its own.

    Returns where each word starts, and for n = 1 to ``longest`` the key of the n-gram that ends at each byte (-1 if it
    would begin before the word's leading space).
    """
    flat = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int64)
    place = np.arange(len(flat))
    last_space = np.maximum.accumulate(np.where(flat == 32, place, 0))
    room = place[1:] - last_space[:-1] + 1  # a byte and its context back to the space before it
    keys, key = [], np.zeros(len(flat) - 1, np.int64)
    for n in range(1, longest + 1):
        byte = flat[np.maximum(place[1:] - n + 1, 0)]
        key = key | byte << 8 * (n - 1)
        keys.append(np.where(n <= room, key | n << 56, -1))
    return np.flatnonzero(flat[:-1] == 32), keys, flat


@dataclass
class ContextTrees:
    """Byte context trees of several classes, with frozen counts.

    ``grams`` are sorted n-gram keys. ``bits`` has what an n-gram's last byte costs after the others, for each class, and
    NaN where that class has not seen it; ``escape`` has the cost of leaving an n-gram as a context for a shorter one (0
    where it was never a context). Both end with a row for unseen n-grams. ``start`` is the cost of leaving the empty context.
    """

    classes: list[str]
    order: int
    grams: np.ndarray
    bits: np.ndarray
    escape: np.ndarray
    start: np.ndarray

    @classmethod
    def learn(cls, counts: dict[str, tuple[list[bytes], np.ndarray]], order: int = 3) -> ContextTrees:
        """Learn from each class's distinct words and how often each occurs."""
        classes, found = sorted(counts), []
        for name in classes:
            words, times = counts[name]
            starts, keys, flat = gram_keys(words, order + 1)
            weight = np.repeat(times, np.diff(np.r_[starts, len(flat) - 1]))
            own = [np.unique(k, return_inverse=True) for k in keys]
            found.append([(u[u >= 0], np.bincount(i, weight)[u >= 0]) for u, i in own])
        grams = np.unique(np.concatenate([u for own in found for u, _ in own]))
        seen = np.zeros((len(grams) + 1, len(classes)))
        for c, own in enumerate(found):
            for u, n in own:
                seen[np.searchsorted(grams, u), c] = n
        # the context of a key is the same n-gram without its last byte; single bytes have the empty context
        length = grams >> 56
        context = np.where(length > 1, ((grams & (1 << 56) - 1) >> 8) | (length - 1) << 56, 0)
        names, group = np.unique(context, return_inverse=True)
        total = np.stack([np.bincount(group, seen[:-1, c]) for c in range(len(classes))], 1)
        kinds = np.stack([np.bincount(group, seen[:-1, c] > 0) for c in range(len(classes))], 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            leave = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
            bits = np.where(seen[:-1] > 0, -np.log2(seen[:-1] / (total + kinds)[group]), np.nan)
        escape = np.zeros_like(seen)
        known = np.searchsorted(grams, names[1:])
        inside = grams[np.minimum(known, len(grams) - 1)] == names[1:]
        escape[known[inside]] = leave[1:][inside]
        return cls(classes, order, grams, np.vstack([bits, np.full(len(classes), np.nan)]), escape, leave[0])

    def word_bits(self, words: list[bytes]) -> np.ndarray:
        """The code length of each word, with the space after it, for each class.

        A byte is coded after the longest context that its class knows. If it never followed there, an escape is paid and
        the next shorter context tried; at last each byte costs 8 bits.
        """
        if not words:
            return np.zeros((0, len(self.classes)))
        starts, keys, _ = gram_keys(words, self.order + 1)
        cost = 8 + np.broadcast_to(self.start, (len(keys[0]), len(self.classes)))
        leave = None
        for key in keys:
            row = np.searchsorted(self.grams, key)
            row[self.grams[np.minimum(row, len(self.grams) - 1)] != key] = len(self.grams)
            if leave is not None:
                cost = cost + leave
            bits = self.bits[row]
            cost = np.where(np.isnan(bits), cost, bits)
            leave = self.escape[np.r_[len(self.grams), row[:-1]]]
        return np.add.reduceat(cost, starts, axis=0)


def learn_trees(labelled: DataFrame, label: str = "lang", order: int = 3, sample_docs: int = 400) -> ContextTrees | None:
    """Learn context trees from a labelled table with ``doc_id``, ``text`` and ``label``.

    The trees are learned from about ``sample_docs`` whole documents of each class, drawn by a hash of the id; what the
    driver gets is the distinct words of those. Rows without label or text teach nothing; if there are no others, there
    are no trees (None), and every text counts as undetermined.
    """
    labelled = labelled.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    sizes = {row[0]: row[1] for row in labelled.groupBy(label).count().collect()}
    if not sizes:
        return None
    share = F.coalesce(*[F.when(F.col(label) == name, F.lit(sample_docs / size)) for name, size in sizes.items()])
    sample = labelled.where(hash_share("doc_id", 3) < share).select("doc_id", "text", F.col(label).cast("string").alias("class"))

    def count(batches):
        for block, texts in text_blocks(batches):
            for name, text in zip(block.column("class").to_pylist(), texts):
                words, times = np.unique(np.array(split_words(text), object), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(words), block.column(0).type), pa.array([name] * len(words), pa.string()),
                     pa.array(words, pa.binary()), pa.array(times, pa.int64())], names=["doc_id", "class", "word", "times"])

    words = map_texts(sample, count, "class string, word binary, times long", more=("class",))
    table = words.groupBy("class", "word").agg(F.sum("times").alias("times")).toArrow()
    counts = {}
    for name in table["class"].unique().to_pylist():
        own = table.filter(pc.equal(table["class"], name))
        counts[name] = (own["word"].to_pylist(), own["times"].to_numpy())
    return ContextTrees.learn(counts, order)


def posteriors(bits: np.ndarray) -> np.ndarray:
    """Class probabilities from code lengths, all classes being equally likely at first."""
    odds = np.exp2(bits.min(axis=1, keepdims=True) - bits)
    return odds / odds.sum(axis=1, keepdims=True)


def identify_language(docs: DataFrame, trees: ContextTrees | None, id_column: str = "doc_id") -> DataFrame:
    """The language of every whole text: that whose context tree gives it the shortest code.

    Returns the id column, ``lang_pred``, ``score`` (its probability, 0 to 1) and ``bits_per_byte`` (how well the tree
    fits), a row for each row of ``docs``. A text that is NULL or has no letter is ``und`` with score 0. Equal code
    lengths go to the language whose name is first. Contexts end at white space, so the code length of a word is the
    same everywhere and is computed once.
    """
    if trees is None:
        return docs.select(id_column, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("bits_per_byte"))
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches):
        trees = shared.value
        values, letter = WordValues(trees.word_bits), regex.compile(r"\p{L}").search
        names = np.array([*trees.classes, UNDETERMINED], object)
        for block, texts in text_blocks(batches, size=SCORED_BYTES):
            words = [split_words(text) for text in texts]
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            bits = sum_by_text(values([word for own in words for word in own]), lengths)
            chance = posteriors(bits)
            best = np.where([letter(text.decode("utf-8", "replace")) is not None for text in texts], chance.argmax(axis=1), -1)
            sizes = np.fromiter((max(1, len(text)) for text in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(names[best], pa.string()), pa.array(np.where(best < 0, 0, chance.max(axis=1))),
                 pa.array(bits.min(axis=1) / sizes)], names=[id_column, "lang_pred", "score", "bits_per_byte"])

    return map_texts(docs, run, "lang_pred string, score double, bits_per_byte double", id_column)
