"""Log-likelihood of whole documents under a gated recurrent language model."""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from strata.llm.words import hash_share, map_texts, split_words, text_blocks
from strata.session import materialize, ship_package

#: Symbols that the network knows: the most frequent words, the end, and buckets of all other words by their last bytes.
WORDS, BUCKETS = 4000, 63
#: Words whose counts are sent to all tasks; the counts of others are joined.
LISTED = 400_000
EMBEDDING = HIDDEN = 24
#: Texts that are read side by side, and steps after which training stops passing errors back. The state is carried on.
LANES, WINDOW = 256, 16
PARTS = 32


def bucket(word: bytes) -> int:
    """The bucket of a word that the network has no symbol for."""
    return zlib.crc32(word[-2:]) % BUCKETS


@dataclass
class Lexicon:
    """Word counts as the tasks need them. ``symbol`` 0 is the end of a text; symbols stand by class, frequent ones first."""

    words: list[bytes]
    counts: np.ndarray
    symbol: np.ndarray
    bucket_symbol: np.ndarray
    weight: np.ndarray
    spread: np.ndarray
    bounds: np.ndarray
    tokens: int
    kinds: int
    texts: int


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts (``word`` in UTF-8, ``n``)."""
    def run(batches):
        counts = Counter()

        def flush():
            return pa.RecordBatch.from_arrays(
                [pa.nulls(len(counts), pa.int64()), pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                names=["doc_id", "word", "n"])

        for _, texts in text_blocks(batches):
            for text in texts:
                counts.update(split_words(text))
            if len(counts) > 500_000:
                yield flush()
                counts.clear()
        yield flush()

    words = map_texts(docs.select(F.lit(None).cast("long").alias("doc_id"), "text"), run, "word binary, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(counts: DataFrame, texts: int) -> Lexicon:
    """Choose the listed words and the network's symbols by their counts, ties all in or all out."""
    sizes = sorted(map(tuple, counts.groupBy("n").agg(F.count("*")).collect()), reverse=True)
    held = np.cumsum([0, *(many for _, many in sizes)])
    least = lambda most: next((n + 1 for (n, _), total in zip(sizes, held[1:]) if total > most), 1)
    own, listed = least(WORDS), least(LISTED)
    table = counts.where(F.col("n") >= listed).orderBy(F.desc("n"), "word").toArrow()
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    tail = F.pmod(F.crc32(F.substring("word", -2, 2)), F.lit(BUCKETS))
    rare = np.zeros((BUCKETS, 2))
    for key, total, kinds in counts.where(F.col("n") < own).groupBy(tail).agg(F.sum("n"), F.count("*")).collect():
        rare[key] = total, kinds
    frequent = int((n >= own).sum())
    weight = np.concatenate([[texts + 1], n[:frequent] + 1, rare.sum(axis=1) + 1]).astype(float)
    order = np.r_[0, 1 + np.argsort(-weight[1:], kind="stable")]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    # classes hold equal parts of the summed square roots of the counts, so frequent words are in small classes
    share = np.cumsum(np.sqrt(weight[order]))
    classes = (share / share[-1] * 0.999999 * max(1, int(len(order) ** 0.5))).astype(int)
    bounds = np.r_[np.flatnonzero(np.r_[True, np.diff(classes) > 0]), len(order)]
    spread = np.zeros(len(order))
    spread[place[1 + frequent:]] = np.log10(rare.sum(axis=1) + 1)
    symbol = np.full(len(words), -1)
    symbol[:frequent] = place[1:1 + frequent]
    return Lexicon(words, n, symbol, place[1 + frequent:], weight[order], spread, bounds,
                   int(sum(a * b for a, b in sizes)) + texts, int(held[-1]) + (texts > 0), texts)


class Network:
    """A gated recurrent network. It predicts the class of the next symbol, then the symbol within the class."""

    def __init__(self, lexicon: Lexicon) -> None:
        rng = np.random.default_rng(0)
        self.bounds, size, kinds = lexicon.bounds, len(lexicon.weight), len(lexicon.bounds) - 1
        self.kind = np.repeat(np.arange(kinds), np.diff(self.bounds))
        mass = np.add.reduceat(lexicon.weight, self.bounds[:-1])
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.weights = {
            "embedding": rng.normal(0, 0.3, (size, EMBEDDING)), "input": draw(EMBEDDING, 3 * HIDDEN), "gate": np.zeros(3 * HIDDEN),
            "state": draw(HIDDEN, 3 * HIDDEN), "kinds": 0.1 * draw(HIDDEN, kinds).T, "kind_bias": np.log(mass / mass.sum()),
            "symbols": rng.normal(0, 0.02, (size, HIDDEN)), "symbol_bias": np.log(lexicon.weight / mass[self.kind]),
        }
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def flat(self) -> np.ndarray:
        return np.concatenate([value.ravel() for value in self.weights.values()])

    def load(self, flat: np.ndarray) -> None:
        for name, value in self.weights.items():
            self.weights[name], flat = flat[:value.size].reshape(value.shape).astype(np.float32), flat[value.size:]

    def read(self, symbols: np.ndarray, state: np.ndarray, gates: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """States after each step, and what training needs of the steps. A new text begins with an empty state."""
        goes_on, inner = (symbols != 0)[..., None], self.weights["state"]
        states, before, new, hidden = (np.empty((*symbols.shape, size), np.float32) for size in (HIDDEN, HIDDEN, HIDDEN, 3 * HIDDEN))
        both = np.empty((*symbols.shape, 2 * HIDDEN), np.float32)
        for t in range(len(symbols)):
            np.multiply(state, goes_on[t], out=before[t])
            np.matmul(before[t], inner, out=hidden[t])
            both[t] = 0.5 + 0.5 * np.tanh(0.5 * (gates[t, :, :2 * HIDDEN] + hidden[t, :, :2 * HIDDEN]))
            np.tanh(gates[t, :, 2 * HIDDEN:] + both[t, :, HIDDEN:] * hidden[t, :, 2 * HIDDEN:], out=new[t])
            states[t] = state = new[t] + both[t, :, :HIDDEN] * (before[t] - new[t])
        return states, (before, both[..., :HIDDEN], both[..., HIDDEN:], new, hidden[..., 2 * HIDDEN:])

    def predict(self, states: np.ndarray, targets: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each target; with ``slopes``, adds up those of the weights and returns the states' too."""
        w, order = self.weights, np.argsort(self.kind[targets], kind="stable")
        states, targets = states[order], targets[order]
        kinds, chance, back = self.kind[targets], np.zeros(len(targets), np.float32), np.zeros_like(states)

        def choose(part: slice, chosen: np.ndarray, weights: str, bias: str, rows: slice):
            """Add the chance of each chosen row of ``weights`` among ``rows``."""
            here, own, places = states[part], w[weights][rows], np.arange(len(chosen))
            logits = own @ here.T + w[bias][rows, None]
            logits -= logits.max(axis=0)
            picked = logits[chosen, places]
            np.exp(logits, out=logits)
            total = logits.sum(axis=0)
            chance[part] += picked - np.log(total)
            if slopes is not None:
                logits /= total
                logits[chosen, places] -= 1
                slopes[weights][rows] += logits @ here
                slopes[bias][rows] += logits.sum(axis=1)
                back[part] += logits.T @ own

        choose(slice(None), kinds, "kinds", "kind_bias", slice(None))
        ends = np.cumsum(np.bincount(kinds, minlength=len(self.bounds) - 1))
        for start, end, first, last in zip(np.r_[0, ends[:-1]], ends, self.bounds, self.bounds[1:]):
            if start < end and last - first > 1:
                choose(slice(start, end), targets[start:end] - first, "symbols", "symbol_bias", slice(first, last))
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return chance[place], back[place]

    def learn(self, blocks: Iterable[tuple[np.ndarray, np.ndarray]], rate: float) -> int:
        """Truncated backpropagation through time, with step sizes that fall for weights that have moved much.

        ``blocks`` are texts as symbols, one after the other, and the length of each.
        """
        w, moved, seen = self.weights, {name: np.full_like(value, 1e-4) for name, value in self.weights.items()}, 0
        state = np.zeros((LANES, HIDDEN), np.float32)
        for lanes, given, wanted, real, _ in lane_windows(blocks):
            inputs = w["embedding"][given]
            states, kept = self.read(given, state[lanes], inputs @ w["input"] + w["gate"])
            slopes = {name: np.zeros_like(value) for name, value in w.items() if name != "embedding"}
            down = np.zeros_like(states)
            down[real] = self.predict(states[real], wanted[real], slopes)[1]
            before, keep, reset, new, inner = kept
            to_keep, to_new = (before - new) * keep * (1 - keep), (1 - keep) * (1 - new ** 2)
            to_reset, goes_on = to_new * inner * reset * (1 - reset), (given != 0)[..., None]
            gates, back, turned = np.empty((*given.shape, 3 * HIDDEN), np.float32), np.zeros_like(states[0]), w["state"].T.copy()
            for t in range(len(given) - 1, -1, -1):
                back += down[t]
                down[t] = back
                gates[t, :, :HIDDEN] = back * to_keep[t]
                gates[t, :, HIDDEN:2 * HIDDEN] = back * to_reset[t]
                gates[t, :, 2 * HIDDEN:] = back * to_new[t] * reset[t]
                back = (back * keep[t] + gates[t] @ turned) * goes_on[t]
            slopes["state"] += before.reshape(-1, HIDDEN).T @ gates.reshape(-1, 3 * HIDDEN)
            gates[..., 2 * HIDDEN:] = down * to_new
            flat = gates.reshape(-1, 3 * HIDDEN)
            slopes["input"] += inputs.reshape(-1, EMBEDDING).T @ flat
            slopes["gate"] += flat.sum(axis=0)
            order = np.argsort(given, axis=None, kind="stable")
            met, starts = np.unique(given.ravel()[order], return_index=True)
            slopes["embedding"] = np.add.reduceat((flat @ w["input"].T)[order], starts)
            count = int(real.sum())
            for name, slope in slopes.items():
                rows = met if name == "embedding" else slice(None)  # other symbols' embeddings have no slope
                slope /= count
                moved[name][rows] += slope ** 2
                w[name][rows] -= rate * slope / np.sqrt(moved[name][rows])
            state[lanes], seen = states[-1], seen + count
        return seen

    def score(self, blocks: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Log10 probability of each symbol after those before it in its text, with the number of the text, as they are read."""
        gates = self.weights["embedding"] @ self.weights["input"] + self.weights["gate"]
        state = np.zeros((LANES, HIDDEN), np.float32)
        for lanes, given, wanted, real, texts in lane_windows(blocks):
            states, _ = self.read(given, state[lanes], gates[given])
            state[lanes] = states[-1]
            yield texts[real], self.predict(states[real], wanted[real])[0] / np.log(10)


def lane_windows(blocks: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Line texts up in lanes that are read side by side, and cut the lanes into windows.

    A lane goes on with the next text where its last one ends, also across blocks, so a long text does not hold up others.
    Gives the lanes in use and, by step and lane, the symbol before, the symbol, whether there is one, and its text's number.
    Only at the end do lanes run out. The fewer are left, the longer the windows, up to 16 times.
    """
    # the lanes one after the other; each begins with the symbol that was read last, at first an end
    symbols, texts, held, count = np.zeros(LANES, np.int64), np.zeros(LANES, np.int64), np.ones(LANES, np.int64), 0

    def cut(until: int):
        first, order = np.cumsum(held) - held, np.argsort(-held, kind="stable")
        start = 0
        while start < until - 1:
            lanes = order[:np.count_nonzero(held > start + 1)]
            steps = np.arange(min(WINDOW * min(16, LANES // len(lanes)), until - 1 - start) + 1)[:, None]
            places = np.minimum(first[lanes] + start + steps, len(symbols) - 1)
            yield lanes, symbols[places[:-1]], symbols[places[1:]], start + steps[1:] < held[lanes], texts[places[1:]]
            start += len(steps) - 1

    for added, lengths in blocks:
        heap, lane = [(int(n), i) for i, n in enumerate(held)], np.empty(len(lengths), np.int64)
        heapq.heapify(heap)
        for i in np.argsort(-lengths, kind="stable"):
            size, lane[i] = heap[0]
            heapq.heapreplace(heap, (size + int(lengths[i]), int(lane[i])))
        lane, sizes = np.r_[np.arange(LANES), lane], np.r_[held, lengths]
        order = np.argsort(lane, kind="stable")
        places = spans((np.cumsum(sizes) - sizes)[order], sizes[order])
        symbols = np.r_[symbols, added][places]
        texts = np.r_[texts, np.repeat(np.arange(count, count + len(lengths)), lengths)][places]
        held, count = np.bincount(lane, sizes, LANES).astype(np.int64), count + len(lengths)
        full = (held.min() - 1) // WINDOW * WINDOW
        yield from cut(full + 1)
        places = spans(np.cumsum(held) - held + full, held - full)
        symbols, texts, held = symbols[places], texts[places], held - full
    yield from cut(held.max())


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places in some spans, given where each begins and how long it is."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Reader:
    """Turns texts into symbols, with the counts of their words."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.lexicon, self.index = lexicon, {word: i for i, word in enumerate(lexicon.words)}
        buckets = np.fromiter(map(bucket, lexicon.words), np.int64, len(lexicon.words))
        rare = lexicon.symbol < 0
        # the last row stands for the end of a text
        self.symbols = np.r_[np.where(rare, lexicon.bucket_symbol[buckets], lexicon.symbol), 0]
        self.rare, self.gain = np.r_[rare, False], np.log10(np.r_[lexicon.counts, lexicon.texts] + 1.0)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Symbols in a text each, listed numbers of the words (-1 for others), lengths with the end, and the other words."""
        words, end = [], len(self.index)
        lengths = np.empty(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = split_words(text)
            lengths[i] = len(own) + 1
            words += own
            words.append(None)
        self.index[None] = end
        ids = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        del self.index[None]
        symbols, unlisted = self.symbols[ids], np.flatnonzero(ids < 0)
        others = [words[i] for i in unlisted]
        symbols[unlisted] = self.lexicon.bucket_symbol[np.fromiter(map(bucket, others), np.int64, len(others))]
        return symbols, ids, lengths, others


def draw_first(docs: DataFrame, share: float) -> DataFrame:
    """The part ``share`` of the documents for one task, in a fixed order. All tasks look for them, and only they are sent."""
    return docs.where(hash_share("doc_id", 5) < share).repartition(1).sortWithinPartitions("doc_id")


def train_network(docs: DataFrame, lexicon: Lexicon, share: float = 1.0, warm_docs: int = 3000) -> Network:
    """Train on all documents, or on the part ``share`` of them, drawn by a hash of the id, wherever they lie.

    One task first trains on about ``warm_docs`` documents. From there every task trains on its own documents, and the
    weights are averaged by the symbols seen. What the averaging moves grows with the number of tasks, not of documents.
    """
    network, context = Network(lexicon), docs.sparkSession.sparkContext
    lexicon_ = context.broadcast(lexicon)

    def train(sample: DataFrame, rate: float) -> None:
        start = context.broadcast(network.flat())

        def run(batches):
            own, read = Network(lexicon_.value), Reader(lexicon_.value)
            own.load(start.value)

            seen = own.learn((read(texts)[:3:2] for _, texts in text_blocks(batches)), rate)
            if seen:
                parts = np.array_split(own.flat() * np.float64(seen), PARTS)
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(PARTS, pa.int64()), pa.array(range(PARTS), pa.int64()), pa.array([seen] * PARTS, pa.int64()),
                     pa.array([part.astype(np.float32).tobytes() for part in parts])], names=["doc_id", "part", "seen", "weights"])

        def add(key, table):
            total = sum(np.frombuffer(part, np.float32).astype(float) for part in table["weights"].to_pylist())
            mean = total / sum(table["seen"].to_pylist())
            return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "weights": [mean.tobytes()]})

        trained = map_texts(sample.select(F.lit(None).cast("long").alias("doc_id"), "text"), run,
                            "part long, seen long, weights binary")
        parts = trained.groupBy("part").applyInArrow(add, "part long, weights binary").collect()
        if parts:
            network.load(np.frombuffer(b"".join(row[1] for row in sorted(map(tuple, parts))), float))

    train(draw_first(docs, warm_docs / max(1, lexicon.texts)), 0.1)
    train(docs.where(hash_share("doc_id", 5) >= 1 - share), 0.03)
    return network


def score_documents(docs: DataFrame, training: DataFrame, share: float = 1.0) -> DataFrame:
    """Score every whole text of ``docs`` under a model learned from ``training`` (both ``doc_id`` and ``text``).

    A text is its words and an end. Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by word counts with one added to each) and ``score`` (by the network), a row for each row
    of ``docs``. NULL and empty texts are an end alone. Repeated rows are scored each.

    Words are counted over all of ``training``. The network predicts frequent words as such and others by bucket; within a
    bucket a word's share follows its count, so every word has a probability. Counts of rare words are joined, not sent around.
    """
    ship_package(docs.sparkSession)
    counts = materialize(count_words(training), "counts")
    lexicon = build_lexicon(counts, training.count())
    network = train_network(training, lexicon, share)
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, network.flat()))

    def run(batches):
        lexicon, weights = shared.value
        network, read, key = Network(lexicon), Reader(lexicon), TaskContext.get().partitionId() << 33
        network.load(weights)
        waiting, left, chance, done = deque(), np.zeros(0, np.int64), np.zeros(0), 0

        def blocks():
            nonlocal left, chance
            for block, texts in text_blocks(batches):
                symbols, ids, lengths, others = read(texts)
                owner, known = np.repeat(np.arange(len(texts)), lengths), ids >= 0
                gain = np.where(known, read.gain[ids], 0)
                add = lambda values: np.bincount(owner, values, len(texts))
                other = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(add(~known))].astype(np.int32)), pa.array(others, pa.binary()))
                seen = known & ((ids < len(lexicon.words)) | (lexicon.texts > 0))
                rows = np.arange(len(texts))
                # the ids are copied, as the column would keep the texts in memory
                waiting.append([block.column(0).take(pa.array(rows)), pa.array(key + done + len(left) + rows), pa.array(lengths),
                                pa.array(add(seen).astype(np.int64)), pa.array(add(gain)), other])
                left, chance = np.r_[left, lengths], np.r_[chance, add(gain * read.rare[ids] - lexicon.spread[symbols])]
                yield symbols, lengths

        for texts, values in network.score(blocks()):
            left -= np.bincount(texts - done, minlength=len(left))
            chance += np.bincount(texts - done, values, len(left))
            while waiting and not left[:len(waiting[0][0])].any():
                *columns, other = waiting.popleft()
                size = len(other)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(chance[:size]), other],
                                                 names=["doc_id", "row", "n_tokens", "n_known", "gain", "chance", "others"])
                left, chance, done = left[size:], chance[size:], done + size

    scored = materialize(map_texts(docs, run, "row long, n_tokens long, n_known long, gain double, chance double, others array<binary>"), "scored")
    unlisted = scored.select("row", F.explode("others").alias("word"))
    rest = unlisted.join(counts, "word").groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("extra"))
    more, extra = F.coalesce("more", F.lit(0)), F.coalesce("extra", F.lit(0.0))
    floor = float(np.log10(lexicon.tokens + lexicon.kinds + 1))
    return scored.drop("others").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("gain") + extra - F.col("n_tokens") * floor).alias("base_score"), (F.col("chance") + extra).alias("score"))
