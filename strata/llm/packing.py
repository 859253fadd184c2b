"""Packing tokenised documents into training windows of equal length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from strata.llm.token_counts import byte_letters
from strata.llm.words import WordNumbers, map_texts, text_blocks

#: Partly filled windows that a task holds at once.
OPEN_WINDOWS = 1024
#: Distinct words that a Python process remembers before it starts afresh. Results do not depend on it.
ENCODED_WORDS = 1_000_000
#: Marks that always make a token of their own behind a letter, if white space follows.
MARKS = frozenset(".,;:!?")
#: Part of a document in a window: document id, tokens of the document, tokens before the part, token ids.
Piece = tuple[object, int, int, np.ndarray]
#: Sequence number, tokens before the piece in the sequence, piece.
Placed = tuple[int, int, Piece]


def has_word_ends(spec: dict) -> bool:
    """Whether a vocabulary file lower-cases texts and splits them at white space, letters and marks before it merges."""
    steps = [(spec.get(part) or {}).get(name, []) for part, name in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
    return (bool(spec["model"].get("end_of_word_suffix")) and [[step["type"] for step in own] for own in steps]
            == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]])


class TokenIds:
    """Token ids of texts, as the ``tokenizers`` library gives them.

    Under a lower-casing vocabulary with word ends, white space only separates tokens, so each distinct word is encoded
    once and remembered. Words of letters alone, with a mark behind them or not, go straight to the library's byte-pair
    model; its other steps would leave them as they are and take most of the time.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has a core of its own
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = has_word_ends(json.loads(vocabulary))
        if self.by_word:
            self.model, self.letters = Tokenizer(self.tokenizer.model), byte_letters()
            names = self.tokenizer.get_vocab()
            self.last = np.zeros(max(names.values()) + 1, bool)
            self.last[[number for name, number in names.items() if name.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.numbers, self.ids = WordNumbers(), np.empty(0, np.uint32)
        self.start, self.size = np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words."""
        text = b"\n".join(words).decode("utf-8", "replace")
        settled = is_normalized("NFC", text)
        parts, others, counts = [], [], []
        for word, lower in zip(text.split("\n"), text.replace("Σ", "σ").lower().split("\n")):
            mark = lower[-1:]
            if mark in MARKS:
                lower = lower[:-1]
            if not lower.isalpha() or not (settled or is_normalized("NFC", word)):
                others.append(word)
                counts.append(0)
                continue
            parts.append(lower if lower.isascii() else "".join([self.letters[byte] for byte in lower.encode()]))
            if mark in MARKS:
                parts.append(mark)
                counts.append(2)
            else:
                counts.append(1)
        plain = self.model.encode(parts, is_pretokenized=True, add_special_tokens=False).ids if parts else []
        plain, others, counts = np.array(plain, np.uint32), self.encode(others), np.array(counts)
        ends = np.r_[0, np.flatnonzero(self.last[plain]) + 1][np.cumsum(counts)]
        size = np.diff(ends, prepend=0)
        size[counts == 0] = list(map(len, others))
        start = ends - size
        start[counts == 0] = len(plain) + np.cumsum(size[counts == 0]) - size[counts == 0]
        self.start, self.size = np.r_[self.start, start + len(self.ids)], np.r_[self.size, size]
        self.ids = np.r_[self.ids, plain, np.fromiter(chain.from_iterable(others), np.uint32)]

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(ids, np.uint32) for ids in self.encode([text.decode("utf-8", "replace") for text in texts])]
        if len(self.numbers) > ENCODED_WORDS:
            self.forget()
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).view(pa.large_string()))
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))
        if self.numbers.fresh:
            self.learn(self.numbers.fresh)
            self.numbers.fresh = []
        number = numbers[coded.indices.to_numpy()]
        size = self.size[number]
        ends = np.r_[0, np.cumsum(size)]
        ids = self.ids[np.repeat(self.start[number] - ends[:-1], size) + np.arange(ends[-1])]
        return np.split(ids, ends[split.offsets.to_numpy()[1:-1]])


@lru_cache(maxsize=1)
def token_ids(vocabulary: str) -> TokenIds:
    """The encoder of a Python process, which keeps its words from one task to the next."""
    return TokenIds(vocabulary)


class Windows:
    """Sum-of-squares packing of pieces into windows.

    ``levels`` counts the partly filled windows by how many tokens they hold. A piece goes to the level that leaves the
    sum of the squared counts smallest: this keeps windows of many different fill levels at hand, so that most pieces
    find one that they fill up.
    """

    def __init__(self, size: int, first: int) -> None:
        self.size, self.next = size, first
        self.levels = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def close(self, pieces: list[Piece]) -> Iterator[Placed]:
        """Give a window its number."""
        offset = 0
        for piece in pieces:
            yield self.next, offset, piece
            offset += len(piece[3])
        self.next += 1

    def store(self, level: int, pieces: list[Piece]) -> None:
        self.open.setdefault(level, []).append(pieces)
        self.levels[level] += 1

    def add(self, piece: Piece) -> Iterator[Placed]:
        """Place a piece shorter than a window; gives what is in the window if that is now full."""
        length = len(piece[3])
        arriving = 2 * self.levels[length:] + 1
        arriving[-1] = 0  # a full window is no longer counted
        leaving = self.levels[:self.size - length + 1]
        change = np.where(leaving > 0, arriving + 1 - 2 * leaving, np.iinfo(np.int64).max)
        change[0] = arriving[0]  # a new window
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.levels[level] -= 1
        pieces.append(piece)
        if level + length == self.size:
            yield from self.close(pieces)
            return
        self.store(level + length, pieces)
        if self.levels.sum() > OPEN_WINDOWS:
            yield from self.merge()

    def merge(self, last: bool = False) -> Iterator[Placed]:
        """Fill up all partly filled windows from each other, cutting pieces; what is left over stays in one.

        At the end (``last``), that rest becomes windows whose lengths are powers of two.
        """
        waiting = [piece for level in sorted(self.open, reverse=True) for pieces in self.open[level] for piece in pieces]
        left = sum(len(piece[3]) for piece in waiting)
        self.open, self.levels[:] = {}, 0
        room, pieces = self.room(left, last), []
        waiting.reverse()
        while waiting:
            doc, total, start, ids = waiting.pop()
            pieces.append((doc, total, start, ids[:room]))
            if len(ids) > room:
                waiting.append((doc, total, start + room, ids[room:]))
            taken = min(len(ids), room)
            room, left = room - taken, left - taken
            if not room:
                yield from self.close(pieces)
                room, pieces = self.room(left, last), []
        if pieces:
            self.store(sum(len(piece[3]) for piece in pieces), pieces)

    def room(self, left: int, last: bool) -> int:
        """Length of the next window to fill from so many tokens."""
        return self.size if left >= self.size or not last else 1 << max(left.bit_length() - 1, 0)


def pack_documents(docs: DataFrame, vocabulary_path: str, size: int = 4096, end: int = 2, id_column: str = "doc_id") -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``size`` tokens.

    ``vocabulary_path`` names a vocabulary file of the ``tokenizers`` library that the driver can read; its text (a few
    MB) goes to all tasks. Each document is its token ids and then the id ``end``. Each task packs the documents that it
    reads, in order, and keeps nothing but its open sequences. Whole sequences are cut off long documents; the rest is
    placed whole where ``Windows`` finds room, and is cut only if more than ``OPEN_WINDOWS`` are open or nothing follows.
    All sequences have ``size`` tokens, but for the last few of each task, whose lengths are powers of two: no sequence
    needs padding when sequences of one length are batched together.

    Returns a row for each piece: the document's id, ``start`` (its tokens before the piece), ``ids`` (32-bit unsigned
    little-endian numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (tokens before the piece in the sequence).
    NULL and empty texts have the end token alone. Repeated rows, and rows without an id, are documents of their own.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("the length of a sequence must be a power of two")
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encode = token_ids(vocabulary.value)
        windows = Windows(size, TaskContext.get().partitionId() << 33)

        def batch(placed: list[Placed], kind: pa.DataType) -> pa.RecordBatch:
            sequence, offset, pieces = zip(*placed)
            doc, total, start, ids = zip(*pieces)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc, kind), pa.array(start, pa.int64()), pa.array([part.astype("<u4").tobytes() for part in ids], pa.binary()),
                 pa.array(total, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                names=[id_column, "start", "ids", "doc_tokens", "sequence_id", "offset"])

        kind = None
        for block, texts in text_blocks(batches):
            kind, placed = block.schema.field(0).type, []
            for doc, ids in zip(block.column(0).to_pylist(), encode(texts)):
                ids = np.append(ids, np.uint32(end))
                whole = len(ids) - len(ids) % size
                for start in range(0, whole, size):
                    placed += windows.close([(doc, len(ids), start, ids[start:start + size])])
                if whole < len(ids):
                    placed += windows.add((doc, len(ids), whole, ids[whole:]))
            if placed:
                yield batch(placed, kind)
        placed = list(windows.merge(last=True))
        if placed:
            yield batch(placed, kind)

    return map_texts(docs, run, "start long, ids binary, doc_tokens long, sequence_id long, offset long", id_column)
