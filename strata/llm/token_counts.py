"""Counting the tokens of texts under a word-end byte-pair vocabulary."""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from strata.llm.words import REMEMBERED_WORDS, map_texts, text_blocks

Ranks = dict[tuple[str, str], int]


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    letters = {byte: chr(byte) for byte in plain} | {byte: chr(256 + i) for i, byte in enumerate(others)}
    return [letters[byte] for byte in range(256)]


def count_pieces(symbols: list[str], ranks: Ranks) -> int:
    """Number of tokens that a word's symbols merge into.

    A heap holds the adjacent pairs that can merge, and a linked list holds the symbols. The pair of lowest rank,
    leftmost first, merges until none is left; each merge takes one symbol away.
    """
    symbols = list(symbols)
    after = [*range(1, len(symbols)), -1]
    before = list(range(-1, len(symbols) - 1))
    heap = [(rank, i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
            if (rank := ranks.get(pair)) is not None]
    heapq.heapify(heap)
    count = len(symbols)
    while heap:
        _, left, first, second = heapq.heappop(heap)
        right = after[left]
        if right < 0 or symbols[left] != first or symbols[right] != second:
            continue  # one of the two has merged meanwhile
        symbols[left], symbols[right] = first + second, ""
        after[left] = after[right]
        if after[left] >= 0:
            before[after[left]] = left
        count -= 1
        for i, j in ((before[left], left), (left, after[left])):
            if i >= 0 and j >= 0 and (rank := ranks.get((symbols[i], symbols[j]))) is not None:
                heapq.heappush(heap, (rank, i, symbols[i], symbols[j]))
    return count


class WordCounts(dict):
    """Token counts of words, remembered; ``age`` forgets those not met since the last call."""

    def __init__(self, ranks: Ranks, word_end: str) -> None:
        super().__init__()
        self.ranks, self.word_end, self.letters = ranks, word_end, byte_letters()
        self.old: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        count = self.old.get(word)
        if count is None:
            symbols = [self.letters[byte] for byte in word.encode()]
            symbols[-1] += self.word_end
            count = count_pieces(symbols, self.ranks)
        self[word] = count
        return count

    def age(self) -> None:
        self.old = dict(self)
        self.clear()


def text_counter(vocabulary: str) -> Callable[[str], int]:
    """A function that counts a text's tokens, from the JSON text of a vocabulary file.

    Follows that kind of file: special strings count as one token each; the rest is brought to NFC, lower-cased
    and split by the file's pattern, which drops white space. Other kinds of vocabulary are refused.
    """
    spec = json.loads(vocabulary)
    model, splitters = spec["model"], (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    normal = [step["type"] for step in (spec.get("normalizer") or {}).get("normalizers", [])]
    if (model["type"] != "BPE" or not model.get("end_of_word_suffix") or normal != ["NFC", "Replace", "Lowercase"]
            or [step["type"] for step in splitters] != ["Split", "ByteLevel"]):
        raise ValueError("not a lower-casing byte-pair vocabulary with word ends")
    pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
    counts = WordCounts({tuple(pair): rank for rank, pair in enumerate(pairs)}, model["end_of_word_suffix"])
    find = regex.compile(splitters[0]["pattern"]["Regex"]).findall
    special = [token["content"] for token in spec["added_tokens"]]
    cut = regex.compile("|".join(map(regex.escape, special)) or r"(?!)").split

    def count(text: str) -> int:
        if len(counts) > REMEMBERED_WORDS:
            counts.age()
        parts = cut(text)
        total = len(parts) - 1
        for part in parts:
            # lower() alone would write a Greek sigma at a word's end differently from one inside it
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            total += sum(map(counts.__getitem__, find(part)))
        return total

    return count


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Number of tokens of every text, without making the tokens.

    ``vocabulary_path`` names a vocabulary file that the driver can read; its text (a few MB at most) goes to all
    tasks. Returns the id column, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens), a row for each row of ``docs``. NULL and empty texts have no tokens. Repeated ids and rows stay.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        count = text_counter(vocabulary.value)
        for block, texts in text_blocks(batches):
            sizes = np.array([len(text) for text in texts], np.int64)
            tokens = np.array([count(text.decode("utf-8", "replace")) for text in texts], np.int64)
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)],
                names=[id_column, "n_bytes", "n_tokens", "over_limit"])

    return map_texts(docs, run, "n_bytes long, n_tokens long, over_limit boolean", id_column, text_column)
