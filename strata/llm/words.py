"""Reading texts in bounded blocks, and numbering their words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F, types as T

from strata.session import ship_package

#: Bytes of text that a task handles at once; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
#: Distinct words that a task remembers before it starts afresh. Results do not depend on it.
REMEMBERED_WORDS = 400_000
#: New words whose values are computed at once, which bounds the memory for it.
COMPUTED_WORDS = 20_000


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into blocks of about ``size`` bytes of text; gives each block and its texts in UTF-8 (NULL as empty)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], batch.num_rows]):
            block = batch.slice(start, end - start)
            yield block, [text or b"" for text in block.column(column).to_pylist()]


def split_words(text: bytes) -> list[bytes]:
    """The words of a text: lower-cased A-Z, split at ASCII white space."""
    return text.lower().split()


class WordNumbers(dict):
    """Numbers words in order of first sight; ``fresh`` holds those not yet worked on."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number


class WordValues:
    """A row of numbers for each word, computed once per distinct word and remembered.

    ``compute`` maps a list of words to an array with a row for each.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray]) -> None:
        self.compute = compute
        self.numbers = WordNumbers()
        self.rows: np.ndarray | None = None

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if len(self.numbers) > REMEMBERED_WORDS:
            self.numbers, self.rows = WordNumbers(), None
        ids = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if self.numbers.fresh or self.rows is None:
            fresh, count = self.numbers.fresh, len(self.numbers)
            new = np.concatenate([self.compute(fresh[i:i + COMPUTED_WORDS]) for i in range(0, max(1, len(fresh)), COMPUTED_WORDS)])
            if self.rows is None:
                self.rows = np.empty((max(1024, count), *new.shape[1:]), new.dtype)
            elif count > len(self.rows):
                self.rows = np.concatenate([self.rows, np.empty((count, *new.shape[1:]), new.dtype)])
            self.rows[count - len(new):count] = new
            self.numbers.fresh = []
        return self.rows[ids]


def sum_by_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Add up the rows of each text, given how many rows each text has."""
    starts = np.cumsum(lengths) - lengths
    total = np.zeros((len(lengths), *values.shape[1:]))
    if len(values):  # an empty text adds nothing, and begins where the next one does
        total[lengths > 0] = np.add.reduceat(values, starts[lengths > 0], axis=0, dtype=np.float64)
    return total


def map_texts(docs: DataFrame, function: Callable, fields: str, id_column: str = "doc_id",
              text_column: str = "text", more: tuple[str, ...] = ()) -> DataFrame:
    """Run ``function`` over the texts of a table, by Arrow batches.

    It gets batches with the columns ``id``, ``text`` (binary) and ``more``, and returns batches with the id
    column and then ``fields``. The table's other columns are not read.
    """
    ship_package(docs.sparkSession)
    narrow = docs.select(docs[id_column].alias("id"), docs[text_column].cast("binary").alias("text"),
                         *[docs[name] for name in more])
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType)])
    return narrow.mapInArrow(function, T.StructType(schema.fields + T.StructType.fromDDL(fields).fields))


def hash_share(column: str, salt: int):
    """A number in [0, 1) drawn from a column's value, the same in every run."""
    return F.pmod(F.xxhash64(F.lit(salt), F.col(column)), F.lit(1 << 30)) / float(1 << 30)


def join_narrow(table: DataFrame, narrow: DataFrame, column: str, how: str) -> DataFrame:
    """Join a wide table with one of a few numbers for each id.

    The narrow table is counted first. At up to a million rows it goes to all tasks; beyond that both sides are shuffled.
    """
    small = narrow.count() <= 1_000_000
    return table.join(F.broadcast(narrow) if small else narrow, column, how)


def first_rows(rows: DataFrame, by: list[str], order: list, count: int) -> DataFrame:
    """The first ``count`` rows of each group in a given order, with their ``rank`` from 1.

    The first of 64 parts of a group are found before those of the group, so that no task sorts a large group by itself.
    """
    part = F.pmod(F.xxhash64(*[F.col(f"`{name}`") for name in rows.columns]), F.lit(64)).alias("_part")
    window = Window.partitionBy(*by, "_part").orderBy(*order)
    first = rows.select("*", part).withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= count)
    whole = Window.partitionBy(*by).orderBy(*order)
    return first.drop("_part", "rank").withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= count)
