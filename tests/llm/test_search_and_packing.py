"""Term search, packing and phrases against plain versions of what they compute."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import collocations, packing, term_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, rank int, n long, score double"


def made_documents(seed: int, count: int) -> list[tuple]:
    """Made-up texts of a few frequent and many rare words, with odd rows among them."""
    draw = random.Random(seed)
    words = ["The", "of", "the", "Été", "naïve", "ZÜRICH", "x1", "don't", "under_score"] + [f"w{i}" for i in range(60)]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\r\n", "\x0b", "!? ", "\x1c", "\xa0"]
    rows = []
    for i in range(count):
        picked = (words[min(int(draw.expovariate(0.15)), len(words) - 1)] + draw.choice(marks) for _ in range(draw.randrange(60)))
        rows.append((i * 3 % count, "".join(picked), draw.choice(["en", "de", None]), 7, 8, 9.0))
    long_text = "the of w3 w4. " * 30_000
    return rows + rows[:5] + [(count, None, "en", 1, 1, 1.0), (count + 1, "", None, 1, 1, 1.0), (count + 2, ".,;", "fr", 1, 1, 1.0),
                              (count + 3, long_text, "en", 1, 1, 1.0)]


def plain_search(rows: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    """The ranking by the definition, from a table of term counts."""
    docs = [(row[0], Counter(TERM.findall((row[1] or "").translate(LOWER)))) for row in rows]
    total, length = sum(bool(terms) for _, terms in docs), sum(sum(terms.values()) for _, terms in docs)
    held = Counter(term for _, terms in docs for term in terms)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(TERM.findall((text or "").translate(LOWER)))
    found = set()
    for item, terms in wanted.items():
        scored = []
        for doc, counts in docs:
            norm = 50 + 50 * sum(counts.values()) * total // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * norm))
                        for t in terms if counts[t])
            scored.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scored if s[0] < 0)[:top], 1)}
    return found


@pytest.mark.parametrize("terms", [1_000_000, 3])
def test_search_equals_plain_ranking(spark, monkeypatch, terms):
    monkeypatch.setattr(term_search, "ITEM_TERMS", terms)
    rows = made_documents(1, 300)
    items = [(1, "The ZÜRICH w9"), (2, "w1 w1 été X1 don't"), (2, "w1 w1 été X1 don't"), (3, None), (4, "..."), (5, "absent"), (None, "w30 naïve")]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    got = term_search.search_documents(docs, spark.createDataFrame(items, "item_id long, text string"), top=9)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(plain_search(rows, items, 9), key=repr)


def test_sums_do_not_depend_on_the_size_of_their_parts(monkeypatch):
    items = term_search.Items([(i, {f"t{j}".encode() for j in range(0, 12, i + 1)}) for i in range(6)])
    texts = [b"t0 t6 t6", b"", b"T3 t4 t11 t0", b"t2"]
    _, text, term, times = items.scan(texts)
    whole = np.concatenate([scores for _, scores in items.add_up(4, text, term, times)])
    monkeypatch.setattr(term_search, "CELLS", 3)
    assert (np.concatenate([scores for _, scores in items.add_up(4, text, term, times)]) == whole).all()
    assert whole[0].tolist() == [3, 3, 3, 1, 1, 3] and not whole[1].any()


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert term_search.search_documents(docs, items).count() == 0
    assert term_search.search_documents(docs, items.where("false")).count() == 0


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size, file", [(16, "word_bpe_49k.json"), (4096, "word_bpe_49k.json"), (64, "byte_bpe_50k.json")])
def test_packing_is_an_exact_round_trip(spark, vocabulary, size, file):
    path = os.path.join(os.path.dirname(vocabulary), file)
    rows = made_documents(2, 200) + [(999, "a<|endoftext|>b <|endoftext|> c" + "x" * 5000, "en", 1, 1, 1.0)]
    rows = [(i, *row[1:]) for i, row in enumerate(rows)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, DOCS).repartition(3), path, size=size).toPandas()
    library = Tokenizer.from_file(path)
    by_doc = dict(list(pieces.sort_values("start").groupby("doc_id")))
    for doc, text, *_ in rows:
        own, ids = by_doc[doc], library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids
        lengths = own["ids"].map(len) // 4
        assert (own["start"] == lengths.cumsum() - lengths).all() and (own["doc_tokens"] == len(ids)).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        lengths = own["ids"].map(len) // 4
        assert (own["offset"] == lengths.cumsum() - lengths).all()
        assert lengths.sum() <= size and lengths.sum() & (lengths.sum() - 1) == 0
    short = pieces.groupby("sequence_id")["ids"].apply(lambda ids: sum(map(len, ids)) // 4 < size).sum()
    assert short <= 3 * size.bit_length()


def test_a_piece_goes_where_the_squares_grow_least():
    draw = random.Random(3)
    windows = packing.Windows(32, 0)
    for i in range(500):
        length = draw.randrange(1, 32)
        before = windows.levels.copy()

        def squares(level: int) -> int:
            after = before.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 32
            return int((after**2).sum())

        best = min(squares(level) for level in range(33 - length) if level == 0 or before[level])
        list(windows.add((i, length, 0, np.zeros(length, np.uint32))))
        assert int((windows.levels**2).sum()) == best


def test_packing_needs_a_power_of_two_and_takes_an_empty_table(spark, vocabulary):
    with pytest.raises(ValueError):
        packing.pack_documents(spark.createDataFrame([], DOCS), vocabulary, size=1000)
    assert packing.pack_documents(spark.createDataFrame([], DOCS), vocabulary).count() == 0


def plain_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """The phrases by the definition, with every phrase of up to three words counted by itself."""
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        often = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= least}
        scored = []
        for phrase, a in often.items():
            inside = [n for other, n in often.items() if len(other) > len(phrase) and phrase in (other[:-1], other[1:])]
            if any(100 * n >= 50 * a for n in inside):
                continue
            score, _, left, right = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                                        for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("size, bits", [(24 << 20, 1 << 28), (2000, 32768)])
def test_phrases_equal_plain_counts(spark, monkeypatch, size, bits):
    monkeypatch.setattr(collocations, "COUNTED_BYTES", size)
    monkeypatch.setattr(collocations, "MAP_BITS", bits)
    rows = made_documents(4, 1500)
    docs = spark.createDataFrame(rows, DOCS).repartition(6)
    got = collocations.find_collocations(docs, top=80)
    want = plain_collocations(rows, 10, 80)
    assert len(want) > 160
    assert sorted(map(tuple, got.collect())) == want


def test_only_phrases_that_may_score_high_are_counted(spark, monkeypatch):
    counted, map_words = [], collocations.map_words

    def watched(docs, report, schema):
        rows = map_words(docs, report, schema)
        if "w3" in schema:
            counted.append(rows.count())
        return rows

    monkeypatch.setattr(collocations, "map_words", watched)
    draw = random.Random(1)
    # Texts made up for the test: 30 names of two words each, among 40 words in any order, all of whose pairs are frequent.
    rows = [(i, " ".join(f"first{i % 30} last{i % 30}" if k == 9 else f"w{draw.randrange(40)}" for k in range(60)), "en") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    assert sorted(map(tuple, collocations.find_collocations(docs, top=20).collect())) == plain_collocations(rows, 10, 20)
    assert sum(counted) < 200  # there are 1,600 frequent pairs


def test_phrases_of_an_empty_table(spark):
    assert collocations.find_collocations(spark.createDataFrame([], DOCS)).count() == 0
