"""Operators that judge each text by itself."""

import json
import math
import os
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from strata.llm.benchmark_overlap import find_overlaps
from strata.llm.language import identify_language, learn_trees
from strata.llm.mixing import mix_domains
from strata.llm.quality import learn_quality, score_quality
from strata.llm.recurrent import draw_first, score_documents
from strata.llm.token_counts import count_pieces, count_tokens
from tests.llm.made_texts import make_text

ODD = [None, "", " \n\t", "?! 12", "x", "ΑΣ ΣΑΣ <|endoftext|>It's ½ 你好 😀 é İ\x85a", "word " * 3000]


@pytest.fixture(scope="module")
def bilingual(spark):
    rows = [(i, make_text(i, "en" if i % 2 else "de"), "en" if i % 2 else "de", "a") for i in range(80)]
    return spark.createDataFrame([*rows, (None, None, None, None), (1, *rows[1][1:])], "doc_id long, text string, lang string, score string")


def odd_table(spark):
    return spark.createDataFrame([(i, text) for i, text in enumerate([*ODD, ODD[-1]])], "doc_id long, text string")


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for row in count_tokens(odd_table(spark), path, limit=100).collect():
        text = [*ODD, ODD[-1]][row.doc_id] or ""
        want = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (want, len(text.encode()), want > 100)


def test_other_vocabularies_are_refused(spark, tmp_path):
    (tmp_path / "v.json").write_text(json.dumps({"model": {"type": "WordPiece"}, "added_tokens": []}))
    with pytest.raises(Exception, match="not a lower-casing"):
        count_tokens(odd_table(spark), str(tmp_path / "v.json")).collect()


def test_merges_go_by_rank_then_from_the_left():
    ranks = {("a", "a"): 0, ("aa", "b"): 1, ("b", "c"): 2}
    assert count_pieces(list("aaab"), ranks) == 3  # aa a b
    assert count_pieces(list("aabc"), ranks) == 2  # aab c
    assert count_pieces(["a"], ranks) == 1


def test_language_of_unseen_texts(spark, bilingual):
    trees = learn_trees(bilingual)
    fresh = spark.createDataFrame([(i, make_text(1000 + i, "en" if i % 2 else "de", 15)) for i in range(40)], "doc_id long, text string")
    found = identify_language(fresh, trees).collect()
    assert all(row.lang_pred == ("en" if row.doc_id % 2 else "de") and 0 <= row.score <= 1 for row in found)
    odd = {row.doc_id: row.lang_pred for row in identify_language(odd_table(spark), trees).collect()}
    assert [odd[i] for i in range(4)] == ["und"] * 4 and odd[4] != "und" and len(odd) == len(ODD) + 1


def test_code_lengths_are_those_of_a_probability(bilingual):
    trees = learn_trees(bilingual)
    words = [bytes([byte]) for byte in range(256) if byte != 32]
    chance = 2.0 ** -trees.word_bits(words)  # one-byte words with the space after them: some of all that may follow
    assert (chance.sum(axis=0) <= 1).all()


def test_quality_of_unseen_texts(spark):
    # shouted text stands for bad quality here
    make = lambda i: make_text(i).upper() + "!!" if i % 3 == 0 else make_text(i)
    docs = spark.createDataFrame([(i, make(i)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), None) for i in range(200)] + [(None, 1, 1), (5, None, 0)],
                                   "doc_id long, quality int, toxic int")
    model = learn_quality(docs, labels)
    scored = score_quality(docs.where("doc_id >= 200"), model).collect()
    assert sum(row.predicted == (row.doc_id % 3 > 0) for row in scored) > 0.95 * len(scored)
    assert score_quality(odd_table(spark), model).where("score BETWEEN 0 AND 1").count() == len(ODD) + 1


def test_passages_are_found_in_any_order(spark):
    item = [f"w{i}" for i in range(30)]
    texts = {
        1: "before " + " ".join(item) + " after", 2: " ".join([*item[20:], "gap", *item[10:20], "gap", *item[:10]]).upper(),
        3: " ".join(item[:14]), 4: " ".join(item[i] for i in range(0, 30, 2)), 5: None, 6: "", 7: (" ".join(item[:10]) + " and ") * 50,
    }
    docs = spark.createDataFrame([(i, text, 0) for i, text in texts.items()], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, "two words"), (7, None)], "item_id long, text string")
    found = {row.doc_id: row for row in find_overlaps(docs, benchmark).collect()}
    assert set(found) == {1, 2}
    assert found[1].coverage == 1 and [tuple(t) for t in found[1].tiles] == [(0, 1, 30)]
    assert found[2].coverage == 1 and sorted(t.words for t in found[2].tiles) == [10, 10, 10]
    assert find_overlaps(docs, benchmark.limit(0)).count() == 0


def test_mixture_reaches_its_targets(spark, bilingual):
    trees = learn_trees(bilingual)
    shares = {"en": 0.75, "de": 0.25}
    mixed = mix_domains(bilingual, trees, shares)
    words = {name: sum(row.n_words * row.rate * row.membership[name] for row in mixed.collect()) for name in shares}
    assert words["en"] / sum(words.values()) == pytest.approx(0.75, abs=1e-4)
    assert mixed.where("rate < 0").count() == 0 and mixed.count() == bilingual.count()
    assert mix_domains(bilingual.limit(0), trees, shares).count() == 0


def test_recurrent_scores(spark, bilingual):
    docs = bilingual.select("doc_id", "text")
    training = docs.where("doc_id % 5 != 0")
    counts = Counter()
    for row in training.collect():
        counts.update([*row.text.lower().encode().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    rows = score_documents(docs, training, share=1.0).collect()
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert len(rows) == docs.count()
    for row in rows:
        tokens = [*(texts[row.doc_id] or "").lower().encode().split(), None]
        base = sum(math.log10((counts[token] + 1) / (total + kinds + 1)) for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert sum(row.score for row in rows) > sum(row.base_score for row in rows)
    assert zlib.crc32(b"5") == spark.sql("SELECT crc32('5')").first()[0]


def test_the_network_learns_from_all_documents(spark, bilingual):
    docs = bilingual.select("doc_id", "text").where("doc_id IS NOT NULL")
    scores = lambda **options: {row.doc_id: row.score for row in score_documents(docs, docs, **options).collect()}
    assert scores() == pytest.approx(scores(share=1.0), rel=1e-5)


def test_all_tasks_look_for_the_first_documents(spark):
    def name_task(batches):
        for batch in batches:
            task = str(TaskContext.get().partitionId())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([task] * batch.num_rows)], names=["doc_id", "text"])

    docs = spark.range(0, 400, numPartitions=4).mapInArrow(name_task, "doc_id long, text string")
    first = draw_first(docs, 0.5)
    assert {row.text for row in first.collect()} == {"0", "1", "2", "3"} and first.rdd.getNumPartitions() == 1
