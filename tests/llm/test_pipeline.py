"""Stages of the corpus pipeline."""

import pytest

import corpus_pipeline
from corpus_pipeline import keep_one_of_similar
from strata.llm import queries
from tests.llm.made_texts import make_text

COLUMNS = "doc_id long, text string, lang string, source string, copies int, rate string, component_id int, score int"


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up documents in two languages: good text, bad text, near copies, a leak of the benchmark and odd rows."""
    good = [make_text(i, "en" if i % 3 else "de", 120) for i in range(120)]
    bad = ["$$$ 1234 >>> click " * 20 + str(i) * 9 for i in range(30)]
    item = make_text(900, "en", 40)
    texts = good + bad + [good[1], good[2] + " more", "so it began. " + make_text(901) + " " + item + " " + make_text(902), None, "", "12 34 !"]
    rows = [(i, text, None if text is None else "de" if i % 3 == 0 and i < 120 else "en", "web", 7, "x", 3, 4) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 120), 0) for i in range(0, 150, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_all_stages_drop_what_they_are_for(spark, folder):
    kept = corpus_pipeline.run(spark, folder)
    ids = {row.doc_id for row in kept.collect()}
    assert set(kept.columns) == {name.split()[0] for name in COLUMNS.split(", ")}
    assert not ids & {150, 151, 152, 153, 154, 155}  # copies, the leak, and texts without a letter
    assert not ids & set(range(120, 150))
    assert len(ids & set(range(120))) > 100
    assert kept.where("copies < 1 OR rate <= 0").count() == 0


def test_empty_tables_pass_through(spark, folder, tmp_path_factory):
    empty = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
    for job in ("document_language", "document_quality", "language_mixture"):
        assert getattr(queries, job)(spark, empty).count() == 0


def test_near_copies_share_four_fifths_of_five_words(spark):
    """Two changed words in a hundred leave 86 of 106 five-word shingles, but only 89 of 105 four-word ones."""
    words = [f"w{i}" for i in range(100)]
    near = ["new" if i in (30, 60) else word for i, word in enumerate(words)]
    far = ["new" if i in (20, 50, 80) else word for i, word in enumerate(words)]
    docs = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate([words, near, far])], "doc_id long, text string")
    assert {row.doc_id for row in keep_one_of_similar(spark, docs, "").collect()} == {0, 2}
