"""Operators on pairs of rows, against brute force, and web archives and lists."""

import gzip
import hashlib
import io
import random
from datetime import datetime

import numpy as np
import pytest

from strata.llm import shingle_join
from strata.llm.components import connected_components
from strata.llm.near_vectors import link_vectors
from strata.llm.shingle_join import join_similar
from strata.llm.url_lists import check_urls
from strata.llm.warc import pack_record, read_archives, read_stream, write_archives
from tests.llm.made_texts import make_text


def group(nodes, linked):
    """The smallest node that each node reaches."""
    low = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(draw.randrange(60), draw.randrange(60)) for _ in range(30)]
    found = connected_components(spark.createDataFrame([*links, (None, 3), (7, 7)], "a long, b long")).collect()
    want = group({node for link in links for node in link}, links)
    assert {row.node: row.component for row in found} == {n: c for n, c in want.items() if any(n in l and l[0] != l[1] for l in links)}


def test_similar_documents_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "HUB_PAIRS", 3)
    monkeypatch.setattr(shingle_join, "LIST_ROWS", 3)
    draw, texts = random.Random(2), {}
    for i in range(0, 200, 10):
        words = make_text(i, words=draw.choice([3, 30, 90])).split()
        for k in range(10):
            own = list(words)
            for _ in range(draw.choice([0, 0, 1, 2, 4])):
                own[draw.randrange(len(own))] = f"new{draw.random()}"
            texts[i + k] = (" " if k % 2 else "\n").join(own).upper()
    texts |= {300: None, 301: "", 302: " \t", 303: "one", 304: "ONE"}
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and
              100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(i, text, 1) for i, text in texts.items()], "doc_id long, text string, size int")
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in join_similar(docs).collect()}
    want = group(sets, linked)
    assert found == {i: (len(sets[i]), want[i]) for i in sets} and len(linked) > 50
    assert join_similar(docs.limit(0)).count() == 0
    twice = join_similar(docs.where("doc_id = 303").union(docs.where("doc_id = 303").selectExpr("NULL", "text", "size"))).collect()
    assert {(row.doc_id, row.component_id) for row in twice} == {(303, 303), (None, None)}


def test_a_large_group_is_not_compared_with_itself(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "LIST_ROWS", 100)
    component = {i: 0 if i < 900 else i // 2 for i in range(906)}
    lists = spark.createDataFrame([(7, *item) for item in component.items()], "shingle long, doc_id long, component long")
    looking, members = shingle_join.deal_lists(lists)
    assert looking.join(members, ["shingle", "slot"]).count() == 6 * 906
    assert members.groupBy("slot").count().count() == 10
    pairs = shingle_join.pair_groups(lists).selectExpr("least(x.doc_id, y.doc_id)", "greatest(x.doc_id, y.doc_id)").collect()
    want = [(a, b) for a in component for b in range(max(a + 1, 900), 906) if component[a] != component[b]]
    assert sorted(map(tuple, pairs)) == want


def test_linked_vectors_against_brute_force(spark):
    """No link is wrong, and of all links the index may miss one in a hundred."""
    rng, rows = np.random.default_rng(3), []
    for i in range(0, 400, 8):
        centre = rng.normal(size=16)
        rows += [(i + k, (centre + rng.normal(size=16) * rng.choice([0, 0.1, 0.3, 1])).tolist(), i % 3) for k in range(8)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [None] * 16, 1),
           (905, [1.0, 2.0], 1), (906, [2.0, 4.0], 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in [*rows, *odd[-2:]]}
    label = {i: own for i, _, own in [*rows, *odd]}
    linked = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and len(unit[a]) == len(unit[b])
              and unit[a] @ unit[b] >= 0.93]
    want = group(label, linked)
    found = link_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")).collect()
    assert len(found) == len(label) and len(linked) > 100
    for row in found:
        assert row.n_links <= sum(row.vec_id in pair for pair in linked)
        assert row.component_id >= want[row.vec_id] and row.kept == (row.vec_id == row.component_id)
    assert sum(row.n_links for row in found) >= 0.99 * 2 * len(linked)
    assert sum(row.component_id == want[row.vec_id] for row in found) >= 0.99 * len(found)
    alone = {row.vec_id: row.n_links for row in found if row.vec_id >= 900}
    assert alone == {900: 0, 901: 0, 902: 0, 903: 0, 904: 0, 905: 1, 906: 1}


def test_archives_return_what_was_written(spark, tmp_path):
    big = "<p>käse</p>" * 200
    rows = [(1, "http://a.example/é\r\nX: y", big), (2, None, big), (3, "http://b.example/", None), (4, "u", "short"), (5, "u", "short"),
            (6, "u", "\r\n\r\n" * 400), (None, None, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row.page_id: row for row in read_archives(write_archives(pages, str(tmp_path)), str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload, row = (html or "").encode(), found[page]
        assert (row.payload_bytes, row.payload_digest, row.problem) == (len(payload), hashlib.sha1(payload).hexdigest(), None)
        assert (row.record_type, row.refers_to) == (("revisit", 2) if page == 1 else ("response", None))
        assert row.payload is None if page == 1 else bytes(row.payload) == payload


def test_damaged_archives_are_reported():
    record = pack_record(1, "http://a.example/", b"x" * 50, hashlib.sha1(b"x" * 50).hexdigest(), 50, None, "2026-01-01T00:00:00Z")
    assert gzip.decompress(record).startswith(b"WARC/1.1\r\n")
    wrong = pack_record(2, None, b"y", hashlib.sha1(b"z").hexdigest(), 1, None, "2026-01-01T00:00:00Z")
    rows = list(read_stream(io.BytesIO(record + wrong + record[:-20])))
    assert [row["problem"] is None for row in rows] == [True, False, False]
    assert list(read_stream(io.BytesIO(b""))) == []


@pytest.mark.parametrize("url, day, lists", [
    ("http://bad.example/x", 1, []), ("http://bad.example/x", 2, ["spam"]), ("HTTPS://user@WWW.Bad.Example.:80/x#y", 4, ["spam"]),
    ("http://bad.example", 5, []), ("http://bad.example", 8, ["spam"]), ("http://notbad.example/", 3, []),
    ("http://ok.example/a/b/c?q", 3, ["adult"]), ("http://ok.example/ab", 3, []), (None, 3, []), ("no url", 3, []), ("http://bad.example/x", None, []),
])
def test_lists_hold_from_addition_to_removal(spark, url, day, lists):
    when = lambda n: n and datetime(2026, 1, n)
    entries = spark.createDataFrame(
        [("spam", "bad.example", "add", when(2)), ("spam", "bad.example", "remove", when(5)), ("spam", "bad.example", "add", when(7)),
         ("adult", "ok.example/a", "add", when(1)), ("adult", None, "add", when(1))], "list string, pattern string, action string, dated timestamp")
    captures = spark.createDataFrame([(url, when(day), 1), (url, when(day), 1)], "url string, fetched_at timestamp, pattern int")
    assert [row.lists for row in check_urls(captures, entries).collect()] == [lists] * 2
