from __future__ import annotations

import re
from itertools import combinations

import pytest

from enrollview.llm import decontamination, ngram_join
from enrollview.operators.components import connected_components
from tests.llm.texts import text, words


def _ngrams(document: str) -> frozenset:
    found = re.findall(r"[a-z0-9\u0080-\U0010ffff]+", (document or "").lower())
    if 0 < len(found) < 5:
        return frozenset([tuple(found)])
    return frozenset(zip(*(found[i:] for i in range(5))))


def _changed(base: list[str], places: range) -> str:
    return " ".join(f"changed{i}" if i in places else w for i, w in enumerate(base))


@pytest.fixture(scope="module")
def documents():
    rows = [(i, text(60 + i, i)) for i in range(40)]
    base = words(120, 99)
    rows += [(100 + i, _changed(base, range(i, i + 3))) for i in range(30)]  # near copies of one text
    rows += [(200 + i, " ".join(base).upper() + "!") for i in range(5)]  # copies but for case and marks
    rows += [(300, None), (301, ""), (302, "..."), (303, "one two"), (304, "One, two."), (305, text(20_000, 7)), (306, text(20_000, 7) + " end")]
    rows += [(400, " ".join(base[:60])), (7, text(67, 7))]
    return rows


def test_links_equal_those_of_all_pairs(spark, documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_CLASSES", 8)
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in documents], "doc_id long, text string, class_id int, bands int")
    found = ngram_join.ngram_links(frame).toPandas()
    assert len(found) == len(documents)
    sets = [(i, _ngrams(t)) for i, t in documents]
    expected = dict.fromkeys((i for i, _ in sets), 0)
    links = []
    for (a, x), (b, y) in combinations(sets, 2):
        if x and y and len(x & y) >= 0.8 * len(x | y):
            links.append((a, b))
            expected[a] += 1
            expected[b] += a != b
    found_links = dict(zip(found.doc_id, found.n_links))
    assert {i: n for i, n in found_links.items() if i != 7} == {i: n for i, n in expected.items() if i != 7}
    group = dict(zip(found.doc_id, found.group_id))
    assert all(group[a] == group[b] for a, b in links)
    assert group[400] == 400 and group[100] == group[129] == group[204] == 100
    assert [group[i] for i in (300, 301, 302, 303, 304)] == [300, 301, 302, 303, 303]
    kept = ngram_join.one_of_each_group(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_repeated_rows_with_near_copies(spark):
    base = words(120, 5)
    one, near, other = " ".join(base), _changed(base, range(2)), text(80, 6)
    rows = [(1, one), (1, one), (2, near), (2, other), (3, text(70, 8)), (4, text(90, 9)), (4, text(90, 9) + " end")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = ngram_join.ngram_links(frame).collect()
    assert sorted((r.doc_id, r.copies, r.linked_texts, r.n_links, r.group_id) for r in found) == [
        (1, 2, 1, 2, 1),
        (1, 2, 1, 2, 1),
        (2, 1, 0, 0, 2),
        (2, 1, 1, 2, 1),
        (3, 1, 0, 0, 3),
        (4, 1, 1, 1, 4),
        (4, 1, 1, 1, 4),
    ]
    kept = [tuple(r) for r in ngram_join.one_of_each_group(frame).collect()]
    assert sorted(r for r in kept if r[0] < 4) == sorted([(1, one), (1, one), (2, other), rows[4]])
    assert [i for i, _ in kept].count(4) == 1


def test_bands_reach_the_target_recall():
    for similarity, recall in ((0.8, 0.999), (0.5, 0.9), (0.9, 0.99)):
        bands, rows = ngram_join.choose_bands(similarity, recall)
        assert 1 - (1 - similarity**rows) ** bands >= recall
        assert bands * rows <= ngram_join.MAX_HASHES


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(1000, i) for i in range(500, 560)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys([*range(500, 560), 1000], 500)}


def test_tables_without_texts(spark):
    assert ngram_join.ngram_links(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = ngram_join.ngram_links(spark.createDataFrame([(None, "a b c d e f"), (1, None)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in rows} == {(None, None, 0), (1, 1, 0)}


def test_benchmark_passages_are_found_with_replaced_words(spark):
    items = [(i, text(30, 1000 + i)) for i in range(20)] + [(50, None), (51, "too short"), (52, text(8, 77))]
    passage = words(30, 1003)
    replaced = [f"new{i}" if i in (4, 12, 13, 22) else w for i, w in enumerate(passage)]
    rows = [
        (1, f"{text(50, 1)} {' '.join(passage)} {text(50, 2)}"),
        (2, f"{text(50, 3)}\n{' '.join(replaced).title()}, {text(20_000, 4)}"),
        (3, f"{text(50, 5)} {' '.join(passage[:9])} {text(50, 6)}"),
        (4, text(300, 8)),
        (5, None),
        (6, ""),
        (7, f"so {text(8, 77)} it is"),
        (8, "too short"),
    ]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, overlaps string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.doc_start, r.item_start, r.n_words, r.equal_words) for r in found} == {
        (1, 3, 50, 0, 30, 30),
        (2, 3, 50, 0, 30, 26),
        (7, 52, 1, 0, 8, 8),
    }
    in_passes = decontamination.with_overlaps(docs, benchmark, items_per_pass=5).selectExpr("doc_id", "size(overlaps) n").collect()
    assert {r.doc_id for r in in_passes if r.n} == {1, 2, 7}
    clean = decontamination.without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {3, 4, 5, 6, 8}
    assert decontamination.without_benchmark_passages(docs, benchmark.limit(0)).count() == 8


@pytest.mark.parametrize("n_words", [10, 12, 13])
def test_short_items_are_found_with_any_one_word_replaced(spark, n_words):
    item = words(n_words, 500)
    changed = [" ".join(["so", *item[:i], "new", *item[i + 1 :], "it", "is"]) for i in range(n_words)]
    half = " ".join(item[: n_words // 2 + 1] + words(20, 501))
    docs = spark.createDataFrame(list(enumerate([*changed, half])), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert [r.doc_id for r in decontamination.without_benchmark_passages(docs, benchmark).collect()] == [n_words]


def test_columns_named_like_those_of_the_join_stay(spark):
    frame = spark.createDataFrame([(1, text(60, 3), 7, "k"), (2, text(60, 3), 8, "l")], "doc_id long, text string, spare_id long, spare_key string")
    assert [tuple(r)[2:] for r in ngram_join.one_of_each_group(frame).collect()] == [(7, "k")]
