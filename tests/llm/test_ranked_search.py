from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from enrollview.llm import ranked_search
from enrollview.llm.ranked_search import rank_documents
from tests.llm.texts import words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c.group().lower(), t) for t in TERM.findall(text or "")]


def by_brute_force(docs, queries, top):
    """Every query against every document."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    holding = Counter(t for _, c in counts for t in c)
    n_docs, n_words = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    rows = []
    for item_id, text in set(queries):
        scored = []
        for doc_id, c in counts:
            score = 0
            for t in terms(text):
                if t in c:
                    length = 75 + 25 * c.total() * n_docs // n_words
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * length))
            if score:
                scored.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows, key=str)


def found(spark, docs, queries, top):
    docs = spark.createDataFrame([(*d, "x", "y") for d in docs], "doc_id long, text string, score string, rank string")
    queries = spark.createDataFrame([(*q, "z") for q in queries], "item_id long, text string, doc_id string")
    return sorted(map(tuple, rank_documents(docs.repartition(4), queries, top).collect()), key=str)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words(400, 1), k=rng.randint(1, 300)))) for i in range(1500)]
    rows += [(2000 + i, "Wide WIDE ÄÖ äö 7up, o'clock") for i in range(30)]
    return rows + [(3000, None), (3001, ""), (3002, "?!"), (None, "wide äö"), (5, "wide 7up"), (5, "wide 7up")]


def test_rankings_are_those_of_brute_force(spark, docs):
    rng = random.Random(2)
    queries = [(i, " ".join(rng.choices(words(400, 1), k=rng.randint(1, 40)))) for i in range(40)]
    queries += [(100, "wide"), (101, "ÄÖ Wide wide 7UP"), (102, "nowhere"), (103, None), (104, ""), (100, "wide"), (105, "o clock")]
    assert found(spark, docs, queries, 20) == by_brute_force(docs, queries, 20)


def test_queries_beyond_one_block(spark, docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 2)
    queries = [(i, t) for i, t in enumerate(words(7, 1))]
    assert found(spark, docs, queries, 3) == by_brute_force(docs, queries, 3)


def test_empty_tables(spark, docs):
    assert found(spark, [], [(1, "wide")], 5) == []
    assert found(spark, docs, [], 5) == []
