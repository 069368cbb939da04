from __future__ import annotations

import random

from enrollview.llm.repeated_bytes import without_repeated_bytes
from tests.llm.texts import text

LENGTH = 50


def by_brute_force(rows):
    """(n_bytes, n_removed, n_spans, kept) of each row, looking at every string of 50 bytes."""
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    first: dict[bytes, float] = {}
    for doc_id, own in texts:
        for p in range(len(own) - LENGTH + 1):
            string = own[p : p + LENGTH]
            first[string] = min(first.get(string, doc_id), doc_id)
    results = []
    for doc_id, own in texts:
        gone = bytearray(len(own))
        for p in range(len(own) - LENGTH + 1):
            if first[own[p : p + LENGTH]] < doc_id:
                gone[p : p + LENGTH] = b"x" * LENGTH
        spans = sum(1 for p, g in enumerate(gone) if g and not (p and gone[p - 1]))
        results.append((len(own), sum(map(bool, gone)), spans, bytes(b for b, g in zip(own, gone) if not g)))
    return results


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, "key", "run") for i, t in rows], "doc_id long, text string, key string, run string")
    found = without_repeated_bytes(docs.repartition(5)).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(
        (str(i), *want) for (i, _), want in zip(rows, by_brute_force(rows))
    )


def test_repeated_strings_are_those_of_brute_force(spark):
    rng = random.Random(3)
    passages = [text(rng.randint(5, 60), i) for i in range(12)]
    rows = []
    for i in range(300):
        parts = [text(rng.randint(0, 30), 1000 + i), *rng.sample(passages, rng.randint(0, 3)), text(rng.randint(0, 9), 2000 + i)]
        rows.append((i * 7 % 300, " ".join(parts)))
    check(spark, rows)


def test_strings_of_exactly_the_length_and_one_byte_less(spark):
    string = text(12, 5)[:50]
    assert len(string) == 50
    check(spark, [(1, "a" + string + "b"), (2, "c" + string + "d"), (3, "c" + string[1:] + "ö"), (4, string), (5, string[:49])])


def test_odd_rows(spark):
    own = text(30, 9)
    rows = [(1, None), (2, ""), (3, "short"), (4, own), (4, own), (4, own + " " + text(20, 10)), (5, own), (None, own), (None, own), (6, own + own)]
    rows += [(7, "ab" * 400), (8, "ab" * 500 + "c"), (9, "é" * 300), (10, "é" * 200)]
    check(spark, rows)


def test_a_text_longer_than_a_slice(spark):
    own = text(150_000, 11)
    rows = [(1, own[500_000:501_000]), (2, own), (3, own[524_200:524_400])]
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (0, 0), 2: (1000, 1), 3: (200, 1)}


def test_no_documents(spark):
    assert without_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
