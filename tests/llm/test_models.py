from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrollview.llm import language_id, lm_scores, vector_search
from tests.llm.texts import words


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_id.identify_languages(docs, F.col("doc_id") % 4 == 2).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    held_out = found[found.held_out]
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert found.score.between(0, 1).all()


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, "12 ² !", "en"), (4, "", None), (5, None, "en"), (6, "und der kater", None), (7, "dogs", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, F.col("doc_id") > 5).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "de", 7: "en"}
    assert {r.doc_id for r in language_id.recognised_documents(docs, 0.3).collect()} == {1, 2, 6, 7}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language_id.identify_languages(unlabelled, F.lit(None)).collect()} == {"und"}
    assert language_id.identify_languages(docs.limit(0), F.lit(False)).count() == 0


@pytest.mark.parametrize("common_share", [0.05, 0.6])
def test_scores_equal_counts_without_the_text_itself(spark, monkeypatch, common_share):
    monkeypatch.setattr(lm_scores, "COMMON_SHARE", common_share)
    monkeypatch.setattr(lm_scores, "NGRAMS_PER_BUCKET", 500)
    texts = {i: words(30 + i, i, vocabulary=60) for i in range(60)}
    texts |= {60: [], 61: ["alone"], 62: ["same"] * 300}
    rows = [(i, " ".join(t) if i != 60 else None, True if i % 3 == 0 else None) for i, t in texts.items()]
    ngrams = {i: Counter(t) + Counter(zip(t, t[1:])) for i, t in texts.items()}
    totals = [sum((ngrams[i] for i in texts if (i % 3 == 0) == side), Counter()) for side in (True, False)]
    scales = [min(x.total() for x in totals) / x.total() for x in totals]
    found = lm_scores.cross_entropy_difference(spark.createDataFrame(rows, "doc_id long, text string, is_target boolean").repartition(3)).collect()
    assert len(found) == len(rows)
    for r in found:
        own = ngrams[r.doc_id]
        assert r.n_words == len(texts[r.doc_id])
        if not own:
            assert r.score is None
            continue
        counts = [{g: total[g] - (own[g] if (r.doc_id % 3 == 0) == side else 0) for g in own} for total, side in zip(totals, (True, False))]
        expected = -sum(n * math.log((counts[0][g] * scales[0] + 0.5) / (counts[1][g] * scales[1] + 0.5)) for g, n in own.items()) / own.total()
        assert r.score == pytest.approx(expected, abs=1e-5)


def test_scores_of_no_texts(spark):
    assert lm_scores.cross_entropy_difference(spark.createDataFrame([], "doc_id long, text string, is_target boolean")).count() == 0


def test_nearest_vectors_are_exact_and_mostly_found(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 500)
    monkeypatch.setattr(vector_search, "BATCH_QUERIES", 20)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 32))
    vectors[1000:1200] = vectors[1000]  # one vector many times
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(3000, None), (3050, [0.0] * 32), (3100, [float("nan")] * 32), (3150, [1.0, None]), (3200, [float("inf")] * 32), (3250, [1.0, 2.0]), (3300, [2.0, 1.0]), (None, [1.0] * 32)]
    frame = spark.createDataFrame(rows + [(*r, None) for r in odd] + rows[:1], "vec_id long, embedding array<double>, score string")
    found = vector_search.nearest_vectors(frame, F.col("vec_id") % 50 == 0).toPandas()
    assert found.groupby("query_id").size().to_dict() == {**dict.fromkeys(range(0, 1500, 50), 5), 3250: 1, 3300: 1}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, rows_found in found[found.query_id < 3000].groupby("query_id"):
        cosines = units @ units[query]
        cosines[query] = -2
        assert np.allclose(rows_found.score, cosines[rows_found.vec_id], atol=1e-12)
        assert rows_found["rank"].tolist() == [1, 2, 3, 4, 5] and rows_found.score.is_monotonic_decreasing
        hits += (rows_found.score >= np.sort(cosines)[-5] - 1e-9).sum()
    assert hits >= 0.9 * 5 * 30
    assert found[found.query_id == 1000].vec_id.tolist() == [1001, 1002, 1003, 1004, 1005]
    assert vector_search.nearest_vectors(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0
