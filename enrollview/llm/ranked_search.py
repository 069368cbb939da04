"""Ranked lexical search: sketches of term impacts bound every score before it is computed.

The impact of a term in a document doesn't depend on the query. Each document
folds the impacts of all its terms into a fixed number of cells, by hash, and
keeps the greatest of each cell. A query looks up the cells of its terms, which
gives an upper bound of its score; all queries of a block do so in one matrix
product. Documents are then scored exactly in descending order of their
bounds, until a bound falls below the worst score that is still in the ranking.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollview.llm.wordhash import hash_words, mix
from enrollview.session import stored

TOP = 20
CELLS = 2048
#: Queries that go through the documents together; more take further passes.
BLOCK_QUERIES, BLOCK_TERMS = 1000, 1 << 18
_ROW_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.iinfo(np.int64).max


@dataclass
class QueryBlock:
    """Terms of some queries: the terms of query i are ``terms[bounds[i]:bounds[i + 1]]``, repeats included."""

    ids: list
    terms: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(rows: list) -> QueryBlock:
        hashed = [w for w in hash_words(pa.array([r["text"] for r in rows], pa.string()), pc.ascii_lower)]
        sizes = np.concatenate([np.diff(w.bounds) for w in hashed])
        return QueryBlock([r["item_id"] for r in rows], np.concatenate([w.hashes for w in hashed]), np.concatenate([[0], np.cumsum(sizes)]))


@dataclass
class Statistics:
    """Documents with a term, all their terms, and the weight of each term of the queries."""

    documents: int
    words: int
    weights: np.ndarray


def _blocks(queries: DataFrame) -> Iterator[QueryBlock]:
    rows, n_bytes = [], 0
    for row in queries.select("item_id", "text").filter("text IS NOT NULL").distinct().toLocalIterator():
        if rows and (len(rows) == BLOCK_QUERIES or n_bytes + len(row["text"]) > 2 * BLOCK_TERMS):
            yield QueryBlock.of(rows)
            rows, n_bytes = [], 0
        rows.append(row)
        n_bytes += len(row["text"])
    if rows:
        yield QueryBlock.of(rows)


def _term_keys(terms: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One hash for a term in a document of the current slice."""
    return mix(terms + rows.astype(np.uint64) * _ROW_FACTOR)


def _count_terms(vocabulary: np.ndarray) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, words, holding = 0, 0, np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for slice_ in hash_words(batch["text"], pc.ascii_lower):
                documents += int((np.diff(slice_.bounds) > 0).sum())
                words += len(slice_.hashes)
                at = np.minimum(np.searchsorted(vocabulary, slice_.hashes), len(vocabulary) - 1)
                known = vocabulary[at] == slice_.hashes
                once = np.unique(slice_.rows()[known] * len(vocabulary) + at[known])
                holding += np.bincount(once % len(vocabulary), minlength=len(vocabulary))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict(
            {"term": pa.array([-1, *held], pa.int64()), "documents": pa.array([documents, *holding[held]], pa.int64()), "words": pa.array([words] + [0] * len(held), pa.int64())}
        )

    return count


def _statistics(docs: DataFrame, queries: QueryBlock) -> Statistics:
    vocabulary, term = np.unique(queries.terms, return_inverse=True)
    counted = docs.select("text").mapInArrow(_count_terms(vocabulary), "term long, documents long, words long")
    counts = {r["term"]: r for r in counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).collect()}
    documents, words = (counts[-1]["documents"], counts[-1]["words"]) if counts else (0, 0)
    holding = [counts[t]["documents"] if t in counts else 0 for t in range(len(vocabulary))]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding], np.int64)
    return Statistics(documents, words, weights[term])


class _Ranking:
    """The best documents of each query so far, best first; absent ones score 0."""

    def __init__(self, n_queries: int, top: int):
        self.scores, self.docs, self.top = np.zeros((n_queries, top), np.int64), np.full((n_queries, top), _LAST), top

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.hstack([self.scores, scores]), np.hstack([self.docs, docs])
        best = np.lexsort((docs, -scores), axis=1)[:, : self.top]
        self.scores, self.docs = np.take_along_axis(scores, best, 1), np.take_along_axis(docs, best, 1)


def _search(queries: QueryBlock, statistics: Statistics, top: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_queries, n_terms = len(queries.ids), np.diff(queries.bounds)
        lookup = np.zeros((CELLS, n_queries))
        np.add.at(lookup, ((queries.terms % CELLS).astype(np.int64), np.repeat(np.arange(n_queries), n_terms)), statistics.weights)
        ranking = _Ranking(n_queries, top)

        def exact(rows: np.ndarray, of_query: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> np.ndarray:
            counts = n_terms[of_query]
            pair = np.repeat(np.arange(len(rows)), counts)
            term = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts) + queries.bounds[of_query][pair]
            wanted = _term_keys(queries.terms[term], rows[pair])
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            scores = np.zeros(len(rows), np.int64)
            np.add.at(scores, pair, np.where(keys[at] == wanted, impacts[at] * statistics.weights[term], 0))
            return scores

        for batch in batches:
            ids = pc.fill_null(batch["doc_id"], _LAST).to_numpy()
            for words in hash_words(batch["text"], pc.ascii_lower):
                if not len(words.hashes):
                    continue
                row, sizes = words.rows(), np.diff(words.bounds)
                keys, first, count = np.unique(_term_keys(words.hashes, row), return_index=True, return_counts=True)
                length = 100 - 25 + 25 * sizes * statistics.documents // statistics.words
                impacts = 1_000_000_000 * count // (1000 * count + 12 * length[row[first]])
                sketches = np.zeros((len(sizes), CELLS))
                np.maximum.at(sketches, (row[first], (words.hashes[first] % CELLS).astype(np.int64)), impacts)
                # Sums of doubles may end slightly below the whole number that they stand for.
                bounds = (sketches @ lookup) * (1 + 1e-9)
                by_bound = np.argsort(-bounds, axis=0)
                for start in range(0, len(sizes), top):
                    rows = by_bound[start : start + top]
                    open_ = np.take_along_axis(bounds, rows, 0) >= np.maximum(ranking.scores[:, -1], 1)
                    if not open_.any():
                        break
                    place, query = np.nonzero(open_)
                    scores = np.zeros((n_queries, len(rows)), np.int64)
                    scores[query, place] = exact(rows[place, query], query, keys, impacts)
                    ranking.add(scores, np.where(scores > 0, ids[words.first_row + rows.T], _LAST))
        query, place = np.nonzero(ranking.scores)
        found = [pa.array(query), pa.array(ranking.docs[query, place]), pa.array(ranking.scores[query, place])]
        yield pa.RecordBatch.from_arrays(found, ["query", "doc_id", "score"])

    return search


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of each query (item_id, text): item_id, rank (from 1), doc_id, score.

    Terms are runs of ASCII letters and digits and of all other non-ASCII
    characters; only A-Z are lower-cased. A term weighs the more the fewer
    documents hold it. Its impact grows with its occurrences in a document, ever
    more slowly, and shrinks with the document's length. A score sums weight times
    impact over a query's terms, repeats included, in whole numbers. Equal scores
    rank by doc_id; a document without doc_id comes last among them.

    Documents that share no term with a query aren't ranked for it, so null or
    empty texts never are. Repeated documents each count and rank. Repeated queries
    are answered once; of an id with several texts, each text has a ranking. No
    documents or no queries give no rows. Other columns are not used.
    """
    docs, results = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), []
    for block in _blocks(queries):
        if not len(block.terms):
            continue
        found = docs.mapInArrow(_search(block, _statistics(docs, block), top), "query long, doc_id long, score long")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
        ids = F.array(*[F.lit(i) for i in block.ids])
        known = F.when(F.col("doc_id") != _LAST, F.col("doc_id")).alias("doc_id")
        results.append(stored(ranked.select(ids[F.col("query").cast("int")].alias("item_id"), "rank", known, "score"), "rankings"))
    if not results:
        return queries.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionAll, results)
