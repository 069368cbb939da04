"""Score texts by the difference of their cross-entropy under two n-gram models.

A target and a background model of words and word pairs are counted over the
whole corpus with one vocabulary and smoothing, and scaled to equal size. The
loss of a text is the mean over all its words and pairs. Every n-gram travels
once, packed with others, to the task that counts it; that task also scores
it, so no model is gathered or broadcast. N-grams that a large share of all
texts contain are counted first and scored where the texts are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollview.llm.wordhash import Words, hash_words, mix

#: Added to every count.
SMOOTHING = 0.5
#: N-grams in at least this share of texts are common. Each text can hold only so many, which bounds their number.
COMMON_SHARE = 0.01
#: Texts looked at to choose common n-grams. The choice decides where an n-gram is counted, not how.
SAMPLED_TEXTS = 5_000
NGRAMS_PER_BUCKET = 2_000_000
_NGRAMS_PER_CHUNK, _ROWS_PER_CHUNK = 1_500_000, 30_000

_NO_ID = np.iinfo(np.int64).min
_WORD, _FIRST, _SECOND = (np.uint64(x) for x in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3))


@dataclass
class Ngrams:
    """Distinct words and pairs of each text: row, hash and number."""

    rows: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


def _ngrams(words: Words) -> Ngrams:
    h, row = words.hashes, words.rows()
    pair = np.flatnonzero(row[1:] == row[:-1])
    keys = np.concatenate([mix(h * _WORD), mix(h[pair] * _FIRST + h[pair + 1] * _SECOND)])
    rows = np.concatenate([row, row[pair]])
    order = np.argsort((rows.astype(np.uint64) << np.uint64(48)) | (keys >> np.uint64(16)))
    rows, keys = rows[order], keys[order]
    starts = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | np.concatenate([[True], keys[1:] != keys[:-1]])[: len(rows)])
    return Ngrams(rows[starts], keys[starts], np.diff(starts, append=len(rows)))


def _n_ngrams(n_words: np.ndarray) -> np.ndarray:
    return np.maximum(2 * n_words - 1, 0)


def _log_ratio(counts: np.ndarray, is_target: np.ndarray, target: np.ndarray, background: np.ndarray, scales: tuple[float, float]) -> np.ndarray:
    """What n-grams add to log p(target) - log p(background), each counted without the text that it stands in."""
    target = np.where(is_target, target - counts, target) * scales[0]
    background = np.where(is_target, background, background - counts) * scales[1]
    return counts * np.log((target + SMOOTHING) / (background + SMOOTHING))


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Hashed texts of up to 30,000 rows with their rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_CHUNK):
            part = batch.slice(start, _ROWS_PER_CHUNK)
            for words in hash_words(part["text"]):
                yield part.slice(words.first_row, len(words.bounds) - 1), words


def _find_common(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, n_texts = [], 0
    for rows, words in _slices(batches):
        keys.append(_ngrams(words).keys)
        n_texts += rows.num_rows
    found, n = np.unique(np.concatenate(keys), return_counts=True) if keys else (np.zeros(0, np.uint64), np.zeros(0))
    often = n >= max(2, COMMON_SHARE * n_texts)
    yield pa.RecordBatch.from_pydict({"key": found[often].view(np.int64), "texts": n[often].astype(np.int64)})


def _count_common(common: np.ndarray):
    """Counts of common n-grams in the target and the background; key 0 counts all n-grams."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, n_all = np.zeros((2, len(common) + 1)), np.zeros(2, np.int64)
        for rows, words in _slices(batches):
            is_target = rows["is_target"].to_numpy(zero_copy_only=False)
            n_here = _n_ngrams(np.diff(words.bounds))
            n_all += [n_here[is_target].sum(), n_here[~is_target].sum()]
            ngrams = _ngrams(words)
            at = _find(common, ngrams.keys)
            for i, side in enumerate((is_target, ~is_target)):
                totals[i] += np.bincount(at + 1, ngrams.counts * side[ngrams.rows], len(common) + 1)
        some = np.flatnonzero(totals[:, 1:].sum(0))
        keys = np.concatenate([[0], common[some].view(np.int64)])
        both = [np.concatenate([[n_all[i]], totals[i, 1:][some]]).astype(np.int64) for i in (0, 1)]
        yield pa.RecordBatch.from_pydict({"key": keys, "target": both[0], "background": both[1]})

    return count


def _find(common: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key among the common ones, or -1."""
    if not len(common):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(common, keys), len(common) - 1)
    return np.where(common[at] == keys, at, -1)


def _pack(common: np.ndarray, target: np.ndarray, background: np.ndarray, scales: tuple[float, float], n_buckets: int):
    """Score common n-grams here, and pack the others of many texts by the bucket that counts them."""

    def chunk(number: int, parts: list[tuple[pa.RecordBatch, Words, Ngrams]]) -> pa.RecordBatch:
        first = np.cumsum([0] + [rows.num_rows for rows, _, _ in parts])
        is_target = np.concatenate([rows["is_target"].to_numpy(zero_copy_only=False) for rows, _, _ in parts])
        row = np.concatenate([ngrams.rows + start for (_, _, ngrams), start in zip(parts, first)])
        keys, counts = (np.concatenate([getattr(ngrams, x) for _, _, ngrams in parts]) for x in ("keys", "counts"))
        at = _find(common, keys)
        here = at >= 0
        scored = _log_ratio(counts[here], is_target[row[here]], target[at[here]], background[at[here]], scales)
        table = {
            "chunk": [number],
            "bucket": [-1 - number],
            "keys": [pa.concat_arrays([rows["doc_id"] for rows, _, _ in parts]).fill_null(_NO_ID).to_numpy().tobytes()],
            "rows": [np.concatenate([np.diff(words.bounds) for _, words, _ in parts]).astype(np.int64).tobytes()],
            "counts": [np.bincount(row[here], scored, first[-1]).tobytes()],
        }
        row, keys, counts = row[~here], keys[~here], counts[~here]
        bucket = ((keys >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
        packed = keys[order].astype(np.uint32), (row[order] * 2 + is_target[row[order]]).astype(np.uint16), counts[order].astype(np.uint32)
        for b in np.flatnonzero(np.diff(edges)).tolist():
            table["chunk"].append(number)
            table["bucket"].append(b)
            for name, values in zip(("keys", "rows", "counts"), packed):
                table[name].append(values[edges[b] : edges[b + 1]].tobytes())
        return pa.RecordBatch.from_pydict(table, schema=pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary()), ("rows", pa.binary()), ("counts", pa.binary())]))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, size, n_rows = TaskContext.get().partitionId() << 32, [], 0, 0
        for rows, words in _slices(batches):
            if parts and (size >= _NGRAMS_PER_CHUNK or n_rows + rows.num_rows > _ROWS_PER_CHUNK):
                yield chunk(number, parts)
                number, parts, size, n_rows = number + 1, [], 0, 0
            parts.append((rows, words, _ngrams(words)))
            size, n_rows = size + len(parts[-1][2].keys), n_rows + rows.num_rows
        if parts:
            yield chunk(number, parts)

    return pack


def _score_bucket(scales: tuple[float, float]):
    """Count all n-grams of a bucket and return what they add to each text."""

    def score(key: tuple, group: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return group.select(["chunk", "keys", "rows", "counts"])
        parts = [[np.frombuffer(x.as_py(), kind) for x in group[name]] for name, kind in (("keys", np.uint32), ("rows", np.uint16), ("counts", np.uint32))]
        keys, rows, counts = (np.concatenate(x) for x in parts)
        _, at = np.unique(keys, return_inverse=True)
        is_target, counts = (rows & 1).astype(bool), counts.astype(np.int64)
        target, background = (np.bincount(at, counts * side)[at] for side in (is_target, ~is_target))
        scored, out, start = _log_ratio(counts, is_target, target, background, scales), {"rows": [], "counts": []}, 0
        for part in parts[1]:
            row = part >> 1
            sums, some = np.bincount(row, scored[start : start + len(part)]), np.unique(row)
            out["rows"].append(some.tobytes())
            out["counts"].append(sums[some].astype(np.float32).tobytes())
            start += len(part)
        return pa.table({"chunk": group["chunk"], "keys": pa.nulls(len(group), pa.binary()), "rows": pa.array(out["rows"], pa.binary()), "counts": pa.array(out["counts"], pa.binary())})

    return score


def _sum_chunk(group: pa.Table) -> pa.Table:
    """The texts of one chunk with their scores."""
    ids = words = total = None
    for keys, rows, counts in zip(*(group[x].to_pylist() for x in ("keys", "rows", "counts"))):
        if keys is not None:
            ids, words, total = np.frombuffer(keys, np.int64), np.frombuffer(rows, np.int64), np.frombuffer(counts, np.float64).copy()
    for keys, rows, counts in zip(*(group[x].to_pylist() for x in ("keys", "rows", "counts"))):
        if keys is None:
            total[np.frombuffer(rows, np.uint16)] += np.frombuffer(counts, np.float32)
    return pa.table({"doc_id": pa.array(ids, mask=ids == _NO_ID), "n_words": words, "score": pa.array(-total / np.maximum(_n_ngrams(words), 1), mask=words == 0)})


def cross_entropy_difference(docs: DataFrame) -> DataFrame:
    """One row per text: doc_id, n_words, score.

    ``docs`` has doc_id, text and ``is_target``: whether a text belongs to the
    target corpus; all others are the background. ``score`` is the loss per
    n-gram under the target model less that under the background model, in nats:
    the lower, the more a text reads like the target. Both models leave out the text
    that they score. A text without words, or null, has 0 words and a null
    score; a null ``is_target`` is false; without any target text every score
    says only how common the text's words are. Repeated rows are texts of their
    own. A missing doc_id stays null.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
    # A task that runs again must number its texts as before.
    docs = docs.sortWithinPartitions("doc_id", F.xxhash64("text"))
    n_texts = docs.count()
    steps = 1 << 30
    sampled = docs.filter(F.pmod(F.xxhash64("doc_id", F.lit("common")), F.lit(steps)) < int(steps * min(1.0, SAMPLED_TEXTS / max(1, n_texts))))
    often = sampled.mapInArrow(_find_common, "key long, texts long").groupBy("key").agg(F.sum("texts").alias("texts"))
    least = max(2, COMMON_SHARE * min(n_texts, SAMPLED_TEXTS))
    common = np.sort(often.filter(F.col("texts") >= least).select("key").toArrow()["key"].to_numpy().view(np.uint64))
    counted = docs.mapInArrow(_count_common(common), "key long, target long, background long").groupBy("key").agg(F.sum("target").alias("target"), F.sum("background").alias("background")).toArrow()
    keys, sides = counted["key"].to_numpy().view(np.uint64), [counted[x].to_numpy() for x in ("target", "background")]
    totals = [int(side[keys == 0].sum()) for side in sides]
    order = np.argsort(keys)[1:]
    keys, (target, background) = keys[order], (side[order] for side in sides)
    scales = tuple(min(totals) / n if min(totals) else 1.0 for n in totals)
    n_buckets = -(-sum(totals) // NGRAMS_PER_BUCKET) or 1

    packed = docs.mapInArrow(_pack(keys, target, background, scales, n_buckets), "chunk long, bucket long, keys binary, rows binary, counts binary")
    scored = packed.groupBy("bucket").applyInArrow(_score_bucket(scales), "chunk long, keys binary, rows binary, counts binary")
    return scored.groupBy("chunk").applyInArrow(_sum_chunk, "doc_id long, n_words long, score double")
