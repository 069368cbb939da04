"""Find benchmark passages in documents, even with some words replaced.

Fixed masks pick words out of a short window and ignore the others, so a
replaced word breaks only the seeds that pick it. Seeds of all documents are
joined with those of the benchmark, and around every hit the two texts are
compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from enrollview.llm.wordhash import Words, hash_words, mix
from enrollview.session import stored

#: Word positions that a seed takes; each mask has six words.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 7, 8), (0, 2, 3, 6, 8, 9), (0, 1, 4, 6, 9, 10))
#: An overlap has at least this many equal words.
MIN_WORDS = 13
#: Where four fifths of an item's words are fewer, these are enough.
SHORT_ITEM_SHARE = (4, 5)
#: What a replaced word takes off the number of equal words; an overlap is the stretch where the rest is largest.
REPLACED_COST = 2.0
#: Benchmark items, and bytes of their texts, whose seeds are joined in one pass over the documents.
ITEMS_PER_PASS, BYTES_PER_PASS = 50_000, 64 << 20

_FILTER_BITS = 22
_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, 6, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OVERLAP = StructType([StructField("item_id", LongType())] + [StructField(n, IntegerType()) for n in ("doc_start", "item_start", "n_words", "equal_words")])


def _seeds(words: Words, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes of one mask and the position of each seed's first word; no seed crosses texts."""
    span = mask[-1]
    n = len(words.hashes) - span
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(n, span, np.uint64)
    for factor, offset in zip(_FACTORS, mask):
        total += words.hashes[offset : offset + n] * factor
    room = np.repeat(words.bounds[1:], np.diff(words.bounds))[:n] - np.arange(n)
    at = np.flatnonzero(room > span)
    return mix(total[at]), at


@dataclass
class BenchmarkSeeds:
    """The words of benchmark items, and their seeds in hash order with the item and word of each."""

    ids: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> BenchmarkSeeds:
        slices = list(hash_words(items["text"]))
        words = Words(0, np.concatenate([s.hashes for s in slices]), np.concatenate([[0], np.cumsum(np.concatenate([np.diff(s.bounds) for s in slices]))]))
        found = [_seeds(words, mask) for mask in MASKS]
        seeds, places = np.concatenate([s for s, _ in found]), np.concatenate([p for _, p in found])
        order = np.argsort(seeds, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[(seeds >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
        return cls(items["item_id"].to_numpy(), words.hashes, words.bounds, seeds[order], places[order], present)

    def overlaps(self, texts: pa.Array) -> list[list[dict]]:
        """The overlaps of every text with every item."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for words in hash_words(texts):
            at, item_at = self._hits(words)
            row, item = words.rows()[at], np.searchsorted(self.bounds, item_at, side="right") - 1
            # One comparison for all hits of a text and an item at the same distance.
            for r, i, shift in np.unique(np.stack([row, item, at - item_at], 1), axis=0).tolist():
                overlap = self._compare(words, r, i, shift)
                if overlap:
                    found[words.first_row + r].append(overlap)
        return [_apart(x) for x in found]

    def _hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        places, item_places = [], []
        for mask in MASKS:
            seeds, at = _seeds(words, mask)
            maybe = np.flatnonzero(self.present[(seeds >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
            low, high = (np.searchsorted(self.seeds, seeds[maybe], side) for side in ("left", "right"))
            n = high - low
            places.append(np.repeat(at[maybe], n))
            item_places.append(self.places[np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)])
        return np.concatenate(places), np.concatenate(item_places)

    def _compare(self, words: Words, row: int, item: int, shift: int) -> dict | None:
        """The best stretch of equal words at one distance between a text and an item, replaced words allowed."""
        item_start, item_end = self.bounds[item], self.bounds[item + 1]
        low, high = max(item_start, words.bounds[row] - shift), min(item_end, words.bounds[row + 1] - shift)
        equal = self.words[low:high] == words.hashes[low + shift : high + shift]
        enough = -(-SHORT_ITEM_SHARE[0] * (item_end - item_start) // SHORT_ITEM_SHARE[1])
        if enough < MIN_WORDS:
            places = np.flatnonzero(equal)
            start, end = (int(places[0]), int(places[-1]) + 1) if len(places) else (0, 0)
        else:
            enough = MIN_WORDS
            score = np.concatenate([[0.0], np.cumsum(np.where(equal, 1.0, -REPLACED_COST))])
            lowest = np.minimum.accumulate(score)
            end = int(np.argmax(score - lowest))
            start = int(np.flatnonzero(score[: end + 1] == lowest[end])[-1])
        n_equal = int(equal[start:end].sum())
        if n_equal < enough:
            return None
        return {
            "item_id": int(self.ids[item]),
            "doc_start": int(low + shift + start - words.bounds[row]),
            "item_start": int(low + start - item_start),
            "n_words": end - start,
            "equal_words": n_equal,
        }


def _apart(overlaps: list[dict]) -> list[dict]:
    """Overlaps of one text, in text order; of those with one item that share words only the fullest stays."""
    kept: list[dict] = []
    for x in sorted(overlaps, key=lambda x: (-x["equal_words"], x["doc_start"], x["item_id"], x["item_start"])):
        if all(x["item_id"] != y["item_id"] or x["doc_start"] >= y["doc_start"] + y["n_words"] or y["doc_start"] >= x["doc_start"] + x["n_words"] for y in kept):
            kept.append(x)
    return sorted(kept, key=lambda x: (x["doc_start"], x["item_id"]))


def _passes(benchmark: DataFrame, items_per_pass: int) -> tuple[int, Iterator[BenchmarkSeeds]]:
    """The benchmark's seeds in blocks of bounded size, each read when it is needed, and their number."""
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    n_items, n_bytes = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    n_blocks = max(-(-n_items // items_per_pass), -(-n_bytes // BYTES_PER_PASS))
    blocks = (items.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == b).toArrow() for b in range(n_blocks))
    return n_blocks, (BenchmarkSeeds.of(block) for block in blocks if block.num_rows)


def _search_udf(block: BenchmarkSeeds):
    kind = pa.list_(pa.struct([("item_id", pa.int64())] + [(f.name, pa.int32()) for f in _OVERLAP.fields[1:]]))

    @F.arrow_udf(ArrayType(_OVERLAP))
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(block.overlaps(texts), kind)

    return search


def with_overlaps(docs: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """All columns of ``docs`` and ``overlaps``: an array of item_id, doc_start, item_start, n_words, equal_words.

    Starts and lengths count words. An overlap has at least 13 equal words, or
    four fifths of a short item's words, and more than two equal words for each
    replaced one. Items without id or text are not searched for, nor are items of
    fewer than six words, which have no seed. An item of six to nine words may be
    missed if a word near its middle is replaced, since every seed that fits into
    it can take that word. Null and empty texts have no overlaps, and without a
    benchmark no text has any. Repeated items count once each. A column of that
    name in ``docs`` is replaced.
    """
    n_blocks, blocks = _passes(benchmark, items_per_pass)
    docs = docs.withColumn("overlaps", F.array().cast(ArrayType(_OVERLAP)))
    for i, block in enumerate(blocks):
        if i:  # Stored, so that only one block is held at a time.
            docs = stored(docs, "overlaps")
        search = _search_udf(block)(F.col("text"))
        docs = docs.withColumn("overlaps", F.concat("overlaps", search) if n_blocks > 1 else search)
    return docs


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per passage that a document shares with a benchmark item; clean documents have none."""
    found = with_overlaps(docs.select("doc_id", "text"), benchmark)
    return found.select("doc_id", F.explode("overlaps").alias("overlap")).select("doc_id", "overlap.*")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with their columns."""
    found = with_overlaps(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"), benchmark)
    return found.filter(F.size("overlaps") == 0).select("row.*")
