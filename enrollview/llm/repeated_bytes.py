"""Bytes that an earlier document already has: strings of 50 bytes ranked by prefix doubling.

Texts are bytes. Every string has a rank, made from the ranks of its two
halves, so equal strings have equal ranks everywhere. A first sort orders
positions by the rank of a few bytes, then by longer ones, and drops those
that are unique to a document. Only what is left is ranked on the full 50
bytes, the length that counts as a repetition.

The first sort doesn't need every position. Of the short strings in a string of
50 bytes, the one of least rank stands for it, wherever the 50 bytes occur;
neighbouring strings mostly share it and travel as one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollview.session import stored

#: Bytes of a string that counts as repeated, of its halves, and of the short string that stands for it.
LENGTH, HALF, SHORT = 50, 25, 16
#: Short strings in a long one; a string has its short one in the first half of them or in the second.
WIDTH = LENGTH - SHORT + 1
#: Texts are ranked in slices of this many bytes, which bounds memory.
SLICE_BYTES = 1 << 19
#: A run's place is one number: its start in the text, the way from there to its short string, its
#: number of strings, and some bits that tell texts with the same doc_id apart.
RUN_BITS, TEXT_BITS = 6, 16
#: Equal ranks only bring runs together, so a part of the short string's rank will do.
GROUP_BITS = 48

_BYTE_RANK = np.random.default_rng(31).integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTORS = np.random.default_rng(32).integers(1, 1 << 62, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Ranks of adjacent strings put together."""
    rank = left * _FACTORS[0]
    rank += right
    rank ^= rank >> np.uint64(31)
    rank *= _FACTORS[1]
    return rank


def _ranks(text: np.ndarray, length: int) -> np.ndarray:
    """The rank of the ``length`` bytes from each position on, by doubling."""
    if length == 1:
        return _BYTE_RANK[text]
    half = _ranks(text, length // 2)
    rank = _joined(half[: -(length // 2)], half[length // 2 :])
    return _joined(rank[:-1], _BYTE_RANK[text[length - 1 :]]) if length % 2 else rank


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the least of each ``width`` neighbouring values, the first one if several are."""
    place, step = np.arange(len(values), dtype=np.int32), 1
    while step < width:
        ahead = min(step, width - step)
        left, right = values[:-ahead], values[ahead:]
        first = left <= right
        values, place, step = np.minimum(left, right), np.where(first, place[:-ahead], place[ahead:]), step + ahead
    return place


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes (null: none) and the bounds of each."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    text = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return text, offsets - offsets[0]


def _runs(text: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings with one short string: text number, start, way to the short string, strings, rank of the short string, rank of the run.

    The lower half of a run's rank holds 16 bits each for longer strings around
    the short one: any string of the run contains that on the left or that on the right.
    """
    for low in range(0, len(text) - LENGTH + 1, SLICE_BYTES):
        part = text[low : low + SLICE_BYTES + LENGTH - 1]
        short = _ranks(part, SHORT)
        place = _least(short, WIDTH)
        # Strings that would cross the end of a text belong to no run.
        crossing = np.zeros(len(place) + 1, np.int32)
        ends = bounds[np.searchsorted(bounds, low, "right") : np.searchsorted(bounds, low + len(part), "left")]
        np.add.at(crossing, np.clip(ends - low - LENGTH + 1, 0, len(place)), 1)
        np.add.at(crossing, np.clip(ends - low, 0, len(place)), -1)
        inside = np.cumsum(crossing[:-1]) == 0
        starts = np.append(0, np.flatnonzero((place[1:] != place[:-1]) | (inside[1:] != inside[:-1])) + 1)
        n_strings = np.diff(starts, append=len(place))
        n_strings, starts = n_strings[inside[starts]], starts[inside[starts]]
        place, last = place[starts], starts + n_strings - 1
        # Together these short strings cover all bytes of the run.
        run = _joined(short[starts], short[last + LENGTH - SHORT])
        for passed in range(SHORT, 2 * (LENGTH - SHORT), SHORT):
            run = _joined(run, short[np.minimum(starts + passed, last + LENGTH - SHORT)])
        run = _joined(run, n_strings.astype(np.uint64))
        right = np.where(place - last < WIDTH // 2, short[np.minimum(place + WIDTH // 2, len(short) - 1)], run)
        left = np.where(place - starts >= WIDTH // 2, short[np.maximum(place - WIDTH // 2, 0)], run)
        run = (run >> np.uint64(32) << np.uint64(32)) | (right >> np.uint64(48) << np.uint64(16)) | (left >> np.uint64(48))
        number = np.searchsorted(bounds, starts + low, "right") - 1
        yield number, starts + low - bounds[number], place - starts, n_strings, short[place] >> np.uint64(64 - GROUP_BITS), run


def _place(start: np.ndarray, way: np.ndarray | int, n_strings: np.ndarray | int, text_key: np.ndarray) -> np.ndarray:
    return ((start << RUN_BITS | way) << RUN_BITS | n_strings) << TEXT_BITS | text_key


def _parts(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, way to the short string, and number of strings."""
    part = (1 << RUN_BITS) - 1
    return place >> (2 * RUN_BITS + TEXT_BITS), place >> (RUN_BITS + TEXT_BITS) & part, place >> TEXT_BITS & part


def _place_text(place: str) -> Column:
    return F.col(place).bitwiseAND((1 << TEXT_BITS) - 1)


def _batch(names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names)


def _rank_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, text_keys = batch["key"].to_numpy(), batch["text_key"].to_numpy()
        for number, start, way, n_strings, rank, run in _runs(*_text_bytes(batch["text"])):
            yield _batch(["rank", "run", "key", "place"], [rank, run, keys[number], _place(start, way, n_strings, text_keys[number])])


def _in_mixed_group(groups: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Which rows have a group that holds different values in each of ``columns``."""
    order = np.argsort(groups, kind="stable")
    first = np.flatnonzero(np.diff(groups[order], prepend=groups[order[0]] - 1))
    mixed = [np.minimum.reduceat(c[order], first) < np.maximum.reduceat(c[order], first) for c in columns]
    found = np.empty(len(groups), bool)
    found[order] = np.repeat(np.all(mixed, 0), np.diff(first, append=len(groups)))
    return found


def _drop_unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted runs, those that repeat one of an earlier document, and those that must be ranked further to tell.

    A run is unique, and dropped, if its batch holds all runs of its short
    string, and no other document continues it alike, to the right or left, but for
    those with an equal run.
    """
    for batch in batches:
        rank, run, key, place = (batch[c].to_numpy() for c in ("rank", "run", "key", "place"))
        if not len(rank):
            continue
        new_rank = np.diff(rank, prepend=rank[0] ^ 1) != 0
        group, first = np.cumsum(new_rank), np.flatnonzero(new_rank | (np.diff(run, prepend=run[0]) != 0))
        repeated = key > np.repeat(key[first], np.diff(first, append=len(key)))
        at_edge = (group == group[0]) | (group == group[-1])
        right = at_edge | _in_mixed_group(group << 16 | run >> 16 & 0xFFFF, run, key)
        left = at_edge | _in_mixed_group(group << 16 | run & 0xFFFF, run, key)
        start, way, n_strings = _parts(place)
        # Strings up to here have their short one in the second half of them, and so contain the longer one on the left.
        n_left = np.clip(way - WIDTH // 2 + 1, 0, n_strings)
        skipped = np.where(left | repeated, 0, n_left)
        n_strings = np.where(right | repeated, n_strings, n_left) - skipped
        kept = (n_strings > 0) & (left | right | repeated)
        place = _place(start + skipped, 0, n_strings, place & ((1 << TEXT_BITS) - 1))
        yield _batch(["key", "place", "repeated"], [key[kept], place[kept], repeated[kept]])


def _double(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each string of the given runs by the ranks of its halves.

    Of equal strings in a batch only that of the first document takes part in the
    search for earlier ones; the others are repeated already.
    """
    for batch in batches:
        text, bounds = _text_bytes(batch["text"])
        text = np.concatenate([text, np.zeros(2 * LENGTH, np.uint8)])
        text_of = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["places"]).to_numpy())
        place = batch["places"].flatten().to_numpy()
        for low in range(0, len(place), SLICE_BYTES // LENGTH):
            start, _, n_strings = _parts(place[low : low + SLICE_BYTES // LENGTH])
            of = text_of[low : low + SLICE_BYTES // LENGTH]
            width = int(n_strings.max()) + LENGTH - 1
            halves = _ranks(text[(bounds[of] + start)[:, None] + np.arange(width)].reshape(-1), HALF)
            run = np.repeat(np.arange(len(of)), n_strings)
            shift = np.arange(len(run)) - np.repeat(np.cumsum(n_strings) - n_strings, n_strings)
            first, of = run * width + shift, of[run]
            left, right, key = halves[first], halves[first + HALF] >> np.uint64(32), batch["key"].to_numpy()[of]
            order = np.lexsort((key, right, left))
            left, right, key, of = left[order], right[order], key[order], of[order]
            new = np.flatnonzero((np.diff(left, prepend=left[0] ^ np.uint64(1)) != 0) | (np.diff(right, prepend=right[0]) != 0))
            repeated = key > np.repeat(key[new], np.diff(new, append=len(key)))
            strings = _place((start[run] + shift)[order], 0, 1, batch["text_key"].to_numpy()[of])
            # A string that is settled needs no company: its place makes it a group of its own.
            left = np.where(repeated, strings.view(np.uint64) ^ key.view(np.uint64) << np.uint64(40), left)
            yield _batch(["left", "right", "key", "place", "repeated"], [left, np.where(repeated, np.uint64(1 << 40), right), key, strings, repeated])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lay the repeated strings over each text and hash what is left."""
    for batch in batches:
        text, bounds = _text_bytes(batch["text"])
        removed, spans, kept = [], [], []
        for i, places in enumerate(batch["places"]):
            own = text[bounds[i] : bounds[i + 1]]
            if places.is_valid:
                start, _, n_strings = _parts(places.values.to_numpy())
                edges = np.bincount(start, minlength=len(own) + 1) - np.bincount(start + n_strings + LENGTH - 1, minlength=len(own) + 1)
                gone = np.cumsum(edges[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                own = own[~gone]
            else:
                removed.append(0)
                spans.append(0)
            kept.append(own.tobytes())
        sizes = pa.array(np.diff(bounds))
        columns = [batch["key"], sizes, pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["key", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept (the bytes that are left).

    A byte goes if a string of 50 bytes covers it that also starts in a
    document with a smaller doc_id. Overlapping strings count, strings don't
    cross documents, and all are judged on the texts as given, not on what is
    left of them. ``n_spans`` counts the runs of removed bytes.

    A null text is empty. Texts under 50 bytes stay whole. Repeated rows, and
    different texts with one doc_id, don't repeat each other, as no doc_id is
    smaller; a row without doc_id comes after all others. Other columns of
    ``docs`` are not used.
    """
    last = F.lit((1 << 63) - 1)
    text_key = F.xxhash64("text").bitwiseAND((1 << TEXT_BITS) - 1)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("key"), text_key.alias("text_key"), "text")
    runs = texts.mapInArrow(_rank_runs, "rank long, run long, key long, place long")
    order = ["rank", "run", "key"]
    runs = runs.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(runs.mapInArrow(_drop_unique, "key long, place long, repeated boolean"), "repeated-runs")

    def with_places(places: DataFrame, how: str) -> DataFrame:
        places = places.groupBy("key", _place_text("place").alias("text_key")).agg(F.collect_set("place").alias("places"))
        return texts.join(places, ["key", "text_key"], how)

    unclear = with_places(found.filter("NOT repeated"), "inner")
    strings = unclear.mapInArrow(_double, "left long, right long, key long, place long, repeated boolean")
    first = F.min("key").over(Window.partitionBy("left", "right"))
    repeated = strings.withColumn("first", first).filter("repeated OR key > first").select("key", "place")
    places = found.filter("repeated").select("key", "place").union(repeated)
    cut = with_places(places, "left").mapInArrow(_cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.select(F.when(F.col("key") != last, F.col("key")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
