"""Contiguous shards of near-equal size in bytes.

Documents are range-sorted by content hash and id. Totals of each partition
give every document its place in one global sum of bytes, which is cut at
equal steps. Equal texts stand side by side, so a cut separates few of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollview.llm.store import small_table
from enrollview.session import stored

#: A group of equal texts stays in one shard if it has at most this share of a shard's bytes.
WHOLE_GROUP_SHARE = 0.02


@dataclass(frozen=True)
class Cut:
    """The first place of a shard: from ``doc_id`` on within the texts of ``text_hash``, or before or after them all."""

    text_hash: int
    doc_id: int | None
    whole: str | None = None


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _size() -> Column:
    return F.octet_length(_text()).cast("long") + 1


def _ordered(docs: DataFrame) -> tuple[DataFrame, list[tuple[int, int, int]], int]:
    """Stored places (doc_id, size, text_crc32, text_hash, part), offsets (part, bytes, rows) and all bytes."""
    sized = docs.select("doc_id", _size().alias("size"), F.crc32(F.encode(_text(), "utf-8")).alias("text_crc32"), F.xxhash64(_text()).alias("text_hash"))
    ranges = sized.repartitionByRange("text_hash", "doc_id").sortWithinPartitions("text_hash", "doc_id")
    places = stored(ranges.withColumn("part", F.spark_partition_id()), "sharding")
    offsets, n_bytes, n_rows = [], 0, 0
    for part in sorted(places.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()):
        offsets.append((part["part"], n_bytes, n_rows))
        n_bytes, n_rows = n_bytes + part["bytes"], n_rows + part["rows"]
    return places, offsets, n_bytes


def _positions(places: DataFrame, offsets: list[tuple[int, int, int]]) -> DataFrame:
    """Add ``start`` (bytes before the document) and ``row_no`` (rows before it) over the whole table."""
    schema = pa.schema([("offset_part", pa.int32()), ("bytes_before", pa.int64()), ("rows_before", pa.int64())])
    order = Window.partitionBy("part").orderBy("text_hash", "doc_id", "size")
    return (
        places.withColumns({"sum": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)), "no": F.row_number().over(order)})
        .join(small_table(places.sparkSession, offsets, schema), F.col("part") == F.col("offset_part"))
        .withColumns({"start": F.col("bytes_before") + F.col("sum") - F.col("size"), "row_no": F.col("rows_before") + F.col("no") - 1})
    )


def _cuts(places: DataFrame, offsets: list[tuple[int, int, int]], n_bytes: int, n_shards: int) -> list[Cut]:
    step = n_bytes / n_shards
    targets = [k * step for k in range(1, n_shards)]
    if not n_bytes:
        return []
    ends = [start for _, start, _ in offsets[1:]] + [n_bytes]
    parts = [part for (part, start, _), end in zip(offsets, ends) if any(start <= t < end for t in targets)]
    targets_column = F.array(*[F.lit(t) for t in targets])
    at_cut = F.exists(targets_column, lambda t: (F.col("start") <= t) & (t < F.col("start") + F.col("size")))
    rows = _positions(places.filter(F.col("part").isin(parts)), offsets).filter(at_cut).select("start", "size", "text_hash", "doc_id").distinct().collect()
    first = F.create_map(*[x for r in rows for x in (F.lit(r["text_hash"]), F.lit(r["doc_id"]))]) if rows else None
    groups = {
        r["text_hash"]: (r["before"] or 0, r["bytes"])
        for r in places.filter(F.col("text_hash").isin([r["text_hash"] for r in rows]))
        .groupBy("text_hash")
        .agg(F.sum(F.when(F.col("doc_id") < first[F.col("text_hash")], F.col("size"))).alias("before"), F.sum("size").alias("bytes"))
        .collect()
    }
    cuts = []
    for target in targets:
        row = next(r for r in sorted(rows) if r["start"] <= target < r["start"] + r["size"])
        before, group = groups[row["text_hash"]]
        middle = row["start"] - before + group / 2
        whole = None if group > WHOLE_GROUP_SHARE * step and group > row["size"] else "before" if target < middle else "after"
        cuts.append(Cut(row["text_hash"], row["doc_id"], whole))
    return cuts


def _shard(cuts: list[Cut]) -> Column:
    """The number of cuts at or before a document's place."""
    shard = F.lit(0)
    for cut in cuts:
        after = F.col("text_hash") > cut.text_hash
        if cut.whole == "before" or cut.whole is None and cut.doc_id is None:
            after = F.col("text_hash") >= cut.text_hash
        elif cut.whole is None:
            after |= (F.col("text_hash") == cut.text_hash) & F.coalesce(F.col("doc_id") >= cut.doc_id, F.lit(False))
        shard += after.cast("int")
    return shard


def shard_places(docs: DataFrame, n_shards: int) -> DataFrame:
    """The place of every document: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as an empty
    one. Slots count from 0 without gaps in each shard. Repeated rows get slots
    of their own; an empty table gives no rows. A group of equal texts stays in
    one shard if it has at most 2% of a shard's bytes; a larger one may be cut,
    since shards could not be balanced otherwise. Very few or very long documents
    may leave a shard empty.
    """
    places, offsets, n_bytes = _ordered(docs)
    sharded = _positions(places, offsets).withColumn("shard", _shard(_cuts(places, offsets, n_bytes, n_shards)))
    firsts = [(r["shard"], r["first"]) for r in sharded.groupBy("shard").agg(F.min("row_no").alias("first")).collect()]
    schema = pa.schema([("first_shard", pa.int32()), ("first_row", pa.int64())])
    return sharded.join(small_table(docs.sparkSession, firsts, schema), F.col("shard") == F.col("first_shard")).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row_no") - F.col("first_row")).alias("slot")
    )


def with_shard(docs: DataFrame, n_shards: int) -> DataFrame:
    """All columns of ``docs`` and ``shard``, replacing a column of that name; texts are not shuffled."""
    places, offsets, n_bytes = _ordered(docs)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "shard"]).alias("row")
    keyed = docs.select(row, "doc_id", F.xxhash64(_text()).alias("text_hash"))
    return keyed.select("row.*", _shard(_cuts(places, offsets, n_bytes, n_shards)).alias("shard"))
