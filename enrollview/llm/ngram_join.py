"""Near-duplicate texts: a Jaccard join on word n-grams with MinHash banding.

Documents with the same n-gram set form one class. Classes that share a band
of MinHash values meet in a bucket; there every pair is verified on the full
n-gram sets. Links are counted and components found per class, so copies are
never expanded into pairs, and no pair leaves the task that verified it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from enrollview.llm.wordhash import hash_words, mix, shingles
from enrollview.operators.components import connected_components
from enrollview.session import stored

SIMILARITY = 0.8
RECALL = 0.999
#: Most MinHash values per text.
MAX_HASHES = 128
#: Classes of a bucket are compared in blocks of about this many; a pair of blocks is one group of a task.
BLOCK_CLASSES = 256
#: N-grams counted at a time when two blocks are compared.
STRIP_NGRAMS = 4096


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective banding that finds a pair of ``similarity`` with probability ``recall``."""
    for rows in range(max_hashes, 0, -1):
        hit = similarity**rows
        bands = 1 if hit >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - hit)) if hit > 1e-12 else max_hashes + 1
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError(f"{max_hashes} hashes cannot reach recall {recall} at similarity {similarity}")


def _ngram_sets(texts: pa.Array):
    """Per text in order: its sorted n-gram hashes without repeats."""
    for words in hash_words(texts):
        hashes, bounds = shingles(words)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.unique(hashes[start:end])


def _sketch_udf(bands: int, rows: int):
    factors = np.random.default_rng(5).integers(1, 1 << 31, (bands, rows), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    band_factors = np.random.default_rng(6).integers(1, 1 << 62, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    band_salts = np.random.default_rng(7).integers(1, 1 << 62, bands, dtype=np.uint64)
    kind = pa.struct([("ngrams", pa.binary()), ("bands", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<ngrams: binary, bands: array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        keys, values = [], []
        for words in hash_words(texts):
            hashes, bounds = shingles(words)
            filled = np.flatnonzero(np.diff(bounds))
            starts = bounds[:-1][filled]
            found = np.zeros((len(filled), bands), np.uint64)
            if len(filled):
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for b in range(bands):
                    for r in range(rows):
                        found[:, b] += np.minimum.reduceat(short * factors[b, r], starts).astype(np.uint64) * band_factors[r]
                found = mix(found + band_salts)
            row_of = dict(zip(filled.tolist(), found.view(np.int64)))
            for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                keys.append(_set_key(np.unique(hashes[start:end])) if end > start else None)
                values.append(row_of.get(i))
        return pa.StructArray.from_arrays([pa.array(keys, pa.binary()), pa.array(values, pa.list_(pa.int64()))], fields=list(kind))

    return sketch


def _set_key(ngrams: np.ndarray) -> bytes:
    """128 bits that are equal for equal sets."""
    return np.array([mix(ngrams).sum(dtype=np.uint64), mix(ngrams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)]).tobytes()


@F.arrow_udf(BinaryType())
def _packed_ngrams(texts: pa.Array) -> pa.Array:
    return pa.array([ngrams.tobytes() for ngrams in _ngram_sets(texts)], pa.binary())


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common n-grams of each pair of sets."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.bincount(column, minlength=len(values)) > 1
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), STRIP_NGRAMS):
        low, high = np.searchsorted(column, [start, start + STRIP_NGRAMS])
        strip = np.zeros((len(sets), STRIP_NGRAMS), np.float32)
        strip[row[low:high], column[low:high] - start] = 1
        shared += strip @ strip.T
    return shared


def _count_links_of(similarity: float):
    def count_links(group: pa.Table) -> pa.Table:
        """Verify all pairs of one pair of blocks: per class its links, and the least class that it is connected to here."""
        ids, keys, block = group["class_id"].to_numpy(), group["text_key"].to_numpy(), group["block"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["ngrams"].combine_chunks()]
        bands = group["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        sizes, shared = np.array([len(s) for s in sets], np.float64), _shared(sets)
        linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
        np.fill_diagonal(linked, False)
        if group["low"][0] != group["high"][0]:
            linked &= block[:, None] != block[None, :]
        # A pair that meets in several buckets counts in that of its first common band.
        first = np.full(linked.shape, -1, np.int16)
        for b in range(bands.shape[1] - 1, -1, -1):
            first[bands[:, b][:, None] == bands[:, b][None, :]] = b
        counted = linked & (first >= 0) & (np.take_along_axis(bands, np.maximum(first, 0), 1) == group["bucket"][0].as_py())
        in_order = np.lexsort((keys, ids))
        root, before = np.argsort(in_order), None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(1))
        root = in_order[root]
        return pa.table({"class_id": ids, "text_key": keys, "texts": counted.sum(1).astype(np.int64), "documents": counted @ group["copies"].to_numpy(), "root_id": ids[root], "root_key": keys[root]})

    return count_links


def ngram_links(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id, copies, linked_texts, n_links, group_id.

    ``class_id`` is the least doc_id with the same set of five-word n-grams and
    ``copies`` their number. ``linked_texts`` counts the other classes with a
    Jaccard similarity of at least ``similarity``, ``n_links`` all documents that
    similar, copies included. ``group_id`` is the least class of all that are
    connected by links. Pairs at the threshold are found with probability
    ``recall``, more similar ones more surely.

    A text of one to four words is one n-gram. A text without words, or null,
    is alone in its class and group, as is a row without doc_id. Repeated rows
    are copies, and different texts with one doc_id are classes of their own.
    Other columns of ``docs`` are not used.
    """
    return _links_of_rows(docs, similarity, recall).drop("text_key", "group_key")


def _links_of_rows(docs: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``ngram_links`` with ``text_key``, a hash that tells texts with the same doc_id apart, and ``group_key``, that of the group's least row."""
    bands, rows = choose_bands(similarity, recall)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    sketched = keyed.select("doc_id", "text_key", _sketch_udf(bands, rows)(F.col("text")).alias("sketch")).select("doc_id", "text_key", "sketch.*")
    sketched = stored(sketched, "sketches")
    classes = sketched.filter("doc_id IS NOT NULL AND ngrams IS NOT NULL").groupBy("ngrams")
    # A class is known by its least row, as a doc_id can have several texts.
    least_row = F.min(F.struct(F.col("doc_id").alias("class_id"), "text_key")).alias("node")
    classes = stored(classes.agg(least_row, F.count("*").alias("copies"), F.any_value("bands").alias("bands")), "classes")

    # Buckets with the same members need one visit; the first band's is kept.
    met = classes.select("node", F.posexplode("bands").alias("band", "bucket")).groupBy("bucket")
    met = met.agg(
        F.min("band").alias("band"),
        F.count("*").alias("members"),
        F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who"),
        F.min("node.class_id").alias("least"),
    ).filter("members > 1")
    buckets = met.groupBy("members", "who", "least").agg(F.min(F.struct("band", "bucket")).alias("kept")).select("kept.bucket", "members")
    entries = classes.select("node", F.explode("bands").alias("bucket")).join(buckets, "bucket")
    visits = entries.groupBy("node").agg(F.collect_list(F.struct("bucket", "members")).alias("visits"))
    visits = stored(visits.join(classes.select("node", "copies", "bands"), "node").select("node.*", "copies", "bands", "visits"), "visits")

    def texts_of(visits: DataFrame) -> DataFrame:
        return keyed.withColumnRenamed("doc_id", "class_id").join(visits, ["class_id", "text_key"])

    # One text per class: only classes with copies can have their least row more than once.
    repeated = texts_of(visits.filter("copies > 1")).dropDuplicates(["class_id", "text_key"])
    texts = texts_of(visits.filter("copies = 1")).unionByName(repeated)
    blocks = F.ceil(F.col("visit.members") / BLOCK_CLASSES).cast("int")
    meetings = (
        texts.withColumn("ngrams", _packed_ngrams("text"))
        .select("class_id", "text_key", "copies", "bands", "ngrams", F.explode("visits").alias("visit"))
        .withColumn("block", F.pmod(F.xxhash64("class_id", "text_key"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"bucket": F.col("visit.bucket"), "low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("visit", "other")
    )
    link_columns = "class_id long, text_key long, texts long, documents long, root_id long, root_key long"
    verified = stored(meetings.groupBy("bucket", "low", "high").applyInArrow(_count_links_of(similarity), link_columns), "links")
    node, root = F.struct("class_id", "text_key"), F.struct(F.col("root_id").alias("class_id"), F.col("root_key").alias("text_key"))
    groups = connected_components(verified.select(node.alias("a"), root.alias("b")))
    links = verified.groupBy(node.alias("node")).agg(F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))
    of_class = (
        classes.select("ngrams", "node", "copies")
        .join(links, "node", "left")
        .join(groups, "node", "left")
        .select("ngrams", "node.class_id", "copies", "texts", "documents", F.coalesce("root", "node").alias("root"))
    )

    def or_zero(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    known = F.when(F.col("doc_id").isNotNull(), F.col("ngrams"))
    return (
        sketched.select("doc_id", "text_key", known.alias("set_key"))
        .join(of_class, F.col("set_key") == F.col("ngrams"), "left")
        .select(
            "doc_id",
            "text_key",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
            or_zero("texts").alias("linked_texts"),
            (or_zero("documents") + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("root.class_id", "doc_id").alias("group_id"),
            F.coalesce("root.text_key", "text_key").alias("group_key"),
        )
    )


def one_of_each_group(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The documents without near duplicates: of each group the least doc_id stays, with its columns.

    Documents without doc_id or words stay, and so do all repeated rows of a
    document that stays. Of similar texts with the same doc_id, one stays.
    """
    spare = _links_of_rows(docs, similarity, recall).filter("doc_id != group_id OR text_key != group_key")
    spare = spare.select(F.col("doc_id").alias("spare_id"), F.col("text_key").alias("spare_key"))
    return docs.join(spare, (docs["doc_id"] == spare["spare_id"]) & (F.xxhash64(docs["text"]) == spare["spare_key"]), "left_anti")
