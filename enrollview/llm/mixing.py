"""Mix text sources to target weights by words.

Each document gets a hash-random key. Documents are range-sorted by source
and key, words are summed up in that order across partitions, and each source
is cut where the sum reaches its budget. A budget above the size of its source
repeats the whole source first.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollview.llm.store import small_table
from enrollview.session import stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3.0
SEED = 17

_CUTS = pa.schema(
    [
        ("cut_source", pa.string()),
        ("source_size", pa.int64()),
        ("target", pa.float64()),
        ("epochs", pa.int64()),
        ("cut_key", pa.int64()),
        ("cut_share", pa.float64()),
    ]
)


def word_count(text: Column) -> Column:
    """Words divided by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float = 1.0, max_epochs: float = MAX_EPOCHS) -> list[float]:
    """Words to take of each source: ``share`` of all words, dealt by weight.

    No target exceeds ``max_epochs`` times its source; what a source cannot
    take is dealt to the others by weight.
    """
    targets = [0.0] * len(sizes)
    left, unfilled = share * sum(sizes), list(range(len(sizes)))
    while unfilled:
        all_weights = sum(weights[i] for i in unfilled)
        unit = left / all_weights if all_weights else 0.0
        full = [i for i in unfilled if unit * weights[i] > max_epochs * sizes[i] or not sizes[i]]
        if not full:
            for i in unfilled:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = max_epochs * sizes[i]
            left -= targets[i]
        unfilled = [i for i in unfilled if i not in set(full)]
    return targets


def _random_key() -> Column:
    return F.xxhash64(F.col("doc_id"), F.lit(SEED))


def source_cuts(docs: DataFrame, weights: Sequence[float], share: float = 1.0, max_epochs: float = MAX_EPOCHS) -> tuple[DataFrame, DataFrame]:
    """Where each source is cut, and the sized documents: (cuts, documents without their text).

    ``weights`` belong to the sources in code-point order, a null source last,
    and repeat. One row per source passes through the driver.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _random_key().alias("key"))
    ordered = stored(sized.repartitionByRange("source", "key").sortWithinPartitions("source", "key").withColumn("part", F.spark_partition_id()), "mixing")
    parts = ordered.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("size")).collect()
    sizes = sorted(sizes, key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    targets = source_targets([r["size"] for r in sizes], list(islice(cycle(weights), len(sizes))), share, max_epochs)
    plan = []
    for row, target in zip(sizes, targets):
        epochs = int(target // row["size"]) if row["size"] else 0
        plan.append((row["source"], row["size"], target, epochs, None, target - epochs * row["size"]))
    rests = small_table(spark, plan, _CUTS).select("cut_source", F.col("cut_share").alias("rest"))

    def same_source(other: str) -> Column:
        return F.col("source").eqNullSafe(F.col(other))

    part_ends = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut_parts = (
        parts.withColumn("before", F.sum("part_size").over(part_ends) - F.col("part_size"))
        .join(rests, same_source("cut_source"))
        .filter((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("part_size")))
        .select("cut_source", F.col("part").alias("cut_part"), "before", "rest")
    )
    # Documents of equal key (repeated rows) stand at one place and share what is taken there.
    places = (
        ordered.join(cut_parts, same_source("cut_source") & (F.col("part") == F.col("cut_part")))
        .groupBy("source", "part", "key", "before", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("end", F.col("before") + F.sum("size").over(Window.partitionBy("source", "part").orderBy("key")))
        .filter((F.col("end") - F.col("size") < F.col("rest")) & (F.col("rest") <= F.col("end")))
        .select("source", "key", ((F.col("rest") - F.col("end") + F.col("size")) / F.col("size")).alias("share"))
    )
    found = {r["source"]: (r["key"], r["share"]) for r in places.collect()}
    cuts = [(source, size, target, epochs, *found.get(source, (None, None))) for source, size, target, epochs, _, _ in plan]
    return small_table(spark, cuts, _CUTS), ordered


def with_taken_words(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add source_size, target and taken (words the mix takes, repeats counted) to documents with size and key."""
    rest = (
        F.when(F.col("key") < F.col("cut_key"), F.col("size"))
        .when(F.col("key") == F.col("cut_key"), F.round(F.col("size") * F.col("cut_share")).cast("long"))
        .otherwise(0)
    )
    return docs.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").withColumn("taken", F.col("epochs") * F.col("size") + rest)


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Words the mix takes of each document: doc_id, source, size, source_size, target, taken.

    The document at a source's cut is taken in part, so that each source meets
    its target to the word. Null or empty texts have size 0 and give nothing; a
    null source is a source of its own; repeated rows share one fate; an empty
    table gives no rows. Other columns of ``docs`` are not used.
    """
    cuts, sized = source_cuts(docs, weights, share, max_epochs)
    return with_taken_words(sized, cuts).select("doc_id", "source", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: Sequence[float], share: float = 1.0, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The mix itself: whole documents, each as often as it is taken, with the columns of ``docs``.

    The document at a cut stays if at least half of it is taken. Documents
    without words pass once. Texts are not shuffled: only the cuts are joined.
    """
    cuts, _ = source_cuts(docs, weights, share, max_epochs)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(row, "source", word_count(F.col("text")).alias("size"), _random_key().alias("key"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    taken = with_taken_words(keyed, cuts).withColumn("copies", copies).filter(F.col("copies") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
