from __future__ import annotations

import re
import zlib

import pytest

from enrollview.llm import mixing, sharding

SCHEMA = "doc_id long, text string, source string, size string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "wörd " * (1 + i % 40), f"s{i % 3}", "x", "y") for i in range(900)]
    rows += [(1000 + i, "tiny", "small", None, None) for i in range(3)]
    rows += [(2000, None, "s0", None, None), (2001, "", None, None, None), (2002, "a b c", None, None, None), (5, "wörd " * 6, "s2", "x", "y")]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_are_dealt_by_weight_and_stop_at_three_epochs():
    assert mixing.source_targets([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert mixing.source_targets([10, 100, 100], [5, 1, 1]) == [30, 90, 90]
    assert mixing.source_targets([0, 50], [1, 1]) == [0, 50]
    assert mixing.source_targets([], []) == []


def test_each_source_meets_its_target_to_the_word(docs):
    mixed = mixing.mix_sources(docs, (5, 2, 1)).toPandas()
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    assert len(mixed) == docs.count()
    assert all(sizes[r.doc_id] == r.size for r in mixed.itertuples() if r.doc_id != 5)
    by_source = mixed.groupby("source", dropna=False).agg({"size": "sum", "source_size": "max", "target": "max", "taken": "sum"})
    assert (by_source["size"] == by_source["source_size"]).all()
    assert (abs(by_source["taken"] - by_source["target"]) <= 1).all()
    assert (mixed["taken"] <= 3 * mixed["size"]).all()
    again = mixing.mix_sources(docs.repartition(7), (5, 2, 1)).toPandas()
    assert sorted(zip(mixed.doc_id, mixed["size"], mixed.taken)) == sorted(zip(again.doc_id, again["size"], again.taken))


def test_the_mix_repeats_whole_documents_and_keeps_their_columns(docs):
    mixed = mixing.mixed_documents(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    rows = mixed.toPandas()
    assert rows[rows.source == "small"].groupby("doc_id").size().tolist() == [3, 3, 3]
    assert {2000, 2001} <= set(rows.doc_id)


def test_shards_are_balanced_contiguous_and_gapless(docs):
    places = sharding.shard_places(docs, 8).toPandas()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert len(places) == docs.count()
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id]) and r.size == len(texts[r.doc_id]) + 1 for r in places.itertuples())
    sizes = places.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 0.05 * sizes.mean()
    for _, shard in places.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    sharded = sharding.with_shard(docs, 8)
    assert sharded.columns == ["doc_id", "text", "source", "size", "shard"]
    assert sorted((r.doc_id, r.shard) for r in sharded.collect()) == sorted(zip(places.doc_id, places["shard"]))


def test_small_groups_of_equal_texts_stay_together(spark):
    rows = [(i, f"text {i // 3}") for i in range(6000)]
    places = sharding.shard_places(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    assert places.groupby("text_crc32").shard.nunique().max() == 1


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_sources(empty, (1,)).count() == 0
    assert mixing.mixed_documents(empty, (1,)).count() == 0
    assert sharding.shard_places(empty, 8).count() == 0
    assert sharding.with_shard(empty, 8).count() == 0
