"""Prepare a training corpus: recognise languages, drop near duplicates and benchmark leaks, mix sources, shard."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from enrollview.llm import decontamination, language_id, mixing, ngram_join, sharding
from enrollview.llm.queries import SHARDS, SOURCE_WEIGHTS
from enrollview.session import job_dir
from enrollview.sources.tables import read_table

#: A text below this score fits no language better than the others.
MIN_LANGUAGE_SCORE = 0.3


def recognise_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a recognisable language; texts that are null or without letters go."""
    return language_id.recognised_documents(docs, MIN_LANGUAGE_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the number of their shard."""
    return sharding.with_shard(docs, SHARDS)


STAGES = [
    ("language", recognise_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read by the next stage."""
    docs = read_table(spark, tables_dir, "documents")
    folder = job_dir(spark, "corpus", uuid.uuid4().hex[:12])
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
