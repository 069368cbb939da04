"""Readers for the Parquet tables a deployment provides.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:
``enrollment_export`` (the raw report lines), ``export_archive`` (downloaded
report ZIPs), ``consumer_domains``, ``title_rules`` and ``dept_rules``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENROLLMENT_EXPORT = "enrollment_export"
EXPORT_ARCHIVE = "export_archive"
CONSUMER_DOMAINS = "consumer_domains"
TITLE_RULES = "title_rules"
DEPT_RULES = "dept_rules"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def files_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when a file under ``paths`` is added, removed or rewritten; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    state = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return repr(tuple(files.agg(F.count("path"), F.sum(state)).first()))
