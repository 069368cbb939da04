"""Lookup tables made on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def small_table(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """A DataFrame of rows made on the driver, whose size Spark knows when it plans joins."""
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return spark.createDataFrame(pa.table([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema))
