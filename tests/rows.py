"""Build small raw export tables inside tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrollview.config import RAW_COLUMNS

RAW_DDL = "row_no bigint, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw rows from dicts keyed by raw column name; absent keys are null.

    ``row_no`` defaults to the position in the list, from 1.
    """
    data = []
    for i, r in enumerate(rows, start=1):
        data.append((r.get("row_no", i), *[r.get(c) for c in RAW_COLUMNS]))
    return spark.createDataFrame(data, RAW_DDL)


def learner(username: str, n: int, **fields) -> list[dict]:
    """``n`` rows of one learner with the same attributes."""
    return [dict(username=username, **fields) for _ in range(n)]
