"""Bring several small reports together into one row per key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(key: str, records: dict[str, DataFrame], lists: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """One row per ``key``, with a column for each report.

    A report in ``records`` has at most one row per key and becomes a struct of
    its other columns. One in ``lists`` becomes an array of structs of the named
    columns, sorted by them in turn; it is empty for a key without rows. All
    rows are stacked and grouped once, so that no report is joined to another.
    """
    parts = [df.select(key, F.struct(*[c for c in df.columns if c != key]).alias(name)) for name, df in records.items()]
    parts += [df.select(key, F.struct(*fields).alias(name)) for name, (df, fields) in lists.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy(key).agg(
        *[F.any_value(name, F.lit(True)).alias(name) for name in records],
        *[F.sort_array(F.collect_list(name)).alias(name) for name in lists],
    )
