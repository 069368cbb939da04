"""Headered report CSV files to raw text rows.

Spark's CSV reader, with every field read as text: standard quoting with
doubled quotes, and quoted fields may hold newlines (``multiLine``; each file
is then read by one task, so parallelism comes from the number of files).

Files may differ in their columns and their order. They are all read in one
job without headers; the first record of each file then tells the task that
reads it which column is which. Header names are trimmed (a byte-order mark
included). Texts equal to a missing-value token become null.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollview.config import DEFAULT_CONFIG, EXPORT_HEADERS, RAW_COLUMNS, REQUIRED_HEADERS, ReportConfig
from enrollview.functions.text import null_missing_columns

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOM = "﻿"
#: Most columns of a file, unless the caller expects more. Columns that no file has cost time, too.
MAX_COLUMNS = 30


def column_places(file: str, header: list[str | None]) -> dict[str, int]:
    """Where a file has each raw column; a repeated header counts once.

    The last entry of ``header`` is one column more than a file may have.
    """
    names, places = dict(EXPORT_HEADERS), {}
    for place, name in enumerate(header):
        name = (name or "").replace(BOM, "").strip()
        places.setdefault(names.get(name, name), place)
    missing = [name for name in REQUIRED_HEADERS if names[name] not in places]
    if missing:
        raise ValueError(f"{file} lacks the headers {', '.join(missing)}")
    if header[-1] is not None:
        raise ValueError(f"{file} has more than {len(header) - 1} columns")
    return places


def _by_header(columns: list[str]) -> Callable:
    def arrange(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        current, places = None, {}
        for batch in batches:
            runs, start = pc.run_end_encode(batch["file"]), 0
            for file, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                records, start = batch.slice(start, end - start), end
                if file != current:
                    current, places = file, column_places(file, [c[0].as_py() for c in records.columns[:-1]])
                    records = records.slice(1)
                found = [records.column(places[c]) if c in places else pa.nulls(len(records), pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays(found, columns)

    return arrange


def csv_scan(spark: SparkSession, path: str, config: ReportConfig = DEFAULT_CONFIG, max_columns: int = MAX_COLUMNS) -> DataFrame:
    """Raw rows of the report CSV files under ``path``: row_no and all export columns.

    ``row_no`` is null for files that don't carry it; other unknown columns are
    left out. A file that lacks a required header is refused by name when the rows
    are read, and so is one with more than ``max_columns``; empty files have no rows.
    """
    fields = ", ".join(f"c{i} string" for i in range(max_columns + 1))
    records = (
        spark.read.schema(fields)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("file"))
    )
    columns = ["row_no", *RAW_COLUMNS]
    rows = records.mapInArrow(_by_header(columns), ", ".join(f"{c} string" for c in columns))
    return null_missing_columns(rows, RAW_COLUMNS, config.missing_tokens).withColumn("row_no", F.col("row_no").try_cast("bigint"))
