"""Data quality of the raw export: what cleaning had to drop or default.

Cleaning never rejects a row; it nulls missing-value tokens, defaults blank
texts and turns unparseable dates and numbers into null or zero. This report
counts, per raw column, how many texts were present, how many were missing
and, for the date and progress columns, how many were present but could not
be parsed. One aggregation over the rows, unpivoted with ``inline``.

A second report lists export row numbers delivered more than once (a page
of the export repeated, or rows numbered twice), with how many copies and
how many different contents they carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollview.config import DEFAULT_CONFIG, RAW_COLUMNS, ReportConfig
from enrollview.functions.dates import parse_timestamp
from enrollview.functions.numbers import NUMBER_TEXT_PATTERN
from enrollview.functions.sqltext import quote, strip_sql, ts_sql
from enrollview.functions.text import strip
from enrollview.operators.cleaning import null_missing_values, with_raw_defaults

DATE_COLUMNS = ("user_last_access", "enrollment_date", "completion_date", "course_last_access")
NUMBER_COLUMNS = ("progress_pct",)


def export_quality(raw: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per raw column: present texts, missing texts, present but unparseable."""
    r = null_missing_values(with_raw_defaults(raw), config)
    aggs = []
    for c in RAW_COLUMNS:
        present = F.col(c).isNotNull()
        aggs.append(F.count_if(present).alias(f"{c}__filled"))
        aggs.append(F.count_if(~present).alias(f"{c}__missing"))
        if c in DATE_COLUMNS:
            aggs.append(F.count_if(present & parse_timestamp(F.col(c)).isNull()).alias(f"{c}__invalid"))
        elif c in NUMBER_COLUMNS:
            aggs.append(F.count_if(present & ~strip(F.col(c)).rlike(NUMBER_TEXT_PATTERN)).alias(f"{c}__invalid"))
    wide = r.agg(*aggs)
    cells = [
        F.struct(
            F.lit(i).alias("column_order"),
            F.lit(c).alias("column"),
            F.col(f"{c}__filled").cast("bigint").alias("filled"),
            F.col(f"{c}__missing").cast("bigint").alias("missing"),
            (F.col(f"{c}__invalid") if c in DATE_COLUMNS + NUMBER_COLUMNS else F.lit(None)).cast("bigint").alias("invalid"),
        )
        for i, c in enumerate(RAW_COLUMNS)
    ]
    return wide.select(F.inline(F.array(*cells))).drop("column_order")


def _quality_sql() -> str:
    tokens = ", ".join(quote(t) for t in DEFAULT_CONFIG.missing_tokens)
    parts = []
    for i, c in enumerate(RAW_COLUMNS):
        v = f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"
        if c in DATE_COLUMNS:
            invalid = f"count(*) FILTER (WHERE ({v}) IS NOT NULL AND ({ts_sql(v)}) IS NULL)"
        elif c in NUMBER_COLUMNS:
            invalid = f"count(*) FILTER (WHERE ({v}) IS NOT NULL AND NOT regexp_full_match({strip_sql(v)}, {quote(NUMBER_TEXT_PATTERN)}))"
        else:
            invalid = "CAST(NULL AS BIGINT)"
        parts.append(
            f"SELECT {i} AS o, '{c}' AS \"column\", count(*) FILTER (WHERE ({v}) IS NOT NULL) AS filled, "
            f"count(*) FILTER (WHERE ({v}) IS NULL) AS missing, {invalid} AS invalid FROM enrollment_export"
        )
    return 'SELECT "column", filled, missing, invalid FROM (' + "\nUNION ALL\n".join(parts) + ") q"


EXPORT_QUALITY_SQL = _quality_sql()


def content_hash(raw: DataFrame) -> Column:
    """A 64-bit hash of every raw text and whether it is null.

    The null flags keep a value from hashing alike in different columns
    (the hash skips nulls); contents that differ collide with a chance of
    about one in 2^64 per pair.
    """
    parts = []
    for c in RAW_COLUMNS:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Row numbers that occur more than once: copies and distinct contents.

    One aggregation by ``row_no``; the distinct count is planned as a
    shuffle on (row_no, hash) after map-side combining, so a row number
    repeated across a large part of the export is spread over many tasks.
    """
    r = with_raw_defaults(raw)
    agg = r.groupBy("row_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(content_hash(r)).alias("variants"),
    )
    return agg.filter(F.col("copies") > 1).select(
        F.col("row_no").cast("bigint").alias("row_no"),
        F.col("copies").cast("bigint").alias("copies"),
        F.col("variants").cast("bigint").alias("variants"),
    )


REPEATED_ROWS_SQL = (
    "SELECT CAST(row_no AS BIGINT) AS row_no, count(*) AS copies, "
    f"count(DISTINCT ({', '.join(RAW_COLUMNS)})) AS variants "
    "FROM enrollment_export GROUP BY row_no HAVING count(*) > 1"
)

