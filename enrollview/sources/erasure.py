"""Erasure of learners from stored export archives.

Spark finds the report records of the learners; each archive is then rewritten
by one task, without those records and otherwise text for text as it was.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollview.functions.text import strip
from enrollview.session import stored
from enrollview.sources.archives import STATUS_OK, archive_status, report_member, scan_archives

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ERASED_SCHEMA = "archive_name string, content binary, records bigint, removed bigint"


def _without_records(report: bytes, numbers: set[int]) -> bytes:
    """A report CSV without the records of these numbers (from 1, blank lines not counted)."""
    import csv
    import io

    csv.field_size_limit(2**31 - 1)
    text = report.decode("utf-8")
    lines = io.StringIO(text.removeprefix("﻿"), newline="").readlines()
    kept, reader, start, number = ["﻿"] if text.startswith("﻿") else [], csv.reader(lines), 0, -1
    for record in reader:
        number += bool(record) or number < 0
        if not record or number not in numbers:
            kept += lines[start : reader.line_num]
        start = reader.line_num
    return "".join(kept).encode("utf-8")


def _erase(batches: Iterator) -> Iterator:
    import io
    import zipfile

    import pandas as pd

    for pdf in batches:
        for name, content, numbers, records in zip(pdf["archive_name"], pdf["content"], pdf["numbers"], pdf["records"]):
            removed = 0 if numbers is None else len(numbers)
            if removed:
                cleared = io.BytesIO()
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as old, zipfile.ZipFile(cleared, "w") as new:
                    report = report_member(old)
                    for member in old.infolist():
                        data = old.read(member)
                        new.writestr(member, _without_records(data, set(numbers)) if member is report else data)
                content = cleared.getvalue()
            yield pd.DataFrame({"archive_name": [name], "content": [bytes(content)], "records": [records], "removed": [removed]}).astype(
                {"records": "Int64", "removed": "Int64"}
            )


def _write_to(folder: str) -> Callable:
    def write(batches: Iterator) -> Iterator:
        import pandas as pd
        from pyarrow.fs import FileSystem

        for pdf in batches:
            for name, content in zip(pdf["archive_name"], pdf["content"]):
                files, path = FileSystem.from_uri(f"{folder}/{name}")
                files.create_dir(path.rsplit("/", 1)[0], recursive=True)
                with files.open_output_stream(path) as out:
                    out.write(bytes(content))
            yield pd.DataFrame({"archive_name": pdf["archive_name"]})

    return write


def write_archive_files(archives: DataFrame, folder: str) -> int:
    """Write each archive's content as ``folder``/``archive_name``; returns their number."""
    return archives.select("archive_name", "content").mapInPandas(_write_to(folder), "archive_name string").count()


def erase_learners(archives: DataFrame, usernames: DataFrame, emails: DataFrame) -> DataFrame:
    """Every archive without the records of some learners: archive_name, content, records, removed.

    A record goes if its username is one of ``usernames`` (exact text), or if it has
    none and its e-mail is one of ``emails`` (trimmed, case ignored). The header,
    the other records and all other members stay as they are, and an archive without
    such records keeps its bytes. One that can't be searched keeps its bytes too,
    with null counts: it may still hold personal data (see
    :func:`enrollview.sources.archives.failed_exports`).
    """
    rows = stored(scan_archives(archives).select("archive_name", "line_no", "username", F.lower(strip("email")).alias("email")), "archived-learners")
    usernames = usernames.select("username").filter("username IS NOT NULL").distinct()
    emails = emails.select(F.lower(strip("email")).alias("email")).filter("email != ''").distinct()
    named = rows.join(usernames, "username", "left_semi").select("archive_name", "line_no")
    unnamed = rows.filter("username IS NULL").join(emails, "email", "left_semi").select("archive_name", "line_no")
    numbers = named.union(unnamed).groupBy("archive_name").agg(F.collect_list("line_no").alias("numbers"))
    readable = archive_status(archives).filter(F.col("status") == STATUS_OK).select("archive_name")
    counts = readable.join(rows.groupBy("archive_name").agg(F.count("*").alias("records")), "archive_name", "left").fillna(0, ["records"])
    found = stored(counts.join(numbers, "archive_name", "left"), "records-to-erase")
    searched = archives.select("archive_name", "content").join(found, "archive_name", "left")
    erased = searched.filter("records IS NOT NULL").mapInPandas(_erase, ERASED_SCHEMA)
    unsearched = searched.filter("records IS NULL").select("archive_name", "content", "records", F.lit(None).cast("bigint").alias("removed"))
    return erased.unionByName(unsearched)
