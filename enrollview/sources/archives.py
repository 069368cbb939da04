"""Export archives (ZIP downloads of the report) and saved report files to raw text rows.

An archive row carries the file name, the download time and the ZIP bytes,
as a table of archives gives them, or instead of the bytes the path of a file,
which is then read as a stream, whatever its size. Unpacking runs in ``mapInPandas``: each task opens its archives, picks the report
member (the first ``.csv`` member in any case, in archive order), streams it
through the C ``csv`` reader without holding the decompressed text, and
emits rows in chunks. Parallelism comes from the number of archives; no
archive bytes are shuffled. Report CSV files saved without an archive go
through the same reader.

The functions that run on executors use only the standard library and
pandas, and this module is shipped by value, so executors need no copy of
the package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollview.config import EXPORT_HEADERS, MISSING_TOKENS, RAW_COLUMNS, REQUIRED_HEADERS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RAW_SCHEMA = "archive_name string, line_no bigint, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
STATUS_SCHEMA = "archive_name string, exported_at timestamp_ntz, member string, status string, problem string"

CHUNK_ROWS = 20_000

STATUS_OK = "ok"
STATUS_NO_CSV = "no_csv_member"
STATUS_MISSING_HEADERS = "missing_headers"
STATUS_UNREADABLE = "unreadable"


def report_member(zf):
    """The first CSV member of an open archive, in any case of letters, if there is one."""
    for info in zf.infolist():
        if info.filename.lower().endswith(".csv"):
            return info
    return None


def _opened(source):
    """A seekable stream of a file given by its bytes or its path."""
    import io

    if not isinstance(source, str):
        return io.BytesIO(source)
    from urllib.parse import quote

    from pyarrow.fs import FileSystem

    # Spark writes local paths as file:/a/b, and names object stores by their Hadoop schemes.
    source = "/" + source[5:].lstrip("/") if source.startswith("file:") else quote(source.replace("s3a://", "s3://", 1), safe=":/@")
    files, path = FileSystem.from_uri(source)
    return files.open_input_file(path)


def _with_source(files, *columns):
    """``columns`` and ``source``: the content of each file, or its path where there is none."""
    return files.select(*columns, F.col("content" if "content" in files.columns else "path").alias("source"))


def _open_report(source, zipped=True):
    """(member name, reader, header positions, problem) for one archive or report file.

    The whole report is read once before any row is used, so that one damaged
    or wrongly encoded anywhere is reported and yields no partial report.
    """
    import csv
    import io
    import zipfile
    import zlib

    csv.field_size_limit(2**31 - 1)
    name = None
    if zipped:
        try:
            zf = zipfile.ZipFile(_opened(source))
        except (zipfile.BadZipFile, OSError) as exc:
            return None, None, None, (STATUS_UNREADABLE, str(exc))
        member = report_member(zf)
        if member is None:
            return None, None, None, (STATUS_NO_CSV, "archive has no CSV member")
        name = member.filename

    def open_reader():
        stream = zf.open(member) if zipped else _opened(source)
        return csv.reader(io.TextIOWrapper(stream, encoding="utf-8-sig", newline=""))

    try:
        for _ in open_reader():
            pass
    except (zipfile.BadZipFile, zlib.error, csv.Error, UnicodeDecodeError, EOFError, OSError, RuntimeError) as exc:
        return name, None, None, (STATUS_UNREADABLE, str(exc))
    reader = open_reader()
    header = next(reader, None) or []
    names = [h.strip() for h in header]
    mapping = dict(EXPORT_HEADERS)
    positions = {}
    for i, text in enumerate(names):
        column = mapping.get(text)
        if column is not None and column not in positions:
            positions[column] = i
    missing = [h for h in REQUIRED_HEADERS if mapping[h] not in positions]
    if missing:
        return name, None, None, (STATUS_MISSING_HEADERS, "missing headers: " + ", ".join(missing))
    return name, reader, positions, None


def _records(source, zipped=True):
    """Yield pandas chunks of the raw rows of one report, numbered from 1."""
    import pandas as pd

    _, reader, positions, problem = _open_report(source, zipped)
    if problem is not None:
        return
    missing = frozenset(MISSING_TOKENS)
    index = [positions.get(c) for c in RAW_COLUMNS]
    buf = []
    line_no = 0
    for record in reader:
        if not record:
            continue
        line_no += 1
        width = len(record)
        values = []
        for i in index:
            v = record[i] if i is not None and i < width else None
            values.append(None if v is None or v in missing else v)
        buf.append([line_no, *values])
        if len(buf) >= CHUNK_ROWS:
            yield pd.DataFrame(buf, columns=["line_no", *RAW_COLUMNS])
            buf = []
    if buf:
        yield pd.DataFrame(buf, columns=["line_no", *RAW_COLUMNS])


def _unpack_batches(batches):
    """Raw rows of each archive, with the archive's other columns repeated on them."""
    for pdf in batches:
        for row in pdf.to_dict("records"):
            for chunk in _records(row.pop("source")):
                yield chunk.assign(**row)


def _file_batches(batches):
    for pdf in batches:
        for name, source in zip(pdf["file_name"], pdf["source"]):
            for chunk in _records(source, zipped=False):
                yield chunk.assign(file_name=name)


def _file_status_batches(batches):
    import pandas as pd

    for pdf in batches:
        out = []
        for name, source in zip(pdf["file_name"], pdf["source"]):
            problem = _open_report(source, zipped=False)[-1]
            out.append([name, *(problem if problem is not None else (STATUS_OK, None))])
        yield pd.DataFrame(out, columns=["file_name", "status", "problem"])


def _status_batches(batches):
    import pandas as pd

    for pdf in batches:
        out = []
        for name, exported_at, source in zip(pdf["archive_name"], pdf["exported_at"], pdf["source"]):
            member, _, _, problem = _open_report(source)
            status, text = problem if problem is not None else (STATUS_OK, None)
            out.append([name, exported_at, member, status, text])
        yield pd.DataFrame(out, columns=["archive_name", "exported_at", "member", "status", "problem"])


def scan_archives(archives: DataFrame) -> DataFrame:
    """Raw report rows of every archive, keyed by (archive_name, line_no).

    Values are kept exactly; an empty field or a missing-value token is null.
    A header absent from the CSV gives an all-null column. Archives without a
    usable report yield no rows (see :func:`archive_status`).
    """
    return _with_source(archives, "archive_name").mapInPandas(_unpack_batches, RAW_SCHEMA)


def scan_dated_archives(archives: DataFrame) -> DataFrame:
    """:func:`scan_archives` with each archive's download time on its rows."""
    dated = _with_source(archives, "archive_name", F.col("exported_at").cast("timestamp_ntz").alias("exported_at"))
    return dated.mapInPandas(_unpack_batches, f"exported_at timestamp_ntz, {RAW_SCHEMA}")


def archive_status(archives: DataFrame) -> DataFrame:
    """One row per archive: its report member and whether it can be read.

    ``status`` is ``ok``, ``no_csv_member`` (a failed export),
    ``missing_headers`` (a CSV without a required header) or ``unreadable``.
    Every report is read to its end, but no rows are built.
    """
    dated = _with_source(archives, "archive_name", F.col("exported_at").cast("timestamp_ntz").alias("exported_at"))
    return dated.mapInPandas(_status_batches, STATUS_SCHEMA)


def failed_exports(archives: DataFrame) -> DataFrame:
    """Archives that yield no report rows, with the reason."""
    return archive_status(archives).filter(F.col("status") != STATUS_OK)


def report_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder of saved reports: file_name, path. Their contents are read as streams."""
    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "path")


def scan_report_files(files: DataFrame) -> DataFrame:
    """Raw rows of report CSV files (file_name, and path or content), keyed by (file_name, line_no).

    Each file's values follow its own headers, so old and new layouts mix.
    Unusable files yield no rows (see :func:`rejected_files`).
    """
    return _with_source(files, "file_name").mapInPandas(_file_batches, RAW_SCHEMA.replace("archive_name", "file_name", 1))


def rejected_files(files: DataFrame) -> DataFrame:
    """Report files that yield no rows, with the reason: unreadable, or the headers that they lack."""
    status = _with_source(files, "file_name").mapInPandas(_file_status_batches, "file_name string, status string, problem string")
    return status.filter(F.col("status") != STATUS_OK)


def binary_files_as_archives(files: DataFrame) -> DataFrame:
    """Adapt a ``binaryFile`` listing (path, modificationTime, length); contents are left to be read by path.

    The archive name is the file name.
    """
    return files.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("archive_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("exported_at"),
        "length",
        "path",
    )
