"""Zip archives of weekly pattern CSVs, unpacked in parallel.

Archives arrive as binary files (``path, content``, as the ``binaryFile``
source or a table of them gives).  Each task opens its archives with the
standard ``zipfile`` module inside ``mapInPandas`` and emits one row per
member, or one status row for an archive that is empty or does not open, so
that unreadable deliveries are counted rather than lost or fatal.  A damaged
member gives a status row too; the other members of its archive are used.  Member
text is handed back to Spark line by line and parsed there with the
quote-aware CSV expression.

Memory per task is bounded by the largest single archive with its largest
member (one of each is held at a time) and by the Arrow batch size.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.csv_files import DELIVERED_AT_FIELD, PATTERN_FIELDS, parse_csv_fields
from footfall.sources.tables import PATTERN_COLUMNS

OK, EMPTY, UNREADABLE, DAMAGED = "ok", "empty", "unreadable", "damaged"

# What opening an archive or reading one of its members can raise.
ZIP_ERRORS = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, OSError, EOFError, RuntimeError, ValueError, LookupError)

MEMBER_SCHEMA = ("archive string, member string, is_dir boolean, size bigint, "
                 "md5 string, status string")
LINE_SCHEMA = "archive string, member string, line_no bigint, line string"
ROWS_PER_BATCH = 4096


def read_binary_files(spark: SparkSession, glob: str) -> DataFrame:
    """``path, modification_time, length, content`` of files matching ``glob``."""
    return spark.read.format("binaryFile").load(glob)


def open_archive(content) -> zipfile.ZipFile | None:
    if content is None or len(content) == 0:
        return None
    try:
        return zipfile.ZipFile(io.BytesIO(bytes(content)))
    except ZIP_ERRORS:  # NotImplementedError, for newer formats, is a RuntimeError
        return None


def read_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> bytes | None:
    """The bytes of a member, or None if just this member is damaged."""
    try:
        return archive.read(info)
    except ZIP_ERRORS:
        return None


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            if content is None or len(content) == 0:
                out.append((path, None, None, None, None, EMPTY))
                continue
            archive = open_archive(content)
            if archive is None:
                out.append((path, None, None, None, None, UNREADABLE))
                continue
            with archive:
                for info in archive.infolist():
                    data = b"" if info.is_dir() else read_member(archive, info)
                    if data is None:
                        out.append((path, info.filename, False, None, None, DAMAGED))
                    else:
                        digest = None if info.is_dir() else hashlib.md5(data).hexdigest()
                        out.append((path, info.filename, info.is_dir(), len(data), digest, OK))
            if len(out) >= ROWS_PER_BATCH:
                yield pd.DataFrame(out, columns=["archive", "member", "is_dir", "size", "md5", "status"])
                out = []
        if out:
            yield pd.DataFrame(out, columns=["archive", "member", "is_dir", "size", "md5", "status"])


def unzip_members(archives: DataFrame) -> DataFrame:
    """One row per member (folders flagged) plus one status row per bad archive."""
    return archives.select("path", "content").mapInPandas(_members, MEMBER_SCHEMA)


def member_scan(archives: DataFrame) -> DataFrame:
    """``archive, member, size, md5`` of every file member of readable archives."""
    return (unzip_members(archives)
            .where((F.col("status") == OK) & ~F.col("is_dir"))
            .select("archive", "member", "size", "md5"))


def archive_status_counts(archives: DataFrame) -> DataFrame:
    """``status, archives``: how many archives opened, hold a damaged member, were empty or unreadable."""
    worst = F.coalesce(F.max(F.when(F.col("status") != OK, F.col("status"))), F.lit(OK))
    per_archive = unzip_members(archives).groupBy("archive").agg(worst.alias("status"))
    return per_archive.groupBy("status").agg(F.count(F.lit(1)).alias("archives"))


def _csv_lines(suffix: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["archive", "member", "line_no", "line"]
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                archive = open_archive(content)
                if archive is None:
                    continue
                with archive:
                    for info in archive.infolist():
                        if info.is_dir() or not info.filename.endswith(suffix):
                            continue
                        text = (read_member(archive, info) or b"").decode("utf-8", errors="replace")
                        for i, line in enumerate(text.split("\n")):
                            line = line[:-1] if line.endswith("\r") else line
                            if line:
                                out.append((path, info.filename, i, line))
                            if len(out) >= ROWS_PER_BATCH:
                                yield pd.DataFrame(out, columns=columns)
                                out = []
            if out:
                yield pd.DataFrame(out, columns=columns)
    return run


def member_lines(archives: DataFrame, suffix: str = ".csv") -> DataFrame:
    """``archive, member, line_no, line`` of every non-empty line of matching members."""
    return archives.select("path", "content").mapInPandas(_csv_lines(suffix), LINE_SCHEMA)


def archive_pattern_rows(archives: DataFrame) -> DataFrame:
    """Weekly pattern fields of every data line of the CSV members.

    The first line of each member is its header; every other line is parsed
    quote-aware into the 23 fields, keeping the report's four as text and
    ``delivered_at`` as a timestamp.
    """
    schema = ", ".join(f"`{c}` string" for c in PATTERN_COLUMNS)
    lines = member_lines(archives).where(F.col("line_no") > 0)
    parsed = lines.withColumn("_f", parse_csv_fields("line", schema))
    delivered = PATTERN_COLUMNS[DELIVERED_AT_FIELD]
    return parsed.select(
        "archive", "member",
        *[F.col("_f")[c].alias(c) for c in PATTERN_FIELDS],
        F.try_to_timestamp(F.col("_f")[delivered], F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")).alias("delivered_at"))
