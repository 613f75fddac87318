"""An account of every delivery: read, empty or unreadable, and what was in it.

Archives, CSV deliveries and link catalogs are each looked through once.  The number
of deliveries per source and outcome is gathered in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from footfall.functions.parse import csv_field_count
from footfall.sources.archives import open_archive, read_member
from footfall.sources.catalogs import parse_catalog
from footfall.sources.csv_files import delivered_lines
from footfall.sources.tables import PATTERN_COLUMNS

READ, EMPTY, UNREADABLE = "read", "empty", "unreadable"
SOURCES = ("pattern_archives", "csv_deliveries", "link_catalogs")
AUDIT_SCHEMA = "path string, outcome string, items bigint, damaged bigint"
AUDIT_COLUMNS = ["path", "outcome", "items", "damaged"]


def _audit_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            if not content:
                out.append((path, EMPTY, 0, 0))
            elif (archive := open_archive(content)) is None:
                out.append((path, UNREADABLE, 0, 0))
            else:
                with archive:
                    members = [info for info in archive.infolist() if not info.is_dir()]
                    out.append((path, READ, len(members), sum(read_member(archive, info) is None for info in members)))
        yield pd.DataFrame(out, columns=AUDIT_COLUMNS)


def _audit_catalogs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, text in zip(batch["path"], batch["text"]):
            if not (text or "").strip():
                out.append((path, EMPTY, 0, 0))
            elif (members := parse_catalog(text)) is None:
                out.append((path, UNREADABLE, 0, 0))
            else:
                out.append((path, READ, len(members), 0))
        yield pd.DataFrame(out, columns=AUDIT_COLUMNS)


def _audit_csv(deliveries: DataFrame) -> DataFrame:
    lines = delivered_lines()
    short = F.filter("lines", lambda line: csv_field_count(line) < len(PATTERN_COLUMNS))
    empty = F.coalesce(F.octet_length("content"), F.lit(0)) == 0
    return (deliveries.select("path", F.when(empty, EMPTY).otherwise(READ).alias("outcome"),
                              F.when(empty, F.array().cast("array<string>")).otherwise(lines).alias("lines"))
            .select("path", "outcome", F.size("lines").cast("bigint").alias("items"), F.size(short).cast("bigint").alias("damaged")))


def outcome_counts() -> list:
    """Aggregates that count the deliveries of each source and outcome, named ``source outcome``."""
    return [F.count_if((F.col("source") == source) & (F.col("outcome") == outcome)).alias(f"{source} {outcome}")
            for source in SOURCES for outcome in (READ, EMPTY, UNREADABLE)]


def audit_deliveries(archives: DataFrame, csv_deliveries: DataFrame, catalogs: DataFrame,
                     counts: Observation | None = None) -> DataFrame:
    """One row per delivery: source, path, outcome, items, damaged.

    ``items`` are the file members of an archive, the data lines of a CSV, the
    members of a catalog; ``damaged`` ones are members that do not unpack and
    lines without all fields.  Both are 0 for a delivery that could not be read.
    ``counts`` receives :func:`outcome_counts` once the result has been computed.
    """
    parts = (archives.select("path", "content").mapInPandas(_audit_archives, AUDIT_SCHEMA),
             _audit_csv(csv_deliveries),
             catalogs.select("path", "text").mapInPandas(_audit_catalogs, AUDIT_SCHEMA))
    first, *others = (part.select(F.lit(source).alias("source"), "*") for source, part in zip(SOURCES, parts))
    for other in others:
        first = first.unionByName(other)
    return first.observe(counts, *outcome_counts()) if counts else first
