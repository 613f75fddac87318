"""Title-to-video link catalogs: one flat JSON object per file.

A catalog file is read whole (``spark.read.text(glob, wholetext=True)`` or a
``path, text`` table) and parsed per file inside ``mapInPandas`` with the
standard ``json`` module, keeping members in text order and keeping every
occurrence of a repeated title, which a map type would collapse.  Files that
are not exactly one JSON object give a single status row and are counted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY_SCHEMA = "catalog string, position int, title string, locator string, valid boolean"
COLUMNS = ["catalog", "position", "title", "locator", "valid"]


class _Pairs(list):
    """Members of a JSON object in text order, duplicates kept."""


class _Number(str):
    """A JSON number kept as its source text."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _plain(value):
    if isinstance(value, _Pairs):
        return {k: _plain(v) for k, v in value}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    if isinstance(value, _Number):
        return json.loads(value)
    return value


def _locator(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(_plain(value), ensure_ascii=False, separators=(",", ":"))


def parse_catalog(text: str | None) -> list[tuple[str, str | None]] | None:
    """Members of a text that is exactly one JSON object, else None."""
    if text is None:
        return None
    try:
        doc = json.loads(text, object_pairs_hook=_Pairs, parse_int=_Number,
                         parse_float=_Number, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(doc, _Pairs):
        return None
    return [(title, _locator(value)) for title, value in doc]


def _valid_text(value: str | None) -> str | None:
    """``value`` with unpaired surrogates, which no text column can hold, replaced."""
    return value if value is None else value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, text in zip(batch["path"], batch["text"]):
            members = parse_catalog(text)
            if members is None:
                out.append((path, None, None, None, False))
                continue
            out.extend((path, i, _valid_text(title), _valid_text(locator), True) for i, (title, locator) in enumerate(members))
        yield pd.DataFrame(out, columns=COLUMNS)


def read_catalog_files(spark: SparkSession, glob: str) -> DataFrame:
    """``path, text`` of whole catalog files."""
    return (spark.read.text(glob, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))


def catalog_entries(files: DataFrame) -> DataFrame:
    """Parsed members plus one ``valid = false`` row per file that is not one object."""
    return files.select("path", "text").mapInPandas(_entries, ENTRY_SCHEMA)


def load_catalogs(files: DataFrame) -> DataFrame:
    """``catalog, position, title, locator`` of every valid catalog, in text order."""
    return catalog_entries(files).where(F.col("valid")).drop("valid")


def invalid_catalogs(files: DataFrame) -> DataFrame:
    """Paths of files that are not exactly one JSON object."""
    return catalog_entries(files).where(~F.col("valid")).select(F.col("catalog").alias("path"))
