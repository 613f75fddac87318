"""Rendering rows as CSV text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_csv_line(*cols: Column | str) -> Column:
    """Values joined by commas, unquoted; a NULL value becomes an empty field.

    ``concat_ws`` alone would drop NULL fields and shift the rest, so every
    value is coalesced to text first.  Dates print as ``yyyy-MM-dd`` and
    integers in plain decimal.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(",", *parts)


def quote_csv_field(value: Column | str) -> Column:
    """A value as a CSV field: quoted, inner quotes doubled, when it holds a
    comma, quote or line break; NULL as an empty field."""
    v = _col(value).cast("string")
    needs = v.contains(",") | v.contains('"') | v.contains("\n") | v.contains("\r")
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(v), F.lit(""))


def render_csv_line(*cols: Column | str) -> Column:
    """A quote-aware CSV line of the values, as a CSV writer would produce."""
    return F.concat_ws(",", *[quote_csv_field(c) for c in cols])


def plain_decimal(value: Column) -> Column:
    """A double as text without an exponent that reads back as the same double.

    Spark writes 12345678.0 as ``1.2345678E7``; here the point moves instead.
    """
    text = value.cast("string")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", "")
    power = F.substring_index(text, "E", -1).try_cast("int")
    whole = F.rpad(digits, power + 1, F.lit("0"))
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(~text.contains("E"), text).when(power > 0, large).otherwise(small)
