"""Column expressions that parse the text fields of weekly pattern rows.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; malformed text gives NULL instead of failing the job, and the
callers decide whether NULL means "skip" or "quarantine".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON array of integers: brackets around digits, signs, commas and white space,
# and nowhere a leading zero, a stray sign, two numbers without a comma or an
# empty element.  No group repeats, so lists of any length are matched in place.
# \z is the very end of the text; $ would also match before a last line separator.
_WS = r"[ \t\n\r]*"
VISIT_ARRAY_PATTERN = rf"^{_WS}\[[-0-9, \t\n\r]*\]{_WS}\z"
VISIT_ARRAY_FAULT = (rf"(?<![0-9])0[0-9]|-(?![0-9])|[0-9]-|[0-9][ \t\n\r]+[-0-9]"
                     rf"|,{_WS}[,\]]|\[{_WS},")

# yyyy-MM-ddTHH:mm:ss followed by an offset ±HH:MM or Z.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)\z"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

LOCAL_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_visit_array(text: Column | str) -> Column:
    """``array<bigint>`` of a JSON integer list, else NULL.

    The text must be a JSON array whose elements are all integers; ``[]`` is an
    empty array.  Trailing commas, NULL elements, decimals, parentheses, words
    and empty text give NULL, as does a value outside the BIGINT range.

    The shape is checked with two regular expressions; the numbers are then
    taken with string functions that stay in generated code (no JSON parser
    per row), and an element that does not fit BIGINT rejects the list.
    """
    t = _col(text)
    body = F.regexp_replace(t, r"[ \t\n\r\[\]]", "")
    tokens = F.split(body, ",", -1)
    # Up to 18 digits always fits BIGINT; only longer numbers need a checked cast.
    checked = tokens.try_cast("array<bigint>")
    long_ok = checked.isNotNull() & ~F.exists(checked, lambda x: x.isNull())
    values = (F.when(body == F.lit(""), F.array().cast("array<bigint>"))
              .when(~body.rlike("[0-9]{19}"), tokens.cast("array<bigint>"))
              .when(long_ok, checked))
    return F.when(t.rlike(VISIT_ARRAY_PATTERN) & ~t.rlike(VISIT_ARRAY_FAULT), values)


def add_visit_array(df, text: str = "visits_by_day", out: str = "visits"):
    """``df`` with ``out`` = the checked integer list of column ``text``."""
    return df.withColumn(out, parse_visit_array(F.col(text)))


def local_start_date(text: Column | str) -> Column:
    """The date written in the first ten characters (``yyyy-MM-dd``), else NULL.

    Time and offset are ignored, so the local calendar date of a week start is
    kept even when the instant falls on another UTC day.
    """
    head = F.substring(_col(text), 1, 10)
    return F.when(head.rlike(LOCAL_DATE_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def parse_instant(text: Column | str) -> Column:
    """Timestamp of an ISO-8601 date-time with offset or ``Z``, else NULL.

    ``2019-03-04T00:00:00-05:00`` and ``2019-03-04T05:00:00Z`` give the same
    instant; impossible dates or times give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(t, F.lit(ISO_INSTANT_FORMAT)))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01T00:00:00Z of a timestamp."""
    return F.unix_timestamp(_col(ts))


def parse_json_object(text: Column | str, values: str) -> Column:
    """``map<string, values>`` of a JSON object, else NULL; a repeated name keeps all its entries.

    The text is read as the only element of an array, so anything that follows
    the object makes it invalid.  So does any value of another type.
    """
    t = _col(text)
    alone = F.from_json(F.concat(F.lit("["), t, F.lit("]")), f"array<map<string, {values}>>", {"allowSingleQuotes": "false"})
    whole = t.rlike(rf"^{_WS}\{{") & t.rlike(rf"\}}{_WS}\z") & (F.size(alone) == 1)
    found = F.get(alone, 0)
    return F.when(whole & ~F.exists(F.map_values(found), lambda v: v.isNull()), found)


def split_line_field(line: Column | str, position: int) -> Column:
    """Field ``position`` (from 0) of a line split on every comma, quotes ignored.

    NULL when the line has fewer fields.  This is the plain split of the
    original job: a quoted comma shifts later fields.
    """
    return F.get(F.split(_col(line), ",", -1), position)


def parse_csv_fields(line: Column | str, schema: str, options: dict | None = None) -> Column:
    """Quote-aware parse of one CSV line into a struct (``from_csv``).

    Quotes are honoured and doubled quotes undone; an empty field is NULL.
    """
    opts = {"escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
    opts.update(options or {})
    return F.from_csv(_col(line), schema, opts)


def csv_field_count(line: Column | str) -> Column:
    """How many fields a CSV line has; commas within quotes, also unclosed ones, separate nothing."""
    bare = F.regexp_replace(_col(line), '"[^"]*("|\\z)', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1
