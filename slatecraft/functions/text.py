"""Strict parsers for numbers and lists. All parsers return null for invalid input.

Spark's casts also accept values such as '+1', '1e3' or 'NaN', which indicate corrupt data in
these exports. The patterns use possessive quantifiers to match long strings without recursion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    forall,
    from_json,
    lit,
    regexp_extract_all,
    translate,
    when,
)

WHITE_SPACE = " \t\r\n"

_SPACE = r"[ \t\r\n]"
_INTEGER = r"-?[0-9]++"
_DECIMAL = rf"{_INTEGER}(?:\.[0-9]++)?"
_JSON_INTEGER = rf"{_SPACE}*+-?(?:0|[1-9][0-9]*+){_SPACE}*+"
_JSON_PAIR = rf"{_SPACE}*+\[{_JSON_INTEGER},{_JSON_INTEGER}\]{_SPACE}*+"
_JSON_PAIRS = rf"{_SPACE}*+\[{_JSON_PAIR}(?:,{_JSON_PAIR})*+\]{_SPACE}*+"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only whitespace."""
    return text.isNull() | (strip(text) == "")


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer."""
    trimmed = strip(text)
    return when(_matches(trimmed, _INTEGER), trimmed.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign and optional fractional part as a double."""
    trimmed = strip(text)
    return when(_matches(trimmed, _DECIMAL), trimmed.try_cast("double"))


def parse_id_list(text: Column) -> Column:
    """Parse whitespace-separated integers, such as '[ 4025 27412]', ignoring square brackets.

    Null input or text with no entries produces an empty array.
    """
    cleaned = translate(coalesce(text, lit("")), "[]", "")
    ids = regexp_extract_all(cleaned, lit(_INTEGER), 0).try_cast("array<bigint>")
    well_formed = _matches(cleaned, rf"{_SPACE}*+(?:{_INTEGER}(?:{_SPACE}++|\z))*+")
    return when(well_formed & forall(ids, lambda x: x.isNotNull()), ids)


def parse_id_pairs(text: Column) -> Column:
    """Parse a non-empty JSON array of arrays that each contain exactly two 64-bit integers."""
    return when(_matches(text, _JSON_PAIRS), from_json(text, "array<array<bigint>>"))
