"""Scalar expressions whose obvious Spark spelling gives the wrong answer.

* ``trim`` in Spark strips only ASCII spaces; the warehouse trims all white space,
  tabs, newlines and the ideographic space included (:func:`trim_ws`).
* ``split`` takes a regular expression and turns ``''`` into an empty array; the jobs
  split on a literal and keep one empty piece for an empty text (:func:`literal_split`).
* Casting a double id to an integer truncates; feed ids are rounded half away from
  zero (:func:`round_to_long`).
* ``get_json_object`` returns the text of nested objects and arrays; the jobs want
  NULL for anything that is not a scalar (:func:`json_scalar`).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local business time is UTC+7 (western Indonesia), with no daylight saving.
LOCAL_OFFSET_HOURS = 7

# Unicode white space at either end of a text, as one pattern.
_EDGE_WS = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip every kind of white space at both ends (Spark's ``trim`` strips spaces only)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def lower_trim(c: Column | str) -> Column:
    return F.lower(trim_ws(c))


def upper_trim(c: Column | str) -> Column:
    return F.upper(trim_ws(c))


def literal_split(c: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty pieces; ``''`` gives ``['']``, NULL gives NULL."""
    c = _col(c)
    return F.when(c == "", F.array(F.lit(""))).otherwise(F.split(c, re.escape(delimiter), -1))


def round_to_long(c: Column | str) -> Column:
    """Round a floating id half away from zero and make it a 64-bit integer (NULL/NaN give NULL)."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(F.round(c, 0)).try_cast("bigint")


def utc_date(c: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def local_time(c: Column | str, hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Shift an instant by the fixed local offset (the warehouse's local-time columns)."""
    return _col(c) + F.make_dt_interval(F.lit(0), F.lit(hours))


def success_status(c: Column | str, pattern: str = "success") -> Column:
    """True when the lower-cased status contains ``pattern`` ('Unsuccessful' matches too)."""
    return F.lower(_col(c)).contains(pattern)


def _in_array(c: Column) -> Column:
    """The text as the only element of a JSON array.

    Spark stops reading at the end of the first value, so text after it would go
    unnoticed; inside an array it is an error. Values taken out of array elements also
    keep their quotes, which tells strings from numbers and containers.
    """
    return F.concat(F.lit("["), c, F.lit("]"))


def json_is_object(c: Column | str) -> Column:
    """True when the whole text is one JSON object.

    Single-quoted strings and text after the object make it bad JSON. A raw tab or line
    break inside a string is accepted, though the standard forbids it.
    """
    c = _col(c)
    options = {"allowSingleQuotes": "false", "allowUnquotedControlChars": "true"}
    one_value = F.size(F.from_json(_in_array(c), "array<struct<any:string>>", options)) == 1
    text = trim_ws(c)
    return F.coalesce(text.startswith("{") & text.endswith("}") & one_value, F.lit(False))


def _json_source(c: Column, key: str) -> Column:
    """The value under a top-level key as JSON, strings in quotes."""
    return F.get_json_object(_in_array(c), f"$[*].{key}")


def json_is_container(c: Column | str, key: str) -> Column:
    """True when a top-level key holds an object or array."""
    return F.coalesce(_json_source(_col(c), key).rlike(r"^[\[{]"), F.lit(False))


def json_string(c: Column | str, key: str) -> Column:
    """The string under a top-level key; NULL for every other type, missing keys and bad JSON."""
    c = _col(c)
    return F.when(json_is_object(c) & _json_source(c, key).startswith('"'), F.get_json_object(c, f"$.{key}"))


def json_scalar(c: Column | str, key: str) -> Column:
    """Text of the scalar under a top-level key; NULL for objects, arrays, missing keys and bad JSON.

    Strings come back unquoted, integers as written and fractional numbers as their
    decimal text. When a key is repeated the first occurrence wins.
    """
    c = _col(c)
    value = F.get_json_object(c, f"$.{key}")
    # get_json_object prints a fractional number through a double (12345678.5 becomes
    # 1.23456785E7); for such text the variant parse gives the number's decimal text.
    # Only those values pay for the second parse.
    fractional = value.rlike(r"^-?[0-9]+(\.[0-9]+)?[eE.][-+0-9]")
    value = F.when(fractional, F.coalesce(F.try_variant_get(F.try_parse_json(c), f"$.{key}", "string"), value)).otherwise(value)
    return F.when(json_is_object(c) & ~json_is_container(c, key), value)
