"""Integer arrays and their two string formats: brace-delimited ``{101,102}`` and JSON ``[101, 102]``."""

import json
import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    concat,
    from_json,
    lit,
    ltrim,
    octet_length,
    replace,
    size,
    substr,
    substring,
    to_json,
    when,
)

from commentmill.functions.json_text import JSON_WHITESPACE, is_json

# One pair of braces or brackets around integer characters. Rejects input that Spark's JSON parser would
# accept: null elements, and trailing text after the closing bracket.
_FLAT_INTEGER_LIST_PATTERN = r"\A[ \t\r\n]*[\[{][-0123456789, \t\r\n]*[\]}][ \t\r\n]*\z"
# An integer with no sign or leading zeros that is guaranteed to fit in 32 bits.
_SMALL_INTEGER_PATTERN = r"(?:[1-9]\d{0,8}|0)"
# Upper bound on the size of a Spark value.
_MAX_TEXT_BYTES = 2**31 - 1


class ArrayTextFormat(NamedTuple):
    """The delimiters and element separator of a serialized array."""

    opening: str
    separator: str
    closing: str


BRACE_FORMAT = ArrayTextFormat("{", ",", "}")
JSON_FORMAT = ArrayTextFormat("[", ", ", "]")


def braces_to_brackets(text: Column, only_if_wrapped: bool = False) -> Column:
    """Replace all braces with square brackets; with ``only_if_wrapped``, only in text of the form ``{...}``."""
    replaced = replace(replace(text, lit("{"), lit("[")), lit("}"), lit("]"))
    if only_if_wrapped:
        return when(text.startswith("{") & text.endswith("}"), replaced).otherwise(text)
    return replaced


def is_bracketed(text: Column) -> Column:
    """Check whether the untrimmed text starts and ends with a brace or a bracket. False for null."""
    has_opening = text.startswith("[") | text.startswith("{")
    has_closing = text.endswith("]") | text.endswith("}")
    return text.isNotNull() & has_opening & has_closing


def to_brace_text(integers: Column) -> Column:
    """Serialize an integer array as ``{101,102}``."""
    return concat(lit("{"), _strip_outer_bytes(to_json(integers), 1), lit("}"))


def to_json_text(integers: Column) -> Column:
    """Serialize an integer array as ``[101, 102]``."""
    return concat(
        lit("["), _strip_outer_bytes(to_json(integers, {"pretty": "true"}), 2), lit("]")
    )


def _strip_outer_bytes(text: Column, n_bytes: int) -> Column:
    """Strip ``n_bytes`` bytes from each end. A negative offset avoids computing the length or scanning the text."""
    right_trimmed = substring(
        text.cast("binary"), -_MAX_TEXT_BYTES, _MAX_TEXT_BYTES - n_bytes
    )
    return substr(right_trimmed, lit(n_bytes + 1)).cast("string")


def _is_list_of(element_pattern: str, text: Column) -> Column:
    """Check for an exact match of either format. Possessive quantifiers avoid a stack overflow on long input."""
    patterns = [
        f"{re.escape(fmt.opening)}{element_pattern}(?:{fmt.separator}{element_pattern})*+{re.escape(fmt.closing)}"
        for fmt in (BRACE_FORMAT, JSON_FORMAT)
    ]
    return text.rlike(rf"\A(?:{'|'.join(patterns)})\z")


def is_plain_list(text: Column) -> Column:
    """Check for a non-empty id list in the tokenization jobs' exact output format, which passes every check.

    Nearly all staged text matches, so validation uses this as a fast path and parses only the rest.
    """
    return _is_list_of("1", text) | _is_list_of(_SMALL_INTEGER_PATTERN, text)


def parse_int_array(text: Column) -> Column:
    """Parse either format as ``array<int>``. Null unless the whole text is a strict JSON array of 32-bit integers."""
    # Fast path: an unpadded attention mask is all ones, so it can be built from the text length alone.
    ones = array_repeat(
        lit(1),
        (octet_length(text) / when(text.startswith("{"), 2).otherwise(3)).cast("int"),
    )
    parsed = from_json(braces_to_brackets(text), "array<int>")
    return when(_is_list_of("1", text), ones).when(
        text.rlike(_FLAT_INTEGER_LIST_PATTERN), parsed
    )


def is_int_array(text: Column) -> Column:
    """Check whether ``parse_int_array`` can parse the text. False for null."""
    return when(is_plain_list(text), True).otherwise(parse_int_array(text).isNotNull())


def element_count(text: Column) -> Column:
    """Count the elements of a non-empty flat array as the number of commas plus one, without parsing it."""
    return octet_length(text) - octet_length(replace(text, lit(","))) + 1


def json_array_problem(text: Column) -> Column:
    """Validate a non-empty JSON array, returning ``missing``, ``bad_json``, ``not_array``, ``empty`` or ``none``."""
    trimmed = ltrim(text, lit(JSON_WHITESPACE))
    return (
        when(text.isNull(), "missing")
        .when(~is_json(text), "bad_json")
        .when(~trimmed.startswith("["), "not_array")
        .when(trimmed.rlike(r"\A\[\s*+\]"), "empty")
        .otherwise("none")
    )


def array_sum(integers: Column) -> Column:
    """Return the sum of an integer array as ``bigint``."""
    return aggregate(integers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def pad_right(integers: Column, width: Column, pad_value: int = 0) -> Column:
    """Right-pad the array with ``pad_value`` to ``width`` elements. Longer arrays are not truncated."""
    return concat(integers, array_repeat(lit(pad_value), width - size(integers)))


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal. Spark constant-folds it once, whereas ``lit`` builds an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
