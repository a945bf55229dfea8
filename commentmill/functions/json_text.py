"""Strict JSON parsing. Spark's built-in parsers accept single quotes, NaN and trailing text after the first value."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

JSON_WHITESPACE = " \t\r\n"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON value, with optional surrounding whitespace.

    The text is parsed as the first element of an array, followed by its own hash as a sentinel. The sentinel
    is the second element only if the text contains one complete value and nothing else.
    """
    sentinel = xxhash64(text).cast("string")
    elements = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return get(elements, 1).eqNullSafe(sentinel)


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse text into a struct of ``is_json`` and ``value`` (the declared fields). Type mismatches become null.

    Nearly all input needs just one typed parse, with the text wrapped between two sentinels. Only if that fails
    are two more parses needed to distinguish malformed JSON from a type mismatch.
    """
    sentinel = xxhash64(text)
    wrapped = concat(
        lit('{"items":[{"_seal":'),
        sentinel,
        lit("},"),
        text,
        lit(',{"_seal":'),
        sentinel,
        lit("}]}"),
    )
    schema = f"items array<struct<{fields_ddl}, _seal bigint>>, complaint string"
    parsed = from_json(
        wrapped,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "complaint"},
    )

    def build_result(is_well_formed: Column, value: Column) -> Column:
        return struct(is_well_formed.alias("is_json"), value.alias("value"))

    def resolve_result(record: Column) -> Column:
        leading, value, trailing = (get(record["items"], index) for index in range(3))
        is_valid = (
            record.complaint.isNull()
            & (leading["_seal"] == sentinel)
            & (trailing["_seal"] == sentinel)
        )
        fallback = build_result(
            is_json(text), when(text.rlike(r"\A\s*+\{"), from_json(text, fields_ddl))
        )
        return when(
            is_valid, build_result(lit(True), value.dropFields("_seal"))
        ).otherwise(fallback)

    return transform(array(parsed), resolve_result)[0]
