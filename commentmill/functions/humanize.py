"""Human-readable number formatting for alert messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    floor,
    format_string,
    get,
    lit,
    regexp_replace,
    sequence,
    struct,
    when,
)

from commentmill.functions.arrays import collection_literal

# SI prefixes for the powers of 1,000 from -8 to 8.
SI_PREFIXES = [
    "y",
    "z",
    "a",
    "f",
    "p",
    "n",
    "u",
    "m",
    "",
    "k",
    "M",
    "G",
    "T",
    "P",
    "E",
    "Z",
    "Y",
]
_NO_PREFIX_INDEX = SI_PREFIXES.index("")


def humanize(number: Column) -> Column:
    """Format with four significant digits and an SI prefix: 62.3456, 0.5 and 1234567 give 62.35, 500m and 1.235M."""

    def build_state(magnitude: Column, prefix_index: Column) -> Column:
        return struct(magnitude.alias("size"), prefix_index.alias("prefix"))

    def rescale(state: Column, _: Column) -> Column:
        magnitude, prefix_index = state.size, state.prefix
        return (
            when(magnitude >= 1000, build_state(magnitude / 1000, prefix_index + 1))
            .when(
                (magnitude > 0) & (magnitude < 1),
                build_state(magnitude * 1000, prefix_index - 1),
            )
            .otherwise(state)
        )

    def format_state(state: Column) -> Column:
        digits = format_string("%.4g", _format_four_digits(state.size))
        trimmed = regexp_replace(digits, r"(?:(\.\d*[1-9])|\.)0*(?=e|$)", "$1")
        return concat(
            trimmed, get(collection_literal(SI_PREFIXES, "array<string>"), state.prefix)
        )

    sign = when(number < 0, "-").when(number >= 0, "")
    initial_state = build_state(F.abs(number.cast("double")), lit(_NO_PREFIX_INDEX))
    return concat(
        sign,
        aggregate(
            sequence(lit(1), lit(_NO_PREFIX_INDEX)),
            initial_state,
            rescale,
            format_state,
        ),
    )


def _format_four_digits(magnitude: Column) -> Column:
    """Round a number in [1, 1000] to four significant digits using its exact binary value, like C's ``printf``.

    The JVM uses the shortest decimal representation, so it rounds 394.65 up although that double is just below the tie.
    """
    scale = when(magnitude < 10, 1000.0).when(magnitude < 100, 100.0).otherwise(10.0)
    floored = floor(magnitude * scale)
    # Multiplying each half of the mantissa by the scale is exact, so the midpoint offset has the correct sign.
    high_part = magnitude.cast("float").cast("double")
    midpoint_offset = (high_part * scale - (floored + 0.5)) + (
        magnitude - high_part
    ) * scale
    should_round_up = (midpoint_offset > 0) | (
        (midpoint_offset == 0) & (floored % 2 == 1)
    )
    return when(
        magnitude.between(1, 1000), (floored + should_round_up.cast("int")) / scale
    ).otherwise(magnitude)
