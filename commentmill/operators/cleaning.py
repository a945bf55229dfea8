"""Validate and parse staged array strings into typed production rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from commentmill.functions.arrays import (
    braces_to_brackets,
    is_bracketed,
    is_int_array,
    is_plain_list,
    json_array_problem,
    parse_int_array,
)
from commentmill.runtime.sizing import with_pushdown_barrier
from commentmill.schemas import TOKEN_COLUMNS, parse_dtypes


def load_time(loaded_at: datetime | None = None) -> Column:
    """Return the load timestamp: ``loaded_at`` if given, otherwise the query start time. It is the same on all rows."""
    return current_timestamp() if loaded_at is None else lit(loaded_at)


def both_arrays_bracketed() -> Column:
    """Return whether ids and mask are both bracketed, which makes the row a candidate for production."""
    return is_bracketed(col("input_ids")) & is_bracketed(col("attention_mask"))


def is_convertible() -> Column:
    """Return whether ``clean_rows`` would keep the row. This check is much cheaper than the conversion."""
    return (
        both_arrays_bracketed()
        & is_int_array(col("input_ids"))
        & is_int_array(col("attention_mask"))
    )


def clean_rows(
    staged_df: DataFrame, loaded_at: datetime | None = None, strict: bool = False
) -> DataFrame:
    """Keep the rows whose ids and mask are both bracketed integer arrays, parse the arrays and add ``loaded_at``.

    Labels are not filtered and rows are not deduplicated. With ``strict``, bracketed text that is not an integer
    array fails the query instead of dropping the row.
    """
    parsed = struct(*(parse_int_array(col(name)).alias(name) for name in TOKEN_COLUMNS))
    arrays = {name: col(f"parsed.{name}") for name in TOKEN_COLUMNS}
    is_valid = arrays["input_ids"].isNotNull() & arrays["attention_mask"].isNotNull()
    if strict:
        is_valid = when(is_valid, True).otherwise(
            raise_error("bracketed text is no integer array")
        )
    return (
        staged_df.filter(both_arrays_bracketed())
        .withColumn("parsed", with_pushdown_barrier(parsed))
        .filter(is_valid)
        .withColumns({**arrays, "loaded_at": load_time(loaded_at)})
        .drop("parsed")
    )


def array_error(text: Column) -> Column:
    """Return the ``json_array_problem`` error code for a staged array string in brace or bracket notation."""
    json_text = braces_to_brackets(text, only_if_wrapped=True)
    return when(is_plain_list(text), "none").otherwise(json_array_problem(json_text))


def find_invalid_arrays(staged_df: DataFrame) -> DataFrame:
    """Return rows whose ids or mask is null, malformed, not an array or empty, with each one's JSON and error code."""
    errors = struct(
        array_error(col("input_ids")).alias("ids_problem"),
        array_error(col("attention_mask")).alias("mask_problem"),
    )
    json_cols = [
        braces_to_brackets(col(name), only_if_wrapped=True).alias(f"{name}_json")
        for name in TOKEN_COLUMNS
    ]
    return (
        staged_df.withColumn("problems", with_pushdown_barrier(errors))
        .filter(
            (col("problems.ids_problem") != "none")
            | (col("problems.mask_problem") != "none")
        )
        .select(
            *(name for name in staged_df.columns if name not in TOKEN_COLUMNS),
            *json_cols,
            "problems.*",
        )
    )


def build_type_report(
    df: DataFrame, declared_schema: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Report the actual type (null if missing) and unconvertible value count for each group and declared column."""
    actual_types = dict(df.dtypes)

    def profile_column(name: str, declared_type: str) -> Column:
        actual_type = actual_types.get(name)
        value = col(name) if actual_type else lit(None)
        is_array_text = (actual_type, declared_type) == ("string", "array<int>")
        is_castable = (
            is_int_array(value)
            if is_array_text
            else value.try_cast(declared_type).isNotNull()
        )
        return struct(
            lit(name).alias("column_name"),
            lit(declared_type).alias("declared_type"),
            lit(actual_type).cast("string").alias("actual_type"),
            lit(actual_type == declared_type).alias("types_match"),
            count(value).alias("checked_values"),
            (count(value) - count_if(is_castable)).alias("unconvertible_values"),
        )

    profiles = array(
        *(
            profile_column(name, declared_type)
            for name, declared_type in parse_dtypes(declared_schema)
        )
    )
    return (
        df.groupBy(*group_cols)
        .agg(profiles.alias("columns"))
        .select(*group_cols, inline("columns"))
    )
