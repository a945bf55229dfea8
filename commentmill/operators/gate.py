"""Data quality tests that decide which staging tables and rows can be promoted to production."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from commentmill.functions.arrays import is_plain_list
from commentmill.functions.scores import is_binary_label
from commentmill.operators.cleaning import (
    array_error,
    both_arrays_bracketed,
    clean_rows,
    is_convertible,
)
from commentmill.operators.quality import Suite
from commentmill.operators.tokens import token_count
from commentmill.schemas import LABEL_VALUES, TOKEN_COLUMNS

OUTPUT_TESTS = ["null_labels", "bad_labels", "null_ids", "null_masks"]
SOURCE_TESTS = [*OUTPUT_TESTS, "invalid_arrays"]


def count_source_test_failures(staged_df: DataFrame) -> DataFrame:
    """Count ``source_rows``, failures of each source test and ``unconvertible`` rows per ``table_name``."""
    array_status = (
        when(
            is_plain_list(col("input_ids")) & is_plain_list(col("attention_mask")),
            "sound",
        )
        .when(~_arrays_are_valid(), "invalid")
        .when(both_arrays_bracketed() & ~is_convertible(), "unconvertible")
    )
    return (
        staged_df.withColumn("arrays", array_status)
        .groupBy("table_name")
        .agg(
            count("*").alias("source_rows"),
            *_column_failure_counts(),
            count_if(col("arrays") == "invalid").alias("invalid_arrays"),
            count_if(col("arrays") == "unconvertible").alias("unconvertible"),
        )
    )


def with_build_status(counts_df: DataFrame) -> DataFrame:
    """Add ``status``: ``skipped`` if a source test fails, ``failed`` if a row is unconvertible, else ``built``."""
    status = (
        when(fails_any(SOURCE_TESTS), "skipped")
        .when(col("unconvertible") > 0, "failed")
        .otherwise("built")
    )
    return counts_df.withColumn("status", status).drop("unconvertible")


def count_output_test_failures(output_df: DataFrame) -> DataFrame:
    """Count ``built_rows``, ``built_tokens`` and failures of each output test per ``table_name``."""
    size_metrics = count("*").alias("built_rows"), token_count().alias("built_tokens")
    return output_df.groupBy("table_name").agg(*size_metrics, *_column_failure_counts())


def fails_any(tests: Sequence[str]) -> Column:
    """Return a predicate on failure counts that is true if any of ``tests`` has a failing row."""
    return greatest(*tests) > 0


def get_accepted_rows(staged_df: DataFrame) -> DataFrame:
    """Return the rows with convertible arrays and a binary label, cast to their types and with ``loaded_at`` added."""
    return clean_rows(staged_df.filter(is_binary_label(col("labels"))))


def get_rejected_rows(staged_df: DataFrame) -> DataFrame:
    """Return the rows ``get_accepted_rows`` excludes, unchanged, with a ``reason``: ``bad_arrays`` or ``bad_label``."""
    reason = when(is_convertible(), "bad_label").otherwise("bad_arrays")
    return staged_df.filter(
        ~is_binary_label(col("labels")) | ~is_convertible()
    ).withColumn("reason", reason)


def compare_array_checks(
    staged_df: DataFrame, suite: Suite, by: Sequence[str]
) -> DataFrame:
    """Count rows by the results of three array checks: the suite's rules, the source test and the conversion.

    The checks intentionally differ, so this shows rows that pass validation but would block or be dropped by a build.
    """
    array_rules = [rule for rule in suite.rules if rule.column in TOKEN_COLUMNS]
    check_results = [
        (~greatest(lit(False), *(rule.broken() for rule in array_rules))).alias(
            "fits_suite"
        ),
        _arrays_are_valid().alias("passes_source_test"),
        is_convertible().alias("converts"),
    ]
    return staged_df.groupBy(*by, *check_results).agg(count("*").alias("row_count"))


def _column_failure_counts() -> list[Column]:
    labels = col("labels")
    failure_conditions = (
        labels.isNull(),
        ~labels.isin(*LABEL_VALUES),
        *(col(name).isNull() for name in TOKEN_COLUMNS),
    )
    return [
        count_if(cond).alias(name)
        for name, cond in zip(OUTPUT_TESTS, failure_conditions, strict=True)
    ]


def _arrays_are_valid() -> Column:
    return (array_error(col("input_ids")) == "none") & (
        array_error(col("attention_mask")) == "none"
    )
