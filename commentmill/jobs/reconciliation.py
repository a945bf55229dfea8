"""Reconcile the stream staging table with its operational source table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, md5, when

from commentmill.functions.arrays import JSON_FORMAT, element_count
from commentmill.functions.wordpiece import WordPiece
from commentmill.operators.tokens import tokenize_as_text


def reconcile_staging(
    source_df: DataFrame, staging_table: str, tokenizer: WordPiece
) -> DataFrame:
    """Return one row per ``source_key`` in either table, with its ``outcome``. Neither table is modified.

    The outcome is the first match among ``missing`` (source only), ``orphaned`` (staging only), ``ids_differ``,
    ``label_differs`` and ``equal``. Text edits that leave the token ids unchanged do not count as differences.
    """
    expected_df = tokenize_as_text(
        source_df.filter("source_key IS NOT NULL"), tokenizer, JSON_FORMAT
    ).select(
        "source_key",
        col("labels").alias("source_labels"),
        md5("input_ids").alias("source_ids"),
    )
    keyed_df = source_df.sparkSession.table(staging_table).filter(
        "source_key IS NOT NULL"
    )
    staged_df = keyed_df.select(
        "source_key",
        col("labels").alias("staged_labels"),
        md5("input_ids").alias("staged_ids"),
        element_count(col("input_ids")).cast("int").alias("staged_tokens"),
    )
    outcome = (
        when(col("staged_ids").isNull(), "missing")
        .when(col("source_ids").isNull(), "orphaned")
        .when(col("staged_ids") != col("source_ids"), "ids_differ")
        .when(~col("staged_labels").eqNullSafe(col("source_labels")), "label_differs")
        .otherwise("equal")
    )
    joined_df = expected_df.join(staged_df, "source_key", "full")
    return joined_df.select(
        "source_key",
        outcome.alias("outcome"),
        "source_labels",
        "staged_labels",
        "staged_tokens",
    )
