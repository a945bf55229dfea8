"""Tokenize comments and compute token statistics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    raise_error,
    size,
)

from commentmill.functions.arrays import ArrayTextFormat, array_sum, parse_int_array
from commentmill.functions.wordpiece import WordPiece
from commentmill.runtime.sizing import with_pushdown_barrier
from commentmill.schemas import TOKEN_COLUMNS


def tokenize(
    df: DataFrame, tokenizer: WordPiece, text_col: str = "comment_text"
) -> DataFrame:
    """Replace the text column with ``input_ids`` and an all-ones ``attention_mask``. Does not shuffle."""
    return (
        df.withColumn("input_ids", tokenizer.input_ids(col(text_col)))
        .withColumn("attention_mask", array_repeat(lit(1), size("input_ids")))
        .drop(text_col)
    )


def tokenize_as_text(
    df: DataFrame,
    tokenizer: WordPiece,
    array_format: ArrayTextFormat,
    text_col: str = "comment_text",
) -> DataFrame:
    """Like ``tokenize``, but serialize both arrays to strings, as stored in staging tables."""
    tokens = with_pushdown_barrier(tokenizer.text_function(array_format)(col(text_col)))
    return df.withColumn("_tokens", tokens).select(
        *(name for name in df.columns if name != text_col), "_tokens.*"
    )


def with_array_text(df: DataFrame, serializer: Callable[[Column], Column]) -> DataFrame:
    """Serialize both token columns to strings using ``to_brace_text`` or ``to_json_text``."""
    return df.withColumns({name: serializer(col(name)) for name in TOKEN_COLUMNS})


def with_typed_arrays(df: DataFrame) -> DataFrame:
    """Parse any string-typed token columns into integer arrays. Unparseable values raise an error."""

    def parse_or_raise(name: str) -> Column:
        return coalesce(
            parse_int_array(col(name)),
            raise_error(f"{name} holds a value that is no integer array"),
        )

    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: parse_or_raise(name)
            for name in TOKEN_COLUMNS
            if dtypes[name] == "string"
        }
    )


def positives() -> Column:
    """Return an aggregate that counts rows with label 1."""
    return count_if(col("labels") == 1).alias("positives")


def token_count() -> Column:
    """Return an aggregate that counts token IDs."""
    return coalesce(F.sum(array_size("input_ids")), lit(0)).alias("token_count")


def token_sum() -> Column:
    """Return an aggregate that sums token IDs, used as a load checksum."""
    return coalesce(F.sum(array_sum(col("input_ids"))), lit(0)).alias("token_sum")


def count_rows_at_limit(max_length: int) -> Column:
    """Return an aggregate that counts rows at the tokenizer's maximum sequence length."""
    return count_if(size("input_ids") == max_length).alias("rows_at_limit")


def compute_truncation_stats(
    df: DataFrame,
    tokenizer: WordPiece,
    group_cols: Sequence[str],
    text_col: str = "comment_text",
) -> DataFrame:
    """Compute per-group statistics on truncated and out-of-vocabulary word pieces."""
    unknown_count = size("ids") - size(array_remove("ids", tokenizer.unknown_id))
    counts_df = df.select(
        *group_cols, tokenizer.pieces(col(text_col)).alias("ids")
    ).select(
        *group_cols,
        size("ids").cast("bigint").alias("pieces"),
        unknown_count.alias("unknown"),
    )
    piece_count = col("pieces")
    return counts_df.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        count_if(piece_count == 0).alias("empty_rows"),
        count_if(piece_count > tokenizer.max_pieces).alias("truncated_rows"),
        F.sum(piece_count).alias("total_pieces"),
        F.sum(greatest(piece_count - tokenizer.max_pieces, lit(0))).alias("cut_pieces"),
        F.sum("unknown").alias("unknown_pieces"),
        F.max(piece_count).alias("max_pieces"),
    )
