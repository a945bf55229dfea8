"""Queries that tokenize comments and documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from commentmill.functions.arrays import BRACE_FORMAT
from commentmill.operators.cleaning import clean_rows
from commentmill.operators.tokens import (
    count_rows_at_limit,
    token_count,
    tokenize_as_text,
    compute_truncation_stats,
)
from commentmill.plans.common import given_tokenizer
from commentmill.runtime.sizing import repartition_if_needed
from commentmill.sources.tables import read_table


def tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's WordPiece ids and mask as brace-delimited strings, truncated to 512 tokens and unpadded.

    This matches the batch staging format. Null text is treated as an empty string, so no rows are dropped.
    """
    comments_df = repartition_if_needed(
        read_table(spark, data_dir, "lake_comments").select(
            "row_id", "labels", "comment_text"
        )
    )
    return tokenize_as_text(comments_df, given_tokenizer(spark, data_dir), BRACE_FORMAT)


def tokenize_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with a registered SQL UDF and return its token ids and mask as JSON strings.

    Lets analysts inspect the classifier's input directly from SQL. The ids match those produced by the batch and
    streaming jobs.
    """
    given_tokenizer(spark, data_dir).register("tokenize")
    return spark.sql(
        "SELECT doc_id, tokens.* FROM (SELECT doc_id, tokenize(text) AS tokens FROM {documents})",
        documents=repartition_if_needed(read_table(spark, data_dir, "documents")),
    )


def label_token_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and clean labelled documents, then count rows, tokens and rows at the length limit per label.

    Runs the text-to-production transformations without writing any output. Use it to size a training set and check
    whether truncation affects one label disproportionately.
    """
    labels_df = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").cast("bigint").alias("labels")
    )
    documents_df = repartition_if_needed(
        read_table(spark, data_dir, "documents").join(labels_df, "doc_id")
    )
    tokenizer = given_tokenizer(spark, data_dir)
    staged_df = tokenize_as_text(documents_df, tokenizer, BRACE_FORMAT, "text")
    aggregates = [
        count("*").alias("row_count"),
        token_count(),
        count_rows_at_limit(tokenizer.max_length),
    ]
    return clean_rows(staged_df).groupBy("labels").agg(*aggregates)


def truncation_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count truncated and out-of-vocabulary tokens for each lake table.

    Heavy truncation calls for a higher length limit, and many unknown tokens for a different vocabulary. Both are
    counted over the full, untruncated text.
    """
    comments_df = repartition_if_needed(
        read_table(spark, data_dir, "lake_comments").select(
            "table_name", "comment_text"
        )
    )
    return compute_truncation_stats(
        comments_df, given_tokenizer(spark, data_dir), ["table_name"]
    )
