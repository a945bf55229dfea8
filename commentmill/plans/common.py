"""Input loaders and temporary output locations shared by the named queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from commentmill.functions.wordpiece import WordPiece
from commentmill.model.classifier import Classifier
from commentmill.model.encoders import ATTENTION_TENSORS, AttentionEncoder
from commentmill.model.head import HEAD_TENSORS
from commentmill.model.tensors import Tensors, collect_tensors
from commentmill.runtime.concurrency import run_concurrently
from commentmill.runtime.sizing import collect_table_names
from commentmill.runtime.storage import new_temp_path
from commentmill.sources.streams import read_parquet_stream
from commentmill.sources.tables import TABLE_SCHEMAS, read_table, table_path
from commentmill.sources.vocabulary import tokenizer_from_table
from commentmill.sources.warehouse import TableSet, Warehouse


def given_tokenizer(spark: SparkSession, data_dir: str) -> WordPiece:
    """Load the tokenizer from the ``wordpiece_vocab`` table."""
    return tokenizer_from_table(read_table(spark, data_dir, "wordpiece_vocab"))


def given_model(spark: SparkSession, data_dir: str) -> tuple[AttentionEncoder, Tensors]:
    """Load the encoder and classification head in a single scan of ``model_weights``."""
    tensors = collect_tensors(
        read_table(spark, data_dir, "model_weights"), ATTENTION_TENSORS + HEAD_TENSORS
    )
    encoder = AttentionEncoder(*(tensors[name] for name in ATTENTION_TENSORS))
    return encoder, {name: tensors[name] for name in HEAD_TENSORS}


def load_input_classifier(spark: SparkSession, data_dir: str) -> Classifier:
    """Build a classifier from the input tables, loading the tokenizer and model concurrently."""
    loaders = partial(given_tokenizer, spark, data_dir), partial(
        given_model, spark, data_dir
    )
    tokenizer, (encoder, head) = run_concurrently(spark, *loaders)
    return Classifier(spark, tokenizer, encoder, head)


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a stream. Row order is not guaranteed."""
    return read_parquet_stream(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name], batch_bytes
    )


def create_isolated_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with unique namespaces, so that a query never touches existing tables."""
    root = new_temp_path(spark, "warehouse")
    suffix = root.rpartition("-")[2]
    return Warehouse(spark, root, f"staging_{suffix}", f"production_{suffix}")


def seed_staging_tables(spark: SparkSession, data_dir: str) -> TableSet:
    """Create staging tables seeded with the previously loaded rows in ``staging_batch``."""
    staged_df = read_table(spark, data_dir, "staging_batch").drop("staged_id")
    staging_tables = create_isolated_warehouse(spark).staging
    staging_tables.replace(staged_df, collect_table_names(staged_df))
    return staging_tables
