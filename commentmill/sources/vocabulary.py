"""Build the tokenizer from a stored vocabulary."""

from pyspark.sql import DataFrame, SparkSession

from commentmill import schemas
from commentmill.functions.wordpiece import MAX_LENGTH, WordPiece
from commentmill.runtime import storage
from commentmill.runtime.sizing import collect_bounded

MAX_TOKENS = 1_000_000
MAX_FILE_BYTES = 64 << 20


def tokenizer_from_table(
    vocabulary: DataFrame, max_length: int = MAX_LENGTH
) -> WordPiece:
    """Build a tokenizer from a DataFrame with ``token`` and ``token_index`` columns."""
    entries = collect_bounded(
        vocabulary.select("token", "token_index"), MAX_TOKENS, "vocabulary entries"
    )
    return WordPiece(
        vocabulary.sparkSession, dict(zip(*entries.to_pydict().values())), max_length
    )


def load_tokenizer(
    spark: SparkSession, path: str, max_length: int = MAX_LENGTH
) -> WordPiece:
    """A tokenizer for a ``vocab.txt`` (one token per line), a WordPiece ``tokenizer.json`` or a Parquet table."""
    if not path.endswith((".txt", ".json")):
        return tokenizer_from_table(
            spark.read.schema(schemas.VOCABULARY).parquet(path), max_length
        )
    if storage.get_size_in_bytes(spark, path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    if path.endswith(".json"):
        return WordPiece(
            spark, storage.read_json(spark, path)["model"]["vocab"], max_length
        )
    lines = storage.read_bytes(spark, path).splitlines()
    return WordPiece(
        spark, {line.decode(): index for index, line in enumerate(lines)}, max_length
    )
