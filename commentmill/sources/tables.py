"""Input tables for the named queries, each stored as a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from commentmill import schemas

TABLE_SCHEMAS = {
    "csv_lines": schemas.TEXT_LINE,
    "lake_comments": schemas.LAKE_ROW,
    "lake_log": schemas.LOG_LINE,
    "change_events": schemas.CHANGE_MESSAGE,
    "staging_batch": f"staged_id bigint, table_name string, {schemas.STAGED}",
    "staging_stream": f"file_path string, {schemas.STREAM_STAGED}",
    "training_examples": f"example_id bigint, {schemas.PRODUCTION}",
    "wordpiece_vocab": schemas.VOCABULARY,
    "model_weights": "tensor string, row_no bigint, weights array<float>",
    "training_runs": (
        "run_id bigint, started_at timestamp, epochs int, lr_linear1 double, lr_linear2 double, threshold double"
    ),
    "run_logits": schemas.RUN_LOGIT,
    "metric_samples": schemas.METRIC_SAMPLE,
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
