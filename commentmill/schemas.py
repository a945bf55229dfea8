"""Schemas shared between jobs, defined as DDL strings."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

COMMENT = "comment_text string, labels bigint"
STAGED = "labels bigint, input_ids string, attention_mask string"
STREAM_STAGED = f"id string, {STAGED}"
PRODUCTION = "labels bigint, input_ids array<int>, attention_mask array<int>, loaded_at timestamp"
TRAINING_EXPORT = "input_ids string, attention_mask string, labels bigint"

TEXT_LINE = "file_name string, line_no bigint, line_text string"
LAKE_ROW = f"row_id bigint, table_name string, file_name string, {COMMENT}"
LOG_LINE = "table_name string, commit_version bigint, line_no bigint, entry string"
CHANGE_MESSAGE = "msg_offset bigint, partition_no int, broker_ts timestamp, source_key bigint, msg_value string"

VOCABULARY = "token_index bigint, token string"
RUN_LOGIT = "run_id bigint, epoch_no int, phase string, batch_no bigint, example_id bigint, logit double, labels bigint"
METRIC_SAMPLE = (
    "instance string, metric string, cpu string, cpu_mode string, mountpoint string, fstype string, "
    "ts timestamp, reading double, received_at timestamp"
)

TOKEN_COLUMNS = ("input_ids", "attention_mask")
LABEL_VALUES = (0, 1)


def parse_dtypes(schema: str) -> list[tuple[str, str]]:
    """Parse a DDL string into (name, type) pairs in the format of ``DataFrame.dtypes``."""
    return [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ]


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL string."""
    return StructType.fromDDL(schema).names


def validate_schema(df: DataFrame, expected_schema: str) -> None:
    """Raise ``TypeError`` unless the DataFrame has exactly the expected column names and types, in any order."""
    if sorted(df.dtypes) != sorted(parse_dtypes(expected_schema)):
        raise TypeError(
            f"expected the columns ({expected_schema}) but got {df.schema.simpleString()}"
        )
