"""Parse CSV records from numbered lines.

Spark's CSV reader processes a multiline file in a single task and cannot detect an unclosed quote. This module
splits files into blocks of lines instead. A line starts inside a quoted field exactly when an odd number of
quotes precedes it, so per-block counts are enough to parse the blocks in parallel.
The text is shuffled once, by block, with no other intermediate materialization.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    get,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    regexp_replace,
    replace,
    size,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from commentmill.functions.grid import integer_divide
from commentmill.runtime.sizing import broadcast_if_small
from commentmill.runtime.storage import checkpoint_df, pin_partitioning

CSV_ENDING = ".csv"
# Field values that are read as null.
NULL_MARKERS = ("", "NA", "null")
LINES_PER_BLOCK = 16_384

_RECORD_SCHEMA = (
    "file_name string, line_no bigint, fields array<string>, stray_quote boolean"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


@dataclass(frozen=True, eq=False)
class CsvFiles:
    """Parsed CSV files.

    ``files`` has one row per file: ``file_name``, ``header``, ``header_line``, ``has_data`` and ``problem`` (null
    if the file is readable). ``records`` has one row per record: ``file_name``, starting ``line_no`` and ``fields``.
    """

    files: DataFrame
    records: DataFrame

    def cells(self, columns: Sequence[str], require_all: bool = False) -> DataFrame:
        """Return the data records of readable files: ``file_name``, ``line_no`` and ``columns`` as strings.

        A column missing from a file's header is null. With ``require_all``, the whole file is skipped instead.
        """
        readable_df = self.files.filter(col("problem").isNull())
        if require_all:
            readable_df = readable_df.filter(has_columns(columns))
        column_indices = array(
            *(array_position("header", name).cast("int") - 1 for name in columns)
        )
        layouts_df = readable_df.select(
            "file_name", "header_line", column_indices.alias("places")
        )

        def get_cell(index: int) -> Column:
            text = get("fields", col("places")[index])
            return when(~text.isin(*NULL_MARKERS), text)

        return (
            self.records.join(broadcast_if_small(layouts_df), "file_name")
            .filter(col("line_no") > col("header_line"))
            .select(
                "file_name",
                "line_no",
                *(get_cell(index).alias(name) for index, name in enumerate(columns)),
            )
        )

    def typed(self, schema: str) -> DataFrame:
        """Return the data records cast to ``schema``, with ``file_name``. Values that fail the cast become null."""
        fields = StructType.fromDDL(schema)
        typed_cols = [
            cast_cell(col(field.name), field.dataType).alias(field.name)
            for field in fields
        ]
        return self.cells(fields.names).select("file_name", *typed_cols)


def parse_csv(lines_df: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> CsvFiles:
    """Parse the ``.csv`` files in a DataFrame of ``file_name``, ``line_no`` and ``line_text``.

    The dialect is RFC 4180: quotes only enclose fields and are escaped by doubling. A file is unreadable if it has
    an unclosed or misplaced quote, which would merge records, or a record with more fields than the header.
    """
    text = col("line_text")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    annotated_df = lines_df.filter(col("file_name").endswith(CSV_ENDING)).select(
        "file_name",
        "line_no",
        when(col("line_no") == 1, regexp_replace(text, "^\ufeff", ""))
        .otherwise(text)
        .alias("line_text"),
        integer_divide(col("line_no"), lines_per_block).alias("block"),
        # A toggle is a line that flips the quote state, entering or leaving a quoted field.
        when(quote_count % 2 == 1, col("line_no")).alias("toggle"),
    )
    blocks_df = checkpoint_df(_compute_quote_states(annotated_df))
    records_df = pin_partitioning(
        _join_lines(
            _align_blocks_to_records(annotated_df, broadcast_if_small(blocks_df))
        )
    )
    return CsvFiles(checkpoint_df(_describe_files(blocks_df, records_df)), records_df)


def has_columns(columns: Sequence[str]) -> Column:
    """Return a predicate on ``CsvFiles.files`` that is true if the header contains all of ``columns``."""
    header = col("header")
    return header.isNotNull() & (size(array_except(lit(list(columns)), header)) == 0)


def cast_cell(text: Column, data_type: DataType) -> Column:
    """Cast a field, returning null on failure. Integers are ASCII digits with an optional sign and outer spaces."""
    if isinstance(data_type, IntegralType):
        text = when(text.rlike(_INTEGER_PATTERN), text)
    return text.try_cast(data_type)


def _compute_quote_states(lines_df: DataFrame) -> DataFrame:
    """Find each block's first toggle and the starting block of any record it continues; flag unclosed-quote files."""
    file_window = Window.partitionBy("file_name").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    starts_in_quotes = F.sum("toggles").over(preceding_window) % 2 == 1
    last_toggle_block = F.max(when(col("toggles") > 0, col("block"))).over(
        preceding_window
    )
    return (
        lines_df.groupBy("file_name", "block")
        .agg(count("toggle").alias("toggles"), F.min("toggle").alias("first_toggle"))
        .select(
            "file_name",
            "block",
            "first_toggle",
            when(starts_in_quotes, last_toggle_block).alias("open_since"),
            (F.sum("toggles").over(full_window) % 2 == 1).alias("unclosed"),
        )
    )


def _align_blocks_to_records(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Reassign continuation lines to the block where their record starts, and drop files with an unclosed quote."""
    is_continuation = col("first_toggle").isNull() | (
        col("line_no") <= col("first_toggle")
    )
    target_block = coalesce(when(is_continuation, col("open_since")), col("block"))
    return lines_df.join(
        blocks_df.filter(~col("unclosed")), ["file_name", "block"]
    ).select("file_name", "line_no", "line_text", "toggle", target_block.alias("block"))


def _join_lines(lines_df: DataFrame) -> DataFrame:
    """Concatenate each record's lines, which must share a block, and split the result into unquoted fields."""
    sorted_df = lines_df.repartition("file_name", "block").sortWithinPartitions(
        "file_name", "line_no"
    )
    text = make_valid_utf8("line_text").alias("text")
    toggles = col("toggle").isNotNull().alias("toggles")
    return sorted_df.select("file_name", "line_no", text, toggles).mapInArrow(
        _iter_record_batches, _RECORD_SCHEMA
    )


def _iter_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse batches of lines into records, buffering any record that continues into the next batch."""
    buffer, in_quotes = [], False
    for batch in batches:
        ends_in_quotes = (np.cumsum(batch["toggles"]) + in_quotes) % 2 == 1
        in_quotes = ends_in_quotes[-1]
        num_complete_lines = np.flatnonzero(~ends_in_quotes).max(initial=-1) + 1
        if num_complete_lines:
            yield _split_records(
                pa.concat_batches([*buffer, batch[:num_complete_lines]])
            )
            buffer = []
        buffer.append(batch[num_complete_lines:])


def _split_records(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Split a batch of lines into records, skipping blank lines. The batch must start and end outside quotes."""
    content = pc.binary_join(
        pa.ListArray.from_arrays([0, len(lines)], lines["text"]), "\n"
    )[0].as_buffer()
    data = np.append(np.frombuffer(content, np.uint8), np.uint8(ord("\n")))
    quotes = np.flatnonzero(data == ord('"'))
    separators = np.flatnonzero((data == ord(",")) | (data == ord("\n")))
    separators = separators[np.searchsorted(quotes, separators) % 2 == 0]
    last_fields = np.flatnonzero(data[separators] == ord("\n"))
    record_ends = separators[last_fields]
    has_crlf = data[record_ends - 1] == ord("\r")

    is_structural = np.zeros(len(data), bool)
    is_structural[np.concatenate([quotes, separators, record_ends[has_crlf] - 1])] = (
        True
    )
    opening, closing = quotes[::2], quotes[1::2]
    stray_quotes = np.concatenate(
        [opening[~is_structural[opening - 1]], closing[~is_structural[closing + 1]]]
    )
    # An escaped quote ("") closes and immediately reopens its field. Keep one of the two as a literal character.
    is_structural[opening[data[opening - 1] == ord('"')]] = False

    offsets = np.append(
        0, separators - np.searchsorted(np.flatnonzero(is_structural), separators)
    ).astype(np.int32)
    fields = pa.StringArray.from_buffers(
        len(separators), pa.py_buffer(offsets), pa.py_buffer(data[~is_structural])
    )
    toggles = np.asarray(lines["toggles"])
    first_lines = lines.select(["file_name", "line_no"]).filter(
        (np.cumsum(toggles) - toggles) % 2 == 0
    )
    has_stray_quote = (
        np.bincount(
            np.searchsorted(record_ends, stray_quotes), minlength=len(record_ends)
        )
        > 0
    )
    records = first_lines.append_column(
        "fields", pa.ListArray.from_arrays(np.append(0, last_fields + 1), fields)
    )
    return records.append_column("stray_quote", has_stray_quote).filter(
        np.diff(record_ends, prepend=-1) > 1 + has_crlf
    )


def _describe_files(blocks_df: DataFrame, records_df: DataFrame) -> DataFrame:
    problem = (
        when(col("unclosed"), "unclosed quote")
        .when(col("stray_quote"), "quote inside an unquoted field")
        .when(
            col("widest") > array_size("header"),
            "record with more fields than the header",
        )
    )
    return (
        records_df.unionByName(
            blocks_df.select("file_name", "unclosed"), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            min_by("fields", "line_no").alias("header"),
            F.min("line_no").alias("header_line"),
            (count("fields") > 1).alias("has_data"),
            F.max(array_size("fields")).alias("widest"),
            bool_or("unclosed").alias("unclosed"),
            bool_or("stray_quote").alias("stray_quote"),
        )
        .select(
            "file_name", "header", "header_line", "has_data", problem.alias("problem")
        )
    )
