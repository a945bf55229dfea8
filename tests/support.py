"""Helpers for building small inputs and comparing results."""

import json
import math
import os
import random
import string
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from commentmill.sources.streams import read_parquet_stream

_LETTERS = string.ascii_lowercase + string.digits
_TOKENS = [
    "[PAD]",
    *(f"[unused{index}]" for index in range(99)),
    *("[UNK]", "[CLS]", "[SEP]", "[MASK]"),
    *_LETTERS,
    *(f"##{letter}" for letter in _LETTERS),
    *string.punctuation,
    *("the", "un", "##aff", "##able", "##ing"),
]
SMALL_VOCABULARY = {token: index for index, token in enumerate(_TOKENS)}


class Dataset:
    """A folder of Parquet tables, each exposed as a DuckDB view."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._connection = duckdb.connect()
        for table_path in folder.glob("*.parquet"):
            self._connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )

    def sql(self, statement: str) -> pa.Table:
        return pa.table(self._connection.sql(statement))

    def records(self, statement: str) -> list[dict]:
        return self.sql(statement).to_pylist()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, with timestamps normalized to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_normalize_value, row)) for row in result), key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected


def assert_rows(actual: DataFrame, expected: DataFrame | pa.Table | list) -> None:
    """Assert equal rows in any order, within a float tolerance. Also check column names unless `expected` is a list."""
    if not isinstance(expected, list):
        assert actual.columns == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!s:.400} != {expected_row!s:.400}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


class JobMetrics(NamedTuple):
    """Metrics aggregated over the Spark jobs triggered by an action."""

    tasks: int
    rows_read: int


def collect_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    """Run the action and count its completed tasks and the rows they read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stages = list(
        map(
            jvm_sc.statusStore().lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
    )
    return JobMetrics(
        sum(stage.numCompleteTasks() for stage in stages),
        sum(stage.inputRecords() for stage in stages),
    )


def with_failing_tasks(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


class DeltaFolder:
    """A Delta table folder as written by external tools: Parquet data files and one JSON log file per commit."""

    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir(parents=True)

    def data(self, file_name: str, *comments: tuple) -> dict:
        """Write a data file and return its `add` action for the transaction log."""
        texts, labels = zip(*comments)
        columns = {
            "comment_text": pa.array(texts, pa.string()),
            "labels": pa.array(labels, pa.int64()),
        }
        pq.write_table(pa.table(columns), self.folder / file_name)
        return {"add": {"path": file_name, "size": 100 * len(comments)}}

    def commit(self, version: int, *actions: dict) -> None:
        (self.folder / "_delta_log").mkdir(exist_ok=True)
        (self.folder / "_delta_log" / f"{version:020d}.json").write_text(
            "\n".join(map(json.dumps, actions))
        )


def shuffled(table: pa.Table) -> pa.Table:
    """Return the rows shuffled with a fixed seed."""
    return table.take(random.Random(0).sample(range(table.num_rows), table.num_rows))


def split_table(table: pa.Table, num_chunks: int) -> list[pa.Table]:
    """Split the table into at most `num_chunks` consecutive chunks."""
    chunk_size = math.ceil(table.num_rows / num_chunks)
    return [
        table.slice(start, chunk_size) for start in range(0, table.num_rows, chunk_size)
    ]


class FileStreamSource:
    """A file source that feeds a streaming job one Parquet file per micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        self.files = folder / "inbox"
        self.progress = folder / "progress"
        self.target = str(folder / "target")
        self.files.mkdir()
        self.stream = read_parquet_stream(spark, str(self.files), schema, batch_bytes=1)

    def run(self, job, *batches: pa.Table):
        """Write each batch as a source file, process all available input and return the job."""
        for batch in batches:
            file_number = len(list(self.files.iterdir())) + 1
            pq.write_table(batch, self.files / f"{file_number}.parquet")
            os.utime(self.files / f"{file_number}.parquet", (file_number, file_number))
        job.catch_up(self.stream, str(self.progress))
        return job

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash just before it, so the micro-batch is replayed."""
        commits_folder = self.progress / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_folder.iterdir() if path.name.isdigit()
        )
        for path in commits_folder.iterdir():
            if path.name.strip(".").split(".")[0] == str(last_batch_id):
                path.unlink()

    def run_with_restart(self, job_factory, batches: list[pa.Table]):
        """Process all but the last batch, simulate a crash before the commit, then resume with a new job instance."""
        self.run(job_factory(self.target), *batches[:-1])
        self.forget_last_commit()
        return self.run(job_factory(self.target), batches[-1])
