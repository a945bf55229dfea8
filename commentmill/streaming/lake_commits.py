"""Stream the lake's commits into a staging table."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from commentmill import schemas
from commentmill.functions.arrays import BRACE_FORMAT
from commentmill.functions.wordpiece import WordPiece
from commentmill.operators.commit_log import (
    FILE_KEY,
    LOG_ORDER,
    get_file_states,
    require_replayable,
)
from commentmill.operators.tokens import tokenize_as_text
from commentmill.runtime.sizing import (
    MAX_FILES,
    broadcast_if_small,
    collect_bounded,
    repartition_if_needed,
)
from commentmill.runtime.storage import checkpoint_df
from commentmill.sources.lake import Lake
from commentmill.sources.streams import read_commit_stream
from commentmill.streaming.job import StreamJob
from commentmill.streaming.tables import BatchTable, KeyedTable, build_range_filter

_ACTION_SCHEMA = (
    "table_name string, file_name string, commit_version bigint, line_no bigint"
)


class CommitStream(StreamJob):
    """Tokenizes the rows of added files and retracts the rows of removed files.

    ``files`` holds each file's latest add or remove action, and ``staging`` exposes a row only while the add that
    loaded it is still the latest. A removal therefore writes a single row and works even if the file was vacuumed.

    The source contains commit log lines. ``load_rows`` is called in each micro-batch and must return the rows of
    at least the given tables. With ``check_commits``, a commit that partitions a table or requires a newer reader
    version fails the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        target_folder: str,
        tokenizer: WordPiece,
        load_rows: Callable[[Collection[str]], DataFrame],
        check_commits: bool = False,
    ):
        staging_schema = f"{_ACTION_SCHEMA}, row_id bigint, {schemas.STAGED}"
        self.files = KeyedTable(
            spark, f"{target_folder}/files", _ACTION_SCHEMA, FILE_KEY, LOG_ORDER
        )
        self.staging = BatchTable(
            spark, f"{target_folder}/staging", staging_schema, self._from_deciding_adds
        )
        self._tokenizer = tokenizer
        self._lake_rows = load_rows
        self._check_commits = check_commits

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._check_commits:
            require_replayable(batch, is_whole=False)
        added_files = self.files.write(
            batch_id, self._newer_actions(batch, batch_id)
        ).filter(~col("deleted"))
        comments = repartition_if_needed(self._candidates(added_files)).join(
            broadcast_if_small(added_files), FILE_KEY
        )
        self.staging.write(
            batch_id, tokenize_as_text(comments, self._tokenizer, BRACE_FORMAT)
        )

    def _candidates(self, added_files: DataFrame) -> DataFrame:
        """Return a superset of the added files' rows. Filtering by file name prunes the scan to those files."""
        tables, files = (
            collect_bounded(
                added_files.select(*FILE_KEY), MAX_FILES, "files in a micro-batch"
            )
            .to_pydict()
            .values()
        )
        return self._lake_rows(set(tables)).filter(col("file_name").isin(set(files)))

    def _newer_actions(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return each file's latest action in the batch, unless the same or a newer action is already stored."""
        actions = get_file_states(batch).withColumn("deleted", ~col("live"))
        if batch_id == 0:
            return actions
        actions = checkpoint_df(actions).alias("action")
        version_filter = build_range_filter(
            actions, ["table_name"], "commit_version", open_ended=True
        )
        known_actions = self.files.look_up(batch_id, version_filter).alias("known")
        position, known_position = (
            struct(*(f"{side}.{name}" for name in LOG_ORDER))
            for side in ("action", "known")
        )
        same_file = [col(f"action.{name}") == col(f"known.{name}") for name in FILE_KEY]
        return actions.join(
            known_actions, [*same_file, known_position >= position], "left_anti"
        )

    def _from_deciding_adds(self, df: DataFrame) -> DataFrame:
        return df.join(
            broadcast_if_small(self.files.current()),
            [*FILE_KEY, *LOG_ORDER],
            "left_semi",
        )


def start_commit_stream(
    spark: SparkSession,
    lake_root: str,
    tokenizer: WordPiece,
    target_folder: str,
    checkpoint_location: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a ``CommitStream`` on the Delta tables under ``lake_root``. Fail if any log cannot be safely replayed."""
    require_replayable(Lake(spark, lake_root).log)

    def load_rows(tables: Collection[str]) -> DataFrame:
        return Lake(spark, lake_root, tables).rows

    job = CommitStream(spark, target_folder, tokenizer, load_rows, check_commits=True)
    return job.start(read_commit_stream(spark, lake_root), checkpoint_location, every)
