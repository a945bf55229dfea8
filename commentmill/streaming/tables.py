"""Idempotent Parquet sinks for ``foreachBatch``.

Each micro-batch writes its own folder, so write cost scales with the batch rather than the table, and folders are
merged on read. Every sixteen folders that span the same number of batches are compacted into one. The last batch id
alone determines which folders are active; the others are never read again and may be expired.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from commentmill import schemas
from commentmill.operators.changes import get_latest_per_key
from commentmill.runtime import storage
from commentmill.runtime.sizing import collect_bounded, create_local_df

COMPACTION_FAN_IN = 16
MAX_RANGES = 1_000_000
_TERMS_PER_FILTER = 64


class BatchTable:
    """A table written one micro-batch at a time, with consecutive batch ids starting at 0.

    ``combine`` reduces the union of several batches and must give the same result whether applied to all at once
    or in groups. Each batch must already be reduced when written. Without ``combine``, the table is a plain union.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        merge_width: int = COMPACTION_FAN_IN,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._columns = schemas.column_names(schema)
        self._combine = combine
        self._merge_width = merge_width
        self._known_batches: int | None = None

    def batch_count(self) -> int:
        """Return the number of stored batches. The folder is listed once; later calls only check for the next batch."""
        if self._known_batches is None:
            markers = storage.glob(self.spark, self.path, "batches-*/_SUCCESS")
            self._known_batches = max(
                (int(marker.split("/")[0].split("-")[2]) + 1 for marker in markers),
                default=0,
            )
        while self._is_stored(_single_batch_range(self._known_batches)):
            self._known_batches += 1
        return self._known_batches

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it already exists, and return its stored rows."""
        self._merge_before(batch_id)
        if not self._is_stored(_single_batch_range(batch_id)):
            self._store(_single_batch_range(batch_id), df)
        return self.batch(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch."""
        return self._scan([_single_batch_range(batch_id)])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot before the given batch."""
        return self._scan(self._spans(before))

    def look_up(self, before: int, condition: Column) -> DataFrame:
        """Return matching rows written before a batch, without combining them. Predicate pushdown skips older data."""
        return self._files(self._spans(before)).filter(condition)

    def _spans(self, before: int | None) -> list[range]:
        last_batch_id = (self.batch_count() if before is None else before) - 1
        if last_batch_id < 0:
            return []
        spans = [_single_batch_range(last_batch_id)]
        size = 1
        while end := spans[-1].start:
            while end % (size * self._merge_width) == 0:
                size *= self._merge_width
            spans.append(range(end - size, end))
        return spans

    def _merge_before(self, batch_id: int) -> None:
        """Compact batches that the stream has committed. Each row is rewritten once per power of the merge width."""
        size = 1
        while batch_id and batch_id % (size * self._merge_width) == 0:
            merged_span = range(batch_id - size * self._merge_width, batch_id)
            if not self._is_stored(merged_span):
                df = self._scan(
                    [range(start, start + size) for start in merged_span[::size]]
                )
                self._store(merged_span, df)
            size *= self._merge_width

    def _folder(self, span: range) -> str:
        return f"{self.path}/batches-{span[0]:08d}-{span[-1]:08d}"

    def _is_stored(self, span: range) -> bool:
        return storage.exists(self.spark, f"{self._folder(span)}/_SUCCESS")

    def _files(self, spans: Sequence[range]) -> DataFrame:
        if not spans:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(storage.escape_glob(self._folder(span)) for span in spans)
        )

    def _scan(self, spans: Sequence[range]) -> DataFrame:
        df = self._files(spans)
        return (
            self._combine(df).select(*self._columns)
            if self._combine and len(spans) > 1
            else df
        )

    def _store(self, span: range, df: DataFrame) -> None:
        df = df.select(*self._columns)
        schemas.validate_schema(df, self.schema)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._folder(span), "overwrite")


def _single_batch_range(batch_id: int) -> range:
    return range(batch_id, batch_id + 1)


def build_range_filter(
    df: DataFrame,
    group_columns: Sequence[str],
    range_column: str,
    open_ended: bool = False,
) -> Column:
    """Build a ``look_up`` predicate covering at least the min-max range of ``range_column`` for each group in ``df``.

    With ``open_ended``, there is no upper bound. Ranges with similar lower bounds share a term, so the predicate
    stays small regardless of the number of ranges.
    """
    bounds_df = df.groupBy(*group_columns).agg(
        F.min(range_column).alias("low"), F.max(range_column).alias("high")
    )
    ranges = collect_bounded(bounds_df, MAX_RANGES, "ranges in a micro-batch").sort_by(
        "low"
    )
    ranges_per_term = max(math.ceil(len(ranges) / _TERMS_PER_FILTER), 1)

    def build_term(chunk: dict[str, list]) -> Column:
        low, high = min(chunk["low"]), max(chunk["high"])
        in_range = (
            col(range_column) >= low
            if open_ended
            else col(range_column).between(low, high)
        )
        return reduce(
            and_, (col(name).isin(set(chunk[name])) for name in group_columns), in_range
        )

    terms = (
        build_term(ranges.slice(offset, ranges_per_term).to_pydict())
        for offset in range(0, len(ranges), ranges_per_term)
    )
    return reduce(or_, terms, lit(False))


class KeyedTable(BatchTable):
    """Applies upserts and deletes by key, keeping the latest change by ``order_by`` regardless of arrival order.

    Rows have a boolean ``deleted`` column. Deletes are kept as tombstones so that older changes cannot undo them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order_by: Sequence[str],
    ):
        super().__init__(
            spark,
            path,
            f"{schema}, deleted boolean",
            lambda df: get_latest_per_key(df, key, order_by),
        )
        self._key = key
        self._recency = order_by

    def current(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self.read().filter(~col("deleted")).drop("deleted")

    def publish_as(self, view: str) -> None:
        """Create or replace a catalog view over the current snapshot so that SQL queries can read it by name."""
        locations = (
            storage.escape_glob(storage.qualify_path(self.spark, self._folder(span)))
            for span in self._spans(None)
        )
        scans = [
            f"SELECT * FROM parquet.`{location.replace('`', '``')}`"
            for location in locations
        ]
        changes_sql = (
            " UNION ALL ".join(scans)
            or f"SELECT inline(from_json('[]', 'array<struct<{self.schema}>>'))"
        )
        columns = ", ".join(
            f"newest.{name} AS {name}" for name in self._columns if name != "deleted"
        )
        latest_expr = f"max_by(struct({', '.join(self._columns)}), struct({', '.join(self._recency)}))"
        latest_sql = f"SELECT {latest_expr} AS newest FROM ({changes_sql}) GROUP BY {', '.join(self._key)}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM ({latest_sql}) WHERE NOT newest.deleted"
        )


class DeduplicatedTable(BatchTable):
    """An append-only table that deduplicates by key, no matter how late a duplicate arrives.

    No watermark can bound that delay, so the stored keys serve as the state and executors hold none. ``key`` is
    ordered from coarse to fine, such as partition and offset. For each value of the leading columns, a batch looks
    up only its own range of the last column, which lets Parquet skip older data. If the last column is unordered,
    ``range_column`` names an increasing column to use instead; duplicates must have the same value in it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        range_column: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._rising = range_column or key[-1]

    def append(
        self,
        batch_id: int,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Write one row per new key and return the written rows. Rows with the same key must be exact duplicates.

        ``transform`` is applied only to new rows, to avoid expensive work on duplicates.
        """
        new_df = df.distinct()
        if batch_id > 0:
            new_df = storage.checkpoint_df(new_df)
            existing_df = self.look_up(
                batch_id, build_range_filter(new_df, self.key[:-1], self._rising)
            )
            new_df = new_df.join(existing_df.select(*self.key), self.key, "left_anti")
        return self.write(batch_id, transform(new_df))
