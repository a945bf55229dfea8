"""Shared helpers for the corpus operators: Arrow UDFs over text, checkpointing, and document id handling."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from commentmill.runtime import storage
from commentmill.runtime.session import use_small_batches as use_small_batches
from commentmill.runtime.sizing import (
    SLICE_BYTES,
    broadcast_if_small,
    compute_slice_bounds,
)

_SAMPLING_BUCKETS = 1 << 40

Built = TypeVar("Built")
MeasureFn = Callable[[pa.Array], Sequence]


def text_column(name: str = "text") -> Column:
    """Cast a column to a string aliased ``text``, replacing invalid UTF-8 so that Python can decode it."""
    return make_valid_utf8(col(name).cast("string")).alias("text")


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into slices by the byte size of their ``text`` column."""
    for batch in batches:
        for bounds in compute_slice_bounds(batch["text"], slice_bytes):
            yield batch[bounds]


def measure_column(measure_fn: MeasureFn, schema: str) -> Column:
    """Compute a struct from each row's text. ``measure_fn`` maps a slice of texts to one sequence per schema field."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def measure_slice(texts: pa.Array) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(measure_fn(texts), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    def measure_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [measure_slice(texts[bounds]) for bounds in compute_slice_bounds(texts)]
        )

    # Mark as nondeterministic so Spark does not duplicate the UDF call in every filter on its result.
    return arrow_udf(measure_texts, struct_type).asNondeterministic()(text_column())


def describe_texts(
    docs: DataFrame,
    measure_fn: MeasureFn,
    schema: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Select the ``keep`` columns and the fields computed by ``measure_column`` for each row."""
    return docs.select(
        *keep, measure_column(measure_fn, schema).alias("measured")
    ).select(*keep, "measured.*")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast ``args`` (plain data of bounded size) and return a getter that caches ``factory(*args)`` per worker."""
    broadcast = spark.sparkContext.broadcast({"parts": args})

    def get_or_create() -> Built:
        # Workers reuse the broadcast value across tasks, so it can serve as a cache.
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["parts"])
        return broadcast.value["built"]

    return get_or_create


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared checkpoint folder, so that it survives executor loss.

    Aggregates are also checkpointed before being joined back. Spark then knows their size and can either broadcast
    them or split skewed join keys, which it cannot do directly above an aggregation.
    """
    return storage.materialize_to_parquet(
        df, storage.new_temp_path(df.sparkSession, "corpus")
    )


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in the materialized ``ids`` table.

    Texts are shuffled only if ``ids`` is too large to broadcast.
    """
    return _filter_by_id(docs, ids, "semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``, the complement of ``semi_join_ids``."""
    return _filter_by_id(docs, ids, "anti")


def _filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    lookup_ids = broadcast_if_small(ids.select(col("doc_id").alias("listed_id")))
    return docs.join(
        lookup_ids, docs["doc_id"].eqNullSafe(lookup_ids["listed_id"]), how
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose results reference documents by id.

    Rows with a null id are dropped because they cannot be referenced. Among duplicates, the row whose text sorts last
    is kept. The check for duplicates reads only the id column.
    """
    docs = docs.where(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    rows = docs.select("doc_id", struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row")))
    return rows.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def is_sampled(fraction: Column | float, *key_cols: str) -> Column:
    """Return a hash-based predicate that samples about ``fraction`` of the keys and is stable across task retries."""
    return pmod(xxhash64(*key_cols), lit(_SAMPLING_BUCKETS)) < fraction * float(
        _SAMPLING_BUCKETS
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given ``lengths``, returned as an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values)
    )
