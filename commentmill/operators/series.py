"""Metric time series on an evaluation grid: selection, alignment, ratios and counter rates.

Window functions are partitioned by series and time block, and a sample is replicated into the next block if it
is still in range there. This avoids large partitions for busy instances and long histories. Internally, a
series' labels are packed into a single ``key`` column, which halves the cost of sorting and grouping by them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from commentmill.functions.grid import ceil_to, floor_to, to_micros
from commentmill.functions.scores import is_finite

OPTIONAL_LABELS = ["cpu", "cpu_mode", "mountpoint", "fstype"]
LABELS = ["instance", *OPTIONAL_LABELS]
SERIES_KEY = ["metric", *LABELS]
MAX_DELAY = timedelta(seconds=120)
# A rate is extrapolated to the window boundary if the gap is less than this many mean sample intervals.
_EXTRAPOLATION_LIMIT = 1.1
# Delimiter between the labels in a key. This byte never occurs in valid UTF-8.
_SEPARATOR = "string(X'FF')"


@dataclass(frozen=True)
class TimeGrid:
    """A grid with a tick at every multiple of ``step`` since the epoch. A reading stays valid for up to ``lookback``."""

    step: timedelta = timedelta(seconds=15)
    lookback: timedelta = timedelta(minutes=5)
    ticks_per_block: int = 240

    def __post_init__(self) -> None:
        if not timedelta(0) < self.step <= self.lookback:
            raise ValueError(
                "the step must be positive and no longer than the lookback"
            )

    @property
    def step_micros(self) -> int:
        """The interval between ticks in microseconds."""
        return to_micros(self.step)

    @property
    def block_micros(self) -> int:
        """The duration of a block in microseconds."""
        return self.step_micros * self.ticks_per_block

    def blocks(self, start: Column, end: Column) -> Column:
        """Explode a time range into one row per block it overlaps."""
        block_size = self.block_micros
        return explode(
            sequence(
                floor_to(start, block_size), floor_to(end, block_size), lit(block_size)
            )
        )

    def ticks(self, first_tick: Column, end: Column) -> Column:
        """Explode into one row per tick from ``first_tick`` through ``end``, limited to the row's ``block``."""
        block = col("block")
        first_tick = greatest(first_tick, block)
        end = least(end, block + (self.block_micros - 1))
        return explode(
            when(first_tick <= end, sequence(first_tick, end, lit(self.step_micros)))
        )


@dataclass(frozen=True)
class Selector:
    """A metric name with label matchers. Patterns must match the whole value; null labels count as empty strings."""

    metric: str
    equal: Mapping[str, str] = field(default_factory=dict)
    not_matching: Mapping[str, str] = field(default_factory=dict)

    def condition(self) -> Column:
        """Build the sample filter. The metric name and equality predicates are pushed down to the scan."""
        predicate = col("metric") == self.metric
        for label, value in self.equal.items():
            predicate &= (col(label) if value else _label_or_empty(label)) == value
        for label, pattern in self.not_matching.items():
            predicate &= ~_label_or_empty(label).rlike(rf"\A(?:{pattern})\z")
        return predicate


def _label_or_empty(label: str) -> Column:
    return coalesce(label, lit(""))


def is_on_time(max_delay: timedelta = MAX_DELAY) -> Column:
    """Check whether a sample arrived within ``max_delay``. Unlike a watermark, this does not depend on batching."""
    return unix_micros("received_at") - unix_micros("ts") <= to_micros(max_delay)


def usable_samples(samples: DataFrame) -> DataFrame:
    """Keep rows with a finite reading and fill null optional labels with empty strings."""
    return samples.filter(is_finite(col("reading"))).fillna("", OPTIONAL_LABELS)


def _to_keyed_samples(
    samples: DataFrame, labels: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Project usable samples to ``key``, ``at`` (epoch microseconds), ``reading`` and any extra columns."""
    key = expr(f"concat_ws({_SEPARATOR}, {', '.join(labels)})")
    return usable_samples(samples).select(
        key.alias("key"), unix_micros("ts").alias("at"), "reading", *extra_cols
    )


def _unpack_labels(labels: Sequence[str]) -> list[Column]:
    """Extract the label columns from the ``key`` built by ``_to_keyed_samples``."""
    return [
        expr(
            f"substring_index(substring_index(key, {_SEPARATOR}, {position}), {_SEPARATOR}, -1) AS {label}"
        )
        for position, label in enumerate(labels, start=1)
    ]


def _micros_to_timestamp(name: str, alias: str | None = None) -> Column:
    return timestamp_micros(name).alias(alias or name)


def _get_latest_per_group(keyed_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the latest sample per group, breaking timestamp ties by the highest reading."""
    return (
        keyed_df.groupBy(*group_cols)
        .agg(F.max(struct("at", "reading")).alias("last"))
        .select("*", "last.*")
        .drop("last")
    )


def get_latest_samples(samples: DataFrame) -> DataFrame:
    """Return the latest ``ts`` and its ``reading`` for each series, regardless of age."""
    return _get_latest_per_group(_to_keyed_samples(samples, SERIES_KEY), "key").select(
        *_unpack_labels(SERIES_KEY), _micros_to_timestamp("at", "ts"), "reading"
    )


def resample_to_grid(samples: DataFrame, grid: TimeGrid = TimeGrid()) -> DataFrame:
    """Return the latest ``sample_ts`` and its ``reading`` within the lookback for each series and ``tick``."""
    aligned_df = _align_to_grid(_to_keyed_samples(samples, SERIES_KEY), grid)
    return aligned_df.select(
        *_unpack_labels(SERIES_KEY),
        _micros_to_timestamp("tick"),
        _micros_to_timestamp("at", "sample_ts"),
        "reading",
    )


def _align_to_grid(keyed_df: DataFrame, grid: TimeGrid, *extra_keys: str) -> DataFrame:
    """Forward-fill to one row per series and tick. Series that differ only in ``extra_keys`` are co-partitioned."""
    first_tick = col("first_tick")
    expiry = col("at") + to_micros(grid.lookback)
    next_sample_tick = lead(first_tick).over(
        Window.partitionBy("block", "key", *extra_keys).orderBy(first_tick)
    )
    return (
        _get_latest_per_group(
            keyed_df,
            ceil_to(col("at"), grid.step_micros).alias("first_tick"),
            "key",
            *extra_keys,
        )
        .withColumn("block", grid.blocks(first_tick, expiry))
        .repartition("key", "block")
        .withColumn("valid_until", least(expiry, next_sample_tick - 1))
        .withColumn("tick", grid.ticks(first_tick, col("valid_until")))
    )


def compute_ratio_percent(
    samples: DataFrame,
    numerator: Selector,
    denominator: Selector,
    grid: TimeGrid = TimeGrid(),
) -> DataFrame:
    """Compute ``pct`` per label set and tick where both metrics have a reading. Null if the denominator is 0."""
    selected_df = samples.filter(numerator.condition() | denominator.condition())
    is_numerator = col("is_part")
    reading = col("reading")
    return (
        _align_to_grid(
            _to_keyed_samples(
                selected_df,
                LABELS,
                (col("metric") == numerator.metric).alias("is_part"),
            ),
            grid,
            "is_part",
        )
        .groupBy("key", "block", "tick")
        .agg(
            F.max(when(is_numerator, reading)).alias("part"),
            F.max(when(~is_numerator, reading)).alias("whole"),
        )
        .filter(col("part").isNotNull() & col("whole").isNotNull())
        .select(
            *_unpack_labels(LABELS),
            _micros_to_timestamp("tick"),
            (try_divide("part", "whole") * 100).alias("pct"),
        )
    )


def compute_counter_rates(
    counters: DataFrame, window: timedelta, grid: TimeGrid = TimeGrid()
) -> DataFrame:
    """Compute ``sample_count`` and the per-second ``rate`` for each series and tick.

    The window includes both boundaries and must contain at least two samples. A decrease in the reading is treated
    as a counter reset. The increase is extrapolated towards the window boundaries, but no further back than the
    time at which the counter would have been zero.
    """
    if window < grid.step:
        raise ValueError("the window must be at least one step long")

    def extrapolate_gap(gap_col: str) -> str:
        return f"if({gap_col} < {_EXTRAPOLATION_LIMIT}D * mean_gap, {gap_col}, mean_gap / 2)"

    time_since_zero = (
        "if(increase > 0 AND first_reading >= 0, span * first_reading / increase, NULL)"
    )
    return (
        _summarize_windows(counters, to_micros(window), grid)
        .filter("sample_count >= 2")
        .selectExpr(
            "*",
            "last_reading - first_reading + lost AS increase",
            "(last_at - first_at) / 1e6 AS span",
            "span / (sample_count - 1) AS mean_gap",
            f"least((first_at - tick + {to_micros(window)}) / 1e6, {time_since_zero}) AS head",
            "(tick - last_at) / 1e6 AS tail",
            f"increase * (span + {extrapolate_gap('head')} + {extrapolate_gap('tail')}) / span / {window.total_seconds()}D AS rate",
        )
        .select(
            *_unpack_labels(SERIES_KEY),
            _micros_to_timestamp("tick"),
            "sample_count",
            "rate",
        )
    )


def _summarize_windows(
    counters: DataFrame, window_micros: int, grid: TimeGrid
) -> DataFrame:
    """Return the window's first and last sample, sample count and reset correction (``lost``) per series and tick.

    A sample is kept only for windows where it is the first sample, the last sample or a counter reset. The sample
    count is derived from row numbers, so it includes the samples filtered out.
    """
    sample_time = col("at")
    reading = col("reading")
    first_tick = ceil_to(sample_time, grid.step_micros)
    expiry = sample_time + window_micros
    series_window = Window.partitionBy("block", "key").orderBy(sample_time)
    window_cols = {
        "sample_no": row_number().over(series_window).cast("bigint"),
        "previous_at": lag(sample_time).over(series_window),
        "previous_reading": lag(reading).over(series_window),
        "next_at": lead(sample_time).over(series_window),
    }
    is_first = f"(previous_at IS NULL OR previous_at < tick - {window_micros})"
    is_last = "(next_at IS NULL OR next_at > tick)"
    is_reset = f"(reading < previous_reading AND NOT {is_first})"
    return (
        _to_keyed_samples(counters, SERIES_KEY)
        .groupBy("key", sample_time)
        .agg(F.max(reading).alias("reading"))
        .withColumn("block", grid.blocks(first_tick, expiry))
        .withColumns(window_cols)
        .withColumn("tick", grid.ticks(first_tick, expiry))
        .filter(f"{is_first} OR {is_last} OR {is_reset}")
        .groupBy("key", "block", "tick")
        .agg(
            expr("max(sample_no) - min(sample_no) + 1 AS sample_count"),
            expr("min(at) AS first_at"),
            expr("max(at) AS last_at"),
            expr("min_by(reading, at) AS first_reading"),
            expr("max_by(reading, at) AS last_reading"),
            expr(f"sum(if({is_reset}, previous_reading, 0)) AS lost"),
        )
    )


def compute_cpu_utilization(
    idle_counters: DataFrame, window: timedelta, grid: TimeGrid = TimeGrid()
) -> DataFrame:
    """Compute ``cpu_count`` and ``busy_pct`` (not clamped) per instance and tick from idle-seconds counters."""
    return (
        compute_counter_rates(idle_counters, window, grid)
        .groupBy("instance", "tick")
        .agg(count("*").alias("cpu_count"), (100 - 100 * avg("rate")).alias("busy_pct"))
    )
