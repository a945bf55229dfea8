"""Alert rules that fire when a percentage, evaluated per series and tick, breaches a threshold for a set duration."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from string import Formatter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from commentmill.functions.arrays import collection_literal
from commentmill.functions.grid import floor_to, to_micros
from commentmill.functions.humanize import humanize
from commentmill.operators.series import (
    LABELS,
    OPTIONAL_LABELS,
    TimeGrid,
    Selector,
    compute_cpu_utilization,
    compute_ratio_percent,
)
from commentmill.runtime.storage import checkpoint_df

ALERT_KEY = ["alert", *LABELS]


@dataclass(frozen=True)
class GaugeRatio:
    """One gauge as a percentage of another with the same labels."""

    part: Selector
    whole: Selector

    def reads(self) -> Column:
        """Return the predicate that selects this signal's input samples."""
        return self.part.condition() | self.whole.condition()

    def reach(self, grid: TimeGrid) -> timedelta:
        """Return the lookback period during which a sample can affect this signal."""
        return grid.lookback

    def evaluate(self, samples_df: DataFrame, grid: TimeGrid) -> DataFrame:
        """Compute the ratio as ``pct`` for each label set and ``tick``."""
        return compute_ratio_percent(samples_df, self.part, self.whole, grid)


@dataclass(frozen=True)
class CpuUtilization:
    """An instance's percentage of non-idle CPU time over a sliding window."""

    idle: Selector
    window: timedelta

    def reads(self) -> Column:
        """Return the predicate that selects this signal's input samples."""
        return self.idle.condition()

    def reach(self, grid: TimeGrid) -> timedelta:
        """Return the lookback period during which a sample can affect this signal."""
        return self.window

    def evaluate(self, samples_df: DataFrame, grid: TimeGrid) -> DataFrame:
        """Compute the utilization as ``pct`` for each label set and ``tick``."""
        empty_labels = [lit("").alias(label) for label in OPTIONAL_LABELS]
        utilization_df = compute_cpu_utilization(
            samples_df.filter(self.reads()), self.window, grid
        )
        return utilization_df.select(
            "instance", *empty_labels, "tick", col("busy_pct").alias("pct")
        )


@dataclass(frozen=True, kw_only=True)
class AlertRule:
    """An alert that is pending while ``signal`` is strictly ``below`` or ``above`` a threshold and fires after ``hold``.

    ``description`` may contain ``{value}`` and label placeholders such as ``{instance}``.
    """

    name: str
    signal: GaugeRatio | CpuUtilization
    below: float | None = None
    above: float | None = None
    hold: timedelta
    severity: str = "warning"
    summary: str
    description: str

    def __post_init__(self) -> None:
        if (self.below is None) == (self.above is None):
            raise ValueError(f"rule {self.name} needs exactly one of below and above")

    def is_breached(self) -> Column:
        """Return whether ``pct`` breaches the threshold."""
        return (
            col("pct") < self.below if self.above is None else col("pct") > self.above
        )

    def message(self) -> Column:
        """Render the description template with each row's labels and value."""
        parts = []
        for text, placeholder, _, _ in Formatter().parse(self.description):
            parts.append(lit(text))
            if placeholder:
                parts.append(
                    humanize(col("pct")) if placeholder == "value" else col(placeholder)
                )
        return concat(*parts)


# Node metric selectors and the standard alert rules that use them.
MEMORY_AVAILABLE = Selector("node_memory_MemAvailable_bytes")
MEMORY_TOTAL = Selector("node_memory_MemTotal_bytes")
DISK_AVAILABLE = Selector("node_filesystem_avail_bytes")
DISK_SIZE = Selector("node_filesystem_size_bytes")
CPU_SECONDS = Selector("node_cpu_seconds_total")
IDLE_SECONDS = Selector(CPU_SECONDS.metric, equal={"cpu_mode": "idle"})
REAL_DISK_AVAILABLE = Selector(
    DISK_AVAILABLE.metric, not_matching={"fstype": "tmpfs|overlay"}
)
REAL_DISK_SIZE = Selector(DISK_SIZE.metric, not_matching={"fstype": "tmpfs|overlay"})
RATE_WINDOW = timedelta(minutes=2)

LOW_MEMORY = AlertRule(
    name="NodeOutOfMemory",
    signal=GaugeRatio(MEMORY_AVAILABLE, MEMORY_TOTAL),
    below=5,
    hold=timedelta(minutes=1),
    summary="Node out of memory",
    description="Node memory has reached {value}%",
)
HIGH_CPU = AlertRule(
    name="HighCPULoad",
    signal=CpuUtilization(IDLE_SECONDS, RATE_WINDOW),
    above=50,
    hold=timedelta(minutes=2),
    summary="High CPU usage",
    description="CPU usage on {instance} has exceeded 50% (current: {value}%)",
)
LOW_DISK = AlertRule(
    name="DiskSpaceLow",
    signal=GaugeRatio(REAL_DISK_AVAILABLE, REAL_DISK_SIZE),
    below=10,
    hold=timedelta(minutes=2),
    summary="Low disk space",
    description="Disk space on {instance} has dropped below 10% (available: {value}%)",
)
STANDARD_RULES = (LOW_MEMORY, HIGH_CPU, LOW_DISK)


def evaluate_rules(
    samples_df: DataFrame, rules: Sequence[AlertRule], grid: TimeGrid = TimeGrid()
) -> DataFrame:
    """Return one row per alert, label set and active tick, with ``pct``, ``active_since`` and ``alert_state``."""
    return with_alert_state(
        with_active_since(find_breaches(samples_df, rules, grid), ALERT_KEY, grid),
        rules,
    )


def find_breaches(
    samples_df: DataFrame, rules: Sequence[AlertRule], grid: TimeGrid = TimeGrid()
) -> DataFrame:
    """Return ``alert``, labels, ``tick`` and ``pct`` for every threshold breach."""
    breach_dfs = (
        rule.signal.evaluate(samples_df, grid)
        .filter(rule.is_breached())
        .select(lit(rule.name).alias("alert"), "*")
        for rule in rules
    )
    return reduce(DataFrame.unionByName, breach_dfs)


def with_active_since(
    ticks_df: DataFrame, group_cols: Sequence[str], grid: TimeGrid = TimeGrid()
) -> DataFrame:
    """Set ``active_since`` to the start of each row's run of consecutive ticks (gaps and islands).

    Runs are detected per time block, and one row per block carries the start of its open run into the next block.
    An existing ``active_since`` is forward-filled through the rest of its run, which lets a stream continue that run.
    """
    step_micros = grid.step_micros
    block_micros = grid.block_micros
    tick_micros = unix_micros("tick")
    block = col("block")
    run_start = col("since")
    existing_start = (
        unix_micros("active_since") if "active_since" in ticks_df.columns else lit(None)
    )

    block_window = Window.partitionBy(*group_cols, block).orderBy("tick")
    is_run_start = ~unix_micros(lag("tick").over(block_window)).eqNullSafe(
        tick_micros - step_micros
    )
    block_runs_df = checkpoint_df(
        ticks_df.withColumn("block", floor_to(tick_micros, block_micros))
        .withColumn("since", when(is_run_start, coalesce(existing_start, tick_micros)))
        .withColumn("since", last(run_start, ignorenulls=True).over(block_window))
    )

    cross_block_window = Window.partitionBy(*group_cols).orderBy(block)
    starts_in_block = (run_start != block) | ~lag(block).over(
        cross_block_window
    ).eqNullSafe(block - block_micros)
    carryover_df = (
        block_runs_df.filter(tick_micros == block + (block_micros - step_micros))
        .withColumn("since", when(starts_in_block, run_start))
        .select(
            *group_cols,
            last(run_start, ignorenulls=True).over(cross_block_window).alias("carried"),
            block,
        )
        .withColumn("block", block + block_micros)
    )
    active_since = timestamp_micros(
        coalesce(when(run_start == block, col("carried")), run_start)
    )
    joined_df = block_runs_df.join(
        carryover_df, [*group_cols, "block"], "left"
    ).withColumn("active_since", active_since)
    return joined_df.drop("block", "since", "carried")


def with_alert_state(active_df: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Add ``alert_state``: ``firing`` once a run has lasted its rule's ``hold``, ``pending`` until then."""
    hold_micros = collection_literal(
        {rule.name: to_micros(rule.hold) for rule in rules}, "map<string, bigint>"
    )[col("alert")]
    is_firing = unix_micros("tick") - unix_micros("active_since") >= hold_micros
    return active_df.withColumn(
        "alert_state", when(is_firing, "firing").otherwise("pending")
    )


def with_annotations(alerts_df: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Add each rule's ``severity``, ``summary`` and rendered ``description``."""

    def build_annotations(rule: AlertRule) -> Column:
        fields = {
            "severity": lit(rule.severity),
            "summary": lit(rule.summary),
            "description": rule.message(),
        }
        return when(
            col("alert") == rule.name,
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    return alerts_df.withColumn(
        "texts", coalesce(*map(build_annotations, rules))
    ).select(*alerts_df.columns, "texts.*")


def summarize_episodes(
    alerts_df: DataFrame, rules: Sequence[AlertRule], grid: TimeGrid = TimeGrid()
) -> DataFrame:
    """Return one row per alert episode: ``ticks``, ``fired_at`` (null if never fired), ``ended_at`` and ``worst_pct``."""
    has_upper_threshold = col("alert").isin(
        [rule.name for rule in rules if rule.above is not None]
    )
    return alerts_df.groupBy(*ALERT_KEY, "active_since").agg(
        count("*").alias("ticks"),
        F.min(when(col("alert_state") == "firing", col("tick"))).alias("fired_at"),
        _end_of_run(grid).alias("ended_at"),
        when(has_upper_threshold, F.max("pct"))
        .otherwise(F.min("pct"))
        .alias("worst_pct"),
    )


def build_notifications(
    alerts_df: DataFrame, rules: Sequence[AlertRule], grid: TimeGrid = TimeGrid()
) -> DataFrame:
    """Build two notifications for each episode that fires, with ``status`` ``firing`` and ``resolved``.

    ``due_at`` is the first firing tick or the tick after the last, respectively. ``pct`` is the episode's latest
    value as of that time.
    """

    def build_message(status: str, due_at: Column, pct: Column) -> Column:
        return struct(
            lit(status).alias("status"), due_at.alias("due_at"), pct.alias("pct")
        )

    messages = array(
        build_message("firing", F.min("tick"), min_by("pct", "tick")),
        build_message("resolved", _end_of_run(grid), max_by("pct", "tick")),
    )
    episodes_df = (
        alerts_df.filter(col("alert_state") == "firing")
        .groupBy(*ALERT_KEY, "active_since")
        .agg(messages.alias("pair"))
    )
    return with_annotations(
        episodes_df.select(*ALERT_KEY, "active_since", inline("pair")), rules
    )


def _end_of_run(grid: TimeGrid) -> Column:
    return timestamp_micros(unix_micros(F.max("tick")) + grid.step_micros)
