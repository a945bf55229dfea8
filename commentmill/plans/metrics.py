"""Queries and alerts on the host metrics in ``metric_samples``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from commentmill import schemas
from commentmill.functions.humanize import humanize
from commentmill.operators import alerts, series
from commentmill.operators.alerts import STANDARD_RULES, AlertRule
from commentmill.operators.profiling import estimate_percentiles
from commentmill.operators.series import SERIES_KEY
from commentmill.runtime.storage import new_temp_path
from commentmill.sources.streams import replay_in_order
from commentmill.sources.tables import read_table, table_path
from commentmill.streaming.alerts import AlertStream
from commentmill.streaming.gauges import GaugeSummaryStream
from commentmill.streaming.job import StreamJob

_CPU_LABELS = ["cpu", "cpu_mode"]


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def _replay_arrivals(
    job: StreamJob, spark: SparkSession, data_dir: str, batch_bytes: int | None
) -> None:
    source_path = table_path(data_dir, "metric_samples")
    checkpoint_path = new_temp_path(spark, "progress")
    for sample_stream in replay_in_order(
        spark, source_path, schemas.METRIC_SAMPLE, "received_at", batch_bytes
    ):
        job.catch_up(sample_stream, checkpoint_path)


def _build_alert_rows(samples: DataFrame, rule: AlertRule, *labels: str) -> DataFrame:
    annotated = alerts.with_annotations(alerts.evaluate_rules(samples, [rule]), [rule])
    return annotated.select(
        "instance",
        *labels,
        "tick",
        "pct",
        "active_since",
        "alert_state",
        "alert",
        "severity",
        "summary",
        "description"
    )


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid samples matching two selectors: idle CPU seconds and free space on physical disks.

    Every alert rule starts from a selector. Patterns must match the entire label value, and null labels are treated
    as empty strings.
    """
    get_valid_samples = series.usable_samples
    idle_cpu_samples, disk_samples = (
        get_valid_samples(
            _read_samples(spark, data_dir).filter(selector.condition())
        ).withColumn("selector", lit(name))
        for name, selector in (
            ("idle_cpu", alerts.IDLE_SECONDS),
            ("real_disks", alerts.REAL_DISK_AVAILABLE),
        )
    )
    return idle_cpu_samples.union(disk_samples).select(
        "selector", *SERIES_KEY, "ts", "reading"
    )


def sample_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to 15-second ticks, forward-filling the latest reading for up to five minutes.

    Scrapes are irregular, so series must be aligned to a common time grid before they can be compared. Ticks with
    no sample in the lookback window produce no row.
    """
    return series.resample_to_grid(_read_samples(spark, data_dir))


def series_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of free memory and disk space at each tick.

    The available and total series are matched on their labels. Unmatched series are dropped, and a total of 0
    yields null.
    """
    samples = _read_samples(spark, data_dir)
    memory = series.compute_ratio_percent(
        samples, alerts.MEMORY_AVAILABLE, alerts.MEMORY_TOTAL
    )
    disk = series.compute_ratio_percent(
        samples, alerts.DISK_AVAILABLE, alerts.DISK_SIZE
    )
    ratios = memory.select(lit("memory").alias("resource"), "*").union(
        disk.select(lit("disk"), "*")
    )
    return ratios.drop(*_CPU_LABELS).withColumnRenamed("pct", "free_pct")


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each CPU counter's per-second rate over a two-minute sliding window, adjusted for counter resets.

    A window needs at least two samples. The increase is extrapolated to the window boundaries when the gap is
    consistent with the normal scrape interval.
    """
    counters = _read_samples(spark, data_dir).filter(alerts.CPU_SECONDS.condition())
    return series.compute_counter_rates(counters, alerts.RATE_WINDOW).drop(
        "metric", "mountpoint", "fstype"
    )


def cpu_busy_by_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU utilization per instance at each tick.

    Utilization is 100 minus the mean idle percentage of the instance's CPUs over the last two minutes.
    """
    return series.compute_cpu_utilization(
        _read_samples(spark, data_dir).filter(alerts.IDLE_SECONDS.condition()),
        alerts.RATE_WINDOW,
    )


def cpu_busy_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and peak CPU utilization per instance.

    The 50th, 95th and 99th percentiles show whether the alert threshold suits an instance.
    """
    percentiles = estimate_percentiles(
        cpu_busy_by_instance(spark, data_dir),
        ["instance"],
        col("busy_pct"),
        [50, 95, 99],
    )
    return percentiles.withColumnsRenamed(
        {"row_count": "ticks", "estimate": "busy_estimate"}
    )


def latest_readings_humanized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per series, along with the human-readable form used in alert messages.

    The formatted value has four significant digits and an SI prefix. An old ``ts`` indicates a stale series.
    """
    return series.get_latest_samples(_read_samples(spark, data_dir)).withColumn(
        "shown", humanize(col("reading"))
    )


def alert_low_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks where an instance has under 5% of its memory available. The alert fires after one minute.

    Until then it is pending, to avoid paging on brief spikes. Any tick that misses the condition resets the timer.
    """
    return _build_alert_rows(_read_samples(spark, data_dir), alerts.LOW_MEMORY)


def alert_high_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks where an instance's CPU utilization exceeds 50%. The alert fires after two minutes.

    Utilization is itself a two-minute mean, adjusted for counter resets. A tick with no value resolves the alert,
    as does one below the threshold.
    """
    return _build_alert_rows(_read_samples(spark, data_dir), alerts.HIGH_CPU)


def alert_low_disk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks where a disk-backed file system has under 10% free. The alert fires after two minutes.

    Each mount point has its own alert. ``tmpfs`` and ``overlay`` are excluded because they are virtual file systems.
    """
    return _build_alert_rows(
        _read_samples(spark, data_dir), alerts.LOW_DISK, "mountpoint", "fstype"
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each contiguous alert episode: its start time, firing time (if any) and end time.

    Many short episodes that never fire indicate a threshold that is too close to the normal load.
    """
    active_alerts = alerts.evaluate_rules(
        _read_samples(spark, data_dir), STANDARD_RULES
    )
    return alerts.summarize_episodes(active_alerts, STANDARD_RULES).drop(*_CPU_LABELS)


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build on-call notifications: one when an alert fires and one when it resolves.

    Each includes the rule's severity and annotations, rendered with the value at that time. Alerts that stay
    pending produce no notifications.
    """
    active_alerts = alerts.evaluate_rules(
        _read_samples(spark, data_dir), STANDARD_RULES
    )
    return alerts.build_notifications(active_alerts, STANDARD_RULES).drop(*_CPU_LABELS)


def stream_alert_rules(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Evaluate the three alert rules on a stream, dropping samples that arrive more than two minutes late.

    Each row is written once, after its tick is finalized, and matches the result of batch evaluation on the same
    samples.
    """
    job = AlertStream(spark, new_temp_path(spark, "alerts"), STANDARD_RULES)
    _replay_arrivals(job, spark, data_dir, batch_bytes)
    job.finish()
    return job.alerts.read().drop(*_CPU_LABELS)


def stream_free_space_windows(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the samples and return the stored per-minute summaries of available memory and disk space.

    Produces one row per series and minute, for dashboards. Samples more than two minutes late are dropped.
    """
    job = GaugeSummaryStream(spark, new_temp_path(spark, "free-space"))
    _replay_arrivals(job, spark, data_dir, batch_bytes)
    return job.summaries().drop(*_CPU_LABELS)
