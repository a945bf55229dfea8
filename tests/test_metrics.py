"""Tests for time series operators and alert rules, using synthetic metric samples."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from commentmill import schemas
from commentmill.operators import alerts, series
from commentmill.operators.series import TimeGrid, Selector
from commentmill.plans import metrics, metrics_sql
from commentmill.runtime.sizing import create_local_df
from tests.support import Dataset, assert_rows, get_physical_plan

START = datetime(2025, 1, 1, tzinfo=UTC)


def at(seconds):
    return START + timedelta(seconds=seconds)


def sample(selector, seconds, reading, instance="m", cpu=None, mode=None, fstype=None):
    return (
        instance,
        selector.metric,
        cpu,
        mode,
        None,
        fstype,
        at(seconds),
        reading,
        at(seconds),
    )


def samples(spark, rows):
    return create_local_df(spark, rows, schemas.METRIC_SAMPLE)


def test_resample_forward_fills_for_five_minutes_inclusive(spark):
    readings = [
        (0, 1.0),
        (0, 2.0),
        (5, float("nan")),
        (6, None),
        (7, float("inf")),
        (601, 3.0),
    ]
    resampled_df = series.resample_to_grid(
        samples(spark, [sample(alerts.MEMORY_TOTAL, *pair) for pair in readings])
    )
    expected = [(at(tick), 2.0) for tick in range(0, 301, 15)] + [
        (at(tick), 3.0) for tick in range(615, 901, 15)
    ]
    assert_rows(resampled_df.select("tick", "reading"), expected)


def test_label_matchers_require_full_match_and_treat_null_as_empty(spark):
    def get_matching_fstypes(selector):
        return {row.fstype for row in df.where(selector.condition()).collect()}

    expected_fstypes = {"devtmpfs", "TMPFS", "overlay\n", None}
    df = samples(
        spark,
        [
            sample(alerts.DISK_SIZE, 0, 1.0, fstype=name)
            for name in {"tmpfs", *expected_fstypes}
        ],
    )
    assert get_matching_fstypes(alerts.REAL_DISK_SIZE) == expected_fstypes
    assert get_matching_fstypes(
        Selector(alerts.DISK_SIZE.metric, equal={"fstype": ""})
    ) == {None}


def test_labels_round_trip_without_series_key_collisions(spark):
    labels = [
        ("", "", "a"),
        ("", "a", ""),
        ("a", "", ""),
        ("ÿ\0", ",", "😀"),
        ("ÿ", "\0,", "😀"),
    ]
    rows = [
        sample(alerts.CPU_SECONDS, 0, float(index), *label_values)
        for index, label_values in enumerate(labels)
    ]
    latest_df = series.get_latest_samples(samples(spark, rows)).select(
        "instance", "cpu", "cpu_mode", "reading"
    )
    assert_rows(
        latest_df,
        [(*label_values, float(index)) for index, label_values in enumerate(labels)],
    )


def test_selector_predicates_are_pushed_down(spark, small_data):
    df = spark.read.parquet(f"{small_data.path}/metric_samples.parquet").where(
        alerts.CPU_SECONDS.condition()
    )
    assert "EqualTo(metric,node_cpu_seconds_total)" in get_physical_plan(df)


def test_rate_is_unaffected_by_counter_reset(spark):
    readings = {
        second: 1000 + second / 2 if second <= 60 else (second - 60) / 2
        for second in range(0, 241, 10)
    }
    counter_rows = [sample(alerts.CPU_SECONDS, *pair) for pair in readings.items()]
    rates = series.compute_counter_rates(
        samples(spark, counter_rows), alerts.RATE_WINDOW
    )
    full_windows = rates.where(rates.tick.between(at(120), at(240)))
    assert_rows(
        full_windows.select("tick", "rate"),
        [(at(tick), 0.5) for tick in range(120, 241, 15)],
    )


def test_rate_is_zero_for_constant_counter_and_absent_for_single_sample(spark):
    counter_df = samples(
        spark, [sample(alerts.CPU_SECONDS, second, 7.0) for second in (0, 120, 1000)]
    )
    assert_rows(
        series.compute_counter_rates(counter_df, alerts.RATE_WINDOW).select(
            "tick", "rate"
        ),
        [(at(120), 0.0)],
    )


def test_alert_transitions_from_pending_to_firing_and_resets_on_non_breaching_tick(
    spark,
):
    memory_readings = (
        [(4, 100)] * 4 + [(5, 100)] + [(0.5, 100)] * 5 + [(1, 0), (1, 100), (50, 100)]
    )
    rows = [
        sample(gauge, 15 * step, float(reading))
        for step, pair in enumerate(memory_readings)
        for gauge, reading in zip((alerts.MEMORY_AVAILABLE, alerts.MEMORY_TOTAL), pair)
    ]
    active_df = alerts.evaluate_rules(samples(spark, rows), alerts.STANDARD_RULES)
    assert_rows(
        alerts.summarize_episodes(active_df, alerts.STANDARD_RULES).drop(
            *alerts.ALERT_KEY
        ),
        [
            (at(0), 4, None, at(60), 4.0),
            (at(75), 5, at(135), at(150), 0.5),
            (at(165), 1, None, at(180), 1.0),
        ],
    )
    firing_df = alerts.with_annotations(
        active_df.where("alert_state = 'firing'"), alerts.STANDARD_RULES
    )
    assert_rows(firing_df.select("description"), [("Node memory has reached 500m%",)])
    notifications = alerts.build_notifications(active_df, alerts.STANDARD_RULES).select(
        "status", "due_at", "summary"
    )
    assert_rows(
        notifications,
        [
            ("firing", at(135), "Node out of memory"),
            ("resolved", at(150), "Node out of memory"),
        ],
    )


def test_cpu_percentiles_are_observed_values_within_rank_error(spark, data):
    usage = data.sql(metrics_sql.CPU_BUSY_BY_INSTANCE).to_pandas()
    estimates = metrics.cpu_busy_percentiles(spark, data.path).collect()
    assert len(estimates) == 3 * usage.instance.nunique()
    for instance, percentile, tick_count, estimate in estimates:
        diffs = (usage.busy_pct[usage.instance == instance] - estimate).round(9)
        assert (tick_count, diffs.abs().min()) == (len(diffs), 0)
        assert (
            100 * (diffs < 0).mean() - 0.1
            <= percentile
            <= 100 * (diffs <= 0).mean() + 0.1
        )


def test_alert_rule_requires_exactly_one_threshold():
    with pytest.raises(ValueError, match="exactly one"):
        alerts.AlertRule(
            name="x",
            signal=alerts.LOW_DISK.signal,
            hold=timedelta(0),
            summary="",
            description="",
        )


@pytest.fixture(scope="module")
def erratic(spark, tmp_path_factory):
    """Build three hours of irregular samples with gaps, counter resets, duplicates and breaches spanning many time blocks."""
    rng, rows = random.Random(0), []
    for instance in ("a", "b"):
        elapsed, idle_seconds, is_low = 0.0, 0.0, True
        while elapsed < 10_800:
            interval = rng.choices(
                [0, 5, 15, rng.uniform(1, 40), 400], [2, 20, 10, 20, 0.5]
            )[0]
            elapsed = elapsed + interval
            is_low = is_low ^ (rng.random() < 0.01)
            idle_seconds = (
                rng.random()
                if rng.random() < 0.03
                else idle_seconds + interval * (0.21 if is_low else 0.83)
            )
            rows += [
                sample(
                    alerts.MEMORY_AVAILABLE,
                    elapsed,
                    rng.uniform(1, 4) if is_low else 50.0,
                    instance,
                ),
                sample(alerts.MEMORY_TOTAL, elapsed // 15 * 15, 100.0, instance),
                sample(
                    alerts.CPU_SECONDS, elapsed, idle_seconds, instance, "0", "idle"
                ),
                sample(
                    alerts.CPU_SECONDS,
                    elapsed // 5 * 5,
                    idle_seconds,
                    instance,
                    None,
                    "idle",
                ),
            ]
    folder = tmp_path_factory.mktemp("erratic")
    pq.write_table(samples(spark, rows).toArrow(), folder / "metric_samples.parquet")
    return Dataset(folder)


@pytest.mark.parametrize("ticks_per_block", [1, 7, 240])
def test_results_are_independent_of_time_block_size(spark, erratic, ticks_per_block):
    df = spark.read.parquet(erratic.path)
    grid = TimeGrid(ticks_per_block=ticks_per_block)
    assert_rows(series.resample_to_grid(df, grid), erratic.sql(metrics_sql.SAMPLE_ASOF))
    rates = series.compute_counter_rates(
        df.where(alerts.CPU_SECONDS.condition()), alerts.RATE_WINDOW, grid
    )
    assert_rows(
        rates.drop("metric", "mountpoint", "fstype"),
        erratic.sql(metrics_sql.COUNTER_RATE),
    )
    active_df = alerts.evaluate_rules(df, alerts.STANDARD_RULES, grid)
    assert_rows(
        active_df.drop("cpu", "cpu_mode"), erratic.sql(metrics_sql.STREAM_ALERT_RULES)
    )
