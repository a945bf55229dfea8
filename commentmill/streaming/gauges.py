"""Per-minute summaries of gauges, for dashboards."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, max_by, timestamp_micros, unix_micros

from commentmill.functions.grid import floor_to, to_micros
from commentmill.operators.alerts import DISK_AVAILABLE, MEMORY_AVAILABLE
from commentmill.operators.changes import get_latest_per_key
from commentmill.operators.series import (
    MAX_DELAY,
    SERIES_KEY,
    Selector,
    is_on_time,
    usable_samples,
)
from commentmill.streaming.job import StreamJob
from commentmill.streaming.tables import BatchTable, build_range_filter

_SERIES_SCHEMA = ", ".join(f"{label} string" for label in SERIES_KEY)
_SAMPLE_SCHEMA = f"{_SERIES_SCHEMA}, minute bigint, ts timestamp, reading double"
_SUMMARY_SCHEMA = (
    f"{_SERIES_SCHEMA}, window_start timestamp, sample_count bigint, min_bytes double, max_bytes double, mean_bytes double, "
    "last_bytes double, revision bigint"
)
_SERIES_MINUTE_KEY = [*SERIES_KEY, "minute"]


class GaugeSummaryStream(StreamJob):
    """Maintains a summary per gauge series and minute, updating it whenever a sample for that minute arrives.

    State lives in the samples table, and each micro-batch reads back only the minutes it contains. There is no
    watermark, so samples may arrive out of order, and executors hold no state.
    """

    def __init__(
        self,
        spark: SparkSession,
        target_folder: str,
        gauges: Sequence[Selector] = (MEMORY_AVAILABLE, DISK_AVAILABLE),
        max_delay: timedelta = MAX_DELAY,
    ):
        self.samples = BatchTable(spark, f"{target_folder}/samples", _SAMPLE_SCHEMA)
        self.minutes = BatchTable(
            spark, f"{target_folder}/minutes", _SUMMARY_SCHEMA, _get_latest_summaries
        )
        self._gauges = gauges
        self._max_delay = max_delay

    def prepare(self, source: DataFrame) -> DataFrame:
        sample_filter = is_on_time(self._max_delay) & reduce(
            or_, (gauge.condition() for gauge in self._gauges)
        )
        minute = floor_to(unix_micros("ts"), to_micros(timedelta(minutes=1)))
        return usable_samples(source.filter(sample_filter)).withColumn("minute", minute)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        samples = self.samples.write(batch_id, _deduplicate_samples(batch))
        if batch_id > 0:
            existing_df = self.samples.look_up(
                batch_id, build_range_filter(samples, ["instance"], "minute")
            )
            affected_df = existing_df.join(
                samples.select(*_SERIES_MINUTE_KEY).distinct(),
                _SERIES_MINUTE_KEY,
                "left_semi",
            )
            samples = _deduplicate_samples(samples.unionByName(affected_df))
        summaries = samples.groupBy(
            *SERIES_KEY, timestamp_micros("minute").alias("window_start")
        ).agg(
            count("*").alias("sample_count"),
            F.min("reading").alias("min_bytes"),
            F.max("reading").alias("max_bytes"),
            avg("reading").alias("mean_bytes"),
            max_by("reading", "ts").alias("last_bytes"),
        )
        self.minutes.write(
            batch_id, summaries.withColumn("revision", lit(batch_id).cast("bigint"))
        )

    def summaries(self) -> DataFrame:
        """Return the latest summary for each series and minute."""
        return self.minutes.read().drop("revision")


def _deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Keep the maximum reading for each series and timestamp."""
    return samples.groupBy(*_SERIES_MINUTE_KEY, "ts").agg(
        F.max("reading").alias("reading")
    )


def _get_latest_summaries(revisions: DataFrame) -> DataFrame:
    return get_latest_per_key(revisions, [*SERIES_KEY, "window_start"], ["revision"])
