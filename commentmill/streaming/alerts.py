"""Evaluate alert rules continuously. Samples must arrive in ``received_at`` order."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from commentmill import schemas
from commentmill.functions.grid import ceil_to, to_micros
from commentmill.operators import alerts
from commentmill.operators.alerts import ALERT_KEY, STANDARD_RULES, AlertRule
from commentmill.operators.series import MAX_DELAY, TimeGrid, is_on_time
from commentmill.runtime import storage
from commentmill.runtime.sizing import create_local_df
from commentmill.streaming.job import StreamJob
from commentmill.streaming.tables import BatchTable

_ALERT_SCHEMA = (
    "alert string, instance string, cpu string, cpu_mode string, mountpoint string, fstype string, "
    "tick timestamp, pct double, active_since timestamp, alert_state string"
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AlertWatermark:
    """Watermark state after a micro-batch. Times are in microseconds since the epoch.

    All ticks before ``next_tick`` have been written, most recently by batch ``last_writer``. ``recent`` maps each
    sample folder that may still be needed to its maximum ``ts``.
    """

    next_tick: int | None = None
    last_writer: int | None = None
    recent: dict[str, int] = field(default_factory=dict)


class AlertStream(StreamJob):
    """Writes each alert row once, after the watermark passes its evaluation tick.

    Future samples have a ``ts`` no earlier than the latest arrival time minus ``max_delay``, so ticks before that
    watermark are final. Each micro-batch runs the batch operators on the newly finalized ticks, which distributes
    a high-volume instance across many tasks, as in batch mode. It reads only the samples in those ticks' lookback
    window and the alerts active at the previous tick, so state expires for a series that stops reporting.

    An out-of-order sample, e.g. from files that overlap in time, may belong to ticks that were already written. It
    still counts toward later ticks, and is stored in ``out_of_order`` so the gap can be found and evaluated in batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        target_folder: str,
        rules: Sequence[AlertRule] = STANDARD_RULES,
        max_delay: timedelta = MAX_DELAY,
        grid: TimeGrid = TimeGrid(),
    ):
        self.alerts = BatchTable(spark, f"{target_folder}/alerts", _ALERT_SCHEMA)
        self.out_of_order = BatchTable(
            spark, f"{target_folder}/out_of_order", schemas.METRIC_SAMPLE
        )
        self._spark = spark
        self._state = f"{target_folder}/state"
        self._rules = rules
        self._max_delay = max_delay
        self._grid = grid
        self._reach = to_micros(max(rule.signal.reach(grid) for rule in rules))

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter(
            is_on_time(self._max_delay)
            & reduce(or_, (rule.signal.reads() for rule in self._rules))
        )

    def start(
        self,
        source_df: DataFrame,
        checkpoint_path: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        if storage.exists(self._spark, f"{self._state}/finished.json"):
            raise ValueError(
                "this alert stream was finished; its last ticks are written and cannot change"
            )
        return super().start(source_df, checkpoint_path, trigger_interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous = self._frontier(batch_id - 1)
        if not storage.exists(self._spark, self._frontier_path(batch_id)):
            new_watermark = self._advance(previous, batch_df, batch_id)
            storage.write_json_atomic(
                self._spark, self._frontier_path(batch_id), asdict(new_watermark)
            )
        current = self._frontier(batch_id)
        if current.last_writer == batch_id:
            self.alerts.write(
                batch_id,
                self._evaluate(previous, list(current.recent), current.next_tick),
            )
        else:
            self.alerts.write(batch_id, create_local_df(self._spark, [], _ALERT_SCHEMA))

    def finish(self) -> None:
        """Mark the end of input and flush all remaining ticks that have samples in their lookback window."""
        marker_path = f"{self._state}/finished.json"
        if not storage.exists(self._spark, marker_path):
            storage.write_json_atomic(
                self._spark, marker_path, {"batches": self.alerts.batch_count()}
            )
        num_batches = storage.read_json(self._spark, marker_path)["batches"]
        watermark = self._frontier(num_batches - 1)
        if watermark.recent:
            self.alerts.write(
                num_batches, self._evaluate(watermark, list(watermark.recent), None)
            )

    def _advance(
        self, previous: AlertWatermark, batch_df: DataFrame, batch_id: int
    ) -> AlertWatermark:
        """Store a batch's samples and advance the watermark based on their latest arrival time."""
        folder = f"samples-{batch_id:08d}"
        next_tick_col = ceil_to(
            unix_micros(F.max("received_at")) - to_micros(self._max_delay),
            self._grid.step_micros,
        )
        samples = storage.materialize_to_parquet(
            batch_df, f"{self._state}/{folder}", "overwrite"
        )
        ts_micros = unix_micros("ts")
        is_late = (
            lit(False)
            if previous.next_tick is None
            else ts_micros <= previous.next_tick - self._grid.step_micros
        )
        late_count, max_ts, next_tick = samples.agg(
            count_if(is_late), F.max(ts_micros), next_tick_col
        ).first()
        self.out_of_order.write(batch_id, samples.filter(is_late & (late_count > 0)))
        if late_count:
            _log.warning(
                "micro-batch %d has %d samples for ticks that are written",
                batch_id,
                late_count,
            )
        if max_ts is None:
            return previous
        recent = {
            name: ts
            for name, ts in previous.recent.items()
            if ts + self._reach >= previous.next_tick
        }
        if previous.next_tick is not None and next_tick <= previous.next_tick:
            return AlertWatermark(
                previous.next_tick, previous.last_writer, recent | {folder: max_ts}
            )
        return AlertWatermark(next_tick, batch_id, recent | {folder: max_ts})

    def _evaluate(
        self, watermark: AlertWatermark, folders: Sequence[str], end_tick: int | None
    ) -> DataFrame:
        """Evaluate alerts for ticks from the watermark up to ``end_tick`` (exclusive; unbounded if ``None``)."""
        paths = [storage.escape_glob(f"{self._state}/{folder}") for folder in folders]
        samples = self._spark.read.schema(schemas.METRIC_SAMPLE).parquet(*paths)
        previous_alerts = create_local_df(self._spark, [], _ALERT_SCHEMA)
        tick = col("tick")
        in_range = (
            lit(True) if end_tick is None else tick < _timestamp_literal(end_tick)
        )
        if watermark.next_tick is not None:
            last_written_tick = _timestamp_literal(
                watermark.next_tick - self._grid.step_micros
            )
            samples = samples.filter(
                col("ts") >= _timestamp_literal(watermark.next_tick - self._reach)
            )
            previous_alerts = self.alerts.batch(watermark.last_writer).filter(
                tick == last_written_tick
            )
            in_range &= tick > last_written_tick
        breaches = alerts.find_breaches(samples, self._rules, self._grid).filter(
            in_range
        )
        all_breaches = breaches.unionByName(
            previous_alerts.drop("alert_state"), allowMissingColumns=True
        )
        active_alerts = alerts.with_active_since(
            all_breaches, ALERT_KEY, self._grid
        ).filter(in_range)
        return alerts.with_alert_state(active_alerts, self._rules)

    def _frontier(self, batch_id: int) -> AlertWatermark:
        return (
            AlertWatermark()
            if batch_id < 0
            else AlertWatermark(
                **storage.read_json(self._spark, self._frontier_path(batch_id))
            )
        )

    def _frontier_path(self, batch_id: int) -> str:
        return f"{self._state}/frontier-{batch_id:08d}.json"


def _timestamp_literal(epoch_micros: int) -> Column:
    return timestamp_micros(lit(epoch_micros))
