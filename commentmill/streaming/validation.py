"""Cumulative results of a data quality suite over a stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from commentmill.operators import quality
from commentmill.operators.quality import COUNT_COLUMNS, RULE_KEY, Suite
from commentmill.runtime.session import session_settings
from commentmill.streaming.job import StreamJob
from commentmill.streaming.tables import BatchTable

_COUNT_KEY = ["kind", "rule_no", "value"]
# The state has one row per distinct value, so keep it on disk and checkpoint only each micro-batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class ValidationStream(StreamJob):
    """Maintains a table of validation counts for each rule. Uniqueness is checked across the whole stream.

    A stateful aggregation counts total rows, each rule's nulls and violations, and every value that should be
    unique, so a micro-batch updates only the keys it contains. ``tallies`` stores all counts except those of
    values seen only once.

    Every state partition writes a file in every micro-batch. The partition count is fixed on the first start, to
    ``state_partitions`` if given and otherwise to the session's shuffle partitions.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        target_folder: str,
        suite: Suite,
        state_partitions: int | None = None,
    ):
        schema = "kind string, rule_no int, value string, count bigint"
        self.tallies = BatchTable(
            spark, f"{target_folder}/tallies", schema, _get_latest_counts
        )
        self._suite = suite
        partition_settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        self._settings = _STATE_SETTINGS | partition_settings

    def start(
        self, source: DataFrame, checkpoint_location: str, every: str | None = None
    ) -> StreamingQuery:
        # A streaming query copies the session settings when it starts.
        with session_settings(source.sparkSession, self._settings):
            return super().start(source, checkpoint_location, every)

    def prepare(self, source: DataFrame) -> DataFrame:
        def build_count_key(
            kind: str, rule_no: int, value: Column = lit(None)
        ) -> Column:
            fields = lit(kind), lit(rule_no), value.cast("string")
            return struct(
                *(field.alias(name) for field, name in zip(fields, _COUNT_KEY))
            )

        count_keys = [build_count_key("row", 0)]
        for rule_no, rule in enumerate(self._suite.rules):
            value = col(rule.column)
            count_keys.append(when(rule.broken(), build_count_key("broken", rule_no)))
            if rule.kind != "not_null":
                count_keys.append(
                    when(value.isNull(), build_count_key("missing", rule_no))
                )
            if rule.kind == "unique":
                count_keys.append(
                    when(value.isNotNull(), build_count_key("value", rule_no, value))
                )
        return (
            source.select(inline(array(*count_keys)))
            .filter("kind IS NOT NULL")
            .groupBy(*_COUNT_KEY)
            .count()
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id < self.tallies.batch_count():
            # This batch was written before a failure, but it must be recomputed for the state store to advance.
            batch.write.save(format="noop", mode="append")
        self.tallies.write(batch_id, batch.filter("kind != 'value' OR count > 1"))

    def results(self) -> DataFrame:
        """Return one row per rule, equivalent to running ``quality.validate`` on all rows so far."""

        def sum_counts(rule_no: int, *kinds: str) -> Column:
            is_match = (col("rule_no") == rule_no) & col("kind").isin(*kinds)
            return coalesce(F.sum(when(is_match, col("count"))), lit(0))

        rule_counts = [
            struct(
                *rule.naming(),
                sum_counts(0, "row"),
                sum_counts(rule_no, "missing"),
                sum_counts(rule_no, "broken", "value"),
            )
            for rule_no, rule in enumerate(self._suite.rules)
        ]
        counts = (
            self.tallies.read()
            .agg(array(*rule_counts).alias("rules"))
            .select(inline("rules"))
        )
        return quality.with_validation_results(
            counts.toDF(*RULE_KEY, *COUNT_COLUMNS), self._suite
        )


def _get_latest_counts(revisions: DataFrame) -> DataFrame:
    return revisions.groupBy(*_COUNT_KEY).agg(F.max("count").alias("count"))
