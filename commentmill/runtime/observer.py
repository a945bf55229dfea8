"""Collect metrics during a write to avoid a second scan of the data."""

import json

from pyspark.sql import Column, DataFrame


class Observer:
    """Collect ``DataFrame.observe`` metrics for a single write.

    Spark 4.1's built-in ``Observation`` leaves the session unserializable, which breaks fitted ``pyspark.ml`` models.
    """

    def watching(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return ``df`` with the aggregates attached as observed metrics.

        Write the result only once. If it is shuffled before the write, a retried task would be double-counted.
        """
        spark = df.sparkSession
        self._execution = df.observe("figures", *aggregates)._jdf.queryExecution()
        # Reuse this execution's RDD. Otherwise the writer would build a new plan whose metrics are inaccessible.
        observed_jdf = spark._jsparkSession.internalCreateDataFrame(
            self._execution.toRdd(), df._jdf.schema(), False
        )
        return DataFrame(observed_jdf, spark)

    def figures(self) -> dict:
        """Return the observed metrics (numbers or strings) keyed by name. Call after the write completes."""
        return json.loads(self._execution.observedMetrics().apply("figures").json())
