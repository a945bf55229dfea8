"""Read and write relational warehouse tables over JDBC. The driver JAR must be on the cluster's classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConfig:
    """A JDBC URL, its connection properties, and the maximum number of concurrent connections per job."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16
    rows_per_request: int = 10_000

    def read(
        self, spark: SparkSession, relation: str, partition_column: str
    ) -> DataFrame:
        """Read a table or ``(SELECT ...) alias`` in parallel, partitioned on a numeric, date or timestamp column."""
        options = {
            **self.properties,
            "url": self.url,
            "fetchsize": self.rows_per_request,
        }
        bounds_sql = f"(SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {relation}) extent"
        lower_bound, upper_bound = spark.read.load(
            format="jdbc", dbtable=bounds_sql, **options
        ).first()
        if lower_bound is not None:
            options |= {
                "partitionColumn": partition_column,
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
            }
        return spark.read.load(
            format="jdbc",
            dbtable=relation,
            numPartitions=self.max_connections,
            **options,
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Batch-insert rows from the executors, creating the table if it does not exist.

        Delivery is at-least-once: a task that fails between committing and reporting success reinserts its rows.
        """
        options = {
            "numPartitions": self.max_connections,
            "batchsize": self.rows_per_request,
        }
        df.write.save(
            format="jdbc",
            mode="append",
            url=self.url,
            dbtable=table,
            **options,
            **self.properties,
        )
