"""Transfer staging tables to and from a relational database over JDBC, for teams that use one as their warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from commentmill import schemas
from commentmill.jobs.reports import per_table, row_counts
from commentmill.sources.jdbc import JdbcConfig
from commentmill.sources.warehouse import TableSet


def publish_table(
    staging: TableSet, name: str, database: JdbcConfig, database_table: str
) -> DataFrame:
    """Append a staging table's rows to a database table and report the row count."""
    if name not in staging.names():
        raise LookupError(f"there is no staging table {name!r}")
    staged_df = staging.read([name])
    database.append(staged_df.drop("table_name"), database_table)
    return per_table([name], row_counts(staged_df, "published_rows"))


def fetch_table(
    database: JdbcConfig,
    relation: str,
    partition_column: str,
    staging: TableSet,
    name: str,
) -> DataFrame:
    """Overwrite a staging table from a database table or query, so it can be validated and built like any other."""
    columns = [
        col(column).cast(data_type)
        for column, data_type in schemas.parse_dtypes(staging.schema)
    ]
    source_df = database.read(staging.spark, relation, partition_column).select(
        lit(name).alias("table_name"), *columns
    )
    staging.replace(source_df, [name])
    return per_table([name], row_counts(staging.read([name]), "fetched_rows"))
