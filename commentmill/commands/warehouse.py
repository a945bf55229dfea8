"""Commands that load, validate and export warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from commentmill.jobs import datasets, exchange, production, staging, validation
from commentmill.operators.quality import get_top_unexpected_values, build_staging_suite
from commentmill.runtime import storage
from commentmill.sources.jdbc import JdbcConfig
from commentmill.sources.vocabulary import load_tokenizer
from commentmill.sources.warehouse import Warehouse


def load_staging(
    spark: SparkSession,
    lake_root: str,
    vocabulary: str,
    warehouse: str,
    replace: bool = False,
) -> DataFrame:
    """Tokenize the lake into staging: append all its files, or with --replace load its current snapshots."""
    job = staging.reload_staging if replace else staging.load_staging
    return job(
        lake_root,
        load_tokenizer(spark, vocabulary),
        Warehouse(spark, warehouse).staging,
    )


def validate_staging(
    spark: SparkSession, warehouse: str, results_folder: str
) -> DataFrame:
    """Run the data quality suite on every staging table and store the results."""
    return validation.validate_tables(
        Warehouse(spark, warehouse).staging.read(), results_folder
    )


def unexpected_values(spark: SparkSession, warehouse: str, top: int = 20) -> DataFrame:
    """Show the most frequent values that fail validation, per staging table and rule."""
    staging_df = Warehouse(spark, warehouse).staging.read()
    return get_top_unexpected_values(
        staging_df, build_staging_suite(staging_df.columns), ["table_name"], top
    )


def build(spark: SparkSession, warehouse: str, target: str = "prod") -> DataFrame:
    """Validate the staging tables and build typed tables from those that pass, for target dev or prod."""
    return production.build_production(Warehouse(spark, warehouse), target)


def export(
    spark: SparkSession, warehouse: str, table: str, output_folder: str
) -> DataFrame:
    """Export a production table's training columns as CSV."""
    exported_df = datasets.export_training_set(
        production_table(spark, warehouse, table), output_folder
    )
    return exported_df.groupBy("labels").count()


def csv_to_training_sets(
    spark: SparkSession,
    source_folder: str,
    vocabulary: str,
    lake_root: str,
    warehouse: str,
    output_folder: str,
) -> DataFrame:
    """Run ingest, load, build and export end to end for each CSV file in a folder."""
    tokenizer = load_tokenizer(spark, vocabulary)
    tables = Warehouse(spark, warehouse)
    return datasets.folder_to_training_sets(
        spark, source_folder, tokenizer, lake_root, tables, output_folder
    )


def publish(
    spark: SparkSession,
    warehouse: str,
    table: str,
    connection: str,
    database_table: str,
) -> DataFrame:
    """Append a staging table to a relational database table over JDBC.

    The connection is a JSON file with the JDBC "url" and its "properties", which keeps passwords off the command line.
    """
    jdbc_config = JdbcConfig(**storage.read_json(spark, connection))
    return exchange.publish_table(
        Warehouse(spark, warehouse).staging, table, jdbc_config, database_table
    )


def fetch(
    spark: SparkSession,
    connection: str,
    database_table: str,
    split_column: str,
    warehouse: str,
    table: str,
) -> DataFrame:
    """Overwrite a staging table from a database table, range-partitioning the JDBC read on a numeric column."""
    jdbc_config = JdbcConfig(**storage.read_json(spark, connection))
    return exchange.fetch_table(
        jdbc_config,
        database_table,
        split_column,
        Warehouse(spark, warehouse).staging,
        table,
    )


def production_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Read the production table built from the named staging table."""
    clean_tables = Warehouse(spark, warehouse).clean()
    if table not in clean_tables.names():
        raise LookupError(
            f"no production table was built from {table!r}; there are {clean_tables.names()}"
        )
    return clean_tables.read([table])
