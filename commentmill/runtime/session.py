"""Spark session configuration tuned for these jobs. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A long-running stream would otherwise keep the checkpoints of all its micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches and epochs reuse plans whose generated code overflows the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Call-site capture adds overhead to building every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    app_name: str = "commentmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and checkpoint directory come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless a limit is already configured.

    Each batch has several off-heap copies, so Spark's 64 MB default costs hundreds of megabytes per executor.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return session settings for ``s3a://`` paths on an S3-compatible endpoint, such as ``http://store:9000``.

    Credentials are resolved by Hadoop's provider chain, so they never pass through job code.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(
            not endpoint.startswith("http://")
        ).lower(),
    }
