"""Path, folder and small-file utilities for any Hadoop-compatible file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

# Spark's partition folder naming: the characters it percent-encodes, and the placeholder for null or empty values.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Read the number of row groups from a Parquet file's footer."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    file = parquet.util.HadoopInputFile.fromPath(
        _get_fs_and_path(spark, path)[1], spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(file)) as reader:
        return reader.getRowGroups().size()


def escape_glob(path: str) -> str:
    """Escape wildcard characters for readers that treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(
    spark: SparkSession, folder: str, pattern: str, folders_only: bool = False
) -> list[str]:
    """Return the sorted matching paths relative to ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    statuses = [
        status
        for status in fs.globStatus(hadoop_path) or []
        if not folders_only or status.isDirectory()
    ]
    return sorted(
        "/".join(status.getPath().toString().split("/")[-depth:]) for status in statuses
    )


def list_empty_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names of matching zero-byte files in a folder. Spark's readers skip these files."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = fs.globStatus(hadoop_path) or []
    return sorted(
        status.getPath().getName()
        for status in statuses
        if status.getLen() == 0 and status.isFile()
    )


def get_input_files(df: DataFrame) -> set[str]:
    """Return the decoded paths of a DataFrame's input files."""
    return {unquote(uri) for uri in df.inputFiles()}


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder. The target's parent folder must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {path} to {target}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a rule suite or a classifier head checkpoint."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating its parent folder if needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON document."""
    return json.loads(read_bytes(spark, path))


def write_json_atomic(spark: SparkSession, path: str, document: dict) -> None:
    """Write a new JSON document atomically, so it can serve as a completion marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, json.dumps(document).encode())
    move(spark, temp_path, path)


def format_partition_folder(column: str, value: str) -> str:
    """Return the folder name that ``partitionBy(column)`` generates for a string value."""
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{column}={escaped or _HIVE_DEFAULT_PARTITION}"


def partition_value(folder: str) -> str:
    """Parse the string value from a partition folder name."""
    escaped = folder.partition("=")[2]
    return "" if escaped == _HIVE_DEFAULT_PARTITION else unquote(escaped)


def parse_partition_value_column(folder: Column) -> Column:
    """Parse partition values from a column of folder names, like ``partition_value``."""
    escaped = substring_index(folder, "=", -1)
    return when(escaped == _HIVE_DEFAULT_PARTITION, "").otherwise(
        percent_decode(escaped)
    )


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded URI component. Strings with malformed escapes are returned unchanged."""
    return coalesce(
        when(text.contains("%"), try_url_decode(replace(text, lit("+"), lit("%2B")))),
        text,
    )


def relative_path_column(spark: SparkSession, root: str) -> Column:
    """Return each row's file path relative to ``root``. The scanned files must be under ``root``."""
    uri = col("_metadata.file_path")
    root_uri = substring_index(
        uri, "/", qualify_path(spark, root).rstrip("/").count("/") + 1
    )
    return percent_decode(substr(uri, length(root_uri) + 2))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The session's own folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session that names none gets a temporary one. On a cluster that would be private to one machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_folder = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_folder and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_folder or tempfile.mkdtemp(prefix="commentmill-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder under the checkpoint folder and delete it on exit."""
    path = new_temp_path(spark, "temporary")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so it is computed once and survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def pin_partitioning(df: DataFrame) -> DataFrame:
    """Rebuild a DataFrame from its RDD so all uses share its partitions and shuffles. Nothing is persisted."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def overwrite_with_nothing(spark: SparkSession, folder: str) -> None:
    """Truncate a table's folder. Uses a partitioned write, which creates no data files for an empty DataFrame."""
    spark.range(0).withColumn("part", col("id")).write.option(
        "partitionOverwriteMode", "static"
    ).parquet(folder, "overwrite", partitionBy="part")


def materialize_to_parquet(
    df: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. By default, fail if the path already exists."""
    df.write.parquet(path, mode)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
