"""Copy files byte for byte to another storage root, in parallel on the executors.

Tasks access storage through PyArrow file systems, which read credentials from the executors' environment.
"""

import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentmill.runtime import storage

_CHUNK_BYTES = 8 << 20


def list_files(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """List the ``path`` (relative to ``root``) and ``length`` of the folders' files, balanced across tasks by size."""
    paths = [storage.escape_glob(f"{root}/{folder}") for folder in folders]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        storage.relative_path_column(spark, root).alias("path"), "length"
    )


def require_disjoint_paths(
    spark: SparkSession, source_root: str, target_root: str
) -> None:
    """Raise ``ValueError`` if the target is at or under the source, since writing there would modify the source."""
    if f"{storage.qualify_path(spark, target_root)}/".startswith(
        f"{storage.qualify_path(spark, source_root)}/"
    ):
        raise ValueError(
            f"the target {target_root} lies within the source {source_root}"
        )


def mirror_folders(
    spark: SparkSession, source_root: str, folders: Sequence[str], target_root: str
) -> int:
    """Copy the folders' files to the same relative paths under ``target_root``, and return the total bytes copied.

    Each file is written atomically, so task failures and retries are safe. Other files at the target are left
    unchanged. Names starting with ``_`` or ``.`` are skipped unless listed in ``folders``.
    """
    require_disjoint_paths(spark, source_root, target_root)
    source_uri = storage.qualify_path(spark, source_root)
    target_uri = storage.qualify_path(spark, target_root)
    storage.make_folder(spark, target_root)
    if not folders:
        return 0

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_fs = open_filesystem(source_uri)
        target_fs = open_filesystem(target_uri)
        for batch in batches:
            for path in batch["path"].to_pylist():
                _copy_file(source_fs, target_fs, path)
            yield batch

    files_df = list_files(spark, source_root, folders)
    return (
        files_df.mapInArrow(copy_files, files_df.schema).agg(F.sum("length")).first()[0]
        or 0
    )


def open_filesystem(hadoop_uri: str) -> fs.FileSystem:
    """Return a PyArrow file system rooted at the given folder, for use in executor tasks."""
    base_fs, path = fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", hadoop_uri), safe=":/@")
    )
    return fs.SubTreeFileSystem(path, base_fs)


def _copy_file(source_fs: fs.FileSystem, target_fs: fs.FileSystem, path: str) -> None:
    folder = posixpath.dirname(path)
    temp_path = posixpath.join(folder, f"_copy-{uuid.uuid4().hex}")
    target_fs.create_dir(folder)
    with source_fs.open_input_stream(
        path, None
    ) as reader, target_fs.open_output_stream(temp_path, None) as writer:
        shutil.copyfileobj(reader, writer, _CHUNK_BYTES)
    target_fs.move(temp_path, path)
