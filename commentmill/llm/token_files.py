"""Write a corpus as range-coded token files in id order, and read it back.

An output folder contains ``.tok`` files under ``files`` and a Parquet ``manifest`` that lists them in order. Spark
commits the manifest, so orphan files from failed tasks are never read. File layout (little-endian):

    magic | n_documents | n_blocks | per document: doc_id, has_id, n_tokens | per block: size | index crc32 | blocks

Tasks access the folder through Arrow file systems, which read credentials from the executor environment.
"""

import os
import struct
import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, spark_partition_id, xxhash64

from commentmill.llm.byte_pairs import BytePairEncoder, require_byte_level
from commentmill.llm.corpus import (
    to_list_array,
    cache_per_worker,
    text_column,
    slice_text_batches,
)
from commentmill.llm.range_coder import (
    CHECKSUM_BYTES,
    CorruptDataError,
    checksum_bytes,
    decode_blocks,
    encode_blocks,
    ids_crc32,
)
from commentmill.operators.ordering import Ordering, with_running_totals
from commentmill.runtime import storage
from commentmill.sources.mirror import open_filesystem

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
IDS_PER_FILE = 7_800_000

_MAGIC = b"CMRC0001"
_HEADER_FORMAT = "<8sII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = (
    "part int, file_no int, name string, n_documents long, n_tokens long, n_bytes long"
)
# Number of consecutive manifest parts whose running totals are computed in one task.
_PARTS_PER_BUCKET = 1024


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    ids_per_file: int = IDS_PER_FILE,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, write the ids to a new folder in ``doc_id`` order, and return the manifest.

    ``tokenizer_file`` is a byte-level BPE definition, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    Null or empty text produces only ``end_id``. Documents are never split, so a file may exceed ``ids_per_file``.
    Duplicate rows are preserved. Null ids sort first, and ties on id are broken by text hash.
    Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer_json = storage.read_bytes(
        spark, tokenizer_file or f"file:{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    require_byte_level(tokenizer_json.decode())
    get_encoder = cache_per_worker(spark, BytePairEncoder, tokenizer_json.decode())
    files_uri = storage.qualify_path(spark, f"{folder}/files")
    storage.make_folder(spark, files_uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = open_filesystem(files_uri)
        partition_id = TaskContext.get().partitionId()
        tokenized = (
            _tokenize_batch(batch, get_encoder(), end_id)
            for batch in slice_text_batches(batches)
        )
        for file_no, (documents, ids) in enumerate(
            _batch_into_files(tokenized, ids_per_file)
        ):
            name = f"{partition_id:06d}-{file_no:05d}-{uuid.uuid4().hex[:12]}.tok"
            content = pack_file(documents, ids)
            with fs.open_output_stream(name, None) as file:
                file.write(content)
            file_key = {
                "part": pa.array([partition_id], pa.int32()),
                "file_no": pa.array([file_no], pa.int32()),
            }
            sizes = {
                "n_documents": [len(documents)],
                "n_tokens": [len(ids)],
                "n_bytes": [len(content)],
            }
            yield pa.record_batch({**file_key, "name": [name], **sizes})

    # Rows with the same id and text are interchangeable, so salt by input partition to reduce skew from duplicates.
    sort_keys = {
        "doc_id": col("doc_id").cast("long"),
        "hash": xxhash64("text"),
        "salt": spark_partition_id(),
    }
    keyed = docs.select("doc_id", "text").withColumns(sort_keys)
    ordered = (
        keyed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", text_column())
    )
    return storage.materialize_to_parquet(
        ordered.mapInArrow(write_partition, _MANIFEST_SCHEMA), f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``."""
    return _read_documents(
        spark,
        folder,
        "token_ids array<int>",
        lambda ids, lengths: to_list_array(ids.view(np.int32), lengths),
    )


def verify_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all files as ``read_token_files`` does, but return ``ids_crc32`` in place of each document's ids."""

    def compute_checksums(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return pa.array(
            [
                ids_crc32(document)
                for document in np.split(ids, np.cumsum(lengths)[:-1])
            ],
            pa.int64(),
        )

    return _read_documents(spark, folder, "ids_crc32 long", compute_checksums)


def _read_documents(
    spark: SparkSession,
    folder: str,
    field_ddl: str,
    build_column: Callable[..., pa.Array],
) -> DataFrame:
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        storage.escape_glob(f"{folder}/manifest")
    )
    file_order = Ordering(
        floor(col("part") / _PARTS_PER_BUCKET), [col("part"), col("file_no")]
    )
    with_offsets = with_running_totals(
        manifest, [], file_order, {"end": col("n_tokens")}
    )
    files_uri = storage.qualify_path(spark, f"{folder}/files")
    names = ["doc_id", "start", "n_tokens", field_ddl.split()[0]]

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = open_filesystem(files_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(entry["name"], None) as file:
                documents, ids = unpack_file(file.read())
            if len(ids) != entry["n_tokens"]:
                raise CorruptDataError(
                    f"{entry['name']} is not the file that the manifest lists"
                )
            lengths = documents["n_tokens"].astype(np.int64)
            starts = entry["end"] - len(ids) + np.cumsum(lengths) - lengths
            doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
            yield pa.record_batch(
                [
                    doc_ids,
                    pa.array(starts),
                    pa.array(lengths),
                    build_column(ids, lengths),
                ],
                names,
            )

    repartitioned = with_offsets.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(
        read_files, f"doc_id long, start long, n_tokens long, {field_ddl}"
    )


def _tokenize_batch(
    batch: pa.RecordBatch, encoder: BytePairEncoder, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = encoder.encode(batch["text"])
    documents = np.empty(len(batch), _DOCUMENT_DTYPE)
    documents["doc_id"] = batch["doc_id"].fill_null(0)
    documents["has_id"] = batch["doc_id"].is_valid()
    documents["n_tokens"] = lengths + 1
    upcast_ids = ids.astype(
        np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
    )
    return documents, np.insert(upcast_ids, np.cumsum(lengths), end_id)


def _batch_into_files(
    tokenized: Iterator[tuple], ids_per_file: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate tokenized slices into one batch per file, flushing once ``ids_per_file`` is reached."""

    def read_next_batch() -> list[np.ndarray]:
        slices, n_ids = [], 0
        for documents, ids in tokenized:
            slices.append((documents, ids))
            n_ids += len(ids)
            if n_ids >= ids_per_file:
                break
        return [np.concatenate(arrays) for arrays in zip(*slices)]

    while batch := read_next_batch():
        yield batch


def pack_file(documents: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize a document table and its token ids to the token file format."""
    blocks = encode_blocks(ids)
    block_sizes = np.array([len(block) for block in blocks], "<u4")
    index = (
        struct.pack(_HEADER_FORMAT, _MAGIC, len(documents), len(blocks))
        + documents.tobytes()
        + block_sizes.tobytes()
    )
    return b"".join([index, checksum_bytes(index), *blocks])


def unpack_file(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a token file into its document table and token ids. Corruption raises ``CorruptDataError``."""
    if len(content) < _HEADER_BYTES or not content.startswith(_MAGIC):
        raise CorruptDataError("not a token file")
    _, n_documents, n_blocks = struct.unpack_from(_HEADER_FORMAT, content)
    sizes_offset = _HEADER_BYTES + n_documents * _DOCUMENT_DTYPE.itemsize
    index_end = sizes_offset + 4 * n_blocks
    blocks_offset = index_end + CHECKSUM_BYTES
    if content[index_end:blocks_offset] != checksum_bytes(content[:index_end]):
        raise CorruptDataError("the index of a token file does not match its checksum")
    bounds = np.cumsum(
        [blocks_offset, *np.frombuffer(content, "<u4", n_blocks, sizes_offset).tolist()]
    )
    ids = decode_blocks(
        [memoryview(content)[start:end] for start, end in pairwise(bounds)]
    )
    return np.frombuffer(content, _DOCUMENT_DTYPE, n_documents, _HEADER_BYTES), ids
