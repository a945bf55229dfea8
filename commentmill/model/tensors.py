"""Collect, save, load and broadcast named weight matrices. The table format has one record per matrix row."""

import hashlib
import pickle
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, greatest, lit

from commentmill.runtime import storage

Tensors = Mapping[str, np.ndarray]

# Maximum number of weights to collect or broadcast: 1 GB in double precision.
MAX_PARAMETERS = 1 << 27


def collect_tensors(weights_df: DataFrame, names: Sequence[str]) -> Tensors:
    """Collect the named tensors as float64 matrices from rows of ``tensor``, ``row_no`` and ``weights``."""
    selected_df = weights_df.filter(col("tensor").isin(*names))
    num_params = (
        selected_df.agg(F.sum(greatest(array_size("weights"), lit(1)))).first()[0] or 0
    )
    if num_params > MAX_PARAMETERS:
        raise ValueError(f"{num_params:,} weights are too many to broadcast")
    tensors = _from_table(selected_df.toArrow())
    if missing := [name for name in names if name not in tensors]:
        raise ValueError(f"the weights lack {', '.join(missing)}")
    return {name: tensors[name] for name in names}


def save_tensors(spark: SparkSession, tensors: Tensors, path: str) -> None:
    """Write the matrices to one Parquet file, using the schema that ``collect_tensors`` expects."""
    tables = [
        pa.table(
            {
                "tensor": [name] * len(matrix),
                "row_no": np.arange(len(matrix)),
                "weights": as_lists(matrix),
            }
        )
        for name, matrix in tensors.items()
    ]
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.concat_tables(tables), buffer)
    storage.write_bytes(spark, path, buffer.getvalue().to_pybytes())


def load_tensors(spark: SparkSession, path: str) -> Tensors:
    """Load tensors written by ``save_tensors``. The round trip is bit-exact."""
    return _from_table(
        pq.ParquetFile(pa.BufferReader(storage.read_bytes(spark, path))).read()
    )


def parameter_count(tensors: Tensors) -> int:
    """Return the total number of weights across all matrices."""
    return sum(matrix.size for matrix in tensors.values())


def tensor_digest(tensors: Tensors) -> str:
    """Return a SHA-256 digest of the tensors' names, shapes and values."""
    digest = hashlib.sha256()
    for name, matrix in sorted(tensors.items()):
        digest.update(f"{name}{matrix.shape}".encode())
        digest.update(np.ascontiguousarray(matrix, "<f8"))
    return digest.hexdigest()


def as_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix, skipping null lists."""
    return np.asarray(list_array.flatten(), dtype=np.float64).reshape(-1, width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model with its class definition. Each worker process deserializes it once and caches it."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Serialize with cloudpickle. Broadcasts use plain pickle, which would require this package on the executors."""

    def __init__(self, model: object):
        self.model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)


def _from_table(table: pa.Table) -> Tensors:
    tensors = {}
    for name in table["tensor"].unique().to_pylist():
        rows = table.filter(pc.equal(table["tensor"], name)).sort_by("row_no")
        list_array = rows["weights"].combine_chunks()
        widths = list_array.value_lengths().unique()
        if len(widths) > 1 or not np.array_equal(rows["row_no"], np.arange(len(rows))):
            raise ValueError(f"tensor {name} has missing or uneven rows")
        tensors[name] = as_matrix(list_array, widths[0].as_py())
    return tensors
