"""Run vectorized functions in Spark tasks on size-bounded slices of Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from musterroll.sources.scratch import ScratchFolder
from musterroll.sources.storage import write_bytes_atomic

SLICE_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip this package to shared storage and add it to the executors' Python path."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    path = f"{ScratchFolder(spark, _PACKAGE).path}.zip"
    write_bytes_atomic(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def map_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence[Any]],
    input_cols: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to ``input_cols`` and replace them with the columns in ``output_ddl``.

    ``func`` takes one Arrow array per input column and returns one array or list per output column.
    The first input must be a string, binary or array column. Each call receives at most twice
    `SLICE_BYTES` of that column, or a single oversized value. The session's Arrow batch size limit
    is set to `SLICE_BYTES` unless it is already configured.
    """
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(SLICE_BYTES))
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    output_schema = StructType.fromDDL(output_ddl)
    schema = StructType([*passthrough_fields, *output_schema])
    output_types = to_arrow_schema(output_schema).types

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in spans(
                _byte_lengths(batch[input_cols[0]]), 2 * SLICE_BYTES
            ):
                chunk = batch.slice(start, end - start)
                results = zip(
                    func(*(chunk[name] for name in input_cols)),
                    output_types,
                    strict=True,
                )
                columns = [chunk[field.name] for field in passthrough_fields]
                columns += [_as_array(values, dtype) for values, dtype in results]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return df.mapInArrow(process_batches, schema)


def _byte_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return 8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(values).fill_null(0).to_numpy()


def _as_array(values: Any, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def spans(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive (start, end) index ranges whose total size is at most ``max_size``.

    An item larger than ``max_size`` gets its own range.
    """
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + max_size
        end = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield start, end
        start = end


def to_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
