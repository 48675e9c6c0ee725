"""Arrow batch utilities that limit the memory usage of Python workers."""

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 21

Batches = Iterable[pa.RecordBatch]

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_slices(
    df: DataFrame,
    size_column: str,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on slices from :func:`slice_batches`, sized by ``size_column``.

    Spark keeps several off-heap copies of each batch, so this also sets the session's Arrow batch
    size limit to ``SLICE_BYTES`` unless a limit is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES)
    return df.mapInArrow(
        lambda batches: func(slice_batches(batches, size_column)), schema
    )


def slice_batches(batches: Batches, size_column: str) -> Batches:
    """Split batches into slices that each hold about ``SLICE_BYTES`` of ``size_column``.

    The column must contain strings, binary values or numeric arrays. Rows are never split, so a
    slice exceeds the target size by at most its last row.
    """
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            _sizes(batch.column(size_column)).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [*find_run_starts(byte_offsets // SLICE_BYTES), batch.num_rows]
        ):
            yield batch.slice(start, end - start)
            # Workers are reused, and NumPy cannot use memory retained by Arrow's pool.
            pa.default_memory_pool().release_unused()


def _sizes(values: pa.Array) -> pa.Array:
    if pa.types.is_list(values.type):
        return pc.multiply(
            pc.list_value_length(values), values.type.value_type.byte_width
        )
    return pc.binary_length(values)


def add_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    added_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the columns defined in ``added_ddl`` by applying ``compute`` to slices of ``inputs``.

    The first input determines the slice size. Existing columns with the same names are replaced.
    Columns in ``drop`` are omitted, which avoids serializing them back from Python.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_schema = df.drop(*added_schema.names, *drop).schema
    num_passthrough = len(passthrough_schema)
    output_names = passthrough_schema.names + added_schema.names

    def append_columns(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                [
                    *batch.columns[:num_passthrough],
                    *compute(*batch.columns[num_passthrough:]),
                ],
                output_names,
            )

    columns = [
        df["`{}`".format(name.replace("`", "``"))] for name in passthrough_schema.names
    ] + list(inputs)
    aliased_df = df.select([column.alias(f"c{i}") for i, column in enumerate(columns)])
    return map_slices(
        aliased_df,
        f"c{num_passthrough}",
        append_columns,
        StructType(passthrough_schema.fields + added_schema.fields),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent segment, given consecutive segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened ``values`` and per-list ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and list lengths, treating null lists as empty."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values, pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
