"""Helpers for functions that Spark runs over Arrow batches inside its tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 8 * 1024 * 1024


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes, so that a run of very long texts cannot fill a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def utf8_blocks(column: pa.Array, most_bytes: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of rows: (first row, row offsets in the block, the block's UTF-8 bytes).

    Nulls count as empty texts.  A block holds at most ``most_bytes`` unless a
    single text is longer.
    """
    column = column.fill_null("") if column.null_count else column
    if len(column) == 0:
        return
    wide = column.cast(pa.large_string())
    offsets = np.frombuffer(wide.buffers()[1], np.int64, len(wide) + 1, wide.offset * 8)
    body = wide.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(wide):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), len(wide))
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def number_lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column from one numpy array per row."""
    ends = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(row) for row in rows], out=ends[1:])
    values = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, type=kind))


def list_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; shorter lists are padded with zeros, longer ones cut to ``width``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(column) and (lengths == width).all():
        return flat.reshape(len(column), width).astype(np.float64)
    out = np.zeros((len(column), width))
    starts = np.concatenate([[0], np.cumsum(lengths)])
    for row, (start, length) in enumerate(zip(starts, lengths)):
        use = min(int(length), width)
        out[row, :use] = flat[start:start + use]
    return out


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by ``keys`` so that no group is cut.

    Yields a table of one or more complete groups, and the row at which each
    group starts followed by the number of rows.
    """
    held: list[pa.RecordBatch] = []
    last: list | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        change = _changes(batch, keys)
        first = [batch.column(key)[0].as_py() for key in keys]
        if held and first != last:
            yield _with_starts(held, keys)
            held = []
        if len(change) and batch.num_rows:
            cut = int(change[-1])
            yield _with_starts([*held, batch.slice(0, cut)], keys)
            held = [batch.slice(cut)]
        else:
            held.append(batch)
        last = [batch.column(key)[batch.num_rows - 1].as_py() for key in keys]
    if held:
        yield _with_starts(held, keys)


def _changes(rows: pa.RecordBatch | pa.Table, keys: list[str]) -> np.ndarray:
    """Rows whose key differs from the row before."""
    differs = np.zeros(max(rows.num_rows - 1, 0), bool)
    for key in keys:
        values = rows.column(key).to_numpy() if isinstance(rows, pa.Table) else rows.column(key).to_numpy(zero_copy_only=False)
        differs |= values[1:] != values[:-1]
    return np.flatnonzero(differs) + 1


def _with_starts(batches: list[pa.RecordBatch], keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return table, np.concatenate([[0], _changes(table, keys), [table.num_rows]])
