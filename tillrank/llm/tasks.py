"""Helpers for running vectorized code on bounded-size batches inside Spark tasks."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillrank.llm.text import Texts, run_start_mask

Columns = Mapping[str, object]

# Sized so that the arrays for one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Amount of text to combine map-side before a shuffle.
CHUNK_BYTES = 8 << 20

_BATCH_BYTES = 4 << 20
_CELLS_PER_ROW = 1 << 13


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size. The default suits rows much smaller than documents."""
    if spark._jconf.arrowMaxBytesPerBatch() > _BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value and its classes with cloudpickle, as Spark does for closures."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_text_udf(kernel: Callable[..., Columns], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a binary text column plus extra columns and returns a struct.

    ``kernel`` receives each slice of rows as :class:`Texts` followed by Arrow arrays.
    """
    limit_arrow_batch_size(SparkSession.active())
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), ["text", *map(str, range(1, len(columns)))]
        )
        results = [
            pa.record_batch(
                kernel(texts, *batch_slice.columns[1:]), arrow_schema
            ).to_struct_array()
            for texts, batch_slice in iter_text_slices([batch], SLICE_BYTES)
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark doesn't duplicate the call in a filter on its result.
    return F.arrow_udf(apply, StructType.fromDDL(schema)).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to values."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_texts(
    df: DataFrame,
    kernel: Callable[[Texts, pa.RecordBatch], Iterable[Columns]],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map ``kernel`` over slices of a DataFrame with a binary ``text`` column."""

    def process_partition(batches):
        for texts, batch in iter_text_slices(batches, target_bytes):
            yield from kernel(texts, batch)

    return map_batches(df, process_partition, schema)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[Texts, pa.RecordBatch]]:
    """Rebatch rows into slices of about ``target_bytes`` of ``text``, without splitting a text."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        # Add a fixed per-row overhead so that empty texts also count towards the slice size.
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + np.int64(256)
        )
        start = consumed_bytes = 0
        while start < len(batch):
            stop = min(
                len(batch),
                np.searchsorted(cumulative_bytes, consumed_bytes + remaining_bytes) + 1,
            )
            buffered.append(batch[start:stop])
            remaining_bytes -= cumulative_bytes[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = cumulative_bytes[stop - 1]
            if remaining_bytes <= 0:
                yield _combine_text_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield _combine_text_batches(buffered)


def _combine_text_batches(
    batches: list[pa.RecordBatch],
) -> tuple[Texts, pa.RecordBatch]:
    combined = pa.concat_batches(batches)
    return Texts(combined["text"].to_pylist()), combined


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric ``key`` to about ``target_rows``, keeping each key together."""
    buffered = []
    for batch in batches:
        for start in range(0, len(batch), target_rows):
            combined = pa.concat_batches(
                [*buffered, batch[start : start + target_rows]]
            )
            last_group_start = np.flatnonzero(run_start_mask(combined[key].to_numpy()))[
                -1
            ]
            if last_group_start:
                yield combined[:last_group_start]
            buffered = [combined[last_group_start:]]
    yield from buffered


def sum_arrays(
    df: DataFrame,
    compute_arrays: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the element-wise sum of the fixed-shape arrays computed from each partition.

    Partial sums are chunked and reduced in a shuffle, so the driver collects only one array.
    """
    num_cells = math.prod(shape)

    def sum_partition(batches):
        total = np.zeros(num_cells)
        for array in compute_arrays(batches):
            total += array.ravel()
        starts = range(0, num_cells, _CELLS_PER_ROW) if total.any() else []
        chunks = [total[start : start + _CELLS_PER_ROW].tobytes() for start in starts]
        yield {"start": starts, "cells": chunks}

    def merge_partial_sums(batches):
        totals = {}
        for batch in batches:
            for start, chunk in zip(*batch.to_pydict().values()):
                totals[start] = totals.get(start, 0) + np.frombuffer(chunk)
        yield {
            "start": list(totals),
            "cells": [chunk.tobytes() for chunk in totals.values()],
        }

    schema = "start long, cells binary"
    chunks = map_batches(
        map_batches(df, sum_partition, schema).repartition("start"),
        merge_partial_sums,
        schema,
    )
    total = np.zeros(num_cells)
    for start, chunk in chunks.collect():
        total[start : start + _CELLS_PER_ROW] = np.frombuffer(chunk)
    return total.reshape(shape)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into row indices and values. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()
