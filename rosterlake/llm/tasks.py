"""Helpers for running NumPy code on Arrow batches in bounded-size chunks.

Task code is pickled by value, so executors need the third-party packages but not this library.
If the session has no Arrow batch size configured, a small one is set. Batches of whole documents
would otherwise use tens of megabytes each, both off-heap and in the Python worker.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.llm.arrays import lengths_to_offsets, find_run_offsets

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]

# Intermediate arrays are roughly ten times the size of the input text.
CHUNK_BYTES = 2 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def map_batches(
    rows: DataFrame,
    func: Callable[..., Iterator[Columns]],
    schema: str,
    **options: object
) -> DataFrame:
    """Run ``func(batches, **options)`` on each partition. It must yield columns keyed by name."""
    arrow_schema = _prepare_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches, **options):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    func: Callable[..., Columns],
    schema: str,
    text: Column,
    *extra_cols: Column,
    **options: object
) -> Column:
    """Build a struct column by running ``func(texts, *extra_cols, **options)`` on row chunks."""
    arrow_schema = _prepare_arrow_schema(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(arrow_schema))]
        for rows in _chunk_slices(pc.binary_length(columns[0]).to_numpy(), CHUNK_BYTES):
            output = func(*(column[rows] for column in columns), **options)
            results.append(
                pa.RecordBatch.from_pydict(output, arrow_schema).to_struct_array()
            )
        return pa.concat_arrays(results)

    return F.arrow_udf(process_batch, schema)(text, *extra_cols)


def chunk_batches(
    batches: Batches, *text_cols: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``size`` bytes in ``text_cols``."""
    for batch in batches:
        lengths = sum(pc.binary_length(batch[name]).to_numpy() for name in text_cols)
        for rows in _chunk_slices(lengths, size):
            yield batch[rows]


def rebatch_by_key(
    batches: Batches, key: str, size: int = 1
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``size`` rows without splitting a group.

    The caller is responsible for keeping the groups small.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        starts = find_run_offsets(batch[key].to_numpy())[:-1]
        if pending and pending[-1][key][-1] == batch[key][0]:
            starts = starts[1:]
        boundaries = np.union1d(
            starts[find_run_offsets(starts // size)[:-1]], starts[-1:]
        )
        offset = 0
        for boundary in boundaries.tolist():
            if pending or boundary > offset:
                yield pa.concat_batches([*pending, batch[offset:boundary]])
            pending, offset = [], boundary
        pending.append(batch[offset:])
    if pending:
        yield pa.concat_batches(pending)


def _prepare_arrow_schema(schema: str) -> pa.Schema:
    conf = SparkSession.active().conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, CHUNK_BYTES)
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return to_arrow_schema(StructType.fromDDL(schema))


def _chunk_slices(lengths: np.ndarray, size: int) -> Iterator[slice]:
    chunk_ids = lengths_to_offsets(lengths)[:-1] // size
    return (
        slice(start, end)
        for start, end in pairwise(find_run_offsets(chunk_ids).tolist())
    )
