"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lastleg
from lastleg.llm.arrays import find_run_starts
from lastleg.sources.files import create_file_atomic, qualify_path, new_scratch_path

SLICE_BYTES = 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = dict[str, pa.Array | np.ndarray | list]

_initialized_contexts: WeakSet = WeakSet()


def write_shared_file(spark: SparkSession, content: bytes, extension: str) -> str:
    """Write a new file to the shared scratch directory and return its qualified path."""
    path = qualify_path(spark, f"{new_scratch_path(spark)}.{extension}")
    create_file_atomic(spark, path, content)
    return path


def initialize_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they don't need it installed.

    Also limit Arrow batches to a few slices, unless the session already sets a limit. With Spark's
    64 MB default, each task would hold two copies of a batch that size off-heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * SLICE_BYTES)
    if spark.sparkContext in _initialized_contexts:
        return
    package_dir = Path(lastleg.__file__).parent
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        spark.sparkContext.addPyFile(write_shared_file(spark, buffer.getvalue(), "zip"))
    _initialized_contexts.add(spark.sparkContext)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so `column` holds at most `SLICE_BYTES` plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        starts = find_run_starts((np.cumsum(sizes) - sizes) // SLICE_BYTES).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply `func` to each slice of `df` without a shuffle. `func` returns a dict of columns."""
    initialize_executors(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in slices(batches, column):
            yield pa.RecordBatch.from_pydict(func(batch_slice), output_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group. The caller must bound the group size."""
    initialize_executors(df.sparkSession)
    output_schema = arrow_schema(schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(func(group), output_schema), schema
    )
