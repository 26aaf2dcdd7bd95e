"""Helpers for running NumPy code in Spark tasks: code distribution, batching and aggregation."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantilla.llm.texts import chunk_slices
from plantilla.sources import folders
from plantilla.sources.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | list]

_SUM_BLOCK_SIZE = 4_096


def sanitized_text() -> Column:
    """Return the `text` column, replacing null with "" and malformed UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def iter_text_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks bounded by the size of their `text` column."""
    for batch in batches:
        for chunk_slice in chunk_slices(batch["text"]):
            yield batch[chunk_slice]


def annotate(
    docs_df: DataFrame, func: Callable[..., Columns], schema: str, *input_cols: Column
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to chunks of `text` and `input_cols`.

    No shuffle is needed, and the other columns never leave the JVM. Existing columns with the same
    name as an output column are replaced.
    """
    arrow_schema = _prepare_arrow_task(docs_df, schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(c[chunk_slice] for c in columns))
            for chunk_slice in chunk_slices(columns[0])
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    result_col = F.arrow_udf(process_batch, schema)(sanitized_text(), *input_cols)
    # The inline generator stops Spark from re-evaluating the UDF when its output is filtered.
    return docs_df.drop(*arrow_schema.names).select("*", F.inline(F.array(result_col)))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Map each partition's Arrow batches to any number of output batches with `schema`."""
    arrow_schema = _prepare_arrow_task(df, schema)
    return df.mapInArrow(
        lambda batches: (_to_record_batch(c, arrow_schema) for c in func(batches)),
        schema,
    )


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to rows with `schema`. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_task(df, schema)
    grouped = df.groupBy(*key_cols)
    return grouped.applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)), schema
    )


def sum_over_tasks(
    df: DataFrame, func: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply `func` to each partition and sum the resulting arrays of `shape` element-wise.

    The arrays are split into blocks that executors sum incrementally, so the driver collects a
    single array regardless of the number of tasks.
    """

    def split_into_blocks(batches: Batches) -> Iterator[Columns]:
        values = func(batches).ravel()
        blocks = {
            offset: values[offset : offset + _SUM_BLOCK_SIZE]
            for offset in range(0, len(values), _SUM_BLOCK_SIZE)
        }
        yield _serialize_blocks(
            {offset: block for offset, block in blocks.items() if block.any()}
        )

    schema = "start long, dtype string, block binary"
    blocks_df = map_batches(df, split_into_blocks, schema).repartition("start")
    sums_df = map_batches(
        blocks_df, lambda batches: [_serialize_blocks(_sum_blocks(batches))], schema
    )
    total = np.zeros(shape)
    for start, block in _sum_blocks(sums_df.toArrow().to_batches()).items():
        total.ravel()[start : start + len(block)] = block
    return total


@contextmanager
def temporary_broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast `value` for the duration of the context and destroy all copies on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def _serialize_blocks(blocks: dict[int, np.ndarray]) -> Columns:
    values = blocks.values()
    return (
        [*blocks],
        [block.dtype.str for block in values],
        [block.tobytes() for block in values],
    )


def _sum_blocks(batches: Batches) -> dict[int, np.ndarray]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, dtype, block in zip(*batch.columns, strict=True):
            values = np.frombuffer(block.as_py(), dtype.as_py()).astype(np.float64)
            sums[start.as_py()] = sums.get(start.as_py(), 0) + values
    return sums


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*columns], schema=arrow_schema)


def _prepare_arrow_task(df: DataFrame, schema: str) -> pa.Schema:
    _ship_package(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


@lru_cache(maxsize=1)
def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors as a zip, unless it was submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark, 'package')}.zip"
    folders.create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
