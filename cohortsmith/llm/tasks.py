"""Helpers for running vectorized code inside Spark tasks on size-bounded batch slices."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cohortsmith.functions.columns import ColumnOrName, column
from cohortsmith.session import use_default_settings
from cohortsmith.sinks.location import Location
from cohortsmith.sinks.scratch import allocate_shared_folder

SLICE_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 256

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable in Python workers, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package = Path(__file__).resolve().parents[1]
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(package.parent)), source.read_bytes()
                )
        # Avoid scratch storage: executors that start after scratch cleanup still need the archive.
        target = (
            Location(spark, allocate_shared_folder(spark))
            / f"{package.name}-{uuid4().hex}.zip"
        )
        target.write_bytes(buffer.getvalue())
        sc.addPyFile(target.qualified)
    _shipped_app_ids.add(sc.applicationId)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as it finishes.

    Otherwise they accumulate on executor disks until garbage collection triggers cleanup.
    """
    return use_default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def to_utf8_bytes(text_col: ColumnOrName) -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(text_col).cast("string"), F.lit("")).cast("binary")


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Split batches into slices of about `max_bytes`, yielding each slice's texts and rows.

    The first column must come from `to_utf8_bytes`. An oversized text gets its own slice and is
    never split.
    """
    for batch in batches:
        start = slice_bytes = 0
        for row, size in enumerate(pc.binary_length(batch.column(0)).to_pylist()):
            if slice_bytes and slice_bytes + size > max_bytes:
                yield batch.column(0)[start:row].to_pylist(), batch[start:row]
                # Otherwise Arrow's allocator retains its peak memory for the worker's lifetime.
                pa.default_memory_pool().release_unused()
                start, slice_bytes = row, 0
            slice_bytes += size + ROW_OVERHEAD_BYTES
        if slice_bytes:
            yield batch.column(0)[start:].to_pylist(), batch[start:]


def preaggregate_counts(
    tables: Iterable[pa.Table], max_rows: int = 1 << 19
) -> Iterator[list[pa.Array]]:
    """Partially sum `count` by the other columns, flushing when a merge exceeds `max_rows` keys.

    A key may be emitted more than once, so Spark must do the final aggregation.
    """

    def merge_counts(partials: list[pa.Table]) -> pa.Table:
        names = partials[0].column_names
        grouped = pa.concat_tables(partials).group_by(names[:-1], use_threads=False)
        return grouped.aggregate([("count", "sum")]).rename_columns(names)

    buffered: list[pa.Table] = []
    for table in tables:
        buffered.append(table)
        if sum(map(len, buffered)) > 2 * max_rows:
            buffered = [merge_counts(buffered)]
            if len(buffered[0]) > max_rows:
                yield [values.combine_chunks() for values in buffered.pop().columns]
    if buffered:
        yield [values.combine_chunks() for values in merge_counts(buffered).columns]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence[Any]]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields each batch as one sequence per column."""
    ship_package(df.sparkSession)
    fields = to_arrow_type(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_struct_array(_struct_array(columns, fields))

    return df.mapInArrow(run, schema)


def add_batch_columns(
    df: DataFrame,
    text_col: ColumnOrName,
    func: Callable[..., Sequence[Any]],
    schema: str,
    *,
    more: Sequence[Column] = (),
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF, replacing any with the same names.

    `func` receives a slice of texts as bytes, followed by one Arrow array per column in `more`,
    and returns one sequence per new column. The other columns of `df` never leave the JVM.
    """
    ship_package(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = to_arrow_type(return_type)

    def run(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts, batch in iter_text_slices(
            map(pa.RecordBatch.from_struct_array, inputs), max_bytes
        ):
            yield _struct_array(func(texts, *batch.columns[1:]), fields)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    batch_udf = F.arrow_udf(run, return_type).asNondeterministic()
    temp_col = f"_{uuid4().hex}"
    result_df = df.withColumn(
        temp_col, batch_udf(F.struct(to_utf8_bytes(text_col), *more))
    )
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in return_type.names}
    ).drop(temp_col)


def _struct_array(columns: Sequence[Any], fields: pa.StructType) -> pa.StructArray:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, fields, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(fields))
