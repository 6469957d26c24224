"""Helpers for running NumPy code inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib.resources import files as package_files
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.arrays import find_runs
from footfall.llm.texts import BLOCK_BYTES, TextBlock, iter_text_blocks
from footfall.runtime import scratch_folder, set_defaults
from footfall.sources import files

Columns = Mapping[str, object]
Blocks = Iterator[tuple[pa.RecordBatch, TextBlock]]

PACKED_SCHEMA = "bucket long, records binary"

# Defaults applied unless the session overrides them. Each task holds several off-heap copies of a
# batch, and ten thousand documents are far more than it needs at once.
TEXT_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * BLOCK_BYTES)}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def measure(
    text: Column | str, func: Callable[[TextBlock], Columns], schema: str
) -> Column:
    """Apply ``func`` to blocks of texts and return the per-text results as a struct column."""
    arrow_schema = _prepare_arrow_task(SparkSession.active(), schema)

    @F.arrow_udf(schema)
    def measure_texts(column: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(texts), arrow_schema)
            for _, texts in iter_text_blocks(column)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return measure_texts(
        (F.col(text) if isinstance(text, str) else text).cast("binary")
    )


def map_text_blocks(
    df: DataFrame, func: Callable[[Blocks], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of (record batch, ``text`` block) pairs."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def scan_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            (batch[rows], texts)
            for batch in batches
            for rows, texts in iter_text_blocks(batch["text"])
        )
        return (_to_record_batch(columns, arrow_schema) for columns in func(blocks))

    return df.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        scan_texts, schema
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must keep groups small."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def pack_records(records: np.ndarray, buckets: np.ndarray) -> Columns:
    """Pack fixed-width records into one ``PACKED_SCHEMA`` row per bucket for shuffling.

    One Spark row per record would take several times the record's size. The bytes are transposed
    so that the high bytes of ids are contiguous and compress well during the shuffle.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    byte_planes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0).T
    )
    starts, sizes = find_runs(buckets[order])
    return {
        "bucket": buckets[order[starts]].astype(np.int64),
        "records": [
            byte_planes[:, start : start + size].tobytes()
            for start, size in zip(starts, sizes)
        ],
    }


def unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack one bucket's records from the output of :func:`pack_records`."""
    byte_planes = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
        for payload in packed["records"].to_pylist()
    ]
    return np.ascontiguousarray(np.hstack(byte_planes).T).view(dtype).ravel()


def range_lookup(value: Column, starts: np.ndarray, **columns: np.ndarray) -> Column:
    """Return a struct of ``columns`` and the ``within`` offset for the range containing ``value``.

    Ranges are defined by their ascending ``starts``. They are broadcast, so their count must
    depend on parameters rather than on data volume.
    """
    spark = SparkSession.active()
    schema = ", ".join(f"{name} long" for name in ["within", *columns])
    arrow_schema = _prepare_arrow_task(spark, schema)
    broadcast_ranges = spark.sparkContext.broadcast((starts, columns))

    @F.arrow_udf(schema)
    def look_up_range(values: pa.Array) -> pa.Array:
        range_starts, table = broadcast_ranges.value
        idx = np.searchsorted(range_starts, values.to_numpy(), "right") - 1
        matched = {name: column[idx] for name, column in table.items()}
        return _to_record_batch(
            {"within": values.to_numpy() - range_starts[idx], **matched}, arrow_schema
        ).to_struct_array()

    return look_up_range(value)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, filling missing columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    arrays = [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema]
    return pa.record_batch(arrays, schema=schema)


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    set_defaults(spark, TEXT_SPARK_CONF)
    if spark.sparkContext not in _contexts_with_package:
        _ship_package(spark)
        _contexts_with_package.add(spark.sparkContext)
    return to_arrow_schema(StructType.fromDDL(schema))


def _ship_package(spark: SparkSession) -> None:
    """Ship the library's source to the executors so they don't need it installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("footfall", package_files("footfall"))]
        for name, entry in pending:
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{scratch_folder(spark, 'source')}/footfall-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    spark.sparkContext.addPyFile(fs.makeQualified(hadoop_path).toUri().toString())
