"""Helpers for running this package's vectorized code inside Spark tasks."""

import io
import threading
from collections.abc import Callable, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import spendloom
from spendloom.llm.words import SLICE_BYTES, batch_slices
from spendloom.sources.files import Folder
from spendloom.sources.workspace import scratch_path

_shipping_lock = threading.Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it doesn't have to be installed there."""
    with _shipping_lock:
        if spark.sparkContext not in _shipped_contexts:
            _add_package(spark)
            _shipped_contexts.add(spark.sparkContext)


def _add_package(spark: SparkSession) -> None:
    root = Path(spendloom.__file__).parent
    if not root.is_dir():
        return  # The package was imported from an archive, which spark-submit already distributes.
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in root.rglob("*.py"):
            archive.write(module, module.relative_to(root.parent))
    folder = Folder(spark, scratch_path(spark, "code"))
    name = f"{root.name}-tasks.zip"
    folder.write(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.location}/{name}")


def with_text_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    schema: str,
    batch_fn: Callable[..., Sequence[np.ndarray | pa.Array]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``batch_fn`` takes one Arrow array per input and returns one array per new column. The first input holds the texts.
    To bound task memory, each call receives at most ``slice_bytes`` of text, or a single longer text.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def evaluate(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in batch_slices(columns[0], slice_bytes):
            results = batch_fn(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(result).cast(field.type)
                for result, field in zip(results, fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(chunks)

    ship_package(df.sparkSession)
    # Mark the UDF nondeterministic, or Spark would inline it into each filter on its result, with a Python worker per copy.
    udf = F.arrow_udf(evaluate, struct).asNondeterministic()
    temp_col = f"computed_{uuid4().hex}"
    output_columns = {name: F.col(temp_col)[name] for name in struct.names}
    return (
        df.withColumn(temp_col, udf(*inputs)).withColumns(output_columns).drop(temp_col)
    )
