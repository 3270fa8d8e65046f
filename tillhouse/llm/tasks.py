"""Execution helpers for corpus operators: NumPy UDFs over size-bounded text batches, and eager shuffle cleanup."""

import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

MAX_BATCH_BYTES = 4 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``MAX_BATCH_BYTES``, unless the session already configures a limit.

    Spark's default is tuned for narrow rows: the intermediate arrays for that much text would take gigabytes.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(MAX_BATCH_BYTES))


def iter_batch_slices(texts: Sequence[bytes], max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices covering ``texts``, ending each one once its size reaches ``max_bytes``."""
    start = batch_bytes = 0
    for end, text in enumerate(texts, start=1):
        batch_bytes += len(text) + 1
        if batch_bytes >= max_bytes or end == len(texts):
            yield slice(start, end)
            start, batch_bytes = end, 0


def map_text_batches(
    documents: DataFrame,
    func: Callable,
    return_type: str,
    *extra_cols: Column,
    max_bytes: int = 1 << 19
) -> Column:
    """Apply ``func`` to batches of texts and return a column of ``return_type`` with one value per row.

    ``func`` receives about ``max_bytes`` of whole UTF-8 texts, with nulls as empty, followed by the matching rows of
    each of ``extra_cols`` as Arrow arrays. It must return an Arrow array or a value convertible to one.
    """
    limit_arrow_batch_size(documents.sparkSession)
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        texts = columns[0].to_pylist()
        results = (
            func(texts[batch], *(column[batch] for column in columns[1:]))
            for batch in iter_batch_slices(texts, max_bytes)
        )
        return pa.chunked_array(
            [pa.array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    return F.arrow_udf(evaluate, sql_type)(text_or_empty().cast("binary"), *extra_cols)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each action completes, instead of waiting for garbage collection.

    A job that materializes every step never rereads them, so it only needs disk space for its largest step.
    """
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)
