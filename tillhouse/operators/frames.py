"""Helpers for working with multiple DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with distinct column names into one row, without a join."""
    unioned_df = union_all(summaries)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few parameter rows. Using Arrow gives the optimizer size statistics."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def create_empty_table(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    return (
        spark.range(1)
        .select(
            *(
                F.lit(None).cast(data_type).alias(name)
                for name, data_type in schema.items()
            )
        )
        .limit(0)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Submit independent Spark actions concurrently and return their results in order.

    This keeps the cluster busy while one action is in a stage with low parallelism. Actions inherit the caller's job
    group, scheduler pool and context variables. After a failure, actions that have not started are cancelled.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
