"""Materialize intermediate tables in the cluster's shared checkpoint directory, where they survive executor loss."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files

_materialized_folders: WeakKeyDictionary[DataFrame, files.ManagedFolder] = (
    WeakKeyDictionary()
)
_temporary_folders: ContextVar[list[files.ManagedFolder] | None] = ContextVar(
    "temporary copies", default=None
)

_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, in which MLlib's own checkpoints go too.

    A session on a single machine that names none uses a folder in its warehouse directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> files.ManagedFolder:
    """Create an empty folder in the checkpoint directory. It exists until removed or until the application exits."""
    return files.ManagedFolder(
        spark, get_checkpoint_dir(spark), f"tillhouse-{uuid4().hex}"
    )


def create_scratch_path(spark: SparkSession) -> str:
    """Create a scratch folder that is deleted on application exit and return its path."""
    return create_scratch_folder(spark).path


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, computing it once and truncating its lineage.

    Unlike ``checkpoint()``, a Parquet copy is compressed, supports column pruning, and gives the optimizer
    accurate size statistics. ``compact`` enables stronger compression. Use it only for fact tables: a table of keys
    would compress so well that the optimizer would mistake it for being small enough to broadcast.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    if (tracked_folders := _temporary_folders.get()) is not None:
        tracked_folders.append(folder)
    path = f"{folder.path}/rows"
    rows.write.options(**(_COMPACT_WRITE_OPTIONS if compact else {})).partitionBy(
        *partition_by
    ).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    materialized_df = (
        materialized_df.select(*rows.columns) if partition_by else materialized_df
    )
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        folder = _materialized_folders.pop(df, None)
        if folder is not None:
            folder.remove()


@contextmanager
def temporary_copies() -> Iterator[None]:
    """On exit, delete everything that ``materialize`` wrote within the block or decorated function."""
    tracked_folders = []
    token = _temporary_folders.set(tracked_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()
