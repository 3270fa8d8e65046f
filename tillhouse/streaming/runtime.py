"""Shared streaming components: the order source, deduplication and an exactly-once sink.

No job uses a watermark. Replayed or late lines can arrive months after their order and must still be handled
correctly, so state is never evicted. It is stored in RocksDB rather than on the JVM heap.
"""

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.batches import BatchStore, BatchTable
from tillhouse.sources.schemas import LANDED_SCHEMAS, to_ddl

BatchWriter = Callable[[BatchStore, str, DataFrame], None]

_POLL_SECONDS = 5

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_order_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the landed order feed as a stream, from a folder of incoming Parquet files or a single file."""
    parent, name = posixpath.split(path.rstrip("/"))
    reader = spark.readStream.schema(to_ddl(LANDED_SCHEMAS["orders"]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file when its path is a glob pattern.
    return reader.parquet(posixpath.join(parent, f"{{{name}}}"))


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns across all micro-batches.

    Streaming ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas an aggregation
    combines them map-side. It emits a row in every batch that contains it, so a row is new only if its first and
    last batch timestamps are equal.
    """
    timestamped_df = df.withColumn("_batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def start(
    stream_df: DataFrame,
    folder: str,
    write_batch: BatchWriter,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch of new or changed rows exactly once using ``write_batch``.

    Spark retries an interrupted batch with the same batch ID, and the store skips or overwrites it.

    Args:
        folder: Location of the job's tables and checkpoint. Restarting with the same folder resumes the job.
        trigger_interval: An interval such as ``"1 minute"``. If omitted, the job processes available data and stops.
    """

    def commit_batch(batch_df: DataFrame, epoch_id: int) -> None:
        store = BatchStore(batch_df.sparkSession, folder)
        batch_id = f"{epoch_id:012d}"
        batch_df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # State only advances when a batch is fully evaluated, so force evaluation even if it is already committed.
            batch_df.count()
            store.apply_once(batch_id, lambda: write_batch(store, batch_id, batch_df))
        finally:
            batch_df.unpersist()

    trigger_options = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger_options)
    )
    with _use_state_store_defaults(stream_df.sparkSession):
        return writer.option("checkpointLocation", f"{folder}/_checkpoint").start()


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def make_table_writer(table: BatchTable) -> BatchWriter:
    """Return a writer that writes each micro-batch to ``table`` unchanged."""
    return lambda store, batch_id, batch_df: store.write(table, batch_id, batch_df)


def make_aggregating_writer(
    table: BatchTable,
    to_updates: Callable[[DataFrame], DataFrame],
    **agg_overrides: Column,
) -> BatchWriter:
    """Return a writer that aggregates each micro-batch with a keyed table's existing rows and upserts the result.

    ``to_updates`` maps a micro-batch to the table's schema. Non-key columns are summed unless ``agg_overrides``
    specifies a different aggregate.
    """

    def write_batch(store: BatchStore, batch_id: str, batch_df: DataFrame) -> None:
        updates_df = to_updates(batch_df)
        combined_df = store.read(
            table, only=updates_df.select(*table.key).distinct()
        ).unionByName(updates_df)
        agg_exprs = (
            agg_overrides.get(name, F.sum(name)).alias(name)
            for name in table.schema
            if name not in table.key
        )
        store.write(table, batch_id, combined_df.groupBy(*table.key).agg(*agg_exprs))

    return write_batch


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
