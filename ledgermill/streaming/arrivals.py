"""Helpers for reading tables as file streams and processing them in bounded micro-batches.

These streams have no watermark: files and log records can arrive days late and must still be processed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgermill import schemas
from ledgermill.session import set_defaults
from ledgermill.sources import files
from ledgermill.sources.tables import table_path
from ledgermill.sources.workspace import dropping_intermediates

# Maximum total file size per micro-batch, used unless the caller sets a file count limit.
BYTES_PER_BATCH = 16 << 30

# Without a watermark, state is never evicted, so it must be stored off-heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int | None
) -> DataFrame:
    """Read a crawler table as a Parquet file stream."""
    path = table_path(data_dir, table_name)
    schema = schemas.TABLES[table_name]
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob.
        path = table_path(data_dir, f"{{{table_name}}}")
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(maxFileAge="36500d", **rate_limit)
    return reader.schema(schema).parquet(path).select(*schemas.columns(schema))


def deduplicate_stream(
    stream_df: DataFrame, keys: list[str] | None = None
) -> DataFrame:
    """Drop duplicate rows from a stream. If given, ``keys`` must identify a row and are used as the state key.

    Spark's streaming deduplication shuffles every duplicate to the single task that holds its state.
    To reduce the shuffle, each task first deduplicates its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, out_dir: str
) -> None:
    """Process all files that have arrived since the last checkpoint in ``out_dir``, then stop."""
    checkpointed_writer = writer.option(
        "checkpointLocation", f"{out_dir}/stream_checkpoint"
    ).trigger(availableNow=True)
    # A streaming query copies the session config on start, so the config can be restored right after.
    temp_conf_keys = set_defaults(spark, _ROCKSDB_STATE_CONF)
    try:
        query = checkpointed_writer.start()
    finally:
        for key in temp_conf_keys:
            spark.conf.unset(key)
    query.awaitTermination()


def run_foreach_batch(
    stream_df: DataFrame, out_dir: str, batch_fn: Callable[[DataFrame, int], object]
) -> None:
    """Call `run_available_now`, passing each micro-batch's new or updated rows and its ID to ``batch_fn``.

    After an interruption the last batch is replayed with the same ID, so ``batch_fn`` must be
    idempotent and overwrite its previous output for that ID.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        dropping_intermediates()(batch_fn)
    )
    run_available_now(stream_df.sparkSession, writer, out_dir)
