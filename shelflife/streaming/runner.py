"""Helpers for writing streaming micro-batches to an output folder with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelflife.sources.catalog import Catalog
from shelflife.sources.output import Draft, OutputFolder
from shelflife.sources.scratch import materialize, scratch_space

# Use RocksDB because one state row per asset is too much for executor heaps. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Number of batches for which a stream retains the editions it wrote. Also the cleanup interval.
RETAINED_BATCHES = 32

_settings_lock = Lock()


@contextmanager
def _use_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset `STATE_SETTINGS`. A query copies its session's configuration when it starts."""
    with _settings_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start_batches(
    catalog: Catalog,
    stream_df: DataFrame,
    output: OutputFolder,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's new or updated rows, checkpointing to the output folder.

    Args:
        catalog: The stream's source catalog. The query fails if a new file is missing a column.
        every: A trigger interval such as "1 hour", or None to process all available data and stop.
    """

    def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
        catalog.check_streams()
        process_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(validate_and_process)
        .option("checkpointLocation", f"{output.root}/_checkpoint")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_state_settings(output.spark):
        return writer.start()


def start_editions(
    catalog: Catalog,
    stream_df: DataFrame,
    output: OutputFolder,
    apply_batch: Callable[[DataFrame, Draft], None],
    every: str | None,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Commit each micro-batch as one edition of the output folder.

    Each edition records its batch ID, which makes writes idempotent. If the stream stops between committing the
    edition and saving its checkpoint, the replayed batch is detected and not applied again.

    Args:
        apply_batch: Updates the draft's tables. The batch is materialized, so it can be read multiple times.
        prepare: Reduces or parses the batch during the single pass that materializes it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        notes = output.current().notes
        stream_id = output.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_batch_id = notes.get("batch_id", -1)
        if batch_id < last_batch_id or notes.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"The checkpoint in {output.root} does not belong to its tables."
            )
        if batch_id == last_batch_id:
            # Consume the replayed batch, because the state store only advances when the batch is read.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_space(output.spark), output.next_edition(
            stream_id=stream_id, batch_id=batch_id
        ) as draft:
            # Stateful queries disable adaptive query execution (AQE) in their session, so use the caller's session.
            apply_batch(materialize(prepare(batch_df), reader=output.spark), draft)
        if draft.number % RETAINED_BATCHES == 0:
            output.expire(RETAINED_BATCHES)

    return start_batches(catalog, stream_df, output, process_batch, every)
