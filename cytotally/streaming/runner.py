"""Sources, exactly-once sinks and lifecycle management shared by all streaming jobs.

A job stores its output and checkpoints under one location and resumes from there on restart. Output that was written
by another job, or whose checkpoint is missing, is rejected because batches would otherwise be skipped.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cytotally.schema import SCHEMAS
from cytotally.session import default_settings, is_local_mode, get_shuffle_partitions
from cytotally.sources.files import Folder, literal_path
from cytotally.sources.store import Changes, TableStore
from cytotally.workspace import checkpoint, create_local_table

# Process every file the stream has not seen, regardless of its modification time.
MAX_FILE_AGE = "36500d"


class MicroBatch(NamedTuple):
    """A micro-batch's new ``rows`` and its batch id, ``number``."""

    rows: DataFrame
    number: int


BatchHandler = Callable[[MicroBatch, TableStore], Changes]


class CheckpointMismatch(RuntimeError):
    """Raised when a stream's existing output does not match the checkpoint at its location."""


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    num_partitions = (
        spark.sparkContext.defaultParallelism
        if is_local_mode(spark)
        else get_shuffle_partitions(spark)
    )
    return {
        # Stateful partitions are never coalesced, and Spark's default of 200 is far too many for one machine.
        "spark.sql.shuffle.partitions": str(num_partitions),
        # State never expires, so keep it on executor disks rather than on the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Spark would otherwise start one task for each new file, just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_partitions),
    }


@dataclass(frozen=True)
class StreamJob:
    """A job's streaming queries and a function that reads their current output."""

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def run(self, **trigger) -> DataFrame:
        """Run until all queries terminate or one fails, and return the published result.

        ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g. ``processingTime="1 minute"``.
        """
        queries = []
        with default_settings(self.spark, _get_stream_settings(self.spark)):
            try:
                for writer in self.writers:
                    queries.append(writer.trigger(**trigger).start())
                active_queries = queries
                while active_queries:
                    active_queries = [
                        query
                        for query in active_queries
                        if not query.awaitTermination(timeout=1)
                    ]
            finally:
                for query in queries:
                    query.stop()
        return self.result()

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the published result."""
        return self.run(availableNow=True)


def read_feed(
    spark: SparkSession, path: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream instrument messages from a Parquet file or a folder of incoming Parquet files."""
    parent, separator, name = literal_path(path.rstrip("/")).rpartition("/")
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    # The file source only accepts a single file if it is given as a glob pattern.
    return reader.schema(SCHEMAS["sample_feed"]).parquet(
        parent + separator + "{" + name + "}"
    )


def deduplicate_messages(messages: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate messages by ``message_id`` and ``extra_keys``.

    Redeliveries can be arbitrarily late, so there is no watermark; filter first to limit state size. Spark shuffles
    streaming rows before deduplicating them, so each task first drops duplicates within its Arrow batches. This
    prevents a repeatedly redelivered message from skewing one partition.
    """
    keys = ["message_id", *extra_keys]

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return messages.mapInArrow(drop_local_duplicates, messages.schema).dropDuplicates(
        keys
    )


def get_checkpoint_path(location: str, name: str = "store") -> str:
    """Return the checkpoint path of the query that writes the store, or the folder ``name``, at ``location``."""
    return f"{location}/checkpoints/{name}"


def _read_query_id(spark: SparkSession, checkpoint_path: str) -> str | None:
    """Return the query id from the checkpoint metadata, or None if there is no metadata."""
    folder = Folder(spark, checkpoint_path)
    return (
        json.loads(folder.read_text("metadata"))["id"]
        if folder.has("metadata")
        else None
    )


def append_to_folder(df: DataFrame, location: str, name: str) -> DataStreamWriter:
    """Return a writer that appends each row exactly once to the Parquet folder ``<location>/<name>``."""
    spark = df.sparkSession
    path = f"{location}/{name}"
    checkpoint_path = get_checkpoint_path(location, name)
    if (
        not _read_query_id(spark, checkpoint_path)
        and Folder(spark, f"{path}/_spark_metadata").names()
    ):
        raise CheckpointMismatch(
            f"{path} was written by a stream whose checkpoint is not in {checkpoint_path}."
        )
    return df.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint_path
    )


def commit_batches(
    df: DataFrame, location: str, job_name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Return a writer that commits each batch's changes to the store at ``location`` exactly once.

    Each commit records ``job_name``, the query id and the batch id, so a batch replayed after a restart is detected
    and skipped, and another query's batch ids are not mistaken for it.
    """
    spark = df.sparkSession

    def get_validated_source_id(store: TableStore) -> str:
        source_id = (
            f"stream {job_name} {_read_query_id(spark, get_checkpoint_path(location))}"
        )
        for applied_source_id in store.applied:
            if (
                applied_source_id.startswith("stream")
                and applied_source_id != source_id
            ):
                raise CheckpointMismatch(
                    f"{location} was written by '{applied_source_id}', but this is '{source_id}'."
                )
        return source_id

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialise even a replayed batch, since that advances the streaming state. The union moves it to
        # the caller's session, where adaptive query execution is not disabled.
        checkpointed_df = create_local_table(spark, [], batch_df.schema).union(
            checkpoint(batch_df)
        )
        store = TableStore(spark, location)
        source_id = get_validated_source_id(store)
        if store.has_applied(source_id, batch_id + 1):
            raise CheckpointMismatch(
                f"The checkpoint in {location} is older than its store."
            )
        if not store.has_applied(source_id, batch_id):
            store.commit(
                handler(MicroBatch(checkpointed_df, batch_id), store),
                applied={source_id: batch_id},
            )

    get_validated_source_id(TableStore(spark, location))
    return df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", get_checkpoint_path(location)
    )
