"""Write a stream to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.schemas import Table
from shelfpulse.session import apply_defaults
from shelfpulse.sources.files import HadoopFolder
from shelfpulse.sources.store import Store


class CheckpointMismatchError(RuntimeError):
    """A stream's checkpoint does not match the store's recorded progress, so its batch IDs refer to other data."""


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream with the table's schema."""
    apply_defaults(spark)
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(table.ddl).options(**options).parquet(folder)


def checkpoint_path(store_root: str, name: str) -> str:
    return f"{store_root}/streams/{name}"


def start(
    stream: DataFrame,
    store_root: str,
    name: str,
    stage_batch: Callable[[Store, DataFrame], Store],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Apply `stage_batch` to each micro-batch of a stream and commit the staged writes.

    The batch ID is committed atomically with the data. If the job stops between that commit and Spark's own,
    the batch is replayed on restart and skipped, so no batch is lost or applied twice. If the checkpoint was
    lost or reset, batch IDs start over; the stream then fails instead of silently skipping batches.
    """
    last_batch_key = f"last_batch.{name}"
    query_id_key = f"query_id.{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store.open(stream.sparkSession, store_root)
        query_id = HadoopFolder(
            stream.sparkSession, checkpoint_path(store_root, name)
        ).read_json("metadata")["id"]
        last_batch_id = store.marks.get(last_batch_key, -1)
        if store.marks.get(query_id_key, query_id) != query_id or batch_id not in (
            last_batch_id,
            last_batch_id + 1,
        ):
            raise CheckpointMismatchError(
                f"{store.root} holds batch {last_batch_id} of {name} from another checkpoint"
            )
        if batch_id > last_batch_id:
            stage_batch(store, batch_df).mark(last_batch_key, batch_id).mark(
                query_id_key, query_id
            ).commit()
        else:
            # Stateful operators save their state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return start_foreach_batch(
        stream, store_root, name, commit_batch, output_mode, every
    )


def start_foreach_batch(
    stream: DataFrame,
    store_root: str,
    name: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a `foreachBatch` query that is checkpointed inside the target store.

    If `every` is a trigger interval, such as '5 minutes', the query keeps running. Otherwise it stops once caught up.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path(store_root, name))
        .foreachBatch(handle_batch)
        .trigger(**trigger)
        .start()
    )
