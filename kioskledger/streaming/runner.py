"""Write a stream to an output folder with exactly-once micro-batch processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from kioskledger.storage.store import Draft, Snapshot, empty_frame, publishing

BatchStep = Callable[[Draft, DataFrame], object]


def commit_batch(
    output: str, process_batch: BatchStep, batch: DataFrame, batch_id: int
) -> None:
    """Process a batch and commit its ID atomically with its tables, making replays idempotent."""
    txn = Draft(batch.sparkSession, output)
    last_batch_id = txn.notes.get("last_batch", -1)
    if batch_id not in (last_batch_id, last_batch_id + 1):
        raise RuntimeError(
            f"{output} holds batch {last_batch_id}, but its progress is at {batch_id}"
        )
    if batch_id > last_batch_id:
        process_batch(txn, batch)
        txn.notes["last_batch"] = batch_id
        txn.commit()


def run_stream(
    stream: DataFrame,
    output: str,
    process_batch: BatchStep,
    interval: str | None = None,
) -> Snapshot:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint in ``output``.

    Without an ``interval``, the query processes all available data and stops. With one, such as
    ``"5 minutes"``, it runs on a processing-time trigger until it is stopped.
    """
    spark = stream.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.option("checkpointLocation", f"{output}/progress")
        .foreachBatch(
            lambda batch, batch_id: commit_batch(output, process_batch, batch, batch_id)
        )
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if not Snapshot(spark, output).version:
        # No data has arrived yet. Create empty tables so that readers do not find them missing.
        with publishing(spark, output) as txn:
            process_batch(txn, empty_frame(spark, stream.schema))
    return Snapshot(spark, output)
