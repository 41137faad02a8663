"""Write streaming micro-batches to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lastro.sources.warehouse import Transaction, Warehouse


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch within a transaction.

    The query processes all available data and stops, or triggers at the interval ``every``, such as
    ``5 minutes``. Progress is checkpointed in the warehouse under ``_streams/<name>``. A commit
    marker is published with each batch's writes, so a batch replayed after a restart is not applied
    twice. There is no watermark because past months can always be restated.
    """
    stream_dir = f"_streams/{name}"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        commit_marker = f"{stream_dir}/applied/{batch_id}"
        with warehouse.change() as change:
            if warehouse.folder.exists(commit_marker):
                # A stateful query commits its state only when the batch is consumed.
                batch.write.format("noop").mode("append").save()
                return
            process_batch(change, batch)
            change.stage.folder.write_text(commit_marker, "")
            change.stage.publish(commit_marker)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .option("checkpointLocation", warehouse.folder.path(f"{stream_dir}/checkpoint"))
        .trigger(**trigger)
        .start()
    )
