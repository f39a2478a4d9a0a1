"""Helpers for running the streaming jobs.

Each job is a class constructed with an output directory. Its ``writer`` method takes the input stream and
returns a ``DataStreamWriter`` with the checkpoint location set; the caller chooses the trigger. Restarting
a job with the same directory resumes it without losing or duplicating input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rankloom.plans.workspace import scratch_scope


def for_each_batch(
    stream: DataFrame, output: str, batch_handler: Callable[[str, DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``batch_handler`` with an ID that is stable across replays."""

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_scope():
            batch_handler(f"batch-{epoch_id}", batch_df)

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output}/checkpoint"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all input that has arrived so far, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
