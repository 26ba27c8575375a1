"""Run a micro-batch handler over a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_micro_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Call `batch_handler` with each micro-batch and its id, checkpointing under `folder`.

    If `every` is a trigger interval such as `1 minute`, return the running query. Otherwise, process
    all available data and block until the query terminates.
    """
    writer = stream_df.writeStream.foreachBatch(batch_handler).option(
        "checkpointLocation", f"{folder}/progress"
    )
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
