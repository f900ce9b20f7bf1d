"""Exactly-once streaming sink that writes micro-batches to a table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablesync.sources.store import TableStore

_LAST_BATCH_KEY = "last batch"


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    apply_batch: Callable[[TableStore, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that writes to the store and resumes from its checkpoint on restart.

    ``trigger_interval`` is the processing-time interval, such as ``"1 minute"``. If omitted, the
    query processes all available data and stops. Each batch ID is committed atomically with the
    batch's writes, so a committed batch that Spark replays after a failure is skipped.
    """

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.progress.get(_LAST_BATCH_KEY, -1):
            with store.atomically():
                apply_batch(store, batch_df)
                store.progress[_LAST_BATCH_KEY] = batch_id

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(apply_batch_once).trigger(**trigger)
    return writer.option("checkpointLocation", f"{store.root}/_checkpoint").start()
