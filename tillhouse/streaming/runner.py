"""Helpers for running streaming queries. Each run resumes from the previous run's checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tillhouse.sources.store import TableStore, Transaction


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that accepts files of any age. By default Spark skips those a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def run_streams(
    writers: Mapping[str, DataStreamWriter], poll_seconds: int | None = None
) -> None:
    """Run a query for each of ``writers``, keyed by checkpoint location. If one query fails, stop them all.

    Queries process the available data and terminate, or poll until stopped if ``poll_seconds`` is set.
    """
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    active_queries = []
    try:
        for checkpoint, writer in writers.items():
            active_queries.append(
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def create_exactly_once_writer(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, Transaction], object],
) -> DataStreamWriter:
    """Create a writer that applies each micro-batch to ``store`` exactly once.

    The batch ID is committed in the same transaction as the batch's changes. If the query stops after that
    commit but before checkpointing, the batch is replayed on restart and skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with store.transaction() as txn:
            if batch_id > txn.version.marks.get(query_id, -1):
                process_batch(batch_df, txn)
                txn.version.marks[query_id] = batch_id

    return stream_df.writeStream.foreachBatch(commit_batch)
