"""Helpers for reading a landing folder as a stream and running streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ticketmart.storage.tables import Table


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    max_batch_bytes: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive in a folder or its subfolders as a stream.

    A streaming aggregation keeps one state store per shuffle partition, and that number cannot change after
    the first run. ``state_partitions`` sets it for this stream only, using a separate session.
    """
    if state_partitions:
        spark = spark.newSession()
        spark.conf.set("spark.sql.shuffle.partitions", state_partitions)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(folder)


def start(
    writer: DataStreamWriter, target: Table, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint stored next to the target table.

    With a trigger ``interval`` such as ``"5 minutes"`` it keeps running; without one it processes
    all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{target.path}.progress")
        .trigger(**trigger)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
