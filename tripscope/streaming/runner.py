"""Read file streams, and start or resume streaming jobs.

A job checkpoints to ``<output>/_progress`` and resumes from there. With a trigger ``interval``
such as ``1 minute`` it runs until stopped; without one it processes all available data and exits.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tripscope.schemas import TABLE_SCHEMAS, to_ddl
from tripscope.sources.stored import Change, ReadableTable


class StreamingTable(NamedTuple):
    """A streaming query and its output table, which can be read at any time."""

    query: StreamingQuery
    table: ReadableTable

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


class FileSinkTable(NamedTuple):
    """A directory of Parquet files written by a streaming file sink."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` with the declared schema of ``table_name``."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def start_append_stream(
    df: DataFrame, output: str, interval: str | None, partition_by: Sequence[str] = ()
) -> StreamingTable:
    """Append the stream to ``<output>/rows``; Spark's file sink writes each batch exactly once."""
    sink_table = FileSinkTable(df.sparkSession, f"{output}/rows", df.schema)
    writer = _build_stream_writer(df, output, interval).partitionBy(*partition_by)
    return StreamingTable(writer.start(sink_table.path, "parquet"), sink_table)


def start_update_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, Change], bool],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new and updated rows to ``write_batch``.

    A batch replayed after a restart has the same ``Change``, so writes can be idempotent.
    ``write_batch`` returns False if it skipped the batch as already committed.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, Change("stream", batch_id)):
            # Force evaluation: Spark commits a batch's state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return (
        _build_stream_writer(df, output, interval)
        .outputMode("update")
        .foreachBatch(on_batch)
        .start()
    )


def _build_stream_writer(
    df: DataFrame, output: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return df.writeStream.option("checkpointLocation", f"{output}/_progress").trigger(
        **trigger
    )
