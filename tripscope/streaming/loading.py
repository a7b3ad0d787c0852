"""Streaming jobs that ingest trips and join trips with fares."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tripscope.functions.temporal import SECONDS_PER_DAY, time_block
from tripscope.operators import merging
from tripscope.operators.cleaning import has_plausible_duration, has_coordinates
from tripscope.operators.parsing import screen_trips
from tripscope.operators.zones import ZoneMap
from tripscope.scaling.lineage import checkpoint
from tripscope.scaling.tasks import run_concurrently
from tripscope.schemas import (
    FARE_FILE_SCHEMA,
    TRIP_FARE_JOIN_KEYS,
    MERGED_FILE_SCHEMA,
    TRIP_FILE_SCHEMA,
)
from tripscope.sources.quarantine import STATUS_COLUMN, ValidatedTable, with_status
from tripscope.sources.stored import Change
from tripscope.streaming.history import BatchLog, KeyedBatchLog
from tripscope.streaming.runner import (
    StreamingTable,
    start_append_stream,
    start_update_stream,
)


def ingest_trips(
    raw: DataFrame, zones: ZoneMap, output: str, interval: str | None = None
) -> StreamingTable:
    """Append clean trips with their zones to a table, and quarantine unparseable rows."""
    is_clean = has_plausible_duration() & has_coordinates()
    validated_df = zones.assign_ends(
        screen_trips(raw).filter(col("reject").isNotNull() | is_clean)
    )
    query, sink_table = start_append_stream(
        with_status(validated_df), output, interval, [STATUS_COLUMN]
    )
    return StreamingTable(query, ValidatedTable(sink_table))


def merge_trips_fares(
    trips: DataFrame, fares: DataFrame, output: str, interval: str | None = None
) -> StreamingTable:
    """Join the trip and fare streams, appending each match as soon as both sides have arrived.

    Any row may match again later, so both sides are retained, partitioned by pickup day.
    """
    stream_df = trips.withColumn("is_trip", lit(True)).unionByName(
        fares.withColumn("is_trip", lit(False)), allowMissingColumns=True
    )
    pickup_day = coalesce(time_block("pickup_datetime", SECONDS_PER_DAY), lit(0))
    history = KeyedBatchLog(
        stream_df, f"{output}/history", TRIP_FARE_JOIN_KEYS, pickup_day
    )
    output_log = BatchLog(
        trips.sparkSession,
        f"{output}/pairs",
        stream_df.select(*MERGED_FILE_SCHEMA).schema,
    )

    def process_batch(batch_df: DataFrame, txn_id: Change) -> bool:
        new_df = checkpoint(batch_df)
        history_df = history.earlier(new_df, txn_id.number)
        joined_df = _join_trips_and_fares(new_df, new_df.union(history_df)).union(
            _join_trips_and_fares(history_df, new_df)
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(history.add, new_df, txn_id.number),
                partial(output_log.append, joined_df, txn_id.number),
            ],
        )
        return True

    return StreamingTable(
        start_update_stream(stream_df, process_batch, output, interval), output_log
    )


def _join_trips_and_fares(
    trip_source_df: DataFrame, fare_source_df: DataFrame
) -> DataFrame:
    return merging.merge_trips_fares(
        trip_source_df.filter("is_trip").select(*TRIP_FILE_SCHEMA),
        fare_source_df.filter("NOT is_trip").select(*FARE_FILE_SCHEMA),
    )
