"""Streaming jobs that depend on the order of a license's trips, which late data can change.

Keyed state would put all trips of a license in one task. These jobs persist their state in tables
instead, and apply the batch operators only to the data affected by each micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    lit,
    log,
    make_dt_interval,
    sequence,
    struct,
)

from tripscope.functions.temporal import SECONDS_PER_DAY, seconds_between, time_block
from tripscope.operators.cleaning import LONGEST_SECONDS, clean
from tripscope.operators.shifts import MAX_BREAK_SECONDS, join_spans, work_spans
from tripscope.operators.timeline import TRIP_ORDER, idle_gaps
from tripscope.operators.zones import ZoneMap
from tripscope.scaling.lineage import checkpoint
from tripscope.sources.stored import (
    PARTITION_COLUMN,
    TOMBSTONE_COLUMN,
    Change,
    UpsertTable,
)
from tripscope.streaming.history import KeyedBatchLog
from tripscope.streaming.runner import StreamingTable, start_update_stream

CONFLICT_SECONDS = 60

_SHIFT_KEY = ("license", "shift_start")


def conflicts(
    trips: DataFrame,
    zones: ZoneMap,
    output: str,
    interval: str | None = None,
    threshold: int = CONFLICT_SECONDS,
) -> StreamingTable:
    """Maintain the positive idle gaps under ``threshold`` seconds; late trips may add or delete rows.

    Time is bucketed into periods long enough that both trips of a conflict start in the same or
    consecutive periods. A new trip is therefore compared only with its license's stored trips in
    the same period and the two adjacent ones. ``threshold`` must not change between restarts.
    """
    period_seconds = LONGEST_SECONDS + threshold
    stream_df = (
        zones.assign(clean(trips), "dropoff_x", "dropoff_y")
        .withColumn("period", time_block("pickup_ts", period_seconds))
        .select("license", *TRIP_ORDER, "zone", "period")
    )
    day_partition = floor(col("period") * period_seconds / SECONDS_PER_DAY).alias(
        PARTITION_COLUMN
    )
    history = KeyedBatchLog(
        stream_df, f"{output}/history", ["license", "period"], day_partition
    )
    table = UpsertTable(trips.sparkSession, f"{output}/conflicts", ["trip_id"])

    def process_batch(batch_df: DataFrame, txn_id: Change) -> bool:
        new_df = checkpoint(batch_df)
        lookup_keys_df = new_df.selectExpr(
            "license", "explode(sequence(period - 1, period + 1)) AS period"
        )
        history_df = history.earlier(lookup_keys_df, txn_id.number)
        history.add(new_df, txn_id.number)
        combined_df = new_df.selectExpr("*", "true AS is_new").union(
            history_df.selectExpr("*", "false")
        )
        gaps = idle_gaps(combined_df, of_next=["trip_id", "period", "is_new"])
        # Trips more than one period apart may have intervening trips that were not loaded.
        changed_gaps = gaps.filter(
            "(is_new OR next_is_new) AND next_period - period <= 1"
        )
        is_conflict = col("gap_seconds").between(1, threshold - 1)
        # Only trips from earlier batches can have a stored conflict that needs a tombstone.
        updates_df = changed_gaps.filter(is_conflict | ~col("is_new"))
        updates_df = updates_df.select(
            "trip_id", "next_trip_id", "license", "zone", "gap_seconds", day_partition
        )
        return table.upsert(
            updates_df.withColumn(TOMBSTONE_COLUMN, ~is_conflict), txn_id
        )

    return StreamingTable(
        start_update_stream(stream_df, process_batch, output, interval), table
    )


def driver_shifts(
    trips: DataFrame,
    output: str,
    interval: str | None = None,
    max_break: int = MAX_BREAK_SECONDS,
) -> StreamingTable:
    """Maintain each license's shifts; a new trip may start a shift, extend one or merge two.

    A batch reads only its own licenses' shifts, from the partitions that may overlap its days.
    """
    table = UpsertTable(trips.sparkSession, output, _SHIFT_KEY)

    def process_batch(batch_df: DataFrame, txn_id: Change) -> bool:
        spans = work_spans(batch_df, max_break)
        if not table.exists():
            return table.upsert(
                _with_shift_partition(join_spans(spans, max_break)), txn_id
            )
        spans = checkpoint(spans)
        partitions = _find_candidate_partitions(table.filed_under(), spans, max_break)
        existing_shifts = checkpoint(
            table.read(partitions, among=spans.select("license"))
        )
        merged_shifts = join_spans(existing_shifts.unionByName(spans), max_break)
        return table.upsert(
            _compute_shift_changes(
                _with_shift_partition(existing_shifts),
                _with_shift_partition(merged_shifts),
            ),
            txn_id,
        )

    required_cols = [
        "license",
        "pickup_ts",
        "dropoff_ts",
        "total_amount",
        "trip_distance",
    ]
    return StreamingTable(
        start_update_stream(
            clean(trips).select(required_cols), process_batch, output, interval
        ),
        table,
    )


def _with_shift_partition(shifts: DataFrame) -> DataFrame:
    """Add partition ``<w>_<n>``: the shift starts in the n-th w-day period and lasts at most w days.

    Widths are 1, 4, 16 or more days, so one very long shift does not widen every lookup.
    """
    duration_days = greatest(
        seconds_between("shift_start", "shift_end") / SECONDS_PER_DAY, lit(1)
    )
    width = F.pow(4, ceil(log(4.0, duration_days))).cast("long")
    period = floor(time_block("shift_start", SECONDS_PER_DAY) / width)
    return shifts.drop("shift_no").withColumn(
        PARTITION_COLUMN, concat_ws("_", width, period)
    )


def _find_candidate_partitions(
    partitions: set[str], spans: DataFrame, max_break: int
) -> set[str]:
    """Return the partitions that may contain a shift within ``max_break`` seconds of any span."""
    break_interval = make_dt_interval(secs=lit(max_break))
    bounds = col("shift_start") - break_interval, col("shift_end") + break_interval
    covered_day = explode(
        sequence(*[time_block(bound, SECONDS_PER_DAY) for bound in bounds])
    )
    days = [day for (day,) in spans.select(covered_day).distinct().collect()]
    widths = {int(partition_value.partition("_")[0]) for partition_value in partitions}
    return {
        f"{width}_{day // width - lookback}"
        for width in widths
        for day in days
        for lookback in (0, 1)
    }


def _compute_shift_changes(
    existing_shifts: DataFrame, merged_shifts: DataFrame
) -> DataFrame:
    """Return new and updated shifts, plus tombstones for those merged away or moved to a new partition."""
    join_key = struct(*_SHIFT_KEY, PARTITION_COLUMN).alias("key")
    value_cols = [
        name
        for name in merged_shifts.columns
        if name not in (*_SHIFT_KEY, PARTITION_COLUMN)
    ]
    return (
        merged_shifts.select(join_key, *value_cols)
        .join(
            existing_shifts.select(join_key, col("n_trips").alias("known_trips")),
            "key",
            "full",
        )
        .filter("NOT n_trips <=> known_trips")
        .selectExpr("key.*", *value_cols, f"n_trips IS NULL AS {TOMBSTONE_COLUMN}")
    )
