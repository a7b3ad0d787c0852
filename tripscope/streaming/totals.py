"""Running totals. Each micro-batch upserts only the rows that it changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from tripscope.functions.money import COST_PER_MILE, gain
from tripscope.functions.temporal import SECONDS_PER_DAY, hour_start, time_block
from tripscope.operators import profit
from tripscope.operators.cleaning import clean
from tripscope.operators.zones import ZoneMap
from tripscope.scaling.lineage import checkpoint
from tripscope.schemas import TRIPS_SCHEMA
from tripscope.sources.stored import PARTITION_COLUMN, Change, UpsertTable
from tripscope.streaming.history import KeyedBatchLog
from tripscope.streaming.runner import StreamingTable, start_update_stream


def zone_hour_counts(
    trips: DataFrame,
    zones: ZoneMap,
    output: str,
    interval: str | None = None,
    cost_per_mile: float = COST_PER_MILE,
) -> StreamingTable:
    """Maintain hourly drop-off count, mean tip and gain per zone; late trips update their hour."""
    hourly_totals = (
        zones.assign(clean(trips), "dropoff_x", "dropoff_y")
        .groupBy("zone", hour_start("dropoff_ts").alias("hour_start"))
        .agg(
            count("*").alias("n_trips"),
            avg("tip_amount").alias("mean_tip"),
            F.sum(gain(cost_per_mile=cost_per_mile)).alias("gain"),
        )
        .withColumn(PARTITION_COLUMN, time_block("hour_start", SECONDS_PER_DAY))
    )
    table = UpsertTable(trips.sparkSession, output, ["zone", "hour_start"])
    return StreamingTable(
        start_update_stream(hourly_totals, table.upsert, output, interval), table
    )


def driver_profit(
    trips: DataFrame,
    output: str,
    interval: str | None = None,
    cost_per_mile: float = COST_PER_MILE,
) -> StreamingTable:
    """Maintain each license's profit, deduplicating resent trips on all columns except ``trip_id``.

    Trip history is partitioned by pickup day, and a batch reads only the days it contains.
    """
    stream_df = clean(trips).select(
        [name for name in TRIPS_SCHEMA if name != "trip_id"]
    )
    pickup_day = time_block("pickup_ts", SECONDS_PER_DAY)
    history = KeyedBatchLog(
        stream_df, f"{output}/history", stream_df.columns, pickup_day
    )
    table = UpsertTable(trips.sparkSession, f"{output}/profit", ["license"])

    def process_batch(batch_df: DataFrame, txn_id: Change) -> bool:
        distinct_df = checkpoint(batch_df.distinct())
        new_df = checkpoint(
            distinct_df.exceptAll(history.earlier(distinct_df, txn_id.number))
        )
        history.add(new_df, txn_id.number)
        totals = profit.driver_totals(new_df)
        if table.exists():
            existing_totals = table.read(among=new_df.select("license")).select(
                *totals.columns
            )
            sum_exprs = [F.sum(name).alias(name) for name in totals.columns[1:]]
            totals = totals.union(existing_totals).groupBy("license").agg(*sum_exprs)
        profit_df = profit.with_gain(
            totals, "sum_amount", "sum_distance", cost_per_mile
        )
        # The table grows with the number of licenses, not over time, so one partition is enough.
        return table.upsert(profit_df.withColumn(PARTITION_COLUMN, lit("all")), txn_id)

    return StreamingTable(
        start_update_stream(stream_df, process_batch, output, interval), table
    )
