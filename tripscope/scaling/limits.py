"""Size thresholds for choosing an execution plan. They affect speed and memory, never results."""

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.tripscope.broadcastBytes"
GROUP_ROWS_KEY = "spark.tripscope.groupRows"


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether a table of ``n_bytes`` is within the broadcast threshold."""
    return n_bytes <= int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_KEY, str(32 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
