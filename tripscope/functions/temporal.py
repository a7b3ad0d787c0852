"""Wall-clock arithmetic on TIMESTAMP_NTZ columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in a daylight saving transition. Subtraction and field extraction do
not, so only those are used here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayname,
    expr,
    floor,
    hour,
    lit,
    lpad,
    make_dt_interval,
    to_date,
)

from tripscope.functions.columns import as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("long")


def trip_hours(
    pickup: Column | str = "pickup_ts", dropoff: Column | str = "dropoff_ts"
) -> Column:
    """Return the trip duration in whole hours, truncated toward zero (-3599 seconds is 0 hours)."""
    return call_function("div", seconds_between(pickup, dropoff), lit(SECONDS_PER_HOUR))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the hour as a zero-padded string, ``00`` to ``23``."""
    return lpad(hour(timestamp).cast("string"), 2, "0")


def weekday_name(timestamp: Column | str) -> Column:
    """Return the day of the week, ``Mon`` to ``Sun``."""
    return dayname(to_date(timestamp))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def time_block(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the timestamp's bucket index, using epoch-aligned buckets of ``bucket_seconds``."""
    return floor(seconds_between(expr(EPOCH), timestamp) / bucket_seconds)
