"""Column expressions for fares, operating costs and profit, in dollars."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

from tripscope.functions.columns import as_column

# The average cost of owning and operating a car, in dollars per mile.
COST_PER_MILE = 0.61


def cost(
    distance: Column | str, cost_per_mile: Column | float = COST_PER_MILE
) -> Column:
    """Compute the cost of driving ``distance`` miles."""
    return as_column(distance) * cost_per_mile


def gain(
    amount: Column | str = "total_amount",
    distance: Column | str = "trip_distance",
    cost_per_mile: Column | float = COST_PER_MILE,
) -> Column:
    """Compute profit as revenue, including tips, minus mileage cost."""
    return as_column(amount) - cost(distance, cost_per_mile)


def fare_excluding_tip(
    total: Column | str = "total_amount", tip: Column | str = "tip_amount"
) -> Column:
    """Compute the pre-tip total: the metered fare plus surcharges, tax and tolls."""
    return as_column(total) - as_column(tip)


def clamp_non_negative(amount: Column | str) -> Column:
    """Replace negative or null amounts with 0."""
    return greatest(amount, lit(0.0))
