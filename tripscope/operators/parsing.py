"""Parse merged trip and fare rows into the typed trip table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tripscope.functions.cells import parse_cell
from tripscope.functions.temporal import EPOCH
from tripscope.scaling.lineage import checkpoint
from tripscope.scaling.ordered import row_index_scan, scan_groups
from tripscope.scaling.tasks import evaluate_once
from tripscope.schemas import MERGED_FILE_SCHEMA, TRIPS_SCHEMA
from tripscope.sources.csv import RAGGED_LINE_REASON
from tripscope.sources.quarantine import filter_rejected

# Source column -> (target column, default for missing values), in file order.
_COLUMN_MAPPING = {
    "hack_license": ("license", "NULL"),
    "vendor_id": ("vendor_id", "NULL"),
    "pickup_datetime": ("pickup_ts", EPOCH),
    "dropoff_datetime": ("dropoff_ts", EPOCH),
    "passenger_count": ("passenger_count", "1"),
    "trip_time_in_secs": ("trip_time_secs", "0"),
    "trip_distance": ("trip_distance", "0"),
    "pickup_longitude": ("pickup_x", "0"),
    "pickup_latitude": ("pickup_y", "0"),
    "dropoff_longitude": ("dropoff_x", "0"),
    "dropoff_latitude": ("dropoff_y", "0"),
    "payment_type": ("payment_type", "NULL"),
    "surcharge": ("surcharge", "0"),
    "tip_amount": ("tip_amount", "0"),
    "total_amount": ("total_amount", "0"),
}

# String columns always parse. All other columns have a default, so null means a parse failure.
_VALIDATED_COLUMNS = {
    source: target
    for source, (target, _) in _COLUMN_MAPPING.items()
    if TRIPS_SCHEMA[target] != "STRING"
}
_IS_VALID_TRIP = " AND ".join(
    [
        f"{RAGGED_LINE_REASON} IS NULL",
        *(f"_{name} IS NOT NULL" for name in _VALIDATED_COLUMNS.values()),
    ]
)
_TRIP_SELECT_EXPRS = [
    "CAST(row_id AS BIGINT) AS trip_id",
    *[f"_{name} AS {name}" for name in list(TRIPS_SCHEMA)[1:]],
]


def parse_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse string columns into trips, retaining the raw columns ``keep`` and dropping bad rows.

    ``row_id`` becomes ``trip_id`` and is generated by ``with_row_id`` if absent. Missing
    timestamps default to 1970-01-01 00:00:00, passenger counts to 1 and all other numbers to 0.
    """
    return (
        _cast_columns(raw).filter(_IS_VALID_TRIP).selectExpr(*_TRIP_SELECT_EXPRS, *keep)
    )


def screen_trips(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse trips like ``parse_trips``, but keep bad rows and flag them with a ``reject`` struct.

    The struct holds the raw fields, ``bad_columns``, ``first_bad_value`` and ``cause``. If a line
    has the wrong number of fields, ``first_bad_value`` is the entire line. In ``strict`` mode, the
    first bad row fails the job instead.
    """
    bad_columns_sql = ", ".join(
        f"IF(_{target} IS NULL, '{source}', NULL)"
        for source, target in _VALIDATED_COLUMNS.items()
    )
    bad_values_sql = ", ".join(
        f"IF(_{target} IS NULL, {source}, NULL)"
        for source, target in _VALIDATED_COLUMNS.items()
    )
    cause_sql = f"IF({RAGGED_LINE_REASON} IS NULL, 'unreadable ' || nullif(_bad, ''), 'the wrong number of fields')"
    validated = evaluate_once(
        _cast_columns(raw), _bad=expr(f"concat_ws(',', {bad_columns_sql})")
    )
    validated = validated.withColumn("_cause", expr(cause_sql))
    if strict:
        error_sql = "raise_error('row ' || row_id || ' has ' || _cause)"
        validated = validated.filter(f"IF(_cause IS NULL, true, {error_sql})")
    reject_sql = f"""struct(
        CAST(row_id AS BIGINT) AS row_id, {", ".join(MERGED_FILE_SCHEMA)},
        array_remove(split(_bad, ','), '') AS bad_columns,
        coalesce({RAGGED_LINE_REASON}, {bad_values_sql}) AS first_bad_value,
        _cause AS cause)"""
    return validated.selectExpr(
        *_TRIP_SELECT_EXPRS, f"IF(_cause IS NULL, NULL, {reject_sql}) AS reject"
    )


def with_row_id(raw: DataFrame) -> DataFrame:
    """Add a zero-based ``row_id``, ordered by a hash of each row's content.

    IDs are unique and independent of input order, file layout and partitioning. Duplicate rows
    may swap IDs, which does not affect the result.
    """
    hashed = raw.selectExpr(
        "*",
        "md5(to_json(struct(*))) AS _digest",
        "monotonically_increasing_id() AS _copy",
    )
    indexed = scan_groups(
        checkpoint(hashed), [], ["_digest", "_copy"], row_id=row_index_scan()
    )
    return indexed.drop("_digest", "_copy")


def split_rejects(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into parsed trips and rejected rows."""
    return parse_trips(raw), filter_rejected(screen_trips(raw))


def with_trip_columns(df: DataFrame) -> DataFrame:
    """Add the trip columns to already typed source rows, using the ``parse_trips`` defaults."""
    return df.withColumns(
        {
            target: expr(
                f"coalesce({source}, CAST({default} AS {TRIPS_SCHEMA[target]}))"
            )
            for source, (target, default) in _COLUMN_MAPPING.items()
            if source in df.columns
        }
    )


def _cast_columns(raw: DataFrame) -> DataFrame:
    if "row_id" not in raw.columns:
        raw = with_row_id(raw)
    if RAGGED_LINE_REASON not in raw.columns:
        raw = raw.withColumn(RAGGED_LINE_REASON, lit(None).cast("string"))
    parsed_cols = {
        f"_{target}": parse_cell(source, TRIPS_SCHEMA[target], default)
        for source, (target, default) in _COLUMN_MAPPING.items()
    }
    validated_cols = {
        f"_{name}": parsed_cols.pop(f"_{name}") for name in _VALIDATED_COLUMNS.values()
    }
    return evaluate_once(raw, **validated_cols).withColumns(parsed_cols)
