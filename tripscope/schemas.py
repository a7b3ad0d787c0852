"""Table schemas, defined as ordered mappings from column name to SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Raw trip file record.
TRIP_FILE_SCHEMA: Columns = {
    "medallion": "STRING",
    "hack_license": "STRING",
    "vendor_id": "STRING",
    "rate_code": "INT",
    "store_and_fwd_flag": "STRING",
    "pickup_datetime": "TIMESTAMP_NTZ",
    "dropoff_datetime": "TIMESTAMP_NTZ",
    "passenger_count": "INT",
    "trip_time_in_secs": "INT",
    "trip_distance": "DOUBLE",
    "pickup_longitude": "DOUBLE",
    "pickup_latitude": "DOUBLE",
    "dropoff_longitude": "DOUBLE",
    "dropoff_latitude": "DOUBLE",
}

# Raw fare file record.
FARE_FILE_SCHEMA: Columns = {
    "medallion": "STRING",
    "hack_license": "STRING",
    "vendor_id": "STRING",
    "pickup_datetime": "TIMESTAMP_NTZ",
    "payment_type": "STRING",
    "fare_amount": "DOUBLE",
    "surcharge": "DOUBLE",
    "mta_tax": "DOUBLE",
    "tip_amount": "DOUBLE",
    "tolls_amount": "DOUBLE",
    "total_amount": "DOUBLE",
}

# Composite key for joining fares to trips.
TRIP_FARE_JOIN_KEYS = ("medallion", "hack_license", "vendor_id", "pickup_datetime")

# Merged file record: the trip columns followed by the remaining fare columns.
MERGED_FILE_SCHEMA: Columns = {**TRIP_FILE_SCHEMA, **FARE_FILE_SCHEMA}

# The typed trip table. x is longitude and y latitude; distance is in miles, amounts in dollars.
TRIPS_SCHEMA: Columns = {
    "trip_id": "BIGINT",
    "license": "STRING",
    "pickup_ts": "TIMESTAMP_NTZ",
    "dropoff_ts": "TIMESTAMP_NTZ",
    "pickup_x": "DOUBLE",
    "pickup_y": "DOUBLE",
    "dropoff_x": "DOUBLE",
    "dropoff_y": "DOUBLE",
    "vendor_id": "STRING",
    "trip_time_secs": "INT",
    "trip_distance": "DOUBLE",
    "passenger_count": "INT",
    "payment_type": "STRING",
    "surcharge": "DOUBLE",
    "tip_amount": "DOUBLE",
    "total_amount": "DOUBLE",
}

# The members of a GeoJSON feature, each stored as a JSON string.
FEATURE_SCHEMA: Columns = {
    "feature_id": "STRING",
    "properties_json": "STRING",
    "geometry_json": "STRING",
}

# Schemas of the Parquet tables in a data directory, keyed by table name.
TABLE_SCHEMAS: Mapping[str, Columns] = {
    "trips": TRIPS_SCHEMA,
    "raw_trips": TRIP_FILE_SCHEMA,
    "raw_fares": FARE_FILE_SCHEMA,
    "merged_rows": {"row_id": "BIGINT", **dict.fromkeys(MERGED_FILE_SCHEMA, "STRING")},
    "csv_lines": {
        "line_id": "BIGINT",
        "file_name": "STRING",
        "line_no": "BIGINT",
        "line_text": "STRING",
    },
    "vehicle_costs": {
        "medallion": "STRING",
        "vehicle_model": "STRING",
        "cost_per_mile": "DOUBLE",
    },
    "boroughs": {"feature_idx": "BIGINT", **FEATURE_SCHEMA},
    "shapes": {
        "shape_id": "BIGINT",
        "sheet_id": "BIGINT",
        "layer": "STRING",
        **FEATURE_SCHEMA,
    },
    "geojson_files": {"file_id": "BIGINT", "kind": "STRING", "body": "STRING"},
}


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
