"""Tests for zone lookups, route crossings and per-zone traffic."""

import math

import pytest
from pyspark.errors import PySparkException

from tests.builders import (
    EAST,
    WATER,
    WEST,
    features,
    polygon,
    ring,
    table,
    make_trip,
    trips,
    zone_features,
)
from tests.comparison import assert_rows_equal, run_duckdb_query, rows_of
from tripscope.operators import traffic
from tripscope.operators.spatial.nearest import nearest_zone
from tripscope.operators.spatial.routes import route_crossings, routes_crossing_zones
from tripscope.operators.zones import ZoneMap
from tripscope.plans import shared_sql
from tripscope.plans.zones import approx_active_drivers
from tripscope.sources.tables import create_small_dataframe

ZONE_LOOKUP_CASES = {
    "well inside": (*WEST, "West"),
    "level with a corner of the lake": (-74.19, 40.72, "West"),
    "a millionth inside": (-74.000001, 40.65, "West"),
    "in the lake": (-74.17, 40.73, "NA"),
    "on the island": (-74.15, 40.75, "Île"),
    "on the shore of the lake": (-74.15, 40.72, "NA"),
    "on a shared border": (-74.0, 40.65, "NA"),
    "on a corner": (-74.2, 40.8, "NA"),
    "in an overlap": (-73.85, 40.75, "East"),
    "on a border inside another zone": (-73.8, 40.75, "Cape"),
    "on a slanting border": (-73.700001, 40.800001, "NA"),
    "just inside a slanting border": (-73.700001, 40.8, "Cape"),
    "at zero": (0.0, 0.0, "NA"),
    "off the globe": (1e300, -1e300, "NA"),
    "unknown": (None, 40.65, "NA"),
}


def create_points(spark, cases):
    rows = [(name, x, y) for name, (x, y, *_) in cases.items()]
    return create_small_dataframe(
        spark, rows, {"name": "STRING", "x": "DOUBLE", "y": "DOUBLE"}
    )


def test_assigns_first_zone_that_strictly_contains_point(spark, either_plan):
    zoned_df = ZoneMap(zone_features(spark)).assign(
        create_points(spark, ZONE_LOOKUP_CASES), "x", "y"
    )
    assert_rows_equal(
        zoned_df, [(name, *case) for name, case in ZONE_LOOKUP_CASES.items()]
    )


def test_priority_is_code_then_area_then_feature_order(spark):
    vertices = [
        [-74.013, 40.701],
        [-73.907, 40.733],
        [-73.951, 40.817],
        [-74.031, 40.779],
    ]
    ranked_df = ZoneMap(
        features(
            spark,
            (2, "other code", polygon(ring(0, 0, 9, 9))),
            (1, "small", polygon(ring(0, 0, 1, 1), ring(0.001, 0.001, 0.999, 0.999))),
            (1, "first twin", polygon([*vertices, vertices[0]])),
            (1, "redrawn twin", polygon([*vertices[2:], *vertices[:3]][::-1])),
        )
    ).ranked()
    assert [row.zone for row in ranked_df.orderBy("priority").collect()] == [
        "first twin",
        "redrawn twin",
        "small",
        "other code",
    ]
    assert ranked_df.filter("zone LIKE '%twin'").select("area").distinct().count() == 1


def test_zone_map_rejects_feature_without_name(spark):
    unnamed_features_df = zone_features(spark).selectExpr(
        "feature_idx", "geometry_json", """'{"boroughCode": 1}' AS properties_json"""
    )
    with pytest.raises(PySparkException, match="lacks the string property borough"):
        ZoneMap(unnamed_features_df)


def test_empty_zone_map_assigns_na(spark):
    zoned_df = ZoneMap(table(spark, "boroughs", [])).assign_ends(
        trips(spark, make_trip())
    )
    assert_rows_equal(zoned_df.select("pickup_zone", "dropoff_zone"), [("NA", "NA")])


def test_nearest_zone_at_any_distance(spark, zones):
    cases = {
        "inside": WEST,
        "on a shared border": (-74.0, 40.65, "West", 0.0),
        "below a shared border": (-74.0, 40.5, "West", 0.1),
        "in the lake near the island": (-74.15, 40.735, "Île", 0.005),
        "halfway to the island": (-74.15, 40.73, "West", 0.01),
        "swapped": (40.7, -74.0, "Cape", math.hypot(114.3, 114.7)),
        "far off the globe": (-1e6, 40.7, "West", 1e6 - 74.2),
    }
    nearest_df = nearest_zone(create_points(spark, cases), "name", "x", "y", zones)
    assert_rows_equal(
        nearest_df, [(name, *case[2:]) for name, case in cases.items() if case[2:]]
    )


def test_route_crossing_requires_interior_and_exterior_points(spark, zones):
    routes = [
        (WEST, EAST, ["West", "East"]),
        (WEST, (-74.0, 40.65), []),
        ((-74.0, 40.5), (-74.0, 40.9), []),
        ((-74.3, 40.7), (-74.1, 40.9), []),
        ((-74.3, 40.5), (-74.15, 40.65), ["West"]),
        ((-74.2, 40.65), (-74.0, 40.65), []),
        ((-74.19, 40.72), (-74.1, 40.72), []),
        ((-74.19, 40.75), (-74.1, 40.75), ["West", "Île"]),
        ((-740.0, 40.65), (400.0, 40.65), ["West", "East"]),
        ((-74.0, 40.65), (-74.0, 40.65), []),
    ]
    trips_df = trips(
        spark, *[make_trip(pickup=start, dropoff=end) for start, end, _ in routes]
    )
    assert_rows_equal(
        route_crossings(trips_df, zones).select("trip_id", "zone"),
        [
            (trip_id, zone)
            for trip_id, (_, _, crossed_zones) in enumerate(routes, 1)
            for zone in crossed_zones
        ],
    )
    assert_rows_equal(
        routes_crossing_zones(trips_df, zones),
        [("West", 4, 1), ("East", 2, 1), ("Île", 1, 1), ("Cape", 0, 0)],
    )


def test_zone_flow_shares_are_relative_to_origin(spark, zones):
    trips_df = trips(
        spark,
        make_trip(dropoff=EAST),
        make_trip(0, 200, dropoff=EAST, tip_amount=2.0),
        make_trip(),
        make_trip(dropoff=WATER),
    )
    assert_rows_equal(
        traffic.zone_flows(trips_df, zones, cost_per_mile=1),
        [
            ("West", "East", 2, 0.5, 400.0, 1.5, 9.0),
            ("West", "West", 1, 0.25, 600.0, 1.0, 9.0),
            ("West", "NA", 1, 0.25, 600.0, 1.0, 9.0),
        ],
    )


def test_approx_active_drivers_is_within_tolerance(spark, data_dir):
    exact_sql = f"""WITH {shared_sql.CLEAN}, {shared_sql.zoned("clean")}
        SELECT pickup_zone, pickup_ts::DATE AS day, count(*), count(DISTINCT license)
        FROM zoned GROUP BY pickup_zone, ROLLUP (day)"""
    estimates = rows_of(approx_active_drivers(spark, data_dir))
    for actual, expected in zip(
        estimates, rows_of(run_duckdb_query(exact_sql, data_dir)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])


def test_duplicate_trips_do_not_change_driver_estimate(spark, zones):
    base_trip_df = trips(spark, make_trip()).drop("license")
    unique_df = base_trip_df.selectExpr(
        "*", "explode(transform(sequence(1, 20000), n -> string(n))) AS license"
    )
    estimates = {
        row.n_drivers
        for trips_df in (unique_df, unique_df.union(unique_df).repartition(7))
        for row in traffic.approx_active_drivers(trips_df, zones).collect()
    }
    assert len(estimates) == 1
    assert estimates.pop() == pytest.approx(20000, rel=0.03)
