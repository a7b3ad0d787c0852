"""Compare spatial queries on the test tables against an exact brute-force reference."""

import json
from collections import Counter
from itertools import combinations, product

import pytest

from tests import exact_geometry as exact
from tests.builders import geometry
from tests.comparison import assert_rows_equal, run_duckdb_query, rows_of
from tripscope.plans import shared_sql, spatial, zones


def select(sql: str, data_dir: str) -> list[tuple]:
    return rows_of(run_duckdb_query(sql, data_dir))


@pytest.fixture(scope="module")
def shapes(data_dir):
    return exact.parse_shapes(
        sorted(select("SELECT shape_id, geometry_json FROM shapes", data_dir))
    )


@pytest.fixture(scope="module")
def boroughs(data_dir):
    return exact.parse_shapes(
        sorted(select("SELECT feature_idx, geometry_json FROM boroughs", data_dir))
    )


@pytest.fixture(scope="module")
def names(data_dir):
    rows = select("SELECT feature_idx, properties_json FROM boroughs", data_dir)
    return {
        feature_idx: json.loads(properties)["borough"]
        for feature_idx, properties in rows
    }


@pytest.fixture(scope="module")
def neighbours(shapes):
    pairs = combinations(shapes.items(), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if exact.boxes_within_distance(a.box, b.box, spatial.NEIGHBOUR_DISTANCE)
    ]


@pytest.fixture(scope="module")
def among_shapes(shapes, neighbours):
    return {(i, j): exact.relations(shapes[i], shapes[j]) for i, j in neighbours}


@pytest.fixture(scope="module")
def with_boroughs(shapes, boroughs):
    pairs = product(shapes.items(), boroughs.items())
    return {
        (i, j): relations
        for (i, a), (j, b) in pairs
        if (relations := exact.relations(a, b))
    }


def filter_pairs_by_relation(relations_by_pair, relation):
    return [
        pair for pair, relations in relations_by_pair.items() if relation in relations
    ]


def test_contains(spark, data_dir, among_shapes):
    expected = filter_pairs_by_relation(among_shapes, "contains") + [
        (j, i) for i, j in filter_pairs_by_relation(among_shapes, "within")
    ]
    assert_rows_equal(spatial.join_contains(spark, data_dir), expected)


def test_overlaps(spark, data_dir, shapes, among_shapes):
    expected = [
        (i, j, shapes[i].dim)
        for i, j in filter_pairs_by_relation(among_shapes, "overlaps")
    ]
    assert_rows_equal(spatial.join_overlaps(spark, data_dir), expected)


def test_touches(spark, data_dir, among_shapes):
    assert_rows_equal(
        spatial.join_touches(spark, data_dir),
        filter_pairs_by_relation(among_shapes, "touches"),
    )


def test_crosses(spark, data_dir, among_shapes):
    assert_rows_equal(
        spatial.join_crosses(spark, data_dir),
        filter_pairs_by_relation(among_shapes, "crosses"),
    )


def test_distance(spark, data_dir, shapes, neighbours):
    distances = [(i, j, exact.distance(shapes[i], shapes[j])) for i, j in neighbours]
    expected = [row for row in distances if row[2] <= spatial.NEIGHBOUR_DISTANCE]
    assert_rows_equal(spatial.join_distance(spark, data_dir), expected)


def test_connected_lots(spark, data_dir, shapes, among_shapes):
    lots = select("SELECT shape_id FROM shapes WHERE layer = 'lot'", data_dir)
    components = {shape_id: {shape_id} for (shape_id,) in lots if shape_id in shapes}
    for i, j in filter_pairs_by_relation(among_shapes, "meets"):
        if i in components and j in components:
            merged = components[i] | components[j]
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (shape_id, min(members), len(members))
        for shape_id, members in components.items()
    ]
    assert_rows_equal(spatial.connected_lots(spark, data_dir), expected)


def test_within(spark, data_dir, names, with_boroughs):
    expected = [
        (i, j, names[j]) for i, j in filter_pairs_by_relation(with_boroughs, "within")
    ]
    assert_rows_equal(spatial.join_within(spark, data_dir), expected)


def test_disjoint(spark, data_dir, shapes, names, with_boroughs):
    expected = set(product(shapes, names.values())) - {
        (i, names[j]) for i, j in with_boroughs
    }
    assert_rows_equal(spatial.join_disjoint(spark, data_dir), expected)


def test_outside_boroughs(spark, data_dir, shapes, with_boroughs):
    outside_ids = set(shapes) - {i for i, _ in with_boroughs}
    shape_rows = select("SELECT shape_id, sheet_id, layer FROM shapes", data_dir)
    assert_rows_equal(
        spatial.shapes_outside_boroughs(spark, data_dir),
        [row for row in shape_rows if row[0] in outside_ids],
    )


def test_zone_adjacency(spark, data_dir, boroughs, names):
    expected = [
        (
            i,
            j,
            names[i],
            names[j],
            (
                "equals"
                if {"contains", "within"} <= relations
                else min(relations - {"meets"})
            ),
        )
        for (i, a), (j, b) in combinations(boroughs.items(), 2)
        if (relations := exact.relations(a, b))
    ]
    assert_rows_equal(spatial.zone_adjacency(spark, data_dir), expected)


def test_routes_crossing_zones(spark, small_data_dir):
    features = select(
        "SELECT properties_json ->> 'borough', geometry_json FROM boroughs",
        small_data_dir,
    )
    features = [
        (name, exact.Shape(json.loads(geometry_json)))
        for name, geometry_json in features
    ]
    endpoints_sql = f"WITH {shared_sql.CLEAN} SELECT pickup_x, pickup_y, dropoff_x, dropoff_y FROM clean"
    crossing_counts = Counter()
    pass_through_counts = Counter()
    for x1, y1, x2, y2 in select(endpoints_sql, small_data_dir):
        route = exact.Shape(geometry("LineString", [[x1, y1], [x2, y2]]))
        crossed_zones = {
            name for name, shape in features if exact.route_crosses(route, shape)
        }
        endpoint_zones = {
            name
            for name, shape in features
            if name in crossed_zones and exact.INTERIOR in map(shape.locate, route.ends)
        }
        crossing_counts.update(crossed_zones)
        pass_through_counts.update(crossed_zones - endpoint_zones)
    expected = {
        (name, crossing_counts[name], pass_through_counts[name]) for name, _ in features
    }
    assert_rows_equal(zones.routes_crossing_zones(spark, small_data_dir), expected)
