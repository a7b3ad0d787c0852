"""Tests for spatial joins against hand-computed cases and an exact brute-force reference."""

import math
from itertools import combinations, product
from random import Random

import pytest

from tests import exact_geometry as exact
from tests.builders import (
    SMALL_LIMITS,
    configured,
    geometry,
    polygon,
    ring,
    shapes,
    make_trip,
    trips,
)
from tests.comparison import assert_rows_equal, rows_of
from tripscope.operators.spatial import joins, reports
from tripscope.operators.spatial.shapes import ShapeSet
from tripscope.operators.spatial.tiles import polygon_tiles
from tripscope.operators.spatial.topology import relate
from tripscope.sources.tables import create_small_dataframe

RELATIONS = {
    "contains": joins.CONTAINS,
    "within": joins.WITHIN,
    "touches": joins.TOUCHES,
    "overlaps": joins.OVERLAPS,
    "crosses": joins.CROSSES,
}

# Each case is (shape, relations, distance), relative to the square from (0, 0) to (4, 4).
SQUARE_RELATION_CASES = [
    (geometry("Point", [2, 2]), {"within"}, 0),
    (geometry("Point", [4, 2]), {"touches"}, 0),
    (geometry("Point", [7, 8]), set(), 5),
    (geometry("MultiPoint", [[2, 2], [9, 9]]), {"crosses"}, 0),
    (geometry("LineString", [[-1, 2], [5, 2]]), {"crosses"}, 0),
    (geometry("LineString", [[0, 0], [4, 0]]), {"touches"}, 0),
    (geometry("LineString", [[0, 0], [4, 4]]), {"within"}, 0),
    (polygon(ring(1, 1, 2, 2)), {"within"}, 0),
    (polygon(ring(-1, -1, 5, 5)), {"contains"}, 0),
    (polygon(ring(4, 4, 0, 0)[::-1]), {"contains", "within"}, 0),
    (polygon(ring(2, 2, 6, 6)), {"overlaps"}, 0),
    (polygon(ring(4, 0, 6, 4)), {"touches"}, 0),
    (polygon(ring(-3, -3, 7, 7), ring(0, 0, 4, 4)), {"touches"}, 0),
    (polygon(ring(-3, -3, 7, 7), ring(1, 1, 2, 2)), {"overlaps"}, 0),
    (polygon(ring(-3, -3, 7, 7), ring(-1, -1, 5, 5)), set(), 1),
]

# Valid polygons on a small grid, including holes and multipolygon parts that touch at one point.
_POLYGONS = [
    [[ring(0, 0, 2, 2)]],
    [[ring(0, 0, 4, 2)]],
    [[[[0, 0], [4, 0], [0, 4], [0, 0]]]],
    [[[[0, 0], [3, 1], [1, 2], [0, 0]]]],
    [[[[0, 0], [1, 0], [2, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]],
    [[[[0, 0], [4, 0], [4, 4], [2, 2], [0, 4], [0, 0]]]],
    [[ring(0, 0, 4, 4), ring(1, 1, 3, 3)]],
    [[ring(0, 0, 4, 4), [[2, 0], [3, 2], [1, 2], [2, 0]]]],
    [[[[2, 0], [3, 2], [1, 2], [2, 0]]]],
    [[ring(0, 0, 2, 2)], [ring(2, 2, 4, 4)]],
    [[ring(0, 0, 4, 2)], [[[2, 2], [3, 4], [1, 4], [2, 2]]]],
    [[ring(0, 0, 5, 5), ring(1, 1, 4, 4)], [ring(2, 2, 3, 3)]],
]


def generate_dense_shapes(count: int, seed: int) -> list[dict]:
    """Generate shapes of all types on a small decimal grid to produce degenerate intersections."""
    rng = Random(seed)

    def to_lon_lat(x, y):
        return [round(-74.01 + x * 0.000137, 6), round(40.7 + y * 0.000411, 6)]

    def random_point():
        return to_lon_lat(rng.randrange(7), rng.randrange(7))

    def random_line():
        points = [random_point() for _ in range(rng.randint(2, 4))]
        if points[0] == points[1]:
            return random_line()
        return points + points[:1] if rng.random() < 0.15 else points

    def random_polygons():
        dx = rng.randrange(4)
        dy = rng.randrange(4)
        axis_order = rng.choice([1, -1])
        return [
            [
                [
                    to_lon_lat(*(x + dx, y + dy)[::axis_order])
                    for x, y in r[:: rng.choice([1, -1])]
                ]
                for r in rings
            ]
            for rings in rng.choice(_POLYGONS)
        ]

    factories = [
        lambda: geometry("Point", random_point()),
        lambda: geometry(
            "MultiPoint", [random_point() for _ in range(rng.randint(1, 4))]
        ),
        lambda: geometry("LineString", random_line()[:2]),
        lambda: geometry("LineString", random_line()),
        lambda: geometry(
            "MultiLineString", [random_line()[:2] for _ in range(rng.randint(1, 4))]
        ),
        lambda: geometry("Polygon", random_polygons()[0]),
        lambda: geometry("MultiPolygon", random_polygons()),
    ]
    return [rng.choice(factories)() for _ in range(count)]


@pytest.fixture(scope="module")
def crowd():
    """Return dense shapes, including duplicates, and the exact relations of every ordered pair."""
    geometries = generate_dense_shapes(45, seed=1)
    geometries += geometries[:6] + geometries[:2]
    Random(0).shuffle(geometries)
    exact_shapes = [exact.Shape(shape) for shape in geometries]
    pairs = product(enumerate(exact_shapes), repeat=2)
    return geometries, {(i, j): exact.relations(a, b) for (i, a), (j, b) in pairs}


@pytest.fixture(scope="module")
def crowd_set(spark, crowd):
    return ShapeSet(shapes(spark, [*crowd[0], None, geometry("Polygon", [])]))


def collect_relations(relations_df) -> dict[tuple[int, int], set[str]]:
    flags_df = relations_df.selectExpr(
        "a_id", "b_id", *[f"{sql} AS `{name}`" for name, sql in RELATIONS.items()]
    )
    return {
        (row.a_id, row.b_id): {name for name in RELATIONS if row[name]}
        for row in flags_df.collect()
    }


def test_relations_and_distances_match_known_cases(spark):
    left = ShapeSet(shapes(spark, [shape for shape, _, _ in SQUARE_RELATION_CASES]))
    square = ShapeSet(shapes(spark, [polygon(ring(0, 0, 4, 4))]))
    assert collect_relations(relate(left, square)) == {
        (shape_id, 0): relations
        for shape_id, (_, relations, _) in enumerate(SQUARE_RELATION_CASES)
        if relations
    }
    distances = [
        (shape_id, 0, float(distance))
        for shape_id, (_, _, distance) in enumerate(SQUARE_RELATION_CASES)
    ]
    assert_rows_equal(joins.join_distance(left, 5, square), distances)


def test_brute_force_matches_known_cases():
    square = exact.Shape(polygon(ring(0, 0, 4, 4)))
    for shape, relations, distance in SQUARE_RELATION_CASES:
        assert exact.relations(exact.Shape(shape), square) - {"meets"} == relations
        assert exact.distance(exact.Shape(shape), square) == distance


def test_relations_match_brute_force(spark, either_plan):
    geometries = generate_dense_shapes(110, seed=2)
    shape_set = ShapeSet(shapes(spark, geometries))
    distinct_shapes = {
        row.id: exact.Shape(geometries[row.id])
        for row in shape_set.originals.select("id").collect()
    }
    expected = {
        (i, j): relations - {"meets"}
        for i, j in combinations(sorted(distinct_shapes), 2)
        if (relations := exact.relations(distinct_shapes[i], distinct_shapes[j]))
    }
    assert set().union(*expected.values()) == set(RELATIONS)
    assert collect_relations(relate(shape_set)) == expected


@pytest.mark.parametrize("name", RELATIONS)
def test_self_join_includes_duplicates(crowd, crowd_set, name):
    _, exact_relations = crowd
    is_directional = name in ("contains", "within")
    expected = [
        (i, j)
        for (i, j), relations in exact_relations.items()
        if name in relations and (i != j if is_directional else i < j)
    ]
    pairs_df = getattr(joins, f"join_{name}")(crowd_set)
    assert_rows_equal(pairs_df.select("a_id", "b_id"), expected)


@pytest.mark.parametrize("name", ["contains", "within", "touches"])
def test_join_of_two_sets_returns_all_matching_pairs(spark, crowd, crowd_set, name):
    geometries, exact_relations = crowd
    pairs_df = getattr(joins, f"join_{name}")(
        crowd_set, ShapeSet(shapes(spark, geometries[:30]))
    )
    assert_rows_equal(
        pairs_df,
        [
            (i, j)
            for (i, j), relations in exact_relations.items()
            if name in relations and j < 30
        ],
    )


def test_join_relations_labels_each_pair_with_first_matching_relation(crowd, crowd_set):
    _, exact_relations = crowd

    def get_first_relation(relations):
        return (
            "equals"
            if {"contains", "within"} <= relations
            else min(relations - {"meets"})
        )

    expected = [
        (i, j, get_first_relation(relations))
        for (i, j), relations in exact_relations.items()
        if relations and i < j
    ]
    assert_rows_equal(joins.join_relations(crowd_set), expected)


@pytest.mark.parametrize("limit", [0.0, 0.0002, 3.0])
def test_distance_join_matches_brute_force(crowd, crowd_set, limit):
    geometries, _ = crowd
    pairs = combinations(enumerate(map(exact.Shape, geometries)), 2)
    expected = [
        (i, j, distance)
        for (i, a), (j, b) in pairs
        if (distance := exact.distance(a, b)) <= limit
    ]
    assert_rows_equal(joins.join_distance(crowd_set, limit), expected)


def test_refining_dense_grid_cells_preserves_results(spark, crowd_set):
    def collect_join_results() -> list:
        joined_dfs = joins.join_relations(crowd_set, crowd_set), joins.join_distance(
            crowd_set, 0.0002
        )
        return list(map(rows_of, joined_dfs))

    expected = collect_join_results()
    with configured(spark, SMALL_LIMITS):
        assert collect_join_results() == expected


def test_shape_set_rejects_duplicate_ids(spark):
    points_df = shapes(spark, [geometry("Point", [1, 1])])
    with pytest.raises(ValueError, match="2 of them have the id 0"):
        ShapeSet(points_df.union(points_df))


def test_disjoint_joins_match_brute_force(spark, crowd, either_plan, monkeypatch):
    monkeypatch.setattr(joins, "_GROUPS_PER_BLOCK", 2)
    geometries, exact_relations = crowd
    left_ids = range(len(geometries))
    right_ids = range(6)
    left = ShapeSet(shapes(spark, [*geometries, None]))
    right = ShapeSet(shapes(spark, geometries[:6]))
    assert_rows_equal(
        joins.join_disjoint(left, right),
        [pair for pair in product(left_ids, right_ids) if not exact_relations[pair]],
    )
    assert_rows_equal(
        joins.disjoint_from_all(left, right),
        [(i,) for i in left_ids if not any(exact_relations[i, j] for j in right_ids)],
    )
    groups_df = create_small_dataframe(
        spark,
        [(j, "xyz"[j % 3]) for j in right_ids],
        {"b_id": "BIGINT", "group": "STRING"},
    )
    assert_rows_equal(
        joins.join_disjoint(left, right, groups_df),
        [
            (i, "xyz"[j])
            for i, j in product(left_ids, range(3))
            if not exact_relations[i, j] and not exact_relations[i, j + 3]
        ],
    )


def test_relate_handles_shapes_of_very_different_sizes(spark):
    angles = [2 * math.pi * step / 400 for step in (*range(400), 0)]
    geometries = [
        polygon(ring(-170, -80, 170, 80)),
        polygon(
            [[round(math.cos(angle), 6), round(math.sin(angle), 6)] for angle in angles]
        ),
        geometry("LineString", [[-20, -20], [20, 20]]),
        polygon(ring(0.5, 0.5, 0.500001, 0.500001)),
        geometry("Point", [1, 0]),
    ]
    assert collect_relations(relate(ShapeSet(shapes(spark, geometries)))) == {
        **{(0, inner_id): {"contains"} for inner_id in (1, 2, 3, 4)},
        (1, 2): {"crosses"},
        (1, 3): {"contains"},
        (1, 4): {"touches"},
        (2, 3): {"crosses"},
    }


def test_boundary_line_only_touches_polygon_where_hole_meets_exterior_ring(spark):
    polygon_with_hole = polygon(ring(0, 0, 4, 4), [[2, 0], [3, 2], [1, 2], [2, 0]])
    geometries = [
        polygon_with_hole,
        geometry("LineString", [[1, 0], [3, 0]]),
        geometry("LineString", [[2, -1], [2, 1]]),
    ]
    assert collect_relations(relate(ShapeSet(shapes(spark, geometries)))) == {
        (0, 1): {"touches"},
        (0, 2): {"touches"},
        (1, 2): {"crosses"},
    }


def test_empty_shape_set_produces_no_pairs(spark):
    empty_set = ShapeSet(shapes(spark, [None, geometry("Point", [])]))
    assert_rows_equal(joins.join_contains(empty_set), [])
    assert_rows_equal(
        joins.disjoint_from_all(
            ShapeSet(shapes(spark, [geometry("Point", [1, 1])])), empty_set
        ),
        [(0,)],
    )
    assert_rows_equal(reports.connected_blocks(empty_set), [])


def test_trips_count_in_every_polygon_that_strictly_contains_them(spark, either_plan):
    square = polygon(ring(1, 1, 5, 5))
    geometries = [
        square,
        square,
        polygon(ring(1, 1, 5, 5), ring(2, 2, 4, 4)),
        polygon(ring(8, 8, 9, 9)),
    ]
    trips_df = trips(
        spark,
        make_trip(pickup=(3, 3), dropoff=(1.5, 1.5), tip_amount=2.0),
        make_trip(pickup=(1, 3), dropoff=(2, 3), tip_amount=5.0),
    )
    counts_df = reports.trips_per_shape(
        trips_df,
        ShapeSet(shapes(spark, [*geometries, geometry("Point", [3, 3]), None])),
    )
    assert_rows_equal(
        counts_df, [(0, 1, 2, 3.5), (1, 1, 2, 3.5), (2, 0, 1, 2.0), (3, 0, 0, None)]
    )


def test_connected_blocks_group_corner_touching_contained_and_duplicate_shapes(spark):
    chain = [
        polygon(ring(step, step, step + 1, step + 1)) for step in reversed(range(30))
    ]
    contained = polygon(ring(3.2, 3.2, 3.4, 3.4))
    duplicated = polygon(ring(50, 0, 51, 1))
    isolated = polygon(ring(60, 0, 61, 1))
    blocks_df = reports.connected_blocks(
        ShapeSet(
            shapes(spark, [duplicated, *chain, contained, duplicated, isolated, None])
        )
    )
    assert_rows_equal(
        blocks_df,
        [
            (0, 0, 2),
            (32, 0, 2),
            (33, 33, 1),
            *[(shape_id, 1, 31) for shape_id in range(1, 32)],
        ],
    )


def circle(n_edges: int, radius: float = 5) -> list:
    angles = [math.tau * n / n_edges for n in (*range(n_edges), 0)]
    return [[radius * math.cos(angle), radius * math.sin(angle)] for angle in angles]


EDGE_CASE_SHAPES = [
    *[shape for shape, _, _ in SQUARE_RELATION_CASES] * 2,
    None,
    polygon(),
    polygon([[1, 1]], []),
    polygon([[0, 0], [4, 0], [4, 4]]),
    polygon([[0, 0], [4, 4], [4, 0], [0, 4], [0, 0]]),
    polygon(circle(800), circle(200, radius=2)),
    geometry("MultiPolygon", [[circle(600)], [ring(0, 80, 1, 81)]]),
]


@pytest.mark.parametrize(
    "drawn, n_shuffles",
    [
        ([None], 0),
        (EDGE_CASE_SHAPES, 0),
        ([*EDGE_CASE_SHAPES, polygon(circle(3000))], 1),
    ],
    ids=["no polygon", "small polygons", "a large one among them"],
)
def test_tiling_shuffles_only_large_polygons_and_preserves_results(
    spark, monkeypatch, capsys, drawn, n_shuffles
):
    shuffled_tiles = []

    def spy_polygon_tiles(polygons_df, *size_args):
        shuffled_tiles.append(polygon_tiles(polygons_df))
        tiles_df = polygon_tiles(polygons_df, *size_args)
        tiles_df.explain()
        return tiles_df

    monkeypatch.setattr(
        "tripscope.operators.spatial.shapes.polygon_tiles", spy_polygon_tiles
    )
    actual, expected = (
        rows_of(tiles_df.selectExpr("* EXCEPT (edges)", "sort_array(edges)"))
        for tiles_df in (ShapeSet(shapes(spark, drawn)).tiles.rows, *shuffled_tiles)
    )
    assert actual == expected
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == n_shuffles
