"""Tests for reading and writing GeoJSON. The malformed documents are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.builders import geometry, polygon, ring, shapes, table
from tests.comparison import assert_rows_equal, rows_of
from tripscope.functions.documents import feature_property, has_property
from tripscope.functions.geometry import area, as_geojson
from tripscope.operators.spatial.shapes import with_geometry
from tripscope.sources.geojson_reader import (
    validate_features,
    validate_geometries,
)
from tripscope.sources.quarantine import filter_accepted, filter_rejected
from tripscope.sources.tables import create_small_dataframe

DEPTHS = {
    "Point": 0,
    "MultiPoint": 1,
    "LineString": 1,
    "MultiLineString": 2,
    "Polygon": 2,
    "MultiPolygon": 3,
}
POINT = geometry("Point", [-74.000001, 40.5, 12.0])
VALID_GEOMETRIES = [
    POINT,
    geometry("MultiPoint", [[1e-7, 2], [3, 4]]),
    geometry("LineString", ring(0, 0, 1, 1)),
    geometry("MultiLineString", [[[0, 0], [1, 1]], [[2, 2], [3, 3]]]),
    polygon(ring(0, 0, 4, 4)[::-1], ring(1, 1, 2, 2)[::-1]),
    geometry(
        "MultiPolygon",
        [[ring(-74, 40, -74.000001, 40.000002)], [ring(5, 5, 5.000001, 5.000001)]],
    ),
    geometry("Point", []),
]
INVALID_GEOMETRIES = [
    geometry("point", [1, 2]),
    geometry("Point", [1]),
    geometry("Point", ["1", "2"]),
    geometry("Point", [1, 2, True]),
    geometry("Point", [1, None]),
    geometry("Point", "[1, 2]"),
    geometry("Point", 1),
    geometry("Point", [[1, 2]]),
    geometry("MultiPoint", [[]]),
    geometry("LineString", [[1, 2], 3]),
    geometry("Polygon", [[1, 2]]),
    geometry("MultiPolygon", 7),
    {"type": "Point"},
    {"Type": "Point", "coordinates": [1, 2]},
    json.dumps(POINT),
    None,
]


def create_geojson_documents(spark, kind, bodies):
    rows = [
        {"file_id": file_id, "kind": kind, "body": body}
        for file_id, body in enumerate(bodies)
    ]
    return table(spark, "geojson_files", rows)


def read_output_lines(output_table) -> list[str]:
    files = sorted(Path(output_table.folders()[0]).rglob("part-*"))
    return [line for file in files for line in file.read_text().splitlines()]


def extract_positions(geom: dict) -> list:
    """Return a geometry's positions as a flat list. Raise if the geometry is invalid."""
    positions, depth = [geom["coordinates"]], DEPTHS[geom["type"]]
    if positions == [[]]:
        return []
    for _ in range(depth):
        positions = sum(positions, [])
    if not all(
        len(p + []) >= 2 and {type(coord) for coord in p} <= {int, float}
        for p in positions
    ):
        raise ValueError("not positions")
    return positions


def summarize_geometry(geom: dict) -> tuple:
    positions = extract_positions(geom)
    bbox = [
        float(agg(p[axis] for p in positions)) if positions else None
        for agg in (min, max)
        for axis in (0, 1)
    ]
    return geom["type"], len(positions), *bbox


def test_all_geometry_types_round_trip(spark):
    serialized_df = with_geometry(shapes(spark, VALID_GEOMETRIES)).select(
        "shape_id", as_geojson("geometry")
    )
    assert [json.loads(text) for _, text in rows_of(serialized_df)] == VALID_GEOMETRIES


def test_area_is_exact_for_tiny_shapes_far_from_the_origin(spark):
    areas_df = with_geometry(shapes(spark, [*VALID_GEOMETRIES, None])).select(
        "shape_id", area("geometry")
    )
    *valid_areas, null_area = [value for _, value in rows_of(areas_df)]
    assert valid_areas == pytest.approx([0, 0, 0, 0, 15, 3e-12, 0], rel=1e-15, abs=0)
    assert null_area is None


def test_one_invalid_geometry_rejects_entire_file(spark):
    bodies = [
        json.dumps({"geometries": [POINT, invalid]}) for invalid in INVALID_GEOMETRIES
    ]
    validated_df = validate_geometries(
        create_geojson_documents(spark, "geometry_collection", bodies)
    )
    assert_rows_equal(
        validated_df.select("file_id", "reject.cause"),
        [(n, "geometry 1 is not valid") for n in range(len(INVALID_GEOMETRIES))],
    )


def test_invalid_files_report_rejection_cause(spark):
    valid_body = json.dumps(
        {
            "type": "Export",
            "features": [{"id": "é", "properties": {"a": None}, "geometry": POINT}],
        }
    )
    causes = {
        None: "not JSON",
        "": "not JSON",
        valid_body[:-1]: "not JSON",
        valid_body + valid_body: "not JSON",
        valid_body + "] ": "not JSON",
        '{"features": [], 1: 2}': "not JSON",
        '{"features": [], "n": 01}': "not JSON",
        '{"features": [], "n": NaN}': "not JSON",
        "{'features': []}": "not JSON",
        '"cut off': "not JSON",
        "[]": "no features array",
        '[{"features": []}]': "no features array",
        '{"features": "[]"}': "no features array",
        '{"features": {}}': "no features array",
        '{"features": null}': "no features array",
        json.dumps(
            {"features": [{"properties": "{}", "geometry": POINT}]}
        ): "feature 0 has no properties object",
        json.dumps(
            {"features": [{"properties": {}, "geometry": None}]}
        ): "feature 0 has no valid geometry",
    }
    validated_df = validate_features(
        create_geojson_documents(
            spark, "feature_collection", [valid_body, '{"features": []}', *causes]
        )
    )
    assert_rows_equal(
        filter_rejected(validated_df).select("body", "cause"), causes.items()
    )
    assert_rows_equal(
        filter_accepted(validated_df).selectExpr(
            "feature_id", "properties_json", "geometry.srid"
        ),
        [('"é"', '{"a":null}', 4326)],
    )


def read_output_documents(output_table) -> list[dict]:
    return [
        json.loads(file.read_bytes())
        for file in Path(output_table.folders()[0]).rglob("part-*")
    ]


def test_preserves_large_values_duplicate_keys_and_number_formatting(spark):
    properties = [
        '{"k":1,"k":2,"x":{"k":1,"k":1}}',
        '{"long":0.12345678901234567890123,"huge":1e400,"zero":-0.0,"like":["1|","|","\\"|"]}',
        json.dumps({"text": "x" * 21_000_000}, separators=(",", ":")),
    ]
    bodies = [
        f'{{"x":{{"k":1,"k":1}},"id":1.50,"properties":{text},"geometry":{json.dumps(POINT)}}}'
        for text in properties
    ]
    validated_df = validate_features(create_geojson_documents(spark, "feature", bodies))
    rows = rows_of(validated_df.select("file_id", "feature_id", "properties_json"))
    assert [row == (n, "1.50", properties[n]) for n, row in enumerate(rows)] == [
        True
    ] * 3


def test_exceeded_parser_limit_is_reported_as_rejection_cause(spark):
    bodies = ['{"a":' + "[" * 1200 + "]" * 1200 + "}", json.dumps({"k" * 60_000: 1})]
    assert_rows_equal(
        validate_features(create_geojson_documents(spark, "feature", bodies)).select(
            "file_id", "reject.cause"
        ),
        [
            (0, "nested 1,000 deep or more"),
            (1, "has a key of 50,000 characters or more"),
        ],
    )


def test_properties_are_not_coerced_between_json_types(spark):
    cases = {
        '{"k": -7.9}': (True, -7, -7.9, None, None),
        '{"k": 6e9}': (True, None, 6e9, None, None),
        '{"k": "12"}': (True, None, None, "12", None),
        '{"k": "true"}': (True, None, None, "true", None),
        '{"k": 1, "x": {"k": 1, "k": 2}}': (True, 1, 1.0, None, None),
        '{"k": true}': (True, None, None, None, True),
        '{"k": null}': (True, None, None, None, None),
        '{"k": [1]}': (True, None, None, None, None),
        '{"K": 1, "nested": {"k": 1}}': (False, None, None, None, None),
    }
    df = create_small_dataframe(spark, [(text,) for text in cases], {"text": "STRING"})
    typed_columns = [
        feature_property("text", "k", dtype)
        for dtype in ("int", "double", "string", "boolean")
    ]
    assert_rows_equal(
        df.select("text", has_property("text", "k"), *typed_columns),
        [(text, *cases[text]) for text in cases],
    )
    with pytest.raises(PySparkException, match="lacks the int property k"):
        df.select(feature_property("text", "k", "int", required=True)).collect()


def to_compact_json(value) -> str | None:
    return (
        None
        if value is None
        else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    )
