"""Tests for spatial joins, zone loading and grid clipping. All map files are synthetic."""

import json
from fractions import Fraction
from itertools import pairwise
from pathlib import Path

import pytest
from tests.builders import geometry, polygon, ring, table, zone_features
from tests.comparison import assert_rows_equal, rows_of
from tripscope import cli
from tripscope.operators.spatial.nearest import nearest_zone
from tripscope.operators.zones import ZoneMap
from tripscope.sources.quarantine import ValidatedTable
from tripscope.sources.stored import StoredTable

SQUARE = polygon(ring(0, 0, 4, 4))
ENCLOSING_RING = ring(-4, -4, 12, 12)

# Input rings (interior on the left) and expected ring areas per polygon clipped to (0, 0)-(8, 8).
CLIPPING_CASES = {
    "covered": ([ENCLOSING_RING], [[64]]),
    "exactly the square": ([ring(0, 0, 8, 8)], [[64]]),
    "touching from outside": ([ring(8, 0, 12, 8)], []),
    "in a hole": ([ENCLOSING_RING, ring(0, 0, 8, 8)[::-1]], []),
    "a corner cut off": ([[[-2, -2], [6, -2], [-2, 4], [-2, -2]]], [[Fraction(25, 6)]]),
    "parted by a hole": ([ENCLOSING_RING, ring(2, -2, 4, 10)[::-1]], [[16], [32]]),
    "an island in a lake": (
        [ENCLOSING_RING, ring(1, 1, 7, 7)[::-1], ring(2, 2, 6, 6)],
        [[16], [64, -36]],
    ),
    "a lake on that island": (
        [
            ENCLOSING_RING,
            ring(1, 1, 7, 7)[::-1],
            ring(2, 2, 6, 6),
            ring(3, 3, 5, 5)[::-1],
        ],
        [[16, -4], [64, -36]],
    ),
    "a hole touching one side": (
        [ENCLOSING_RING, [[4, 0], [2, 2], [6, 2], [4, 0]]],
        [[64, -4]],
    ),
    "a hole touching two sides": (
        [ENCLOSING_RING, [[4, 0], [2, 4], [4, 8], [6, 4], [4, 0]]],
        [[24], [24]],
    ),
    "a hole from a side to the shore": (
        [ring(-4, -4, 12, 6), [[4, 0], [2, 3], [4, 6], [6, 3], [4, 0]]],
        [[18], [18]],
    ),
}


def make_feature(geom: dict, **members) -> dict:
    return {
        "type": "Feature",
        **members,
        "properties": {"é": [1.5, None]},
        "geometry": geom,
    }


def planar(coordinates: list) -> list:
    """Return the coordinates in 2D, dropping any Z values."""
    is_position = coordinates and not isinstance(coordinates[0], list)
    return coordinates[:2] if is_position else list(map(planar, coordinates))


def test_zone_map_rejects_duplicate_feature_indexes(spark):
    with pytest.raises(ValueError, match="unique ids"):
        ZoneMap(zone_features(spark).union(zone_features(spark)))


def test_cli_relate_spatially_joins_two_inputs(spark, tmp_path):
    disjoint_polygon = polygon(ring(50, 50, 51, 51))
    line = geometry("LineString", [[-1, 1], [1, 1]])
    matched = [
        make_feature(SQUARE, id=7),
        make_feature(SQUARE, id=7),
        make_feature(line),
    ]
    files = {
        "a/whole.json": json.dumps(
            {"features": [make_feature(disjoint_polygon), matched[0]]}, indent=1
        ),
        "a/lines.txt": "\n\n".join(map(json.dumps, matched[1:])),
        "a/broken.json": '{"features":\n[',
        "b/one.json": json.dumps({"geometries": [geometry("Point", [4, 4]), SQUARE]}),
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    paths = [str(tmp_path / name) for name in ("a", "b/one.json", "out")]
    cli.run(spark, cli.build_parser().parse_args(["relate", *paths]))

    pairs = rows_of(StoredTable(spark, f"{tmp_path}/out/pairs").read())
    assert [
        (Path(path).name, i, j, feature_id, relation)
        for path, i, _, j, feature_id, relation in pairs
    ] == [
        ("lines.txt", 0, 0, "7", "touches"),
        ("lines.txt", 0, 1, "7", "equals"),
        ("lines.txt", 1, 1, None, "crosses"),
        ("whole.json", 1, 0, "7", "touches"),
        ("whole.json", 1, 1, "7", "equals"),
    ]
    quarantine_df = ValidatedTable(
        StoredTable(spark, f"{tmp_path}/out/features")
    ).quarantine()
    assert_rows_equal(
        quarantine_df.select("body", "cause"), [(files["a/broken.json"], "not JSON")]
    )
    output_docs = [
        json.loads(file.read_bytes())
        for file in (tmp_path / "out/matched").rglob("part-*")
    ]
    assert sorted((doc["features"] for doc in output_docs), key=len) == [
        matched[:1],
        matched[1:],
    ]
