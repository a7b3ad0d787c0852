"""Column expressions for geometries. Each function takes a column name.

A geometry is ``STRUCT<type, srid, parts>``. ``parts`` holds the GeoJSON coordinates, wrapped in
extra arrays to match the nesting depth of a MultiPolygon: part, path, position, number.
An empty geometry has no parts.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, forall

from tripscope.functions.columns import double, let
from tripscope.functions.documents import tagged_to_json, members, tag_json_scalars
from tripscope.functions.planar import UNITS_PER_DEGREE, to_lattice

# SRID of the GeoJSON coordinate system: WGS 84 longitude and latitude.
WGS84 = 4326

# Array nesting depth of the coordinates for each GeoJSON type.
_NESTING_DEPTH = {
    "Point": 1,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 3,
    "Polygon": 3,
    "MultiPolygon": 4,
}
_DIMENSION = {
    "Point": 0,
    "MultiPoint": 0,
    "LineString": 1,
    "MultiLineString": 1,
    "Polygon": 2,
    "MultiPolygon": 2,
}


def _case_by_type(geometry_type: str, values: Mapping[str, int]) -> str:
    cases = " ".join(f"WHEN '{name}' THEN {value}" for name, value in values.items())
    return f"CASE {geometry_type} {cases} END"


def _missing_nesting_levels(geometry_type: str) -> str:
    return f"(4 - {_case_by_type(geometry_type, _NESTING_DEPTH)})"


def _build_geometry_sql(geometry_type: str, coordinates: str) -> str:
    """Build SQL for a geometry from its type and compact JSON coordinates; null if invalid.

    A valid geometry has one of the six supported types, coordinates that are empty or nested to
    the depth that type requires, and at least two numbers in every position.
    """
    source = f"named_struct('kind', {geometry_type}, 'text', {coordinates})"
    extra_levels = _missing_nesting_levels("source.kind")
    wrapped = (
        f"concat(repeat('[', {extra_levels}), source.text, repeat(']', {extra_levels}))"
    )
    parts = rf"""CASE
        WHEN {extra_levels} IS NULL THEN NULL
        WHEN source.text = '[]' THEN array()
        WHEN source.text RLIKE r'\A[-+.,eE\d\[\]]++\z'
            THEN from_json({wrapped}, 'ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>')
    END"""
    geometry = f"""IF(forall(flatten(flatten(parsed)), position -> size(position) >= 2),
        named_struct('type', source.kind, 'srid', {WGS84}, 'parts', parsed), NULL)"""
    return let("source", source, let("parsed", parts, geometry))


def geometry_from_tagged(value: str) -> str:
    """Build SQL that converts a tagged JSON value to a geometry; null if invalid."""
    geometry = _build_geometry_sql(
        "substring(shape.type, 2)", tagged_to_json("shape.coordinates")
    )
    return let("shape", members(value, "type", "coordinates"), geometry)


def parse_geometry(text_col: str) -> Column:
    """Parse GeoJSON text into a geometry; null if the text is null or invalid."""
    return expr(geometry_from_tagged(tag_json_scalars(text_col)))


def as_geojson(geometry: str) -> Column:
    """Serialize the geometry as compact GeoJSON."""
    extra_levels = _missing_nesting_levels(f"{geometry}.type")
    unwrapped = (
        f"substring(text, {extra_levels} + 1, length(text) - 2 * {extra_levels})"
    )
    coordinates = let(
        "text", f"to_json({geometry}.parts)", f"IF(text = '[]', text, {unwrapped})"
    )
    return expr(
        f"""concat('{{"type":"', {geometry}.type, '","coordinates":', {coordinates}, '}}')"""
    )


def dimension(geometry: str) -> Column:
    """Return 0 for points, 1 for lines and 2 for polygons."""
    return expr(_case_by_type(f"{geometry}.type", _DIMENSION))


def positions(geometry: str) -> Column:
    """Return all positions in input order, including the closing position of each ring."""
    return expr(f"flatten(flatten({geometry}.parts))")


def fits_lattice(geometry: str) -> Column:
    """Check that all coordinates are small enough for their grid cell indices to fit in 64 bits."""
    limit = 2**63 / UNITS_PER_DEGREE
    return forall(
        positions(geometry), lambda p: (F.abs(p[0]) < limit) & (F.abs(p[1]) < limit)
    )


def bounds(geometry: str) -> Column:
    """Return the bounding box ``STRUCT<min_x, min_y, max_x, max_y>``, with null fields if empty."""
    fields = [
        f"array_{bound}(transform(points, point -> point[{index}])) AS {bound}_{axis}"
        for bound in ("min", "max")
        for index, axis in enumerate("xy")
    ]
    return expr(
        let(
            "points",
            f"flatten(flatten({geometry}.parts))",
            f"struct({', '.join(fields)})",
        )
    )


def area(geometry: str) -> Column:
    """Compute the planar area in square degrees, excluding holes; 0 for points and lines.

    The shoelace formula is evaluated in integer lattice units without rounding, so the result is
    identical regardless of each ring's winding order or starting vertex.
    """
    x, y = (
        f"try_cast(try_cast({to_lattice(f'p[{i}]')} AS BIGINT) AS DECIMAL(18))"
        for i in (0, 1)
    )

    def sum_terms(terms: str) -> str:
        return f"aggregate({terms}, CAST(0 AS DECIMAL(38)), (so_far, term) -> so_far + term)"

    cross_products = "transform(ring, (v, i) -> IF(i = 0, 0, ring[i - 1].x * v.y - v.x * ring[i - 1].y))"
    ring_area = let(
        "ring",
        f"transform(path, p -> struct({x} AS x, {y} AS y))",
        f"abs({sum_terms(cross_products)})",
    )
    signed_areas = f"transform(part, (path, path_no) -> {let('a', ring_area, 'IF(path_no = 0, a, -a)')})"
    twice_area = sum_terms(
        f"flatten(transform({geometry}.parts, part -> {signed_areas}))"
    )
    return expr(
        f"""CASE WHEN {_case_by_type(f"{geometry}.type", _DIMENSION)} < 2 THEN 0D
                 ELSE CAST({twice_area} AS DOUBLE) / {double(2 * UNITS_PER_DEGREE**2)} END"""
    )


def segments(geometry: str) -> Column:
    """Return the segments as ``ARRAY<STRUCT<x1, y1, x2, y2, opens, closes>>`` in lattice units.

    ``opens`` and ``closes`` mark the first and last segment of a path. Rings are oriented with
    the polygon's interior on the left. A point becomes a path with one zero-length segment.
    """
    dim = _case_by_type(f"{geometry}.type", _DIMENSION)

    def build_segment(start: str, end: str, is_first: str, is_last: str) -> str:
        return f"""struct({start}.x AS x1, {start}.y AS y1, {end}.x AS x2, {end}.y AS y2,
                          {is_first} AS opens, {is_last} AS closes)"""

    snapped = f"transform(path, p -> struct({to_lattice('p[0]')} AS x, {to_lattice('p[1]')} AS y))"
    deduplicated = "filter(written, (v, i) -> i = 0 OR v != written[i - 1])"
    area_terms = """transform(kept, (v, i) -> IF(i = 0, 0D,
        (v.x + kept[i - 1].x - 2 * kept[0].x) * (v.y - kept[i - 1].y)))"""
    is_clockwise = f"aggregate({area_terms}, 0D, (so_far, strip) -> so_far + strip) < 0"
    oriented = (
        f"IF({dim} = 2 AND ({is_clockwise}) = (path_no = 0), reverse(kept), kept)"
    )
    edge = build_segment(
        "v", "line[least(i + 1, size(line) - 1)]", "i = 0", "i + 2 >= size(line)"
    )
    edges = f"transform(slice(line, 1, greatest(size(line) - 1, 1)), (v, i) -> {edge})"
    path_segments = f"""IF({dim} = 0,
        transform(written, v -> {build_segment("v", "v", "true", "true")}),
        {let("line", let("kept", deduplicated, oriented), edges)})"""
    part_segments = f"flatten(transform(part, (path, path_no) -> {let('written', snapped, path_segments)}))"
    return expr(f"flatten(transform({geometry}.parts, part -> {part_segments}))")
