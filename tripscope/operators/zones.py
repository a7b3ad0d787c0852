"""Point-in-polygon zone lookup.

Zones are named polygons, such as boroughs. Several polygons may share a name. Overlaps are
resolved by lowest code, then largest area, then lowest feature index.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, struct, when

from tripscope.functions.columns import double
from tripscope.functions.documents import feature_property
from tripscope.functions.geometry import area, bounds, dimension, segments
from tripscope.functions.planar import UNITS_PER_DEGREE, to_lattice
from tripscope.operators.spatial.shapes import require_unique, with_geometry
from tripscope.operators.spatial.tiles import TILE_BYTES, polygon_tiles, tile_contains
from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.lineage import checkpoint_with_count, checkpoint_with_metrics
from tripscope.scaling.ordered import row_index_scan, scan_groups
from tripscope.scaling.tasks import run_concurrently, evaluate_once

# Default zone for points that no polygon contains.
NO_ZONE = "NA"

# GeoJSON feature properties that hold the zone code and name.
CODE_PROPERTY = "boroughCode"
NAME_PROPERTY = "borough"

_CELLS_PER_SEGMENT = 4
_MIN_CELLS = 1024


class ZoneMap:
    """A grid-based spatial index of zone polygons.

    ``features`` must have ``feature_idx``, ``properties_json``, and either ``geometry`` or
    ``geometry_json``. Construction fails if a feature is missing its code or name, or has a
    duplicate ``feature_idx``.
    """

    def __init__(
        self, features: DataFrame, code: str = CODE_PROPERTY, name: str = NAME_PROPERTY
    ):
        parsed_features = with_geometry(features).select(
            col("feature_idx").cast("long"),
            feature_property("properties_json", code, "int", required=True).alias(
                "code"
            ),
            feature_property("properties_json", name, "string", required=True).alias(
                "zone"
            ),
            area("geometry").alias("area"),
            bounds("geometry").alias("box"),
            when(dimension("geometry") == 2, segments("geometry")).alias("segments"),
        )
        precedence = expr("struct(code, -area AS smallness, feature_idx)")
        self.features, metrics = checkpoint_with_metrics(
            parsed_features.withColumn("precedence", precedence),
            n_features="count(*)",
            n_segments="coalesce(sum(array_size(segments)), 0)",
            name_bytes="coalesce(max(octet_length(zone)), 0)",
            squares="sum(pow(greatest(box.max_x - box.min_x, box.max_y - box.min_y), 2))",
            min_x="coalesce(min(box.min_x), 0)",
            max_x="coalesce(max(box.max_x), 0)",
            min_y="coalesce(min(box.min_y), 0)",
            max_y="coalesce(max(box.max_y), 0)",
        )
        self.n_features: int = metrics["n_features"]
        self.n_segments: int = metrics["n_segments"]
        self.name_bytes: int = metrics["name_bytes"]
        # The map's centre, its extent (longer side) and the cell size are all in lattice units.
        left, right, bottom, top = (
            metrics[bound] * UNITS_PER_DEGREE
            for bound in ("min_x", "max_x", "min_y", "max_y")
        )
        self.centre = ((left + right) / 2, (bottom + top) / 2)
        self.extent = max(right - left, top - bottom, 1.0)
        self.cell_size = _cell_size(metrics["squares"] or 0, self.n_segments)
        check_unique_ids = partial(require_unique, self.features, "feature_idx")
        (self._index, self._index_bytes), _ = run_concurrently(
            features.sparkSession, [self._build_index, check_unique_ids]
        )

    def ranked(self) -> DataFrame:
        """Return each feature with its area and 1-based ``priority`` for resolving overlaps."""
        features = self.features.select(
            "feature_idx", "code", "zone", "area", "precedence"
        )
        return scan_groups(
            features, [], ["precedence"], before=row_index_scan()
        ).selectExpr(
            "feature_idx", "code", "zone", "area", "int(before + 1) AS priority"
        )

    def assign(
        self, df: DataFrame, x_col: str, y_col: str, output_col: str = "zone"
    ) -> DataFrame:
        """Add the zone that strictly contains each row's point, or ``NO_ZONE`` if none does.

        Boundary points are not contained. Each input row produces exactly one output row, and
        ``df`` is only shuffled if the index is too large to broadcast. ``df`` may be a streaming
        DataFrame.
        """
        top_zone = coalesce(get(output_col, 0), lit(NO_ZONE))
        return self.containing(df, x_col, y_col, output_col).withColumn(
            output_col, top_zone
        )

    def assign_dropoff(self, trips: DataFrame) -> DataFrame:
        """Add the drop-off zone as ``zone``, renaming ``dropoff_zone`` if it already exists."""
        return self.assign_ends(trips, ["dropoff"]).withColumnRenamed(
            "dropoff_zone", "zone"
        )

    def assign_ends(
        self, trips: DataFrame, endpoints: Sequence[str] = ("pickup", "dropoff")
    ) -> DataFrame:
        """Add a ``<endpoint>_zone`` column for each endpoint, unless it already exists."""
        for endpoint in endpoints:
            if f"{endpoint}_zone" not in trips.columns:
                trips = self.assign(
                    trips, f"{endpoint}_x", f"{endpoint}_y", f"{endpoint}_zone"
                )
        return trips

    def containing(
        self, df: DataFrame, x_col: str, y_col: str, output_col: str
    ) -> DataFrame:
        """Add the zones of all features that strictly contain the point, in order of priority."""
        cell_size = double(self.cell_size)
        points = df.selectExpr(
            "*",
            f"{to_lattice(x_col)} AS _x",
            f"{to_lattice(y_col)} AS _y",
            f"floor({to_lattice(x_col)} / {cell_size}) AS _column",
            f"floor({to_lattice(y_col)} / {cell_size}) AS _row",
        )
        matching_zones = (
            f"filter(_tiles, tile -> {tile_contains('tile.edges', '_x', '_y')}).zone"
        )
        joined = size_aware_join(
            points, self._index, ["_column", "_row"], self._index_bytes, "left"
        )
        return joined.selectExpr(
            *[f"`{name}`" for name in df.columns if name != output_col],
            f"coalesce(_certain, {matching_zones}, array()) AS `{output_col}`",
        )

    def _build_index(self) -> tuple[DataFrame, int]:
        """Return the index, with one row per grid cell, and its estimated size in bytes.

        Cells that touch no polygon boundary list their zones in ``_certain``. All other cells
        store ``_tiles`` for point-in-polygon tests.
        """
        polygons = self.features.select(
            struct("precedence", "zone").alias("shape"),
            lit(self.cell_size).alias("cell_size"),
            "segments",
        )
        cells = (
            polygon_tiles(polygons)
            .groupBy("_column", "_row")
            .agg(
                expr("sort_array(collect_list(struct(shape, edges))) AS tiles"),
                expr("bool_and(edges IS NULL) AS is_certain"),
                expr(f"sum({TILE_BYTES} + {self.name_bytes}) AS n_bytes"),
            )
        )
        zone_tiles = "transform(tiles, tile -> struct(tile.shape.zone AS zone, tile.edges AS edges))"
        index, n_bytes = checkpoint_with_count(
            cells.selectExpr(
                "_column",
                "_row",
                "IF(is_certain, tiles.shape.zone, NULL) AS _certain",
                f"IF(is_certain, NULL, {zone_tiles}) AS _tiles",
                "n_bytes",
            ),
            weight="n_bytes",
        )
        return index.drop("n_bytes"), n_bytes


def _cell_size(square_degrees: float, n_segments: int) -> float:
    """Choose a power-of-two cell size, in lattice units.

    The size divides the features' bounding squares into a few cells per polygon edge.
    """
    n_cells = max(_CELLS_PER_SEGMENT * n_segments, _MIN_CELLS)
    side_length = math.sqrt(square_degrees / n_cells) * UNITS_PER_DEGREE
    return 2.0 ** round(math.log2(max(side_length, 1)))


def filter_intra_zone(zoned_trips: DataFrame) -> DataFrame:
    """Keep trips that start and end in the same zone, treating ``NO_ZONE`` as a single zone."""
    flagged_trips = evaluate_once(
        zoned_trips, _stays=expr("pickup_zone = dropoff_zone")
    )
    return flagged_trips.filter("_stays").drop("_stays")
