"""Geometry tables preprocessed for spatial joins."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tripscope.functions.geometry import dimension, parse_geometry, segments
from tripscope.functions.planar import extent
from tripscope.operators.spatial.grid import Segments, cell_size, level_for, levels_in
from tripscope.operators.spatial.tiles import TILE_BYTES, Tiles, polygon_tiles
from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.limits import (
    fits_broadcast,
    get_max_group_rows,
    get_shuffle_partitions,
)
from tripscope.scaling.lineage import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from tripscope.scaling.tasks import run_concurrently, evaluate_once

_ID_ROW_BYTES = 64

# Duplicates are detected by a 128-bit hash to avoid shuffling geometries.
_FINGERPRINT = ("hash_1", "hash_2")

# A polygon with this many edges yields about one tile; polygons with more are split further.
_EDGES_PER_TILE = 8


def with_geometry(df: DataFrame) -> DataFrame:
    """Add a ``geometry`` column parsed from ``geometry_json``, unless it already exists."""
    if "geometry" in df.columns:
        return df
    return evaluate_once(df, geometry=parse_geometry("geometry_json"))


def require_unique(shapes: DataFrame, id_column: str) -> None:
    """Raise ``ValueError`` on duplicate or null ids, which would cause joins to merge shapes."""
    counts = shapes.groupBy(col(id_column).alias("id")).count()
    for shape_id, count in (
        counts.filter("count > 1 OR id IS NULL").orderBy("id").take(1)
    ):
        raise ValueError(
            f"shapes need unique ids, but {count} of them have the id {shape_id}"
        )


class ShapeSet:
    """Shapes decomposed into segments for reuse across spatial joins.

    ``shapes`` needs a unique integer ``id_column`` and either ``geometry`` or ``geometry_json``.
    Null and empty geometries match nothing and are dropped. Identical shapes are deduplicated for
    joins, keeping the lowest id as the *original*; ``with_copies`` restores the others afterwards.
    """

    def __init__(self, shapes: DataFrame, id_column: str = "shape_id"):
        level_bit = f"shiftleft(1L, {level_for(extent('s.'))})"
        self._outlines, self._size = checkpoint_with_metrics(
            _outlines(shapes, id_column),
            n_shapes="count(*)",
            most_edges="coalesce(max(IF(dim = 2, size(segments), 0)), 0)",
            segment_levels=f"bit_or(aggregate(segments, 0L, (mask, s) -> mask | {level_bit}))",
            tile_levels="bit_or(shiftleft(1L, tile_level))",
        )
        validate_ids = partial(require_unique, self._outlines, "id")
        (duplicates, metrics), _ = run_concurrently(
            shapes.sparkSession, [self._find_copies, validate_ids]
        )
        # Maps ``original`` to ``copy`` for every duplicated shape, including the original itself.
        self.copies = duplicates.drop("n")
        self._copies_bytes = metrics["n_copies"] * _ID_ROW_BYTES
        self._most_copies = metrics["most"]

    @property
    def count(self) -> int:
        """The number of shapes, including duplicates."""
        return self._size["n_shapes"]

    @property
    def members(self) -> DataFrame:
        """The ``id`` and ``dim`` of every shape, including duplicates."""
        return self._outlines.select("id", "dim")

    @cached_property
    def originals(self) -> DataFrame:
        """The ``id``, ``dim``, ``n_paths`` and ``segments`` of each distinct shape."""
        if not self._most_copies:
            return self._outlines
        duplicate_ids = self.copies.filter("copy != original").selectExpr("copy AS id")
        deduped = size_aware_join(
            self._outlines, duplicate_ids, ["id"], self._copies_bytes, "anti"
        )
        return (
            deduped
            if fits_broadcast(deduped.sparkSession, self._copies_bytes)
            else checkpoint(deduped)
        )

    @cached_property
    def segments(self) -> Segments:
        """The segments of the deduplicated shapes, one per row."""
        exploded = self.originals.selectExpr(
            "id", "dim", "n_paths", "posexplode(segments) AS (seq, s)"
        )
        levels = levels_in(self._size["segment_levels"])
        return Segments(exploded.select("id", "dim", "n_paths", "seq", "s.*"), levels)

    @cached_property
    def tiles(self) -> Tiles:
        """The tiles of the deduplicated polygons."""
        polygons = self.originals.filter("dim = 2").selectExpr(
            "struct(id, n_paths) AS shape",
            f"{cell_size('tile_level')} AS cell_size",
            "segments",
        )
        tiles = polygon_tiles(polygons, self._size["most_edges"])
        checkpointed, n_bytes = checkpoint_with_count(tiles, TILE_BYTES)
        return Tiles(checkpointed, n_bytes, levels_in(self._size["tile_levels"]))

    def with_copies(self, df: DataFrame, column: str) -> DataFrame:
        """Repeat each row for every duplicate of the original whose id is in ``column``."""
        if not self._most_copies:
            return df
        spark = df.sparkSession
        if not fits_broadcast(spark, self._copies_bytes):
            df = checkpoint(df)
        if self._most_copies**2 > get_max_group_rows(spark):
            # The join can have a large fan-out, so repartition first to spread the load.
            df = df.repartition(get_shuffle_partitions(spark), *df.columns)
        duplicates = self.copies.withColumnRenamed("original", column)
        joined = size_aware_join(df, duplicates, [column], self._copies_bytes, "left")
        return joined.withColumn(column, coalesce("copy", column)).select(*df.columns)

    def _find_copies(self) -> tuple[DataFrame, dict[str, int]]:
        fingerprints = self._outlines.selectExpr("id AS copy", *_FINGERPRINT)
        duplicate_groups = (
            fingerprints.groupBy(*_FINGERPRINT)
            .agg(F.min("copy").alias("original"), F.count("*").alias("n"))
            .filter("n > 1")
        )
        max_bytes = self.count // 2 * _ID_ROW_BYTES
        duplicates = size_aware_join(
            fingerprints, duplicate_groups, _FINGERPRINT, max_bytes
        ).select("original", "copy", "n")
        return checkpoint_with_metrics(
            duplicates, n_copies="count(*)", most="coalesce(max(n), 0)"
        )


def _outlines(shapes: DataFrame, id_column: str) -> DataFrame:
    geometries = with_geometry(shapes).select(
        col(id_column).cast("long").alias("id"),
        dimension("geometry").alias("dim"),
        "geometry",
    )
    # Use both endpoints of each segment, since an invalid ring may not be closed.
    axis_coords = [f"concat(segments.{axis}1, segments.{axis}2)" for axis in "xy"]
    bbox_sides = ", ".join(
        f"array_max({coords}) - array_min({coords})" for coords in axis_coords
    )
    tile_side = f"greatest({bbox_sides}) / sqrt(greatest(size(segments) / {_EDGES_PER_TILE}, 1))"
    return (
        evaluate_once(geometries, segments=segments("geometry"))
        .filter("size(segments) > 0")
        .selectExpr(
            "id",
            "dim",
            "segments",
            "size(filter(segments, s -> s.opens)) AS n_paths",
            f"IF(dim = 2, {level_for(tile_side)}, NULL) AS tile_level",
            *[
                f"xxhash64({salt}, dim, segments) AS {name}"
                for salt, name in enumerate(_FINGERPRINT)
            ],
        )
    )
