"""Spatial joins implemented with equi-joins and aggregations.

Shapes are decomposed into segments and tiles, stored as ordinary rows. No step processes two whole
shapes at once, so the cost of a boundary with thousands of vertices stays proportional to its row
count, even when it is joined with millions of small parcels.

``shapes``    parses shapes once and deduplicates them
``grid``      finds nearby segments using multi-resolution grids
``tiles``     performs point-in-polygon lookups
``nodes``     classifies where a line continues after it intersects another shape
``topology``  derives the topological relation between two shapes from those nodes
``joins``     implements the joins: contains, within, overlaps, touches, crosses, disjoint, distance
``nearest``   finds the nearest zone for points outside all zones
``routes``    compares straight-line routes with zone boundaries
``reports``   builds reports on trips and map features from the joins
"""
