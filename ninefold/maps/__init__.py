"""Geometry processing for map layers: extents, GeoJSON, map tiles and spatial neighbourhood analysis."""
