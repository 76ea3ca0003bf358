"""Readers and writers for stored tables, shapefiles, GeoJSON and vector tiles."""
