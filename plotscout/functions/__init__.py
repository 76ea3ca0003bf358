"""Column functions and SQL fragments for geometry, coordinate systems and text."""
