"""Distributed operators for spatial joins, ranking, grouping and merging change feeds."""
