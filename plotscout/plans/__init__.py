"""Batch jobs. Each takes a SparkSession and the directory containing its input tables."""
