"""Predefined queries over a directory of the standard tables. Each takes a SparkSession and the directory path."""
