"""Predefined jobs for a graph of people, friendships and payments.

Most take a SparkSession and the source table directory (see `tables`) and return a DataFrame.
Any output is written to a new subdirectory of the shared directory, so source tables are never modified.
Jobs that can be expressed in SQL are defined next to the DuckDB reference query used in their tests.
"""
