"""The office's batch jobs, with one package per subject area.

In each package, ``queries`` defines the entry points, which take a SparkSession and a folder of
tables. ``sql`` holds the equivalent DuckDB queries, and the other modules implement the DataFrame
transformations.
"""
