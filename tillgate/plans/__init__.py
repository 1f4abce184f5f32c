"""Batch jobs and reports.

Each takes a session and the folder of the input tables and returns a DataFrame. Those that store
something also take an output folder; without one they use a new folder on the shared file system.
A ``*_sql`` module restates the results of its neighbour in DuckDB SQL, for the tests to compare.
"""
