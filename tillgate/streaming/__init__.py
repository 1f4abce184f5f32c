"""Streaming jobs that incrementally process files added to an input table.

Each job processes all available data, stops, and returns its output table. With an ``interval``
such as ``"1 minute"``, it keeps running instead. Checkpoints are stored in the output folder, so
rerunning a job with the same folder resumes it without losing or duplicating rows.
"""
