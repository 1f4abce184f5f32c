"""Operators that turn pages, documents and conversations into training data for language models.

Nothing else in the library depends on this package. Its operators take and return DataFrames, and
``tillgate.llm.jobs`` applies them to the tables in an input directory.

Operators that add columns overwrite input columns of the same name and preserve all others.
"""
