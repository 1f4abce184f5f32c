"""Spark jobs for authentication and recommendations using transaction, face and voice data."""

__version__ = "0.1.0"
