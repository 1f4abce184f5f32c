"""Exceptions raised by Tillgate jobs."""


class TillgateError(Exception):
    """Base class for input or persisted state errors that the user must resolve."""


class SchemaError(TillgateError):
    """A table is missing, lacks a required column or has a column type mismatch."""


class ValidationError(TillgateError):
    """Rows violate an enforced validation rule."""


class TrainingError(TillgateError):
    """A model cannot be trained on the given data."""


class MissingBundleError(TillgateError):
    """A model bundle required for scoring is missing."""


class CorruptBundleError(TillgateError):
    """A model bundle exists but cannot be loaded; decisions must not be made without it."""
