"""Classifiers, cross-validated model selection, and saved model bundles."""
