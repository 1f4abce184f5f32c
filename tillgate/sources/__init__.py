"""Readers and writers for tables, CSV directories, spreadsheets, images and audio."""
