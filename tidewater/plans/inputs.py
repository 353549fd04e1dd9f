"""Locations of the input tables inside a folder of Parquet tables."""

from __future__ import annotations


def table_file(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder holding ``<name>.parquet`` files."""
    return f"{folder.rstrip('/')}/{name}.parquet"
