"""Input guards that fail a job early with a clear message."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, required: Iterable[str], name: str = "input") -> DataFrame:
    """Raise ``ValueError`` naming the missing columns, sorted; extra columns are allowed."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"{name} is missing required columns: {missing}")
    return df


def require_rows(df: DataFrame, name: str = "input") -> DataFrame:
    """Raise ``ValueError`` when ``df`` has no rows (reads at most one row)."""
    if df.isEmpty():
        raise ValueError(f"{name} has no rows")
    return df
