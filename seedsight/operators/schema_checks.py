"""Strict schema checks: Spark's ``drop`` silently ignores unknown names,
so cleaning checks the expected raw columns first."""

from __future__ import annotations

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    pass


def require_columns(df: DataFrame, columns: list[str], table: str = "input") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} lacks expected columns: {', '.join(missing)}")


def drop_columns(df: DataFrame, columns: list[str], table: str = "input") -> DataFrame:
    """Drop ``columns``, failing when any of them is absent (exact names)."""
    require_columns(df, columns, table)
    return df.drop(*columns)
