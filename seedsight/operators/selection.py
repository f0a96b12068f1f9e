"""Row and column selection helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_seasons(df: DataFrame, lo: int | None = None, hi: int | None = None,
                   column: str = "Season") -> DataFrame:
    """Rows with ``lo <= Season < hi`` (either bound optional); a plain
    comparison, so it reaches the Parquet scan."""
    out = df
    if lo is not None:
        out = out.where(F.col(column) >= lo)
    if hi is not None:
        out = out.where(F.col(column) < hi)
    return out


def project(df: DataFrame, columns: list[str], renames: dict[str, str] | None = None,
            prefix: str | None = None) -> DataFrame:
    """Keep and order ``columns``, renaming some and optionally prefixing all
    (a role prefix such as ``W_`` for a joined side)."""
    renames = renames or {}
    return df.select(*[F.col(c).alias((prefix or "") + renames.get(c, c)) for c in columns])


def select_features(df: DataFrame, prefix: str = "Diff_", exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of the columns starting with ``prefix``, in frame order, less
    ``exclude``."""
    return [c for c in df.columns if c.startswith(prefix) and c not in exclude]


def preview(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order: a checkable preview (a distributed
    top-k, never a full sort)."""
    return df.orderBy(*keys).limit(n)
