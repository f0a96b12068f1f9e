"""Entity-period keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def team_season_key(name: Column | str, season: Column | str = "Season") -> Column:
    """``name + '_' + season``; null when the name is null (``concat``, not
    ``concat_ws``, which would skip the null)."""
    n = F.col(name) if isinstance(name, str) else name
    s = F.col(season) if isinstance(season, str) else season
    return F.concat(n, F.lit("_"), s.cast("string"))
