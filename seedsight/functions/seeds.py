"""Seed codes.

A seed code is a region letter W, X, Y or Z, a two-digit seed 01-16 and an
optional ``a``/``b`` for the two teams of a play-in slot: ``W01``, ``X16a``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value pattern of a valid code; \z anchors at the very end, so a code
# with a trailing newline or space is invalid, and nothing is trimmed.
SEED_CODE_PATTERN = r"^[WXYZ](0[1-9]|1[0-6])[ab]?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_seed_code(code: Column | str) -> Column:
    """True for a valid code, false for an invalid one, false for null."""
    c = _col(code)
    return F.coalesce(c.rlike(SEED_CODE_PATTERN), F.lit(False))


def seed_number(code: Column | str) -> Column:
    """Characters 2-3 as a number: ``W01`` gives 1, ``X16a`` gives 16.

    Meant for validated codes; an unparsable code gives null rather than
    failing the job."""
    return _col(code).substr(2, 2).try_cast("bigint")


def seed_region(code: Column | str) -> Column:
    """The region letter, the first character of the code."""
    return _col(code).substr(1, 1)


def is_play_in_code(code: Column | str) -> Column:
    """True when the code names one of the two teams of a play-in slot."""
    return _col(code).rlike(r"[ab]\z")
