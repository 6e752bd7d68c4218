"""Text helpers used across jobs."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space by Unicode rules, as a trimming pattern.
OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove outer Unicode white space (not only ASCII spaces, unlike ``trim``)."""
    return F.regexp_replace(col, OUTER_SPACE, "")


def normalise_status(col: Column) -> Column:
    """Order status as compared everywhere: outer white space removed, lower-cased."""
    return F.lower(strip_space(col))


def month_label(ts: Column) -> Column:
    """Calendar month of a wall-clock timestamp, as ``yyyy-MM``."""
    return F.date_format(ts, "yyyy-MM")
