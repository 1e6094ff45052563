"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that is broadcast without further thought: the measurement registry holds
# one row per measurement ever created, a few thousand at most.
DIMENSION_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it holds at most ``max_rows`` rows.

    The bound is checked with a cheap ``limit(max_rows + 1).count()``; a larger side is left
    to the planner, which then uses a shuffle join (or adaptive execution broadcasts it if
    its measured size turns out small).
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
