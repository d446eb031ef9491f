"""Small shared plan helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension we hint as a broadcast side. A watchlist or a list of
# expected values is far below this; anything larger is left to the planner,
# which measures sizes itself and falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 100_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``limit`` rows.

    The count runs on the small table itself (one cheap job); a table over the
    limit is returned unmarked so the planner picks a shuffle join.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def latest_rows(df: DataFrame, date_col: str) -> DataFrame:
    """Rows dated on the table-wide latest date (not each key's latest).

    The latest date is an uncorrelated scalar subquery, evaluated once and
    applied as a filter; an empty input gives an empty output.
    """
    return df.where(F.col(date_col) == df.agg(F.max(date_col)).scalar())


def sort(df: DataFrame, *keys) -> DataFrame:
    """Order by columns, names or expressions, each ascending unless given as
    ``col.desc()``; NULLs sort first ascending and last descending, as in
    Spark."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, keys: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``keys`` order. Spark plans this as a top-k
    (each task keeps its own best ``k``), never a full sort."""
    return df.orderBy(*keys).limit(k)


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct combinations of ``cols`` (an aggregation combined map-side)."""
    return df.select(*cols).distinct()
