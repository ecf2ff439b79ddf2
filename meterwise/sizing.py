"""Size checks that guard broadcast joins.

A side is broadcast only after counting, with a bounded ``limit``, that it
holds at most ``max_rows`` rows; otherwise it is returned unhinted and Spark
plans a shuffle join (or adaptive execution converts it at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Zone and landing tables stay far below this (a few hundred rows); 100,000
# rows of a few short columns is about 20 MB held by each executor.
DEFAULT_BROADCAST_ROWS = 100_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when the row count is proven small, else ``df`` as is."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
