"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are shipped to every task instead
# of being shuffled. The district table has 77 rows and does not grow with the bank.
DIMENSION_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast only when it holds at most `max_rows` rows.

    The check counts the rows, which is cheap for a dimension table. A larger
    table is returned unchanged and joins by shuffle, where adaptive execution
    can still pick a broadcast from the measured size at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def one_row(df: DataFrame) -> DataFrame:
    """Broadcast a frame that is a global aggregate and so has exactly one row."""
    return F.broadcast(df)
