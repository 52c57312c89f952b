"""Join helpers that broadcast only sides whose size has been checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check itself stays cheap on a
    large input.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a large input with a lookup table.

    The lookup side is broadcast when its row count is within ``max_rows``;
    otherwise both sides are shuffled on the join key as usual.
    """
    if is_small(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on=list(on) if not isinstance(on, str) else on, how=how)
