"""Error injection, to test how a job tolerates missing event times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_event_times(
    df: DataFrame,
    one_in: int = 100,
    seed: int = 0,
    id_col: str | None = "arrival_seq",
    time_col: str = "event_time",
) -> DataFrame:
    """Blank the event time on about one row in ``one_in``.

    With ``id_col`` the choice is a seeded hash of the row's identity, so the
    same seed blanks the same rows on any partitioning and any rerun, and the
    choice does not depend on station, sensor, time or value. Without an id
    column the whole row is hashed, so equal rows are blanked together. Rows
    already null stay null.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    identity = [id_col] if id_col else df.columns
    chosen = F.pmod(F.xxhash64(*[F.col(c) for c in identity], F.lit(seed)), F.lit(one_in)) == 0
    return df.withColumn(time_col, F.when(~chosen, F.col(time_col)))
