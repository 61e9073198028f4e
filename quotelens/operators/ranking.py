"""Top-k helpers with explicit tie-breaks.

Every ordering here ends in a tie-break on names, so results never depend on
arrival order. Global top-k is planned as ``TakeOrderedAndProject`` (each task
keeps k rows, the driver merges k per task), and per-group top-k as a
``WindowGroupLimit`` that trims each group to k rows *before* the shuffle, so
a province holding a third of all markets ships only k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(k)


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows with their position 1..k in ``rank_col`` (a BIGINT).

    Numbering runs over at most k rows, after the limit.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    with_ties: bool = False,
) -> DataFrame:
    """Rows whose position within their group is at most k.

    ``with_ties=False`` numbers rows 1, 2, 3, ... so a group never has more
    than k rows; ``with_ties=True`` uses the competition rank (1 + number of
    strictly better rows), so every row tied at the cut is kept.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    position = F.rank() if with_ties else F.row_number()
    ranked = df.withColumn(rank_col, position.over(window))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("long"))
