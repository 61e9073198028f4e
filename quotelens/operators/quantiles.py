"""Exact order statistics per group that survive skewed groups.

A per-group window sorted by value puts a whole group into one task, so one
product with a third of all quotes would sort a third of the data in one
task. Instead:

1. collapse rows to ``(group, value, weight)`` with a partial aggregate;
2. range-partition those pairs by ``(group, value)``, which splits a large
   group over many tasks at sampled boundaries;
3. take running weights inside each (partition, group) segment and add the
   total weight of the same group's earlier partitions, computed on a table
   with one row per (partition, group).

The result gives every distinct value the cumulative rank range it covers,
from which medians and other order statistics are read with a filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.session import cut_lineage


def value_weights(df: DataFrame, group: Sequence[str], value: str, weight: str = "_w") -> DataFrame:
    """``(group, value, weight)``: how many non-null rows carry each value in each group."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*group, value)
        .agg(F.count(F.lit(1)).alias(weight))
    )


def cumulative_weights(
    weights: DataFrame,
    group: Sequence[str],
    value: str,
    weight: str = "_w",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_cum`` (total weight of values <= this one in its group) and ``_n`` (group total).

    The rows of one value cover ranks ``_cum - weight + 1 .. _cum`` of the
    group's sorted multiset.
    """
    spark = weights.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: sampling the range bounds again could give the two branches below different partitions.
    ranged = cut_lineage(
        weights.repartitionByRange(n_parts, *group, value).withColumn("_part", F.spark_partition_id())
    )
    segment = Window.partitionBy("_part", *group)
    running = segment.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "*",
        F.sum(weight).over(running).alias("_local_cum"),
        F.sum(weight).over(segment).alias("_seg_total"),
    )
    segments = local.select("_part", *group, "_seg_total").distinct()
    by_part = Window.partitionBy(*group).orderBy("_part")
    offsets = segments.select(
        "_part",
        *group,
        F.coalesce(
            F.sum("_seg_total").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_seg_total").over(Window.partitionBy(*group)).alias("_n"),
    )
    joined = local.join(offsets, on=["_part", *group], how="inner")
    return joined.select(
        *group,
        value,
        weight,
        (F.col("_offset") + F.col("_local_cum")).alias("_cum"),
        "_n",
    )


def _covers(rank: Column, weight: str) -> Column:
    return (F.col("_cum") - F.col(weight) < rank) & (rank <= F.col("_cum"))


def weighted_median(
    weights: DataFrame,
    group: Sequence[str],
    value: str,
    weight: str = "_w",
    median_col: str = "median",
    count_col: str = "n",
    as_double: bool = True,
) -> DataFrame:
    """Exact median per group of a multiset given as ``(group, value, weight)`` rows.

    For n values the median is the middle one when n is odd and the mean of
    the two middle ones when n is even. Returns ``group, count_col,
    median_col``; the median is a double, or the exact decimal when
    ``as_double`` is False (the mean of two decimals is exact).
    """
    cum = cumulative_weights(weights, group, value, weight)
    lower = F.floor((F.col("_n") + 1) / 2)
    upper = F.floor(F.col("_n") / 2) + 1
    picked = cum.where(_covers(lower, weight) | _covers(upper, weight))
    agg = picked.groupBy(*group).agg(
        F.max("_n").alias(count_col),
        F.max(F.when(_covers(lower, weight), F.col(value))).alias("_lo"),
        F.max(F.when(_covers(upper, weight), F.col(value))).alias("_hi"),
    )
    median = (F.col("_lo") + F.col("_hi")) / 2
    return agg.select(
        *group,
        F.col(count_col).cast("long").alias(count_col),
        (median.cast("double") if as_double else median).alias(median_col),
    )


def exact_median(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    median_col: str = "median",
    count_col: str = "n",
    as_double: bool = True,
) -> DataFrame:
    """Exact median of ``value`` per group, repeats counted, NULLs ignored (see :func:`weighted_median`)."""
    weights = value_weights(df, group, value)
    return weighted_median(weights, group, value, "_w", median_col, count_col, as_double)


def nearest_rank_quantiles(
    weights: DataFrame,
    group: Sequence[str],
    value: str,
    probabilities: dict[str, float],
    weight: str = "_w",
) -> DataFrame:
    """Exact nearest-rank quantiles per group of a weighted multiset.

    For probability p in (0, 1] the quantile is the value at rank
    ``ceil(p * n)`` of the group's n sorted values. Returns ``group, n`` and
    one column per entry of ``probabilities`` (name to p).
    """
    cum = cumulative_weights(weights, group, value, weight)
    ranks = {name: F.greatest(F.ceil(F.col("_n") * F.lit(p)), F.lit(1)) for name, p in probabilities.items()}
    hit = None
    for rank in ranks.values():
        hit = _covers(rank, weight) if hit is None else hit | _covers(rank, weight)
    picked = cum.where(hit)
    return picked.groupBy(*group).agg(
        F.max("_n").cast("long").alias("n"),
        *[F.max(F.when(_covers(rank, weight), F.col(value))).alias(name) for name, rank in ranks.items()],
    )
