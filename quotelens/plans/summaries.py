"""Figures for any range of dates from small stored summaries of each day, without reading quotes again."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sizes of the sketches: they bound each summary to about 20 KB and the errors to about 2% and 0.5%.
LOG2_REGISTERS = 14
QUANTILE_SIZE = 800


def daily_summaries(quotes: DataFrame) -> DataFrame:
    """One summary per quote date and product: number of prices, a sketch of the markets and one of the prices."""
    # A length before the province keeps different pairs of names apart.
    market = F.concat_ws(":", F.length("province"), "province", "market")
    return quotes.where("price IS NOT NULL AND quote_date IS NOT NULL").groupBy("quote_date", "product").agg(
        F.count(F.lit(1)).alias("priced_count"),
        F.hll_sketch_agg(market, F.lit(LOG2_REGISTERS)).alias("markets"),
        F.kll_sketch_agg_double(F.col("price").cast("double"), F.lit(QUANTILE_SIZE)).alias("prices"),
    )


def range_figures(summaries: DataFrame, first_date: date | None = None, last_date: date | None = None) -> DataFrame:
    """Prices, markets (estimated) and the median price (approximate) of each product from first to last date."""
    chosen = summaries
    if first_date is not None:
        chosen = chosen.where(F.col("quote_date") >= F.lit(first_date))
    if last_date is not None:
        chosen = chosen.where(F.col("quote_date") <= F.lit(last_date))
    return chosen.groupBy("product").agg(
        F.sum("priced_count").alias("priced_count"),
        F.hll_sketch_estimate(F.hll_union_agg("markets")).cast("double").alias("market_count_estimate"),
        F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("prices", F.lit(QUANTILE_SIZE)), F.lit(0.5)).alias("approx_median"),
    )
