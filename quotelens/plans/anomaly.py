"""A model of typical prices and an unusualness score for each quote.

Typical prices are learned per (product, province, season), with
(product, season) and (product) as fallbacks when a group has fewer than
``min_quotes`` prices; the product's own level is used however few it has. A group's typical log price is its median and its
spread the interquartile range of log prices divided by 1.349 (the IQR of a
unit normal), both from ``percentile_approx`` summaries of bounded size, so
a product with a third of all quotes is summarised per task and merged,
never gathered. Log prices make a tenfold unit error a fixed distance from
the centre, whatever the product's price level; the median and IQR keep
those errors from moving the model itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.session import cut_lineage

LEVELS = (
    ("product_province_season", ["product", "province", "season"]),
    ("product_season", ["product", "season"]),
    ("product", ["product"]),
)
# Lower bound on the log-price spread, so that a group of equal prices does not
# turn a one-cent difference into an infinite score.
MIN_SPREAD = 0.01
# The same for products with fewer than the wanted number of prices, whose few prices tell little about their spread.
MIN_SPREAD_THIN_HISTORY = 0.25
IQR_TO_SIGMA = 1.349


def season(date: Column) -> Column:
    """Meteorological season of a date: winter (Dec-Feb), spring, summer, autumn."""
    month = F.month(date)
    return (
        F.when(month.isin(12, 1, 2), "winter")
        .when(month.isin(3, 4, 5), "spring")
        .when(month.isin(6, 7, 8), "summer")
        .otherwise("autumn")
    )


def _prepared(quotes: DataFrame) -> DataFrame:
    when = F.coalesce(F.col("quote_date"), F.to_date("landed_at"))
    return quotes.where(F.col("price").isNotNull()).withColumn("season", season(when)).withColumn(
        "_lp", F.when(F.col("price") > 0, F.ln(F.col("price").cast("double")))
    )


def fit_price_model(quotes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Typical log price and spread per group at every level of :data:`LEVELS`, in one pass.

    The three levels are grouping sets of one aggregate, so the quotes are
    read once. Columns: ``level, product, province, season, quote_count,
    center, spread`` (``province``/``season`` NULL at coarser levels).
    """
    prepared = _prepared(quotes)
    stats = prepared.groupingSets([keys for _, keys in LEVELS], "product", "province", "season").agg(
        F.count("_lp").alias("quote_count"),
        F.percentile_approx("_lp", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.grouping_id().alias("_level"),
    )
    level = F.when(F.col("_level") == 0, LEVELS[0][0]).when(F.col("_level") == 2, LEVELS[1][0]).otherwise(LEVELS[2][0])
    return stats.select(
        level.alias("level"),
        "product",
        "province",
        "season",
        "quote_count",
        F.col("_q")[1].alias("center"),
        F.greatest((F.col("_q")[2] - F.col("_q")[0]) / IQR_TO_SIGMA, F.lit(MIN_SPREAD)).alias("spread"),
    )


def typical_prices(model: DataFrame, min_quotes: int = 20) -> DataFrame:
    """One row per quoted (product, province, season): the most specific level with at least ``min_quotes`` prices.

    The product's level is the last resort, with a wider least spread when it has fewer prices than that.
    """
    names = [name for name, _ in LEVELS]
    found = model.where(F.col("level") == names[0]).select(
        *LEVELS[0][1], F.struct("quote_count", "center", "spread").alias(f"_{names[0]}")
    )
    for name, keys in LEVELS[1:]:
        coarser = model.where(F.col("level") == name)
        found = found.join(coarser.select(*keys, F.struct("quote_count", "center", "spread").alias(f"_{name}")), keys)
    used = F.lit(names[-1])
    for name in reversed(names[:-1]):
        used = F.when(F.col(f"_{name}.quote_count") >= min_quotes, F.lit(name)).otherwise(used)
    found = found.withColumn("model_level", used)
    chosen = F.coalesce(*[F.when(F.col("model_level") == name, F.col(f"_{name}")) for name in names])
    least = F.when(chosen["quote_count"] < min_quotes, F.lit(MIN_SPREAD_THIN_HISTORY)).otherwise(F.lit(MIN_SPREAD))
    return found.select(
        *LEVELS[0][1],
        "model_level",
        chosen["quote_count"].alias("history_count"),
        chosen["center"].alias("center"),
        F.greatest(chosen["spread"], least).alias("spread"),
    )


def score_quotes(model: DataFrame, quotes: DataFrame, min_quotes: int = 20, threshold: float = 3.5) -> DataFrame:
    """Score each priced quote by its distance from the typical price, in spreads.

    ``score = |ln(price) - center| / spread``; ``is_anomaly`` when the score exceeds ``threshold``.
    ``expected_price`` is ``exp(center)`` and ``history_count`` the number of prices it was learned from. A price
    of zero or less is always an anomaly; it has no score.
    """
    scored = _prepared(quotes).join(typical_prices(model, min_quotes), LEVELS[0][1])
    score = F.abs(F.col("_lp") - F.col("center")) / F.col("spread")
    return scored.select(
        "line_id",
        "product",
        "province",
        "market",
        "season",
        F.col("price").cast("double").alias("price"),
        F.exp("center").alias("expected_price"),
        score.alias("score"),
        F.coalesce(score > threshold, F.lit(True)).alias("is_anomaly"),
        "model_level",
        "history_count",
    )


def price_anomaly_model(quotes: DataFrame, min_quotes: int = 20, threshold: float = 3.5) -> DataFrame:
    """Fit the typical-price model on the quotes and score every priced quote against it."""
    return score_quotes(cut_lineage(fit_price_model(quotes)), quotes, min_quotes, threshold)
