"""Where to buy: markets for a shopping list, markets that no other beats, products found together."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quotelens.plans.prices import market_price_level
from quotelens.session import cut_lineage
from quotelens.sources.quotes import with_quotes


# Markets looked at between two passes over the offers.
MARKETS_PER_PASS = 64


def _next_markets(leading: list[Row], per_pass: int) -> list[tuple[Row, list[str]]]:
    """The markets to choose next, each with the products that it adds, as far as ``leading`` decides it.

    ``leading`` holds the markets with the most missing products, in order. The one beyond ``per_pass`` stands for
    all others: they offer at most as much as it, so a choice is certain while it comes before that one.
    """
    key = lambda gain, place: (-gain, tuple(place))
    pool = {row.place: set(row.products) for row in leading[:per_pass]}
    others = key(leading[per_pass].gain, leading[per_pass].place) if len(leading) > per_pass else (0,)
    chosen = []
    while pool:
        place = min(pool, key=lambda x: key(len(pool[x]), x))
        added = pool.pop(place)
        if key(len(added), place) > others or not added:
            break
        chosen.append((place, sorted(added)))
        pool = {x: products - added for x, products in pool.items()}
    return chosen


def markets_for_shopping_list(quotes: DataFrame, products: Sequence[str] | None = None, per_pass: int = MARKETS_PER_PASS) -> DataFrame:
    """Markets chosen one by one, always the one that offers the most listed products still missing.

    ``products`` is the list; every quoted product by default. Ties go to the least province, then market. A pass over
    the missing offers finds the ``per_pass`` leading markets, which usually settle many choices. The driver holds
    only those markets' products and the answer, both bounded by the list's length.
    """
    spark = quotes.sparkSession
    offers = quotes.select(F.struct("province", "market").alias("place"), "product").distinct()
    if products is not None:
        offers = offers.join(spark.createDataFrame([(p,) for p in products], "product string").distinct(), "product", "left_semi")
    missing, chosen = cut_lineage(offers), []
    while True:
        markets = missing.groupBy("place").agg(F.count(F.lit(1)).alias("gain"), F.collect_list("product").alias("products"))
        settled = _next_markets(markets.orderBy(F.desc("gain"), "place").limit(per_pass + 1).collect(), per_pass)
        if not settled:
            break
        chosen += settled
        bought = spark.createDataFrame([(product,) for _, added in settled for product in added], "product string")
        missing = cut_lineage(missing.join(bought, "product", "left_anti").select("place", "product"))
    rows = [(step, *place, added) for step, (place, added) in enumerate(chosen, 1)]
    return spark.createDataFrame(rows, "step long, province string, market string, products array<string>")


def products_quoted_together(quotes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sets of two or more products that at least ``min_share`` of all baskets hold whole, and at least two baskets.

    A basket is what one market quotes on one day. Frequent sets are mined with Spark's parallel FP-growth.
    """
    baskets = cut_lineage(
        quotes.where("quote_date IS NOT NULL").groupBy("province", "market", "quote_date").agg(F.collect_set("product").alias("items")).select("items")
    )
    total = baskets.count()
    if not total:
        return quotes.sparkSession.createDataFrame([], "products array<string>, basket_count long, share double")
    # FP-growth rounds its share up to whole baskets; half a basket less keeps that exact.
    needed = max(2, next(n for n in count(int(min_share * total)) if n >= min_share * total))
    sets = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / total).fit(baskets).freqItemsets
    return sets.where(F.size("items") > 1).select(
        F.array_sort("items").alias("products"), F.col("freq").alias("basket_count"), (F.col("freq") / F.lit(total)).alias("share")
    )


def _unbeaten(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows that no row of the same task beats; only those found so far are held."""
    kept = None
    for batch in batches:
        rows = batch if kept is None else pd.concat([kept, batch])
        rows = rows.sort_values(["product_count", "price_level", "late_share"], ascending=[False, True, True])
        values = rows[["product_count", "price_level", "late_share"]].to_numpy(dtype=float)
        front: list[int] = []  # a row can only be beaten by an earlier one
        for i, (products, price, late) in enumerate(values):
            own = values[front]
            if not ((own[:, 1] <= price) & (own[:, 2] <= late) & ((own[:, 0] > products) | (own[:, 1] < price) | (own[:, 2] < late))).any():
                front.append(i)
        kept = rows.iloc[front]
    if kept is not None:
        yield kept


def unbeaten_markets(quotes: DataFrame, lateness_days: int = 2) -> DataFrame:
    """Markets that no other beats on variety, price level and punctuality together.

    Every task first keeps the markets that none of its own beats. These few are compared in one task: a market
    beaten anywhere is beaten by one of them. Without a price level or a dated quote, a market takes no part.
    """
    place = ["province", "market"]
    late = F.datediff(F.to_date("landed_at"), F.col("quote_date")) >= lateness_days
    figures = quotes.groupBy(*place).agg(
        F.countDistinct("product").alias("product_count"),
        (F.count_if(late & F.col("quote_date").isNotNull()) / F.nullif(F.count("quote_date"), F.lit(0))).alias("late_share"),
    )
    levels = market_price_level(quotes).select(*place, F.round("price_level", 6).alias("price_level"))
    markets = figures.join(levels, place).where("price_level IS NOT NULL AND late_share IS NOT NULL").select(*place, "product_count", "price_level", "late_share")
    # A shuffle, for coalesce(1) would also put the aggregation before it into one task.
    return markets.mapInPandas(_unbeaten, markets.schema).repartition(1).mapInPandas(_unbeaten, markets.schema)


UNBEATEN_MARKETS_SQL = with_quotes(
    ", l AS (SELECT province, market, product, sum(price) AS s, count(*) AS n FROM quotes WHERE price IS NOT NULL GROUP BY ALL), "
    "g AS (SELECT product, sum(s) AS s, sum(n) AS n FROM l GROUP BY product HAVING sum(s) <> 0), "
    "p AS (SELECT province, market, round(avg((CAST(l.s AS DOUBLE) / l.n) / (CAST(g.s AS DOUBLE) / g.n)), 6) AS price_level "
    "FROM l JOIN g USING (product) GROUP BY province, market), "
    "f AS (SELECT province, market, count(DISTINCT product) AS product_count, CAST(count(*) FILTER (WHERE CAST(landed_at AS DATE) - quote_date >= 2) AS DOUBLE) "
    "/ nullif(count(quote_date), 0) AS late_share FROM quotes GROUP BY province, market), "
    "m AS (SELECT province, market, product_count, price_level, late_share FROM f JOIN p USING (province, market) WHERE late_share IS NOT NULL) "
    "SELECT * FROM m WHERE NOT EXISTS (SELECT 1 FROM m o WHERE o.product_count >= m.product_count AND o.price_level <= m.price_level "
    "AND o.late_share <= m.late_share AND (o.product_count, o.price_level, o.late_share) <> (m.product_count, m.price_level, m.late_share))"
)
