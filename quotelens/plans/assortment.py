"""Markets compared by their product assortments.

A market is a (province, market) pair and its assortment is its set of
distinct products. Three views:

* connected components of the market-product graph (isolated trading clusters);
* each market's most similar markets by Jaccard similarity of assortments;
* k-means clusters of assortment vectors (trading profiles).

The similarity search is exact: it compares all markets, block by block, as
products of tables with a row per market and a column per product. Between
tasks travel only the markets' products and the best few of every block, never
the pairs of markets that share a product.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.operators.graph import bipartite_components
from quotelens.operators.ranking import top_k_per_group
from quotelens.session import cut_lineage
from quotelens.sources.quotes import VALID_QUOTES_SQL, with_quotes

MARKET = ["province", "market"]


def market_assortments(quotes: DataFrame) -> DataFrame:
    """Distinct (province, market, product) triples."""
    return quotes.select("province", "market", "product").distinct()


def market_product_components(quotes: DataFrame) -> DataFrame:
    """Connected component of every market in the market-product graph.

    ``component`` is the least product name in the component and
    ``component_markets`` the number of markets in it.
    """
    labels = bipartite_components(market_assortments(quotes), MARKET, "product")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_markets"))
    return labels.join(sizes, "component").select("province", "market", "component", "component_markets")


# The same result in DuckDB SQL, for tests: products reachable from each market
# through shared products, by a recursive query; the least one names the component.
MARKET_PRODUCT_COMPONENTS_SQL = (
    "WITH RECURSIVE quotes AS (" + VALID_QUOTES_SQL + "), "
    "e AS (SELECT DISTINCT province, market, product FROM quotes), "
    "reach(province, market, product) AS (SELECT province, market, product FROM e UNION "
    "SELECT r.province, r.market, e2.product FROM reach r JOIN e e1 ON e1.product = r.product "
    "JOIN e e2 ON e2.province = e1.province AND e2.market = e1.market), "
    "comp AS (SELECT province, market, min(product) AS component FROM reach GROUP BY province, market) "
    "SELECT province, market, component, count(*) OVER (PARTITION BY component) AS component_markets FROM comp"
)


FIRST_THRESHOLD = Fraction(1, 4)
# Numbers in the table of markets and products that a task holds for either side of a comparison.
CELLS_PER_SIDE = 1 << 24
ROWS_AT_ONCE = 512


def _table(codes: pd.Series, common: np.ndarray) -> np.ndarray:
    """One row per market and one column per product of ``common``, 1 where the market quotes it."""
    products = np.concatenate(codes.to_numpy())
    columns = np.minimum(np.searchsorted(common, products), len(common) - 1)
    known = common[columns] == products
    table = np.zeros((len(codes), len(common)), np.float32)
    table[np.repeat(np.arange(len(codes)), codes.str.len())[known], columns[known]] = 1
    return table


def _most_similar(k: int, threshold: Fraction) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Search the ``k`` most similar markets among ``others`` for each of ``markets``.

    Ids follow falling size, then name. At equal Jaccard similarity to one market, the larger of two others shares more
    products with it, so the least id is the first in order. Sizes too different for ``threshold`` are only looked at
    for markets with fewer than ``k`` others that reach it.
    """
    p, q = threshold.numerator, threshold.denominator

    def search(markets: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"_id": [], "_other": [], "shared_products": [], "_union": []}, dtype="int64")]
        if markets.empty or others.empty:
            return found[0]
        markets, others = markets.sort_values("_id"), others.sort_values("_other")
        common = np.intersect1d(np.concatenate(markets["_codes"].to_numpy()), np.concatenate(others["_other_codes"].to_numpy()))
        if not len(common):
            return found[0]
        ids, other_ids = markets["_id"].to_numpy(), others["_other"].to_numpy()
        sizes, other_sizes = (x.str.len().to_numpy(np.int64) for x in (markets["_codes"], others["_other_codes"]))
        table, other_table = _table(markets["_codes"], common), _table(others["_other_codes"], common)
        # Single precision tells any two fractions with denominators below 4096 apart.
        number = np.float32 if sizes[0] + other_sizes[0] < 4096 else np.float64

        def best(rows: np.ndarray, first: int, last: int) -> np.ndarray:
            """Add the best others from ``first`` to ``last`` for ``rows``; returns the rows with k that reach the threshold."""
            shared = (table[rows] @ other_table[first:last].T).astype(number, copy=False)
            score = shared / (sizes[rows, None].astype(number) + other_sizes[first:last].astype(number) - shared)
            own = np.searchsorted(other_ids[first:last], ids[rows])
            same = np.flatnonzero(np.append(other_ids[first:last], -1)[own] == ids[rows])
            score[same, own[same]] = 0
            line = np.arange(len(rows))
            picks = []
            for _ in range(min(k, last - first)):
                at = score.argmax(axis=1)
                together = np.where(score[line, at] > 0, shared[line, at], 0).astype(np.int64)
                picks.append((at + first, together, sizes[rows] + other_sizes[at + first] - together))
                score[line, at] = 0
            done = np.zeros(len(rows), bool)
            if len(picks) == k:
                done = (picks[-1][1] > 0) & (picks[-1][1] * q >= picks[-1][2] * p)
            everything = first == 0 and last == len(other_ids)
            for at, together, union in picks:
                kept = (together > 0) & (done | everything)
                found.append(pd.DataFrame({"_id": ids[rows][kept], "_other": other_ids[at[kept]], "shared_products": together[kept], "_union": union[kept]}))
            return done | everything

        for start in range(0, len(ids), ROWS_AT_ONCE):
            rows = np.arange(start, min(start + ROWS_AT_ONCE, len(ids)))
            near = np.flatnonzero((other_sizes * q >= sizes[rows[-1]] * p) & (other_sizes * p <= sizes[rows[0]] * q))
            if len(near):
                rows = rows[~best(rows, near[0], near[-1] + 1)]
            if len(rows):
                best(rows, 0, len(other_ids))
        return pd.concat(found)

    return search


def similar_markets(quotes: DataFrame, k: int = 5, first_threshold: Fraction = FIRST_THRESHOLD) -> DataFrame:
    """For each market, the k other markets with the most similar assortment.

    Candidates share at least one product and are ordered by Jaccard
    similarity descending, then shared products descending, then
    ``other_province`` and ``other_market`` ascending. Markets are dealt into
    blocks and every two blocks are compared in a task of their own, which
    passes on only the k best of its block for each market. Others whose size
    rules out a similarity of ``first_threshold`` are only compared with
    markets that have fewer than k better ones in the block.
    """
    sets = cut_lineage(market_assortments(quotes))
    products = cut_lineage(sets.select("product").distinct().withColumn("_code", F.monotonically_increasing_id()))
    baskets = sets.join(products, "product").groupBy(*MARKET).agg(F.collect_list("_code").alias("_codes"))
    markets = cut_lineage(baskets.orderBy(F.desc(F.size("_codes")), *MARKET).withColumn("_id", F.monotonically_increasing_id()))
    count = markets.count()
    blocks = max(1, min(8, count // 256), -(-count * products.count() // CELLS_PER_SIDE))
    dealt = markets.select("_id", "_codes", F.pmod(F.xxhash64("_id"), F.lit(blocks)).alias("_block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_across"))
    left = dealt.select("_id", "_codes", (F.col("_block") * blocks + F.col("_across")).alias("_pair")).groupBy("_pair")
    right = dealt.select(F.col("_id").alias("_other"), F.col("_codes").alias("_other_codes"), (F.col("_across") * blocks + F.col("_block")).alias("_other_pair")).groupBy("_other_pair")
    found = left.cogroup(right).applyInPandas(_most_similar(k, first_threshold), "_id long, _other long, shared_products long, _union long")
    scored = found.withColumn("jaccard", (F.col("shared_products") / F.col("_union")).cast("double"))
    # row_number() <= k is planned as a WindowGroupLimit: each task keeps k
    # candidates per market before the shuffle, however many a market has.
    top = top_k_per_group(scored, ["_id"], [F.desc("jaccard"), F.asc("_other")], k)
    others = markets.select(F.col("_id").alias("_other"), F.col("province").alias("other_province"), F.col("market").alias("other_market"))
    return top.join(markets.select("_id", *MARKET), "_id").join(others, "_other").select(
        *MARKET,
        F.col("rank").cast("long").alias("rank"),
        "other_province",
        "other_market",
        "shared_products",
        "jaccard",
    )


# The same result by brute force over all pairs, in DuckDB SQL for tests: top five similar markets.
SIMILAR_MARKETS_TOP5_SQL = with_quotes(
    ", s AS (SELECT DISTINCT province, market, product FROM quotes), "
    "z AS (SELECT province, market, count(*) AS n FROM s GROUP BY 1, 2), "
    "p AS (SELECT a.province, a.market, b.province AS other_province, b.market AS other_market, "
    "count(*) AS shared_products FROM s a JOIN s b ON a.product = b.product "
    "AND (a.province <> b.province OR a.market <> b.market) GROUP BY 1, 2, 3, 4), "
    "j AS (SELECT p.*, CAST(shared_products AS DOUBLE) / (za.n + zb.n - shared_products) AS jaccard FROM p "
    "JOIN z za ON za.province = p.province AND za.market = p.market "
    "JOIN z zb ON zb.province = p.other_province AND zb.market = p.other_market) "
    "SELECT province, market, rank, other_province, other_market, shared_products, jaccard FROM ("
    "SELECT *, row_number() OVER (PARTITION BY province, market ORDER BY jaccard DESC, shared_products DESC, "
    "other_province, other_market) AS rank FROM j) WHERE rank <= 5"
)


def market_clusters_by_assortment(
    quotes: DataFrame, k: int = 8, seed: int = 7, profile_size: int = 5
) -> DataFrame:
    """Cluster markets by the mix of products they quote, with k-means on assortment vectors.

    Each market becomes a binary vector over hashed products, scaled to unit
    length, and k-means with cosine
    distance (distributed k-means||) groups them. Returns the cluster of
    each market, the number of markets in that cluster and the cluster's
    profile: its ``profile_size`` products quoted by the most of its markets.
    """
    from pyspark.ml.feature import HashingTF, Normalizer
    from pyspark.ml.clustering import KMeans

    listings = cut_lineage(market_assortments(quotes))
    baskets = listings.groupBy(*MARKET).agg(F.collect_list("product").alias("_products"))
    counts = HashingTF(inputCol="_products", outputCol="_counts", binary=True)
    vectors = Normalizer(inputCol="_counts", outputCol="features", p=2.0).transform(counts.transform(baskets))
    model = KMeans(k=k, seed=seed, distanceMeasure="cosine", featuresCol="features").fit(vectors)
    assigned = model.transform(vectors).select(
        *MARKET, F.size("_products").cast("long").alias("product_count"), F.col("prediction").alias("cluster")
    )
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_markets"))
    # A cluster's profile: the products quoted by the most of its markets.
    reach = (
        listings
        .join(assigned.select(*MARKET, "cluster"), MARKET)
        .groupBy("cluster", "product")
        .agg(F.count(F.lit(1)).alias("_markets"))
    )
    leading = top_k_per_group(reach, ["cluster"], [F.desc("_markets"), F.asc("product")], profile_size)
    profiles = leading.groupBy("cluster").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "product"))), lambda x: x["product"]).alias(
            "cluster_top_products"
        )
    )
    return (
        assigned.join(sizes, "cluster")
        .join(profiles, "cluster")
        .select(*MARKET, "product_count", "cluster", "cluster_markets", "cluster_top_products")
    )
