"""Analyses of product variety across provinces and markets.

Product names compare exactly: ``大白菜``, ``本地大白菜`` and ``大 白菜`` are
three products. Set questions (products common to several provinces,
products in every listed province) are answered by relational division:
group the distinct (province, product) pairs by product and compare the
number of provinces with the size of the province set, which is itself an
aggregate used as a scalar subquery, never a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import remove_all_whitespace
from quotelens.operators.ranking import ranked_top_k
from quotelens.session import cut_lineage
from quotelens.sources.quotes import VALID_TAB_QUOTES_SQL, with_quotes


def products_per_province(quotes: DataFrame) -> DataFrame:
    """``province, product_count``: distinct product names per province."""
    return quotes.groupBy("province").agg(F.countDistinct("product").alias("product_count"))


PRODUCTS_PER_PROVINCE_SQL = with_quotes(
    "SELECT province, count(DISTINCT product) AS product_count FROM quotes GROUP BY province"
)


def top_provinces_by_variety(quotes: DataFrame, k: int = 5) -> DataFrame:
    """The k provinces with the most distinct products, ties by province name; ranked 1..k."""
    return ranked_top_k(
        products_per_province(quotes), [F.desc("product_count"), F.asc("province")], k
    ).select("province", "product_count", "rank")


TOP_PROVINCES_BY_VARIETY_SQL = with_quotes(
    "SELECT province, product_count, row_number() OVER (ORDER BY product_count DESC, province) AS rank "
    "FROM (SELECT province, count(DISTINCT product) AS product_count FROM quotes GROUP BY province) "
    "ORDER BY product_count DESC, province LIMIT 5"
)


def common_products_of_top_provinces(quotes: DataFrame, k: int = 3) -> DataFrame:
    """Products quoted in every one of the k provinces with the most distinct products.

    Both the ranking and the division work on the distinct (province,
    product) pairs, so the quotes are aggregated once. The top k (at most k
    rows, so broadcasting it is safe) is semi-joined to the pairs; a product
    qualifies when it is seen in k provinces, so fewer than k provinces give
    an empty result.
    """
    pairs = cut_lineage(quotes.select("province", "product").distinct())
    variety = pairs.groupBy("province").agg(F.count(F.lit(1)).alias("product_count"))
    top = ranked_top_k(variety, [F.desc("product_count"), F.asc("province")], k).select("province")
    return (
        pairs.join(F.broadcast(top), "province", "left_semi")
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("_provinces"))
        .where(F.col("_provinces") == k)
        .select("product")
    )


COMMON_PRODUCTS_OF_TOP_PROVINCES_SQL = with_quotes(
    "SELECT product FROM (SELECT DISTINCT province, product FROM quotes WHERE province IN ("
    "SELECT province FROM (SELECT province, count(DISTINCT product) AS c FROM quotes GROUP BY province) "
    "ORDER BY c DESC, province LIMIT 3)) GROUP BY product HAVING count(*) = 3"
)


def product_coverage(quotes: DataFrame) -> DataFrame:
    """How widely each product is quoted: provinces, (province, market) pairs and quotes."""
    return quotes.groupBy("product").agg(
        F.countDistinct("province").alias("province_count"),
        F.countDistinct("province", "market").alias("market_count"),
        F.count(F.lit(1)).alias("quote_count"),
    )


PRODUCT_COVERAGE_SQL = with_quotes(
    "SELECT product, count(DISTINCT province) AS province_count, "
    "count(DISTINCT (province, market)) AS market_count, count(*) AS quote_count FROM quotes GROUP BY product"
)


def products_in_all_listed_provinces(quotes: DataFrame, entries: DataFrame) -> DataFrame:
    """Products quoted in every listed province that has quotes at all.

    ``entries`` are province-list entries (``province`` column). Unlisted
    province values are ignored; an empty set of quoted listed provinces
    gives an empty result.
    """
    listed = entries.select("province").distinct()
    pairs = cut_lineage(quotes.select("province", "product").distinct().join(listed, "province", "left_semi"))
    needed = pairs.select(F.countDistinct("province")).scalar()
    per_product = pairs.groupBy("product").agg(F.count(F.lit(1)).alias("_seen"))
    return per_product.where(F.col("_seen") == needed).select("product")


PRODUCTS_IN_ALL_LISTED_PROVINCES_SQL = with_quotes(
    "SELECT product FROM (SELECT DISTINCT q.province, q.product FROM quotes q WHERE q.province IN ("
    "SELECT first_token FROM (SELECT regexp_split_to_array(regexp_replace(value, '[ \\t\\n\\x0b\\f\\r]+$', ''), "
    "'[ \\t\\n\\x0b\\f\\r]+')[1] AS first_token FROM province_list) WHERE first_token <> '')) "
    "GROUP BY product HAVING count(*) = (SELECT count(DISTINCT q.province) FROM quotes q WHERE q.province IN ("
    "SELECT first_token FROM (SELECT regexp_split_to_array(regexp_replace(value, '[ \\t\\n\\x0b\\f\\r]+$', ''), "
    "'[ \\t\\n\\x0b\\f\\r]+')[1] AS first_token FROM province_list) WHERE first_token <> ''))"
)


def products_unique_to_one_province(quotes: DataFrame) -> DataFrame:
    """Products whose every valid quote carries one province value, with its market count."""
    per_pair = quotes.groupBy("product", "province").agg(F.countDistinct("market").alias("market_count"))
    per_product = per_pair.groupBy("product").agg(
        F.count(F.lit(1)).alias("_provinces"),
        F.max(F.struct("province", "market_count")).alias("_only"),
    )
    return per_product.where(F.col("_provinces") == 1).select(
        "product", F.col("_only.province").alias("province"), F.col("_only.market_count").alias("market_count")
    )


PRODUCTS_UNIQUE_TO_ONE_PROVINCE_SQL = with_quotes(
    "SELECT product, min(province) AS province, count(DISTINCT market) AS market_count FROM quotes "
    "GROUP BY product HAVING count(DISTINCT province) = 1"
)


def province_pair_common_products(quotes: DataFrame) -> DataFrame:
    """Shared products and Jaccard similarity for every pair of provinces sharing a product.

    Pairs are counted on the distinct (province, product) incidence table,
    whose size is bounded by provinces x products (both fixed catalogues),
    not by the number of quotes, so the pair count does not grow with the feed.
    """
    pairs = cut_lineage(quotes.select("province", "product").distinct())
    sizes = pairs.groupBy("province").agg(F.count(F.lit(1)).alias("_size"))
    a = pairs.alias("a")
    b = pairs.alias("b")
    common = (
        a.join(b, (F.col("a.product") == F.col("b.product")) & (F.col("a.province") < F.col("b.province")))
        .groupBy(F.col("a.province").alias("province_a"), F.col("b.province").alias("province_b"))
        .agg(F.count(F.lit(1)).alias("common_count"))
    )
    sa = sizes.select(F.col("province").alias("province_a"), F.col("_size").alias("_size_a"))
    sb = sizes.select(F.col("province").alias("province_b"), F.col("_size").alias("_size_b"))
    out = common.join(sa, "province_a").join(sb, "province_b")
    union = F.col("_size_a") + F.col("_size_b") - F.col("common_count")
    return out.select(
        "province_a",
        "province_b",
        "common_count",
        union.alias("union_count"),
        (F.col("common_count") / union).cast("double").alias("jaccard"),
    )


PROVINCE_PAIR_COMMON_PRODUCTS_SQL = with_quotes(
    "SELECT c.province_a, c.province_b, c.common_count, sa.n + sb.n - c.common_count AS union_count, "
    "CAST(c.common_count AS DOUBLE) / (sa.n + sb.n - c.common_count) AS jaccard FROM ("
    "SELECT a.province AS province_a, b.province AS province_b, count(*) AS common_count FROM "
    "(SELECT DISTINCT province, product FROM quotes) a JOIN (SELECT DISTINCT province, product FROM quotes) b "
    "ON a.product = b.product AND a.province < b.province GROUP BY 1, 2) c "
    "JOIN (SELECT province, count(DISTINCT product) AS n FROM quotes GROUP BY province) sa ON sa.province = c.province_a "
    "JOIN (SELECT province, count(DISTINCT product) AS n FROM quotes GROUP BY province) sb ON sb.province = c.province_b"
)


def product_name_variants(tab_quotes: DataFrame) -> DataFrame:
    """Product names that differ only by white space (U+3000 included), grouped for merging."""
    named = tab_quotes.withColumn("normalized", remove_all_whitespace("product"))
    per_name = named.groupBy("normalized", "product").agg(F.count(F.lit(1)).alias("_quotes"))
    return (
        per_name.groupBy("normalized")
        .agg(
            F.count(F.lit(1)).alias("_names"),
            F.sort_array(F.collect_list("product")).alias("variants"),
            F.sum("_quotes").alias("quote_count"),
        )
        .where(F.col("_names") >= 2)
        .select("normalized", "variants", F.col("quote_count").cast("long").alias("quote_count"))
    )


PRODUCT_NAME_VARIANTS_SQL = (
    "WITH quotes AS (" + VALID_TAB_QUOTES_SQL + ")\n"
    "SELECT normalized, list_sort(list(product)) AS variants, CAST(sum(n) AS BIGINT) AS quote_count FROM ("
    "SELECT regexp_replace(product, '[ \\t\\n\\x0b\\f\\r　]', '', 'g') AS normalized, product, count(*) AS n "
    "FROM quotes GROUP BY 1, 2) GROUP BY normalized HAVING count(*) >= 2"
)


def heavy_hitter_products(quotes: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all valid quotes, with their counts and shares.

    Per-product counts are combined inside each task before the shuffle, so
    the shuffle carries one row per product per task, however hot a product
    is; the counts are therefore exact, which meets any error bound an
    estimate would be held to.
    """
    counts = cut_lineage(quotes.groupBy("product").agg(F.count(F.lit(1)).alias("_n")))
    total = counts.select(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= total * F.lit(share)).select(
        "product",
        F.col("_n").cast("double").alias("count_estimate"),
        (F.col("_n") / total).cast("double").alias("share_estimate"),
    )


def _estimated_distinct(column: str, log2_registers: int) -> Column:
    # A sketch passes over empty texts; the character before each name makes an empty one count.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), column), F.lit(log2_registers))).cast("double")


def approx_markets_per_province(quotes: DataFrame, log2_registers: int = 16) -> DataFrame:
    """Estimated distinct market names per province, from HyperLogLog sketches that count small sets exactly."""
    return quotes.groupBy("province").agg(_estimated_distinct("market", log2_registers).alias("market_count_estimate"))


def approx_products_per_province(quotes: DataFrame, log2_registers: int = 16) -> DataFrame:
    """Estimated distinct product names per province, from HyperLogLog sketches that count small sets exactly."""
    return quotes.groupBy("province").agg(_estimated_distinct("product", log2_registers).alias("product_count_estimate"))
