"""Analyses of market coverage.

A market is the pair (province, market name): one name in two provinces is
two markets, and one name in two cities of a province is one market. All
functions take the cleaned quotes (:func:`quotelens.sources.quotes.parse_quotes`)
and return a lazy DataFrame. Distinct counts are planned by Spark as two
partial aggregates, first on (key, value) and then on key, so a province
holding a third of all quotes is combined per task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.operators.ranking import top_k_per_group
from quotelens.session import cut_lineage
from quotelens.sources.quotes import with_quotes

DEFAULT_REPORT_TEMPLATE = "{province}省市场数量有{market_count}个"


def markets_per_province(quotes: DataFrame) -> DataFrame:
    """``province, market_count``: distinct market names per province."""
    return quotes.groupBy("province").agg(F.countDistinct("market").alias("market_count"))


MARKETS_PER_PROVINCE_SQL = with_quotes(
    "SELECT province, count(DISTINCT market) AS market_count FROM quotes GROUP BY province"
)


def cities_per_province(quotes: DataFrame) -> DataFrame:
    """``province, city_count, market_count``: distinct cities and markets per province."""
    return quotes.groupBy("province").agg(
        F.countDistinct("city").alias("city_count"),
        F.countDistinct("market").alias("market_count"),
    )


CITIES_PER_PROVINCE_SQL = with_quotes(
    "SELECT province, count(DISTINCT city) AS city_count, count(DISTINCT market) AS market_count "
    "FROM quotes GROUP BY province"
)


def quotes_per_market(quotes: DataFrame) -> DataFrame:
    """Profile of every market: quotes, priced quotes, distinct products and cities."""
    return quotes.groupBy("province", "market").agg(
        F.count(F.lit(1)).alias("quote_count"),
        F.count("price").alias("priced_count"),
        F.countDistinct("product").alias("product_count"),
        F.countDistinct("city").alias("city_count"),
    )


QUOTES_PER_MARKET_SQL = with_quotes(
    "SELECT province, market, count(*) AS quote_count, count(price) AS priced_count, "
    "count(DISTINCT product) AS product_count, count(DISTINCT city) AS city_count "
    "FROM quotes GROUP BY province, market"
)


def markets_selling_product(quotes: DataFrame, product: str = "樱桃") -> DataFrame:
    """Every distinct (province, city, market) quoting ``product``."""
    return (
        quotes.where(F.col("product") == product)
        .select("province", "city", "market")
        .distinct()
        .withColumn("product", F.lit(product))
    )


MARKETS_SELLING_PRODUCT_SQL = with_quotes(
    "SELECT DISTINCT province, city, market, product FROM quotes WHERE product = '樱桃'"
)


def markets_selling_product_by_province(
    quotes: DataFrame, product: str = "土豆", provinces: Sequence[str] = ("山东", "山西")
) -> DataFrame:
    """Distinct markets quoting ``product`` in each chosen province; no row means none."""
    return (
        quotes.where(F.col("province").isin(list(provinces)) & (F.col("product") == product))
        .groupBy("province")
        .agg(F.countDistinct("market").alias("market_count"))
    )


MARKETS_SELLING_PRODUCT_BY_PROVINCE_SQL = with_quotes(
    "SELECT province, count(DISTINCT market) AS market_count FROM quotes "
    "WHERE province IN ('山东', '山西') AND product = '土豆' GROUP BY province"
)


def product_listing_share(quotes: DataFrame, province: str = "山东", product: str = "蛤蜊") -> DataFrame:
    """Markets of a province selling ``product``, divided by the province's distinct listings.

    The denominator counts distinct (market, product) pairs of the province,
    not markets, so the ratio is far smaller than a market share; see
    :func:`product_market_share` for the share of markets. Always one row;
    ``proportion`` is NULL when the province has no quotes.
    """
    listings = quotes.where(F.col("province") == province).select("market", "product").distinct()
    agg = listings.agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.count_if(F.col("product") == product).alias("market_count"),
    )
    return agg.select(
        "listing_count",
        "market_count",
        F.try_divide(F.col("market_count").cast("double"), F.col("listing_count")).alias("proportion"),
    )


PRODUCT_LISTING_SHARE_SQL = with_quotes(
    "SELECT count(*) AS listing_count, count(*) FILTER (WHERE product = '蛤蜊') AS market_count, "
    "CAST(count(*) FILTER (WHERE product = '蛤蜊') AS DOUBLE) / NULLIF(count(*), 0) AS proportion "
    "FROM (SELECT DISTINCT market, product FROM quotes WHERE province = '山东')"
)


def product_market_share(quotes: DataFrame, province: str = "山东", product: str = "蛤蜊") -> DataFrame:
    """The share of a province's markets that quote ``product``. Always one row."""
    markets = (
        quotes.where(F.col("province") == province)
        .groupBy("market")
        .agg(F.bool_or(F.col("product") == product).alias("_sells"))
    )
    agg = markets.agg(
        F.count(F.lit(1)).alias("total_markets"), F.count_if("_sells").alias("market_count")
    )
    return agg.select(
        "total_markets",
        "market_count",
        F.try_divide(F.col("market_count").cast("double"), F.col("total_markets")).alias("proportion"),
    )


PRODUCT_MARKET_SHARE_SQL = with_quotes(
    "SELECT count(*) AS total_markets, count(*) FILTER (WHERE sells) AS market_count, "
    "CAST(count(*) FILTER (WHERE sells) AS DOUBLE) / NULLIF(count(*), 0) AS proportion "
    "FROM (SELECT market, bool_or(product = '蛤蜊') AS sells FROM quotes WHERE province = '山东' GROUP BY market)"
)


def product_share_all_provinces(quotes: DataFrame) -> DataFrame:
    """For every (province, product): share of the province's markets quoting it.

    The province totals are one row per province and join back on province.
    """
    listings = cut_lineage(quotes.select("province", "market", "product").distinct())
    per_product = listings.groupBy("province", "product").agg(F.count(F.lit(1)).alias("market_count"))
    totals = listings.groupBy("province").agg(F.countDistinct("market").alias("total_markets"))
    return per_product.join(totals, "province").select(
        "province",
        "product",
        "total_markets",
        "market_count",
        (F.col("market_count") / F.col("total_markets")).cast("double").alias("proportion"),
    )


PRODUCT_SHARE_ALL_PROVINCES_SQL = with_quotes(
    "SELECT p.province, p.product, t.total_markets, p.market_count, "
    "CAST(p.market_count AS DOUBLE) / t.total_markets AS proportion FROM "
    "(SELECT province, product, count(DISTINCT market) AS market_count FROM quotes GROUP BY province, product) p "
    "JOIN (SELECT province, count(DISTINCT market) AS total_markets FROM quotes GROUP BY province) t "
    "ON p.province = t.province"
)


def market_product_counts(quotes: DataFrame) -> DataFrame:
    """``province, market, product_count``: distinct products per market."""
    return quotes.groupBy("province", "market").agg(F.countDistinct("product").alias("product_count"))


def top_markets_per_province(quotes: DataFrame, k: int = 3) -> DataFrame:
    """Each province's k markets with the most distinct products, ties by market name."""
    return top_k_per_group(
        market_product_counts(quotes),
        ["province"],
        [F.desc("product_count"), F.asc("market")],
        k,
    ).select("province", "market", "product_count", "rank")


TOP_MARKETS_PER_PROVINCE_SQL = with_quotes(
    "SELECT province, market, product_count, rank FROM ("
    "SELECT province, market, product_count, row_number() OVER (PARTITION BY province "
    "ORDER BY product_count DESC, market) AS rank FROM ("
    "SELECT province, market, count(DISTINCT product) AS product_count FROM quotes GROUP BY province, market)) "
    "WHERE rank <= 3"
)


def top_markets_per_province_with_ties(quotes: DataFrame, k: int = 3) -> DataFrame:
    """Each province's leading markets by distinct products, keeping all ties at the cut."""
    return top_k_per_group(
        market_product_counts(quotes),
        ["province"],
        [F.desc("product_count")],
        k,
        with_ties=True,
    ).select("province", "market", "product_count", "rank")


TOP_MARKETS_PER_PROVINCE_WITH_TIES_SQL = with_quotes(
    "SELECT province, market, product_count, rank FROM ("
    "SELECT province, market, product_count, rank() OVER (PARTITION BY province "
    "ORDER BY product_count DESC) AS rank FROM ("
    "SELECT province, market, count(DISTINCT product) AS product_count FROM quotes GROUP BY province, market)) "
    "WHERE rank <= 3"
)


def market_names_in_many_provinces(quotes: DataFrame) -> DataFrame:
    """Market names found with two or more province values, with the sorted provinces.

    The collected list holds distinct province values of one name, which is
    bounded by the number of provinces, not by the quote count.
    """
    pairs = quotes.select("market", "province").distinct()
    return (
        pairs.groupBy("market")
        .agg(F.count(F.lit(1)).alias("province_count"), F.sort_array(F.collect_list("province")).alias("provinces"))
        .where(F.col("province_count") >= 2)
    )


MARKET_NAMES_IN_MANY_PROVINCES_SQL = with_quotes(
    "SELECT market, count(*) AS province_count, list_sort(list(province)) AS provinces FROM "
    "(SELECT DISTINCT market, province FROM quotes) GROUP BY market HAVING count(*) >= 2"
)


def markets_in_multiple_cities(quotes: DataFrame) -> DataFrame:
    """Markets quoted under two or more city values, with the sorted cities."""
    pairs = quotes.select("province", "market", "city").distinct()
    return (
        pairs.groupBy("province", "market")
        .agg(F.count(F.lit(1)).alias("city_count"), F.sort_array(F.collect_list("city")).alias("cities"))
        .where(F.col("city_count") >= 2)
    )


MARKETS_IN_MULTIPLE_CITIES_SQL = with_quotes(
    "SELECT province, market, count(*) AS city_count, list_sort(list(city)) AS cities FROM "
    "(SELECT DISTINCT province, market, city FROM quotes) GROUP BY province, market HAVING count(*) >= 2"
)


def market_quote_span(quotes: DataFrame) -> DataFrame:
    """First and last quote date of each market, active days and the longest gap.

    The gap window runs over one market's distinct quote dates, which the
    calendar bounds, not over its quotes.
    """
    days = quotes.where(F.col("quote_date").isNotNull()).select("province", "market", "quote_date").distinct()
    order = Window.partitionBy("province", "market").orderBy("quote_date")
    gaps = days.withColumn("_gap", F.datediff("quote_date", F.lag("quote_date").over(order)))
    return gaps.groupBy("province", "market").agg(
        F.min("quote_date").alias("first_date"),
        F.max("quote_date").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )


MARKET_QUOTE_SPAN_SQL = with_quotes(
    "SELECT province, market, min(quote_date) AS first_date, max(quote_date) AS last_date, "
    "count(*) AS active_days, CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days FROM ("
    "SELECT province, market, quote_date, quote_date - lag(quote_date) OVER (PARTITION BY province, market "
    "ORDER BY quote_date) AS gap FROM (SELECT DISTINCT province, market, quote_date FROM quotes "
    "WHERE quote_date IS NOT NULL)) GROUP BY province, market"
)


def weekly_market_activity(quotes: DataFrame) -> DataFrame:
    """Markets quoting and quotes sent per province and week (weeks start on Monday)."""
    dated = quotes.where(F.col("quote_date").isNotNull()).withColumn(
        "week_start", F.date_trunc("week", F.col("quote_date")).cast("date")
    )
    return dated.groupBy("province", "week_start").agg(
        F.countDistinct("market").alias("active_markets"), F.count(F.lit(1)).alias("quote_count")
    )


WEEKLY_MARKET_ACTIVITY_SQL = with_quotes(
    "SELECT province, CAST(date_trunc('week', quote_date) AS DATE) AS week_start, "
    "count(DISTINCT market) AS active_markets, count(*) AS quote_count FROM quotes "
    "WHERE quote_date IS NOT NULL GROUP BY 1, 2"
)


def quote_count_rollup(quotes: DataFrame) -> DataFrame:
    """Quote counts per (province, city), subtotals per province and a grand total.

    ``level`` is ``city``, ``province`` or ``all``; ``market_count`` counts
    distinct (province, market) pairs within each group.
    """
    rolled = quotes.rollup("province", "city").agg(
        F.count(F.lit(1)).alias("quote_count"),
        F.countDistinct("province", "market").alias("market_count"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "province").otherwise("all")
    return rolled.select(level.alias("level"), "province", "city", "quote_count", "market_count")


QUOTE_COUNT_ROLLUP_SQL = with_quotes(
    "SELECT CASE grouping(province, city) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'all' END AS level, "
    "province, city, count(*) AS quote_count, count(DISTINCT (province, market)) AS market_count "
    "FROM quotes GROUP BY ROLLUP (province, city)"
)


def province_summary(quotes: DataFrame) -> DataFrame:
    """One overview row per province: volume, markets, products, cities, bad prices, date range."""
    return quotes.groupBy("province").agg(
        F.count(F.lit(1)).alias("quote_count"),
        F.countDistinct("market").alias("market_count"),
        F.countDistinct("product").alias("product_count"),
        F.countDistinct("city").alias("city_count"),
        F.count_if(F.col("price").isNull()).alias("bad_price_count"),
        F.min("quote_date").alias("first_quote_date"),
        F.max("quote_date").alias("last_quote_date"),
    )


PROVINCE_SUMMARY_SQL = with_quotes(
    "SELECT province, count(*) AS quote_count, count(DISTINCT market) AS market_count, "
    "count(DISTINCT product) AS product_count, count(DISTINCT city) AS city_count, "
    "count(*) FILTER (WHERE price IS NULL) AS bad_price_count, min(quote_date) AS first_quote_date, "
    "max(quote_date) AS last_quote_date FROM quotes GROUP BY province"
)


def daily_province_coverage(quotes: DataFrame) -> DataFrame:
    """Per quote date: provinces, markets, products quoted and the number of quotes."""
    dated = quotes.where(F.col("quote_date").isNotNull())
    return dated.groupBy("quote_date").agg(
        F.countDistinct("province").alias("province_count"),
        F.countDistinct("province", "market").alias("market_count"),
        F.countDistinct("product").alias("product_count"),
        F.count(F.lit(1)).alias("quote_count"),
    )


DAILY_PROVINCE_COVERAGE_SQL = with_quotes(
    "SELECT quote_date, count(DISTINCT province) AS province_count, "
    "count(DISTINCT (province, market)) AS market_count, count(DISTINCT product) AS product_count, "
    "count(*) AS quote_count FROM quotes WHERE quote_date IS NOT NULL GROUP BY quote_date"
)


def report_lines(df: DataFrame, template: str = DEFAULT_REPORT_TEMPLATE) -> DataFrame:
    """Render each row as one sentence: ``{column}`` placeholders take the row's values.

    Values are written as plain text (numbers without separators or
    padding); ``{column:spec}`` formats with a printf-style spec instead,
    e.g. ``{avg_price:.2f}`` for two decimals.
    """
    parts = []
    rest = template
    while "{" in rest:
        head, _, tail = rest.partition("{")
        field, _, rest = tail.partition("}")
        name, _, spec = field.partition(":")
        if head:
            parts.append(F.lit(head))
        parts.append(F.format_string("%" + spec, F.col(name)) if spec else F.col(name).cast("string"))
    if rest:
        parts.append(F.lit(rest))
    return df.select(F.concat(*parts).alias("line"))


def market_count_report_lines(quotes: DataFrame, template: str = DEFAULT_REPORT_TEMPLATE) -> DataFrame:
    """Markets per province as one report sentence per province."""
    return report_lines(markets_per_province(quotes), template)


MARKET_COUNT_REPORT_LINES_SQL = with_quotes(
    "SELECT province || '省市场数量有' || CAST(count(DISTINCT market) AS VARCHAR) || '个' AS line "
    "FROM quotes GROUP BY province"
)
