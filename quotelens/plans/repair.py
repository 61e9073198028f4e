"""Quotes recovered from rejected lines, and the two feeds held against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import WIDE_WHITESPACE, remove_all_whitespace
from quotelens.functions.values import exact_mean, parse_price, parse_quote_date
from quotelens.plans.feed import PROVINCE_ENTRIES_SQL
from quotelens.sources.quotes import CLASSIFIED_LINES_SQL, VALID_QUOTES_SQL, VALID_TAB_QUOTES_SQL, classify_lines

# Municipalities: provinces that are a city themselves.
MUNICIPALITIES = ("北京", "天津", "上海", "重庆")


def repair_rejected_lines(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Typed quotes from rejected lines whose fault is plain, named in ``repair``.

    ``separators``: six fields once U+3000 separates too and leading white space is dropped. ``market_space``: seven,
    because the market's name was split in two. ``missing_city``: five, without the city, which only municipalities
    imply. A repair counts only if a listed province then stands in its place.
    """
    text = F.regexp_replace("value", rf"\A{WIDE_WHITESPACE}+|{WIDE_WHITESPACE}+\z", "")
    rejected = classify_lines(lines).where(~F.col("is_valid"))
    split = rejected.select("line_id", F.explode(F.array(F.split(text, WIDE_WHITESPACE + "+", -1))).alias("t"))
    n = F.size("t")
    token = [F.get("t", F.lit(i)) for i in range(7)]
    placed = split.select(
        "line_id",
        F.when(n == 6, "separators").when(n == 7, "market_space").when(n == 5, "missing_city").alias("repair"),
        token[0].alias("product"),
        parse_price(token[1]).alias("price"),
        token[2].alias("field3"),
        F.when(n == 7, F.concat(token[3], token[4])).otherwise(token[3]).alias("market"),
        F.when(n == 7, token[5]).otherwise(token[4]).alias("province"),
        F.when(n == 7, token[6]).when(n == 6, token[5]).when(token[4].isin(*MUNICIPALITIES), token[4]).alias("city"),
        parse_quote_date(token[2]).alias("quote_date"),
    )
    listed = entries.select("province").distinct()
    return placed.where("repair IS NOT NULL").join(listed, "province", "left_semi").select(*placed.columns)


# The same repairs in DuckDB SQL, for tests.
REPAIR_REJECTED_LINES_SQL = (
    r"WITH s AS (SELECT line_id, string_split_regex(regexp_replace(value, "
    r"'^[ \t\n\x0b\f\r\x{3000}]+|[ \t\n\x0b\f\r\x{3000}]+$', '', 'g'), '[ \t\n\x0b\f\r\x{3000}]+') AS t FROM ("
    + CLASSIFIED_LINES_SQL
    + r""") WHERE NOT is_valid),
f AS (SELECT line_id, 'separators' AS repair, t[1] AS product, t[2] AS p, t[3] AS field3, t[4] AS market, t[5] AS province,
      t[6] AS city FROM s WHERE len(t) = 6
      UNION ALL SELECT line_id, 'market_space', t[1], t[2], t[3], t[4] || t[5], t[6], t[7] FROM s WHERE len(t) = 7
      UNION ALL SELECT line_id, 'missing_city', t[1], t[2], t[3], t[4], t[5],
      CASE WHEN t[5] IN ('北京', '天津', '上海', '重庆') THEN t[5] END FROM s WHERE len(t) = 5)
SELECT line_id, repair, product,
       CASE WHEN regexp_full_match(p, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(p AS DECIMAL(18,4)) END AS price,
       field3, market, province, city,
       CASE WHEN regexp_full_match(field3, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(field3, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(field3, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(field3, '%Y/%m/%d') AS DATE)
            WHEN regexp_full_match(field3, '[0-9]{8}') THEN CAST(try_strptime(field3, '%Y%m%d') AS DATE) END AS quote_date
FROM f WHERE province IN (SELECT province FROM ("""
    + PROVINCE_ENTRIES_SQL
    + "))"
)


def reconcile_feeds(main: DataFrame, tab: DataFrame) -> DataFrame:
    """Quotes and mean prices of both feeds per (province, market, product, quote_date) found in either.

    Names are compared without any white space. Both feeds go through one aggregation, so a market quoted very often
    is added up in every task before the shuffle.
    """
    names = [remove_all_whitespace(c).alias(c) for c in ("province", "market", "product")]
    missing = F.lit(None).cast("decimal(18,4)")

    def prices(quotes: DataFrame, of_main, of_tab) -> DataFrame:
        dated = quotes.where("price IS NOT NULL AND quote_date IS NOT NULL")
        return dated.select(*names, "quote_date", of_main.alias("_main"), of_tab.alias("_tab"))

    price = F.col("price")
    both = prices(main, price, missing).unionByName(prices(tab, missing, price))
    compared = both.groupBy("province", "market", "product", "quote_date").agg(
        F.count("_main").alias("main_count"),
        F.count("_tab").alias("tab_count"),
        F.when(F.count("_main") > 0, exact_mean("_main")).alias("main_mean"),
        F.when(F.count("_tab") > 0, exact_mean("_tab")).alias("tab_mean"),
    )
    ratio = F.when(F.col("main_mean") != 0, F.col("tab_mean") / F.col("main_mean"))
    return compared.withColumn("mean_ratio", ratio)


# The same comparison in DuckDB SQL, for tests.
RECONCILE_FEEDS_SQL = (
    "WITH m AS (" + VALID_QUOTES_SQL + "), t AS (" + VALID_TAB_QUOTES_SQL + "), "
    "b AS (SELECT *, price AS p, NULL AS q FROM m UNION ALL SELECT *, NULL, price FROM t), "
    r"""n AS (SELECT regexp_replace(province, '[ \t\n\x0b\f\r\x{3000}]', '', 'g') AS province,
      regexp_replace(market, '[ \t\n\x0b\f\r\x{3000}]', '', 'g') AS market,
      regexp_replace(product, '[ \t\n\x0b\f\r\x{3000}]', '', 'g') AS product, quote_date, p, q
      FROM b WHERE price IS NOT NULL AND quote_date IS NOT NULL),
g AS (SELECT province, market, product, quote_date, count(p) AS main_count, count(q) AS tab_count,
      CAST(sum(p) AS DOUBLE) / nullif(count(p), 0) AS main_mean, CAST(sum(q) AS DOUBLE) / nullif(count(q), 0) AS tab_mean
      FROM n GROUP BY ALL)
SELECT *, tab_mean / nullif(main_mean, 0) AS mean_ratio FROM g"""
)
