"""Corrections that keep quotes usable: unit errors, misspelt market names, one master table of all feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import remove_all_whitespace, strip_whitespace
from quotelens.functions.values import PRICE_TYPE
from quotelens.operators.quantiles import exact_median
from quotelens.plans.feed import PROVINCE_ENTRIES_SQL, province_name_variants
from quotelens.plans.register import quoted_markets_not_registered
from quotelens.plans.repair import REPAIR_REJECTED_LINES_SQL
from quotelens.session import cut_lineage
from quotelens.sources.quotes import VALID_QUOTES_SQL, VALID_TAB_QUOTES_SQL, with_quotes


def correct_unit_errors(quotes: DataFrame) -> DataFrame:
    """Every quote with a price above 0, moved by the power of ten that brings it closest to its product's median.

    ``shift`` is that power: 1 for a price ten times too high, -1 for one ten times too low, 0 for a price that stays.
    """
    priced = quotes.where("price > 0")
    typical = exact_median(priced, ["product"], "price", "typical_price").select("product", "typical_price")
    shift = F.round(F.log10(F.col("price").cast("double") / F.col("typical_price"))).cast("int")
    # Whole units of 0.0001 keep the rounding exact; powers of ten up to 22 are exact as doubles.
    units = (F.col("price") * 10000).cast("decimal(38,0)")
    power = F.pow(F.lit(10.0), F.abs("shift").cast("double")).cast("decimal(19,0)")
    lower = F.call_function("div", 2 * units + power, 2 * power).cast("decimal(18,0)")
    moved = F.when(F.col("shift") > 0, lower / 10000).when(F.col("shift") < 0, (units * power).cast("decimal(18,0)") / 10000).otherwise(F.col("price"))
    return priced.join(typical, "product").withColumn("shift", shift).select(
        "line_id", "product", "province", "market", "price", "typical_price", "shift", moved.cast(PRICE_TYPE).alias("corrected_price")
    )


CORRECT_UNIT_ERRORS_SQL = with_quotes(
    ", t AS (SELECT product, CAST(median(price) AS DOUBLE) AS typical_price FROM quotes WHERE price > 0 GROUP BY product), "
    "s AS (SELECT line_id, product, province, market, price, typical_price, CAST(round(log10(CAST(price AS DOUBLE) / typical_price)) AS INTEGER) AS shift "
    "FROM quotes JOIN t USING (product) WHERE price > 0) "
    "SELECT *, CAST(CASE WHEN shift > 0 THEN CAST((2 * CAST(price * 10000 AS HUGEINT) + CAST(power(10, shift) AS HUGEINT)) "
    "// (2 * CAST(power(10, shift) AS HUGEINT)) AS DECIMAL(22, 4)) / 10000 "
    "ELSE CAST(price AS DECIMAL(30, 4)) * CAST(power(10, -shift) AS INTEGER) END AS DECIMAL(18, 4)) AS corrected_price FROM s"
)


def _with_deletions(name: Column, deletions: int) -> Column:
    """The name and everything that remains of it after removing up to ``deletions`` characters."""
    found = level = F.array(name)
    for _ in range(deletions):
        shorter = lambda x: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(x), F.lit(1))), lambda at: F.concat(F.substring(x, F.lit(1), at - 1), F.substring(x, at + 1, F.length(x)))
        )
        level = F.array_distinct(F.flatten(F.transform(level, shorter)))
        found = F.array_union(found, level)
    return found


def misspelt_market_names(quotes: DataFrame, directory: DataFrame, max_edits: int = 2) -> DataFrame:
    """Quoted markets that the register lacks, with registered names of the same province that are almost alike.

    Names that few edits turn into each other become equal once as many characters are deleted from both, so names
    are joined on what remains after deletions, and the number of edits is then measured. The keys of a name grow with
    the power ``max_edits`` of its length; quoted names longer than every registered one are left out first.
    """
    registered = directory.select("province", strip_whitespace("market").alias("registered_market")).distinct()
    longest = registered.select(F.max(F.length("registered_market"))).scalar()
    unknown = cut_lineage(quoted_markets_not_registered(quotes, directory)).where(F.length("market") <= longest + max_edits)
    own = unknown.select("province", "market", "quote_count", F.explode(_with_deletions(F.col("market"), max_edits)).alias("_rest"))
    known = registered.select("province", "registered_market", F.explode(_with_deletions(F.col("registered_market"), max_edits)).alias("_rest"))
    pairs = own.join(known, ["province", "_rest"]).select("province", "market", "registered_market", "quote_count").distinct()
    edits = F.levenshtein("market", "registered_market").cast("int")
    return pairs.select("province", "market", "registered_market", edits.alias("edits"), "quote_count").where(F.col("edits") <= max_edits)


def master_quotes(main: DataFrame, repaired: DataFrame, tab: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per distinct quote of both feeds and the repaired lines, with how often each of them has it.

    White space is dropped from names, and a province that differs from exactly one listed province by an
    administrative suffix takes its name. Quotes without a price or a date are left out.
    """
    inputs = {"main_count": main, "repaired_count": repaired, "tab_count": tab}
    names = ("province", "market", "product", "city")
    together = None
    for origin, rows in inputs.items():
        own = rows.where("price IS NOT NULL AND quote_date IS NOT NULL").select(
            *(remove_all_whitespace(name).alias(name) for name in names), "quote_date", "price", F.lit(origin).alias("_origin")
        )
        together = own if together is None else together.unionByName(own)
    # Counted before anything else, so that later steps see each distinct quote once.
    key = ["province", "market", "product", "quote_date", "price"]
    count_of = lambda origin: F.count_if(F.col("_origin") == origin).alias(origin)
    least_city = F.min(F.when(F.col("city") != "", F.col("city"))).alias("city")
    counted = cut_lineage(together.groupBy(*key).agg(least_city, *(count_of(origin) for origin in inputs)))
    variants = province_name_variants(counted, entries).groupBy("province").agg(
        F.count_distinct("listed_province").alias("_ways"), F.min("listed_province").alias("_listed")
    )
    renamed = counted.join(variants.where("_ways = 1").select("province", "_listed"), "province", "left")
    merged = renamed.withColumn("province", F.coalesce("_listed", "province")).groupBy(*key)
    return merged.agg(F.min("city").alias("city"), *(F.sum(origin).cast("long").alias(origin) for origin in inputs))


MASTER_QUOTES_SQL = (
    "WITH e AS (SELECT DISTINCT province FROM (" + PROVINCE_ENTRIES_SQL + ")), "
    "u AS (SELECT 'main' AS origin, province, market, product, city, quote_date, price FROM (" + VALID_QUOTES_SQL + ") "
    "UNION ALL SELECT 'repaired', province, market, product, city, quote_date, price FROM (" + REPAIR_REJECTED_LINES_SQL + ") "
    "UNION ALL SELECT 'tab', province, market, product, city, quote_date, price FROM (" + VALID_TAB_QUOTES_SQL + ")), "
    "c AS (SELECT origin, "
    + ", ".join(rf"regexp_replace({name}, '[ \t\n\x0b\f\r\x{{3000}}]', '', 'g') AS {name}" for name in ("province", "market", "product", "city"))
    + ", quote_date, price FROM u WHERE price IS NOT NULL AND quote_date IS NOT NULL), "
    "v AS (SELECT province, min(listed) AS listed FROM (SELECT DISTINCT c.province, e.province AS listed FROM c, e, "
    "(SELECT unnest(['省', '市', '自治区', '壮族自治区', '回族自治区', '维吾尔自治区', '特别行政区']) AS suffix) "
    "WHERE (c.province = e.province || suffix OR e.province = c.province || suffix) AND c.province NOT IN (SELECT province FROM e)) "
    "GROUP BY province HAVING count(*) = 1) "
    "SELECT coalesce(listed, c.province) AS province, market, product, quote_date, price, min(nullif(city, '')) AS city, "
    "count(*) FILTER (WHERE origin = 'main') AS main_count, count(*) FILTER (WHERE origin = 'repaired') AS repaired_count, "
    "count(*) FILTER (WHERE origin = 'tab') AS tab_count FROM c LEFT JOIN v USING (province) GROUP BY ALL"
)
