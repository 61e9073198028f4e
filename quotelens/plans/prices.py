"""Price analyses.

Prices are ``DECIMAL(18,4)``; bad prices are NULL and skipped here. Sums are
exact decimals and means are an exact sum divided by a count, so results do
not depend on row order. Orderings and ties compare exact decimal means;
the returned means are doubles. Aggregates are partial per task, and the
order statistics (medians, MAD) use the range-partitioned cumulative
weights of :mod:`quotelens.operators.quantiles`, so a product holding a
third of all quotes never lands in a single task.
"""

from __future__ import annotations

from itertools import count

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.values import exact_mean, mean_order, round_half_up_ratio
from quotelens.operators.quantiles import exact_median, nearest_rank_quantiles, value_weights, weighted_median
from quotelens.operators.ranking import ranked_top_k, top_k
from quotelens.session import cut_lineage
from quotelens.sources.quotes import VALID_TAB_QUOTES_SQL, classify_tab_lines, with_quotes

NORTH_EAST = ("黑龙江", "吉林", "辽宁")


def _priced(quotes: DataFrame) -> DataFrame:
    return quotes.where(F.col("price").isNotNull())


def product_price_stats(quotes: DataFrame) -> DataFrame:
    """National count, minimum, maximum and exact mean price per product."""
    return _priced(quotes).groupBy("product").agg(
        F.count(F.lit(1)).alias("priced_count"),
        F.min("price").cast("double").alias("min_price"),
        F.max("price").cast("double").alias("max_price"),
        exact_mean("price").alias("mean_price"),
    )


PRODUCT_PRICE_STATS_SQL = with_quotes(
    "SELECT product, count(*) AS priced_count, CAST(min(price) AS DOUBLE) AS min_price, "
    "CAST(max(price) AS DOUBLE) AS max_price, CAST(sum(price) AS DOUBLE) / count(*) AS mean_price "
    "FROM quotes WHERE price IS NOT NULL GROUP BY product"
)


def province_product_price_range(quotes: DataFrame) -> DataFrame:
    """Lowest and highest price of each product in each province, and their ratio."""
    agg = _priced(quotes).groupBy("province", "product").agg(
        F.count(F.lit(1)).alias("priced_count"),
        F.min("price").alias("_lo"),
        F.max("price").alias("_hi"),
    )
    return agg.select(
        "province",
        "product",
        "priced_count",
        F.col("_lo").cast("double").alias("min_price"),
        F.col("_hi").cast("double").alias("max_price"),
        F.when(F.col("_lo") != 0, F.col("_hi").cast("double") / F.col("_lo").cast("double")).alias("spread_ratio"),
    )


PROVINCE_PRODUCT_PRICE_RANGE_SQL = with_quotes(
    "SELECT province, product, count(*) AS priced_count, CAST(min(price) AS DOUBLE) AS min_price, "
    "CAST(max(price) AS DOUBLE) AS max_price, "
    "CASE WHEN min(price) <> 0 THEN CAST(max(price) AS DOUBLE) / CAST(min(price) AS DOUBLE) END AS spread_ratio "
    "FROM quotes WHERE price IS NOT NULL GROUP BY province, product"
)


def median_price_per_product(quotes: DataFrame) -> DataFrame:
    """Exact national median price of each product (mean of the two middle prices for even n)."""
    return exact_median(_priced(quotes), ["product"], "price", "median_price", "priced_count")


MEDIAN_PRICE_PER_PRODUCT_SQL = with_quotes(
    "SELECT product, count(*) AS priced_count, CAST(median(price) AS DOUBLE) AS median_price "
    "FROM quotes WHERE price IS NOT NULL GROUP BY product"
)


def product_price_quartiles(quotes: DataFrame) -> DataFrame:
    """Exact nearest-rank quartiles of each product's prices, repeats included.

    ``q1``, ``median_rank`` and ``q3`` are the prices at ranks ceil(n/4),
    ceil(n/2) and ceil(3n/4) of the n sorted prices; the interquartile range
    is a spread measure that unit errors in a few quotes cannot move.
    """
    weights = value_weights(_priced(quotes), ["product"], "price")
    q = nearest_rank_quantiles(weights, ["product"], "price", {"q1": 0.25, "median_rank": 0.5, "q3": 0.75})
    return q.select(
        "product",
        F.col("n").alias("priced_count"),
        F.col("q1").cast("double").alias("q1"),
        F.col("median_rank").cast("double").alias("median_rank"),
        F.col("q3").cast("double").alias("q3"),
        (F.col("q3") - F.col("q1")).cast("double").alias("iqr"),
    )


PRODUCT_PRICE_QUARTILES_SQL = with_quotes(
    "SELECT product, max(n) AS priced_count, "
    "CAST(max(price) FILTER (WHERE rn = greatest(ceil(n * 0.25), 1)) AS DOUBLE) AS q1, "
    "CAST(max(price) FILTER (WHERE rn = greatest(ceil(n * 0.5), 1)) AS DOUBLE) AS median_rank, "
    "CAST(max(price) FILTER (WHERE rn = greatest(ceil(n * 0.75), 1)) AS DOUBLE) AS q3, "
    "CAST(max(price) FILTER (WHERE rn = greatest(ceil(n * 0.75), 1)) - max(price) FILTER (WHERE rn = greatest(ceil(n * 0.25), 1)) AS DOUBLE) AS iqr "
    "FROM (SELECT product, price, row_number() OVER (PARTITION BY product ORDER BY price) AS rn, "
    "count(*) OVER (PARTITION BY product) AS n FROM quotes WHERE price IS NOT NULL) GROUP BY product"
)


def approx_median_price_per_product(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median estimate per product from a bounded-size quantile summary.

    ``percentile_approx`` keeps a Greenwald-Khanna summary of O(accuracy)
    entries per product, merged across tasks; the returned price is one of
    the product's prices and its rank is within n / accuracy of the middle.
    """
    return _priced(quotes).groupBy("product").agg(
        F.count(F.lit(1)).alias("priced_count"),
        F.percentile_approx("price", 0.5, accuracy).cast("double").alias("approx_median"),
    )


def cheapest_province_per_product(quotes: DataFrame) -> DataFrame:
    """For each product, the province with the lowest mean price (ties by province name)."""
    means = _priced(quotes).groupBy("product", "province").agg(
        mean_order("price").alias("_exact"), exact_mean("price").alias("mean_price")
    )
    best = means.groupBy("product").agg(
        F.min(F.struct("_exact", "province", "mean_price")).alias("_best"),
        F.count(F.lit(1)).alias("province_count"),
    )
    return best.select(
        "product",
        F.col("_best.province").alias("province"),
        F.col("_best.mean_price").alias("mean_price"),
        "province_count",
    )


CHEAPEST_PROVINCE_PER_PRODUCT_SQL = with_quotes(
    "SELECT product, arg_min(province, (m, province)) AS province, "
    "CAST(arg_min(s, (m, province)) AS DOUBLE) / arg_min(n, (m, province)) AS mean_price, count(*) AS province_count "
    "FROM (SELECT product, province, sum(price) AS s, count(*) AS n, "
    "(CAST(sum(price) * 10000 AS HUGEINT) * CAST(1e20 AS HUGEINT)) // count(*) AS m FROM quotes "
    "WHERE price IS NOT NULL GROUP BY product, province) "
    "GROUP BY product"
)


def dearest_market_per_product(quotes: DataFrame) -> DataFrame:
    """For each product, the market of its highest quoted price (ties by province, market)."""
    best = _priced(quotes).groupBy("product").agg(
        F.min(F.struct((-F.col("price")).alias("_neg"), "province", "market")).alias("_best")
    )
    return best.select(
        "product",
        F.col("_best.province").alias("province"),
        F.col("_best.market").alias("market"),
        (-F.col("_best._neg")).cast("double").alias("max_price"),
    )


DEAREST_MARKET_PER_PRODUCT_SQL = with_quotes(
    "SELECT product, arg_min(province, (-price, province, market)) AS province, "
    "arg_min(market, (-price, province, market)) AS market, CAST(max(price) AS DOUBLE) AS max_price "
    "FROM quotes WHERE price IS NOT NULL GROUP BY product"
)


def trimmed_price_over_n(quotes: DataFrame, province: str = "山西") -> DataFrame:
    """Per product in a province: (sum - max - min) / n, two decimals.

    The highest and lowest price are removed but the divisor stays n, which
    understates the mean (10, 10, 10 gives 3.33); :func:`trimmed_mean_price`
    is the trimmed mean proper. For n <= 2 the plain mean is used. Rounding
    is half up on the exact value.
    """
    agg = (
        _priced(quotes)
        .where(F.col("province") == province)
        .groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("price").alias("_s"),
            F.max("price").alias("_hi"),
            F.min("price").alias("_lo"),
        )
    )
    numerator = F.when(F.col("_n") > 2, F.col("_s") - F.col("_hi") - F.col("_lo")).otherwise(F.col("_s"))
    return agg.select("product", round_half_up_ratio(numerator, F.col("_n")).alias("avg_price"))


def _half_up_sql(num: str, den: str) -> str:
    # Half-away-from-zero rounding to two decimals of num/den, num in 1/10000 units.
    return (
        f"CAST(CASE WHEN ({num}) < 0 THEN -((2 * -({num}) + 100 * ({den})) // (200 * ({den}))) "
        f"ELSE (2 * ({num}) + 100 * ({den})) // (200 * ({den})) END AS DOUBLE) / 100"
    )


TRIMMED_PRICE_OVER_N_SQL = with_quotes(
    "SELECT product, "
    + _half_up_sql("CASE WHEN n > 2 THEN s - hi - lo ELSE s END", "n")
    + " AS avg_price FROM (SELECT product, count(*) AS n, sum(CAST(price * 10000 AS HUGEINT)) AS s, "
    "max(CAST(price * 10000 AS HUGEINT)) AS hi, min(CAST(price * 10000 AS HUGEINT)) AS lo "
    "FROM quotes WHERE price IS NOT NULL AND province = '山西' GROUP BY product)"
)


def trimmed_mean_price(tab_lines: DataFrame, province: str = "山西") -> DataFrame:
    """Mean price without the highest and lowest quote, per (province, product), over distinct lines.

    ``tab_lines`` are raw lines of the tab feed. Repeated line texts count
    once. Identical texts parse identically, so the lines are parsed and
    filtered to the province first and de-duplicated after: the result is
    the same as de-duplicating first, but only the province's lines are
    shuffled. For n > 2 the result is (sum - max - min) / (n - 2) rounded
    half up to two decimals; for n <= 2 it is the exact, unrounded mean.
    """
    parsed = classify_tab_lines(tab_lines)
    chosen = parsed.where(F.col("is_valid") & (F.col("province") == province) & F.col("price").isNotNull())
    distinct_texts = chosen.select("value", "product", "price").dropDuplicates(["value"])
    agg = distinct_texts.groupBy("product").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("price").alias("_s"),
        F.max("price").alias("_hi"),
        F.min("price").alias("_lo"),
    )
    trimmed = round_half_up_ratio(F.col("_s") - F.col("_hi") - F.col("_lo"), F.col("_n") - 2)
    plain = F.col("_s").cast("double") / F.col("_n")
    return agg.select(
        F.lit(province).alias("province"),
        "product",
        F.when(F.col("_n") > 2, trimmed).otherwise(plain).alias("avg_price"),
    )


TRIMMED_MEAN_PRICE_SQL = (
    "WITH quotes AS (" + VALID_TAB_QUOTES_SQL.replace(
        "FROM tab_quote_lines", "FROM (SELECT min(line_id) AS line_id, value, min(landed_at) AS landed_at "
        "FROM tab_quote_lines GROUP BY value)"
    ) + ")\n"
    "SELECT province, product, CASE WHEN n > 2 THEN "
    + _half_up_sql("s - hi - lo", "n - 2")
    + " ELSE CAST(s AS DOUBLE) / 10000 / n END AS avg_price FROM (SELECT province, product, count(*) AS n, "
    "sum(CAST(price * 10000 AS HUGEINT)) AS s, max(CAST(price * 10000 AS HUGEINT)) AS hi, "
    "min(CAST(price * 10000 AS HUGEINT)) AS lo FROM quotes WHERE price IS NOT NULL AND province = '山西' "
    "GROUP BY province, product)"
)


def top_price_quotes(quotes: DataFrame, provinces: Sequence[str] = NORTH_EAST, k: int = 10) -> DataFrame:
    """The k dearest distinct (province, product, price) triples in the chosen provinces.

    The market is dropped before de-duplication, so equal prices at two
    markets collapse and one product can appear several times; see
    :func:`top_products_by_max_price` for one row per product.
    """
    triples = (
        _priced(quotes)
        .where(F.col("province").isin(list(provinces)))
        .select("province", "product", "price")
        .distinct()
    )
    top = top_k(triples, [F.desc("price"), F.asc("province"), F.asc("product")], k)
    return top.select("province", "product", F.col("price").cast("double").alias("price"))


TOP_PRICE_QUOTES_SQL = with_quotes(
    "SELECT province, product, CAST(price AS DOUBLE) AS price FROM (SELECT DISTINCT province, product, price "
    "FROM quotes WHERE price IS NOT NULL AND province IN ('黑龙江', '吉林', '辽宁')) "
    "ORDER BY price DESC, province, product LIMIT 10"
)


def top_products_by_max_price(
    quotes: DataFrame, provinces: Sequence[str] = NORTH_EAST, k: int = 10
) -> DataFrame:
    """The k products with the highest maximum price in the chosen provinces, ranked."""
    maxima = (
        _priced(quotes)
        .where(F.col("province").isin(list(provinces)))
        .groupBy("product")
        .agg(F.max("price").alias("_max"))
    )
    top = ranked_top_k(maxima, [F.desc("_max"), F.asc("product")], k)
    return top.select("product", F.col("_max").cast("double").alias("max_price"), "rank")


TOP_PRODUCTS_BY_MAX_PRICE_SQL = with_quotes(
    "SELECT product, CAST(m AS DOUBLE) AS max_price, row_number() OVER (ORDER BY m DESC, product) AS rank "
    "FROM (SELECT product, max(price) AS m FROM quotes WHERE price IS NOT NULL "
    "AND province IN ('黑龙江', '吉林', '辽宁') GROUP BY product) ORDER BY m DESC, product LIMIT 10"
)


def price_lists(quotes: DataFrame, province: str = "山西") -> DataFrame:
    """Every price of each product in a province, repeats included, in ascending order.

    Prices are first counted per (product, price), so the shuffle carries
    each distinct price once; the list is expanded from those counts.
    """
    counts = (
        _priced(quotes)
        .where(F.col("province") == province)
        .groupBy("product", "price")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    grouped = counts.groupBy("product").agg(
        F.sum("_c").alias("price_count"),
        F.sort_array(F.collect_list(F.struct("price", "_c"))).alias("_runs"),
    )
    expanded = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["price"], r["_c"].cast("int"))))
    return grouped.select("product", F.col("price_count").cast("long").alias("price_count"), expanded.alias("prices"))


PRICE_LISTS_SQL = with_quotes(
    "SELECT product, count(*) AS price_count, list(price ORDER BY price) AS prices FROM quotes "
    "WHERE price IS NOT NULL AND province = '山西' GROUP BY product"
)


def price_runs_per_product(quotes: DataFrame) -> DataFrame:
    """Each distinct price of a product in a province, with the number of quotes at that price."""
    return _priced(quotes).groupBy("province", "product", "price").agg(F.count(F.lit(1)).alias("copies"))


PRICE_RUNS_PER_PRODUCT_SQL = with_quotes(
    "SELECT province, product, price, count(*) AS copies FROM quotes WHERE price IS NOT NULL GROUP BY ALL"
)


def product_price_rank_in_province(quotes: DataFrame) -> DataFrame:
    """Dense rank of each product's mean price within its province, 1 for the dearest.

    The rank window runs over one province's products, bounded by the
    product catalogue.
    """
    means = _priced(quotes).groupBy("province", "product").agg(
        mean_order("price").alias("_exact"), exact_mean("price").alias("mean_price")
    )
    order = Window.partitionBy("province").orderBy(F.desc("_exact"))
    return means.select(
        "province", "product", "mean_price", F.dense_rank().over(order).cast("long").alias("price_rank")
    )


PRODUCT_PRICE_RANK_IN_PROVINCE_SQL = with_quotes(
    "SELECT province, product, CAST(s AS DOUBLE) / n AS mean_price, "
    "dense_rank() OVER (PARTITION BY province ORDER BY m DESC) AS price_rank FROM ("
    "SELECT province, product, sum(price) AS s, count(*) AS n, "
    "(CAST(sum(price) * 10000 AS HUGEINT) * CAST(1e20 AS HUGEINT)) // count(*) AS m "
    "FROM quotes WHERE price IS NOT NULL GROUP BY province, product)"
)


def _relative_level(quotes: DataFrame, keys: Sequence[str], count_col: str, level_col: str) -> DataFrame:
    local = cut_lineage(
        _priced(quotes).groupBy(*keys, "product").agg(F.sum("price").alias("_ls"), F.count(F.lit(1)).alias("_ln"))
    )
    national = local.groupBy("product").agg(F.sum("_ls").alias("_ns"), F.sum("_ln").alias("_nn")).where("_ns != 0")
    ratio = (F.col("_ls").cast("double") / F.col("_ln")) / (F.col("_ns").cast("double") / F.col("_nn"))
    joined = local.join(national, "product").select(*keys, ratio.alias("_ratio"))
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_col), F.avg("_ratio").alias(level_col)
    )


def province_price_index(quotes: DataFrame) -> DataFrame:
    """Unweighted mean over a province's products of (province mean / national mean)."""
    return _relative_level(quotes, ["province"], "product_count", "price_index")


PROVINCE_PRICE_INDEX_SQL = with_quotes(
    "SELECT l.province, count(*) AS product_count, avg((CAST(l.s AS DOUBLE) / l.n) / (CAST(g.s AS DOUBLE) / g.n)) "
    "AS price_index FROM (SELECT province, product, sum(price) AS s, count(*) AS n FROM quotes "
    "WHERE price IS NOT NULL GROUP BY 1, 2) l JOIN (SELECT product, sum(price) AS s, count(*) AS n FROM quotes "
    "WHERE price IS NOT NULL GROUP BY 1) g ON l.product = g.product WHERE g.s <> 0 GROUP BY l.province"
)


def market_price_level(quotes: DataFrame) -> DataFrame:
    """Unweighted mean over a market's products of (market mean / national mean)."""
    return _relative_level(quotes, ["province", "market"], "product_count", "price_level")


MARKET_PRICE_LEVEL_SQL = with_quotes(
    "SELECT l.province, l.market, count(*) AS product_count, "
    "avg((CAST(l.s AS DOUBLE) / l.n) / (CAST(g.s AS DOUBLE) / g.n)) AS price_level FROM ("
    "SELECT province, market, product, sum(price) AS s, count(*) AS n FROM quotes WHERE price IS NOT NULL "
    "GROUP BY 1, 2, 3) l JOIN (SELECT product, sum(price) AS s, count(*) AS n FROM quotes "
    "WHERE price IS NOT NULL GROUP BY 1) g ON l.product = g.product WHERE g.s <> 0 GROUP BY l.province, l.market"
)


def price_outliers_mad(quotes: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Quotes whose price is more than ``threshold`` MADs from the product's median.

    Median and MAD (median of absolute deviations from the median) are both
    exact, computed on decimals from one table of (product, price, copies),
    so the quotes are read once for the statistics and once for the flags;
    products with MAD 0 give no rows.
    """
    priced = _priced(quotes)
    weights = cut_lineage(value_weights(priced, ["product"], "price"))
    medians = weighted_median(weights, ["product"], "price", "_w", "_median", "_n", as_double=False)
    deviations = (
        weights.join(medians.select("product", "_median"), "product")
        .withColumn("_dev", F.abs(F.col("price") - F.col("_median")))
        .groupBy("product", "_dev")
        .agg(F.sum("_w").alias("_w"))
    )
    mads = weighted_median(deviations, ["product"], "_dev", "_w", "_mad", "_m", as_double=False)
    stats = medians.join(mads.where(F.col("_mad") > 0), "product").select("product", "_median", "_mad")
    limit = F.lit(Decimal(str(threshold)))
    dev = F.abs(F.col("price") - F.col("_median"))
    flagged = priced.join(stats, "product").where(dev > F.col("_mad") * limit)
    return flagged.select(
        "line_id",
        "product",
        "province",
        "market",
        F.col("price").cast("double").alias("price"),
        F.col("_median").cast("double").alias("median_price"),
        F.col("_mad").cast("double").alias("mad"),
        (dev.cast("double") / F.col("_mad").cast("double")).alias("score"),
    )


PRICE_OUTLIERS_MAD_SQL = with_quotes(
    "SELECT q.line_id, q.product, q.province, q.market, CAST(q.price AS DOUBLE) AS price, "
    "CAST(m.med AS DOUBLE) AS median_price, CAST(d.mad AS DOUBLE) AS mad, "
    "CAST(abs(q.price - m.med) AS DOUBLE) / CAST(d.mad AS DOUBLE) AS score FROM quotes q "
    "JOIN (SELECT product, median(price) AS med FROM quotes WHERE price IS NOT NULL GROUP BY product) m "
    "ON q.product = m.product JOIN (SELECT q2.product, median(abs(q2.price - m2.med)) AS mad FROM quotes q2 "
    "JOIN (SELECT product, median(price) AS med FROM quotes WHERE price IS NOT NULL GROUP BY product) m2 "
    "ON q2.product = m2.product WHERE q2.price IS NOT NULL GROUP BY q2.product) d ON q.product = d.product "
    "WHERE q.price IS NOT NULL AND d.mad > 0 AND abs(q.price - m.med) > 5 * d.mad"
)


def sigma_clipped_mean_price(quotes: DataFrame, c: float = 3.0) -> DataFrame:
    """Per product, the mean after repeatedly removing prices beyond ``c`` standard deviations.

    Works on (product, price, copies), so a round touches distinct prices, not quotes. A round takes each product's
    mean, then the squared distances from it, which stay exact enough for prices that lie close together, and keeps
    ``|p - mean| <= c * sd``. Products from which it removed nothing are finished; only the others are written for
    the next round. Equal prices all stay, whatever rounding does to their mean.
    """
    active = _priced(quotes).groupBy("product", "price").agg(F.count(F.lit(1)).alias("_w"), F.lit(None).cast("long").alias("_orig"))
    finished = []
    for rounds in count():
        means = active.groupBy("product").agg(
            F.sum("_w").alias("_n"),
            F.sum(F.col("price") * F.col("_w")).alias("_s"),
            (F.min("price") == F.max("price")).alias("_equal"),
        )
        distance = F.abs(F.col("price").cast("double") - F.col("_s").cast("double") / F.col("_n"))
        measured = active.join(means, "product").withColumn("_distance", distance)
        spread = measured.groupBy("product").agg(F.sqrt(F.sum(F.col("_distance") * F.col("_distance") * F.col("_w")) / F.max("_n")).alias("_sd"))
        judged = cut_lineage(
            measured.join(spread, "product").select(
                "product",
                "price",
                "_w",
                F.coalesce("_orig", "_n").alias("_orig"),
                "_n",
                "_s",
                (F.col("_equal") | (F.col("_distance") <= F.col("_sd") * F.lit(c))).alias("_kept"),
            )
        )
        products = judged.groupBy("product").agg(F.bool_and("_kept").alias("_done"), *(F.max(x).alias(x) for x in ("_orig", "_n", "_s")))
        finished.append(products.where("_done").withColumn("rounds", F.lit(rounds)))
        if judged.where(~F.col("_kept")).isEmpty():
            break
        open_products = products.where(~F.col("_done")).select("product")
        active = judged.where("_kept").join(open_products, "product", "left_semi").select("product", "price", "_w", "_orig")
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.select(
        "product",
        F.col("_n").cast("long").alias("kept_count"),
        (F.col("_orig") - F.col("_n")).cast("long").alias("removed_count"),
        "rounds",
        (F.col("_s").cast("double") / F.col("_n")).alias("clipped_mean"),
    )


def province_price_dispersion(quotes: DataFrame) -> DataFrame:
    """Mean, population standard deviation and coefficient of variation per (province, product)."""
    agg = _priced(quotes).groupBy("province", "product").agg(
        F.count(F.lit(1)).alias("priced_count"),
        exact_mean("price").alias("mean_price"),
        F.stddev_pop(F.col("price").cast("double")).alias("std_price"),
    )
    return agg.where(F.col("priced_count") >= 2).withColumn(
        "cv", F.when(F.col("mean_price") != 0, F.col("std_price") / F.col("mean_price"))
    )


PROVINCE_PRICE_DISPERSION_SQL = with_quotes(
    "SELECT province, product, count(*) AS priced_count, CAST(sum(price) AS DOUBLE) / count(*) AS mean_price, "
    "stddev_pop(CAST(price AS DOUBLE)) AS std_price, CASE WHEN sum(price) <> 0 THEN "
    "stddev_pop(CAST(price AS DOUBLE)) / (CAST(sum(price) AS DOUBLE) / count(*)) END AS cv "
    "FROM quotes WHERE price IS NOT NULL GROUP BY province, product HAVING count(*) >= 2"
)


def sampled_mean_price_per_province(quotes: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Quick estimate of mean prices per (province, product) from a Bernoulli sample.

    Sampling is per row inside each task (no shuffle before the sample), so
    the cost is a fraction of a full pass. ``std_error`` is the sample
    standard deviation over the square root of the sample size, NULL for a
    single sampled quote.
    """
    sample = _priced(quotes).sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = sample.groupBy("province", "product").agg(
        F.count(F.lit(1)).alias("sample_count"),
        exact_mean("price").alias("mean_price_estimate"),
        F.stddev_samp(F.col("price").cast("double")).alias("_sd"),
    )
    return agg.select(
        "province",
        "product",
        "sample_count",
        "mean_price_estimate",
        (F.col("_sd") / F.sqrt("sample_count")).alias("std_error"),
    )
