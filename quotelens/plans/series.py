"""Daily price series, lateness and a short-horizon forecast.

Windows here are partitioned by (province, product) and ordered by quote
date. They run on one row per day, after a partial daily aggregate, so a
window partition holds at most the number of quoted days of one series,
never the quotes themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.values import exact_mean
from quotelens.session import cut_lineage
from quotelens.sources.quotes import with_quotes


def _dated_prices(quotes: DataFrame) -> DataFrame:
    return quotes.where(F.col("price").isNotNull() & F.col("quote_date").isNotNull())


def daily_product_price_index(quotes: DataFrame) -> DataFrame:
    """National daily count, mean, minimum and maximum price per product."""
    return _dated_prices(quotes).groupBy("quote_date", "product").agg(
        F.count(F.lit(1)).alias("quote_count"),
        exact_mean("price").alias("mean_price"),
        F.min("price").cast("double").alias("min_price"),
        F.max("price").cast("double").alias("max_price"),
    )


DAILY_PRODUCT_PRICE_INDEX_SQL = with_quotes(
    "SELECT quote_date, product, count(*) AS quote_count, CAST(sum(price) AS DOUBLE) / count(*) AS mean_price, "
    "CAST(min(price) AS DOUBLE) AS min_price, CAST(max(price) AS DOUBLE) AS max_price FROM quotes "
    "WHERE price IS NOT NULL AND quote_date IS NOT NULL GROUP BY quote_date, product"
)


def daily_means(quotes: DataFrame) -> DataFrame:
    """``province, product, quote_date, _sum, _count``: one row per quoted day of a series."""
    return _dated_prices(quotes).groupBy("province", "product", "quote_date").agg(
        F.sum("price").alias("_sum"), F.count(F.lit(1)).alias("_count")
    )


def price_change_day_over_day(quotes: DataFrame) -> DataFrame:
    """Daily mean per (province, product) and its change against the previous quoted day."""
    days = daily_means(quotes).withColumn("mean_price", F.col("_sum").cast("double") / F.col("_count"))
    order = Window.partitionBy("province", "product").orderBy("quote_date")
    prev = days.select(
        "province",
        "product",
        "quote_date",
        "mean_price",
        "_sum",
        F.lag("quote_date").over(order).alias("prev_date"),
        F.lag("mean_price").over(order).alias("prev_mean"),
        F.lag("_sum").over(order).alias("_prev_sum"),
    )
    change = F.when(
        F.col("prev_date").isNotNull() & (F.col("_prev_sum") != 0), F.col("mean_price") / F.col("prev_mean") - 1
    )
    return prev.select(
        "province", "product", "quote_date", "mean_price", "prev_date", "prev_mean", change.alias("change_ratio")
    )


PRICE_CHANGE_DAY_OVER_DAY_SQL = with_quotes(
    "SELECT province, product, quote_date, mean_price, prev_date, prev_mean, "
    "CASE WHEN prev_date IS NOT NULL AND prev_sum <> 0 THEN mean_price / prev_mean - 1 END AS change_ratio FROM ("
    "SELECT *, lag(quote_date) OVER w AS prev_date, lag(mean_price) OVER w AS prev_mean, lag(s) OVER w AS prev_sum "
    "FROM (SELECT province, product, quote_date, sum(price) AS s, CAST(sum(price) AS DOUBLE) / count(*) AS mean_price "
    "FROM quotes WHERE price IS NOT NULL AND quote_date IS NOT NULL GROUP BY 1, 2, 3) "
    "WINDOW w AS (PARTITION BY province, product ORDER BY quote_date))"
)


def rolling_7day_mean_price(quotes: DataFrame, days: int = 7) -> DataFrame:
    """Mean price over the ``days`` calendar days ending on each quoted day, per series.

    Days without quotes get no row but still fall inside the range frame,
    which is keyed on the day number rather than on row positions.
    """
    daily = daily_means(quotes).withColumn("_day", F.unix_date("quote_date"))
    frame = Window.partitionBy("province", "product").orderBy("_day").rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        "province",
        "product",
        "quote_date",
        F.sum("_count").over(frame).alias("window_count"),
        F.sum("_sum").over(frame).alias("_wsum"),
    )
    return rolled.select(
        "province",
        "product",
        "quote_date",
        F.col("window_count").cast("long").alias("window_count"),
        (F.col("_wsum").cast("double") / F.col("window_count")).alias("rolling_mean"),
    )


ROLLING_7DAY_MEAN_PRICE_SQL = with_quotes(
    "SELECT province, product, quote_date, CAST(wc AS BIGINT) AS window_count, CAST(ws AS DOUBLE) / wc AS rolling_mean "
    "FROM (SELECT province, product, quote_date, sum(n) OVER w AS wc, sum(s) OVER w AS ws FROM ("
    "SELECT province, product, quote_date, sum(price) AS s, count(*) AS n FROM quotes "
    "WHERE price IS NOT NULL AND quote_date IS NOT NULL GROUP BY 1, 2, 3) "
    "WINDOW w AS (PARTITION BY province, product ORDER BY quote_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING "
    "AND CURRENT ROW))"
)


def late_quote_report(quotes: DataFrame, lateness_days: int = 2) -> DataFrame:
    """Per province: quotes, late quotes (landed ``lateness_days`` or more days after their date)."""
    dated = quotes.where(F.col("quote_date").isNotNull()).withColumn(
        "_late", F.datediff(F.to_date("landed_at"), F.col("quote_date"))
    )
    agg = dated.groupBy("province").agg(
        F.count(F.lit(1)).alias("quote_count"),
        F.count_if(F.col("_late") >= lateness_days).alias("late_count"),
        F.max("_late").cast("int").alias("max_days_late"),
    )
    return agg.select(
        "province",
        "quote_count",
        "late_count",
        (F.col("late_count") / F.col("quote_count")).cast("double").alias("late_share"),
        "max_days_late",
    )


LATE_QUOTE_REPORT_SQL = with_quotes(
    "SELECT province, count(*) AS quote_count, count(*) FILTER (WHERE d >= 2) AS late_count, "
    "CAST(count(*) FILTER (WHERE d >= 2) AS DOUBLE) / count(*) AS late_share, CAST(max(d) AS INTEGER) AS max_days_late "
    "FROM (SELECT province, CAST(landed_at AS DATE) - quote_date AS d FROM quotes WHERE quote_date IS NOT NULL) "
    "GROUP BY province"
)


HALF_LIFE_DAYS = 28


def _recency(date: Column, half_life_days: int) -> Column:
    """A quote's weight in the forecast: it doubles every ``half_life_days``; only ratios between weights matter."""
    return F.pow(F.lit(2.0), F.datediff(date, F.lit("2020-01-01").cast("date")) / half_life_days)


def next_week_price_forecast(quotes: DataFrame, half_life_days: int = HALF_LIFE_DAYS, horizon_days: int = 7) -> DataFrame:
    """Forecast the mean price per (province, product) for the ``horizon_days`` days after the feed's last day.

    The forecast is the mean of all prices of a series, where a quote weighs half as much as one ``half_life_days``
    days younger. Extending a trend line instead did worse than repeating the last known price: single prices scatter
    far more than their level moves within a week. :func:`forecast_backtest` measures the method. The feed ends with
    the last date that a quote had when it landed; quotes dated later are typing errors and take no part.
    """
    dated = _dated_prices(quotes)
    possible = F.when(F.col("landed_at").isNull() | (F.col("quote_date") <= F.to_date("landed_at")), F.col("quote_date"))
    weight = _recency(F.col("quote_date"), half_life_days)
    daily = cut_lineage(
        dated.groupBy("province", "product", "quote_date").agg(
            F.sum("price").alias("_sum"), F.count(F.lit(1)).alias("_count"), F.first(weight).alias("_weight"), F.max(possible).alias("_possible")
        )
    )
    feed_end = daily.select(F.max("_possible")).scalar()
    series = daily.withColumn("_end", feed_end).where("quote_date <= _end").groupBy("province", "product", "_end").agg(
        F.max("quote_date").alias("last_quote_date"),
        F.count(F.lit(1)).alias("history_days_used"),
        F.max_by(F.col("_sum").cast("double") / F.col("_count"), "quote_date").alias("last_mean"),
        (F.sum(F.col("_weight") * F.col("_sum").cast("double")) / F.sum(F.col("_weight") * F.col("_count"))).alias("forecast_mean_price"),
    )
    return series.select(
        "province",
        "product",
        "last_quote_date",
        F.date_add("_end", 1).alias("forecast_start"),
        F.date_add("_end", horizon_days).alias("forecast_end"),
        "history_days_used",
        "last_mean",
        "forecast_mean_price",
    )


def forecast_backtest(quotes: DataFrame, half_life_days: int = HALF_LIFE_DAYS) -> DataFrame:
    """What :func:`next_week_price_forecast` would have said about each past week, next to the last known price.

    Only quotes both dated and landed before a week's Monday count for it. They are added up once per series, week
    and the Monday from which they are known; running sums over those Mondays then give every week's forecast, so the
    feed is read once however many weeks there are.
    """
    series = ["province", "product"]
    week = F.trunc("quote_date", "week")
    # The first Monday after both the quote's date and its arrival.
    known_from = F.date_add(F.trunc(F.greatest("quote_date", F.to_date("landed_at")), "week"), 7)
    weight = _recency(F.col("quote_date"), half_life_days)
    sums = cut_lineage(
        _dated_prices(quotes)
        .groupBy(*series, week.alias("week_start"), known_from.alias("known_from"))
        .agg(F.sum("price").alias("_sum"), F.count(F.lit(1)).alias("_count"), F.sum(weight).alias("_w"), F.sum(weight * F.col("price").cast("double")).alias("_wp"))
    )
    # Late quotes of a week change its mean from the Monday on which they are known.
    so_far = Window.partitionBy(*series, "week_start").orderBy("known_from")
    means = F.sum("_sum").over(so_far).cast("double") / F.sum("_count").over(so_far)
    known = sums.select(*series, F.col("known_from").alias("_at"), F.struct("week_start", F.col("known_from").alias("_at"), means.alias("mean")).alias("_last"), "_w", "_wp")
    actual = sums.groupBy(*series, F.col("week_start").alias("_at")).agg((F.sum("_sum").cast("double") / F.sum("_count")).alias("actual_mean"))
    up_to_now = Window.partitionBy(*series).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = known.unionByName(actual, allowMissingColumns=True)
    told = both.select(
        *series,
        F.col("_at").alias("week_start"),
        "actual_mean",
        F.max("_last").over(up_to_now).alias("_last"),
        (F.sum("_wp").over(up_to_now) / F.sum("_w").over(up_to_now)).alias("forecast"),
    )
    return told.where("actual_mean IS NOT NULL AND _last IS NOT NULL").select(*series, "week_start", "actual_mean", F.col("_last.mean").alias("last_mean"), "forecast")


FORECAST_BACKTEST_SQL = with_quotes(
    ", q AS (SELECT *, CAST(date_trunc('week', quote_date) AS DATE) AS week FROM quotes WHERE price IS NOT NULL AND quote_date IS NOT NULL), "
    "a AS (SELECT province, product, week AS week_start, CAST(sum(price) AS DOUBLE) / count(*) AS actual_mean FROM q GROUP BY ALL), "
    "k AS (SELECT a.*, q.week, q.price, power(2.0, (q.quote_date - DATE '2020-01-01') / 28.0) AS w FROM a JOIN q "
    "ON q.province = a.province AND q.product = a.product AND q.quote_date < a.week_start AND q.landed_at < a.week_start), "
    "m AS (SELECT province, product, week_start, week, CAST(sum(price) AS DOUBLE) / count(*) AS mean FROM k GROUP BY ALL) "
    "SELECT province, product, week_start, any_value(actual_mean) AS actual_mean, any_value(last_mean) AS last_mean, "
    "sum(w * CAST(price AS DOUBLE)) / sum(w) AS forecast FROM k JOIN (SELECT province, product, week_start, arg_max(mean, week) AS last_mean "
    "FROM m GROUP BY ALL) USING (province, product, week_start) GROUP BY province, product, week_start"
)


def product_price_trend(quotes: DataFrame) -> DataFrame:
    """Slope of the least-squares line of price against quote date, in yuan per day, per (province, product).

    Every quote weighs the same. The sums are exact integers, so equal prices give exactly 0. Series quoted on a
    single date have no trend and are left out.
    """
    x = F.unix_date("quote_date")
    y = (F.col("price") * 10000).cast("decimal(22,0)")
    sums = (
        _dated_prices(quotes)
        .groupBy("province", "product", "quote_date")
        .agg(F.count(F.lit(1)).cast("decimal(20,0)").alias("_n"), F.sum(y).alias("_y"))
        .groupBy("province", "product")
        .agg(
            F.sum("_n").cast("decimal(20,0)").alias("_n"),
            F.count(F.lit(1)).alias("day_count"),
            F.sum(F.col("_n") * x).alias("_sx"),
            F.sum("_y").alias("_sy"),
            F.sum(F.col("_y") * x).alias("_sxy"),
            F.sum(F.col("_n") * x * x).alias("_sxx"),
        )
    )
    rise = (F.col("_n") * F.col("_sxy") - F.col("_sx") * F.col("_sy")).cast("double")
    run = (F.col("_n") * F.col("_sxx") - F.col("_sx") * F.col("_sx")).cast("double")
    return sums.where("day_count > 1").select(
        "province",
        "product",
        F.col("_n").cast("long").alias("quote_count"),
        "day_count",
        F.round(rise / run / 10000, 6).alias("slope_per_day"),
    )


PRODUCT_PRICE_TREND_SQL = with_quotes(
    "SELECT province, product, count(*) AS quote_count, count(DISTINCT quote_date) AS day_count, "
    "round(CAST(count(*) * sum(x * y) - sum(x) * sum(y) AS DOUBLE) / CAST(count(*) * sum(x * x) - sum(x) * sum(x) AS DOUBLE) "
    "/ 10000, 6) AS slope_per_day FROM (SELECT province, product, quote_date, "
    "CAST(quote_date - DATE '1970-01-01' AS HUGEINT) AS x, CAST(price * 10000 AS HUGEINT) AS y FROM quotes "
    "WHERE price IS NOT NULL AND quote_date IS NOT NULL) GROUP BY province, product HAVING count(DISTINCT quote_date) > 1"
)


def weekly_price_index(quotes: DataFrame) -> DataFrame:
    """A chained index of prices per week (Monday to Sunday), 100 in the first week.

    A week is compared with the quoted week before it by the geometric mean of the price ratios of those
    (province, market, product) series that have quotes in both, so a changing mix of products cannot move it.
    """
    series = ["province", "market", "product"]
    weekly = cut_lineage(
        _dated_prices(quotes)
        .where("price > 0")
        .groupBy(*series, F.trunc("quote_date", "week").alias("week_start"))
        .agg(exact_mean("price").alias("_mean"))
    )
    # One row per calendar week, so these two windows stay small however large the feed is.
    by_week = Window.orderBy("week_start")
    weeks = weekly.select("week_start").distinct().withColumn("_before", F.lag("week_start").over(by_week))
    by_series = Window.partitionBy(*series).orderBy("week_start")
    steps = weekly.select(
        "week_start",
        F.lag("week_start").over(by_series).alias("_before"),
        F.ln(F.col("_mean") / F.lag("_mean").over(by_series)).alias("_step"),
    )
    matched = steps.groupBy("week_start", "_before").agg(
        F.count("_step").alias("matched_series"), F.avg("_step").alias("_step")
    )
    change = F.sum(F.coalesce("_step", F.lit(0.0))).over(by_week)
    return weeks.join(matched, ["week_start", "_before"], "left").select(
        "week_start",
        F.coalesce("matched_series", F.lit(0)).cast("long").alias("matched_series"),
        F.exp("_step").alias("week_ratio"),
        (100 * F.exp(change)).alias("price_index"),
    )


WEEKLY_PRICE_INDEX_SQL = with_quotes(
    ", w AS (SELECT province, market, product, CAST(date_trunc('week', quote_date) AS DATE) AS week_start, "
    "CAST(sum(price) AS DOUBLE) / count(*) AS mean FROM quotes WHERE price > 0 AND quote_date IS NOT NULL GROUP BY ALL), "
    "b AS (SELECT week_start, lag(week_start) OVER (ORDER BY week_start) AS before FROM (SELECT DISTINCT week_start FROM w)), "
    "m AS (SELECT b.week_start, count(*) AS n, avg(ln(s.mean / p.mean)) AS step FROM b "
    "JOIN w s ON s.week_start = b.week_start JOIN w p ON p.week_start = b.before AND p.province = s.province "
    "AND p.market = s.market AND p.product = s.product GROUP BY b.week_start) "
    "SELECT week_start, coalesce(n, 0) AS matched_series, exp(step) AS week_ratio, "
    "100 * exp(sum(coalesce(step, 0)) OVER (ORDER BY week_start)) AS price_index FROM b LEFT JOIN m USING (week_start)"
)
