"""How prices move: complete daily series, lasting changes of level, provinces that lead others, silent markets.

Everything here works on one row per series or market and day, made by partial aggregation, so the size of a
window or group is bounded by the calendar and never by the number of quotes.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.values import exact_mean
from quotelens.operators.quantiles import value_weights, weighted_median
from quotelens.plans.series import daily_means
from quotelens.session import cut_lineage
from quotelens.sources.quotes import with_quotes

# Groups of provinces, of which every two are compared in one task.
PROVINCE_GROUPS = 8


def complete_daily_prices(quotes: DataFrame) -> DataFrame:
    """A price for every calendar day from the first to the last quoted day of each product in each province.

    Quoted days keep their exact mean. A day between two quoted days lies on the straight line between their means
    and has ``quote_count`` 0.
    """
    mean = F.col("_sum").cast("double") / F.col("_count")
    by_day = Window.partitionBy("province", "product").orderBy("quote_date")
    days = daily_means(quotes).select("province", "product", "quote_date", "_count", mean.alias("_mean"))
    spans = days.select("*", F.lead("quote_date").over(by_day).alias("_next_day"), F.lead("_mean").over(by_day).alias("_next_mean"))
    length = F.coalesce(F.datediff("_next_day", "quote_date"), F.lit(1))
    steps = spans.select("*", length.alias("_length"), F.explode(F.sequence(F.lit(0), length - 1)).alias("_step"))
    line = F.col("_mean") + (F.col("_next_mean") - F.col("_mean")) * F.col("_step") / F.col("_length")
    return steps.select(
        "province",
        "product",
        F.date_add("quote_date", F.col("_step")).alias("day"),
        F.when(F.col("_step") == 0, F.col("_count")).otherwise(F.lit(0)).cast("long").alias("quote_count"),
        F.when(F.col("_step") == 0, F.col("_mean")).otherwise(line).alias("mean_price"),
    )


COMPLETE_DAILY_PRICES_SQL = with_quotes(
    ", d AS (SELECT province, product, quote_date, count(*) AS n, CAST(sum(price) AS DOUBLE) / count(*) AS m FROM quotes "
    "WHERE price IS NOT NULL AND quote_date IS NOT NULL GROUP BY ALL), "
    "s AS (SELECT province, product, CAST(unnest(generate_series(min(quote_date), max(quote_date), INTERVAL 1 DAY)) AS DATE) AS day "
    "FROM d GROUP BY province, product) "
    "SELECT s.province, s.product, s.day, CASE WHEN a.quote_date = s.day THEN a.n ELSE 0 END AS quote_count, "
    "CASE WHEN a.quote_date = s.day THEN a.m ELSE a.m + (b.m - a.m) * (s.day - a.quote_date) / (b.quote_date - a.quote_date) END AS mean_price "
    "FROM s ASOF JOIN d a ON a.province = s.province AND a.product = s.product AND a.quote_date <= s.day "
    "ASOF JOIN d b ON b.province = s.province AND b.product = s.product AND b.quote_date >= s.day"
)


class _Stretch:
    """Sum of the distances of growing numbers of logarithms from their median, in any order of arrival."""

    def __init__(self) -> None:
        self.values: list[float] = []
        self.below = self.above = 0.0  # sums of the lower and of the upper half, without the middle of an odd number

    def add(self, value: float) -> float:
        n = len(self.values)
        middle = self.values[n // 2] if n % 2 else None
        at = bisect_left(self.values, value)
        self.values.insert(at, value)
        if middle is None:
            # An even number gets a new middle: the new value, or the neighbour it pushes out of its half.
            new_middle = self.values[n // 2]
            if at < n // 2:
                self.below += value - new_middle
            elif at > n // 2:
                self.above += value - new_middle
        else:
            self.below += min(value, middle)
            self.above += max(value, middle)
        return self.above - self.below


def change_points(prices: list[float], penalty: float) -> list[int]:
    """Where the cheapest division of a series into stretches begins each stretch but the first.

    A stretch costs the sum of |ln(price / its median)|, and each cut costs ``penalty``. Among equally cheap ways,
    the one with the fewest and then the earliest cuts is taken. Costs within 1e-9 of each other count as equal.
    """
    logs = [math.log(p) for p in prices]
    n = len(logs)
    best: list[tuple[float, int, int]] = [(0.0, 0, n)] * (n + 1)  # from each day on: cost, cuts, start of the next stretch
    for i in range(n - 1, -1, -1):
        stretch, least = _Stretch(), None
        for j in range(i + 1, n + 1):
            cost = stretch.add(logs[j - 1])
            # A longer stretch never costs less, and what follows costs at least nothing.
            if least and cost > least[0] + 1e-9:
                break
            total, cuts = cost + best[j][0] + penalty * (j < n), best[j][1] + (j < n)
            if least is None or total < least[0] - 1e-9 or total <= least[0] + 1e-9 and cuts < least[1]:
                least = (total, cuts, j)
        best[i] = least
    starts, at = [], best[0][2] if n else 0
    while at < n:
        starts.append(at)
        at = best[at][2]
    return starts


def price_change_points(quotes: DataFrame, penalty: float = 5.0) -> DataFrame:
    """The dates on which a product's price in a province moves to a new level and stays there.

    The median prices of the quoted days are cut into stretches with one level each, the median of its days, so that
    the distances from the levels and ``penalty`` for each cut are least in total. One odd day is not worth a cut.
    A series has at most one row per day, so each is handled by one call.
    """
    dated = quotes.where("price > 0 AND quote_date IS NOT NULL")
    series = ["province", "product", "quote_date"]
    days = weighted_median(value_weights(dated, series, "price"), series, "price", median_col="day_price")

    def changes(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("quote_date")
        prices = pdf["day_price"].tolist()
        starts = change_points(prices, penalty)
        bounds = [0, *starts, len(prices)]
        levels = [float(pd.Series(prices[a:b]).median()) for a, b in zip(bounds, bounds[1:])]
        return pd.DataFrame(
            {
                "province": pdf["province"].iloc[0],
                "product": pdf["product"].iloc[0],
                "change_date": pdf["quote_date"].iloc[starts].astype(object).to_numpy(),
                "old_level": levels[:-1],
                "new_level": levels[1:],
            }
        )

    return days.select(*series, "day_price").groupBy("province", "product").applyInPandas(
        changes, "province string, product string, change_date date, old_level double, new_level double"
    )


def _mean_ranks(codes: np.ndarray) -> np.ndarray:
    """Twice the mean rank of each value, less its mean; ``codes`` number the values in their order."""
    ties = np.bincount(codes)
    return (2 * np.cumsum(ties) - ties - len(codes)).astype(float)[codes]


def _lagged_fits(max_lag: int, min_pairs: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Rank correlation of the changes of every leader and follower of two groups of provinces, for each lag."""

    def by_province(series: pd.DataFrame, products: np.ndarray, first: int, width: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Changes of a province: a number for each product and day, ascending, and the place of its change in their order."""
        found = {}
        for province, at in series.groupby(series.columns[0]).indices.items():
            own = series.iloc[at]
            days = np.concatenate(own.iloc[:, 2].to_numpy()).astype(np.int64)
            keys = np.repeat(products[at], own.iloc[:, 2].str.len()) * width + days - first
            order = np.argsort(keys)
            found[province] = keys[order], np.unique(np.concatenate(own.iloc[:, 3].to_numpy()), return_inverse=True)[1][order]
        return found

    def fits(leaders: pd.DataFrame, followers: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(leaders) and len(followers):
            products = pd.factorize(np.concatenate([leaders["product"], followers["_product"]]))[0].astype(np.int64)
            days = np.concatenate([*leaders["_days"], *followers["_follower_days"]])
            first, width = int(days.min()), int(days.max()) - int(days.min()) + max_lag + 1
            leading = by_province(leaders, products[: len(leaders)], first, width)
            following = by_province(followers, products[len(leaders) :], first, width)
            for (leader, (keys, x)), (follower, (other_keys, y)) in product(leading.items(), following.items()):
                for lag in range(max_lag + 1) if leader != follower else ():
                    at = np.minimum(np.searchsorted(other_keys, keys + lag), len(other_keys) - 1)
                    met = other_keys[at] == keys + lag
                    count = int(met.sum())
                    if count >= max(min_pairs, 1):
                        a, b = _mean_ranks(x[met]), _mean_ranks(y[at[met]])
                        if a.any() and b.any():
                            rows.append((leader, follower, lag, count, float(a @ b / np.sqrt((a @ a) * (b @ b)))))
        return pd.DataFrame(rows, columns=["leader", "follower", "lag_days", "pair_count", "correlation"])

    return fits


def province_price_leads(quotes: DataFrame, max_lag: int = 14, min_pairs: int = 30) -> DataFrame:
    """For each ordered pair of provinces, the lag in days at which the leader's price changes fit the follower's best.

    Changes are those from one calendar day to the next of the same product. ``correlation`` is Spearman's, with equal
    values sharing their mean rank. Provinces are dealt into groups and every two groups are compared in a task of
    their own, which makes the pairs of changes of one lag at a time. A province with fewer than ``min_pairs``
    changes takes no part.
    """
    by_day = Window.partitionBy("province", "product").orderBy("_day")
    days = quotes.where("price > 0 AND quote_date IS NOT NULL").groupBy("province", "product", F.unix_date("quote_date").alias("_day")).agg(exact_mean("price").alias("_mean"))
    ratio = F.round(F.col("_mean") / F.lag("_mean").over(by_day), 6)
    changes = days.select("province", "product", "_day", ratio.alias("_change"), F.lag("_day").over(by_day).alias("_before")).where("_day = _before + 1")
    series = cut_lineage(changes.groupBy("province", "product").agg(F.collect_list("_day").alias("_days"), F.collect_list("_change").alias("_changes")))
    enough = series.groupBy("province").agg(F.sum(F.size("_days")).alias("_count")).where(F.col("_count") >= min_pairs).select("province")
    groups = PROVINCE_GROUPS
    dealt = series.join(enough, "province").select(
        "*", F.pmod(F.xxhash64("province"), F.lit(groups)).alias("_group"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("_across")
    )
    leaders = dealt.select("province", "product", "_days", "_changes", (F.col("_group") * groups + F.col("_across")).alias("_pair"))
    followers = dealt.select(
        F.col("province").alias("_follower"),
        F.col("product").alias("_product"),
        F.col("_days").alias("_follower_days"),
        F.col("_changes").alias("_follower_changes"),
        (F.col("_across") * groups + F.col("_group")).alias("_follower_pair"),
    )
    fits = leaders.groupBy("_pair").cogroup(followers.groupBy("_follower_pair")).applyInPandas(
        _lagged_fits(max_lag, min_pairs), "leader string, follower string, lag_days int, pair_count long, correlation double"
    )
    best = fits.withColumn("correlation", F.round("correlation", 12)).groupBy("leader", "follower").agg(
        F.max(F.struct("correlation", (-F.col("lag_days")).alias("_lag"), "pair_count")).alias("_best")
    )
    return best.select("leader", "follower", (-F.col("_best._lag")).cast("int").alias("lag_days"), "_best.correlation", "_best.pair_count")


PROVINCE_PRICE_LEADS_SQL = with_quotes(
    ", d AS (SELECT province, product, quote_date AS day, CAST(sum(price) AS DOUBLE) / count(*) AS m FROM quotes "
    "WHERE price > 0 AND quote_date IS NOT NULL GROUP BY ALL), "
    "c AS (SELECT b.province, b.product, b.day, round(b.m / a.m, 6) AS change FROM d a JOIN d b "
    "ON a.province = b.province AND a.product = b.product AND b.day = a.day + 1), "
    "p AS (SELECT a.province AS leader, b.province AS follower, b.day - a.day AS lag_days, a.change AS x, b.change AS y "
    "FROM c a JOIN c b ON a.product = b.product AND a.province <> b.province AND b.day - a.day BETWEEN 0 AND 14), "
    "r AS (SELECT leader, follower, lag_days, "
    "rank() OVER (PARTITION BY leader, follower, lag_days ORDER BY x) + (count(*) OVER (PARTITION BY leader, follower, lag_days, x) - 1) / 2 AS rx, "
    "rank() OVER (PARTITION BY leader, follower, lag_days ORDER BY y) + (count(*) OVER (PARTITION BY leader, follower, lag_days, y) - 1) / 2 AS ry FROM p), "
    "f AS (SELECT leader, follower, lag_days, round(corr(rx, ry), 12) AS correlation, count(*) AS pair_count FROM r GROUP BY ALL "
    "HAVING count(*) >= 30 AND min(rx) < max(rx) AND min(ry) < max(ry)) "
    "SELECT leader, follower, CAST(lag_days AS INTEGER) AS lag_days, correlation, pair_count FROM f "
    "QUALIFY row_number() OVER (PARTITION BY leader, follower ORDER BY correlation DESC, lag_days) = 1"
)


def market_outages(quotes: DataFrame, min_days: int = 7) -> DataFrame:
    """Runs of days on which several markets of a province were silent, with how many of how many.

    A market is known from its first to its last quoted day, and silent on days inside a gap of at least ``min_days``
    days. Starts and ends of these intervals are added up per province and day, then along the calendar.
    """
    by_day = Window.partitionBy("province", "market").orderBy("day")
    days = quotes.where("quote_date IS NOT NULL").select("province", "market", F.col("quote_date").alias("day")).distinct()
    around = days.select("*", F.lag("day").over(by_day).alias("_before"), F.lead("day").over(by_day).alias("_next"))
    event = lambda day, known, silent: F.struct(day.alias("day"), F.lit(known).alias("known"), F.lit(silent).alias("silent"))
    tomorrow = F.date_add("day", 1)
    first = F.when(F.col("_before").isNull(), F.array(event(F.col("day"), 1, 0)))
    last = F.when(F.col("_next").isNull(), F.array(event(tomorrow, -1, 0)))
    gap = F.when(F.datediff("_next", "day") > min_days, F.array(event(tomorrow, 0, 1), event(F.col("_next"), 0, -1)))
    none = F.array().cast("array<struct<day:date,known:int,silent:int>>")
    events = around.select("province", F.inline(F.concat(*(F.coalesce(x, none) for x in (first, last, gap)))))
    # Days on which nothing changes on balance end no run.
    changes = events.groupBy("province", "day").agg(F.sum("known").alias("known"), F.sum("silent").alias("silent")).where("known != 0 OR silent != 0")
    calendar = Window.partitionBy("province").orderBy("day")
    runs = changes.select(
        "province",
        F.col("day").alias("from_date"),
        F.date_sub(F.lead("day").over(calendar), 1).alias("to_date"),
        F.sum("known").over(calendar).alias("known_markets"),
        F.sum("silent").over(calendar).alias("silent_markets"),
    )
    return runs.where("silent_markets > 0")


MARKET_OUTAGES_SQL = with_quotes(
    ", d AS (SELECT DISTINCT province, market, quote_date AS day FROM quotes WHERE quote_date IS NOT NULL), "
    "g AS (SELECT *, lead(day) OVER (PARTITION BY province, market ORDER BY day) AS next FROM d), "
    "k AS (SELECT province, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d GROUP BY province, market), "
    "s AS (SELECT province, CAST(unnest(generate_series(day + 1, next - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM g WHERE next - day > 7), "
    "c AS (SELECT province, day, known, coalesce(silent, 0) AS silent FROM (SELECT province, day, count(*) AS known FROM k GROUP BY ALL) "
    "LEFT JOIN (SELECT province, day, count(*) AS silent FROM s GROUP BY ALL) USING (province, day)), "
    "b AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY province, known, silent ORDER BY day) AS INTEGER) AS run FROM c) "
    "SELECT province, min(day) AS from_date, max(day) AS to_date, known AS known_markets, silent AS silent_markets FROM b "
    "WHERE silent > 0 GROUP BY province, known, silent, run"
)
