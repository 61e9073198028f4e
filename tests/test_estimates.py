"""Estimating jobs hold their stated error bounds against the exact jobs on the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest

from quotelens import jobs
from quotelens.plans import prices, series
from quotelens.sources.quotes import QUOTE_SCHEMA


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_estimates_within_five_percent(spark, tables):
    exact_m = {r.province: r.market_count for r in jobs.markets_per_province(spark, tables).collect()}
    est_m = {r.province: r.market_count_estimate for r in jobs.approx_markets_per_province(spark, tables).collect()}
    exact_p = {r.province: r.product_count for r in jobs.products_per_province(spark, tables).collect()}
    est_p = {r.province: r.product_count_estimate for r in jobs.approx_products_per_province(spark, tables).collect()}
    assert set(est_m) == set(exact_m) and set(est_p) == set(exact_p)
    assert all(abs(est_m[p] - exact_m[p]) <= 0.05 * exact_m[p] for p in exact_m)
    assert all(abs(est_p[p] - exact_p[p]) <= 0.05 * exact_p[p] for p in exact_p)


def test_approx_median_rank_within_one_percent(spark, tables):
    quotes = jobs.valid_quotes(spark, tables).where("price IS NOT NULL")
    by_product = {}
    for r in quotes.select("product", "price").collect():
        by_product.setdefault(r.product, []).append(float(r.price))
    for r in jobs.approx_median_price_per_product(spark, tables).collect():
        values = sorted(by_product[r.product])
        n = len(values)
        assert r.priced_count == n
        target = math.ceil(n / 2)
        positions = [i + 1 for i, v in enumerate(values) if v == r.approx_median]
        assert positions, r.product
        assert min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_heavy_hitters_bounds_on_tables(spark, tables):
    quotes = jobs.valid_quotes(spark, tables)
    n = quotes.count()
    counts = {r.product: r["count"] for r in quotes.groupBy("product").count().collect()}
    got = {r.product: r for r in jobs.heavy_hitter_products(spark, tables).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    for product, r in got.items():
        assert counts[product] >= 0.009 * n
        assert abs(r.count_estimate - counts[product]) <= 0.1 * counts[product]
        assert r.share_estimate == pytest.approx(r.count_estimate / n)


def test_sampling_everything_gives_the_exact_means(spark):
    rows = [(i, "p", Decimal(str(v)), "f", "m", "s", "c", None, None) for i, v in enumerate([1, 2, 4, 8], 1)]
    quotes = spark.createDataFrame(rows, QUOTE_SCHEMA)
    r = prices.sampled_mean_price_per_province(quotes, fraction=1.0).collect()[0]
    assert (r.sample_count, r.mean_price_estimate) == (4, 3.75)


def test_forecast_weighs_young_prices_most(spark):
    # A made-up series: 2 yuan, and 28 days later, when that counts half, two quotes at 5 yuan.
    old, new = dt.date(2026, 3, 1), dt.date(2026, 3, 29)
    rows = [(i, "菜", Decimal(p), "f", "m", "山东", "c", day, None) for i, (p, day) in enumerate([("2", old), ("5", new), ("5", new)])]
    r = series.next_week_price_forecast(spark.createDataFrame(rows, QUOTE_SCHEMA)).collect()[0]
    assert r.forecast_mean_price == pytest.approx((0.5 * 2 + 2 * 5) / 2.5)
    assert (r.last_quote_date, r.forecast_start, r.last_mean) == (new, dt.date(2026, 3, 30), 5)


def _clip(values, c=3.0):
    kept, rounds = list(values), 0
    while True:
        m = sum(kept) / len(kept)
        s = (sum((x - m) ** 2 for x in kept) / len(kept)) ** 0.5
        nxt = [x for x in kept if abs(x - m) <= c * s]
        if len(nxt) == len(kept):
            return kept, rounds
        kept, rounds = nxt, rounds + 1


def test_sigma_clipping_matches_plain_python_on_tables(spark, tables):
    by_product = {}
    for r in jobs.valid_quotes(spark, tables).where("price IS NOT NULL").select("product", "price").collect():
        by_product.setdefault(r.product, []).append(float(r.price))
    got = {r.product: r for r in jobs.sigma_clipped_mean_price(spark, tables).collect()}
    assert set(got) == set(by_product)
    for product, values in by_product.items():
        kept, rounds = _clip(values)
        r = got[product]
        assert (r.kept_count, r.removed_count, r.rounds) == (len(kept), len(values) - len(kept), rounds), product
        assert r.clipped_mean == pytest.approx(sum(kept) / len(kept), rel=1e-9)


def test_forecast_matches_plain_python(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    quotes = jobs.valid_quotes(spark, tables).where("price IS NOT NULL AND quote_date IS NOT NULL").collect()
    feed_end = max(q.quote_date for q in quotes if q.quote_date <= q.landed_at.date())
    sums = {}
    for q in quotes:
        if q.quote_date <= feed_end:
            weight = 0.5 ** ((feed_end - q.quote_date).days / 28)
            total, prices = sums.get((q.province, q.product), (0.0, 0.0))
            sums[q.province, q.product] = total + weight, prices + weight * float(q.price)
    rows = jobs.next_week_price_forecast(spark, tables).collect()
    assert {r.forecast_start for r in rows} == {feed_end + dt.timedelta(days=1)}
    assert {(r.province, r.product): r.forecast_mean_price for r in rows} == pytest.approx({k: p / w for k, (w, p) in sums.items()})


def test_forecast_beats_the_last_known_price(spark, data_dir):
    past = jobs.forecast_backtest(spark, os.path.join(data_dir, "sf0.01"))
    forecast, last = past.selectExpr("sum(abs(forecast - actual_mean))", "sum(abs(last_mean - actual_mean))").first()
    assert forecast < 0.9 * last


def test_anomaly_model_scores_every_priced_quote(spark, tables):
    scored = jobs.price_anomaly_model(spark, tables)
    priced = jobs.valid_quotes(spark, tables).where("price IS NOT NULL")
    assert scored.count() == priced.count()
    assert scored.where("price <= 0 AND NOT is_anomaly OR price > 0 AND score IS NULL AND expected_price IS NOT NULL").count() == 0


def test_anomaly_model_catches_unit_errors_on_tables(spark, tables):
    from pyspark.sql import functions as F

    scored = jobs.price_anomaly_model(spark, tables)
    medians = jobs.median_price_per_product(spark, tables).select("product", "median_price")
    ratio = F.col("price") / F.col("median_price")
    far = scored.join(medians, "product").where((ratio >= 8) | (ratio <= 0.125))
    total, flagged = scored.count(), scored.where("is_anomaly").count()
    far_total, far_flagged = far.count(), far.where("is_anomaly").count()
    assert far_total > 0 and far_flagged >= 0.95 * far_total
    assert flagged <= 0.03 * total


def test_sigma_clipping_keeps_equal_prices(spark):
    rows = [("p", Decimal(price)) for price in ("0.09", "0.83") for _ in range(3)]
    quotes = spark.createDataFrame([(f"{p}{price}", price) for p, price in rows], "product string, price decimal(18,4)")
    found = {r.product: r.kept_count for r in prices.sigma_clipped_mean_price(quotes).collect()}
    assert found == {"p0.09": 3, "p0.83": 3}
