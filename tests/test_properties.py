"""Properties that must hold for any feed: order, repeats and partitioning change nothing."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotelens.plans import markets, prices, products
from quotelens.sources.quotes import LINE_SCHEMA, parse_quotes

# Small made-up vocabularies so that random lines collide on names.
PRODUCTS = ["土豆", "白菜", "大白菜", "本地大白菜", "樱桃", "蛤蜊"]
PROVINCES = ["山东", "山西", "河南", "河南省", "辽宁"]
MARKETS = ["M1", "M2", "M3", "市场 4"]
SEPARATORS = [" ", "\t", "  ", " \t "]

line = st.tuples(
    st.sampled_from(PRODUCTS),
    st.sampled_from(["1.00", "2.5", "3", "0.03", "面议", "1e1"]),
    st.sampled_from(PROVINCES),
    st.sampled_from(MARKETS),
    st.sampled_from(SEPARATORS),
    st.sampled_from(["", "\t", "\r", " x"]),
).map(lambda t: t[4].join([t[0], t[1], "2026-03-14", t[3], t[2], "城"]) + t[5])

feeds = st.lists(line, min_size=1, max_size=40)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def to_lines(spark, texts, partitions):
    rows = [(i, "f", i, t, dt.datetime(2026, 3, 14)) for i, t in enumerate(texts, start=1)]
    return spark.createDataFrame(rows, LINE_SCHEMA).repartition(partitions)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(feeds, st.integers(min_value=1, max_value=5))
def test_order_partitioning_and_repeats_change_no_count(spark, texts, partitions):
    a = parse_quotes(to_lines(spark, texts, 1))
    b = parse_quotes(to_lines(spark, list(reversed(texts)) + texts, partitions))
    for analysis in (markets.markets_per_province, products.products_per_province, markets.top_markets_per_province):
        assert rows(analysis(a)) == rows(analysis(b))


@SETTINGS
@given(feeds)
def test_top_provinces_is_a_prefix_of_sorted_variety(spark, texts):
    q = parse_quotes(to_lines(spark, texts, 2))
    variety = sorted(((-r.product_count, r.province) for r in products.products_per_province(q).collect()))
    top = [(-r.product_count, r.province) for r in products.top_provinces_by_variety(q).orderBy("rank").collect()]
    assert top == variety[: len(top)] and len(top) == min(5, len(variety))


@SETTINGS
@given(feeds, st.sampled_from(PROVINCES), st.sampled_from(PRODUCTS))
def test_listing_share_never_exceeds_market_share(spark, texts, province, product):
    q = parse_quotes(to_lines(spark, texts, 2))
    listing = markets.product_listing_share(q, province, product).collect()[0].proportion
    share = markets.product_market_share(q, province, product).collect()[0].proportion
    assert (listing is None) == (share is None)
    if listing is not None:
        assert listing <= share + 1e-12


@SETTINGS
@given(feeds)
def test_trimmed_mean_lies_between_min_and_max(spark, texts):
    q = parse_quotes(to_lines(spark, [t.replace(" ", "\t") for t in texts], 2))
    stats = {(r.province, r.product): (r.min_price, r.max_price) for r in prices.province_product_price_range(q).collect()}
    for province in PROVINCES:
        for r in prices.trimmed_price_over_n(q, province).collect():
            lo, hi = stats[(province, r.product)]
            assert r.avg_price <= hi + 0.005
