"""A small hand-made feed with the expected answer of the core analyses.

The 27 lines are invented for the test; the last two are malformed (five
and seven fields).
"""

from __future__ import annotations

import pytest
from conftest import lines_df

from quotelens.plans import feed, markets, prices, products
from quotelens.sources.quotes import parse_quotes

GOLDEN = """\
土豆 1.00 x SD1 山东 济南
土豆 1.10 x SD1 山东 济南
土豆 1.20 x SD2 山东 青岛
蛤蜊 8.00 x SD2 山东 青岛
樱桃 30.00 x SD2 山东 青岛
香菜 2.50 x SD3 山东 青岛
生姜 6.00 x SD4 山东 威海
土豆 1.00 x SX1 山西 太原
土豆 2.00 x SX2 山西 大同
土豆 2.00 x SX2 山西 大同
土豆 3.00 x SX3 山西 太原
土豆 9.00 x SX4 山西 太原
香菜 0.03 x SX1 山西 太原
香菜 0.42 x SX2 山西 大同
玉米 2.80 x SX1 山西 太原
面粉 4.00 x SX1 山西 太原
樱桃 50.00 x LN1 辽宁 大连
樱桃 50.00 x LN2 辽宁 沈阳
樱桃 45.00 x LN1 辽宁 大连
土豆 1.50 x LN1 辽宁 大连
香菜 3.00 x LN1 辽宁 大连
玉米 2.00 x JL1 吉林 长春
粳米 5.00 x JL1 吉林 长春
粳米 4.50 x HL1 黑龙江 哈尔滨
面粉 3.50 x QH1 青海 西宁
土豆 1.00 x BJ1 北京
土豆 1.00 x BJ 2 北京 北京""".splitlines()

LISTED = ["山东", "山西", "辽宁", "吉林", "黑龙江", "青海", "北京", "海南", "海南"]


@pytest.fixture(scope="module")
def quotes(spark):
    return parse_quotes(lines_df(spark, GOLDEN)).cache()


@pytest.fixture(scope="module")
def entries(spark):
    return spark.createDataFrame([(i, p) for i, p in enumerate(LISTED, 1)], "line_no int, province string")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_markets_per_province(quotes):
    got = rows(markets.markets_per_province(quotes), "province", "market_count")
    assert got == sorted([("山东", 4), ("山西", 4), ("辽宁", 2), ("吉林", 1), ("黑龙江", 1), ("青海", 1)])


def test_provinces_without_markets_keeps_repeats(quotes, entries):
    got = rows(feed.provinces_without_markets(quotes, entries), "province")
    assert got == [("北京",), ("海南",), ("海南",)]


def test_top_markets_per_province(quotes):
    got = rows(markets.top_markets_per_province(quotes), "province", "market", "product_count", "rank")
    assert got == sorted(
        [
            ("山东", "SD2", 3, 1), ("山东", "SD1", 1, 2), ("山东", "SD3", 1, 3),
            ("山西", "SX1", 4, 1), ("山西", "SX2", 2, 2), ("山西", "SX3", 1, 3),
            ("辽宁", "LN1", 3, 1), ("辽宁", "LN2", 1, 2),
            ("吉林", "JL1", 2, 1), ("黑龙江", "HL1", 1, 1), ("青海", "QH1", 1, 1),
        ]
    )


def test_top_markets_with_ties_keeps_the_cut(quotes):
    got = rows(markets.top_markets_per_province_with_ties(quotes, k=2), "province", "market", "rank")
    shandong = [r for r in got if r[0] == "山东"]
    assert shandong == [("山东", "SD1", 2), ("山东", "SD2", 1), ("山东", "SD3", 2), ("山东", "SD4", 2)]


def test_markets_selling_product_by_province(quotes):
    got = rows(markets.markets_selling_product_by_province(quotes), "province", "market_count")
    assert got == [("山东", 2), ("山西", 4)]


def test_products_per_province(quotes):
    got = rows(products.products_per_province(quotes), "province", "product_count")
    assert got == sorted([("山东", 5), ("山西", 4), ("辽宁", 3), ("吉林", 2), ("黑龙江", 1), ("青海", 1)])


def test_markets_selling_product(quotes):
    got = rows(markets.markets_selling_product(quotes), "province", "city", "market", "product")
    assert got == sorted([("山东", "青岛", "SD2", "樱桃"), ("辽宁", "大连", "LN1", "樱桃"), ("辽宁", "沈阳", "LN2", "樱桃")])


def test_listing_share_counts_pairs(quotes):
    r = markets.product_listing_share(quotes).collect()[0]
    assert (r.listing_count, r.market_count) == (6, 1)
    assert r.proportion == pytest.approx(1 / 6)


def test_market_share_counts_markets(quotes):
    r = markets.product_market_share(quotes).collect()[0]
    assert (r.total_markets, r.market_count, r.proportion) == (4, 1, 0.25)


def test_shares_for_a_province_without_quotes(quotes):
    a = markets.product_listing_share(quotes, province="海南").collect()[0]
    b = markets.product_market_share(quotes, province="海南").collect()[0]
    assert (a.listing_count, a.market_count, a.proportion) == (0, 0, None)
    assert (b.total_markets, b.market_count, b.proportion) == (0, 0, None)


def test_trimmed_price_over_n(quotes):
    got = rows(prices.trimmed_price_over_n(quotes), "product", "avg_price")
    assert got == sorted([("土豆", 1.40), ("香菜", 0.23), ("玉米", 2.80), ("面粉", 4.00)])



def test_trimmed_mean_price_on_tab_feed(spark):
    tab = [line.replace(" ", "\t") for line in GOLDEN]
    got = rows(prices.trimmed_mean_price(lines_df(spark, tab)), "province", "product", "avg_price")
    assert got == sorted([("山西", "土豆", 2.50), ("山西", "香菜", 0.225), ("山西", "玉米", 2.80), ("山西", "面粉", 4.00)])


def test_common_products_of_top_provinces(quotes):
    got = rows(products.common_products_of_top_provinces(quotes), "product")
    assert got == [("土豆",), ("香菜",)]


def test_common_products_with_too_few_provinces(quotes):
    assert products.common_products_of_top_provinces(quotes, k=7).count() == 0


def test_top_provinces_by_variety_breaks_ties_by_name(quotes):
    got = [(r.province, r.product_count, r.rank) for r in products.top_provinces_by_variety(quotes).orderBy("rank").collect()]
    assert got == [("山东", 5, 1), ("山西", 4, 2), ("辽宁", 3, 3), ("吉林", 2, 4), ("青海", 1, 5)]


def test_top_price_quotes_collapses_equal_triples(quotes):
    got = [(r.province, r.product, r.price) for r in prices.top_price_quotes(quotes).collect()]
    assert sorted(got, key=lambda r: (-r[2], r[0], r[1])) == [
        ("辽宁", "樱桃", 50.0), ("辽宁", "樱桃", 45.0), ("吉林", "粳米", 5.0), ("黑龙江", "粳米", 4.5),
        ("辽宁", "香菜", 3.0), ("吉林", "玉米", 2.0), ("辽宁", "土豆", 1.5),
    ]


def test_top_products_by_max_price(quotes):
    got = [(r.product, r.max_price, r.rank) for r in prices.top_products_by_max_price(quotes).orderBy("rank").collect()]
    assert got == [("樱桃", 50.0, 1), ("粳米", 5.0, 2), ("香菜", 3.0, 3), ("玉米", 2.0, 4), ("土豆", 1.5, 5)]


def test_price_lists_keep_repeats_sorted(quotes):
    got = {r.product: [float(p) for p in r.prices] for r in prices.price_lists(quotes).collect()}
    assert got["土豆"] == [1.0, 2.0, 2.0, 3.0, 9.0]
    assert got["香菜"] == [0.03, 0.42]


def test_report_lines(quotes):
    got = sorted(r.line for r in markets.market_count_report_lines(quotes).collect())
    assert "山东省市场数量有4个" in got and len(got) == 6


def test_report_lines_with_a_format_spec(spark):
    df = spark.createDataFrame([("土豆", 2.345), ("香菜", 0.225)], "product string, avg_price double")
    got = sorted(r.line for r in markets.report_lines(df, "{product}均价{avg_price:.2f}元").collect())
    assert got == ["土豆均价2.35元", "香菜均价0.23元"]
