"""Movements, choices and corrections without SQL, against plain Python on made-up quotes."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from conftest import lines_df

from quotelens import jobs
from quotelens.plans import choices, corrections, movements, prices, products, summaries
from quotelens.sinks import tables as table_sink
from quotelens.sources.quotes import QUOTE_SCHEMA

DAY = dt.date(2026, 3, 2)


def quotes_of(spark, rows):
    """Quotes from (product, price, market, province, days after DAY)."""
    return spark.createDataFrame(
        [(i, product, None if price is None else Decimal(str(price)), "f", market, province, "c", DAY + dt.timedelta(days=day), None) for i, (product, price, market, province, day) in enumerate(rows)],
        QUOTE_SCHEMA,
    )


@pytest.fixture(scope="module")
def mixed(spark):
    pick = random.Random(2)
    names = [f"p{k}" for k in range(30)]
    rows = [(pick.choices(names, range(1, 31))[0], pick.randint(1, 400) / 100, f"m{pick.randrange(9)}", f"s{pick.randrange(3)}", pick.randrange(12)) for _ in range(900)]
    return rows, quotes_of(spark, rows)


def test_change_points_match_all_divisions():
    pick = random.Random(1)
    for _ in range(200):
        series = [pick.choice((1.0, 1.1, 2.0, 2.5, 4.0, 20.0)) for _ in range(pick.randint(1, 9))]
        ways = []
        for n in range(len(series)):
            for cuts in combinations(range(1, len(series)), n):
                parts = [series[a:b] for a, b in zip((0, *cuts), (*cuts, len(series)))]
                cost = sum(abs(math.log(p / statistics.median(part))) for part in parts for p in part) + 0.5 * n
                ways.append((round(cost, 9), n, cuts))
        assert movements.change_points(series, 0.5) == [*min(ways)[2]]


def test_a_lasting_jump_is_found_and_an_odd_day_is_not(spark):
    levels = [2.0] * 20 + [6.0] * 20
    levels[7] = 20.0
    rows = [("菜", price, "m", "山东", day) for day, price in enumerate(levels)] + [("瓜", 3, "m", "山东", 1)]
    found = movements.price_change_points(quotes_of(spark, rows)).collect()
    assert [tuple(r) for r in found] == [("山东", "菜", DAY + dt.timedelta(days=20), 2.0, 6.0)]


@pytest.mark.parametrize("per_pass", [1, 3, 64])
def test_shopping_list_matches_plain_greedy_choice(mixed, per_pass):
    rows, quotes = mixed
    for wanted in (None, ["p29", "p3", "p3", "nowhere", "p0"]):
        offers = {}
        for product, _, market, province, _ in rows:
            if wanted is None or product in wanted:
                offers.setdefault((province, market), set()).add(product)
        expected, missing = [], set().union(*offers.values())
        while missing:
            place = min(offers, key=lambda x: (-len(offers[x] & missing), x))
            expected.append((len(expected) + 1, *place, sorted(offers[place] & missing)))
            missing -= offers[place]
        found = choices.markets_for_shopping_list(quotes, wanted, per_pass).collect()
        assert [tuple(r) for r in found] == expected


def test_products_together_match_counting_all_sets(mixed):
    rows, quotes = mixed
    baskets = {}
    for product, _, market, province, day in rows:
        baskets.setdefault((province, market, day), set()).add(product)
    counts = Counter(s for basket in baskets.values() for n in range(2, len(basket) + 1) for s in combinations(sorted(basket), n))
    for share in (0.0, 0.02):
        found = {tuple(r.products): (r.basket_count, r.share) for r in choices.products_quoted_together(quotes, share).collect()}
        assert found == {s: (n, n / len(baskets)) for s, n in counts.items() if n >= max(2, share * len(baskets))}


def edits(a, b):
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_misspelt_names_match_comparing_all_pairs(spark, max_edits):
    pick = random.Random(3)
    name = lambda: "".join(pick.choices("东西南北市场a", k=pick.randint(1, 7)))
    quoted = [(pick.choice("xy"), name()) for _ in range(80)] + [("x", "场" * 3000)]
    known = [(pick.choice("xyz"), name()) for _ in range(80)]
    quotes = quotes_of(spark, [("p", 1, market, province, 0) for province, market in quoted])
    directory = spark.createDataFrame([(province, f"{market} ") for province, market in known], "province string, market string")
    expected = {(p, m, r, edits(m, r), quoted.count((p, m))) for p, m in quoted if (p, m) not in known for q, r in known if p == q and edits(m, r) <= max_edits}
    assert expected
    found = [tuple(r) for r in corrections.misspelt_market_names(quotes, directory, max_edits).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_range_figures_stay_within_their_bounds(spark, mixed):
    rows, quotes = mixed
    stored = summaries.daily_summaries(quotes)
    for first, last in ((None, None), (3, 7)):
        chosen = [r for r in rows if first is None or first <= r[4] <= last]
        limits = [None if d is None else DAY + dt.timedelta(days=d) for d in (first, last)]
        found = {r["product"]: r for r in summaries.range_figures(stored, *limits).collect()}
        assert found.keys() == {r[0] for r in chosen}
        for product, figures in found.items():
            own = sorted(r[1] for r in chosen if r[0] == product)
            exact = len({r[2:4] for r in chosen if r[0] == product})
            assert figures.priced_count == len(own) and abs(figures.market_count_estimate - exact) <= 0.05 * exact
            n, middle = len(own), math.ceil(len(own) / 2)
            assert any(abs(k - middle) <= 0.01 * n for k, price in enumerate(own, 1) if price == figures.approx_median)


def test_close_means_of_many_quotes_are_told_apart(spark):
    # 400,000 quotes a province: the means differ by one ten-thousandth of a yuan over 400,000 quotes.
    quotes = spark.range(800_000).selectExpr(
        "id AS line_id", "'菜' AS product", "CAST(IF(id = 0, 3.0001, 3) AS DECIMAL(18,4)) AS price", "IF(id % 2 = 0, 'a', 'b') AS province", "'m' AS market"
    )
    assert prices.cheapest_province_per_product(quotes).first().province == "b"
    ranks = {r.province: r.price_rank for r in prices.product_price_rank_in_province(quotes.withColumnRenamed("province", "x").selectExpr("*", "'s' AS province").drop("product").withColumnRenamed("x", "product")).selectExpr("product AS province", "price_rank").collect()}
    assert ranks == {"a": 1, "b": 2}


def test_close_prices_survive_clipping_and_empty_names_count(spark):
    quotes = quotes_of(spark, [("菜", p, "m", "s", 0) for p in ("1.0001", "1.0001", "1.0001", "1.0003", "1.0003", "1.0003")] + [("", 1, "m", "t", 0)])
    found = {r["product"]: (r.kept_count, r.removed_count, r.rounds) for r in prices.sigma_clipped_mean_price(quotes).collect()}
    assert found == {"菜": (6, 0, 0), "": (1, 0, 0)}
    assert {r.province: r.product_count_estimate for r in products.approx_products_per_province(quotes).collect()} == {"s": 1, "t": 1}


def test_new_lines_count_after_a_cleaning_run(spark, scratch):
    # A made-up feed of one line, cleaned, then a second delivery.
    feed = os.path.join(scratch, "quote_lines.parquet")
    lines_df(spark, ["土豆 1 2026-03-14 M1 山东 济南"]).write.parquet(feed)
    cleaned = os.path.join(scratch, "quotes")
    jobs.clean_feed(spark, scratch, cleaned, os.path.join(scratch, "quarantine"))
    lines_df(spark, ["白菜 2 2026-03-14 M2 山东 青岛"]).write.mode("append").parquet(feed)
    assert jobs.valid_quotes(spark, scratch).count() == 2
    spark.conf.set(jobs.CLEANED_QUOTES_SETTING, cleaned)
    try:
        assert jobs.valid_quotes(spark, scratch).count() == 1
    finally:
        spark.conf.unset(jobs.CLEANED_QUOTES_SETTING)


def test_answers_are_appended_and_printed(spark, scratch, capsys):
    # A made-up feed of three lines.
    lines_df(spark, ["土豆 1 2026-03-14 M1 山东 济南", "白菜 2 2026-03-14 M2 山东 青岛", "土豆 3 2026-03-14 M3 山西 太原"]).write.parquet(os.path.join(scratch, "quote_lines.parquet"))
    table = os.path.join(scratch, "top")
    for _ in range(2):
        answer = jobs.top_provinces_by_variety(spark, scratch, table=table)
    assert [tuple(r) for r in answer.collect()] == [("山东", 2, 1), ("山西", 1, 2)]
    assert sorted(r.province for r in spark.read.parquet(table).collect()) == ["山东", "山东", "山西", "山西"]
    jobs.markets_per_province(spark, scratch)
    assert "山东省市场数量有2个" in capsys.readouterr().out
    written = os.path.join(scratch, "rejected")
    assert jobs.quarantine_bad_lines(spark, scratch, written).count() == 0 and table_sink.latest_snapshot(spark, written)


def test_changes_of_two_provinces_are_not_joined_in_a_shuffle(spark, mixed):
    text = movements.province_price_leads(mixed[1], max_lag=3, min_pairs=5)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInPandas" in text and "Window" not in text


def test_only_the_shortlists_of_markets_meet_in_one_task(spark, mixed):
    text = choices.unbeaten_markets(mixed[1])._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce" not in text and "REPARTITION_BY_NUM" in text
