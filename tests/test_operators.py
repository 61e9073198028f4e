"""Operators and model jobs checked against brute-force Python versions on small made-up data."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from quotelens.operators.quantiles import exact_median
from quotelens.plans import anomaly, assortment, prices, products
from quotelens.sources.quotes import QUOTE_SCHEMA


def quotes_df(spark, rows):
    """rows: (product, price, province, market[, city]) tuples, made up for the test."""
    full = []
    for i, r in enumerate(rows, start=1):
        product, price, province, market = r[:4]
        city = r[4] if len(r) > 4 else "c"
        value = None if price is None else Decimal(str(price)).quantize(Decimal("0.0001"))
        full.append((i, product, value, "f", market, province, city, None, None))
    return spark.createDataFrame(full, QUOTE_SCHEMA)


def test_exact_median_with_a_hot_group_split_over_partitions(spark):
    rng = random.Random(5)
    rows = [("hot", rng.choice([1, 2, 2.5, 3, 7, 9.99, 10]), "p", "m") for _ in range(3000)]
    rows += [(f"p{i}", rng.randint(1, 50) / 4, "p", "m") for i in range(40) for _ in range(rng.randint(1, 6))]
    rows += [("nulls", None, "p", "m"), ("nulls", 3, "p", "m"), ("nulls", 4, "p", "m")]
    df = quotes_df(spark, rows)
    got = {r.product: (r.n, r.median) for r in exact_median(df, ["product"], "price").collect()}
    by = {}
    for product, price, *_ in rows:
        if price is not None:
            by.setdefault(product, []).append(Decimal(str(price)))
    assert set(got) == set(by)
    for product, values in by.items():
        assert got[product] == (len(values), float(statistics.median(values))), product


def test_mad_outliers_match_brute_force(spark):
    rng = random.Random(11)
    rows = [("a", round(rng.gauss(5, 0.2), 2), "p", f"m{i % 7}") for i in range(300)]
    rows += [("a", 50.0, "p", "m0"), ("a", 0.5, "p", "m1"), ("b", 2.0, "p", "m") , ("b", 2.0, "p", "m")]
    df = quotes_df(spark, rows)
    got = {r.line_id for r in prices.price_outliers_mad(df).collect()}
    expected = set()
    for product in {"a", "b"}:
        ids = [(i, Decimal(str(r[1]))) for i, r in enumerate(rows, start=1) if r[0] == product]
        med = statistics.median(v for _, v in ids)
        mad = statistics.median(abs(v - med) for _, v in ids)
        if mad > 0:
            expected |= {i for i, v in ids if abs(v - med) > 5 * mad}
    assert got == expected and len(expected) >= 2


def _clip(values, c=3.0):
    kept, rounds = list(values), 0
    while True:
        m = sum(kept) / len(kept)
        s = (sum((x - m) ** 2 for x in kept) / len(kept)) ** 0.5
        nxt = [x for x in kept if abs(x - m) <= c * s]
        if len(nxt) == len(kept):
            return kept, rounds
        kept, rounds = nxt, rounds + 1


def test_sigma_clipping_matches_plain_python(spark):
    rng = random.Random(3)
    rows = [("a", round(rng.gauss(10, 1), 2), "p", "m") for _ in range(200)] + [("a", 100.0, "p", "m"), ("a", 1000.0, "p", "m")]
    rows += [("b", 1.0, "p", "m"), ("b", 1.0, "p", "m")]
    df = quotes_df(spark, rows)
    got = {r.product: r for r in prices.sigma_clipped_mean_price(df).collect()}
    for product in ("a", "b"):
        values = [float(r[1]) for r in rows if r[0] == product]
        kept, rounds = _clip(values)
        row = got[product]
        assert (row.kept_count, row.removed_count, row.rounds) == (len(kept), len(values) - len(kept), rounds)
        assert row.clipped_mean == pytest.approx(sum(kept) / len(kept))


def test_components_match_union_find(spark):
    rng = random.Random(8)
    rows = []
    for m in range(30):
        for _ in range(rng.randint(1, 3)):
            rows.append((f"p{rng.randint(0, 40)}", 1, f"prov{m % 3}", f"m{m}"))
    got = {(r.province, r.market): (r.component, r.component_markets) for r in assortment.market_product_components(quotes_df(spark, rows)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for product, _, prov, market in rows:
        parent[find(("m", prov, market))] = find(("p", product))
    groups = {}
    for product, _, prov, market in rows:
        groups.setdefault(find(("p", product)), (set(), set()))
        groups[find(("p", product))][0].add(product)
        groups[find(("p", product))][1].add((prov, market))
    expected = {}
    for products_in, markets_in in groups.values():
        for mk in markets_in:
            expected[mk] = (min(products_in), len(markets_in))
    assert got == expected


def _brute_similar(rows, k=5):
    sets = {}
    for product, _, prov, market in rows:
        sets.setdefault((prov, market), set()).add(product)
    out = set()
    for a, sa in sets.items():
        cands = []
        for b, sb in sets.items():
            if a != b and sa & sb:
                inter = len(sa & sb)
                cands.append((-Fraction(inter, len(sa | sb)), -inter, b[0], b[1], inter))
        for rank, c in enumerate(sorted(cands)[:k], start=1):
            out.add((a[0], a[1], rank, c[2], c[3], c[4], float(-c[0])))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_similar_markets_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    rows = []
    for m in range(40):
        size = rng.choice([1, 2, 3, 8, 15])
        for p in rng.sample(range(30), size):
            rows.append((f"p{p:02d}", 1, f"prov{m % 4}", f"m{m}"))
        rows.append(("everywhere", 1, f"prov{m % 4}", f"m{m}"))
    got = {tuple(r) for r in assortment.similar_markets(quotes_df(spark, rows)).collect()}
    assert got == _brute_similar(rows)


@pytest.mark.parametrize("first", [Fraction(0), Fraction(1, 10), Fraction(1, 2), Fraction(1)])
def test_similar_markets_first_threshold_does_not_change_results(spark, first):
    rng = random.Random(4)
    rows = [(f"p{rng.randint(0, 12)}", 1, "prov", f"m{m}") for m in range(25) for _ in range(4)]
    rows += [("alone", 1, "prov", "hermit")]
    df = quotes_df(spark, rows)
    got = {tuple(r) for r in assortment.similar_markets(df, first_threshold=first).collect()}
    assert got == _brute_similar(rows)


def test_markets_with_the_same_products_are_not_paired_up_in_a_shuffle(spark):
    rows = [(f"p{p}", 1, f"prov{m % 7}", f"m{m:03d}") for m in range(600) for p in range(2 + m % 3)]
    found = assortment.similar_markets(quotes_df(spark, rows))
    assert {tuple(r) for r in found.collect()} == _brute_similar(rows)
    # Every task of the comparison passes on the best few, so no join meets the markets of a product.
    text = found._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInPandas" in text and "product#" not in text


def test_heavy_hitters_and_distinct_estimates_meet_their_bounds(spark):
    rng = random.Random(2)
    rows = [(f"p{min(int(rng.paretovariate(1.2)), 400)}", 1, f"prov{rng.randint(0, 5)}", f"m{rng.randint(0, 300)}") for _ in range(5000)]
    df = quotes_df(spark, rows)
    counts = {}
    for r in rows:
        counts[r[0]] = counts.get(r[0], 0) + 1
    got = {r.product: r.count_estimate for r in products.heavy_hitter_products(df).collect()}
    n = len(rows)
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(v - counts[p]) <= 0.1 * counts[p] for p, v in got.items())
    exact = {r.province: r.market_count_estimate for r in products.approx_markets_per_province(df).collect()}
    for prov in {r[2] for r in rows}:
        true = len({r[3] for r in rows if r[2] == prov})
        assert abs(exact[prov] - true) <= 0.05 * true


def test_distinct_estimates_hold_in_small_provinces(spark):
    ids = spark.range(5000 * 19)
    quotes = ids.select((F.col("id") % 5000).alias("province"), F.concat(F.lit("m"), "id").alias("market"))
    estimates = products.approx_markets_per_province(quotes)
    assert estimates.where("abs(market_count_estimate - 19) > 0.05 * 19").count() == 0


def test_exact_median_without_shuffle_reuse(spark):
    quotes = spark.range(1, 400_001).select(F.lit("菜").alias("product"), (F.col("id") / 100).cast("decimal(18,4)").alias("price"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        row = prices.median_price_per_product(quotes).collect()[0]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert row.median_price == 2000.005


def test_anomaly_model_flags_planted_unit_errors(spark):
    rng = random.Random(9)
    rows = [("菜", round(rng.uniform(2.0, 3.0), 2), "山东", f"m{i % 9}") for i in range(400)]
    planted = [("菜", 25.0, "山东", "m1"), ("菜", 0.25, "山东", "m2")]
    df = quotes_df(spark, rows + planted).withColumn("quote_date", F.lit("2026-03-14").cast("date"))
    flagged = {r.line_id for r in anomaly.price_anomaly_model(df).where("is_anomaly").collect()}
    assert flagged == {len(rows) + 1, len(rows) + 2}


def test_clusters_put_identical_assortments_together(spark):
    rows = [(p, 1, "prov", f"fruit{i}") for i in range(6) for p in ("apple", "pear", "peach")]
    rows += [(p, 1, "prov", f"fish{i}") for i in range(6) for p in ("carp", "eel", "clam")]
    got = {r.market: r.cluster for r in assortment.market_clusters_by_assortment(quotes_df(spark, rows), k=2).collect()}
    assert len({got[f"fruit{i}"] for i in range(6)}) == 1
    assert len({got[f"fish{i}"] for i in range(6)}) == 1
    assert got["fruit0"] != got["fish0"]
