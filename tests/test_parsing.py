"""The six-field rule, price and date typing, and the tab dialect."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from conftest import lines_df

from quotelens.sources.quotes import (
    classify_lines,
    classify_tab_lines,
    parse_quotes,
    parse_quotes_tab,
    quarantine_bad_lines,
)

# Lines and the token counts expected under each dialect; every line is made up for the test.
EDGE_CASES = [
    ("a 1 d m p c", 6, 1),
    ("a\t1\td\tm\tp\tc\t", 6, 6),
    ("a\t1\td\tm\tp\t", 5, 5),
    (" a 1 d m p", 6, 1),
    (" a 1 d m p c", 7, 1),
    ("a\t\td\tm\tp\tc", 5, 6),
    ("a\t1\td\tm x\tp\tc", 7, 6),
    ("a\t1\td\tm x\tp\t", 6, 5),
    ("a　1 d m p c", 5, 1),
    ("", 0, 1),
    ("   \t ", 0, 2),
    ("a 1 d m p c\r", 6, 1),
    ("a\x0b1\x0cd m p c", 6, 1),
]


def test_whitespace_field_counts(spark):
    df = classify_lines(lines_df(spark, [t for t, _, _ in EDGE_CASES])).orderBy("line_id")
    got = [r.field_count for r in df.collect()]
    assert got == [c for _, c, _ in EDGE_CASES]


def test_tab_field_counts(spark):
    df = classify_tab_lines(lines_df(spark, [t for t, _, _ in EDGE_CASES])).orderBy("line_id")
    got = [r.field_count for r in df.collect()]
    assert got == [c for _, _, c in EDGE_CASES]


def test_leading_blank_gives_empty_product_and_shifted_fields(spark):
    row = parse_quotes(lines_df(spark, [" a 1 d m p"])).collect()[0]
    assert (row.product, row.field3, row.market, row.province, row.city) == ("", "1", "d", "m", "p")
    assert row.price is None  # the price token is "a"


def test_price_tokens(spark):
    tokens = {
        "2.80": Decimal("2.8000"),
        "3.405": Decimal("3.4050"),
        "3.40005": Decimal("3.4001"),
        "-0.00005": Decimal("-0.0001"),
        "1e3": Decimal("1000.0000"),
        "+4": Decimal("4.0000"),
        "abc": None,
        "1,5": None,
        "NaN": None,
        "Infinity": None,
        "2.8d": None,
        "0x1p3": None,
        "面议": None,
        "3.5元": None,
        "1e30": None,
    }
    texts = [f"p {tok} 2026-03-14 m s c" for tok in tokens]
    got = [r.price for r in parse_quotes(lines_df(spark, texts)).orderBy("line_id").collect()]
    assert got == list(tokens.values())


def test_quote_dates(spark):
    dates = {
        "2026-03-14": dt.date(2026, 3, 14),
        "2026/3/4": dt.date(2026, 3, 4),
        "2026/03/04": dt.date(2026, 3, 4),
        "20260314": dt.date(2026, 3, 14),
        "2026-02-30": None,
        "2026-3-14": None,
        "-": None,
        "20261301": None,
        "2024/2/29": dt.date(2024, 2, 29),
    }
    texts = [f"p 1 {d} m s c" for d in dates]
    got = [r.quote_date for r in parse_quotes(lines_df(spark, texts)).orderBy("line_id").collect()]
    assert got == list(dates.values())


def test_quarantine_and_quotes_partition_the_lines(spark):
    texts = [t for t, _, _ in EDGE_CASES] + ["x 9 2026-01-01 m s c"] * 3
    lines = lines_df(spark, texts)
    good = {r.line_id for r in parse_quotes(lines).collect()}
    bad = {r.line_id: r.field_count for r in quarantine_bad_lines(lines).collect()}
    assert good.isdisjoint(bad)
    assert good | set(bad) == set(range(1, len(texts) + 1))
    assert all(count != 6 for count in bad.values())


def test_tab_dialect_keeps_spaces_and_empty_fields(spark):
    texts = ["本地 黄瓜\t\t2026-03-14\t平阳 北郊市场\t山东\t平阳\r", "a\tb\t\t\tc\td\t\t\t"]
    rows = parse_quotes_tab(lines_df(spark, texts)).orderBy("line_id").collect()
    assert rows[0].product == "本地 黄瓜" and rows[0].price is None and rows[0].market == "平阳 北郊市场"
    assert rows[0].city == "平阳"
    assert rows[1].field3 == "" and rows[1].market == "" and rows[1].city == "d"


def test_distinct_lines_keep_the_first_copy(spark):
    from quotelens.sources.quotes import distinct_lines

    lines = lines_df(spark, ["a 1 d m p c", "b 2 d m p c", "a 1 d m p c", "a 1 d m p c "])
    got = sorted((r.line_id, r.value) for r in distinct_lines(lines).collect())
    assert got == [(1, "a 1 d m p c"), (2, "b 2 d m p c"), (4, "a 1 d m p c ")]


def test_a_price_followed_by_a_line_end_is_no_price(spark):
    from quotelens.functions.values import parse_price

    rows = spark.createDataFrame([("3.4",), ("3.4\n",), ("3.4\r",)], "token string").select(parse_price("token").alias("p")).collect()
    assert [r.p for r in rows] == [Decimal("3.4000"), None, None]
