"""Reading delivered text files: quote feeds and the province list."""

from __future__ import annotations

import os

from quotelens.sources.provinces import read_province_file, read_province_list
from quotelens.sources.quotes import parse_quotes, read_text_feed


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_text_feed_with_crlf_and_bom_parses_like_the_line_table(spark, scratch):
    # Made-up feed files: CRLF line ends, a byte-order mark, a short line and a blank line.
    write(os.path.join(scratch, "feed", "day1.txt"), "﻿土豆 1.20 2026-03-14 M1 山东 济南\r\nshort line\r\n\r\n")
    write(os.path.join(scratch, "feed", "day2.txt"), "白菜\t0.80\t2026/3/15\tM2\t山西\t太原\n")
    lines = read_text_feed(spark, os.path.join(scratch, "feed", "*.txt"))
    assert lines.count() == 4
    quotes = sorted((r.product, float(r.price), r.province, str(r.quote_date)) for r in parse_quotes(lines).collect())
    assert ("白菜", 0.8, "山西", "2026-03-15") in quotes
    assert len(quotes) == 2
    assert {r.feed_file.rsplit("/", 1)[-1] for r in lines.collect()} == {"day1.txt", "day2.txt"}


def test_province_file_keeps_first_tokens_and_line_numbers(spark, scratch):
    # A made-up province list with an indented line, a blank line, a repeat and a second token.
    path = os.path.join(scratch, "provinces", "all.txt")
    write(path, "山东\n 江西\n\n广西 壮族自治区\n山东\n宁夏\r\n")
    entries = sorted(tuple(r) for r in read_province_list(read_province_file(spark, path)).collect())
    assert entries == [(1, "山东"), (4, "广西"), (5, "山东"), (6, "宁夏")]
