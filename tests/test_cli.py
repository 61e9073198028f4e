"""The command-line runner: reports, snapshot output and JDBC append."""

from __future__ import annotations

import os

from conftest import lines_df

from quotelens.__main__ import job_names, main, parameters_of
from quotelens.sinks import tables


def make_tables(spark, folder):
    # A made-up feed of three lines.
    lines_df(spark, ["土豆 1 2026-03-14 M1 山东 济南", "白菜 2 2026-03-14 M2 山东 青岛", "土豆 3 2026-03-14 M3 山西 太原"]).write.parquet(
        os.path.join(folder, "quote_lines.parquet")
    )


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "markets_per_province" in names and "similar_markets_top5" in names


def test_report_and_snapshot_output(spark, scratch, capsys):
    make_tables(spark, scratch)
    out = os.path.join(scratch, "result")
    assert main(["markets_per_province", "--tables", scratch, "--report", "--out", out]) == 0
    printed = capsys.readouterr().out
    assert "山东省市场数量有2个" in printed and "山西省市场数量有1个" in printed
    back = tables.read_latest(spark, out, spark.createDataFrame([], "province string, market_count long").schema)
    assert sorted(tuple(r) for r in back.collect()) == [("山东", 2), ("山西", 1)]


def test_parameters_from_the_command_line(spark, scratch, capsys):
    assert parameters_of("top_provinces_by_variety", ["k=2"]) == {"k": 2}
    assert parameters_of("top_price_quotes", ["provinces=山东,山西"]) == {"provinces": ["山东", "山西"]}
    # Made-up text files: three quotes and a list of two provinces.
    quotes, provinces = os.path.join(scratch, "feed"), os.path.join(scratch, "provinces.txt")
    os.makedirs(quotes)
    with open(os.path.join(quotes, "a.txt"), "w") as out:
        out.write("土豆 1 2026-03-14 M1 山东 济南\n白菜 2 2026-03-14 M2 山东 青岛\n土豆 3 2026-03-14 M3 山西 太原\n")
    with open(provinces, "w") as out:
        out.write("山东\n青海\n")
    results = os.path.join(scratch, "results")
    settings = [f"province_file={provinces}", f"results={results}", "top_provinces_by_variety.k=1", "markets_selling_product.product=白菜"]
    assert main(["answers_from_text_files", "--tables", quotes, *(x for setting in settings for x in ("--set", setting))]) == 0
    assert "山东省市场数量有2个" in capsys.readouterr().out
    table = lambda name: [tuple(r) for r in spark.read.parquet(os.path.join(results, name)).collect()]
    assert table("top_provinces_by_variety") == [("山东",)]
    assert table("provinces_without_markets") == [("青海",)]
    assert table("markets_selling_product") == [("山东", "青岛", "M2", "白菜")]
