"""Text import, repaired lines, the two feeds compared, and jobs over the cleaned table. All lines are made up."""

from __future__ import annotations

import os

from conftest import lines_df

from quotelens import jobs
from quotelens.operators.graph import bipartite_components
from quotelens.plans.repair import repair_rejected_lines
from quotelens.sources.text_files import import_text_files


def test_text_files_keep_their_relative_path_and_rejects(spark, scratch):
    folder = os.path.join(scratch, "in put")
    os.makedirs(os.path.join(folder, "a b", "深"))
    with open(os.path.join(folder, "a b", "深", "x+1%20.txt"), "wb") as file:
        file.write("﻿土豆 1.2 2026-03-01 M1 山东 济南\r\n白菜 2 2026-03-01 M1 山东 济南\rbad line\n".encode())
    with open(os.path.join(folder, "y.txt"), "wb") as file:
        file.write("葱 x 2026/3/1 M2 山西 太原".encode())
    quotes, rejects = os.path.join(scratch, "quotes"), os.path.join(scratch, "rejects")
    rows = sorted((r.feed_file, r.product) for r in import_text_files(spark, folder, quotes, rejects).collect())
    assert rows == [("a b/深/x+1%20.txt", "土豆"), ("a b/深/x+1%20.txt", "白菜"), ("y.txt", "葱")]
    rejected = spark.read.parquet(rejects).select("feed_file", "value", "reason").collect()
    assert [tuple(r) for r in rejected] == [("a b/深/x+1%20.txt", "bad line", "too_few_fields")]
    # The imported table serves the other jobs.
    assert {tuple(r) for r in jobs.markets_per_province(spark, scratch).collect()} == {("山东", 1), ("山西", 1)}


def test_many_small_deliveries_become_few_files(spark, scratch):
    folder = os.path.join(scratch, "deliveries")
    os.makedirs(folder)
    for n in range(300):
        with open(os.path.join(folder, f"{n}.txt"), "w", encoding="utf-8") as file:
            file.write(f"土豆 {n} 2026-03-01 M1 山东 济南\nbad line {n}\n")
    tables = [os.path.join(scratch, name) for name in ("few_quotes", "few_rejects")]
    imported = import_text_files(spark, folder, *tables)
    assert {(r.feed_file, int(r.price)) for r in imported.collect()} == {(f"{n}.txt", n) for n in range(300)}
    rejected = spark.read.parquet(tables[1])
    assert {(r.feed_file, r.value) for r in rejected.collect()} == {(f"{n}.txt", f"bad line {n}") for n in range(300)}
    assert len(imported.inputFiles()) <= 2 and len(rejected.inputFiles()) <= 2


def test_a_task_reads_hundreds_of_small_deliveries(spark, scratch):
    folder = os.path.join(scratch, "small")
    os.makedirs(folder)
    for n in range(2000):
        with open(os.path.join(folder, f"{n}.txt"), "w", encoding="utf-8") as file:
            file.write(f"土豆 {n} 2026-03-01 M1 山东 济南\n")
    setting = "spark.sql.files.openCostInBytes"
    usual = spark.conf.get(setting)
    spark.sparkContext.setJobGroup(scratch, "import of small files")
    try:
        imported = import_text_files(spark, folder, os.path.join(scratch, "quotes"), os.path.join(scratch, "rejects"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) <= max(12, 2 * spark.sparkContext.defaultParallelism)
    assert spark.conf.get(setting) == usual
    assert {int(r.price) for r in imported.collect()} == set(range(2000))


def test_only_plain_faults_are_repaired(spark):
    lines = lines_df(spark, [
        "土豆　1.2 2026-03-01 M1 山东 济南",
        "土豆 1.2 2026-03-01 东 市场 山东 济南",
        "土豆 bad 2026-03-01 M1 北京",
        "土豆 1.2 2026-03-01 M1 山东",
        "土豆 1.2 2026-03-01 M1 济南",
        "土豆 1.2 2026-03-01 M1 山东 济南",
        "",
    ])
    entries = spark.createDataFrame([(1, "山东"), (2, "北京"), (3, "山东")], "line_no int, province string")
    rows = {r.line_id: (r.repair, r.market, r.city, r.price and float(r.price)) for r in repair_rejected_lines(lines, entries).collect()}
    assert rows == {
        1: ("separators", "M1", "济南", 1.2),
        2: ("market_space", "东市场", "济南", 1.2),
        3: ("missing_city", "M1", "北京", None),
        4: ("missing_city", "M1", None, 1.2),
    }


def test_a_long_chain_of_markets_is_one_component(spark):
    chain = spark.range(3000).selectExpr("id AS market", "explode(array(sha1(string(id)), sha1(string(id + 1)))) AS product")
    labels = bipartite_components(chain, ["market"], "product").collect()
    assert len(labels) == 3000 and len({r.component for r in labels}) == 1
