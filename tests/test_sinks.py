"""Result sinks: JDBC append, snapshot tables with merge by key, partitioned export, text reports."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from quotelens import jobs
from quotelens.sinks import tables
from quotelens.sources.quotes import QUOTE_SCHEMA


def _table() -> str:
    return "T_" + uuid.uuid4().hex[:12].upper()


def test_upsert_replaces_by_key_and_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "counts")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "province string, market_count long")
    second = spark.createDataFrame([("b", 5), ("c", 7)], "province string, market_count long")
    tables.upsert(spark, first, path, ["province"])
    tables.upsert(spark, second, path, ["province"])
    once = sorted(tuple(r) for r in tables.read_latest(spark, path, first.schema).collect())
    tables.upsert(spark, second, path, ["province"])
    twice = sorted(tuple(r) for r in tables.read_latest(spark, path, first.schema).collect())
    assert once == twice == [("a", 1), ("b", 5), ("c", 7)]


def test_latest_snapshot_of_a_missing_table_is_none(spark, scratch):
    assert tables.latest_snapshot(spark, os.path.join(scratch, "nothing")) is None


def test_partitioned_export_round_trips_odd_province_names(spark, scratch):
    # Province values made up for the test: separators, percent signs, spaces, equals signs.
    names = ["山东", "a/b", "50%", "x=y", "with space", "河南省"]
    rows = [(i, "p", None, "f", "m", n, "c", None, None) for i, n in enumerate(names)]
    quotes = spark.createDataFrame(rows, QUOTE_SCHEMA)
    path = os.path.join(scratch, "export")
    tables.write_snapshot(quotes, path, partition_by=["province"])
    back = tables.read_latest(spark, path, QUOTE_SCHEMA).select(*QUOTE_SCHEMA.fieldNames())
    assert sorted(back.collect()) == sorted(quotes.collect())
    pruned = back.where(F.col("province") == "山东")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(province" in plan
    assert pruned.count() == 1


def test_register_merge_keeps_the_latest_revision(spark, scratch):
    import datetime as dt

    schema = "market_code long, revision_id long, market string, revised_at timestamp_ntz"
    newer = spark.createDataFrame([(1, 20, "新名", dt.datetime(2026, 5, 1)), (2, 21, "乙", dt.datetime(2026, 5, 2))], schema)
    older = spark.createDataFrame([(1, 10, "旧名", dt.datetime(2026, 1, 1)), (3, 11, "丙", dt.datetime(2026, 1, 3))], schema)
    path = os.path.join(scratch, "register")
    tables.upsert_latest(spark, newer, path, ["market_code"], ["revised_at", "revision_id"])
    tables.upsert_latest(spark, older, path, ["market_code"], ["revised_at", "revision_id"])
    tables.upsert_latest(spark, older, path, ["market_code"], ["revised_at", "revision_id"])
    got = sorted((r.market_code, r.revision_id, r.market) for r in tables.read_latest(spark, path, newer.schema).collect())
    assert got == [(1, 20, "新名"), (2, 21, "乙"), (3, 11, "丙")]


def test_cleaning_job_partitions_lines_into_quotes_and_quarantine(spark, scratch):
    from conftest import lines_df

    from quotelens.sources.quotes import write_cleaned

    # Made-up feed lines: two good, one short, one blank.
    lines = lines_df(spark, ["a 1 2026-03-14 m s c", "b x 2026-03-14 m s c", "short line", "  "])
    q, bad = os.path.join(scratch, "quotes"), os.path.join(scratch, "quarantine")
    write_cleaned(lines, q, bad)
    quotes = tables.read_latest(spark, q, QUOTE_SCHEMA)
    rejects = spark.read.parquet(os.path.join(bad, f"snapshot={tables.latest_snapshot(spark, bad)}"))
    assert sorted(r.line_id for r in quotes.collect()) == [1, 2]
    assert sorted((r.line_id, r.reason) for r in rejects.collect()) == [(3, "too_few_fields"), (4, "empty")]


def test_partitioned_export_survives_values_too_long_for_a_directory(spark, scratch):
    # A made-up junk province value far longer than a directory name allows.
    names = ["山东", "长" * 400]
    rows = [(i, "p", None, "f", "m", n, "c", None, None) for i, n in enumerate(names)]
    quotes = spark.createDataFrame(rows, QUOTE_SCHEMA)
    path = os.path.join(scratch, "export_long")
    tables.write_partitioned_snapshot(quotes, path, "province")
    back = tables.read_partitioned_latest(spark, path, QUOTE_SCHEMA, "province")
    assert sorted(back.collect()) == sorted(quotes.collect())
    assert back.where(F.col("province") == "山东").count() == 1


def test_result_tables_are_appended(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    cleaned = os.path.join(scratch, "quotes")
    jobs.clean_feed(spark, folder, cleaned, os.path.join(scratch, "quarantine"))
    results = os.path.join(scratch, "results")
    options = {"top_markets_per_province": {"k": 1}}
    first, second = (
        {r.result_table: r.row_count for r in jobs.publish_result_tables(spark, folder, cleaned, results, options).collect()}
        for _ in range(2)
    )
    assert len(first) == 11
    assert second == {name: 2 * count for name, count in first.items()}
    assert first["top_markets_per_province"] == first["products_per_province"] == jobs.markets_per_province(spark, folder).count()
    assert first["product_listing_share"] == 1


def test_partitioned_export_prunes_and_keeps_any_province(spark, scratch):
    path = os.path.join(scratch, "by_province")
    schema = "line_id long, province string"
    rows = [(1, "山东"), (2, ":" * 100), (3, ""), (4, None), (5, tables.LONG_VALUE_PARTITION), (6, "a[b]\\c")]
    df = spark.createDataFrame(rows, schema)
    tables.write_partitioned_snapshot(df, path, "province")
    back = tables.read_partitioned_latest(spark, path, df.schema, "province")
    assert sorted(tuple(r) for r in back.collect()) == rows
    one = back.where("province = '山东'")
    assert [r.line_id for r in one.collect()] == [1]
    assert "(province#" in one._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_newest_snapshot_may_be_empty_but_not_unfinished(spark, scratch):
    path = os.path.join(scratch, "snapshots")
    df = spark.createDataFrame([(1, "山东")], "line_id long, province string")
    tables.write_partitioned_snapshot(df, path, "province")
    # Made up for the test: a write that stopped before it was complete.
    df.write.parquet(os.path.join(path, "snapshot=99990101T000000"))
    os.remove(os.path.join(path, "snapshot=99990101T000000", "_SUCCESS"))
    assert tables.read_partitioned_latest(spark, path, df.schema, "province").count() == 1
    tables.write_partitioned_snapshot(df.where("line_id > 1"), path, "province")
    assert tables.read_partitioned_latest(spark, path, df.schema, "province").count() == 0
