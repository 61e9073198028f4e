"""Physical plans: one tokenisation per line, pruned scans, partial aggregates, bounded top-k, no Python."""

from __future__ import annotations

import os

import pytest

from quotelens import jobs
from quotelens.plans import corrections, prices
from quotelens.sources import quotes

BATCH_JOBS = [
    "parse_quotes", "markets_per_province", "product_share_all_provinces", "top_markets_per_province",
    "top_provinces_by_variety", "common_products_of_top_provinces", "median_price_per_product",
    "price_outliers_mad", "cheapest_province_per_product", "rolling_7day_mean_price", "province_summary",
    "quote_count_rollup", "trimmed_mean_price", "registered_vs_quoted_markets", "province_list_audit",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def analysis(spark, tables, name):
    """The job's query before its answer is written, which is what Spark runs; other jobs as they are."""
    if name in jobs.RESULT_COLUMNS:
        return jobs.standard_answers(jobs.valid_quotes(spark, tables), jobs.province_entries(spark, tables))[name]
    if name == "trimmed_mean_price":
        return prices.trimmed_mean_price(jobs.tab_quote_lines(spark, tables))
    if name == "correct_unit_errors":
        return corrections.correct_unit_errors(jobs.valid_quotes(spark, tables))
    if name == "parse_quotes":
        return quotes.parse_quotes(jobs.quote_lines(spark, tables))
    return getattr(jobs, name)(spark, tables)


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_jobs(spark, tables, name):
    text = plan(analysis(spark, tables, name))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_each_line_is_split_once(spark, tables):
    df = jobs.product_price_stats(spark, tables)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("split(") == 1


def test_scan_reads_only_needed_columns(spark, tables):
    text = plan(analysis(spark, tables, "markets_per_province"))
    assert "ReadSchema: struct<value:string>" in text


def test_distinct_counts_aggregate_partially(spark, tables):
    text = plan(analysis(spark, tables, "markets_per_province"))
    assert "partial_count" in text


def test_global_top_k_is_take_ordered(spark, tables):
    assert "TakeOrderedAndProject" in plan(analysis(spark, tables, "top_price_quotes"))


def test_per_group_top_k_is_limited_before_the_shuffle(spark, tables):
    df = analysis(spark, tables, "top_markets_per_province")
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_top_k_broadcast_is_bounded(spark, tables):
    text = plan(analysis(spark, tables, "common_products_of_top_provinces"))
    assert "BroadcastExchange" in text and "TakeOrderedAndProject" in text


@pytest.mark.parametrize("name, scans", [("price_outliers_mad", 1), ("products_in_all_listed_provinces", 0)])
def test_statistics_are_kept_so_that_the_feed_is_not_read_again(spark, tables, name, scans):
    assert plan(getattr(jobs, name)(spark, tables)).count("FileScan parquet") == scans


def test_similarity_ranking_is_limited_per_task(spark, tables):
    df = jobs.similar_markets_top5(spark, tables)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


# Jobs that write tables or iterate with checkpoints run work when called; the
# rest only plan, so their physical plans can be checked for every job.
ACTING_JOBS = {
    "append_market_counts_jdbc", "upsert_market_counts", "export_quotes_by_province", "market_count_report_lines",
    "clean_feed", "market_directory_current", "market_product_components", "similar_markets_top5",
    "sigma_clipped_mean_price", "market_clusters_by_assortment", "repair_rejected_lines", "clean_tab_feed", "parse_quotes_tab",
    "quarantine_bad_lines", "import_text_files", "answers_from_text_files", "publish_result_tables", "markets_for_shopping_list",
}


def test_no_job_plans_a_cross_or_nested_loop_join(spark, tables):
    from quotelens.__main__ import job_names

    for name in job_names():
        if name in ACTING_JOBS:
            continue
        text = plan(analysis(spark, tables, name))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name
