"""Every job with DuckDB SQL returns exactly what DuckDB returns on the same tables."""

from __future__ import annotations

import os

import pytest
from duckdb_check import compare, sql_for

from quotelens import jobs

JOBS = [
    "parse_quotes", "parse_quotes_tab", "quarantine_bad_lines", "dedup_quote_lines", "read_province_list",
    "quote_validation_report", "ingest_audit_by_file", "resent_line_report", "distinct_quotes",
    "provinces_without_markets", "quoted_provinces_not_listed", "province_list_audit", "late_quote_report",
    "markets_per_province", "cities_per_province", "quotes_per_market", "markets_selling_product",
    "markets_selling_product_by_province", "product_listing_share", "product_market_share",
    "product_share_all_provinces", "top_markets_per_province", "top_markets_per_province_with_ties",
    "market_names_in_many_provinces", "markets_in_multiple_cities", "market_quote_span", "weekly_market_activity",
    "quote_count_rollup", "province_summary", "daily_province_coverage", "products_per_province",
    "top_provinces_by_variety", "common_products_of_top_provinces", "product_coverage",
    "products_in_all_listed_provinces", "products_unique_to_one_province", "province_pair_common_products",
    "product_name_variants", "product_price_stats", "province_product_price_range", "median_price_per_product",
    "cheapest_province_per_product", "dearest_market_per_product", "trimmed_price_over_n", "trimmed_mean_price",
    "top_price_quotes", "top_products_by_max_price", "price_lists", "product_price_rank_in_province",
    "province_price_index", "market_price_level", "price_outliers_mad", "province_price_dispersion",
    "daily_product_price_index", "price_change_day_over_day", "rolling_7day_mean_price",
    "market_directory_current", "market_directory_history", "market_renames", "registered_markets_without_quotes",
    "quoted_markets_not_registered", "registered_vs_quoted_markets", "append_market_counts_jdbc",
    "upsert_market_counts", "export_quotes_by_province", "market_count_report_lines", "similar_markets_top5", "clean_feed", "product_price_quartiles", "market_product_components",
    "clean_tab_feed", "price_runs_per_product", "product_price_trend", "weekly_price_index",
    "feed_arrival_lag_by_file", "province_name_variants", "quotes_with_register_state",
    "repair_rejected_lines", "reconcile_feeds", "forecast_backtest", "complete_daily_prices", "province_price_leads",
    "market_outages", "unbeaten_markets", "correct_unit_errors", "master_quotes",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_duckdb_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    sql = sql_for(name)
    assert sql is not None, name
    ok, detail = compare(getattr(jobs, name)(spark, tables), sql, tables)
    assert ok, detail
