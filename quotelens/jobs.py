"""Ready-to-run jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder that holds the input tables
as Parquet (``quote_lines.parquet``, ``tab_quote_lines.parquet``,
``province_list.parquet``, ``market_directory.parquet``), reads what it
needs, and returns the result as a lazy DataFrame. Jobs whose result *is* a
written table (JDBC append, upserts, partitioned export, text report,
cleaning) write first and return the table read back; without a target they
write to a new, empty table in the session's warehouse folder. Analyses with parameters take them as
keyword arguments with defaults.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelens.plans import anomaly, assortment, choices, corrections, feed, markets, movements, prices, products, register, repair, series, summaries
from quotelens.session import cut_lineage
from quotelens.sinks import jdbc as jdbc_sink
from quotelens.sinks import tables as table_sink
from quotelens.sources import provinces as province_source
from quotelens.sources import quotes as quote_source
from quotelens.sources import text_files


# Session setting with the path of a cleaned quotes table for all jobs to read instead of the feed's lines.
CLEANED_QUOTES_SETTING = "quotelens.quotes"


def table_path(tables: str, name: str) -> str:
    """Path of input table ``name`` inside the folder ``tables``."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def quote_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines of the white-space feed."""
    return spark.read.parquet(table_path(tables, "quote_lines"))


def tab_quote_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines of the tab feed."""
    return spark.read.parquet(table_path(tables, "tab_quote_lines"))


def province_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines of the province list file."""
    return spark.read.parquet(table_path(tables, "province_list"))


def market_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Revisions of the market register."""
    return spark.read.parquet(table_path(tables, "market_directory"))


def valid_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Typed valid quotes: those of the cleaned table named by the setting ``quotelens.quotes``, else the parsed lines.

    Only the caller knows whether a cleaned table holds the newest deliveries, so none is used unless it is named or
    the folder has a ``quotes`` table and no lines.
    """
    cleaned = spark.conf.get(CLEANED_QUOTES_SETTING, None)
    if not cleaned:
        folder = spark._jvm.org.apache.hadoop.fs.Path(tables)
        files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        if not files.exists(folder.suffix("/quote_lines.parquet")) and files.exists(folder.suffix("/quotes")):
            cleaned = f"{tables.rstrip('/')}/quotes"
    return quote_source.read_quotes(spark, cleaned) if cleaned else quote_source.parse_quotes(quote_lines(spark, tables))


def _appended(rows: DataFrame, name: str, table: str | None, *columns: str) -> DataFrame:
    """Append ``columns`` of ``rows``, or those of :data:`RESULT_COLUMNS`, to a table; return all of ``rows``, computed once.

    Sorted rows, of which there are few, go into one file in their order.
    """
    result = cut_lineage(rows)
    table_sink.append(result.select(*(columns or RESULT_COLUMNS[name])), table or table_sink.fresh_table_path(rows.sparkSession, name))
    return result


def _print_lines(lines: DataFrame) -> None:
    for row in lines.toLocalIterator():
        print(row.line)


def province_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Entries of the province list."""
    return province_source.read_province_list(province_lines(spark, tables))


# --- cleaning -----------------------------------------------------------------


def parse_quotes(spark: SparkSession, tables: str, quotes_table: str | None = None, quarantine_table: str | None = None) -> DataFrame:
    """Write the valid quotes and the quarantine of the white-space feed, as ``clean_feed`` does; return the quotes."""
    return clean_feed(spark, tables, quotes_table, quarantine_table)


def clean_feed(spark: SparkSession, tables: str, quotes_table: str | None = None, quarantine_table: str | None = None) -> DataFrame:
    """The cleaning job: write typed quotes and the quarantine of rejected lines; return the quotes written."""
    quotes_out = quotes_table or table_sink.fresh_table_path(spark, "quotes")
    quarantine_out = quarantine_table or table_sink.fresh_table_path(spark, "quarantine")
    quote_source.write_cleaned(quote_lines(spark, tables), quotes_out, quarantine_out)
    return table_sink.read_latest(spark, quotes_out, quote_source.QUOTE_SCHEMA)


def clean_tab_feed(spark: SparkSession, tables: str, quotes_table: str | None = None, quarantine_table: str | None = None) -> DataFrame:
    """Drop re-sent lines of the tab feed, write typed quotes and the quarantine; return the quotes written."""
    quotes_out = quotes_table or table_sink.fresh_table_path(spark, "tab_quotes")
    quarantine_out = quarantine_table or table_sink.fresh_table_path(spark, "tab_quarantine")
    lines = quote_source.distinct_lines(tab_quote_lines(spark, tables))
    quote_source.write_cleaned(lines, quotes_out, quarantine_out, tab=True)
    return table_sink.read_latest(spark, quotes_out, quote_source.QUOTE_SCHEMA)


def parse_quotes_tab(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Write the valid quotes of the tab feed to a table, repeated lines included, and return them."""
    target = table or table_sink.fresh_table_path(spark, "tab_quotes")
    table_sink.write_snapshot(valid_tab_quotes(spark, tables), target)
    return table_sink.read_latest(spark, target, quote_source.QUOTE_SCHEMA)


def valid_tab_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Typed valid quotes of the tab feed."""
    return quote_source.parse_quotes_tab(tab_quote_lines(spark, tables))


def quarantine_bad_lines(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Write the rejected lines of the white-space feed, with their field counts, to a quarantine table; return them."""
    target = table or table_sink.fresh_table_path(spark, "quarantine")
    rejected = quote_source.quarantine_bad_lines(quote_lines(spark, tables))
    table_sink.write_snapshot(rejected, target)
    return table_sink.read_latest(spark, target, quote_source.QUARANTINE_SCHEMA)


def dedup_quote_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct raw line texts with copy counts and first line id."""
    return quote_source.dedup_quote_lines(quote_lines(spark, tables))


def read_province_list(spark: SparkSession, tables: str) -> DataFrame:
    """Province list entries (first token of each non-empty line)."""
    return province_entries(spark, tables)


# --- feed quality ---------------------------------------------------------------


def quote_validation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per validation outcome."""
    return feed.quote_validation_report(quote_lines(spark, tables))


def ingest_audit_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Per-file audit of delivered lines."""
    return feed.ingest_audit_by_file(quote_lines(spark, tables))


def resent_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """Valid line texts delivered more than once."""
    return feed.resent_line_report(quote_lines(spark, tables))


def distinct_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct six-field records with delivery counts."""
    return feed.distinct_quotes(quote_lines(spark, tables))


def provinces_without_markets(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """List entries with no valid quote; appended to a result table."""
    return _appended(feed.provinces_without_markets(valid_quotes(spark, tables), province_entries(spark, tables)), "provinces_without_markets", table)


def quoted_provinces_not_listed(spark: SparkSession, tables: str) -> DataFrame:
    """Quoted province values missing from the list."""
    return feed.quoted_provinces_not_listed(valid_quotes(spark, tables), province_entries(spark, tables))


def province_list_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Line-by-line audit of the province list."""
    return feed.province_list_audit(province_lines(spark, tables), valid_quotes(spark, tables))


def late_quote_report(spark: SparkSession, tables: str, lateness_days: int = 2) -> DataFrame:
    """Late quotes per province."""
    return series.late_quote_report(valid_quotes(spark, tables), lateness_days)


# --- markets ----------------------------------------------------------------------


def markets_per_province(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct markets per province; also printed, one sentence per province."""
    counts = cut_lineage(markets.markets_per_province(valid_quotes(spark, tables)))
    _print_lines(markets.report_lines(counts))
    return counts


def cities_per_province(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct cities and markets per province."""
    return markets.cities_per_province(valid_quotes(spark, tables))


def quotes_per_market(spark: SparkSession, tables: str) -> DataFrame:
    """Profile of every market."""
    return markets.quotes_per_market(valid_quotes(spark, tables))


def markets_selling_product(spark: SparkSession, tables: str, product: str = "樱桃", table: str | None = None) -> DataFrame:
    """Where a product is quoted; appended to a result table."""
    return _appended(markets.markets_selling_product(valid_quotes(spark, tables), product), "markets_selling_product", table)


def markets_selling_product_by_province(
    spark: SparkSession, tables: str, product: str = "土豆", provinces: Sequence[str] = ("山东", "山西"), table: str | None = None
) -> DataFrame:
    """Markets quoting a product in chosen provinces; appended to a result table."""
    return _appended(markets.markets_selling_product_by_province(valid_quotes(spark, tables), product, provinces), "markets_selling_product_by_province", table)


def product_listing_share(
    spark: SparkSession, tables: str, province: str = "山东", product: str = "蛤蜊", table: str | None = None
) -> DataFrame:
    """Markets selling a product over the province's distinct market-product listings; appended to a result table."""
    share = _appended(markets.product_listing_share(valid_quotes(spark, tables), province, product), "product_listing_share", table)
    _print_lines(markets.report_lines(share, "{listing_count} {market_count} {proportion}"))
    return share


def product_market_share(
    spark: SparkSession, tables: str, province: str = "山东", product: str = "蛤蜊"
) -> DataFrame:
    """Share of a province's markets quoting a product."""
    return markets.product_market_share(valid_quotes(spark, tables), province, product)


def product_share_all_provinces(spark: SparkSession, tables: str) -> DataFrame:
    """Market share of every product in every province."""
    return markets.product_share_all_provinces(valid_quotes(spark, tables))


def top_markets_per_province(spark: SparkSession, tables: str, k: int = 3, table: str | None = None) -> DataFrame:
    """Each province's k markets with the most products; appended to a result table."""
    return _appended(markets.top_markets_per_province(valid_quotes(spark, tables), k), "top_markets_per_province", table)


def top_markets_per_province_with_ties(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """Leading markets per province, ties kept."""
    return markets.top_markets_per_province_with_ties(valid_quotes(spark, tables), k)


def market_names_in_many_provinces(spark: SparkSession, tables: str) -> DataFrame:
    """Market names used in several provinces."""
    return markets.market_names_in_many_provinces(valid_quotes(spark, tables))


def markets_in_multiple_cities(spark: SparkSession, tables: str) -> DataFrame:
    """Markets quoted under several city values."""
    return markets.markets_in_multiple_cities(valid_quotes(spark, tables))


def market_quote_span(spark: SparkSession, tables: str) -> DataFrame:
    """First/last quote date, active days and longest gap per market."""
    return markets.market_quote_span(valid_quotes(spark, tables))


def weekly_market_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Active markets per province and week."""
    return markets.weekly_market_activity(valid_quotes(spark, tables))


def quote_count_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Quote counts by city, province and in total."""
    return markets.quote_count_rollup(valid_quotes(spark, tables))


def province_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Overview row per province."""
    return markets.province_summary(valid_quotes(spark, tables))


def daily_province_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Provinces, markets and products quoted per day."""
    return markets.daily_province_coverage(valid_quotes(spark, tables))


# --- products ---------------------------------------------------------------------


def products_per_province(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Distinct products per province; appended to a result table."""
    return _appended(products.products_per_province(valid_quotes(spark, tables)), "products_per_province", table)


def top_provinces_by_variety(spark: SparkSession, tables: str, k: int = 5, table: str | None = None) -> DataFrame:
    """The k provinces with the most products; appended to a result table."""
    return _appended(products.top_provinces_by_variety(valid_quotes(spark, tables), k), "top_provinces_by_variety", table)


def common_products_of_top_provinces(spark: SparkSession, tables: str, k: int = 3, table: str | None = None) -> DataFrame:
    """Products quoted in all of the top-k provinces by variety; appended to a result table."""
    return _appended(products.common_products_of_top_provinces(valid_quotes(spark, tables), k), "common_products_of_top_provinces", table)


def product_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Provinces, markets and quotes per product."""
    return products.product_coverage(valid_quotes(spark, tables))


def products_in_all_listed_provinces(spark: SparkSession, tables: str) -> DataFrame:
    """Products quoted in every listed province that has quotes."""
    return products.products_in_all_listed_provinces(valid_quotes(spark, tables), province_entries(spark, tables))


def products_unique_to_one_province(spark: SparkSession, tables: str) -> DataFrame:
    """Products quoted in one province only."""
    return products.products_unique_to_one_province(valid_quotes(spark, tables))


def province_pair_common_products(spark: SparkSession, tables: str) -> DataFrame:
    """Shared products and Jaccard similarity of province pairs."""
    return products.province_pair_common_products(valid_quotes(spark, tables))


def product_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Product names of the tab feed that differ only by white space."""
    return products.product_name_variants(valid_tab_quotes(spark, tables))


def heavy_hitter_products(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all valid quotes."""
    return products.heavy_hitter_products(valid_quotes(spark, tables), share)


def approx_markets_per_province(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct markets per province."""
    return products.approx_markets_per_province(valid_quotes(spark, tables))


def approx_products_per_province(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct products per province."""
    return products.approx_products_per_province(valid_quotes(spark, tables))


# --- prices -----------------------------------------------------------------------


def product_price_stats(spark: SparkSession, tables: str) -> DataFrame:
    """National price statistics per product."""
    return prices.product_price_stats(valid_quotes(spark, tables))


def province_product_price_range(spark: SparkSession, tables: str) -> DataFrame:
    """Price range per province and product."""
    return prices.province_product_price_range(valid_quotes(spark, tables))


def median_price_per_product(spark: SparkSession, tables: str) -> DataFrame:
    """Exact median price per product."""
    return prices.median_price_per_product(valid_quotes(spark, tables))


def product_price_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Exact quartiles of each product's prices."""
    return prices.product_price_quartiles(valid_quotes(spark, tables))


def approx_median_price_per_product(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated median price per product."""
    return prices.approx_median_price_per_product(valid_quotes(spark, tables))


def cheapest_province_per_product(spark: SparkSession, tables: str) -> DataFrame:
    """Province with the lowest mean price per product."""
    return prices.cheapest_province_per_product(valid_quotes(spark, tables))


def dearest_market_per_product(spark: SparkSession, tables: str) -> DataFrame:
    """Market with the highest price per product."""
    return prices.dearest_market_per_product(valid_quotes(spark, tables))


def trimmed_price_over_n(spark: SparkSession, tables: str, province: str = "山西", table: str | None = None) -> DataFrame:
    """(sum - max - min) / n per product in a province; appended to a result table."""
    return _appended(prices.trimmed_price_over_n(valid_quotes(spark, tables), province), "trimmed_price_over_n", table)


def trimmed_mean_price(spark: SparkSession, tables: str, province: str = "山西", table: str | None = None) -> DataFrame:
    """Trimmed mean per product over the de-duplicated tab feed; appended to a result table."""
    means = _appended(prices.trimmed_mean_price(tab_quote_lines(spark, tables), province), "trimmed_mean_price", table, "province", "product", "avg_price")
    _print_lines(markets.report_lines(means, "{province} {product} {avg_price}"))
    return means


def top_price_quotes(
    spark: SparkSession, tables: str, provinces: Sequence[str] = prices.NORTH_EAST, k: int = 10, table: str | None = None
) -> DataFrame:
    """The k dearest distinct (province, product, price) triples; appended to a result table."""
    return _appended(prices.top_price_quotes(valid_quotes(spark, tables), provinces, k), "top_price_quotes", table)


def top_products_by_max_price(
    spark: SparkSession, tables: str, provinces: Sequence[str] = prices.NORTH_EAST, k: int = 10
) -> DataFrame:
    """The k products with the highest maximum price."""
    return prices.top_products_by_max_price(valid_quotes(spark, tables), provinces, k)


def price_lists(spark: SparkSession, tables: str, province: str = "山西") -> DataFrame:
    """Sorted price lists per product in a province."""
    return prices.price_lists(valid_quotes(spark, tables), province)


def product_price_rank_in_province(spark: SparkSession, tables: str) -> DataFrame:
    """Dense price rank of products within each province."""
    return prices.product_price_rank_in_province(valid_quotes(spark, tables))


def province_price_index(spark: SparkSession, tables: str) -> DataFrame:
    """Relative price level of each province."""
    return prices.province_price_index(valid_quotes(spark, tables))


def market_price_level(spark: SparkSession, tables: str) -> DataFrame:
    """Relative price level of each market."""
    return prices.market_price_level(valid_quotes(spark, tables))


def price_outliers_mad(spark: SparkSession, tables: str, threshold: float = 5.0) -> DataFrame:
    """Quotes far from their product's median in MAD units."""
    return prices.price_outliers_mad(valid_quotes(spark, tables), threshold)


def sigma_clipped_mean_price(spark: SparkSession, tables: str, c: float = 3.0) -> DataFrame:
    """Sigma-clipped mean price per product."""
    return prices.sigma_clipped_mean_price(valid_quotes(spark, tables), c)


def province_price_dispersion(spark: SparkSession, tables: str) -> DataFrame:
    """Coefficient of variation of prices per province and product."""
    return prices.province_price_dispersion(valid_quotes(spark, tables))


def sampled_mean_price_per_province(spark: SparkSession, tables: str, fraction: float = 0.1) -> DataFrame:
    """Sample-based mean price estimates per province and product."""
    return prices.sampled_mean_price_per_province(valid_quotes(spark, tables), fraction)


# --- series -----------------------------------------------------------------------


def daily_product_price_index(spark: SparkSession, tables: str) -> DataFrame:
    """National daily price series per product."""
    return series.daily_product_price_index(valid_quotes(spark, tables))


def price_change_day_over_day(spark: SparkSession, tables: str) -> DataFrame:
    """Day-over-day change of daily mean prices."""
    return series.price_change_day_over_day(valid_quotes(spark, tables))


def rolling_7day_mean_price(spark: SparkSession, tables: str) -> DataFrame:
    """Seven-day rolling mean prices."""
    return series.rolling_7day_mean_price(valid_quotes(spark, tables))


def next_week_price_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Linear-trend forecast of next week's mean price per series."""
    return series.next_week_price_forecast(valid_quotes(spark, tables))


# --- assortments and models ---------------------------------------------------


def market_product_components(spark: SparkSession, tables: str) -> DataFrame:
    """Connected components of the market-product graph."""
    return assortment.market_product_components(valid_quotes(spark, tables))


def similar_markets_top5(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Each market's five most similar markets by assortment."""
    return assortment.similar_markets(valid_quotes(spark, tables), k)


def market_clusters_by_assortment(spark: SparkSession, tables: str, k: int = 8) -> DataFrame:
    """K-means clusters of markets by assortment."""
    return assortment.market_clusters_by_assortment(valid_quotes(spark, tables), k)


def price_anomaly_model(spark: SparkSession, tables: str) -> DataFrame:
    """Typical-price model per product, province and season, and a score for every quote."""
    return anomaly.price_anomaly_model(valid_quotes(spark, tables))


# --- register ---------------------------------------------------------------------


def market_directory_current(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Current state of every registered market, merged into a register table keyed by market_code.

    The merge keeps the latest revision per code, so rerunning it, or
    merging an older register delivery afterwards, leaves the table as it is.
    Returns the register table read back.
    """
    current = register.market_directory_current(market_directory(spark, tables))
    target = table or table_sink.fresh_table_path(spark, "market_register")
    table_sink.upsert_latest(spark, current, target, ["market_code"], ["revised_at", "revision_id"])
    return table_sink.read_latest(spark, target, current.schema)


def market_directory_history(spark: SparkSession, tables: str) -> DataFrame:
    """Register revisions with validity intervals."""
    return register.market_directory_history(market_directory(spark, tables))


def market_renames(spark: SparkSession, tables: str) -> DataFrame:
    """Name changes between register revisions."""
    return register.market_renames(market_directory(spark, tables))


def registered_markets_without_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Registered markets never quoted."""
    return register.registered_markets_without_quotes(market_directory(spark, tables), valid_quotes(spark, tables))


def quoted_markets_not_registered(spark: SparkSession, tables: str) -> DataFrame:
    """Quoted markets missing from the register."""
    return register.quoted_markets_not_registered(valid_quotes(spark, tables), market_directory(spark, tables))


def registered_vs_quoted_markets(spark: SparkSession, tables: str) -> DataFrame:
    """Registered against quoted markets per province."""
    return register.registered_vs_quoted_markets(market_directory(spark, tables), valid_quotes(spark, tables))


# --- written results --------------------------------------------------------------

MARKET_COUNT_SCHEMA = T.StructType(
    [T.StructField("province", T.StringType()), T.StructField("market_count", T.LongType())]
)


def append_market_counts_jdbc(
    spark: SparkSession,
    tables: str,
    url: str = jdbc_sink.EMBEDDED_DERBY_URL,
    table: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Append markets per province to a JDBC table and return the table read back.

    Without ``table`` a new table is created in the target database, so the
    result is exactly one run's rows.
    """
    props = dict(properties or {})
    if url.startswith("jdbc:derby:"):
        props.setdefault("driver", jdbc_sink.EMBEDDED_DERBY_DRIVER)
    target = table or f"MARKET_COUNTS_{table_sink.new_snapshot_id().replace('-', '_').upper()}"
    result = cut_lineage(markets.markets_per_province(valid_quotes(spark, tables)))
    jdbc_sink.append_jdbc(
        result, url, target, props, column_types="province VARCHAR(1024), market_count BIGINT"
    )
    back = jdbc_sink.read_jdbc(spark, url, target, props)
    return back.select(
        F.col(back.columns[0]).cast("string").alias("province"),
        F.col(back.columns[1]).cast("long").alias("market_count"),
    )


def upsert_market_counts(spark: SparkSession, tables: str, table: str | None = None, runs: int = 2) -> DataFrame:
    """Merge markets per province into a stored table keyed by province and read it back.

    The merge runs ``runs`` times on the same input to show that a rerun
    leaves the stored content unchanged.
    """
    target = table or table_sink.fresh_table_path(spark, "market_counts")
    result = cut_lineage(markets.markets_per_province(valid_quotes(spark, tables)))
    for _ in range(runs):
        table_sink.upsert(spark, result, target, ["province"])
    return table_sink.read_latest(spark, target, MARKET_COUNT_SCHEMA)


def export_quotes_by_province(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the cleaned quotes partitioned by province and return the written table read back."""
    target = out or table_sink.fresh_table_path(spark, "quotes_by_province")
    table_sink.write_partitioned_snapshot(valid_quotes(spark, tables), target, "province")
    return table_sink.read_partitioned_latest(spark, target, quote_source.QUOTE_SCHEMA, "province")


def market_count_report_lines(spark: SparkSession, tables: str, out: str | None = None, template: str = markets.DEFAULT_REPORT_TEMPLATE) -> DataFrame:
    """Write one report sentence per province as text, by the template, and return the lines read back."""
    target = out or table_sink.fresh_table_path(spark, "market_count_report")
    lines = markets.market_count_report_lines(valid_quotes(spark, tables), template)
    path = f"{target.rstrip('/')}/{table_sink.SNAPSHOT_COLUMN}={table_sink.new_snapshot_id()}"
    lines.write.mode("errorifexists").text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def price_runs_per_product(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct prices per province and product, with how often each was quoted."""
    return prices.price_runs_per_product(valid_quotes(spark, tables))


def product_price_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each product's price rises or falls in each province, in yuan per day."""
    return series.product_price_trend(valid_quotes(spark, tables))


def weekly_price_index(spark: SparkSession, tables: str) -> DataFrame:
    """General price level per week over matched series."""
    return series.weekly_price_index(valid_quotes(spark, tables))


def feed_arrival_lag_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Spread between quote dates and arrival times of each feed file."""
    return feed.feed_arrival_lag_by_file(quote_lines(spark, tables))


def province_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Quoted provinces that differ from a listed one by an administrative suffix."""
    return feed.province_name_variants(valid_quotes(spark, tables), province_entries(spark, tables))


def quotes_with_register_state(spark: SparkSession, tables: str) -> DataFrame:
    """Valid quotes with the market register entry in force when they landed."""
    return register.quotes_with_register_state(valid_quotes(spark, tables), market_directory(spark, tables))


def repair_rejected_lines(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Write the quotes recovered from rejected lines to a table of their own and return them."""
    repaired = repair.repair_rejected_lines(quote_lines(spark, tables), province_entries(spark, tables))
    target = table or table_sink.fresh_table_path(spark, "repaired_quotes")
    table_sink.write_snapshot(repaired, target)
    return table_sink.read_latest(spark, target, repaired.schema)


def reconcile_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Quotes and mean prices of both feeds, market by market and day by day."""
    return repair.reconcile_feeds(valid_quotes(spark, tables), valid_tab_quotes(spark, tables))


# Columns of each answer's result table; those left out of a table, such as ranks, are still returned.
RESULT_COLUMNS = {
    "markets_per_province": ("province", "market_count"),
    "provinces_without_markets": ("province",),
    "top_markets_per_province": ("province", "market", "product_count"),
    "markets_selling_product_by_province": ("province", "market_count"),
    "products_per_province": ("province", "product_count"),
    "markets_selling_product": ("province", "city", "market", "product"),
    "product_listing_share": ("listing_count", "market_count", "proportion"),
    "trimmed_price_over_n": ("product", "avg_price"),
    "common_products_of_top_provinces": ("product",),
    "top_provinces_by_variety": ("province",),
    "top_price_quotes": ("province", "product", "price"),
}


def standard_answers(quotes: DataFrame, entries: DataFrame, parameters: dict[str, dict[str, object]] | None = None) -> dict[str, DataFrame]:
    """The eleven standard analyses by name; ``parameters`` maps a name to keyword arguments (provinces, product, k)."""
    analyses = {name: getattr(module, name) for name in RESULT_COLUMNS for module in (markets, products, prices) if hasattr(module, name)}
    answers = {name: analysis(quotes, **(parameters or {}).get(name, {})) for name, analysis in analyses.items()}
    return answers | {"provinces_without_markets": feed.provinces_without_markets(quotes, entries)}


def publish_result_tables(
    spark: SparkSession,
    tables: str,
    quotes_table: str | None = None,
    results: str | None = None,
    parameters: dict[str, dict[str, object]] | None = None,
) -> DataFrame:
    """Append the answers of eleven standard analyses to their result tables; return each table's row count.

    The analyses read the cleaned quotes table ``quotes_table``, which is written first when none is given. Result
    tables are Parquet folders below ``results``. A second run into the same folder appends its rows again.
    """
    cleaned = quote_source.read_quotes(spark, quotes_table) if quotes_table else clean_feed(spark, tables)
    target = results or table_sink.fresh_table_path(spark, "results")
    counts = None
    for name, rows in standard_answers(cleaned, province_entries(spark, tables), parameters).items():
        stored = table_sink.append(rows.select(*RESULT_COLUMNS[name]), f"{target.rstrip('/')}/{name}")
        count = stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("result_table"), "row_count")
        counts = count if counts is None else counts.unionByName(count)
    return counts


# --- text files -------------------------------------------------------------------

ANSWERS_SCHEMA = (
    "query string, province string, city string, market string, product string, market_count long, product_count long, "
    "listing_count long, rank long, proportion double, avg_price double, price double"
)


def import_text_files(spark: SparkSession, quote_files: str, quotes_table: str | None = None, quarantine_table: str | None = None) -> DataFrame:
    """Write the typed quotes of all text files below a folder, and the rejected lines; return the quotes."""
    quotes_out = quotes_table or table_sink.fresh_table_path(spark, "quotes")
    return text_files.import_text_files(spark, quote_files, quotes_out, quarantine_table or table_sink.fresh_table_path(spark, "quarantine"))


def answers_from_text_files(
    spark: SparkSession,
    quote_files: str,
    province_file: str,
    results: str | None = None,
    parameters: dict[str, dict[str, object]] | None = None,
) -> DataFrame:
    """Answer the eleven standard questions from delivered text files alone.

    Each answer is appended to its own table below ``results``, and the markets of each province are printed as
    sentences. Returns all rows, with the question's name in ``query``; columns that an answer lacks are null.
    """
    quotes = import_text_files(spark, quote_files)
    entries = province_source.read_province_list(province_source.read_province_file(spark, province_file))
    target = results or table_sink.fresh_table_path(spark, "results")
    rows = spark.createDataFrame([], ANSWERS_SCHEMA)
    for name, answer in standard_answers(quotes, entries, parameters).items():
        answer = _appended(answer, name, f"{target.rstrip('/')}/{name}")
        if name == "markets_per_province":
            _print_lines(markets.report_lines(answer))
        rows = rows.unionByName(answer.withColumn("query", F.lit(name)), allowMissingColumns=True)
    return rows


# --- movements, choices and corrections -------------------------------------------


def forecast_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """What the weekly forecast would have said about each past week, next to the last known price."""
    return series.forecast_backtest(valid_quotes(spark, tables))


def complete_daily_prices(spark: SparkSession, tables: str) -> DataFrame:
    """A price per province, product and calendar day, gaps filled from the days around them."""
    return movements.complete_daily_prices(valid_quotes(spark, tables))


def price_change_points(spark: SparkSession, tables: str, penalty: float = 5.0) -> DataFrame:
    """Dates on which a product's price in a province moves to a new level and stays there."""
    return movements.price_change_points(valid_quotes(spark, tables), penalty)


def province_price_leads(spark: SparkSession, tables: str, max_lag: int = 14, min_pairs: int = 30) -> DataFrame:
    """Provinces whose price changes come some days before those of another."""
    return movements.province_price_leads(valid_quotes(spark, tables), max_lag, min_pairs)


def market_outages(spark: SparkSession, tables: str, min_days: int = 7) -> DataFrame:
    """Runs of days on which markets of a province were silent together."""
    return movements.market_outages(valid_quotes(spark, tables), min_days)


def markets_for_shopping_list(spark: SparkSession, tables: str, products: Sequence[str] | None = None) -> DataFrame:
    """A few markets that together offer every listed product, and what to buy at each."""
    return choices.markets_for_shopping_list(valid_quotes(spark, tables), products)


def products_quoted_together(spark: SparkSession, tables: str, min_share: float = 0.01) -> DataFrame:
    """Sets of products often quoted at the same market on the same day."""
    return choices.products_quoted_together(valid_quotes(spark, tables), min_share)


def unbeaten_markets(spark: SparkSession, tables: str, lateness_days: int = 2) -> DataFrame:
    """Markets that no other beats on variety, price level and punctuality together."""
    return choices.unbeaten_markets(valid_quotes(spark, tables), lateness_days)


def _written(rows: DataFrame, name: str, table: str | None) -> DataFrame:
    """Write ``rows`` as a new snapshot of a table and return them read back."""
    target = table or table_sink.fresh_table_path(rows.sparkSession, name)
    table_sink.write_snapshot(rows, target)
    return table_sink.read_latest(rows.sparkSession, target, rows.schema)


def correct_unit_errors(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Write all priced quotes with unit errors corrected to a table of their own and return them."""
    return _written(corrections.correct_unit_errors(valid_quotes(spark, tables)), "corrected_quotes", table)


def misspelt_market_names(spark: SparkSession, tables: str, max_edits: int = 2) -> DataFrame:
    """Quoted markets that the register lacks, with registered names almost alike."""
    return corrections.misspelt_market_names(valid_quotes(spark, tables), market_directory(spark, tables), max_edits)


def master_quotes(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Write both feeds and the repaired lines as one table of distinct quotes and return it."""
    entries = province_entries(spark, tables)
    repaired = repair.repair_rejected_lines(quote_lines(spark, tables), entries)
    merged = corrections.master_quotes(valid_quotes(spark, tables), repaired, valid_tab_quotes(spark, tables), entries)
    return _written(merged, "master_quotes", table)


def range_figures_from_daily_summaries(
    spark: SparkSession, tables: str, first_date: date | None = None, last_date: date | None = None, table: str | None = None
) -> DataFrame:
    """Store a summary per quote date and product, and answer a range of dates from the stored summaries alone."""
    stored = _written(summaries.daily_summaries(valid_quotes(spark, tables)), "daily_summaries", table)
    return summaries.range_figures(stored, first_date, last_date)
