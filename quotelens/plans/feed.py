"""Feed quality: validation outcomes, per-file audits, repeats and the province list.

These jobs read raw lines and classify them with the same expressions as the
cleaning job, so their counts agree with the cleaned table by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.sources.provinces import province_tokens, read_province_list
from quotelens.sources.quotes import CLASSIFIED_LINES_SQL, VALID_QUOTES_SQL, classify_lines, validation_reason, with_quotes

# DuckDB SQL for tests: province list entries (first token of each non-empty line).
PROVINCE_ENTRIES_SQL = r"""
SELECT line_no, t[1] AS province FROM (
  SELECT line_no, string_split_regex(regexp_replace(value, '[ \t\n\x0b\f\r]+$', ''), '[ \t\n\x0b\f\r]+') AS t
  FROM province_list
) WHERE t[1] <> ''
"""

READ_PROVINCE_LIST_SQL = PROVINCE_ENTRIES_SQL


def quote_validation_report(lines: DataFrame) -> DataFrame:
    """Lines and distinct texts per validation outcome (empty, too few/many fields, bad price/date, ok)."""
    reasons = validation_reason(classify_lines(lines))
    return reasons.groupBy("reason").agg(
        F.count(F.lit(1)).alias("line_count"), F.countDistinct("value").alias("distinct_texts")
    )


QUOTE_VALIDATION_REPORT_SQL = (
    "SELECT reason, count(*) AS line_count, count(DISTINCT value) AS distinct_texts FROM ("
    "SELECT value, CASE WHEN field_count = 0 THEN 'empty' WHEN field_count < 6 THEN 'too_few_fields' "
    "WHEN field_count > 6 THEN 'too_many_fields' WHEN price IS NULL THEN 'bad_price' "
    "WHEN quote_date IS NULL THEN 'bad_date' ELSE 'ok' END AS reason FROM ("
    + CLASSIFIED_LINES_SQL
    + ")) GROUP BY reason"
)


def ingest_audit_by_file(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, accepted and rejected quotes, bad prices and arrival times."""
    classified = classify_lines(lines)
    agg = classified.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if("is_valid").alias("valid_count"),
        F.count_if(F.col("is_valid") & F.col("price").isNull()).alias("bad_price_count"),
        F.max("line_no").alias("max_line_no"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return agg.select(
        "feed_file",
        "line_count",
        "valid_count",
        (F.col("line_count") - F.col("valid_count")).alias("rejected_count"),
        "bad_price_count",
        "max_line_no",
        "first_landed_at",
        "last_landed_at",
    )


INGEST_AUDIT_BY_FILE_SQL = (
    "SELECT feed_file, count(*) AS line_count, count(*) FILTER (WHERE is_valid) AS valid_count, "
    "count(*) FILTER (WHERE NOT is_valid) AS rejected_count, "
    "count(*) FILTER (WHERE is_valid AND price IS NULL) AS bad_price_count, max(line_no) AS max_line_no, "
    "min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at FROM ("
    + CLASSIFIED_LINES_SQL
    + ") GROUP BY feed_file"
)


def resent_line_report(lines: DataFrame) -> DataFrame:
    """Valid line texts delivered two or more times, with the files and times involved."""
    valid = classify_lines(lines).where("is_valid")
    return (
        valid.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("feed_file").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("copies") >= 2)
    )


RESENT_LINE_REPORT_SQL = (
    "SELECT value, count(*) AS copies, count(DISTINCT feed_file) AS file_count, min(landed_at) AS first_landed_at, "
    "max(landed_at) AS last_landed_at FROM (" + CLASSIFIED_LINES_SQL + ") WHERE is_valid "
    "GROUP BY value HAVING count(*) >= 2"
)


def distinct_quotes(lines: DataFrame) -> DataFrame:
    """Distinct six-field records of valid lines, with how often each was delivered.

    The price is kept verbatim (``3.4`` and ``3.40`` are different records);
    lines that differ only in separators are the same record.
    """
    valid = classify_lines(lines).where("is_valid")
    keys = ["product", "price_text", "field3", "market", "province", "city"]
    return valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


DISTINCT_QUOTES_SQL = (
    "SELECT product, price_text, field3, market, province, city, count(*) AS copies FROM ("
    + CLASSIFIED_LINES_SQL
    + ") WHERE is_valid GROUP BY ALL"
)


def provinces_without_markets(quotes: DataFrame, entries: DataFrame) -> DataFrame:
    """List entries whose province has no valid quote; an entry listed twice gives two rows.

    The right side is de-duplicated first, so it is at most one row per
    quoted province and the anti join never multiplies rows.
    """
    quoted = quotes.select("province").distinct()
    return entries.join(quoted, "province", "left_anti").select("province")


PROVINCES_WITHOUT_MARKETS_SQL = with_quotes(
    "SELECT province FROM (" + PROVINCE_ENTRIES_SQL + ") e WHERE NOT EXISTS "
    "(SELECT 1 FROM quotes q WHERE q.province = e.province)"
)


def quoted_provinces_not_listed(quotes: DataFrame, entries: DataFrame) -> DataFrame:
    """Province values of valid quotes that equal no list entry, with quote and market counts."""
    listed = entries.select("province").distinct()
    per_province = quotes.groupBy("province").agg(
        F.count(F.lit(1)).alias("quote_count"), F.countDistinct("market").alias("market_count")
    )
    return per_province.join(listed, "province", "left_anti")


QUOTED_PROVINCES_NOT_LISTED_SQL = with_quotes(
    "SELECT province, count(*) AS quote_count, count(DISTINCT market) AS market_count FROM quotes q "
    "WHERE NOT EXISTS (SELECT 1 FROM (" + PROVINCE_ENTRIES_SQL + ") e WHERE e.province = q.province) "
    "GROUP BY province"
)


def province_list_audit(province_lines: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each province-list line checked for emptiness, repeats and extra tokens, and whether quoted.

    ``issue`` is the first of ``empty``, ``repeat`` (an earlier line has the
    same province), ``extra_tokens`` and ``ok`` that applies; ``quoted`` is
    NULL for empty lines.
    """
    tokens = province_tokens(province_lines)
    province = F.when(F.col("first_token") != "", F.col("first_token"))
    staged = tokens.select("line_no", province.alias("province"), F.size("tokens").alias("_tokens"))
    earlier = Window.partitionBy("province").orderBy("line_no")
    staged = staged.withColumn("_pos", F.row_number().over(earlier))
    issue = (
        F.when(F.col("province").isNull(), "empty")
        .when(F.col("_pos") > 1, "repeat")
        .when(F.col("_tokens") > 1, "extra_tokens")
        .otherwise("ok")
    )
    quoted = quotes.select("province").distinct().withColumn("_quoted", F.lit(True))
    joined = staged.join(quoted, "province", "left")
    return joined.select(
        "line_no",
        "province",
        issue.alias("issue"),
        F.when(F.col("province").isNotNull(), F.coalesce(F.col("_quoted"), F.lit(False))).alias("quoted"),
    )


PROVINCE_LIST_AUDIT_SQL = with_quotes(
    "SELECT line_no, province, CASE WHEN province IS NULL THEN 'empty' "
    "WHEN row_number() OVER (PARTITION BY province ORDER BY line_no) > 1 THEN 'repeat' "
    "WHEN ntok > 1 THEN 'extra_tokens' ELSE 'ok' END AS issue, "
    "CASE WHEN province IS NULL THEN NULL ELSE province IN (SELECT province FROM quotes) END AS quoted FROM ("
    "SELECT line_no, CASE WHEN t[1] <> '' THEN t[1] END AS province, len(t) AS ntok FROM ("
    "SELECT line_no, string_split_regex(regexp_replace(value, '[ \\t\\n\\x0b\\f\\r]+$', ''), "
    "'[ \\t\\n\\x0b\\f\\r]+') AS t FROM province_list))"
)


__all__ = [
    "distinct_quotes",
    "ingest_audit_by_file",
    "province_list_audit",
    "provinces_without_markets",
    "quote_validation_report",
    "quoted_provinces_not_listed",
    "read_province_list",
    "resent_line_report",
]


def feed_arrival_lag_by_file(lines: DataFrame, lateness_days: int = 2) -> DataFrame:
    """Per feed file, how many days its quotes arrived after their quote date: least, median, greatest, and late share."""
    days_late = F.datediff(F.to_date("landed_at"), F.col("quote_date"))
    dated = classify_lines(lines).where("is_valid AND quote_date IS NOT NULL").withColumn("_late", days_late)
    return dated.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("quote_count"),
        F.min("_late").alias("min_days_late"),
        F.percentile("_late", 0.5).alias("median_days_late"),
        F.max("_late").alias("max_days_late"),
        F.count_if(F.col("_late") >= lateness_days).alias("late_count"),
        F.avg((F.col("_late") >= lateness_days).cast("int")).alias("late_share"),
    )


FEED_ARRIVAL_LAG_BY_FILE_SQL = (
    "SELECT feed_file, count(*) AS quote_count, CAST(min(d) AS INTEGER) AS min_days_late, "
    "CAST(median(d) AS DOUBLE) AS median_days_late, CAST(max(d) AS INTEGER) AS max_days_late, "
    "count(*) FILTER (WHERE d >= 2) AS late_count, CAST(count(*) FILTER (WHERE d >= 2) AS DOUBLE) / count(*) AS late_share "
    "FROM (SELECT l.feed_file, CAST(q.landed_at AS DATE) - q.quote_date AS d FROM (" + VALID_QUOTES_SQL + ") q "
    "JOIN quote_lines l USING (line_id) WHERE q.quote_date IS NOT NULL) GROUP BY feed_file"
)

# Administrative suffixes that one source writes after a province's name and another leaves out.
PROVINCE_SUFFIXES = ("省", "市", "自治区", "壮族自治区", "回族自治区", "维吾尔自治区", "特别行政区")


def province_name_variants(quotes: DataFrame, entries: DataFrame, suffixes: Sequence[str] = PROVINCE_SUFFIXES) -> DataFrame:
    """Quoted province values that are not listed but equal a listed province once a suffix is added to either.

    Returns one row per pair of quoted value and listed province, as candidates for merging.
    """
    listed = entries.select("province").distinct()
    unlisted = quotes.groupBy("province").agg(F.count(F.lit(1)).alias("quote_count")).join(listed, "province", "left_anti")
    tried = unlisted.withColumn("suffix", F.explode(F.array(*[F.lit(s) for s in suffixes])))
    shorter = F.when(
        F.endswith("province", "suffix"),
        F.substring("province", F.lit(1), F.length("province") - F.length("suffix")),
    )
    names = tried.withColumn("listed_province", F.explode(F.array(F.concat("province", "suffix"), shorter)))
    return names.join(listed.withColumnRenamed("province", "listed_province"), "listed_province").select(
        "province", "listed_province", "suffix", "quote_count"
    )


PROVINCE_NAME_VARIANTS_SQL = with_quotes(
    ", e AS (SELECT DISTINCT province FROM (" + PROVINCE_ENTRIES_SQL + ")) "
    "SELECT q.province, e.province AS listed_province, suffix, count(*) AS quote_count FROM quotes q, e, "
    "(SELECT unnest(['省', '市', '自治区', '壮族自治区', '回族自治区', '维吾尔自治区', '特别行政区']) AS suffix) "
    "WHERE (q.province = e.province || suffix OR e.province = q.province || suffix) "
    "AND q.province NOT IN (SELECT province FROM e) GROUP BY ALL"
)
