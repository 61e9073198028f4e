"""Readers and the cleaning job for the quote feeds.

A quote line holds six fields: ``product price field3 market province city``.
Two dialects exist:

* the main feed separates fields by runs of white space (space, tab or both);
* the tab feed separates fields by single tabs, so names may contain spaces
  and inner fields may be empty.

Every line is classified once (:func:`classify_lines`); the typed quotes
(:func:`parse_quotes`), the quarantine of rejected lines and the validation
report are all projections of that one classification, so they partition the
input by ``line_id`` by construction. Everything is a narrow, per-row
transformation: parsing never shuffles and scales linearly with the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelens.functions.text import split_on_whitespace, tab_tokens
from quotelens.functions.values import PRICE_TYPE, parse_price, parse_quote_date

# Raw feed lines as delivered: one row per line of a feed file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("feed_file", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("value", T.StringType(), False),
        T.StructField("landed_at", T.TimestampNTZType(), False),
    ]
)

# The six fields of a quote, in feed order.
QUOTE_FIELDS = ("product", "price", "field3", "market", "province", "city")

# The cleaned quotes table that every analysis reads.
QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("product", T.StringType(), True),
        T.StructField("price", T.DecimalType(18, 4), True),
        T.StructField("field3", T.StringType(), True),
        T.StructField("market", T.StringType(), True),
        T.StructField("province", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("quote_date", T.DateType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)
QUOTE_COLUMNS = tuple(f.name for f in QUOTE_SCHEMA.fields)

# Rejected lines kept for review and replay.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("feed_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("field_count", T.IntegerType(), True),
    ]
)

FIELD_COUNT = 6

# Validation outcomes of a line, in the order they are tested.
REASON_EMPTY = "empty"
REASON_TOO_FEW = "too_few_fields"
REASON_TOO_MANY = "too_many_fields"
REASON_BAD_PRICE = "bad_price"
REASON_BAD_DATE = "bad_date"
REASON_OK = "ok"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of delivered lines (``line_id, feed_file, line_no, value, landed_at``)."""
    return spark.read.parquet(path)


def read_text_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered text files as lines with the columns of :data:`LINE_SCHEMA`.

    ``line_no`` is not known for plain text files and is left NULL; ``line_id``
    is a unique (not dense) id and ``landed_at`` is the file's modification time.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("feed_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        "feed_file",
        F.lit(None).cast("int").alias("line_no"),
        "value",
        "landed_at",
    )


def _classify(lines: DataFrame, split: Column, trailing_empty: bool) -> DataFrame:
    # The split comes out of a one-element explode. Filters on anything
    # derived from it (validity, price, date) cannot be pushed below a
    # generator, so each line is split exactly once, however the caller
    # filters. With ``trailing_empty`` the split was taken on the raw line, so
    # a trailing run of white space left one empty last token: it is not
    # counted, and since dropping it shifts no other token, fields are read
    # from the split as it is.
    staged = lines.select(*lines.columns, F.explode(F.array(split)).alias("_split"))
    t = F.col("_split")
    n = F.size(t)
    if trailing_empty:
        n = n - F.when((n > 1) & (F.get(t, n - 1) == ""), F.lit(1)).otherwise(F.lit(0))
        field_count = F.when((n == 1) & (F.get(t, 0) == ""), F.lit(0)).otherwise(n)
    else:
        field_count = n
    fields = [F.get(t, i).alias(name) for i, name in enumerate(QUOTE_FIELDS)]
    out = staged.select(*lines.columns, field_count.cast("int").alias("field_count"), *fields)
    out = out.withColumn("is_valid", F.col("field_count") == FIELD_COUNT)
    out = out.withColumn("price_text", F.col("price"))
    out = out.withColumn("price", F.when(F.col("is_valid"), parse_price("price_text")))
    out = out.withColumn("quote_date", F.when(F.col("is_valid"), parse_quote_date("field3")))
    return out


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tokenise the white-space feed and type every line without dropping any.

    Adds ``field_count`` (0 for a line of nothing but white space),
    ``is_valid``, the six fields (``price`` typed, ``price_text`` verbatim) and
    ``quote_date``.
    """
    return _classify(lines, split_on_whitespace("value"), True)


def classify_tab_lines(lines: DataFrame) -> DataFrame:
    """As :func:`classify_lines`, for the strictly tab-separated dialect."""
    return _classify(lines, tab_tokens("value"), False)


def validation_reason(classified: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation outcome that applies to each line."""
    fc = F.col("field_count")
    reason = (
        F.when(fc == 0, F.lit(REASON_EMPTY))
        .when(fc < FIELD_COUNT, F.lit(REASON_TOO_FEW))
        .when(fc > FIELD_COUNT, F.lit(REASON_TOO_MANY))
        .when(F.col("price").isNull(), F.lit(REASON_BAD_PRICE))
        .when(F.col("quote_date").isNull(), F.lit(REASON_BAD_DATE))
        .otherwise(F.lit(REASON_OK))
    )
    return classified.withColumn("reason", reason)


def parse_quotes(lines: DataFrame) -> DataFrame:
    """Valid quotes of the white-space feed, typed as :data:`QUOTE_SCHEMA`.

    A line is valid when, after removing trailing white space, it splits into
    exactly six tokens on runs of white space. Repeated texts stay separate
    rows; a bad price or date becomes NULL and keeps the row.
    """
    return conform(classify_lines(lines).where("is_valid"), QUOTE_SCHEMA)


def parse_quotes_tab(lines: DataFrame) -> DataFrame:
    """Valid quotes of the tab feed, typed as :data:`QUOTE_SCHEMA`."""
    return conform(classify_tab_lines(lines).where("is_valid"), QUOTE_SCHEMA)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every line that fails the six-field rule, with its origin and field count."""
    return (
        classify_lines(lines)
        .where(~F.col("is_valid"))
        .select("line_id", "feed_file", "line_no", "value", "field_count")
    )


def quarantine_bad_tab_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines of the tab feed, with their field counts."""
    return (
        classify_tab_lines(lines)
        .where(~F.col("is_valid"))
        .select("line_id", "feed_file", "line_no", "value", "field_count")
    )


def dedup_quote_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line text: ``value, copies, first_line_id``.

    Texts compare byte for byte. The aggregate is partial per task, so a text
    repeated millions of times is combined before the shuffle.
    """
    return lines.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id")
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Keep one row (the first ``line_id``) per distinct line text, all line columns kept."""
    first = F.min(F.struct("line_id", "feed_file", "line_no", "landed_at")).alias("_first")
    return lines.groupBy("value").agg(first).select(
        F.col("_first.line_id").alias("line_id"),
        F.col("_first.feed_file").alias("feed_file"),
        F.col("_first.line_no").alias("line_no"),
        "value",
        F.col("_first.landed_at").alias("landed_at"),
    )


def write_cleaned(lines: DataFrame, quotes_table: str, quarantine_table: str, tab: bool = False) -> None:
    """The cleaning job: write typed quotes and the quarantine of rejected lines.

    Both outputs are projections of the same classification, so together
    they partition the input by ``line_id``. Each is written as a new
    snapshot of its table (see :mod:`quotelens.sinks.tables`); the feed is
    read and classified once per output rather than cached, since a cached
    copy of a large feed would cost as much disk as the feed itself. The
    quarantine keeps ``line_id``, origin, field count and the ``reason``.
    """
    from quotelens.sinks.tables import write_snapshot

    classified = validation_reason(classify_tab_lines(lines) if tab else classify_lines(lines))
    write_snapshot(conform(classified.where("is_valid"), QUOTE_SCHEMA), quotes_table)
    write_snapshot(
        classified.where(~F.col("is_valid")).select("line_id", "feed_file", "line_no", "value", "field_count", "reason"),
        quarantine_table,
    )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    """The newest snapshot of a cleaned quotes table written by :func:`write_cleaned`, or a plain Parquet folder."""
    from quotelens.sinks.tables import read_latest

    newest = read_latest(spark, path, QUOTE_SCHEMA)
    return spark.read.schema(QUOTE_SCHEMA).parquet(path) if newest is None else newest


__all__ = [
    "LINE_SCHEMA",
    "PRICE_TYPE",
    "QUARANTINE_SCHEMA",
    "QUOTE_COLUMNS",
    "QUOTE_SCHEMA",
    "classify_lines",
    "classify_tab_lines",
    "dedup_quote_lines",
    "distinct_lines",
    "parse_quotes",
    "parse_quotes_tab",
    "quarantine_bad_lines",
    "quarantine_bad_tab_lines",
    "read_line_table",
    "read_quotes",
    "read_text_feed",
    "validation_reason",
    "write_cleaned",
]


# The same parsing in DuckDB SQL over the raw ``quote_lines`` table, for tests: every
# line with its field count and typed fields. Tests compare the Spark job
# with it; the white-space class and price pattern are spelled out because
# DuckDB's ``\s`` differs from the JVM's.
CLASSIFIED_LINES_SQL = r"""
SELECT line_id, feed_file, line_no, value, landed_at, field_count,
       t[1] AS product, t[2] AS price_text,
       CASE WHEN field_count = 6 AND regexp_full_match(t[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(t[2] AS DECIMAL(18,4)) END AS price,
       t[3] AS field3, t[4] AS market, t[5] AS province, t[6] AS city,
       CASE WHEN field_count <> 6 THEN NULL
            WHEN regexp_full_match(t[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t[3], '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(t[3], '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(t[3], '%Y/%m/%d') AS DATE)
            WHEN regexp_full_match(t[3], '[0-9]{8}') THEN CAST(try_strptime(t[3], '%Y%m%d') AS DATE)
       END AS quote_date,
       field_count = 6 AS is_valid
FROM (
  SELECT *, CASE WHEN stripped = '' THEN 0 ELSE len(t) END AS field_count
  FROM (
    SELECT *, string_split_regex(stripped, '[ \t\n\x0b\f\r]+') AS t
    FROM (SELECT *, regexp_replace(value, '[ \t\n\x0b\f\r]+$', '') AS stripped FROM quote_lines)
  )
)
"""

# DuckDB SQL for tests: the valid quotes of ``quote_lines`` (the cleaned table).
VALID_QUOTES_SQL = (
    "SELECT line_id, product, price, field3, market, province, city, quote_date, landed_at FROM ("
    + CLASSIFIED_LINES_SQL
    + ") WHERE is_valid"
)

# DuckDB SQL for tests: the valid quotes of the tab feed ``tab_quote_lines``.
VALID_TAB_QUOTES_SQL = r"""
SELECT line_id, t[1] AS product,
       CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(t[2] AS DECIMAL(18,4)) END AS price,
       t[3] AS field3, t[4] AS market, t[5] AS province, t[6] AS city,
       CASE WHEN regexp_full_match(t[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t[3], '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(t[3], '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(t[3], '%Y/%m/%d') AS DATE)
            WHEN regexp_full_match(t[3], '[0-9]{8}') THEN CAST(try_strptime(t[3], '%Y%m%d') AS DATE)
       END AS quote_date,
       landed_at
FROM (
  SELECT *, string_split(regexp_replace(regexp_replace(value, '\r$', ''), '\t+$', ''), chr(9)) AS t
  FROM tab_quote_lines
)
WHERE len(t) = 6
"""

# DuckDB SQL for tests: the quarantine of rejected white-space lines.
QUARANTINE_BAD_LINES_SQL = (
    "SELECT line_id, feed_file, line_no, value, CAST(field_count AS INTEGER) AS field_count FROM ("
    + CLASSIFIED_LINES_SQL
    + ") WHERE NOT is_valid"
)

# DuckDB SQL for tests: distinct raw line texts with their copy counts.
DEDUP_QUOTE_LINES_SQL = """
SELECT value, count(*) AS copies, min(line_id) AS first_line_id FROM quote_lines GROUP BY value
"""


# The same for the tab feed after repeated texts were reduced to their first line.
CLEAN_TAB_FEED_SQL = (
    "SELECT * FROM (" + VALID_TAB_QUOTES_SQL + ") WHERE line_id IN (SELECT min(line_id) FROM tab_quote_lines GROUP BY value)"
)


def with_quotes(select_sql: str) -> str:
    """Prefix DuckDB SQL with a ``quotes`` CTE holding the valid quotes."""
    return "WITH quotes AS (" + VALID_QUOTES_SQL + ")\n" + select_sql
