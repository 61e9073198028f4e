"""The market register: current state, history, renames, and its match with the quotes.

A register revision belongs to a ``market_code``; the latest revision (greatest
``revised_at``, then greatest ``revision_id``) is the current state. The
current state is a grouped maximum over a struct, which Spark combines per
task, so a code with many revisions costs no more than one with few.
Registered names are matched to quoted names after removing leading and
trailing white space from the registered name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.text import strip_whitespace
from quotelens.plans.markets import markets_per_province
from quotelens.sources.quotes import with_quotes

# The same result in DuckDB SQL, for tests: the current revision of each market code.
MARKET_DIRECTORY_CURRENT_SQL = """
SELECT market_code, revision_id, market, province, city, category, status, revised_at FROM (
  SELECT *, row_number() OVER (PARTITION BY market_code ORDER BY revised_at DESC, revision_id DESC) AS rn
  FROM market_directory
) WHERE rn = 1
"""


def market_directory_current(directory: DataFrame) -> DataFrame:
    """One row per ``market_code``: its latest revision, copied verbatim (NULLs stay NULL)."""
    latest = directory.groupBy("market_code").agg(
        F.max(F.struct("revised_at", "revision_id", "market", "province", "city", "category", "status")).alias("_r")
    )
    return latest.select(
        "market_code",
        F.col("_r.revision_id").alias("revision_id"),
        F.col("_r.market").alias("market"),
        F.col("_r.province").alias("province"),
        F.col("_r.city").alias("city"),
        F.col("_r.category").alias("category"),
        F.col("_r.status").alias("status"),
        F.col("_r.revised_at").alias("revised_at"),
    )


def _by_revision() -> Window:
    return Window.partitionBy("market_code").orderBy("revised_at", "revision_id")


def market_directory_history(directory: DataFrame) -> DataFrame:
    """Every revision with its validity interval ``[valid_from, valid_to)`` and ``is_current``."""
    order = _by_revision()
    nxt = F.lead("revised_at").over(order)
    is_last = F.lead("revision_id").over(order).isNull()
    return directory.select(
        "revision_id",
        "market_code",
        "market",
        "province",
        "city",
        "status",
        F.col("revised_at").alias("valid_from"),
        nxt.alias("valid_to"),
        is_last.alias("is_current"),
    )


MARKET_DIRECTORY_HISTORY_SQL = """
SELECT revision_id, market_code, market, province, city, status, revised_at AS valid_from,
       lead(revised_at) OVER w AS valid_to, lead(revision_id) OVER w IS NULL AS is_current
FROM market_directory WINDOW w AS (PARTITION BY market_code ORDER BY revised_at, revision_id)
"""


def market_renames(directory: DataFrame) -> DataFrame:
    """Each change of a market's trimmed name between consecutive revisions."""
    order = _by_revision()
    named = directory.select(
        "market_code", "revision_id", "revised_at", strip_whitespace("market").alias("new_name")
    ).withColumn("old_name", F.lag("new_name").over(order))
    return named.where(F.col("old_name").isNotNull() & (F.col("old_name") != F.col("new_name"))).select(
        "market_code", "revision_id", "old_name", "new_name", "revised_at"
    )


MARKET_RENAMES_SQL = r"""
SELECT market_code, revision_id, old_name, new_name, revised_at FROM (
  SELECT market_code, revision_id, revised_at, nm AS new_name,
         lag(nm) OVER (PARTITION BY market_code ORDER BY revised_at, revision_id) AS old_name
  FROM (SELECT *, regexp_replace(market, '^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$', '', 'g') AS nm FROM market_directory)
) WHERE old_name IS NOT NULL AND old_name <> new_name
"""


def registered_markets_without_quotes(directory: DataFrame, quotes: DataFrame) -> DataFrame:
    """Current register entries whose (province, trimmed name) has no valid quote."""
    current = market_directory_current(directory).withColumn("market", strip_whitespace("market"))
    quoted = quotes.select("province", "market").distinct()
    return current.join(quoted, ["province", "market"], "left_anti").select(
        "market_code", "province", "market", "status"
    )


REGISTERED_MARKETS_WITHOUT_QUOTES_SQL = with_quotes(
    "SELECT market_code, province, nm AS market, status FROM (SELECT *, regexp_replace(market, "
    "'^[ \\t\\n\\x0b\\f\\r]+|[ \\t\\n\\x0b\\f\\r]+$', '', 'g') AS nm FROM (" + MARKET_DIRECTORY_CURRENT_SQL + ")) c "
    "WHERE NOT EXISTS (SELECT 1 FROM quotes q WHERE q.province = c.province AND q.market = c.nm)"
)


def quoted_markets_not_registered(quotes: DataFrame, directory: DataFrame) -> DataFrame:
    """Quoted (province, market) pairs that match no register revision, with their quote counts."""
    registered = directory.select("province", strip_whitespace("market").alias("market")).distinct()
    counts = quotes.groupBy("province", "market").agg(F.count(F.lit(1)).alias("quote_count"))
    return counts.join(registered, ["province", "market"], "left_anti")


QUOTED_MARKETS_NOT_REGISTERED_SQL = with_quotes(
    "SELECT province, market, count(*) AS quote_count FROM quotes q WHERE NOT EXISTS (SELECT 1 FROM market_directory d "
    "WHERE d.province = q.province AND regexp_replace(d.market, '^[ \\t\\n\\x0b\\f\\r]+|[ \\t\\n\\x0b\\f\\r]+$', '', 'g') "
    "= q.market) GROUP BY province, market"
)


def registered_vs_quoted_markets(directory: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per province: current register entries not closed, against markets seen in quotes."""
    current = market_directory_current(directory)
    registered = current.groupBy("province").agg(
        F.count_if(F.col("status").isNull() | (F.col("status") != "closed")).alias("registered_count")
    )
    quoted = markets_per_province(quotes).withColumnRenamed("market_count", "quoted_count")
    joined = registered.join(quoted, "province", "full_outer")
    return joined.select(
        "province",
        F.coalesce("registered_count", F.lit(0)).alias("registered_count"),
        F.coalesce("quoted_count", F.lit(0)).alias("quoted_count"),
    )


REGISTERED_VS_QUOTED_MARKETS_SQL = with_quotes(
    "SELECT coalesce(r.province, q.province) AS province, coalesce(r.n, 0) AS registered_count, "
    "coalesce(q.n, 0) AS quoted_count FROM (SELECT province, count(*) FILTER (WHERE status IS NULL OR "
    "status <> 'closed') AS n FROM (" + MARKET_DIRECTORY_CURRENT_SQL + ") GROUP BY province) r FULL OUTER JOIN "
    "(SELECT province, count(DISTINCT market) AS n FROM quotes GROUP BY province) q ON r.province = q.province"
)


def quotes_with_register_state(quotes: DataFrame, directory: DataFrame) -> DataFrame:
    """Every valid quote with the register entry of its market that was in force when it landed.

    A market code answers to each name it has borne, from the revision that first gave it, even after a rename.
    For each name the revisions form one timeline of disjoint intervals, so a quote meets at most one of them.
    When several codes answer to a name, the latest revision counts. Quotes without an entry keep nulls.
    """
    names = directory.groupBy("market_code", "province", strip_whitespace("market").alias("market")).agg(
        F.min(F.struct("revised_at", "revision_id")).alias("_named")
    )
    states = directory.select("market_code", "revision_id", "revised_at", "category", "status")
    timeline = Window.partitionBy("province", "market").orderBy("revised_at", "revision_id")
    in_force = (
        names.join(states, "market_code")
        .where(F.struct("revised_at", "revision_id") >= F.col("_named"))
        .withColumn("_until", F.lead("revised_at").over(timeline))
        .drop("_named")
    )
    q, r = quotes.alias("q"), in_force.alias("r")
    same_market = (F.col("q.province") == F.col("r.province")) & (F.col("q.market") == F.col("r.market"))
    landed = F.col("q.landed_at")
    then = (F.col("r.revised_at") <= landed) & (F.col("r._until").isNull() | (landed < F.col("r._until")))
    return q.join(r, same_market & then, "left").select(
        "q.line_id", "q.province", "q.market", "q.product", "q.price",
        "r.market_code", "r.revision_id", "r.category", "r.status",
    )


QUOTES_WITH_REGISTER_STATE_SQL = with_quotes(
    "SELECT line_id, province, market, product, price, market_code, revision_id, category, status FROM ("
    "SELECT q.*, d.market_code, d.revision_id, d.category, d.status, row_number() OVER (PARTITION BY q.line_id "
    "ORDER BY d.revised_at DESC NULLS LAST, d.revision_id DESC) AS rn FROM quotes q LEFT JOIN (market_directory n "
    "JOIN market_directory d ON d.market_code = n.market_code) ON n.province = q.province "
    "AND regexp_replace(n.market, '^[ \\t\\n\\x0b\\f\\r]+|[ \\t\\n\\x0b\\f\\r]+$', '', 'g') = q.market "
    "AND n.revised_at <= q.landed_at AND d.revised_at <= q.landed_at) WHERE rn = 1"
)
