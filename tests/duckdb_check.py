"""Run a job and its DuckDB SQL on the same table folder and compare the rows."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

from quotelens.plans import assortment, choices, corrections, feed, markets, movements, prices, products, register, repair, series
from quotelens.sources import quotes

TABLES = ("quote_lines", "tab_quote_lines", "province_list", "market_directory")
MODULES = (quotes, feed, markets, products, prices, series, register, assortment, repair, movements, choices, corrections)
# Jobs whose SQL is named for what it computes rather than for the job.
SQL_FOR = {
    "parse_quotes": quotes.VALID_QUOTES_SQL,
    "parse_quotes_tab": quotes.VALID_TAB_QUOTES_SQL,
    "append_market_counts_jdbc": markets.MARKETS_PER_PROVINCE_SQL,
    "upsert_market_counts": markets.MARKETS_PER_PROVINCE_SQL,
    "export_quotes_by_province": quotes.VALID_QUOTES_SQL,
    "clean_feed": quotes.VALID_QUOTES_SQL,
}


def sql_for(name: str) -> str | None:
    if name in SQL_FOR:
        return SQL_FOR[name]
    for module in MODULES:
        sql = getattr(module, name.upper() + "_SQL", None)
        if sql:
            return sql
    return None


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(v, digits: int = 9):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x, digits) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def compare(df, sql: str, folder: str) -> tuple[bool, str]:
    got = Counter(tuple(normalise(v) for v in r) for r in df.collect())
    rel = duck(folder).execute(sql)
    names = [d[0] for d in rel.description]
    exp = Counter(tuple(normalise(v) for v in r) for r in rel.fetchall())
    if df.columns != names:
        return False, f"columns {df.columns} != {names}"
    missing, extra = exp - got, got - exp
    return got == exp, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
