"""Typing of quote fields and exact numeric helpers.

Prices are kept as ``DECIMAL(18,4)`` so that sums and means do not depend on
row order or binary rounding. Means are taken as an exact decimal sum divided
by a count in double precision, and two-decimal rounding is done with integer
arithmetic so that it is half-up on the exact value, never on a rounded one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,4)"
# A plain decimal literal: optional sign, digits, optional fraction, optional exponent. A line end after it is not part of one.
PRICE_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Accepted quote-date layouts and the Spark datetime pattern for each.
DATE_LAYOUTS = (
    (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"\A[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z", "yyyy/M/d"),
    (r"\A[0-9]{8}\z", "yyyyMMdd"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(token: Column | str) -> Column:
    """Read a price token as ``DECIMAL(18,4)``, rounded half up; anything else is NULL.

    ``NaN``, ``Infinity``, ``2.8d``, ``0x1p3``, ``1,5`` and empty tokens are not
    plain decimal literals and give NULL; so do values that overflow the type.
    """
    tok = _col(token)
    return F.when(tok.rlike(PRICE_PATTERN), tok.try_cast(PRICE_TYPE))


def parse_quote_date(token: Column | str) -> Column:
    """Read ``yyyy-MM-dd``, ``yyyy/M/d`` or ``yyyyMMdd`` as a DATE; invalid dates give NULL."""
    tok = _col(token)
    expr = None
    for pattern, fmt in DATE_LAYOUTS:
        parsed = F.try_to_timestamp(tok, F.lit(fmt)).cast("date")
        expr = F.when(tok.rlike(pattern), parsed) if expr is None else expr.when(tok.rlike(pattern), parsed)
    return expr


def exact_mean(value: Column | str) -> Column:
    """Aggregate: exact decimal sum divided by the count, as a double."""
    v = _col(value)
    return F.sum(v).cast("double") / F.count(v)


def mean_order(value: Column | str) -> Column:
    """Aggregate: a struct that sorts and compares as the exact mean does, for orderings and ties.

    Holds the whole part of sum / count in units of 0.0001, then two groups of 18 further decimal digits. Different
    means of fewer than 10^18 values differ within these digits.
    """
    v = _col(value)
    n = F.count(v).cast("decimal(19,0)")
    units = (F.sum(v) * 10000).cast("decimal(38,0)")
    rest = F.pmod(units, n).cast("decimal(19,0)")
    parts = [F.call_function("div", units - rest, n)]
    for _ in range(2):
        scaled = (rest * F.lit(10**18).cast("decimal(19,0)")).cast("decimal(38,0)")
        parts.append(F.call_function("div", scaled, n))
        rest = F.pmod(scaled, n).cast("decimal(19,0)")
    return F.struct(*(part.alias(f"part{k}") for k, part in enumerate(parts)))


def round_half_up_ratio(numerator: Column, denominator: Column, scale: int = 4, digits: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``digits`` decimals, as a double.

    ``numerator`` is a decimal with ``scale`` fractional digits and
    ``denominator`` a positive integer. The division is done on integers with
    Spark's truncating ``div``, so no intermediate rounding can move the result.
    """
    step = 10 ** (scale - digits)  # numerator units per output unit
    units = (numerator * F.lit(10 ** scale)).cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    magnitude = F.abs(units) * 2 + den * step
    quotient = F.call_function("div", magnitude, den * (2 * step))
    signed = F.when(units < 0, -quotient).otherwise(quotient)
    return signed.cast("double") / F.lit(10 ** digits)
