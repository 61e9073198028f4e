"""Column expressions that cut raw feed lines into fields.

The feed's white space is the ASCII set space, tab, LF, VT, FF and CR. The
ideographic space U+3000 is *not* white space for field splitting, so a line
that uses it as a separator has too few fields. All expressions here are
built-in Spark functions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed white space as a Java regex character class: space, TAB, LF, VT, FF, CR.
WHITESPACE = r"[ \t\n\x0B\f\r]"
# The same set plus the ideographic space, used where names are normalised.
WIDE_WHITESPACE = r"[ \t\n\x0B\f\r\x{3000}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(value: Column | str) -> Column:
    """Remove leading and trailing feed white space (``F.trim`` only removes spaces)."""
    return F.regexp_replace(_col(value), r"\A" + WHITESPACE + r"+|" + WHITESPACE + r"+\z", "")


def whitespace_tokens(value: Column | str) -> Column:
    """Split a line on runs of white space, as if the trailing run were removed first.

    A line that starts with white space yields an empty first token, and an
    empty or blank line yields one empty token.
    """
    return drop_trailing_empty(split_on_whitespace(value))


def split_on_whitespace(value: Column | str) -> Column:
    """Split the raw line on runs of white space (a trailing run leaves one empty token)."""
    return F.split(_col(value), WHITESPACE + "+", -1)


def drop_trailing_empty(tokens: Column | str) -> Column:
    """Drop the single empty token a trailing run of white space leaves after a split.

    Splitting the raw line and dropping that token gives the tokens of the
    line with its trailing white space removed, in one regular-expression
    pass instead of two.
    """
    t = _col(tokens)
    last = F.size(t)
    return F.when((last > 1) & (F.get(t, last - 1) == ""), F.slice(t, 1, last - 1)).otherwise(t)


def strip_tab_line_end(value: Column | str) -> Column:
    """Remove one trailing carriage return, then every trailing tab."""
    return F.regexp_replace(F.regexp_replace(_col(value), r"\r\z", ""), r"\t+\z", "")


def tab_tokens(value: Column | str) -> Column:
    """Split a line on single tabs, keeping inner and leading empty fields."""
    return F.split(strip_tab_line_end(value), "\t", -1)


def remove_all_whitespace(value: Column | str) -> Column:
    """Drop every white space character, including U+3000, from a name."""
    return F.regexp_replace(_col(value), WIDE_WHITESPACE, "")
