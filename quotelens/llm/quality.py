"""Quality rules as a ledger: every rule is evaluated once and its failure is one bit.

A policy is a version with the set of rules that it enforces. Applying another policy, or asking what a
single rule costs, needs only the stored bits and measurements, never the texts again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Each rule's failure as a condition on the measurements. A rule's place is its bit and never changes; new rules go last.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "shouting": "2 * n_upper_words > n_words",
    "exclamations": "5 * n_exclamations > n_words",
}


class Policy(NamedTuple):
    """A version and the names of the rules that it enforces."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("too_few_words", "repeated_words"))
#: Repeated lines are left to line de-duplication, which keeps the rest of the text.
STANDARD = Policy("standard", tuple(rule for rule in RULES if rule != "repeated_lines"))


def _with(value: Column, use) -> Column:
    """use(value) with `value` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _length(values: Column) -> Column:
    return F.size(values).cast("long")


def _repeat_words(words: Column) -> Column:
    """Words covered by runs of three words that occur at least twice.

    Each run is its whole 64-bit hash and its position. Sorted, equal runs are neighbours, so the work grows
    with n log n.
    """
    runs = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, at: F.struct(F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)).alias("run"), at.cast("long").alias("at")),
    )

    def positions(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, k: (x["run"] == F.get(ordered, k + 1)["run"]) | (x["run"] == F.get(ordered, k - 1)["run"]))
        return F.array_sort(F.transform(again, lambda x: x["at"]))

    # A run covers three words, or fewer where the next one starts among them.
    spans = lambda at: F.aggregate(F.transform(at, lambda x, k: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, k + 1) - x, F.lit(3).cast("long")))), F.lit(0).cast("long"), lambda a, b: a + b)
    return _with(_with(F.sort_array(runs), positions), spans)


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of `docs`: its id and the measurements that the rules use, all long.

    Words are runs of characters other than ASCII white space. A null text has no words, and every count
    of it is 0. Other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    words = F.filter(F.split("text", WHITE_SPACE), lambda x: x != "")
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.regexp_replace(x, WHITE_SPACE, "")) > 0)
    counts = _with(
        words,
        lambda w: F.struct(
            _length(w).alias("n_words"),
            _repeat_words(w).alias("n_repeat_words"),
            _length(F.filter(w, lambda x: (F.upper(x) == x) & (F.lower(x) != x) & (F.length(x) > 1))).alias("n_upper_words"),
        ),
    )
    line_counts = _with(lines, lambda x: F.struct(_length(x).alias("n_lines"), (_length(x) - _length(F.array_distinct(x))).alias("n_dup_lines")))
    without = lambda kept: F.length(F.regexp_replace("text", kept, "")).cast("long")
    rows = rows.select("id", counts.alias("words"), line_counts.alias("lines"), without(WHITE_SPACE).alias("word_chars"), without(f"[^{SYMBOLS}]+").alias("n_symbols"), without("[^!]+").alias("n_exclamations"))
    return rows.select(F.col("id").alias(id_col), "words.*", "lines.*", "word_chars", "n_symbols", "n_exclamations")


def ledger(measurements: DataFrame) -> DataFrame:
    """Adds `failures`: bit k is 1 if the rule at place k fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)) for k, condition in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measurements.withColumn("failures", total.cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that only it rejects (it alone costs them).

    Rows are first counted by their failure bits, of which there are few kinds, then the kinds are compared.
    """
    kinds = entries.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("failures")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(Policy("", (rule,)).mask).cast("long").alias("bit")) for rule in policy.rules)))
    each = kinds.select("failures", "count", rules.alias("r")).select("failures", "count", "r.*")
    total = lambda condition: F.sum(F.when(condition, F.col("count")).otherwise(0))
    return each.groupBy("rule").agg(total(F.col("failures").bitwiseAND(F.col("bit")) != 0).alias("fails"), total(F.col("failures") == F.col("bit")).alias("only_this"))


def document_quality(spark: SparkSession, tables: str, policy: Policy = STANDARD) -> DataFrame:
    """Every document's measurements and failure bits, whether it fails the base policy, and whether `policy` keeps it."""
    entries = ledger(measured(read_table(spark, tables, "documents")))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~passes(BASE)).alias("base_failed"), (passes(BASE) & passes(policy)).alias("kept"), "failures")
