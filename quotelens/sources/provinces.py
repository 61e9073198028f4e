"""Reader for the province list file.

The province of a line is its first white-space token. Empty, blank and
indented lines have an empty first token and are not entries. Repeated
provinces stay as separate entries, and no folding is done: ``河南`` and
``河南省`` are different provinces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelens.functions.text import whitespace_tokens


def province_tokens(province_lines: DataFrame) -> DataFrame:
    """Every line with ``tokens`` (white-space split) and ``first_token``."""
    tokens = whitespace_tokens("value")
    staged = province_lines.select("line_no", "value", tokens.alias("tokens"))
    return staged.withColumn("first_token", F.get(F.col("tokens"), 0))


def read_province_list(province_lines: DataFrame) -> DataFrame:
    """List entries ``line_no, province``: the non-empty first token of each line."""
    return (
        province_tokens(province_lines)
        .where(F.col("first_token") != "")
        .select("line_no", F.col("first_token").alias("province"))
    )


def read_province_file(spark: SparkSession, path: str) -> DataFrame:
    """Read province list text files into ``line_no, value`` rows.

    Lines are numbered in scan order within each file. A province list is a
    short hand-kept file, so numbering per file costs one small sort per file.
    """
    raw = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    order = Window.partitionBy("_file").orderBy("_pos")
    return raw.select(F.row_number().over(order).cast("int").alias("line_no"), "value")
