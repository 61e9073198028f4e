"""Import of delivered quote text files into the cleaned quotes table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelens.sinks.tables import read_latest, write_snapshot
from quotelens.sources.quotes import QUOTE_SCHEMA, classify_lines, conform, validation_reason

# Opening a small file takes about as long as reading this much. Spark assumes 4 MB, which makes a task of 32 files.
OPEN_COST = "256k"
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"

# The cleaned quotes table with the file of each quote; readers of the plain table can read it too.
IMPORTED_SCHEMA = T.StructType([T.StructField("feed_file", T.StringType()), *QUOTE_SCHEMA.fields])


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every text file below ``folder``; ``feed_file`` is the path relative to it.

    ``line_id`` is unique but not dense, and ``landed_at`` is the file's modification time. Spark passes over files
    and folders whose names start with a dot or an underscore.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath().rstrip("/")
    # Spark gives the path as a URL, in which a plus sign stands for itself.
    url_path = F.regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    file_path = F.url_decode(F.replace(url_path, F.lit("+"), F.lit("%2B")))
    return spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.substr(file_path, F.lit(len(root) + 2)).alias("feed_file"),
        F.lit(None).cast("int").alias("line_no"),
        "value",
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )


def import_text_files(spark: SparkSession, folder: str, quotes_table: str, quarantine_table: str) -> DataFrame:
    """Write the typed quotes of all text files below ``folder``, and the rejected lines with their reason.

    Returns the quotes written. Deliveries are many small files, which cost more to open than to read. So each is
    opened and its lines parsed once, by tasks that take hundreds of small files. The parsed lines are kept on disk
    until both tables are written, and the tables get few, larger files.
    """
    lines = validation_reason(classify_lines(read_text_files(spark, folder)))
    rejected_text = F.when(~F.col("is_valid"), F.col("value")).alias("value")
    parsed = lines.select(*IMPORTED_SCHEMA.names, "is_valid", rejected_text, "field_count", "reason").persist(StorageLevel.DISK_ONLY)
    usual_cost = spark.conf.get(OPEN_COST_SETTING)
    spark.conf.set(OPEN_COST_SETTING, OPEN_COST)
    try:
        rejected = parsed.where(~F.col("is_valid")).select("feed_file", "value", "field_count", "reason")
        write_snapshot(conform(parsed.where("is_valid"), IMPORTED_SCHEMA).hint("rebalance"), quotes_table)
        write_snapshot(rejected.hint("rebalance"), quarantine_table)
    finally:
        spark.conf.set(OPEN_COST_SETTING, usual_cost)
        parsed.unpersist()
    return read_latest(spark, quotes_table, IMPORTED_SCHEMA)
