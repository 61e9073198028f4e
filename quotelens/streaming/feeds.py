"""Streaming jobs over quote lines as feed files land.

Sources are folders that delivered line files (Parquet with the columns of
:data:`quotelens.sources.quotes.LINE_SCHEMA`) land in; the schema is declared,
never inferred. Every job takes a checkpoint folder, so a stopped job
resumes from its last committed micro-batch:

* :func:`start_ingest` appends typed quotes and rejected lines through Spark's
  file sink, whose commit log makes each micro-batch visible exactly once;
* :func:`start_markets_per_province` keeps the set of (province, market)
  pairs in the state store and merges updated counts into a result table;
* :func:`start_daily_product_prices` keeps a running count and sum per
  (quote date, province, product); readers see a day once its lateness limit
  has passed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotelens.sinks import tables as table_sink
from quotelens.sources.quotes import (
    LINE_SCHEMA,
    QUOTE_COLUMNS,
    classify_lines,
    validation_reason,
)

# Columns of the ingest sink: a quote's typed fields, or a rejected line's origin.
INGEST_COLUMNS = QUOTE_COLUMNS + ("feed_file", "line_no", "value", "field_count", "reason", "outcome")
OUTCOME_QUOTE = "quote"
OUTCOME_REJECT = "reject"


def read_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the line files landing in ``source``, oldest first."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def ingested_rows(lines: DataFrame) -> DataFrame:
    """Classify streamed lines into typed quotes and rejects with an ``outcome`` column."""
    classified = validation_reason(classify_lines(lines))
    outcome = F.when(F.col("is_valid"), F.lit(OUTCOME_QUOTE)).otherwise(F.lit(OUTCOME_REJECT))
    return classified.select(*INGEST_COLUMNS[:-1], outcome.alias("outcome"))


def start_ingest(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every landed line to ``sink``, partitioned by ``outcome`` (quote or reject).

    Lines are parsed once; the file sink's commit log guarantees that a
    micro-batch re-run after a failure never shows its rows twice.
    """
    rows = ingested_rows(read_line_stream(spark, source, max_files_per_trigger))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("outcome")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
    )
    return _trigger(writer, available_now).start()


def ingested_quotes(spark: SparkSession, sink: str) -> DataFrame:
    """The cleaned quotes written by :func:`start_ingest` (committed batches only)."""
    return spark.read.parquet(sink).where(F.col("outcome") == OUTCOME_QUOTE).select(*QUOTE_COLUMNS)


def ingested_rejects(spark: SparkSession, sink: str) -> DataFrame:
    """The quarantined lines written by :func:`start_ingest` (committed batches only)."""
    return spark.read.parquet(sink).where(F.col("outcome") == OUTCOME_REJECT).select(
        "line_id", "feed_file", "line_no", "value", "field_count"
    )


MARKET_COUNT_SCHEMA = T.StructType(
    [T.StructField("province", T.StringType()), T.StructField("market_count", T.LongType())]
)


def start_markets_per_province(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep distinct markets per province current in ``table`` as lines land.

    The state store keeps each (province, market) pair once, so late or
    repeated lines never count a market twice and counts never go down.
    Each micro-batch's updated counts are merged into ``table`` by province;
    re-running a batch merges the same rows again, which changes nothing.
    """
    quotes = classify_lines(read_line_stream(spark, source, max_files_per_trigger)).where("is_valid")
    counts = quotes.select("province", "market").dropDuplicates(["province", "market"]).groupBy(
        "province"
    ).agg(F.count(F.lit(1)).alias("market_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            table_sink.upsert(batch.sparkSession, batch, table, ["province"])

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def published_market_counts(spark: SparkSession, table: str) -> DataFrame:
    """The latest published markets-per-province counts."""
    latest = table_sink.read_latest(spark, table, MARKET_COUNT_SCHEMA)
    if latest is None:
        return spark.createDataFrame([], MARKET_COUNT_SCHEMA)
    return latest


DAILY_TOTALS_SCHEMA = (
    "quote_date date, province string, product string, quote_count long, price_sum decimal(28,4), "
    "last_landed timestamp_ntz, batch long"
)


def daily_price_totals(lines: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Running count and price sum per (quote_date, province, product) of the lines read so far.

    A valid priced quote counts when it landed before midnight at the start of ``quote_date + lateness_days``.
    All other lines share one group without a quote date, so that ``last_landed`` shows how far the feed has come.
    """
    in_time = F.col("landed_at") < F.date_add("quote_date", lateness_days).cast("timestamp_ntz")
    counted = F.col("is_valid") & F.col("price").isNotNull() & in_time
    series = [F.when(counted, F.col(c)).alias(c) for c in ("quote_date", "province", "product")]
    return (
        classify_lines(lines)
        .select(*series, F.when(counted, F.col("price")).cast("decimal(18,4)").alias("price"), "landed_at")
        .groupBy("quote_date", "province", "product")
        .agg(F.count("price").alias("quote_count"), F.sum("price").alias("price_sum"), F.max("landed_at").alias("last_landed"))
    )


def start_daily_product_prices(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    lateness_days: int = 7,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the daily totals of every (quote_date, province, product) in ``sink`` as lines land.

    The state store holds one running total per series and day, so files may land in any order. Each
    micro-batch appends the totals that it changed under its batch number; a batch that runs again after a
    failure appends the same rows, of which readers use one. A ``sink`` belongs to one ``checkpoint``.
    """
    spark.createDataFrame([], DAILY_TOTALS_SCHEMA).write.mode("append").parquet(sink)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(sink)

    totals = daily_price_totals(read_line_stream(spark, source, max_files_per_trigger), lateness_days)
    writer = totals.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def published_daily_prices(
    spark: SparkSession, sink: str, lateness_days: int = 7, feed_ended: bool = False
) -> DataFrame:
    """Daily means per province and product of the days that are final.

    A day is final once a line has landed at or after its lateness limit, or when the feed has ended. A quote
    that landed in time but was read later corrects its day.
    """
    totals = spark.read.schema(DAILY_TOTALS_SCHEMA).parquet(sink)
    series = (
        totals.where(F.col("quote_date").isNotNull())
        .groupBy("quote_date", "province", "product")
        .agg(F.max_by(F.struct("quote_count", "price_sum"), "batch").alias("newest"))
    )
    if not feed_ended:
        reached = totals.select(F.max("last_landed")).scalar()
        series = series.where(F.date_add("quote_date", lateness_days).cast("timestamp_ntz") <= reached)
    return series.select(
        "quote_date",
        "province",
        "product",
        "newest.quote_count",
        (F.col("newest.price_sum").cast("double") / F.col("newest.quote_count")).alias("mean_price"),
    )


def lateness_limit(quote_date: dt.date, lateness_days: int = 7) -> dt.datetime:
    """The first arrival time at which a quote for ``quote_date`` is too late."""
    return dt.datetime.combine(quote_date + dt.timedelta(days=lateness_days), dt.time())
