"""Result tables as folders of immutable snapshots.

A stored table is a folder of ``snapshot=<id>`` sub-folders, each a complete
Parquet copy of the table; ids sort in time order, and readers see only the
newest snapshot. Writing a new snapshot therefore *replaces* the content for
every reader without deleting or rewriting anything in place: a failed or
killed write leaves no half-replaced table, a rerun on the same input gives
the same content, and there is never a read of a folder that the same job is
overwriting. Removing old snapshots is a retention decision for the table's
owner, not for the jobs that write it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_COLUMN = "snapshot"


def default_table_path(spark: SparkSession, name: str) -> str:
    """Location of a result table in the session's warehouse folder."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/quotelens/{name}"


def fresh_table_path(spark: SparkSession, name: str) -> str:
    """A new, empty result-table location in the warehouse, unique to this run."""
    return f"{default_table_path(spark, name)}/run-{new_snapshot_id()}"


def new_snapshot_id() -> str:
    """A snapshot id that sorts after every earlier one (UTC time, then a random suffix)."""
    seconds, nanoseconds = divmod(time.time_ns(), 1_000_000_000)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(seconds))
    return f"{stamp}{nanoseconds:09d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new snapshot of ``table`` and return the snapshot id.

    ``partition_by`` columns become Hive-style folders inside the snapshot,
    so filters on them read only their part.
    """
    snapshot = new_snapshot_id()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table.rstrip('/')}/{SNAPSHOT_COLUMN}={snapshot}")
    return snapshot


def append(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to the plain Parquet table ``table`` and return the whole table read back."""
    df.write.mode("append").parquet(table)
    return df.sparkSession.read.schema(df.schema).parquet(table)


def latest_snapshot(spark: SparkSession, table: str) -> str | None:
    """Id of the newest complete snapshot of ``table``, or None when it has none yet.

    Spark puts a ``_SUCCESS`` file into a folder once all of it is written, also when there were no rows. Only
    these files are listed, so unfinished writes never count and old data files cost nothing.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/{SNAPSHOT_COLUMN}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    ids = [f.getPath().getParent().getName().split("=", 1)[1] for f in found or []]
    return max(ids, default=None)


def read_latest(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame | None:
    """The newest snapshot of ``table`` with the given schema, or None if there is none."""
    snapshot = latest_snapshot(spark, table)
    if snapshot is None:
        return None
    return spark.read.schema(schema).parquet(f"{table.rstrip('/')}/{SNAPSHOT_COLUMN}={snapshot}")


def upsert(
    spark: SparkSession,
    updates: DataFrame,
    table: str,
    keys: Sequence[str],
) -> str:
    """Merge ``updates`` into ``table`` by ``keys`` and write the result as a new snapshot.

    Rows of ``updates`` replace stored rows with the same key; stored rows
    whose key is absent from ``updates`` are kept as they were. Running the
    same merge twice gives the same content.
    """
    current = read_latest(spark, table, updates.schema)
    merged = updates
    if current is not None:
        kept = current.join(updates.select(*keys).distinct(), list(keys), "left_anti")
        merged = updates.unionByName(kept.select(*updates.columns))
    return write_snapshot(merged, table)


def upsert_latest(
    spark: SparkSession,
    updates: DataFrame,
    table: str,
    keys: Sequence[str],
    order: Sequence[str],
) -> str:
    """Merge ``updates`` into ``table`` keeping, per key, the row greatest in ``order``.

    Unlike :func:`upsert`, an older delivery never replaces a newer stored
    row, so merges can run in any order and any number of times.
    """
    current = read_latest(spark, table, updates.schema)
    merged = updates if current is None else updates.unionByName(current.select(*updates.columns))
    others = [c for c in updates.columns if c not in keys and c not in order]
    best = merged.groupBy(*keys).agg(F.max(F.struct(*order, *others)).alias("_best"))
    flat = best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + others])
    return write_snapshot(flat.select(*updates.columns), table)


# Most file systems allow 255 bytes in a folder name, which also holds the column's name. Values that do not fit, or
# that a folder name cannot tell from a missing value, share one marker partition and stay in a data column.
MAX_PARTITION_VALUE_BYTES = 200
LONG_VALUE_PARTITION = "__long_value__"
# Characters that take three bytes in a folder name.
ESCAPED_IN_FOLDER_NAMES = r"""[\x00-\x1F\x7F"#%'*/:=?\\{\[\]^]"""


def write_partitioned_snapshot(df: DataFrame, table: str, column: str) -> str:
    """Write ``df`` as a new snapshot partitioned by ``column``, safe for any value.

    Rows are first gathered by value, so that each partition has few files; Spark splits large partitions.
    Values unfit for a folder name go to the partition :data:`LONG_VALUE_PARTITION` and are kept in
    ``_<column>_value``; :func:`read_partitioned_latest` restores them.
    """
    value = F.col(column)
    folder_bytes = F.octet_length(F.regexp_replace(value, ESCAPED_IN_FOLDER_NAMES, "%00"))
    unfit = (folder_bytes > MAX_PARTITION_VALUE_BYTES) | value.isin("", LONG_VALUE_PARTITION)
    prepared = df.withColumn(f"_{column}_value", F.when(unfit, value)).withColumn(
        column, F.when(unfit, F.lit(LONG_VALUE_PARTITION)).otherwise(value)
    )
    return write_snapshot(prepared.hint("rebalance", column), table, partition_by=[column])


def read_partitioned_latest(spark: SparkSession, table: str, schema: T.StructType, column: str) -> DataFrame | None:
    """The newest snapshot written by :func:`write_partitioned_snapshot`, with ``column`` restored.

    Ordinary values come straight from the partition column, so a filter on ``column`` reads only its partition
    and that of the unfit values.
    """
    stored = T.StructType(schema.fields + [T.StructField(f"_{column}_value", T.StringType())])
    latest = read_latest(spark, table, stored)
    if latest is None:
        return None
    is_unfit = F.col(column).eqNullSafe(F.lit(LONG_VALUE_PARTITION))
    ordinary = latest.where(~is_unfit).select(*schema.names)
    unfit = latest.where(is_unfit).withColumn(column, F.col(f"_{column}_value")).select(*schema.names)
    return ordinary.unionByName(unfit)
