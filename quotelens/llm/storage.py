"""Intermediate tables in the folder that all executors share, and the input tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """`df` written once as Parquet in the shared checkpoint folder and read back.

    It cuts the lineage and survives lost executors. The files stay: the returned rows are read from
    them later, and whoever owns the checkpoint folder clears it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")
