"""Session helpers: the shared checkpoint folder used to cut lineage.

Iterative jobs (label propagation, sigma clipping, the similarity search)
cut their lineage each round with ``DataFrame.checkpoint()``, which writes to
the cluster's shared checkpoint folder (``spark.checkpoint.dir``). Only when
that is unset does the library name one, inside the session's warehouse
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    The cluster's ``spark.checkpoint.dir`` is used when set. Where it is
    unset, a ``_checkpoints`` folder in the session's warehouse folder
    (``spark.sql.warehouse.dir``, shared storage on a cluster) is set as the
    checkpoint folder, so iterative jobs still cut their lineage on shared
    storage rather than on a machine-local disk.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and return it with a short lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
