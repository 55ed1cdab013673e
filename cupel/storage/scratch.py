"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cupel.session import is_local_mode
from cupel.storage.formats import read_files, write_files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path accessible to all executors.

    In local mode, falls back to a temporary directory if no checkpoint directory is configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/cupel-{sc.applicationId}/{purpose}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates lineage, and the result survives executor loss. Unlike a checkpoint, it is
    columnar and has a known size, so downstream steps benefit from column pruning and Spark
    broadcasts it only if it is actually small.
    """
    path = make_scratch_path(rows.sparkSession, purpose)
    write_files(rows, path)
    return read_files(rows.sparkSession, [path], rows.schema)
