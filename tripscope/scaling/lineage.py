"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, which all executors share.

    ``spark.checkpoint.dir`` is required except in local mode, which defaults to a temp directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tripscope-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate the SQL aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    aggregates = [expr(f"{sql} AS {name}") for name, sql in metrics.items()]
    return checkpoint(df.observe(observation, *aggregates)), observation.get


def checkpoint_with_count(df: DataFrame, weight: str = "1") -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows, weighted by the SQL expression ``weight``."""
    checkpointed, metrics = checkpoint_with_metrics(df, total=f"sum({weight})")
    return checkpointed, metrics["total"] or 0
