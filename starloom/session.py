"""Where jobs keep the files they write.

Jobs that store tables, checkpoints or stream state write below the shared folder
the cluster names in ``spark.checkpoint.dir``. The folder is read from the running
session; only when none is configured (a laptop or a test) is a private one made.
Each run takes its own sub-folder so concurrent runs never share state.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, configuring a private one if it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="starloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/starloom/{name}-{uuid.uuid4().hex[:12]}"


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path``.

    Only a missing path or an empty folder counts as no. A table that cannot be read is an error: taken
    for a missing one, it would be written anew over its old rows.
    """
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
