"""Where jobs keep the tables they write: a shared folder named by the session.

On a cluster every executor must reach what a job writes, so output roots come from
``spark.checkpoint.dir``.  Only a local session without that setting gets a private temporary
folder, which later jobs of the same application share.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{_CHECKPOINT_KEY} must name a shared folder on a cluster")
        root = _LOCAL_ROOTS.get(spark.sparkContext.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="ridepulse-")
            _LOCAL_ROOTS[spark.sparkContext.applicationId] = root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared root for one job's output."""
    return f"{shared_root(spark)}/ridepulse/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where the jobs over one folder of tables keep a common table, run after run."""
    return f"{shared_root(spark)}/ridepulse/{name}/{hashlib.md5(tables_dir.rstrip('/').encode()).hexdigest()}"


def tracker_log_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the jobs over one folder of tables keep their common tracker log."""
    return lasting_dir(spark, tables_dir, "tracker_log")


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """A Parquet table that a job keeps at ``path``, or None before its first write."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
