"""Where jobs keep what they write: a run folder under the cluster's shared checkpoint folder.

Layers, stream checkpoints and staging tables live under
``<spark.checkpoint.dir>/spark_curate/<run id>/``.  The shared folder is read
from the session.  Only a local-mode session without one gets a fresh temporary
folder; on a cluster the setting is required, because a machine-local folder
would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir`` or the context's checkpoint dir."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder such as an HDFS or object-store path"
        )
    local = tempfile.mkdtemp(prefix="spark-curate-")
    sc.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_CONF, local)
    return local


class Workspace:
    """A run folder with named locations for layers, outputs and stream checkpoints."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.run_id = run_id or uuid.uuid4().hex
        self.root = (root or f"{shared_dir(spark)}/spark_curate/{self.run_id}").rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def bronze(self) -> str:
        return self.path("lake", "bronze")

    @property
    def silver(self) -> str:
        return self.path("lake", "silver")

    def gold(self, dimension: str) -> str:
        return self.path("lake", "gold", f"events_by_{dimension}")

    @property
    def production(self) -> str:
        return self.path("gate", "production")

    @property
    def quarantine(self) -> str:
        return self.path("gate", "quarantine")

    @property
    def audit(self) -> str:
        return self.path("gate", "audit")

    @property
    def collection(self) -> str:
        return self.path("search", "collection")

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)

    def staging(self, name: str) -> str:
        return self.path("staging", name)


class Tables:
    """Reads the registry's input tables, one Parquet dataset per name, from a folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}.parquet"

    def read(self, name: str):
        return self.spark.read.parquet(self.path(name))
