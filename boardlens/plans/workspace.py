"""Where jobs put their intermediate and scratch outputs.

Everything goes under the session's checkpoint directory, which a cluster
points at shared storage (``spark.checkpoint.dir``).  Only a local-mode
session without one (as in tests) gets a new local directory; elsewhere a
missing setting is an error.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        else:
            local = tempfile.mkdtemp(prefix="boardlens-")
            log.warning("no spark.checkpoint.dir set; using local folder %s", local)
            sc.setCheckpointDir(local)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
