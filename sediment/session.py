"""Session defaults and the shared work folder.

Operators never depend on these defaults: every job accepts the caller's
``SparkSession``.  ``build_session`` is a convenience for scripts and tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "sediment") -> SparkSession:
    """A session with adaptive execution on, the UI off and a UTC clock."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names shared storage and is used as is.  Only
    when it is unset (a local session, a test) is a fresh local folder made
    and registered, so that ``checkpoint()`` and written work tables have a
    home.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = _context(spark)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        if not spark.conf.get("spark.master", "local").startswith("local") or spark.conf.get("spark.master", "local").startswith("local-cluster"):
            raise ValueError(f"on a cluster, {CHECKPOINT_CONF} must name a folder that all machines share")
        root = tempfile.mkdtemp(prefix="sediment-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect)
    session, where the ``spark.checkpoint.dir`` setting alone applies."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/sediment-out/{job}/{uuid.uuid4().hex}"
