"""Where jobs write the tables, models and streaming checkpoints they produce.

Jobs that persist intermediate or final tables write below one shared root folder.
On a cluster that root is the folder named by ``spark.checkpoint.dir`` (a shared file
system such as HDFS or an object store), so every executor sees the same files and a
lost executor never takes a written table with it.  Only when the session names no
such folder (a local test session) does the library set one of its own.

Every run writes into a fresh sub-folder, so a job never overwrites or deletes files
that another run produced.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session configuration, then the
    checkpoint folder set on the SparkContext.  If neither is set, a local folder is
    created and registered as the checkpoint folder in a session on a single machine
    (a ``local`` master); on a cluster a missing setting is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="paddock-")
        _log.warning(
            "%s is not set; using the local folder %s, which only suits a single machine",
            CHECKPOINT_CONF,
            root,
        )
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder path for one run of ``job`` below :func:`work_root`."""
    return f"{work_root(spark)}/paddock/{job}/{uuid.uuid4().hex}"
