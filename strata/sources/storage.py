"""Shared storage locations for materialised intermediate results and warehouse tables."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Materialised results (checkpoints, job outputs) must live on storage every
    executor can reach, so the folder comes from the session. Only a local-mode
    session with no setting gets a private folder, so tests run without setup;
    on a cluster a missing setting is an error rather than a silent local path.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="strata-")
        _log.warning("spark.checkpoint.dir is unset; using %s for this local session", folder)
        spark.conf.set("spark.checkpoint.dir", folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/strata/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, survives lost executors,
    and unlike a checkpoint leaves a columnar table with file statistics, so
    later scans prune columns and the planner knows its size (for example to
    broadcast it in a join).
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
