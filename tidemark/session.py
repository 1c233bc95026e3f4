"""Session helpers: shared work folders and lineage cuts.

Jobs that write intermediate tables or checkpoints use the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without
that setting gets a fresh temporary folder, so tests run anywhere while a
cluster never writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "tidemark.work.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder for one run's intermediate or output tables; Spark creates it on writing.

    Uses ``tidemark.work.dir`` when set, otherwise a sub-folder of the shared
    checkpoint folder.
    """
    base = spark.conf.get(WORK_DIR_CONF, None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """The path of a new folder, as ``work_dir`` gives it, that is removed when the block ends."""
    path = work_dir(spark, purpose)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss).

    The frame is persisted while the checkpoint is written, so it is computed
    once rather than once for the action and again for the checkpoint file.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a derived table to the shared work folder and read it back.

    Spark then knows its size when it plans a join: small tables are broadcast, larger ones are not.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
