"""Session-level helpers: where jobs write, and small file-system checks.

Every job that writes output or cuts lineage works under the shared folder
that the cluster names in ``spark.checkpoint.dir``. A job never invents a
machine-local folder on a cluster; only when the setting is absent (a local
test session) does it create one and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset in a
    local session, a fresh folder is created and registered so that
    ``DataFrame.checkpoint`` works too; on a cluster an unset value is an error.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="ledgerline-")
        spark.conf.set(CHECKPOINT_KEY, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/ledgerline/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used by iterative jobs so each round starts from stored data rather than
    an ever-growing plan, and so a lost executor does not replay every round.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a plain file rather than a folder."""
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath)) and not fs.getFileStatus(jpath).isDirectory()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, jpath = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file at ``path`` (overwriting an earlier one)."""
    fs, jpath = _hadoop_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
