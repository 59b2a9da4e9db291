"""Where jobs keep intermediate tables, checkpoints and stream state.

Everything goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  Only when the session names none, as on a
single machine or in tests, is a scratch folder created for it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from a scratch folder only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        configured = tempfile.mkdtemp(prefix="ethospark-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ethospark-{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back.

    Like a checkpoint this cuts the lineage, but the compressed columns take a fraction of its
    disk, and Spark knows their size when it plans a join.
    """
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system (local or Hadoop URI)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for a table folder or a single file.

    The stream source lists a folder or a glob; a single Parquet file is
    turned into a glob that matches only that file.
    """
    if is_directory(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"
