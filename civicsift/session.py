"""Session helpers: recommended settings and the shared work folder.

Jobs that persist intermediate results (checkpoints, stored tables) write under
the folder the cluster names in ``spark.checkpoint.dir``; that folder must be
shared by all executors.  Nothing here picks a machine-local folder.
"""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_intermediates: ContextVar[str | None] = ContextVar("intermediates", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured on the session.

    When none is set, local mode gets a fresh folder on this machine (all
    executors share it); on a cluster this raises, because a job that must cut
    lineage or store tables cannot guess a folder every executor can reach.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    if spark.sparkContext.master.startswith("local"):
        # In local mode every executor runs in this one process, so a folder
        # on this machine is shared by all of them.
        local_dir = tempfile.mkdtemp(prefix="civicsift-checkpoints-")
        spark.sparkContext.setCheckpointDir(local_dir)
        return local_dir
    raise RuntimeError(
        "spark.checkpoint.dir is not set; configure a folder shared by all executors"
    )


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder, unique to this call."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/civicsift/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Remove what :func:`stored` writes inside the block when it ends, but for results marked to keep."""
    folder = work_folder(spark, "intermediates")
    token = _intermediates.set(folder)
    try:
        yield
    finally:
        _intermediates.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        free_shuffles(spark)


def free_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished queries removed, which Spark does once their plans are garbage."""
    gc.collect()
    spark._jvm.System.gc()


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs the reader a file read, not a
    recomputation, and every later use sees the same rows.  Within
    :func:`intermediates` the table goes when the block ends, unless ``keep`` is set.
    """
    path, folder = work_folder(df.sparkSession, name), _intermediates.get()
    if folder and not keep:
        path = f"{folder}/{path.rsplit('/', 1)[-1]}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps read the same rows twice and must see identical
    values even if executors are lost and tasks are re-run.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
