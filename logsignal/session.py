"""Session helpers: the shared working folder and lineage cuts.

Intermediate tables and checkpoints go under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage, so they survive the loss of an
executor). Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import gc
import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating one only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an object-store or HDFS folder) before running jobs"
            )
        root = tempfile.mkdtemp(prefix="logsignal-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            # Some sessions refuse runtime changes to core settings; the
            # context's checkpoint folder set below is then the record.
            pass
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one intermediate table."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared folder.

    Iterative jobs call this every few rounds so that plans stay short and a
    lost executor recomputes from the checkpoint, not from the raw input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Let Python workers run this package's functions without installing it there.

    Operators that run Python on executors (pandas UDFs, Arrow batches) call
    this first: functions of the package are then sent with their code instead
    of by name, so no files have to reach the workers.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def free_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of queries that nothing refers to any more.

    Spark does so when the driver collects its garbage, which a driver with little
    to do may put off for long. Jobs of several large steps call this in between.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch table this run created with :func:`scratch_path` (nothing else)."""
    root = checkpoint_root(spark)
    if not path.startswith(root + "/"):
        raise ValueError("only scratch paths created under the checkpoint folder can be removed")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
