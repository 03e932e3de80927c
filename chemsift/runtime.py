"""Session helpers: checkpoint folder, materialization, parallelism, sized joins."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift import settings


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one
    already set on the context).  Only a local-mode session with no folder
    configured gets a private temporary one; a cluster without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chemsift-ckpt-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/chemsift-work/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows and partitions twice
    (positions computed from per-partition counts) and to keep a recomputation
    after a lost executor from re-running expensive upstream work.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def set_aside(df: DataFrame) -> DataFrame:
    """As :func:`materialize`, in compressed Parquet files.

    They take a fraction of the disk, but the rows come back in other partitions and
    in another order.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parallelism(spark: SparkSession) -> int:
    return max(int(spark.sparkContext.defaultParallelism), 1)


def spread(df: DataFrame, part_rows: int | None = None) -> DataFrame:
    """Round-robin a frame over the cluster when one partition holds much more than its share.

    Rows of a Parquet row group are never split, so even a large table can arrive in
    one task, with any number of empty ones beside it.  The rows are counted by
    partition for this; evenly dealt inputs pass through without a shuffle.
    Rows are dealt by their values: dealing them in turn would first sort the full
    partition, in the memory of its one task.  With ``part_rows``, there are enough
    partitions for each to get about that many rows at most.
    """
    n = parallelism(df.sparkSession)
    sizes = [row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    if max(sizes, default=0) * n > 2 * sum(sizes):
        return df.repartition(max(n, -(-sum(sizes) // (part_rows or sum(sizes)))), *[F.col(f"`{c}`") for c in df.columns])
    return df


def join_sized(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = settings.MAX_BROADCAST_ROWS) -> DataFrame:
    """Join, broadcasting ``small`` only after checking that it is small.

    The count runs on ``small`` as given; callers pass materialized or cheap
    frames.  Above ``limit`` rows the join is left to a shuffle.
    """
    if small.count() <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def new_id() -> str:
    return uuid.uuid4().hex


def ship_package(spark: SparkSession) -> None:
    """Make the ``chemsift`` package importable by Python workers, once per context.

    Arrow-batched operators (``mapInArrow``, pandas UDFs) run package code in
    worker processes; the package is zipped and added with ``addPyFile`` so
    executors on other machines can import it too.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_chemsift_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="chemsift-pkg-"), "chemsift.zip")
    with zipfile.ZipFile(zip_path, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(zip_path)
    sc._chemsift_shipped = True
