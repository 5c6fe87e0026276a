"""Session helpers: where to materialise intermediate tables."""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    A folder already set on the SparkContext is used as it is. A session on one
    machine that names none gets a new local one; a cluster has to name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors can reach")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="checkpoints-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared folder and continue from it.

    This cuts the lineage of a table that several later joins reuse: a lost
    executor costs a re-read rather than a recomputation from the raw exports,
    and each join reads only the columns it needs.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def found(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern, on any file system Spark can read."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [str(f.getPath()) for f in files or []]


def state_folder(spark: SparkSession, data_dir: str) -> str:
    """Where jobs over ``data_dir`` keep the tables that later runs resume or merge into.

    ``spark.personlink.output.dir`` names the folder. Without it, state lies in
    the application's checkpoint folder and lasts as long as the application.
    """
    base = spark.conf.get("spark.personlink.output.dir", None) or checkpoint_dir(spark) + "/personlink-output"
    return f"{base.rstrip('/')}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def publish(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write ``df`` as the new version of the table ``name`` and continue from it.

    Other jobs read it with :func:`published`. Earlier versions stay as they
    are, so nobody loses a table while reading it.
    """
    spark = df.sparkSession
    path = f"{state_folder(spark, data_dir)}/{name}/version={time.time_ns():020d}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def published(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The latest complete version of a table that a job over ``data_dir`` has published."""
    complete = found(spark, f"{state_folder(spark, data_dir)}/{name}/version=*/_SUCCESS")
    return spark.read.parquet(max(complete).removesuffix("/_SUCCESS")) if complete else None


def spread(df: DataFrame) -> DataFrame:
    """Give a narrow scan at least the cluster's default parallelism.

    A table stored as one large row group scans in a single task; the regular
    expressions of standardisation then run on one core. Inputs that already
    have enough partitions (any large table) are left as they are, so no
    shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
