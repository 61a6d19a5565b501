"""Session set-up and the shared work folder jobs write their tables to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast of small
# sides, partition coalescing, skew-join splitting), UTC for any timestamp
# rendering, and no web UI. Shuffle partitions are sized by adaptive
# coalescing towards 256 MB; scans split files at 256 MB. Skewed join
# partitions are split even when that costs an extra shuffle, since one key
# (a hot seller, a reloaded file) may hold a large share of all rows. The
# broadcast threshold stays at Spark's checked 10 MB default.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "mercato",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and written tables.

    It is the session's ``spark.checkpoint.dir``. When that is unset the
    session's warehouse folder is used, which on a cluster is shared storage
    as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
        path = os.path.join(path.removeprefix("file:"), "_mercato")
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return os.path.join(shared_dir(spark), job, uuid.uuid4().hex[:12])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at the shared folder if not set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))
    return spark.sparkContext.getCheckpointDir()


def materialise(spark: SparkSession, df, job: str, name: str = "data"):
    """Write ``df`` below the shared folder and read it back.

    Cuts the lineage before iterative work (model fitting, repeated scans) so
    every iteration reads compact Parquet instead of recomputing the plan,
    and a lost executor recomputes from the written files.
    """
    path = os.path.join(run_dir(spark, job), name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def storage(spark: SparkSession, name: str):
    """Hadoop path and file system of ``name``: any storage that the session reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; a missing one has none."""
    path, fs = storage(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def read_text(spark: SparkSession, name: str) -> str:
    """A small text file."""
    path, fs = storage(spark, name)
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, name: str, text: str) -> None:
    """Write a small text file that readers see whole or not at all."""
    path, fs = storage(spark, name)
    draft = storage(spark, f"{name}.{uuid.uuid4().hex[:8]}.draft")[0]
    stream = fs.create(draft)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if not fs.rename(draft, path):
        raise FileExistsError(name)


def stored_versions(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> list[int]:
    """Numbered subfolders of ``folder`` that hold ``marker``, ascending."""
    def complete(name: str) -> bool:
        path, fs = storage(spark, f"{folder}/{name}/{marker}")
        return fs.exists(path)
    return sorted(int(name) for name in file_names(spark, folder) if name.isdigit() and complete(name))
