"""Spark session defaults and the shared working folder.

Every job in this package runs on a plain ``SparkSession``. ``build_session``
creates one with the settings the jobs are designed for: adaptive query
execution (runtime coalescing and skew-join splitting), a UTC session clock so
zoneless timestamps never shift, and no web UI.

Jobs that persist intermediate results (merged marts, exports, streaming
checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage so that any
executor, and a restarted driver, can read what another wrote.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming dedup and per-customer aggregates keep state for every key
    # seen; RocksDB keeps it on local disk with incremental checkpoints.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "audiencelab",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the package's defaults.

    ``shuffle_partitions`` should be sized so one shuffle partition holds
    roughly 100-200 MB at the target scale; on a laptop the core count is fine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local-mode session without
    the setting gets a fresh private folder, since there every task runs on
    this machine; on a cluster the setting is required.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "jobs can persist tables and streaming progress"
        )
    root = tempfile.mkdtemp(prefix="audiencelab-")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and return it read back.

    Used where many queries read one expensive intermediate: they then scan
    the stored rows instead of re-deriving (and re-planning) them, and a lost
    executor costs a re-read, not a recomputation from the raw sources. Parquet
    lets each reader fetch only the columns it uses.
    """
    path = f"{new_work_dir(df.sparkSession, 'stored')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder below the shared root for one run."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    # The root may be a URI such as ``file:/...`` or ``hdfs://...``; let the
    # Hadoop file system resolve it rather than treating it as a local name.
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)
    return path
