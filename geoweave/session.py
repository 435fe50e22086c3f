"""Session helpers: building a session and locating the shared store."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "geoweave.store.dir"


def build_session(master: str | None = None, app: str = "geoweave",
                  shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs expect (AQE on, UI off, UTC)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20000",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def spread(df):
    """Round-robin the rows over the session's cores when ``df`` is small (a small file
    is one split), so Python batch work runs in parallel.  Larger inputs have
    enough splits and are left as they are, with no extra shuffle.  Only the
    planner's size estimate is read; no job runs."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    split = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes"))
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df.repartition(cores) if size < cores * split else df


def broadcast_if_small(df, max_rows: int):
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else
    unchanged (a shuffled join).  Counting must be cheap: pass a checkpointed
    or otherwise materialized frame."""
    from pyspark.sql import functions as F
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A cluster names it in ``spark.checkpoint.dir``.  Only a local-mode session
    with no setting gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="geoweave-ckpt-"))
    return sc.getCheckpointDir()


def store_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for tables the jobs write: ``geoweave.store.dir`` or a folder in
    the one that ``spark.checkpoint.dir`` names, so that later sessions find them."""
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        own = checkpoint_dir(spark)
        root = (spark.conf.get("spark.checkpoint.dir", None) or own).rstrip("/") + "/geoweave-store"
        spark.conf.set(STORE_CONF, root)
    return "/".join([root.rstrip("/"), *parts]) if parts else root
