"""Session settings and the shared folder jobs write to.

Jobs write tables and exports under the folder the cluster names in spark.checkpoint.dir,
which every executor can reach. Only a local-mode session without that setting (tests,
a laptop) gets a fresh private folder of its own.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # state of streams on local disks: its size is not bounded by memory
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "resalelens", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on; the cluster's own settings win when given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set to a private folder only in local mode when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="resalelens-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder, e.g. work_dir(spark, "exports", "script")."""
    root = spark.conf.get("spark.resalelens.workDir", None) or checkpoint_dir(spark) + "/resalelens"
    return "/".join([root.rstrip("/"), *parts])


def lasting_dir(spark: SparkSession, *parts: str) -> str:
    """A folder that every session with the same settings finds again.

    Spark puts checkpoints in a new subfolder for each session, so this one lies beside them.
    """
    root = spark.conf.get("spark.resalelens.workDir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return "/".join([(root or checkpoint_dir(spark).rsplit("/", 1)[0]).rstrip("/"), "lasting", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder under work_dir, for one run's output."""
    return work_dir(spark, *parts, uuid.uuid4().hex)
