"""Session construction and shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session with adaptive execution on and the UI off.

    ``shuffle_partitions`` should be sized so one shuffle partition fits in an
    executor's memory share (see ``shuffle_partitions_for``); adaptive execution
    coalesces small ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 256 * 1024 ** 2,
                           minimum: int = 8) -> int:
    """Shuffle partitions so that a partition of the largest input holds about
    ``partition_bytes`` (default 256 MB) and fits in an executor's memory share.

    Start high and let adaptive execution coalesce small partitions at run time;
    100 TB of input gives about 400,000 partitions.
    """
    return max(minimum, -(-int(input_bytes) // int(partition_bytes)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path set by the deployment.
    Only a local-mode session without the setting gets a fresh temporary folder,
    so tests can run without configuration.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tessera-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise ValueError("spark.checkpoint.dir is not set; jobs that write intermediate "
                     "tables need a shared folder")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}tessera-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one intermediate result feeds several branches and its values
    depend on partition layout (range boundaries, row ids): every branch, and
    every task recomputed after an executor loss, then sees the same rows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
