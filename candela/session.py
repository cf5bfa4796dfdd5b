"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE re-plans joins and coalesces shuffle
# partitions at run time, and splits skewed join partitions; UTC keeps date
# arithmetic on timestamps independent of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "candela",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep intermediate tables there, so it must be a
    folder every executor can reach (HDFS, S3, ...). It is read from the
    session; when only the SQL setting is present it is also installed as the
    SparkContext checkpoint directory.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not conf_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a shared folder")
            # Local mode runs on one machine, so a fresh local folder is shared
            # by every task.
            conf_dir = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(conf_dir)
    return conf_dir or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder and return the copy.

    The rows are computed once: they are cached while the checkpoint is
    written (a plain checkpoint would compute them a second time to write
    them) and uncached afterwards. The returned DataFrame reads the written
    copy, so its lineage is cut and lost executors cannot change it.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


@contextmanager
def cached(df: DataFrame):
    """Keep ``df`` cached (memory, spilling to disk) while several outputs read it."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()
