"""Session settings and the shared work folder.

Jobs that write state (stream checkpoints, saved models, output tables) place
it under the folder the cluster names in ``spark.checkpoint.dir``. The folder
must be shared storage on a cluster; a private one is only made for a local
session that has none configured.
"""

from __future__ import annotations

import functools
import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Settings for a local session: adaptive execution re-plans joins and
# partition counts at run time; the web UI stays off.
LOCAL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "tabprep",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with this library's defaults; ``master`` None keeps the launcher's choice."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(LOCAL_DEFAULTS)
    if master and master.startswith("local"):
        # In local mode the driver JVM runs every task.
        settings["spark.driver.memory"] = os.environ.get("TABPREP_DRIVER_MEMORY", "12g")
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering it with the SparkContext.

    Reads ``spark.checkpoint.dir``. Only a local session without one gets a
    fresh private folder; a cluster session without one is an error, because
    state written to one machine's disk does not survive losing that machine.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="tabprep-local-")
    sc.setCheckpointDir(folder)
    return os.path.dirname(sc.getCheckpointDir().rstrip("/"))


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the session's checkpoint folder, registering it first.

    The rows are written to shared storage and the lineage is cut, so later
    reads neither repeat the work before it nor depend on executors staying up.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


# HotSpot compiles no method above 8,000 bytes, and runs larger ones several times slower.
# Steps whose single generated method would exceed this limit run as several smaller ones.
METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")


def wide_rows(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Runs a job ``(spark, folder)`` so that steps over many columns stay compiled code.

    The session's own setting is back in place when the job returns.
    """

    @functools.wraps(job)
    def run(spark: SparkSession, folder: str) -> DataFrame:
        name, limit = METHOD_LIMIT
        before = spark.conf.get(name)
        spark.conf.set(name, limit)
        try:
            return job(spark, folder)
        finally:
            spark.conf.set(name, before)

    return run


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work root: ``<checkpoint dir>/tabprep/<parts...>``."""
    root = ensure_checkpoint_dir(spark)
    return "/".join([root, "tabprep", *[p.strip("/") for p in parts]])


def output_folder(spark: SparkSession, name: str, source: str) -> str:
    """A work folder for ``name`` computed from ``source``: one per source path and library version."""
    from tabprep import __version__

    tag = hashlib.md5(f"{__version__}:{os.path.abspath(source)}".encode()).hexdigest()[:12]
    return work_folder(spark, "tables", f"{name}-{tag}")


def fresh_work_folder(spark: SparkSession, *parts: str) -> str:
    """A work folder with a unique last part, for one run's output."""
    return work_folder(spark, *parts, uuid.uuid4().hex[:12])
