"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job in this package is written for: AQE re-plans joins and
# coalesces shuffle partitions at run time, skew join splits hot partitions,
# partition overwrites replace only the partitions written, and timestamps
# are read and written in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

_LOCAL_ROOTS: dict[str, str] = {}


def _expose_package_to_workers() -> None:
    """Let local Python workers import this package (a cluster ships it with --py-files)."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([root] + paths)


def build_session(master: str | None = None, app_name: str = "staylens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults (caller settings win)."""
    _expose_package_to_workers()
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder that the driver and every
    executor can reach; jobs cut lineage and keep streaming state there. Only
    a local session without the setting gets a fresh scratch folder, made once
    per application and reused by every job of that session.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="staylens-ckpt-")
            _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "lineage"))
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whatever file system ``path`` names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint root for intermediate tables of a job."""
    return os.path.join(checkpoint_root(spark), *parts)
