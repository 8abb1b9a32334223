"""Session settings and shared scratch storage.

Jobs that cut lineage or keep intermediate tables write them under the
session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster must
name shared storage.  Only when no folder is configured (local runs and tests)
does :func:`scratch_root` create one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for the jobs in this package: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed shuffle partitions (the
# interchange stop takes a large share of all visits) and broadcasts a join
# side only when its measured size is below the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (seen visits, per-trip visits) can be large: keep it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "headway",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and checkpoints.

    Uses the session's ``spark.checkpoint.dir``; when that is unset (a local
    session) a new private folder is created and registered as the checkpoint
    folder, so ``DataFrame.checkpoint`` works as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under :func:`scratch_root`."""
    root = scratch_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on the same host can open it."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_local_dir(path: str) -> None:
    if is_local(path):
        os.makedirs(local_path(path), exist_ok=True)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, module) -> None:
    """Make a pure-Python package importable by executor Python workers in a
    local session.

    Jobs that run Python on executors (file parsing, sketches) pickle
    functions that refer to this package.  In a local session the package is
    zipped once per application into the scratch folder and added with
    ``addPyFile``.  On a cluster the package is expected to be installed on
    the executors or passed with ``--py-files``, so nothing is done.
    """
    import zipfile
    sc = spark.sparkContext
    package_dir = os.path.dirname(os.path.abspath(module.__file__))
    key = (sc.applicationId, package_dir)
    if key in _SHIPPED or not sc.master.startswith("local") or not is_local(scratch_root(spark)):
        return
    root = os.path.dirname(package_dir)
    name = os.path.basename(package_dir)
    target = local_path(new_scratch_dir(spark, f"pyfiles-{name}"))
    os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, f"{name}.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def ship_headway(spark: SparkSession) -> None:
    import headway
    ship_package(spark, headway)
