"""Session settings and the shared work folder.

Jobs that write files (sinks, checkpoints, stored tables) put them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  On a local
session without that setting a fresh folder under the system temporary
directory is taken; a cluster session without it is refused, because a
machine-local folder would not be visible to the executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the workloads of this library at any scale: adaptive
# execution re-plans shuffles from runtime sizes (coalescing small partitions,
# splitting skewed join partitions), timestamps are read as UTC, and
# streaming state lives in RocksDB so that it can exceed executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "textkv",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` applied (caller's conf wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for files this library writes (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return _strip_file_scheme(current)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="textkv-")
    sc.setCheckpointDir(local)
    return _strip_file_scheme(sc.getCheckpointDir() or local)


def _strip_file_scheme(path: str) -> str:
    path = path.rstrip("/")
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`shared_dir` for one job run."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Operators that run Python on the executors (Arrow batch functions, the
    named-file writer, user functions) call this.  The package is zipped in
    memory, written to the shared folder and added with ``addPyFile``, which
    distributes it to every executor.
    """
    import io
    import zipfile

    import pyarrow.fs as pafs

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{new_run_dir(spark, 'pkg')}/textkv.zip"
    fs, path = (pafs.FileSystem.from_uri(target) if "://" in target
                else (pafs.LocalFileSystem(), target))
    with fs.open_output_stream(path) as out:
        out.write(buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)
