"""Session helpers: the shared work folder for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names a folder every executor can reach, and all stream
    checkpoints, staged tables and job outputs go below it. When the setting is absent, a
    local session gets a fresh folder, set so that later calls agree; on a cluster this is an
    error, as executors couldn't reach such a folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors can reach")
    made = tempfile.mkdtemp(prefix="trendlens-")
    spark.sparkContext.setCheckpointDir(made)
    spark.conf.set("spark.checkpoint.dir", made)
    return made


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work folder for one run of one job."""
    path = os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by the session's Python workers.

    Operators that run Python on executors (``mapInPandas`` helpers, stateful
    processors) are pickled by reference to their module, so a worker must be able to
    import it. The package is zipped once per application into the work folder and
    added with ``addPyFile``, and its folder is put on the path of the Python processes
    started for later functions; where the package is installed on every executor this
    is harmless.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    target = os.path.join(work_dir(spark), f"trendlens-{uuid.uuid4().hex[:8]}.zip")
    local = target.replace("file:", "", 1) if target.startswith("file:") else target
    if "://" in local:
        local = os.path.join(tempfile.mkdtemp(prefix="trendlens-zip-"), os.path.basename(target))
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(local)
    # Python processes Spark starts on this machine (local executors, the driver-side
    # helpers of stateful processors) take their path from the functions' environment.
    current = sc.environment.get("PYTHONPATH")
    sc.environment["PYTHONPATH"] = parent if not current else f"{parent}{os.pathsep}{current}"
    _SHIPPED.add(app)
