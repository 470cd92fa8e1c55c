"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "vigil") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every operator relies on.

    Times are UTC everywhere, so the session zone must be UTC.  The checkpoint
    folder is taken from the cluster's ``spark.checkpoint.dir`` and only
    created here when the session has none (local runs and tests).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    On a cluster this is ``spark.checkpoint.dir``; a local session without one
    gets a fresh folder under the system temp directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="vigil-checkpoints-")
    sc.setCheckpointDir(configured)
    current = sc.getCheckpointDir() or configured
    return current.rstrip("/")


# Folders made by this process.
_FRESH: set[str] = set()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/vigil-{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        local = path[len("file:"):]
        os.makedirs(local, exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    _FRESH.add(path)
    return path


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder in whatever file system it is; callers pass only folders that they made in this process."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def remove_fresh(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``fresh_folder`` made in this process; any other is refused."""
    if path not in _FRESH:
        raise ValueError(f"{path} was not made by this process")
    delete_folder(spark, path)
    _FRESH.discard(path)


_SHIPPED: set[int] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Operators that run pandas kernels on executors need ``vigil`` there too.
    The package is zipped once per SparkContext on the driver, and
    ``addPyFile`` sends it to the executors, the same as ``--py-files``.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="vigil-code-"), "vigil.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(id(sc))
