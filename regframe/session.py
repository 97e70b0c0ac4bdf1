"""Session helpers: building a session, shipping the package, and the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()
_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def build_session(
    master: str = "local[*]",
    app_name: str = "regframe",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings these jobs assume: UTC clock, AQE, Arrow, no web UI.

    ``shuffle_partitions`` is left to Spark unless given: AQE coalesces small shuffle
    partitions at run time, so the default stays large enough for a cluster. Local tests
    pass a small number.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``regframe`` importable on executors, whatever their working directory.

    The package is zipped once per Spark application and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app_id = sc.applicationId
    if app_id in _SHIPPED:
        return
    folder = tempfile.mkdtemp(prefix="regframe-pyfiles-")
    archive = os.path.join(folder, "regframe.zip")
    root = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(_PACKAGE_DIR):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for name in filenames:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app_id)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written tables and stream state.

    Reads ``spark.checkpoint.dir``. A local session without it gets a private folder, which is
    then set as its checkpoint folder; a cluster session without it is an error, because a
    machine-local folder is not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="regframe-work-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work folder, for one run's output."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
