"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock, ANSI arithmetic, AQE on.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for tests and single-machine runs (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tidewater")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    Only a local-mode session without one gets a private temporary folder;
    on a cluster the setting is required, because a machine-local folder
    would not survive the loss of an executor."""
    base = spark.sparkContext.getCheckpointDir()
    if base is None:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
        elif spark.sparkContext.master.startswith("local"):
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = spark.sparkContext.getCheckpointDir()
    return base[len("file:"):] if base.startswith("file:") else base


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder, for
    results that several later steps read."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job output under the session's checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/work/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()
_ZIP: list[str] = []


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python workers (pandas UDFs and
    grouped solvers run its functions inside tasks): zip it once per process
    and add it with ``addPyFile`` once per SparkContext, as ``--py-files``
    would.  Executors that already have it installed are unaffected."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    if not _ZIP:
        root = os.path.dirname(os.path.abspath(__file__))
        folder = tempfile.mkdtemp(prefix="tidewater-pkg-")
        path = os.path.join(folder, "tidewater.zip")
        with zipfile.ZipFile(path, "w") as zf:
            for d, _, files in os.walk(root):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(d, f)
                        zf.write(full, os.path.relpath(full, os.path.dirname(root)))
        _ZIP.append(path)
    sc.addPyFile(_ZIP[0])
    _SHIPPED.add(id(sc))
