"""Session settings and job working folders.

Jobs write intermediate and output tables below the shared folder the cluster
names in ``spark.checkpoint.dir``; every executor and a restarted driver can
see it. Only when a session has no such folder (a local test) is one created.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    # Order times carry offsets or are meant as UTC; dates are UTC dates.
    "spark.sql.session.timeZone": "UTC",
}


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Put the session in UTC, which every date and hour bucket assumes."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "orderpulse", master: str | None = None, **conf) -> SparkSession:
    """A session configured for these jobs: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return ensure_utc(builder.getOrCreate())


def shared_root(spark: SparkSession) -> str:
    """The shared working folder: the session's checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the folder set on the context). When
    neither is set, as in a local test, a fresh folder is created and set as
    the checkpoint folder so that ``DataFrame.checkpoint`` works too; on a
    cluster that is an error, because executors would not see the folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="orderpulse-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/orderpulse/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def input_state(spark: SparkSession, base: str) -> str:
    """Names, sizes and times of the tables' files below a folder.

    Part of the key of everything that is stored once per application, so
    changed inputs are not answered from old results.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    state, folders = [], [root]
    while folders:
        for status in fs.listStatus(folders.pop()):
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                state.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(state)).encode()).hexdigest()
