"""Session settings, table reading and the shared working folder.

Every job works in UTC: timestamps in the feed are instants, keys are built
from UTC times, and zone-less audit columns hold UTC wall-clock times.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = "local[*]", app_name: str = "scoreline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no web UI."""
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; expressions capture it when analysed."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table, ``<tables_dir>/<name>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, taken from ``spark.checkpoint.dir``.

    Lineage cuts and intermediate tables go there, so every executor can read
    them after a loss.  Only a local-mode session without the setting gets a
    private folder (and the setting) of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="scoreline-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Operators that run Python on executors (Arrow-batched ``mapInPandas`` and
    ``applyInPandas`` steps) need the package there; it is zipped into the
    shared working folder and added with ``addPyFile``, as ``--py-files``
    would.
    """
    import io

    import pyarrow.fs as pafs

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = fresh_dir(spark, "pyfiles") + "/scoreline.zip"
    uri = target if "://" in target else "file://" + local_path(target)
    fs, path = pafs.FileSystem.from_uri(uri)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(buffer.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared working folder for one run."""
    base = shared_dir(spark)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base}/{purpose}/{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table into the shared working folder and read it back: its lineage ends there and its size is known."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python-side file access can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def now_utc() -> _dt.datetime:
    """Current UTC time, zone-less and truncated to whole seconds: the default run time."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
