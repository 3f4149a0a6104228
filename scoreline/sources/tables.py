"""Stored tables: typed creation, reads by name and versioned publication.

Parquet tables cannot be updated in place, and a reader must never see one
half-written table or, for the pairs that belong together (silver teams and
matches, the two gold tables), one new table next to one old one.  Each
publication therefore writes all its tables into a new version folder
``<root>/v=<n>/<table>`` and only then writes the commit marker
``<root>/v=<n>/_COMMITTED``.  Readers take the highest committed version, so a
failed run leaves the earlier version readable.  One writer per root is
assumed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scoreline.schemas import TABLE_KEYS, TABLE_NOT_NULL, TABLE_SCHEMAS, ddl

COMMIT_MARKER = "_COMMITTED"
_VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            n = int(name[len(_VERSION_PREFIX):])
            marker = status.getPath().suffix("/" + COMMIT_MARKER)
            out.append((n, bool(fs.exists(marker))))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the highest committed version under ``root``, or None."""
    committed = [n for n, ok in _versions(spark, root) if ok]
    if not committed:
        return None
    return f"{root.rstrip('/')}/{_VERSION_PREFIX}{committed[-1]:08d}"


def publish(spark: SparkSession, root: str, frames: dict[str, DataFrame]) -> str:
    """Write all ``frames`` as one new version, then commit it; returns its folder.

    The tables are written by concurrent Spark jobs (one driver thread each),
    so their stages overlap.  If any write fails, no marker is written and
    readers keep the earlier version.
    """
    existing = _versions(spark, root)
    n = (existing[-1][0] + 1) if existing else 1
    folder = written_folder(f"{root.rstrip('/')}/{_VERSION_PREFIX}{n:08d}")

    def write(item: tuple[str, DataFrame]) -> None:
        name, frame = item
        frame.write.mode("errorifexists").parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        for done in [pool.submit(write, item) for item in frames.items()]:
            done.result()
    commit(spark, folder)
    return folder


def commit(spark: SparkSession, folder: str) -> None:
    """Mark a folder as complete; readers ignore folders without the marker."""
    marker, fs = _fs(spark, f"{folder}/{COMMIT_MARKER}")
    fs.create(marker, False).close()


def subfolders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders under ``root``, in order; none if it does not exist."""
    path, fs = _fs(spark, root)
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()) if fs.exists(path) else []


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete folders under ``root``, in order."""
    return [name for name in subfolders(spark, root) if _fs_exists(spark, f"{root}/{name}/{COMMIT_MARKER}")]


def earlier_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of the committed versions before the current one, oldest first."""
    return [f"{root.rstrip('/')}/{_VERSION_PREFIX}{n:08d}" for n, ok in _versions(spark, root) if ok][:-1]


_WRITTEN: set[str] = set()


def written_folder(folder: str) -> str:
    """Note that this application creates the folder, so that it may remove it later."""
    _WRITTEN.add(folder)
    return folder


def remove_written(spark: SparkSession, folders: list[str]) -> list[str]:
    """Remove those of the folders that this application created, or whose parent it did; returns the others, untouched.

    The commit marker goes first, so that no reader takes up a folder that is
    being removed.
    """
    for folder in [f for f in folders if f in _WRITTEN or f.rsplit("/", 1)[0] in _WRITTEN]:
        for part in (f"{folder}/{COMMIT_MARKER}", folder):
            path, fs = _fs(spark, part)
            fs.delete(path, True)
        _WRITTEN.discard(folder)
    return [f for f in folders if _fs_exists(spark, f)]


def _fs_exists(spark: SparkSession, path: str) -> bool:
    at, fs = _fs(spark, path)
    return bool(fs.exists(at))


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the current committed version under ``root``."""
    folder = current_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{folder}/{name}")


def is_published(spark: SparkSession, root: str) -> bool:
    return current_version(spark, root) is not None


# ---------------------------------------------------------------- catalog tables

def init_tables(spark: SparkSession, database: str, location: str,
                schemas: dict[str, T.StructType] | None = None) -> DataFrame:
    """Create the namespace and the five typed tables if absent; report their columns.

    ``schemas`` overrides the built-in schema of a table (e.g. to match tables
    that already exist elsewhere).  Keys and required columns are recorded as
    table properties for the constraint checks.  Running it again changes
    nothing and keeps existing rows.  Returns (table_name, position,
    column_name, data_type).
    """
    merged = dict(TABLE_SCHEMAS)
    merged.update(schemas or {})
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}'")
    for name, schema in merged.items():
        keys = ";".join(",".join(k) for k in TABLE_KEYS.get(name, []))
        required = ",".join(TABLE_NOT_NULL.get(name, []))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({ddl(schema)}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{name}' "
            f"TBLPROPERTIES ('keys' = '{keys}', 'not_null' = '{required}')"
        )
    return describe_tables(spark, database, list(merged))


def describe_tables(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """One row per column of each table, positions from 1 in table order."""
    frames = []
    for name in names:
        fields = spark.table(f"`{database}`.`{name}`").schema.fields
        frames.append(
            spark.createDataFrame(
                [(name, i + 1, f.name, f.dataType.simpleString().upper()) for i, f in enumerate(fields)],
                "table_name STRING, position INT, column_name STRING, data_type STRING",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def register_parquet_table(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Register existing Parquet data as an external table of the catalog.

    A table already registered under the name is pointed at ``path`` (only the
    catalog entry changes; no data is touched).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}"):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {qualified}")
        return
    schema = spark.read.parquet(path).schema
    spark.sql(f"CREATE TABLE {qualified} ({ddl(schema)}) USING parquet LOCATION '{path}'")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a stored table by name, every row and column as stored."""
    return spark.table(name)


def table_properties(spark: SparkSession, qualified_name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
    return {r["key"]: r["value"] for r in rows}


__all__ = [
    "publish", "read_published", "current_version", "is_published", "init_tables",
    "describe_tables", "register_parquet_table", "scan_table", "table_properties",
]
