"""The bronze layer: landed feed documents as objects under a prefix.

Objects are named ``<prefix>/matches_<yyyyMMdd'T'HHmmss'Z'>.json`` and hold one
(usually pretty-printed) JSON document each, byte for byte as fetched.

Spark's file sources skip names starting with ``_`` or ``.``, even when named
explicitly, but such objects (temporary uploads, error pages) are part of the
prefix and must be listed, read and quarantined like any other.  Objects are
therefore listed, read and written through an Arrow filesystem (local, S3, GCS
or HDFS by URI), on the executors: neither keys nor bodies pass through the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from scoreline.functions.keys import DEFAULT_PREFIX, snapshot_key
from scoreline.operators.elements import is_json_object, is_one_json_value
from scoreline.session import ship_package, stored


def _filesystem(root: str):
    import pyarrow.fs as pafs

    if root.startswith("file:") and not root.startswith("file://"):
        root = "file://" + root[len("file:"):]
    fs, base = pafs.FileSystem.from_uri(root if "://" in root else f"file://{root}")
    return fs, base.rstrip("/")


def _lister(root: str, recursive: bool):
    """Lists folders: the objects in them and, unless `recursive`, the folders in them too."""
    def list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.fs as pafs

        fs, base = _filesystem(root)
        for batch in batches:
            for folder in batch["object_key"]:
                found = fs.get_file_info(pafs.FileSelector(f"{base}/{folder}", recursive=recursive, allow_not_found=True))
                for at in range(0, len(found), 10_000):
                    part = [f for f in found[at:at + 10_000] if not recursive or f.type == pafs.FileType.File]
                    yield pd.DataFrame({"object_key": [f.path[len(base) + 1:] for f in part],
                                        "is_folder": [f.type == pafs.FileType.Directory for f in part]})
    return list_folders


def list_objects(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per object under the prefix: ``object_key``; none for a missing prefix.

    One task lists the prefix's own level into the shared working folder.
    Sub-folders (a date-partitioned layout, for example) are then listed
    recursively, spread over the tasks.
    """
    ship_package(spark)
    columns = "object_key string, is_folder boolean"
    top = spark.createDataFrame([(prefix.strip("/"),)], "object_key string")
    level = stored(top.mapInPandas(_lister(root, recursive=False), columns), "listing")
    folders = level.where("is_folder").select("object_key").repartition(spark.sparkContext.defaultParallelism)
    return level.where("not is_folder").unionByName(folders.mapInPandas(_lister(root, recursive=True), columns)).select("object_key")


def _reader(root: str, decoded: bool = True):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _filesystem(root)
        for batch in batches:
            for at, key in enumerate(batch.column("object_key").to_pylist()):
                with fs.open_input_stream(f"{base}/{key}") as stream:
                    body = stream.read()
                if decoded:
                    body = body.decode("utf-8", errors="replace")
                yield pa.RecordBatch.from_arrays([*batch.slice(at, 1).columns, pa.array([body])], names=[*batch.schema.names, "body"])
    return read


def read_objects(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every object under the prefix as ``(object_key, body)``.

    Bodies are read on executors, one at a time: a task never holds several.
    """
    ship_package(spark)
    return read_texts(list_objects(spark, root, prefix), root)


def _with_bodies(keys: DataFrame, root: str, decoded: bool) -> DataFrame:
    ship_package(keys.sparkSession)
    body = StructField("body", StringType() if decoded else BinaryType())
    spread = keys.repartition(keys.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(_reader(root, decoded), StructType([*keys.schema.fields, body]))


def read_texts(keys: DataFrame, root: str) -> DataFrame:
    """The rows of ``keys``, each with the text of the object that its object_key names as ``body``.

    Join other columns to the keys before reading.  Spark judges the size of
    what is read by the keys alone, so in a later join it may take all bodies
    for a small table and send them through the driver.
    """
    return _with_bodies(keys, root, decoded=True)


def read_bytes(keys: DataFrame, root: str) -> DataFrame:
    """Like ``read_texts``, with bodies as the bytes they are."""
    return _with_bodies(keys, root, decoded=False)


def _writer(root: str):
    def write(documents: Iterator[tuple[str, str]]) -> Iterator[int]:
        fs, base = _filesystem(root)
        for key, body in documents:
            path = f"{base}/{key}"
            fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
            with fs.open_output_stream(path) as out:
                out.write(body.encode("utf-8"))
            yield 1
    return write


def write_objects(documents: DataFrame, root: str) -> int:
    """Write each ``(object_key, body)`` row as one object; returns the number written.

    Writes are idempotent (a retried task rewrites the same bytes under the
    same names), so a lost executor is harmless.  Rows of an RDD reach Python
    in batches of a few MB, however large the bodies are; Arrow batches hold
    up to 10,000 rows.
    """
    ship_package(documents.sparkSession)
    return documents.select("object_key", "body").rdd.mapPartitions(_writer(root)).sum()


def land_documents(payloads: DataFrame, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Land fetched payloads unchanged as timestamped documents under ``root/prefix``.

    ``payloads`` has ``body``, ``fetched_at`` and ``source_key`` (any id of the
    payload that orders payloads fetched within one second).  Payloads of the
    same second share a key; the one with the greatest ``source_key`` is
    written.  Returns ``(object_key, source_key, body)`` per written key.
    """
    keyed = payloads.select(snapshot_key("fetched_at", prefix).alias("object_key"), "source_key", "body")
    w = Window.partitionBy("object_key").orderBy(F.col("source_key").desc())
    chosen = keyed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    fs, base = _filesystem(root)
    fs.create_dir(f"{base}/{prefix.strip('/')}", recursive=True)
    write_objects(chosen, root)
    return chosen


def scan_documents(objects: DataFrame) -> DataFrame:
    """Objects whose whole body is a JSON object, with the size of ``matches``.

    Columns: object_key, n_matches (0 when missing, null or empty),
    has_matches_key (present, even if null).  Other objects get no row.
    """
    return objects.where(is_json_object("body")).select(
        "object_key",
        F.coalesce(F.size(F.from_json("body", "matches ARRAY<STRING>")["matches"]), F.lit(0)).cast("int").alias("n_matches"),
        F.coalesce(F.array_contains(F.json_object_keys("body"), "matches"), F.lit(False)).alias("has_matches_key"),
    )


def corrupt_documents(objects: DataFrame) -> DataFrame:
    """Objects whose body is not a JSON object, with the reason, for quarantine.

    ``empty`` (nothing but white space), ``not_json`` (not valid JSON: cut-off
    text, HTML), ``not_object`` (valid JSON that is not an object).
    Columns: object_key, reason, body.
    """
    blank = F.col("body").rlike(r"^\s*$")
    reason = F.when(blank, "empty").when(is_one_json_value("body"), "not_object").otherwise("not_json")
    return objects.where(~is_json_object("body")).select("object_key", reason.alias("reason"), "body")


def set_aside_corrupt(objects: DataFrame, rejects_path: str) -> DataFrame:
    """Append the objects that are no JSON object, body and all, to a rejects table; returns all it holds.

    Columns: object_key, reason (see ``corrupt_documents``) and body.
    """
    corrupt_documents(objects).write.mode("append").parquet(rejects_path)
    return objects.sparkSession.read.parquet(rejects_path)
