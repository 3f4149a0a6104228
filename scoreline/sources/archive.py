"""Landed documents packed into few large files for each month.

A feed lands thousands of small objects, which are slow to list and open one by
one.  The archive holds their bytes unchanged in Parquet files, by the UTC month
in which they landed.  Every run writes one folder that holds in full each month
that gained objects; the newest complete folder of a month counts, so a failed
or repeated run neither loses an object nor holds it twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.session import stored, use_utc
from scoreline.sources.bronze import read_bytes
from scoreline.sources.tables import commit, committed_folders, remove_written, subfolders, written_folder

_SCHEMA = "object_key string, landed_at timestamp, landed_month string, size_bytes long, body binary"


def month_folders(spark: SparkSession, archive: str) -> tuple[dict[str, str], list[str]]:
    """The folder that counts for every month, and those that newer ones have replaced."""
    newest, replaced = {}, []
    for run in committed_folders(spark, archive):
        for name in subfolders(spark, f"{archive}/{run}"):
            if name in newest:
                replaced.append(newest[name])
            newest[name] = f"{archive}/{run}/{name}"
    return {name.removeprefix("month="): folder for name, folder in newest.items()}, replaced


def read_archive(spark: SparkSession, archive: str, months: list[str] | None = None) -> DataFrame:
    """All archived documents, or those of some months (``yyyy-MM``), whose files alone are then opened.

    Columns: object_key, landed_at, landed_month, size_bytes and body (the bytes as landed).
    """
    folders = [f for m, f in month_folders(spark, archive)[0].items() if months is None or m in months]
    return spark.read.schema(_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], _SCHEMA)


def pack_objects(landed: DataFrame, root: str, archive: str) -> int:
    """Add the landed objects that the archive does not hold yet; returns how many.

    ``landed`` has object_key and landed_at of objects under ``root``.  Each
    packed document is compared with its object, by size and digest, before
    the new files count.  Month folders replaced by an earlier run are removed
    if this application wrote them; those replaced now stay for readers that
    have begun.
    """
    spark = landed.sparkSession
    use_utc(spark)
    held = read_archive(spark, archive)
    new = stored(landed.dropDuplicates(["object_key"]).join(held.select("object_key"), "object_key", "left_anti").select(
        "object_key", "landed_at", F.date_format("landed_at", "yyyy-MM").alias("landed_month")), "new-objects")
    months = [r["landed_month"] for r in new.select("landed_month").distinct().collect()]
    if not months:
        return 0
    bodies = read_bytes(new, root).withColumn("size_bytes", F.octet_length("body").cast("long"))
    before = read_archive(spark, archive, months)
    folder = written_folder(f"{archive}/{len(committed_folders(spark, archive)):08d}_{uuid.uuid4().hex[:8]}")
    # rebalancing puts a small month into one file and splits a large one
    before.unionByName(bodies).withColumn("month", F.col("landed_month")).hint("rebalance", F.col("month")) \
        .write.partitionBy("month").parquet(folder)

    def described(rows: DataFrame) -> DataFrame:
        return rows.select("object_key", F.octet_length("body").alias("size"), F.sha2("body", 256).alias("digest"))

    packed = spark.read.parquet(folder)
    differs = described(read_bytes(new, root)).join(described(packed), ["object_key", "size", "digest"], "left_anti").first()
    if differs or packed.count() != before.count() + new.count():
        raise RuntimeError(f"documents packed under {folder} differ from their objects: {differs}")
    _, replaced = month_folders(spark, archive)
    commit(spark, folder)
    remove_written(spark, replaced)
    return new.count()
