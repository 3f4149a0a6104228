"""Publishing a result to a relational database for reporting tools.

The table is replaced, never appended to: Spark's overwrite mode with
``truncate`` keeps the table's definition and grants and empties it inside the
write.  The connection (URL, driver, credentials) comes from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_jdbc(frame: DataFrame, url: str, table: str, options: dict[str, str] | None = None) -> None:
    """Replace the contents of ``table`` with ``frame``."""
    writer = frame.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table) \
        .option("truncate", "true")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, options: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` back through the same connection."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
