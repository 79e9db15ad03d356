"""Reading the legacy register and inspection history over JDBC, and appending
catalogue rows to a JDBC table.

Reads are split into ``num_partitions`` ranges of a numeric column so every
executor pulls its own slice; the register's text columns should be fetched as
raw bytes (``CAST(... AS VARCHAR(n) CHARACTER SET OCTETS)`` or the database's
equivalent in ``query``) so that ``functions.text`` decodes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, query: str, partition_column: str,
              lower: int, upper: int, num_partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """A partitioned JDBC read of ``query`` (used as a derived table)."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) src")
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower)).option("upperBound", str(upper))
              .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                num_partitions: int = 10, properties: dict[str, str] | None = None) -> None:
    """Append rows with batched inserts from at most ``num_partitions``
    concurrent connections. To append each catalogue row exactly once across
    retries, give the target a unique key on the upload's seq and append
    through a staging table merged by that key."""
    writer = (df.coalesce(num_partitions).write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table).option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
