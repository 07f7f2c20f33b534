"""Database reads over JDBC, split into parallel ranges of a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              split_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1, fetch_size: int = 10000) -> DataFrame:
    """Read a whole table. With ``split_column`` and bounds, ``partitions`` tasks read ranges."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if split_column is not None and partitions > 1:
        reader = (reader.option("partitionColumn", split_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    return reader.load()


def jdbc_query_scan(spark: SparkSession, url: str, query: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Run ``query`` at the source and read its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10000,
               truncate: bool = True) -> None:
    """Write over JDBC; ``overwrite`` truncates and keeps the table definition."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("truncate", str(truncate).lower()))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
