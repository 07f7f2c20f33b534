"""Binary files written and read by Spark, on any file system it knows.

Spark has no writer for binary files, but its text writer puts the bytes of a string out as
they are, followed by a separator. A format that allows for the separator between its parts
can so be written with Spark's commit protocol: a retried or lost task leaves no half file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parts(parts: DataFrame, path: str, separator: str) -> None:
    """Write the one binary column of ``parts``, a file for each partition."""
    name = parts.columns[0]
    parts.selectExpr(f"CAST(`{name}` AS STRING) AS value").write.option("lineSep", separator).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, content)`` of every file in a folder, one row each."""
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
