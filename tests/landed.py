"""Small landed tables that tests build row by row; columns that a row doesn't name are null."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wharf.sources.tables import SCHEMAS


def land(spark: SparkSession, folder, name: str, *rows: dict) -> None:
    schema = SCHEMAS[name] if isinstance(SCHEMAS[name], StructType) else spark.createDataFrame([], SCHEMAS[name]).schema
    values = [tuple(row.get(column) for column in schema.names) for row in rows]
    spark.createDataFrame(values, schema).write.mode("append").parquet(f"{folder}/{name}.parquet")
