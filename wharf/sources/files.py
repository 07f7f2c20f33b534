"""File drops: CSV files with a header, read as text cells with their line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Cells of an account adjustment CSV, in file order.
ADJUSTMENT_CELLS = "account_id string, segment string, balance string, comment string"

#: A line of a CSV file: quoted cells with all they hold, and other text up to the line's end.
LINE = r'((?:[^"\n]++|"[^"]*+"|")*+)(?:\n|$)'


def csv_scan(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A CSV with a header row; columns typed by ``schema`` or inferred."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_lines(files: DataFrame, cells: str = ADJUSTMENT_CELLS) -> DataFrame:
    """Split whole-file rows (``value``, ``path``, ``modified``) into one row per CSV line.

    ``line_no`` counts the lines of the file with the header as line 1, which a row-based
    CSV reader cannot report. A quoted cell may hold line breaks; its line counts as one. Cells stay text.
    """
    lines = files.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("modified").alias("dropped_at"),
        F.posexplode(F.regexp_extract_all(F.regexp_replace("value", "\r\n", "\n"), F.lit(LINE), F.lit(1))).alias("pos", "line"))
    body = lines.where((F.col("pos") > 0) & (F.col("line") != ""))
    return body.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "dropped_at",
                       F.from_csv("line", cells, {"escape": "\""}).alias("c")).select(
        "file_name", "line_no", "dropped_at", "c.*")


def read_csv_files(spark: SparkSession, path: str, cells: str = ADJUSTMENT_CELLS) -> DataFrame:
    """All CSV files under ``path`` as lines (see ``csv_lines``)."""
    files = (spark.read.text(path, wholetext=True)
             .select("value", F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("modified")))
    return csv_lines(files, cells)
