"""Adjustment files loaded into the account dimension as they are dropped.

A micro-batch holds lines of one or more files; a file's lines may arrive in several. The
winning correction per account and column is kept as state (the
latest line with a value, by drop time, file and line), merged with each batch by one
aggregate, to which a line that arrives again adds nothing; the dimension is republished
from the accounts and that state. The result
after any sequence of batches equals the batch load over all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.plans.adjustments import apply_adjustments, corrections, parse_lines
from wharf.plans.common import table, warehouse_for
from wharf.sinks.audit import utc_now
from wharf.sinks.warehouse import Warehouse
from wharf.sources.files import ADJUSTMENT_CELLS, csv_lines
from wharf.streaming.common import append_new_keys, run_once, stream_landed

FILES, STATE, QUARANTINE, DIMENSION = ("adjustment_files_loaded", "adjustment_state",
                                       "adjustment_stream_quarantine", "accounts_current")


def csv_inbox_stream(spark: SparkSession, inbox: str, archive_dir: str | None = None) -> DataFrame:
    """Lines of CSV files as they land in ``inbox``; loaded files move to ``archive_dir``."""
    reader = spark.readStream.option("wholetext", "true")
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    files = reader.text(inbox, wholetext=True).select(
        "value", F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"))
    return csv_lines(files, ADJUSTMENT_CELLS)


def load_adjustment_stream(stream: DataFrame, accounts: DataFrame, wh: Warehouse,
                           checkpoint: str | None = None, clock=utc_now) -> DataFrame:
    def handle(batch: DataFrame) -> int:
        names = batch.select("file_name").distinct()
        if wh.exists(FILES):
            names = names.join(wh.read(FILES).select("file_name"), "file_name", "left_anti")
        parsed = parse_lines(batch).persist()
        try:
            per, rejected = corrections(parsed, accounts)
            append_new_keys(wh, QUARANTINE, rejected.drop("dropped_at"), ["file_name", "line_no"])
            if wh.exists(STATE):
                per = (wh.read(STATE).unionByName(per).groupBy("account_id")
                       .agg(F.max("seg").alias("seg"), F.max("bal").alias("bal")))
            wh.publish_version(STATE, per)
            wh.publish_version(DIMENSION, apply_adjustments(accounts, wh.read(STATE), clock()))
            return wh.append(FILES, names.withColumn("loaded_at", F.lit(clock()).cast("timestamp")))
        finally:
            parsed.unpersist()

    run_once(stream, handle, wh, "adjustment_inbox_stream", checkpoint)
    return wh.read(DIMENSION)


def adjustment_inbox_stream(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
                            checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None,
                            archive_dir: str | None = None) -> DataFrame:
    """Load the landed adjustment lines as a stream into the account dimension. Loaded files
    of a landing folder move to ``archive_dir`` if it is given."""
    wh = warehouse_for(spark, warehouse)
    stream = stream_landed(spark, base_dir, "account_adjustments", max_files_per_trigger, archive_dir)
    return load_adjustment_stream(stream, table(spark, base_dir, "accounts"), wh, checkpoint)
