"""Exactly-once appends of user and organization versions from a landed stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.plans.common import warehouse_for
from wharf.plans.people import organization_rows, user_rows
from wharf.sinks.audit import utc_now
from wharf.sinks.warehouse import Warehouse
from wharf.streaming.common import append_new_keys, run_once, stream_landed


def append_versions(stream: DataFrame, shape, wh: Warehouse, target: str, name: str,
                    checkpoint: str | None = None, clock=utc_now) -> DataFrame:
    """Append each micro-batch's new ``(id, updated_at)`` versions to ``target``."""
    def handle(batch: DataFrame) -> int:
        rows = shape(batch).withColumn("date_inserted", F.lit(clock()).cast("timestamp"))
        return append_new_keys(wh, target, rows, ["id", "updated_at"], since_col="updated_at")

    run_once(stream, handle, wh, name, checkpoint)
    return wh.read(target)


def user_stream_append(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
                       checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously append user versions (masked e-mail) exactly once."""
    wh = warehouse_for(spark, warehouse)
    stream = stream_landed(spark, base_dir, "people", max_files_per_trigger)
    return append_versions(stream, user_rows, wh, "users_stream", "user_stream_append", checkpoint)


def organization_stream_append(spark: SparkSession, base_dir: str,
                               warehouse: Warehouse | None = None, checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously append cleaned, masked organization versions exactly once."""
    wh = warehouse_for(spark, warehouse)
    stream = stream_landed(spark, base_dir, "organizations", max_files_per_trigger)
    return append_versions(stream, organization_rows, wh, "organizations_stream",
                           "organization_stream_append", checkpoint)
