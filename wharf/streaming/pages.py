"""Current record per (source, resource, id) from a stream of landed API pages.

Micro-batches append the records of usable pages to a log; the current table is a view
taking, per key, the record of the latest fetch (then greatest page id). An older page
replayed later therefore never replaces a newer record, and no micro-batch rewrites the
records it does not touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.json import member
from wharf.plans.common import warehouse_for
from wharf.sinks.warehouse import Warehouse
from wharf.sources.pages import with_payload
from wharf.streaming.common import append_new_keys, run_once, stream_landed

LOG, CURRENT, QUARANTINE = "api_records_log", "api_records_current", "api_pages_quarantine"


def page_record_rows(pages: DataFrame) -> DataFrame:
    """Records of usable pages with their key: ``record_id`` is the record's id as text."""
    usable = with_payload(pages).where("usable")
    members = F.try_variant_get("doc", "$", "map<string,variant>")
    name = F.when(F.col("source") == "tracker", F.lit("data")).otherwise(F.col("resource"))
    array = F.try_variant_get(F.try_element_at(members, name), "$", "array<variant>")
    recs = usable.select("source", "resource", "page_id", "fetched_at", F.explode(array).alias("r"))
    return recs.select("source", "resource", member("r", ["id"], "string").alias("record_id"),
                       "page_id", "fetched_at", F.to_json("r").alias("record")).where(
        F.col("record_id").isNotNull())


def upsert_page_records(stream: DataFrame, wh: Warehouse, checkpoint: str | None = None) -> DataFrame:
    def handle(batch: DataFrame) -> int:
        bad = with_payload(batch).where(~F.col("usable")).drop("doc", "usable")
        append_new_keys(wh, QUARANTINE, bad, ["page_id"], since_col="fetched_at")
        return append_new_keys(wh, LOG, page_record_rows(batch),
                               ["source", "resource", "record_id", "page_id"], since_col="fetched_at")

    run_once(stream, handle, wh, "api_page_record_stream", checkpoint)
    if not wh.exists(LOG):
        return wh.spark.createDataFrame(
            [], "source string, resource string, record_id string, page_id bigint, record string")
    wh.create_view(CURRENT, f"""
        SELECT source, resource, record_id, w.page_id AS page_id, w.record AS record
        FROM (SELECT source, resource, record_id,
                     max_by(struct(page_id, record), struct(fetched_at, page_id)) AS w
              FROM {wh.qualified(LOG)} GROUP BY source, resource, record_id)""")
    return wh.read(CURRENT)


def api_page_record_stream(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
                           checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    wh = warehouse_for(spark, warehouse)
    return upsert_page_records(stream_landed(spark, base_dir, "api_pages", max_files_per_trigger),
                               wh, checkpoint)
