"""Routing of streamed detail replies to parsed, quarantine and dead-letter tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.plans.common import warehouse_for
from wharf.sinks.warehouse import Warehouse
from wharf.sources.replies import classify_replies
from wharf.streaming.common import append_new_keys, run_once, stream_landed

ROUTES = {"parsed": "replies_parsed", "quarantine": "replies_quarantine",
          "dead_letter": "replies_dead_letter"}


def split_replies(stream: DataFrame, wh: Warehouse, checkpoint: str | None = None) -> DataFrame:
    """Write each reply to its route's table once; return all routed replies."""
    def handle(batch: DataFrame) -> int:
        routed = classify_replies(batch).drop("doc").persist()
        try:
            return sum(append_new_keys(wh, t, routed.where(F.col("route") == r), ["reply_id"],
                                       since_col="requested_at")
                       for r, t in ROUTES.items())
        finally:
            routed.unpersist()

    run_once(stream, handle, wh, "detail_reply_stream_split", checkpoint)
    parts = [wh.read(t).select("reply_id", "ticket_id", "endpoint", "route")
             for t in ROUTES.values() if wh.exists(t)]
    if not parts:
        return wh.spark.createDataFrame([], "reply_id bigint, ticket_id bigint, endpoint string, route string")
    return reduce(DataFrame.unionByName, parts)


def detail_reply_stream_split(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
                              checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    wh = warehouse_for(spark, warehouse)
    return split_replies(stream_landed(spark, base_dir, "detail_replies", max_files_per_trigger),
                         wh, checkpoint)
