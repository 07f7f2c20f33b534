"""Replies of per-key detail requests (one HTTP request per ticket and endpoint).

Each request is landed as a row. A reply is usable when it returned 200 and its body is
JSON holding the endpoint's top-level member; for every key the latest usable reply
stands for the fetch. Failed requests are kept as dead letters rather than dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.json import has_member, parse_json_text

#: Top-level member a usable body holds, per endpoint.
ENDPOINT_MEMBER = {
    "metrics": "ticket_metric",
    "slas": "ticket",
    "side_conversations": "side_conversations",
}


def classify_replies(replies: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body), ``route`` and ``reason``.

    ``route`` is ``dead_letter`` for a non-200 status, ``quarantine`` for a 200 whose body
    is not JSON (``reason`` ``unparseable``) or lacks the endpoint's member (``missing_member``),
    and ``parsed`` otherwise.
    """
    doc = parse_json_text("body")
    ok = F.col("status_code") == 200
    has = F.lit(False)
    for endpoint, name in ENDPOINT_MEMBER.items():
        has = F.when(F.col("endpoint") == endpoint, has_member("doc", name)).otherwise(has)
    reason = (F.when(~ok, F.lit(None).cast("string"))
              .when(F.col("doc").isNull(), F.lit("unparseable"))
              .when(~has, F.lit("missing_member")))
    route = (F.when(~ok, F.lit("dead_letter"))
             .when(F.col("reason").isNotNull(), F.lit("quarantine"))
             .otherwise(F.lit("parsed")))
    return (replies.withColumn("doc", F.when(ok, doc))
            .withColumn("reason", reason)
            .withColumn("route", route))


def latest_usable_reply(replies: DataFrame, endpoint: str) -> DataFrame:
    """Per ticket, the parsed reply of ``endpoint`` with the greatest ``(requested_at, reply_id)``.

    Columns: ``ticket_id``, ``reply_id``, ``requested_at`` and ``doc``.
    """
    parsed = classify_replies(replies.where((F.col("endpoint") == endpoint)
                                            & (F.col("status_code") == 200))).where("route = 'parsed'")
    winner = F.max_by(F.struct("reply_id", "requested_at", F.col("body")),
                      F.struct("requested_at", "reply_id"))
    # The body text, not the variant, rides through the aggregate; it is parsed again
    # once per winning reply only.
    return (parsed.groupBy("ticket_id").agg(winner.alias("w"))
            .select("ticket_id", "w.reply_id", "w.requested_at",
                    parse_json_text("w.body").alias("doc")))


def dead_letters(replies: DataFrame, run_id: int | None = None) -> DataFrame:
    """Every failed request: key, endpoint, status and time, tagged with the run."""
    out = (replies.where(F.col("status_code") != 200)
           .select("reply_id", "ticket_id", "endpoint", "status_code",
                   F.col("requested_at").alias("failed_at")))
    if run_id is not None:
        out = out.withColumn("run_id", F.lit(run_id).cast("bigint"))
    return out


Fetcher = Callable[[int], tuple[int, str | None]]


def keyed_fetch(keys: DataFrame, key_col: str, fetcher: Fetcher, partitions: int) -> DataFrame:
    """Run ``fetcher(key) -> (status_code, body)`` once per key on the executors.

    ``partitions`` caps the number of concurrent requesters. A failed request yields its
    status and no body, and one that raises (a timeout, a lost connection) the status 0, so
    callers can dead-letter both; the result should be persisted before reuse so that no
    request is repeated.
    """
    def reply(key: int) -> tuple[int, str | None]:
        try:
            return fetcher(key)
        except Exception:
            return 0, None

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(k, *reply(int(k))) for k in batch[key_col]]
            yield pd.DataFrame(rows, columns=[key_col, "status_code", "body"])

    schema = f"{key_col} bigint, status_code int, body string"
    return keys.select(key_col).repartition(partitions, key_col).mapInPandas(fetch, schema)
