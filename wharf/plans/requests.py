"""The ledger of detail requests: which tickets' details are still to be fetched.

A changed ticket opens a request for each endpoint, unless one is open already. Every run tries
all open requests and adds one row for each to an append-only ledger: the reply that answered it, or
none. A request without a reply stays open and is tried again by the next run; those rows are the
dead letters. A reply's details carry its id, so that each reply is appended once even where a
run failed half-way or several requests share it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.json import parse_json_text
from wharf.session import stored
from wharf.sinks.audit import RunLog
from wharf.sinks.warehouse import Warehouse
from wharf.sources.replies import classify_replies

REQUEST = ["endpoint", "ticket_id", "opened_run"]

#: Where the details of an endpoint go, and how its usable replies (``ticket_id``, ``reply_id``,
#: ``requested_at``, ``doc``) become rows that keep ``reply_id`` and ``requested_at``.
Targets = dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]


def open_requests(wh: Warehouse, ledger: str) -> DataFrame:
    """Requests that no run has found a reply for."""
    tried = wh.read(ledger).groupBy(*REQUEST).agg(F.max("reply_id").alias("reply_id"))
    return tried.where(F.col("reply_id").isNull()).drop("reply_id")


def try_requests(wh: Warehouse, ledger: str, asked: DataFrame, replies: DataFrame, run: int) -> DataFrame:
    """What this run found for every open request and every newly ``asked`` (endpoint, ticket_id).

    ``last`` is the ticket's last reply and ``usable`` the latest usable one; either may be null. One
    pass over the replies and one aggregate serve both the loaded details and the dead letters.
    """
    new = asked.select("endpoint", "ticket_id", F.lit(run).cast("bigint").alias("opened_run"))
    if wh.exists(ledger):
        new = new.unionByName(open_requests(wh, ledger))
    requests = new.groupBy("endpoint", "ticket_id").agg(F.min("opened_run").alias("opened_run"))
    order = F.struct("requested_at", "reply_id")
    found = (classify_replies(replies.join(requests.select("endpoint", "ticket_id"), ["endpoint", "ticket_id"], "left_semi"))
             .groupBy("endpoint", "ticket_id").agg(
        F.max_by(F.struct("status_code", "requested_at"), order).alias("last"),
        F.max_by(F.struct("reply_id", "requested_at", "body"), F.when(F.col("route") == "parsed", order)).alias("usable")))
    return stored(requests.join(found, ["endpoint", "ticket_id"], "left"), "detail-requests")


def load_details(wh: Warehouse, ledger: str, asked: DataFrame, replies: DataFrame, targets: Targets,
                 log: RunLog, run: int | None = None) -> int:
    """Try the open and the newly ``asked`` requests, append the details found and record the outcome
    in ``ledger``, in this order. Returns the rows appended. ``run`` numbers the run, by default as ``log``."""
    run = log.run_id if run is None else run
    tried = try_requests(wh, ledger, asked, replies, run)
    written = 0
    for endpoint, (target, shape) in targets.items():
        usable = tried.where((F.col("endpoint") == endpoint) & F.col("usable").isNotNull()).select(
            "ticket_id", "usable.reply_id", "usable.requested_at", "usable.body")
        if wh.exists(target) and (earliest := usable.agg(F.min("requested_at")).first()[0]) is not None:
            known = wh.read(target).where(F.col("requested_at") >= F.lit(earliest)).select("reply_id").distinct()
            usable = usable.join(known, "reply_id", "left_anti")
        rows = wh.append(target, shape(usable.withColumn("doc", parse_json_text("body")).drop("body")))
        log.step(f"load {endpoint}", rows)
        written += rows
    outcomes = tried.select(*REQUEST, F.lit(run).cast("bigint").alias("run"), F.col("usable.reply_id").alias("reply_id"),
                            F.col("last.status_code").alias("status_code"), F.col("last.requested_at").alias("last_requested_at"))
    wh.append(ledger, outcomes)
    log.step("dead letters", outcomes.where(F.col("reply_id").isNull()).count())
    return written


def dead_letters_of(wh: Warehouse, ledger: str) -> DataFrame:
    """Every failed try with its run, and the status and time of the ticket's last reply (null
    where there was none)."""
    return wh.read(ledger).where(F.col("reply_id").isNull()).drop("reply_id")
