"""Append-only run and step log of a load job.

A run opens with an ``In Progress`` row in ``job_summary``. When it ends, whether or not it
failed, ``job_detail`` gets a row with the record count of each step, and the run closes with a
``Success`` or ``Failed`` row.
Rows are never updated: a run's current status is the latest of its summary rows.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.sinks.warehouse import Warehouse

SUMMARY_SCHEMA = ("job_execution_id bigint, job_name string, start_time timestamp, "
                  "end_time timestamp, number_of_records bigint, status string, message string")
DETAIL_SCHEMA = ("job_execution_id bigint, step_name string, exec_timestamp timestamp, "
                 "number_of_records bigint, status string, message string, job_name string")


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class RunLog:
    """Context manager that logs one run of ``job_name`` into ``warehouse``.

    ``run_id`` is the caller's; by default it is derived from the clock.
    """

    summary_table = "job_summary"
    detail_table = "job_detail"

    def __init__(self, warehouse: Warehouse, job_name: str, run_id: int | None = None,
                 clock=utc_now):
        self.wh = warehouse
        self.job_name = job_name
        self.run_id = int(run_id if run_id is not None else time.time_ns() // 1000)
        self.clock = clock
        self.start = None
        self.records = 0
        self.status = None
        self.steps: list[tuple] = []

    def _append(self, table: str, schema: str, *rows: tuple) -> None:
        columns = [column.split() for column in schema.split(", ")]
        df = self.wh.spark.range(1).select(F.inline(F.array(*[
            F.struct(*[F.lit(value).cast(kind).alias(name) for value, (name, kind) in zip(row, columns)])
            for row in rows])))
        if self.wh.exists(table):
            self.wh.add_text_columns(table, ["job_name"])  # logs from before steps named their job
        self.wh.append(table, df)

    def __enter__(self) -> "RunLog":
        self.start = self.clock()
        self._append(self.summary_table, SUMMARY_SCHEMA,
                     (self.run_id, self.job_name, self.start, None, None, "In Progress", None))
        return self

    def step(self, name: str, records: int | None, status: str = "Success",
             message: str | None = None) -> None:
        """Note one step; its row is written when the run ends."""
        self.steps.append((self.run_id, name, self.clock(), records, status, message, self.job_name))

    def __exit__(self, exc_type, exc, tb) -> bool:
        if exc is None:
            self.status = "Success"
            message = None
        else:
            self.status = "Failed"
            message = f"{exc_type.__name__}: {exc}"
            self.step("job", None, "Failed", message)
        if self.steps:
            self._append(self.detail_table, DETAIL_SCHEMA, *self.steps)
        self._append(self.summary_table, SUMMARY_SCHEMA,
                     (self.run_id, self.job_name, self.start, self.clock(), self.records,
                      self.status, message))
        return False

    def run_rows(self) -> DataFrame:
        """Steps of this run plus the run row (as step ``job``), from the log tables."""
        own = (F.col("job_execution_id") == self.run_id) & (F.col("job_name") == self.job_name)
        steps = (self.wh.read(self.detail_table).where(own)
                 .select("step_name", "number_of_records", "status", "exec_timestamp"))
        run = (run_status(self.wh.read(self.summary_table))
               .where(own)
               .select(F.lit("job").alias("step_name"), "number_of_records", "status",
                       F.col("end_time").alias("exec_timestamp")))
        return steps.where(F.col("step_name") != "job").unionByName(run)


def run_status(summary: DataFrame) -> DataFrame:
    """Current state of each run: its latest summary row (``In Progress`` until closed)."""
    latest = F.max_by(F.struct(*[c for c in summary.columns if c not in ("job_execution_id", "job_name")]),
                      F.struct(F.col("end_time").isNotNull(), F.coalesce("end_time", "start_time")))
    return summary.groupBy("job_execution_id", "job_name").agg(latest.alias("s")).select(
        "job_execution_id", "job_name", "s.*")


def latest_run(log: DataFrame, job_col: str = "job_name",
               run_col: str = "job_execution_id") -> DataFrame:
    """Highest execution id per job name (names compare exactly)."""
    return (log.where(F.col(job_col).isNotNull() & F.col(run_col).isNotNull())
            .groupBy(job_col).agg(F.max(run_col).alias(run_col)))
