"""Shared plumbing of the jobs: the warehouse, the load clock and landed-table reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.sinks.audit import utc_now
from wharf.sinks.warehouse import Warehouse
from wharf.sources.tables import read_table

#: The instant the stored targets were last loaded up to, for the incremental jobs.
LAST_LOAD_CUTOFF = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def warehouse_for(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse if warehouse is not None else Warehouse.fresh(spark)


def load_time(value: dt.datetime | None) -> dt.datetime:
    """One load time shared by every row a run writes."""
    return value if value is not None else utc_now()


def ts_lit(value: dt.datetime):
    return F.lit(value).cast("timestamp")


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)
