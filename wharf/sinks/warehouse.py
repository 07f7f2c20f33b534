"""Load modes over a catalog database of Parquet tables.

Every write goes through Spark's catalog (``saveAsTable``, ``INSERT``, ``ALTER TABLE``,
``CREATE VIEW``), so Spark owns the table files. The load modes:

* ``append``         -- add rows by column name, never deduplicating
* ``truncate_load``  -- replace the rows and keep the table's definition; the new rows are
                        staged and validated before the target is emptied
* ``replace``        -- replace rows and schema
* ``staged_publish`` -- replace a staging table, then refill the target from a fixed column list
* ``publish_version``-- write a new table version, then swap the name over to it in one step
* ``copy_if_absent`` -- create a copy only when none exists; it is never refreshed
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import itertools
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wharf.names import quote
from wharf.session import shared_dir, stored

_seq = itertools.count()


class MissingColumnsError(ValueError):
    """A load lacks columns its target requires; raised before the target changes."""


class Warehouse:
    """A catalog database whose tables the jobs own."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location
        ddl = f"CREATE DATABASE IF NOT EXISTS {quote(database)}"
        if location:
            ddl += f" LOCATION '{location}'"
        spark.sql(ddl)

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "wharf") -> "Warehouse":
        """A new, empty database in the session's shared storage.

        It lives under ``spark.checkpoint.dir`` (see ``wharf.session.shared_dir``).
        """
        name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        return cls(spark, name, f"{shared_dir(spark)}/warehouse/{name}.db")

    def folder(self) -> str:
        """The database's storage folder."""
        if self.location is None:
            rows = self.spark.sql(f"DESCRIBE DATABASE {quote(self.database)}").collect()
            info = {r[0]: r[1] for r in rows}
            self.location = info.get("Location") or info.get("location")
        return self.location.rstrip("/")

    def checkpoint_path(self, name: str) -> str:
        """A folder for a streaming query's progress, beside the tables it feeds."""
        return f"{self.folder()}/_checkpoints/{name}"

    def materialize(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Write ``df`` as a table and read it back, cutting its lineage."""
        name = name or f"_tmp_{uuid.uuid4().hex[:10]}"
        self.replace(name, df)
        return self.read(name)

    # -- names and reads ---------------------------------------------------------------
    def qualified(self, table: str) -> str:
        return f"{quote(self.database)}.{quote(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def schema(self, table: str) -> StructType:
        return self.read(table).schema

    # -- writes --------------------------------------------------------------------------
    def _refresh(self, table: str) -> None:
        # Writes may run in another session (a stream's micro-batch); drop this
        # session's cached listing so the next read sees the new files.
        self.spark.catalog.refreshTable(self.qualified(table))

    def _counted(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        obs = Observation(f"written_{next(_seq)}_{uuid.uuid4().hex[:6]}")
        return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs

    def replace(self, table: str, df: DataFrame) -> int:
        """Replace the rows and the schema of ``table``; returns the rows written."""
        counted, obs = self._counted(df)
        counted.write.mode("overwrite").format("parquet").saveAsTable(self.qualified(table))
        self._refresh(table)
        return int(obs.get["rows"])

    def conform(self, table: str, df: DataFrame, allow_missing: bool = False) -> DataFrame:
        """``df`` as the columns of ``table``, in its order and types.

        A target column absent from ``df`` raises ``MissingColumnsError`` unless
        ``allow_missing``, in which case it is null. Extra columns are ignored.
        """
        target = self.schema(table)
        have = set(df.columns)
        missing = [f.name for f in target.fields if f.name not in have]
        if missing and not allow_missing:
            raise MissingColumnsError(f"{self.qualified(table)} needs columns {missing}")
        return df.select(*[
            (F.col(quote(f.name)) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields])

    def append(self, table: str, df: DataFrame) -> int:
        """Append by column name; missing columns are null and nothing is deduplicated.

        Columns the target lacks are an error: add them first with ``add_text_columns``.
        """
        if not self.exists(table):
            return self.replace(table, df)
        extra = [c for c in df.columns if c not in set(self.schema(table).fieldNames())]
        if extra:
            raise MissingColumnsError(f"{self.qualified(table)} lacks columns {extra}")
        counted, obs = self._counted(self.conform(table, df, allow_missing=True))
        counted.write.insertInto(self.qualified(table), overwrite=False)
        self._refresh(table)
        return int(obs.get["rows"])

    def append_new(self, table: str, df: DataFrame, key: list[str],
                   since_col: str | None = None) -> int:
        """Append the rows whose ``key`` the table does not hold yet; copies within ``df``
        collapse. With ``since_col``, only stored rows at or after the earliest
        ``since_col`` of ``df`` are consulted, which keeps the check small on a long log.
        Repeating a load therefore appends nothing."""
        df = df.dropDuplicates(key)
        if self.exists(table):
            stored = self.read(table)
            if since_col:
                low = df.agg(F.min(since_col)).first()[0]
                if low is not None:
                    stored = stored.where((F.col(since_col) >= F.lit(low)) | F.col(since_col).isNull())
            known = stored.select(*[F.col(quote(k)).alias(f"_key{i}") for i, k in enumerate(key)])
            df = df.join(known, reduce(and_, [F.col(quote(k)).eqNullSafe(F.col(f"_key{i}"))
                                              for i, k in enumerate(key)]), "left_anti")
        return self.append(table, df)

    def truncate_load(self, table: str, df: DataFrame) -> int:
        """Replace the rows of ``table`` and keep its definition.

        The new rows are first written to a staging table and checked against the
        target's columns, so a failing load leaves the old rows in place.
        """
        if not self.exists(table):
            return self.replace(table, df)
        staged = self.conform(table, df)
        stage = f"_stage_{table}"
        self.replace(stage, staged)
        counted, obs = self._counted(self.read(stage))
        counted.write.insertInto(self.qualified(table), overwrite=True)
        self._refresh(table)
        return int(obs.get["rows"])

    def staged_publish(self, stage: str, target: str, df: DataFrame, columns: list[str]) -> int:
        """Replace ``stage`` with ``df``, then empty ``target`` and refill it with ``columns``.

        Every listed column must exist in the stage; otherwise the job fails before the
        target is emptied. Extra stage columns are not published.
        """
        self.replace(stage, df)
        staged = self.read(stage)
        missing = [c for c in columns if c not in set(staged.columns)]
        if missing:
            raise MissingColumnsError(f"{self.qualified(stage)} lacks published columns {missing}")
        published = staged.select(*[F.col(quote(c)) for c in columns])
        if not self.exists(target):
            return self.replace(target, published)
        counted, obs = self._counted(self.conform(target, published))
        counted.write.insertInto(self.qualified(target), overwrite=True)
        self._refresh(target)
        return int(obs.get["rows"])

    def create_partitioned(self, table: str, df: DataFrame, partition: str) -> None:
        """Create ``table`` from ``df`` with a folder of files for each value of ``partition``."""
        (df.hint("rebalance", F.col(quote(partition))).write.format("parquet").partitionBy(partition)
         .saveAsTable(self.qualified(table)))

    def create_bucketed(self, table: str, df: DataFrame, key: list[str]) -> DataFrame:
        """Create ``table`` from ``df`` with its rows dealt by ``key``, and read it: joins on ``key`` don't shuffle it.

        Such tables are mostly numbers in no order, which Zstandard stores in far less room than the default codec.
        """
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.format("parquet").option("compression", "zstd").bucketBy(buckets, *key).saveAsTable(self.qualified(table))
        return self.read(table)

    def replace_partitions(self, table: str, df: DataFrame, partition: str) -> None:
        """Replace the partitions that ``df`` has rows for and leave the files of all others alone.

        ``df`` may read ``table``: it is written to the shared folder first.
        """
        rows = stored(self.conform(table, df), f"{table}-partitions")
        setting = "spark.sql.sources.partitionOverwriteMode"  # inserts know it as a session setting only
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "dynamic")
        try:
            rows.hint("rebalance", F.col(quote(partition))).write.insertInto(self.qualified(table), overwrite=True)
        finally:
            self.spark.conf.set(setting, before)
        self._refresh(table)

    def replace_partition(self, table: str, df: DataFrame, partition: str, value: str) -> int:
        """Replace one partition, also by no rows; ``value`` is a SQL literal. Returns the rows written.

        ``df`` may read ``table``: it is written to the shared folder first.
        """
        counted, obs = self._counted(stored(self.conform(table, df).drop(partition), f"{table}-partition"))
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.qualified(table)} PARTITION ({quote(partition)} = {value}) SELECT * FROM {{rows}}",
                       rows=counted)
        self._refresh(table)
        return int(obs.get["rows"])

    def add_text_columns(self, table: str, columns: list[str]) -> list[str]:
        """Add each of ``columns`` that ``table`` lacks as nullable text; returns those added.

        Stored rows read the new columns as null; no column is ever dropped.
        """
        have = set(self.schema(table).fieldNames())
        added = [c for c in dict.fromkeys(columns) if c not in have]
        if added:
            cols = ", ".join(f"{quote(c)} STRING" for c in added)
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD COLUMNS ({cols})")
            self.spark.catalog.refreshTable(self.qualified(table))
        return added

    def create_view(self, name: str, select_sql: str) -> None:
        """``CREATE OR REPLACE VIEW name AS select_sql`` in this database."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {select_sql}")

    def copy_if_absent(self, table: str, df: DataFrame) -> bool:
        """Create ``table`` from ``df`` only if it does not exist; True when it was created."""
        if self.exists(table):
            return False
        df.write.mode("ignore").format("parquet").saveAsTable(self.qualified(table))
        return True

    def publish_version(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new table version, then point the view ``name`` at it.

        Readers of ``name`` see the old version until the swap and the new one after it.
        Returns the version table's name.
        """
        version = f"{name}__v{time.time_ns()}"
        self.replace(version, df)
        self.create_view(name, f"SELECT * FROM {self.qualified(version)}")
        return version
