"""Stream readers for landed tables and the loop over their micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wharf.sinks.warehouse import Warehouse
from wharf.sources.tables import SCHEMAS, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_landed(spark: SparkSession, base_dir: str, name: str,
                  max_files_per_trigger: int | None = None, archive_dir: str | None = None) -> DataFrame:
    """A stream of the landed table ``name``: new files under ``<name>.parquet`` (a folder)
    or, when the table is one file, that file within ``base_dir``.

    With ``archive_dir``, Spark moves the files of a folder there once they are loaded.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if _is_dir(spark, path):
        if archive_dir:
            reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))


def stream_folder(spark: SparkSession, folder: str, schema: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving anywhere below ``folder``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_once(stream: DataFrame, handler: Callable[[DataFrame], object], wh: Warehouse,
             name: str, checkpoint: str | None = None) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``.

    ``handler(batch)`` writes one micro-batch. It may be given rows that it has written before:
    those of a batch that failed half-way, or everything again under a new checkpoint. What it
    writes must then stay the same, so that every row arrives exactly once.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        handler(batch)

    query = (stream.writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint or wh.checkpoint_path(name))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def append_new_keys(wh: Warehouse, target: str, rows: DataFrame, key: list[str],
                    since_col: str | None = None) -> int:
    """Append the rows of a micro-batch whose key ``target`` does not hold yet."""
    return wh.append_new(target, rows, key, since_col)
