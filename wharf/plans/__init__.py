"""End-to-end load jobs. Each public job is a function of ``(spark, base_dir, ...)``.

``base_dir`` is the folder holding the landed tables as ``<name>.parquet``. Jobs that
write take an optional ``warehouse`` (a ``wharf.sinks.Warehouse``); without one they
write to a fresh database under the session's ``spark.checkpoint.dir``. Each returns the
table it published, read back from the warehouse, or the rows it computed.
"""
