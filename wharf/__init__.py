"""wharf: PySpark jobs that turn operational data into analytics-ready tables.

The package is organised by role:

* ``wharf.sources``   -- readers for landed tables, API pages, detail replies, JDBC and CSV drops
* ``wharf.functions`` -- ``Column`` helpers (time parsing, masking, list printing, JSON members)
* ``wharf.operators`` -- ``DataFrame -> DataFrame`` building blocks (nesting, versions, text, joins)
* ``wharf.sinks``     -- table maintenance (append, truncate, replace, staged publish) and run logs
* ``wharf.plans``     -- the end-to-end load jobs, each a function of ``(spark, base_dir)``
* ``wharf.streaming`` -- Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
