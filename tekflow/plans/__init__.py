"""End-to-end jobs over the service tables; each takes ``(spark, folder)``.

``folder`` holds the tables as ``<name>.parquet``.  Parameters default to
the values of a fixed reference clock so that results are repeatable.
"""
