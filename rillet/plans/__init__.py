"""Ready-made jobs over the shop's event tables.

Each job is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the tables as ``<name>.parquet``.  Jobs that write output put
it under the session's shared work folder (``spark.checkpoint.dir``) and
return the output read back.
"""
