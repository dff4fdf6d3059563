"""Named jobs over a folder of stored tables.

Each job is a function ``(spark, root, ...) -> DataFrame`` that reads the
tables it needs from ``root`` (a folder holding ``<table>.parquet``), composes
operators and returns the result lazily.  Jobs that must also write files
take an ``out_dir``; without one they write below the shared checkpoint
folder of the session.
"""
