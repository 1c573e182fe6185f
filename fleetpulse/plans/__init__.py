"""End-to-end batch jobs.

Each job is a function ``(spark, tables_dir, ...)`` that reads the tables it
needs from ``tables_dir`` (one ``<table>.parquet`` per table), does its work
on Spark and returns the result as a DataFrame.  Jobs that must write (store
revisions, merged stores, quarantine tables) write under the session's
``spark.checkpoint.dir`` unless given explicit paths, and return what they
wrote, read back.
"""
