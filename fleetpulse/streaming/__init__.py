"""Structured Streaming jobs.

Sources are Spark's own: the Kafka source in production and the file
source for files of messages or late lines.  Every job keeps its progress
in a checkpoint folder and writes its outputs idempotently per micro-batch,
so a restart neither loses nor repeats work.
"""
