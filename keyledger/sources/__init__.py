"""Topic readers and sinks.

A topic is a table of records with the envelope ``key, value, topic,
partition, offset, timestamp``.  In production the reader is Spark's Kafka
source (same columns); here topics are Parquet files or folders, read either
as a batch (replay) or as a stream.
"""
