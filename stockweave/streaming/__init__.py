"""Structured Streaming forms of the jobs.

Sources are files (Parquet or JSON landing folders) or a Kafka topic;
every query keeps its progress in a checkpoint under the shared checkpoint
folder, so a restart continues where it stopped. Sinks that receive more
than one output per micro-batch write through ``foreachBatch`` into folders
keyed by batch id, which makes a replayed batch overwrite its own output
instead of duplicating it.
"""
