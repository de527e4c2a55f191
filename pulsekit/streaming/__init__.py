"""Structured Streaming jobs.

Sources are replayable (files or Kafka) and every query keeps its positions
in a checkpoint folder.  Sinks are either Spark's exactly-once file sink or a
``foreachBatch`` writer that publishes output under the micro-batch id, so a
batch replayed after a failure rewrites the same version instead of adding
to it.
"""
