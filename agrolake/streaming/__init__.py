"""Structured Streaming versions of the incremental jobs.

Every stream keeps a checkpoint, so a restart resumes from the last committed
micro-batch.  Sinks are either Spark's exactly-once file sink or a
``foreachBatch`` writer whose output for a batch is a pure function of that
batch and the current table, so a replayed batch rewrites the same rows.
"""
