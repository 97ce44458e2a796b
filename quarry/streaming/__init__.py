"""Structured Streaming versions of the load jobs.

Each job reads deliveries from a landing folder as a file stream, processes
every micro-batch with the same operators as the batch jobs, and writes
with exactly-once guarantees: either through Spark's file sink (whose
commit log makes a replayed batch invisible) or through ``foreachBatch``
writes keyed by the batch id, so that a batch replayed after a failure
overwrites its own earlier output instead of adding to it.  Restarting with
the same checkpoint folder resumes where the last committed batch ended.
"""
