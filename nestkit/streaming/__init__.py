"""Structured Streaming jobs: requests, issue exports and readings as they arrive.

Every job reads a folder where files land (``readStream`` with a declared
schema), processes each micro-batch with ``foreachBatch`` and commits the
batch's output under a directory named for the batch id. A batch directory
is written under ``_staging`` and renamed into place only when complete, so
readers see a whole batch or none of it; Spark's checkpoint records which
batches ran, and a batch replayed after a stop finds its directory already
committed and does nothing.
"""
