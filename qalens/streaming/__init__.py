"""Structured Streaming twins of the incremental jobs.

Each ``start_*`` function takes a streaming DataFrame of landed records,
a sink location and a checkpoint location, and returns the running
``StreamingQuery``. Run them continuously or with ``trigger(availableNow=True)``
for scheduled catch-up; a restart resumes from the checkpoint. Their final
tables equal the batch jobs over the same records.
"""
