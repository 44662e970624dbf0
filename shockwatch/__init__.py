"""shockwatch: anomaly detection over per-user accelerometer readings on Spark.

Wearable devices publish JSON readings ``{"userid", "time", "acc"}`` to a
message topic.  shockwatch decodes them, computes each user's mean and
population standard deviation per tumbling window, labels every reading
``safe`` or ``danger``, keeps a reading history and a per-user status table,
emits a change feed of statuses, and answers trace, delivery and reporting
queries.  Everything is expressed with DataFrame operations so that the
same code runs in batch jobs and inside Structured Streaming micro-batches.

Subpackages
-----------
``functions``  column expressions: wire decoding, time formats, the labelling rule.
``sources``    declared schemas and readers for the landed tables and streams.
``operators``  DataFrame -> DataFrame building blocks.
``plans``      whole jobs and named queries over a data folder.
``streaming``  Structured Streaming jobs (event-time detector, feeds).
"""

from shockwatch.config import DetectorSettings, configure_session, workspace_path

__all__ = ["DetectorSettings", "configure_session", "workspace_path"]
