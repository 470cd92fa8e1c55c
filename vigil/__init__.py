"""vigil: transaction-stream anomaly monitoring as Spark DataFrame operators.

The library turns card-payment events into per-user risk features, scores
them with online models, adapts the alert threshold, detects data and concept
drift, retrains and promotes models after a shadow test, and grades,
de-duplicates and reports on alerts.  Every step is a ``DataFrame ->
DataFrame`` operator that runs the same way over stored tables (batch
backfill) and, where it makes sense, over Structured Streaming sources.

Layout:

* ``vigil.sources``    readers, JSON decoding and idempotent sinks
* ``vigil.functions``  column expressions shared by the operators
* ``vigil.plans``      reusable physical patterns: time-bucketed windows,
  global ordering without a single-task window, bucketed TTL suppression
* ``vigil.operators``  the monitoring operators themselves
* ``vigil.streaming``  streaming forms of the stateful operators
* ``vigil.jobs``       ready-made jobs over a folder of Parquet tables
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
