"""shoptrace: transaction-log analytics, consistency audits and dataset building
for an event-driven online shop benchmark, written as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- typed scans of the shop tables, CSV bundles, cart JSON, sinks
* ``functions`` -- column expressions (repeatable draws, epochs, mark decoding, fake data)
* ``operators`` -- DataFrame -> DataFrame operators (logs, metrics, marks, history,
  audits, carts, sampling, catalog, generation, import, export)
* ``plans``     -- end-to-end jobs that read a folder of shop tables and return a result
* ``streaming`` -- Structured Streaming twins of the batch operators
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
