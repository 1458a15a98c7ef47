"""drytrace: align drying-machine sensor data with experiment runs on Spark.

The package turns raw recorder telemetry, USB temperature-logger lines, run
protocols and lab weighing sheets into labelled, run-aligned tables.  Every
job is a lazy Spark DataFrame plan built from Spark's own functions:

* ``drytrace.functions``  column-level parsing (day-first times, decimal
  commas, unit-suffixed keys, sensor names, status spellings).
* ``drytrace.sources``    table loading, CSV dialect scans, file catalog and
  result sinks.
* ``drytrace.operators``  reusable table operators: interval and as-of joins,
  first-match lookups, fill-down, pivots, ordinal numbering, block means.
* ``drytrace.plans``      the end-to-end jobs and reports built from them.
* ``drytrace.streaming``  the same alignment as restartable streaming jobs.
"""

__version__ = "0.1.0"
