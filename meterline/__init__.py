"""meterline: usage metering, pricing and invoicing as Spark DataFrame jobs.

Layers:

* ``sources``   - table schemas, readers for stored tables and raw intake, sinks.
* ``functions`` - Column expressions: exact sums, rounding, tier pricing, JSON, time.
* ``operators`` - DataFrame -> DataFrame transformations (admission, usage,
  pricing, billing, catalog changes, reports).
* ``plans``     - named jobs that load a table folder and compose operators;
  each takes ``(spark, root)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of intake and live usage.
"""

__version__ = "0.1.0"
