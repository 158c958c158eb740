"""trackyard: product-analytics tracking logs turned into query-ready tables on Spark.

The library reads a message log of JSON tracking records and maintains two
tables: ``events`` (one row per tracked action) and ``users`` (current profile
per person). Every step is a DataFrame-to-DataFrame function, so the same code
runs as a batch job, inside ``foreachBatch`` of a Structured Streaming query,
or piecewise for inspection and reports.
"""

from trackyard.settings import ProjectSettings

__all__ = ["ProjectSettings"]
